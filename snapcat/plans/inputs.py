"""Loading the catalog's tables and resolving the current version from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapcat.sources.delimited import type_catalog_text
from snapcat.sources.dump import dump_text
from snapcat.sources.snapshots import current_version, read_snapshot, snapshot_rows
from snapcat.sources.tables import table
from snapcat.spec import CHOCOLATES_FR

CATALOG = CHOCOLATES_FR.name


def dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulk dump as text by column name, '' read as NULL."""
    return dump_text(table(spark, tables_dir, "dump_rows"))


def raw_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulk dump exactly as stored."""
    return table(spark, tables_dir, "dump_rows")


def landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "landed_records")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "feed_pages")


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "snapshot_dirs")


def snapshot_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "snapshot_rows")


def current_with_watermark(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Rows of the newest committed version and its version number, resolved once."""
    version, dir_name = current_version(listing(spark, tables_dir), CATALOG)
    return snapshot_rows(snapshot_table(spark, tables_dir), dir_name), version


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest committed catalog version."""
    return read_snapshot(snapshot_table(spark, tables_dir), listing(spark, tables_dir), CATALOG)


def watermark(spark: SparkSession, tables_dir: str) -> int:
    """Version number of the newest committed catalog version."""
    return current_version(listing(spark, tables_dir), CATALOG)[0]


def typed_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged delta typed as the catalog columns."""
    return type_catalog_text(table(spark, tables_dir, "staged_delta"))
