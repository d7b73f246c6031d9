"""Older catalogs, whose versions are directories of comma-separated parts with hyphenated headers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.functions.text import blank_to_null
from snapcat.sinks import fs
from snapcat.sources.delimited import type_catalog_text
from snapcat.sources.snapshots import publish_snapshot, version_dirs
from snapcat.spec import CATALOG_COLUMNS, CATALOG_DDL


def read_csv_version(spark: SparkSession, version_dir: str) -> DataFrame:
    """Typed catalog rows of one directory of comma-separated parts.

    Each part has its own header, which may name the columns in any order; parts with one header are read together.
    Hyphens in names become underscores, absent columns are NULL and others are dropped.  An empty field is NULL, other
    text stays as it is, and text that is no number is NULL in a number column.
    """
    tables = [_text_parts(spark, paths) for paths in _parts_by_header(spark, version_dir).values()]
    return type_catalog_text(reduce(DataFrame.union, tables)) if tables else spark.createDataFrame([], CATALOG_DDL)


def _parts_by_header(spark: SparkSession, version_dir: str) -> dict[str, list[str]]:
    by_header: dict[str, list[str]] = {}
    for e in fs.list_dir(spark, version_dir):
        if not e.is_dir and e.name.endswith(".csv") and e.name[0] not in "._" and e.size:
            by_header.setdefault(fs.first_line(spark, e.path), []).append(e.path)
    return by_header


def write_csv_version(rows: DataFrame, version_dir: str, like: str | None = None) -> None:
    """Write typed catalog rows as a committed version directory of comma-separated parts.

    The parts are written as ``read_csv_version`` reads them: a quote inside a value is ``\\"``, a missing value is empty.  Their header has
    the names that the catalog columns have in the version ``like``.  Spark writes ``_SUCCESS`` last, so a stopped attempt is never read as
    a version.  A directory that exists is an error.
    """
    names = {}
    for header in _parts_by_header(rows.sparkSession, like) if like else ():
        names |= {c.strip().replace("-", "_"): c.strip() for c in header.split(",")}
    (rows.select(*[F.col(c).alias(names.get(c, c)) for c in CATALOG_COLUMNS]).hint("rebalance")
     .write.mode("errorifexists").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(version_dir))


def _text_parts(spark: SparkSession, paths: list[str]) -> DataFrame:
    raw = spark.read.option("header", True).option("multiLine", True).csv(paths)
    names = [c.replace("-", "_") for c in raw.columns]
    raw = raw.toDF(*names)
    return raw.select(*[(blank_to_null(F.col(c)) if c in names else F.lit(None).cast("string")).alias(c)
                        for c in CATALOG_COLUMNS])


def import_csv_catalog(spark: SparkSession, source: str, root: str, name: str) -> list[tuple[int, str]]:
    """Publish every committed version of a catalog of comma-separated text again under ``root``, with its number.

    A version that ``root`` already has is an error.  Returns the number and directory of each new version.
    """
    return [(version, publish_snapshot(read_csv_version(spark, path), root, name, version, keep=None))
            for version, path in sorted(version_dirs(spark, source, name))]
