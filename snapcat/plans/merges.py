"""Merging the staged delta into the current catalog version, and auditing that merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.operators import merge, segment
from snapcat.plans import inputs
from snapcat.plans.sqlparts import COLS, COMPLETE, CUR_ROWS, NEWEST_ORDER, NON_NULL, TYPED_DELTA, integer, present
from snapcat.spec import CATALOG_COLUMNS, REQUIRED_COLUMNS


def align_on_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version and the staged delta aligned on product code, with each side's update time."""
    base = inputs.current(spark, tables_dir)
    delta = inputs.typed_delta(spark, tables_dir)
    return merge.align_on_key(base, delta)


ALIGN_ON_KEY_SQL = (
    f"SELECT coalesce(b.code, d.code) AS code, b.code IS NOT NULL OR b.present IS NOT NULL AS in_base, "
    f"d.present IS NOT NULL AS in_delta, b.last_updated_t AS base_t, d.t AS delta_t "
    f"FROM (SELECT code, last_updated_t, true AS present FROM {CUR_ROWS}) b "
    f"FULL OUTER JOIN (SELECT code, {integer('last_updated_t')} AS t, true AS present FROM staged_delta) d "
    f"ON b.code = d.code"
)


def merge_delta_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The literal historical merge: delta columns only, unmatched catalog rows blanked."""
    base = inputs.current(spark, tables_dir)
    delta = segment.require_non_null(inputs.typed_delta(spark, tables_dir))
    return merge.merge_delta_side(base, delta)


MERGE_DELTA_SIDE_SQL = (
    "SELECT " + ", ".join(f"d.{c}" for c in CATALOG_COLUMNS)
    + f" FROM (SELECT code FROM {CUR_ROWS}) b FULL OUTER JOIN (SELECT * FROM {TYPED_DELTA} WHERE {NON_NULL}) d ON b.code = d.code"
)


def newest_delta(delta: DataFrame) -> DataFrame:
    """Newest row per code of a typed delta (ties broken on the other columns)."""
    return merge.newest_per_key(delta)


def upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of codes the delta does not touch, plus the delta's newest row per code."""
    base = inputs.current(spark, tables_dir)
    winners = newest_delta(inputs.typed_delta(spark, tables_dir))
    return merge.upsert(base, winners)


def _winners_sql(where: str) -> str:
    return (
        f"(SELECT {COLS} FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY {NEWEST_ORDER}) AS rn "
        f"FROM {TYPED_DELTA} WHERE code IS NOT NULL AND {where}) WHERE rn = 1)"
    )


def _upsert_sql(where: str) -> str:
    w = _winners_sql(where)
    return (
        f"SELECT * FROM {CUR_ROWS} b WHERE b.code IS NULL OR b.code NOT IN (SELECT code FROM {w}) "
        f"UNION ALL SELECT * FROM {w}"
    )


UPSERT_SQL = _upsert_sql("true")


def merge_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What applying the complete staged delta does: rows before and after, inserted, updated, untouched."""
    base = inputs.current(spark, tables_dir)
    delta = segment.require_complete(inputs.typed_delta(spark, tables_dir))
    keys = delta.filter(F.col("code").isNotNull()).select("code").distinct()
    return merge.merge_report(base, keys)


MERGE_REPORT_SQL = f"""
WITH b AS (SELECT code FROM {CUR_ROWS}),
d AS (SELECT DISTINCT code FROM {TYPED_DELTA} WHERE {COMPLETE}),
n AS (SELECT
  (SELECT count(*) FROM b) AS rows_before,
  (SELECT count(*) FROM d WHERE code NOT IN (SELECT code FROM b WHERE code IS NOT NULL)) AS inserted,
  (SELECT count(*) FROM d WHERE code IN (SELECT code FROM b WHERE code IS NOT NULL)) AS updated,
  (SELECT count(*) FROM b WHERE code IS NULL OR code NOT IN (SELECT code FROM d)) AS untouched)
SELECT rows_before, inserted, updated, untouched, untouched + inserted + updated AS rows_after,
       untouched + inserted + updated - rows_before AS net_change FROM n
"""


def dedupe_delta_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete row per code of the staged delta: the most recently updated."""
    delta = segment.require_complete(inputs.typed_delta(spark, tables_dir))
    return newest_delta(delta)


DEDUPE_DELTA_NEWEST_SQL = f"SELECT * FROM {_winners_sql(COMPLETE)}"


def quarantine_incomplete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged delta rows that fail completeness, with the required columns each one lacks.

    Accepted and quarantined rows are written apart (Parquet keeps every
    value) and the quarantine is read back.
    """
    from snapcat.plans.jobs import run_quarantine
    from snapcat.sinks import fs

    out = fs.fresh_dir(spark, "quarantine")
    run_quarantine(inputs.typed_delta(spark, tables_dir), f"{out}/accepted", f"{out}/quarantined")
    return spark.read.parquet(f"{out}/quarantined")


QUARANTINE_INCOMPLETE_RECORDS_SQL = (
    "SELECT *, concat_ws(',', " + ", ".join(f"CASE WHEN NOT {present(c)} THEN '{c}' END" for c in REQUIRED_COLUMNS)
    + f") AS failed_columns FROM {TYPED_DELTA} WHERE NOT ({COMPLETE})"
)


def stale_update_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete delta winners that would replace a catalog product with an older version of it."""
    base = inputs.current(spark, tables_dir)
    delta = segment.require_complete(inputs.typed_delta(spark, tables_dir))
    winners = delta.filter(F.col("code").isNotNull()).groupBy("code").agg(F.max("last_updated_t").alias("delta_t"))
    snap = base.filter(F.col("code").isNotNull()).groupBy("code").agg(F.max("last_updated_t").alias("snapshot_t"))
    return winners.join(snap, "code").filter(F.col("delta_t") < F.col("snapshot_t")).select("code", "delta_t", "snapshot_t")


STALE_UPDATE_DETECTION_SQL = f"""
SELECT d.code, d.delta_t, s.snapshot_t FROM
 (SELECT code, max(last_updated_t) AS delta_t FROM {TYPED_DELTA} WHERE code IS NOT NULL AND {COMPLETE} GROUP BY code) d
 JOIN (SELECT code, max(last_updated_t) AS snapshot_t FROM {CUR_ROWS} WHERE code IS NOT NULL GROUP BY code) s
 ON d.code = s.code WHERE d.delta_t < s.snapshot_t
"""
