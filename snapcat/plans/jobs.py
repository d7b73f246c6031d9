"""End-to-end catalog jobs: bootstrap from the dump, stage changes, apply them, refresh.

Transformations (``*_rows``) take DataFrames and run no action; the jobs around
them resolve the current version, write, commit and report.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from snapcat.operators import merge, segment
from snapcat.plans import inputs
from snapcat.plans.sqlparts import (
    COLS, COMPLETE, CUR_ROWS, FLAT_FIELDS, NEWEST_ORDER, NON_NULL, OBJECTS, TYPED_DELTA, WATERMARK, typed,
)
from snapcat.plans.reads import REQUIRE_NON_BLANK_SQL, SEGMENT_SQL
from snapcat.sinks import fs
from snapcat.sources import records as rec
from snapcat.sources.csv_catalog import read_csv_version, write_csv_version
from snapcat.sources.delimited import read_csv_table, type_catalog_text, write_csv_table
from snapcat.sources.buckets import bucket_count
from snapcat.sources.snapshots import (
    VersionSuperseded, committed_data, publish_snapshot, read_committed, read_version, root_version,
)
from snapcat.spec import CATALOG_COLUMNS, CHOCOLATES_FR, RECORD_KEYS, CatalogSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeCounts:
    rows_before: int
    inserted: int
    updated: int
    untouched: int
    rows_after: int
    net_change: int


# ---------------------------------------------------------------- transformations

def bootstrap_rows(dump: DataFrame, spec: CatalogSpec = CHOCOLATES_FR) -> DataFrame:
    """Dump text to first-catalog rows: segment, completeness on text, typing, completeness on types.

    One narrow stage: filters and projections only, no shuffle.
    """
    seg = segment.filter_segment(dump, spec)
    filled = segment.require_non_blank(seg, spec.required)
    typed = type_catalog_text(filled)
    return segment.require_non_null(typed, spec.required)


def staged_rows(landed: DataFrame, watermark: int) -> DataFrame:
    """Landed JSON records changed at or after the watermark, in the flat catalog shape."""
    records = rec.read_records(landed, keep=())
    return rec.flatten_records(segment.changed_since(records, watermark))


def refresh_winners(delta: DataFrame, spec: CatalogSpec = CHOCOLATES_FR) -> DataFrame:
    """Complete delta rows reduced to the newest row per code."""
    return merge.newest_per_key(segment.require_complete(delta, spec.required), key=spec.key, order=spec.change_column)


def applied_rows(base: DataFrame, delta: DataFrame, spec: CatalogSpec = CHOCOLATES_FR,
                 winners: DataFrame | None = None) -> DataFrame:
    """The next catalog: the base with the delta's complete newest rows upserted."""
    w = winners if winners is not None else refresh_winners(delta, spec)
    return merge.upsert(base, w, key=spec.key)


def materialized_winners(delta: DataFrame, spec: CatalogSpec = CHOCOLATES_FR) -> DataFrame:
    """Newest complete row per code, computed once and checkpointed.

    The winners feed both sides of the upsert (their keys for the anti join,
    their rows for the union) and the merge counts; checkpointing them into
    the session's checkpoint folder parses the delta once and cuts its lineage,
    so a lost executor recomputes from the checkpoint, not from the landing.
    """
    fs.scratch_root(delta.sparkSession)
    return refresh_winners(delta, spec).checkpoint(eager=True)


def merge_counts(base: DataFrame, delta: DataFrame, spec: CatalogSpec = CHOCOLATES_FR,
                 winners: DataFrame | None = None) -> MergeCounts:
    """Counts of applying a delta (one small aggregation job)."""
    if winners is not None:
        keys = winners.select(spec.key)
    else:
        keys = (segment.require_complete(delta, spec.required).filter(F.col(spec.key).isNotNull())
                .select(spec.key).distinct())
    row = merge.merge_report(base, keys, spec.key).first()
    return MergeCounts(**row.asDict())


# ---------------------------------------------------------------- jobs with side effects

def run_bootstrap(spark: SparkSession, dump: DataFrame, root: str, as_of: int,
                  spec: CatalogSpec = CHOCOLATES_FR, fmt: str = "parquet", buckets: int | None = None) -> str:
    """Publish the first catalog version ``<name>_<as_of>`` cut from the dump.

    With ``buckets``, it and the versions that follow it are laid out by code, so versions are joined without a shuffle.
    """
    return publish_snapshot(bootstrap_rows(dump, spec), root, spec.name, as_of, fmt=fmt, buckets=buckets)


def run_bootstrap_all(spark: SparkSession, dump: DataFrame, root: str, as_of: int, specs: Sequence[CatalogSpec]) -> list[str]:
    """Publish the first version of many catalogs, all cut in one scan of the dump."""
    required = tuple(dict.fromkeys(c for spec in specs for c in spec.required))
    if any(set(spec.required) != set(required) for spec in specs):
        raise ValueError("catalogs cut together must require the same columns")
    filled = segment.require_non_blank(segment.with_segments(dump, specs), required)
    work = fs.fresh_dir(spark, "segments")
    rows = segment.require_non_null(type_catalog_text(filled, keep=("segment",)), required)
    rows.write.partitionBy("segment").parquet(work)
    cut = spark.read.schema(rows.schema).parquet(work)
    published = [publish_snapshot(cut.filter(F.col("segment") == spec.name).drop("segment"), root, spec.name, as_of)
                 for spec in specs]
    fs.delete_tree(spark, work)
    return published


def run_rebootstrap(spark: SparkSession, dump: DataFrame, taken_at: int, root: str, as_of: int,
                    spec: CatalogSpec = CHOCOLATES_FR, base: DataFrame | None = None) -> str:
    """Rebuild the catalog from a dump taken at ``taken_at`` and publish it as version ``<name>_<as_of>``.

    Current rows changed since then stay as they are.  All other products come from the dump, so products that it no
    longer has in the segment disappear.  The current version is read from ``root`` unless ``base`` gives its rows.
    """
    if base is None:
        base = read_version(spark, root, spec.name)
    later = base.filter(F.col(spec.change_column) >= taken_at)
    fresh = merge.newest_per_key(bootstrap_rows(dump, spec), spec.key, spec.change_column)
    rows = later.unionByName(fresh.join(later.select(spec.key), spec.key, "left_anti"))
    return publish_snapshot(rows, root, spec.name, as_of, keep=None)


def run_stage(spark: SparkSession, landed: DataFrame, root: str, delta_path: str,
              spec: CatalogSpec = CHOCOLATES_FR, quarantine_path: str | None = None) -> int:
    """Stage landed records changed since the current committed version as delimited text.

    The watermark is resolved from committed directories only.  Rows that are
    not JSON objects go to ``quarantine_path`` when given.  Returns the watermark.
    """
    w, _ = root_version(spark, root, spec.name)
    write_stage(landed, w, delta_path, quarantine_path)
    return w


def write_stage(landed: DataFrame, watermark: int, delta_path: str, quarantine_path: str | None = None) -> None:
    """Write the staged delta as delimited text and, when asked, the rows that are not JSON objects.

    One parse feeds both outputs.
    """
    with rec.parsed_landing(landed) as (objects, rejected):
        write_csv_table(staged_rows(objects, watermark), delta_path)
        if quarantine_path:
            rejected.write.mode("overwrite").parquet(quarantine_path)


def run_apply(spark: SparkSession, delta: DataFrame, root: str, as_of: int,
              spec: CatalogSpec = CHOCOLATES_FR, fmt: str = "parquet", keep: int = 2,
              replace_partial: bool = False, base: DataFrame | None = None) -> tuple[str, MergeCounts]:
    """Upsert a typed delta into the current version and publish ``<name>_<as_of>``.

    The current version is read from ``root`` unless ``base`` gives its rows
    (a catalog kept as a table).  The previous version stays readable until
    the new one is committed; only then are versions beyond the newest
    ``keep`` retired.  If another job publishes in the meantime, the delta is merged
    again into what that job published, so neither's rows are lost.
    """
    winners = materialized_winners(delta, spec)

    def merged(rows: DataFrame, source: str, parent: int | None, replace: bool,
               buckets: int | None = None) -> tuple[str, MergeCounts]:
        counts = merge_counts(rows, delta, spec, winners)
        log.info("merge into %s: %s", source, counts)
        return publish_snapshot(applied_rows(rows, delta, spec, winners), root, spec.name, as_of, keep=keep, fmt=fmt,
                                replace_partial=replace, parent=parent, buckets=buckets), counts

    if base is not None:
        return merged(base, "the given rows", None, replace_partial)
    while True:
        parent, directory = root_version(spark, root, spec.name)
        current = f"{root.rstrip('/')}/{directory}"
        try:
            return merged(read_committed(spark, current, fmt), directory, parent, replace_partial,
                          bucket_count(spark, committed_data(spark, current)))
        except VersionSuperseded as other:  # each turn follows a version of another job, so there is always progress
            log.warning("merging again: %s", other)
            replace_partial = True


def run_refresh(spark: SparkSession, landed: DataFrame, root: str, as_of: int,
                spec: CatalogSpec = CHOCOLATES_FR, fmt: str = "parquet", keep: int = 2,
                replace_partial: bool = True, quarantine_path: str | None = None,
                base: DataFrame | None = None, watermark: int | None = None) -> tuple[str, MergeCounts]:
    """The whole refresh in one application: changed records, completeness, newest per code, upsert.

    Restartable: a directory left without ``_SUCCESS`` by a stopped attempt is
    never read as a version, and the rerun commits a new attempt beside the
    stopped one; a committed version with the same ``as_of`` makes the rerun
    fail without changing anything.
    """
    w = watermark if watermark is not None else root_version(spark, root, spec.name)[0]
    with rec.parsed_landing(landed) as (objects, rejected):
        if quarantine_path:
            rejected.write.mode("overwrite").parquet(quarantine_path)
        return run_apply(spark, staged_rows(objects, w), root, as_of, spec, fmt, keep, replace_partial, base)


def run_refresh_csv(spark: SparkSession, delta: DataFrame, root: str, as_of: int,
                    spec: CatalogSpec = CHOCOLATES_FR) -> tuple[str, int, int]:
    """Keep a catalog of comma-separated version directories current in place.

    The typed ``delta`` (an empty text counts as missing) is upserted into the newest version, and the result becomes the
    version directory ``<name>_<as_of>`` in the same format.  Returns it and the rows before and after, which are counted
    while the base is read and the result written.
    """
    _, directory = root_version(spark, root, spec.name)
    current, target = (f"{root.rstrip('/')}/{d}" for d in (directory, f"{spec.name}_{int(as_of)}"))
    before, after = Observation("before"), Observation("after")
    base = read_csv_version(spark, current).observe(before, F.count(F.lit(1)).alias("rows"))
    rows = merge.upsert(base, materialized_winners(delta, spec), key=spec.key)
    write_csv_version(rows.observe(after, F.count(F.lit(1)).alias("rows")), target, like=current)
    return target, before.get["rows"], after.get["rows"]


# ---------------------------------------------------------------- jobs over the catalog tables

def bootstrap_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut the first catalog version from the dump into a fresh catalog root and read it back."""
    root = fs.fresh_dir(spark, "bootstrap")
    run_bootstrap(spark, inputs.raw_dump(spark, tables_dir), root, int(time.time()))
    return read_version(spark, root, CHOCOLATES_FR.name)


BOOTSTRAP_CATALOG_SQL = (
    f"SELECT * FROM (SELECT {', '.join(typed(c) for c in CATALOG_COLUMNS)} FROM ({REQUIRE_NON_BLANK_SQL} AND {SEGMENT_SQL})) "
    f"WHERE {NON_NULL}"
)


def rebootstrap_catalog(spark: SparkSession, tables_dir: str, taken_at: int = 1704190000) -> DataFrame:
    """Rebuild the current version from the dump without losing later edits, publish it and read it back."""
    base, w = inputs.current_with_watermark(spark, tables_dir)
    root = fs.fresh_dir(spark, "catalog")
    return read_committed(spark, run_rebootstrap(
        spark, inputs.raw_dump(spark, tables_dir), taken_at, root, _publish_time(w), base=base))


REBOOTSTRAP_CATALOG_SQL = f"""
WITH later AS (SELECT * FROM {CUR_ROWS} WHERE last_updated_t >= 1704190000)
SELECT * FROM later UNION ALL SELECT {COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY {NEWEST_ORDER}) AS rn FROM ({BOOTSTRAP_CATALOG_SQL}))
WHERE rn = 1 AND code NOT IN (SELECT code FROM later WHERE code IS NOT NULL)
"""


def stage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records changed since the current version, flat, staged as text and read back typed."""
    w = inputs.watermark(spark, tables_dir)
    out = fs.fresh_dir(spark, "staged")
    write_stage(inputs.landed(spark, tables_dir), w, f"{out}/delta", f"{out}/quarantine")
    return read_csv_table(spark, f"{out}/delta")


STAGE_CHANGES_SQL = f"SELECT * FROM (SELECT {FLAT_FIELDS} FROM {OBJECTS}) WHERE last_updated_t >= {WATERMARK}"


def _publish_time(watermark: int) -> int:
    """A version number for a new publish: the current time, and always past the watermark."""
    return max(int(time.time()), watermark + 1)


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the complete staged delta into the current version and publish the next version.

    The current version comes from the snapshot table; the new version is
    committed under a fresh catalog root, the merge counts are logged, and
    the published rows are read back.
    """
    base, w = inputs.current_with_watermark(spark, tables_dir)
    root = fs.fresh_dir(spark, "catalog")
    target, _ = run_apply(spark, inputs.typed_delta(spark, tables_dir), root, _publish_time(w), base=base)
    return read_committed(spark, target)


def recovered_updates(landed: DataFrame, base: DataFrame, watermark: int, spec: CatalogSpec = CHOCOLATES_FR) -> DataFrame:
    """Landed updates that a refresh skips as older than the watermark, though the base has an older state or none.

    One row for each such code, its newest complete one, with the update time that the base has (``catalog_t``).
    """
    t = F.col(spec.change_column)
    late = rec.flatten_records(rec.read_records(landed, keep=()).filter(t < watermark))
    known = base.groupBy(spec.key).agg(F.max(t).alias("catalog_t"))
    return (refresh_winners(late, spec).join(known, spec.key, "left")
            .filter(F.col("catalog_t").isNull() | (F.col("catalog_t") < t)).select(*CATALOG_COLUMNS, "catalog_t"))


def recover_skipped_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the landed updates that every refresh skips and publish a version that has them."""
    base, w = inputs.current_with_watermark(spark, tables_dir)
    fs.scratch_root(spark)
    found = recovered_updates(inputs.landed(spark, tables_dir), base, w).checkpoint()
    publish_snapshot(merge.upsert(base, found), fs.fresh_dir(spark, "catalog"), CHOCOLATES_FR.name, _publish_time(w))
    return found


RECOVER_SKIPPED_UPDATES_SQL = f"""
SELECT w.*, c.catalog_t FROM (SELECT {COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY {NEWEST_ORDER}) AS rn
  FROM (SELECT {FLAT_FIELDS} FROM {OBJECTS}) WHERE last_updated_t < {WATERMARK} AND {COMPLETE}) WHERE rn = 1) w
LEFT JOIN (SELECT code, max(last_updated_t) AS catalog_t FROM {CUR_ROWS} GROUP BY code) c ON w.code = c.code
WHERE c.catalog_t IS NULL OR c.catalog_t < w.last_updated_t
"""


def _apply_sql(delta: str) -> str:
    winners = (f"(SELECT {COLS} FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY {NEWEST_ORDER}) AS rn "
               f"FROM {delta} WHERE code IS NOT NULL AND {COMPLETE}) WHERE rn = 1)")
    return (f"SELECT * FROM {CUR_ROWS} b WHERE b.code IS NULL OR b.code NOT IN (SELECT code FROM {winners}) "
            f"UNION ALL SELECT * FROM {winners}")


APPLY_CHANGES_SQL = _apply_sql(TYPED_DELTA)


def refresh_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole refresh from the landing in one job, published as the next version.

    Records that are not JSON objects go to a quarantine folder; the new
    version is committed under a fresh catalog root and read back.
    """
    base, w = inputs.current_with_watermark(spark, tables_dir)
    root = fs.fresh_dir(spark, "catalog")
    target, _ = run_refresh(spark, inputs.landed(spark, tables_dir), root, _publish_time(w),
                            quarantine_path=f"{root}_quarantine", base=base, watermark=w)
    return read_committed(spark, target)


REFRESH_CATALOG_SQL = _apply_sql(f"(SELECT * FROM (SELECT {FLAT_FIELDS} FROM {OBJECTS}) WHERE last_updated_t >= {WATERMARK})")



def run_land_feed(spark: SparkSession, pages: DataFrame, landing_path: str, report_path: str) -> None:
    """Land the products of complete fetch runs as JSON Lines and report incomplete runs.

    Each complete run replaces only its own previous landing (dynamic
    partition overwrite); an incomplete run lands nothing and is written to
    the report with its missing pages.
    """
    from snapcat.operators import feed as feed_ops
    from snapcat.sinks.landing import land_records

    land_records(feed_ops.landed_products(pages).select("run_id", "record"), landing_path, replace="runs")
    feed_ops.missing_pages(pages).write.mode("overwrite").parquet(report_path)


def run_quarantine(delta: DataFrame, accepted_path: str, quarantine_path: str,
                   spec: CatalogSpec = CHOCOLATES_FR) -> None:
    """Write complete typed delta rows and incomplete ones (with what they lack) apart."""
    segment.require_complete(delta, spec.required).write.mode("overwrite").parquet(accepted_path)
    (delta.filter(~segment.complete_condition(spec.required))
     .withColumn("failed_columns", segment.missing_columns(spec.required))
     .write.mode("overwrite").parquet(quarantine_path))


def run_fetch(spark: SparkSession, searches: DataFrame, options: dict, landing_path: str, report_path: str,
              parallelism: int = 8, spec: CatalogSpec = CHOCOLATES_FR, **transport) -> None:
    """Fetch every search's pages and land the complete runs as JSON Lines, one folder per run.

    ``searches`` holds (run_id, category_tag, country_tag); ``options`` has
    the service's ``endpoint``, parameters (``param.*``), retries and request rate.  Unless
    ``param.fields`` says otherwise, only the fields that the catalog uses are asked for.  Pages are fetched by executors; a run with a page still unanswered
    after the retries lands nothing and is reported with its missing pages.
    Each landed run replaces only its own previous landing.
    """
    from snapcat.plans.live import land_complete
    from snapcat.sinks.landing import land_records
    from snapcat.sources.paged import fetch_runs

    fields = ",".join(RECORD_KEYS.get(c, c) for c in spec.search_fields)
    pages = fetch_runs(searches, {"param.fields": fields, **options}, parallelism, **transport)
    land_records(land_complete(pages).select("run_id", "record"), landing_path, replace="runs")
    (pages.filter(~F.col("answered")).groupBy("run_id")
     .agg(F.sort_array(F.collect_list("page")).alias("missing_pages"))
     .write.mode("overwrite").parquet(report_path))
