"""Round trips through files: flat text tables, JSON Lines landings and a landing replay."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from snapcat.plans import inputs, jobs
from snapcat.sinks import fs
from snapcat.sinks.landing import land_records as write_landing
from snapcat.sinks.landing import read_landing
from snapcat.sources.delimited import read_csv_table, write_csv_table
from snapcat.sources.snapshots import SUCCESS, publish_snapshot, read_committed
from snapcat.spec import CHOCOLATES_FR


# Per-step merge counts, written next to a replayed version after its commit.
REPORT = "_REPORT.json"


def write_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current version as comma-separated parts with headers and read it back."""
    path = fs.fresh_dir(spark, "csv") + "/current"
    write_csv_table(inputs.current(spark, tables_dir), path)
    return read_csv_table(spark, path)


def land_records_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land JSON-object records as JSON Lines per run, replacing any previous landing, and read them back."""
    path = fs.fresh_dir(spark, "landing") + "/records"
    landed = inputs.landed(spark, tables_dir)
    write_landing(landed, path, quarantine_path=path + "_quarantine")
    return read_landing(spark, path)


def replay_versions(spark: SparkSession, base: DataFrame, landed: DataFrame, watermark: int, root: str,
                    spec=CHOCOLATES_FR, keep: int | None = None) -> list[tuple[int, int, int, int, int]]:
    """Apply each landing, in landing order, as its own refresh on the previous result.

    Step k takes the JSON-object records of the k-th distinct landing time
    with update times at or after the previous step's watermark, and is published
    as committed version ``<name>_<landing epoch>``; that epoch is also the next
    watermark.  A further landing within the same second takes the next free
    number.  Each step reads the previous step back from its committed
    directory, so no lineage builds up across steps.  Each step's counts are
    stored next to its version, so a replay stopped part-way resumes: steps
    already committed are read back instead of recomputed.  Returns one
    (version, rows_after, inserted, updated, untouched) tuple per step.
    """
    # One value per landing (a handful per day), not per record.
    times = [r[0] for r in landed.select(F.unix_micros("landed_at").alias("t")).filter("t is not null")
             .distinct().orderBy("t").collect()]
    prev = base
    w = watermark
    out = []
    for micros in times:
        t = micros // 1_000_000
        version = max(t, out[-1][0] + 1) if out else t
        target = f"{root.rstrip('/')}/{spec.name}_{version}"
        if fs.exists(spark, f"{target}/{SUCCESS}") and fs.exists(spark, f"{target}/{REPORT}"):
            counts = json.loads(fs.read_text(spark, f"{target}/{REPORT}"))
        else:
            batch = landed.filter(F.col("landed_at") == F.timestamp_micros(F.lit(micros)))
            delta = jobs.staged_rows(batch, w)
            winners = jobs.materialized_winners(delta, spec)
            counts = asdict(jobs.merge_counts(prev, delta, spec, winners))
            target = publish_snapshot(jobs.applied_rows(prev, delta, spec, winners), root, spec.name, version, keep=keep,
                                      replace_partial=True)
            fs.write_text(spark, f"{target}/{REPORT}", json.dumps(counts))
        out.append((version, counts["rows_after"], counts["inserted"], counts["updated"], counts["untouched"]))
        prev = read_committed(spark, target)
        w = t
    return out


def replay_catalog_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the catalog history landing by landing, publishing every step; one row of counts per step."""
    root = fs.fresh_dir(spark, "replay")
    base, w = inputs.current_with_watermark(spark, tables_dir)
    steps = replay_versions(spark, base, inputs.landed(spark, tables_dir), w, root)
    schema = "version bigint, rows_after bigint, inserted bigint, updated bigint, untouched bigint"
    return spark.createDataFrame(steps, schema)


