"""Streaming jobs over landed product records.

Results depend on the landing times of the records alone.  They are the same whether each landing gets its own
trigger, several wait for one, one is split over two, or an old one arrives after a newer one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snapcat.functions.json_records import record_field
from snapcat.functions.time import epoch_to_timestamp
from snapcat.operators import merge, segment
from snapcat.plans import jobs
from snapcat.sinks import fs
from snapcat.sources import records as rec
from snapcat.sources.snapshots import SUCCESS, VersionSuperseded, publish_snapshot, read_version, root_version
from snapcat.spec import CATALOG_COLUMNS, CATALOG_DDL, CHOCOLATES_FR, CatalogSpec

LANDING_SCHEMA = "run_id bigint, landed_at timestamp, record string"
DAY_SECONDS = 86400


def landing_stream(spark: SparkSession, landing_dir: str, layout: str = "tables") -> DataFrame:
    """Landed records as a stream of (run_id, landed_at, record).

    ``layout="tables"``: Parquet files with those columns under ``<landing_dir>/<landing>/``.
    ``layout="runs"``: JSON Lines as ``land_records`` writes them, landed when their file was written.
    """
    if layout == "tables":
        return spark.readStream.schema(LANDING_SCHEMA).parquet(f"{landing_dir.rstrip('/')}/*")
    if layout != "runs":
        raise ValueError(f"unknown layout {layout!r}; use 'tables' or 'runs'")
    lines = spark.readStream.schema("value string, run_id bigint").text(landing_dir)
    return lines.select("run_id", F.col("_metadata.file_modification_time").alias("landed_at"),
                        F.col("value").alias("record"))


def _one_time_per_run(batch: DataFrame) -> DataFrame:
    """Give all files of a run the time of its first one, as they are one landing."""
    times = batch.groupBy(F.col("run_id").alias("_run")).agg(F.min("landed_at").alias("_first"))
    return batch.join(times, F.col("run_id").eqNullSafe(F.col("_run"))).select(
        "run_id", F.col("_first").alias("landed_at"), "record")


def _start(spark: SparkSession, landing_dir: str, layout: str, checkpoint: str, once: bool, per_batch, wait: bool = True):
    """Run ``per_batch`` on every micro-batch of the landing, once over all that waits or until stopped."""
    def run(batch: DataFrame, batch_id: int) -> None:
        per_batch(_one_time_per_run(batch) if layout == "runs" else batch, batch_id)

    writer = (landing_stream(spark, landing_dir, layout).writeStream.foreachBatch(run)
              .option("checkpointLocation", checkpoint))
    return _started(writer, once, wait)


def _started(writer: DataStreamWriter, once: bool, wait: bool = True) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if once else writer).start()
    if once and wait:
        query.awaitTermination()
    return query


def stage_landing(spark: SparkSession, landing_dir: str, delta_dir: str, checkpoint: str, watermark: int,
                  once: bool = True, quarantine_dir: str | None = None, layout: str = "tables"):
    """Append flattened records changed at or after ``watermark`` to the delta (Parquet).

    Every landed row is staged once, repeated lines included.  Each
    micro-batch writes its rows under ``batch_id=<id>`` and replaces an earlier
    attempt of the same batch, so together with the checkpoint a restart never
    loses or repeats a row.  Rows that are not JSON objects go to
    ``quarantine_dir`` the same way.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        with rec.parsed_landing(batch) as (objects, rejected):
            jobs.staged_rows(objects, watermark).write.mode("overwrite").parquet(f"{delta_dir}/batch_id={batch_id}")
            if quarantine_dir:
                rejected.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    return _start(spark, landing_dir, layout, checkpoint, once, per_batch)


def read_staged(spark: SparkSession, delta_dir: str) -> DataFrame:
    """The delta written by ``stage_landing``, all batches (no rows before the first batch)."""
    if not fs.exists(spark, delta_dir):
        return spark.createDataFrame([], CATALOG_DDL)
    return spark.read.parquet(delta_dir).drop("batch_id")


VERSION_SCHEMA = "code string, last_updated_t bigint, first_landed_at timestamp"


def dedupe_landing(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, once: bool = True,
                   layout: str = "tables"):
    """Keep the first arrival of each product version (code, update time); read with ``read_first_arrivals``.

    Each micro-batch writes the earliest landing time of every version it holds under its batch id, replacing any
    earlier attempt of the same batch.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        versions = rec.json_objects(batch).select(
            record_field(rec.PARSED, "code").alias("code"),
            record_field(rec.PARSED, "last_updated_t").alias("last_updated_t"), "landed_at")
        _first_arrivals(versions.dropna(subset=["code", "last_updated_t"]), "landed_at").write.mode("overwrite").parquet(
            f"{out_dir}/batch_id={batch_id}")

    return _start(spark, landing_dir, layout, checkpoint, once, per_batch)


def _first_arrivals(versions: DataFrame, time: str) -> DataFrame:
    return versions.groupBy("code", "last_updated_t").agg(F.min(time).alias("first_landed_at"))


def read_first_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per product version written by ``dedupe_landing`` (no rows before the first batch)."""
    if not fs.exists(spark, out_dir):
        return spark.createDataFrame([], VERSION_SCHEMA)
    return _first_arrivals(spark.read.parquet(out_dir), "first_landed_at")


def change_counts_by_hour(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, once: bool = True,
                          layout: str = "tables"):
    """Count landed changes by landing and update time; ``read_change_counts`` sums them up by hour.

    Each micro-batch writes its counts under its batch id, replacing any earlier attempt of the same batch, so a batch
    replayed after a restart is never counted twice.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        times = rec.json_objects(batch).select("landed_at", record_field(rec.PARSED, "last_updated_t").alias("t"))
        (times.filter("t is not null").groupBy("landed_at", "t").agg(F.count(F.lit(1)).alias("records"))
         .write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}"))

    return _start(spark, landing_dir, layout, checkpoint, once, per_batch)


def read_change_counts(spark: SparkSession, out_dir: str, delay_seconds: int = DAY_SECONDS) -> DataFrame:
    """Changes per UTC hour of update time, without records that arrived too late (no rows before the first batch).

    A landing's watermark is the largest update time of all earlier landings minus ``delay_seconds``; its records
    below the watermark are left out.  Lateness is judged per record, which Spark's windowed watermark does not do: it
    drops a record only once its whole window has closed.
    """
    if not fs.exists(spark, out_dir):
        return spark.createDataFrame([], "window_start timestamp, records bigint")
    counts = spark.read.parquet(out_dir)
    # One row per landing, so the single window stays small however many records there are.
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    marks = counts.groupBy("landed_at").agg(F.max("t").alias("latest")).select(
        F.col("landed_at").alias("_at"), (F.max("latest").over(earlier) - delay_seconds).alias("watermark"))
    kept = counts.join(marks, F.col("landed_at").eqNullSafe(F.col("_at"))).filter("watermark is null or t >= watermark")
    return (kept.groupBy((F.floor(F.col("t") / 3600) * 3600).alias("hour")).agg(F.sum("records").alias("records"))
            .select(epoch_to_timestamp("hour").alias("window_start"), "records"))


def quarantine_landing(spark: SparkSession, landing_dir: str, quarantine_dir: str, checkpoint: str, once: bool = True,
                       layout: str = "tables", wait: bool = True):
    """Keep the landed rows that are not JSON objects under ``batch_id=<id>``, each once however often the stream restarts."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rec.not_json_objects(batch).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")

    return _start(spark, landing_dir, layout, checkpoint, once, per_batch, wait)


#: Keeps the state of a stream on the executors' disks, so it may outgrow their memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
               "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Settings that hold for a stream started inside the ``with`` block, which keeps them."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def changed_winners(landed: DataFrame, watermark: int, spec: CatalogSpec = CHOCOLATES_FR) -> DataFrame:
    """The newest complete record of each code, whenever it changes, from a stream of (landed_at, record).

    Of all records of a code that the stream has seen, the latest landing wins, then the newest update.  The winners are the
    stream's state.  Every winner is marked with the time of the micro-batch that brought it, which a restart repeats, so a batch
    gives only the codes whose winner it changed: an older or repeated record gives nothing.
    """
    batch = -F.unix_millis(F.current_timestamp())  # of equal records the earlier one stays
    records = rec.read_records(landed, keep=("landed_at",))
    flat = rec.flatten_records(segment.changed_since(records, watermark), keep=("landed_at",))
    seen = segment.require_complete(flat, spec.required).withColumn("_batch", batch)
    newest = merge.newest_per_key(seen, columns=("landed_at", *CATALOG_COLUMNS, "_batch"), first=("landed_at",))
    return newest.filter(F.col("_batch") == batch).drop("_batch")


def continuous_refresh(spark: SparkSession, landing_dir: str, root: str, checkpoint: str, watermark: int,
                       spec: CatalogSpec = CHOCOLATES_FR, keep: int | None = 2, once: bool = True,
                       quarantine_dir: str | None = None, layout: str = "tables"):
    """Keep the catalog current: the changes of every micro-batch of landings are upserted and committed as a new version.

    The watermark stays fixed at the version the stream started from.  A batch applies only codes whose newest record it
    changed (see ``changed_winners``), so what other jobs published since then stays: a product they removed or edited comes back
    only with a new landing of it.  A version is numbered by the latest landing time among its changes, or one past the current version if that is
    not lower.  The number is noted in the checkpoint before the commit, so a batch replayed after its version was
    committed is not applied again.  With ``layout="runs"``, landings are ordered by their run number.  Rows that are not JSON
    objects go to ``quarantine_dir`` through a stream of their own.
    """
    name = spec.name

    def per_batch(changes: DataFrame, batch_id: int) -> None:
        folder = fs.fresh_dir(spark, "changes")
        changes.write.parquet(folder)  # also of a batch applied before: reading all changes is what saves the stream's state
        notes = f"{checkpoint.rstrip('/')}/published/{batch_id}"
        noted = [e.name for e in fs.list_dir(spark, notes)]
        if any(fs.exists(spark, f"{root.rstrip('/')}/{name}_{v}/{SUCCESS}") for v in noted):
            fs.delete_tree(spark, folder)
            return
        winners = spark.read.schema(changes.schema).parquet(folder)
        latest = winners.agg(F.max(F.unix_seconds("landed_at"))).first()[0] or 0
        while True:
            parent = root_version(spark, root, name)[0]
            version = max(latest, parent + 1)
            if str(version) not in noted:
                fs.touch(spark, f"{notes}/{version}")
                noted.append(str(version))
            try:
                publish_snapshot(merge.upsert(read_version(spark, root, name), winners), root, name, version, keep=keep,
                                 replace_partial=True, parent=parent)
                break
            except VersionSuperseded:  # another job published meanwhile: merge into its version
                continue
        fs.delete_tree(spark, folder)

    beside = None
    if quarantine_dir:
        beside = quarantine_landing(spark, landing_dir, quarantine_dir, f"{checkpoint.rstrip('/')}/quarantine", once, layout,
                                    wait=False)
    landed = landing_stream(spark, landing_dir, layout)
    if layout == "runs":
        landed = landed.withColumn("landed_at", F.timestamp_seconds("run_id"))
    with _session_settings(spark, STATE_STORE):
        writer = (changed_winners(landed, watermark, spec).writeStream.outputMode("update").foreachBatch(per_batch)
                  .option("checkpointLocation", f"{checkpoint.rstrip('/')}/refresh"))
        query = _started(writer, once)
    if beside and once:
        beside.awaitTermination()
    return query
