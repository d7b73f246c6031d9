"""Landing fetched product records as JSON Lines, one directory per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.sources import records as rec


def land_records(records: DataFrame, path: str, run_column: str = "run_id", replace: str = "all",
                 quarantine_path: str | None = None) -> None:
    """Write JSON-object records as JSON Lines under ``<path>/<run_column>=<run>/``.

    Each record is re-serialized compactly from its parsed form, so a
    pretty-printed object becomes one line with the same keys and values and
    non-ASCII text is kept as UTF-8.  ``replace="all"`` replaces the previous
    landing; ``replace="runs"`` replaces only the runs being written.  Rows
    that are not JSON objects go to ``quarantine_path`` when given, from the
    same parse.  Executors write in parallel; nothing passes through the driver.
    """
    def write(objects: DataFrame) -> None:
        lines = objects.select(run_column, F.to_json(F.col(rec.PARSED)).alias("value"))
        # Rebalance by run so each run's files come from few tasks, while AQE still
        # splits a run that holds a large share of the records.
        writer = lines.hint("rebalance", run_column).write.mode("overwrite").partitionBy(run_column)
        if replace == "runs":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.text(path)

    if not quarantine_path:
        write(rec.json_objects(records))
        return
    with rec.parsed_landing(records) as (objects, rejected):
        write(objects)
        rejected.write.mode("overwrite").parquet(quarantine_path)


def read_landing(spark: SparkSession, path: str, run_column: str = "run_id") -> DataFrame:
    """Read a JSON Lines landing back as (run, record text); the file splits across tasks.

    A landing with no run folder yet (nothing landed) reads as no rows.
    """
    from snapcat.sinks import fs

    if not any(e.is_dir and e.name.startswith(f"{run_column}=") for e in fs.list_dir(spark, path)):
        return spark.createDataFrame([], f"{run_column} bigint, record string")
    df = spark.read.option("basePath", path).text(f"{path}/{run_column}=*")
    return df.select(F.col(run_column).cast("bigint").alias(run_column), F.col("value").alias("record"))
