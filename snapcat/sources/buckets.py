"""Folders whose rows are written in buckets by key, so that joins between them need no shuffle.

Spark keeps the layout of bucketed files in its catalog of tables.  Here it is kept beside the files, in ``_BUCKETS``, and a
table stands in the catalog only while a folder is written or opened, so folders can come and go like any others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from snapcat.sinks import fs

LAYOUT = "_BUCKETS"


def write_buckets(df: DataFrame, path: str, buckets: int, key: str = "code") -> None:
    """Write rows to a new folder as Parquet, one sorted file for each of ``buckets`` parts of the keys.

    A bucket is written, and later joined, by one task: choose their number for the size that the table will grow to, and
    use them for tables with few rows a key.  Folders join without a shuffle if they have the same number.
    """
    table = f"writing_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    df.sparkSession.sql(f"DROP TABLE {table}")  # leaves the files
    fs.commit_text(df.sparkSession, f"{path}/{LAYOUT}", f"{buckets} {key}")


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """Number of buckets of a folder, or None if it has none."""
    layout = f"{path}/{LAYOUT}"
    return int(fs.read_text(spark, layout).split()[0]) if fs.exists(spark, layout) else None


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a folder that ``write_buckets`` made."""
    buckets, key = fs.read_text(spark, f"{path}/{LAYOUT}").split(" ", 1)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    table, place = f"reading_{uuid.uuid4().hex}", fs.qualify(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet "
              f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{place}'")
    rows = spark.table(table)
    rows.schema  # resolved now, so the rows no longer need the table's name
    spark.sql(f"DROP TABLE {table}")
    return rows
