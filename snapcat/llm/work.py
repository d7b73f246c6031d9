"""Shared steps of the operators: work tables in the session's shared folder, and Arrow helpers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from snapcat.sinks.fs import fresh_dir

#: Spark then removes the shuffle files of a query when it ends, not when the driver happens to collect its garbage.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs a reread and not the
    steps before.  Shuffle files of the steps before are removed at once, so that disks hold those of one step at a
    time.  The folder's files are left to its owner's retention rules.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def with_id(docs: DataFrame, id_col: str, others: str) -> StructType:
    """Schema of a result that has the ids of ``docs``, of whatever type, as ``id`` and then other columns."""
    return StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(others).fields])


def map_batches(df: DataFrame, make: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """Apply a function of one Arrow batch, yielding batches, to all rows where they are."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield from make(batch)
        release_memory()

    return df.mapInArrow(run, schema)


def release_memory() -> None:
    """Give what a finished task has freed back to the system, as Spark keeps its Python process for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def lists(values, offsets) -> pa.Array:
    """A list column from its flat values and the places where each row's begin."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
