"""Work tables between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapcat.llm.work import saved


def shuffle_files(spark) -> set[str]:
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_saved_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    setting = spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    counts = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count(), "counts")
    assert shuffle_files(spark) <= before
    assert counts.count() == 7
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting
