"""The bulk product dump: a wide tab-separated file with a header, read as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.functions.text import blank_to_null
from snapcat.spec import DUMP_COLUMNS


def _clean_name(name: str) -> str:
    return name.replace("-", "_")


def read_dump(spark: SparkSession, path: str, sep: str = "\t", quote: str = "") -> DataFrame:
    """Read a delimited dump with a header; every column is text, bound by header name.

    Columns are selected by name (never by position) and hyphens in header names
    become underscores.  An empty field is NULL.  Quotes are plain text, as values
    of a tab-separated dump may begin with a bare '"'; give ``quote='"'`` for a dump
    that quotes its values.  A plain delimited file splits across tasks, so a
    multi-gigabyte dump is read in parallel.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", quote).option("inferSchema", False)
           .csv(path))
    renamed = raw.toDF(*[_clean_name(c) for c in raw.columns])
    return dump_text(renamed)


def dump_text(df: DataFrame) -> DataFrame:
    """The 33 dump columns by name, as text, with '' turned into NULL.

    A column the dump does not carry is NULL; extra columns are dropped.
    """
    present = set(df.columns)
    return df.select(*[
        (blank_to_null(F.col(c).cast("string")) if c in present else F.lit(None).cast("string")).alias(c)
        for c in DUMP_COLUMNS
    ])
