"""Flat catalog tables as comma-separated text: typing, lossless writing and reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snapcat.functions.text import parse_decimal, parse_integer
from snapcat.spec import BIGINT_COLUMNS, CATALOG_COLUMNS, CATALOG_DDL, DOUBLE_COLUMNS

# Marker for NULL in written text, so that NULL and '' stay distinct.  A text that reads like the marker gets one more
# backslash when written and loses it when read.
NULL_MARKER = "\\N"

# Options that keep commas, quotes, newlines, blanks and NULL-versus-'' intact.
LOSSLESS_CSV = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def type_catalog_text(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the 25 catalog columns of a text table without guessing.

    Decimal-literal text becomes DOUBLE, integer text BIGINT, anything else in a
    number column NULL; text columns (``code`` included) are copied unchanged.
    """
    cols = []
    for c in CATALOG_COLUMNS:
        if c in DOUBLE_COLUMNS:
            cols.append(parse_decimal(F.col(c).cast("string")).alias(c))
        elif c in BIGINT_COLUMNS:
            cols.append(parse_integer(F.col(c).cast("string")).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return df.select(*keep, *cols)


def _text_columns(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(F.col(f.name)).alias(f.name) if f.dataType == StringType() else F.col(f.name)
                       for f in df.schema.fields])


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write comma-separated parts, each with a header, replacing the target directory.

    Output parts are rebalanced to even sizes first, so a skewed upstream
    partitioning does not produce one huge part and many tiny ones.
    """
    marked = _text_columns(df, lambda c: F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))
    writer = marked.hint("rebalance").write.mode(mode)
    for k, v in LOSSLESS_CSV.items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str = CATALOG_DDL, lossless: bool = True) -> DataFrame:
    """Read every comma-separated part of a directory as one typed table.

    The declared schema binds columns by position in each part, so parts must be
    written in the catalog column order.  ``lossless`` reads the text written
    by ``write_csv_table``: quoted newlines need a whole-file parse, so each part
    is one task; parts stay small because the writer rebalances them.
    """
    reader = spark.read.schema(schema).option("pathGlobFilter", "*.csv")
    if lossless:
        for k, v in LOSSLESS_CSV.items():
            if k not in ("ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace"):
                reader = reader.option(k, v)
        rows = reader.option("multiLine", "true").option("mode", "FAILFAST").csv(path)
        return _text_columns(rows, lambda c: F.when(c.rlike(r"^\\{2,}N\z"), F.substr(c, F.lit(2))).otherwise(c))
    return reader.option("header", "true").csv(path)
