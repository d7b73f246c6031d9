"""Landed feed records: one JSON object per row, parsed into the declared record layout."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapcat.functions.json_records import is_json_object, parse_record, typed_field, with_computed_once
from snapcat.functions.tags import join_tags
from snapcat.functions.time import epoch_to_iso
from snapcat.sinks import fs
from snapcat.spec import CATALOG_COLUMNS, RECORD_FIELDS, RECORD_KEYS, TAG_COLUMNS

PARSED = "_record"


def with_parsed_record(df: DataFrame, text: str = "record") -> DataFrame:
    """Add the parsed record (VARIANT, parsed once per row) and whether it is a JSON object."""
    parsed = with_computed_once(df, parse_record(text), PARSED)
    return parsed.withColumn("_is_object", is_json_object(text, PARSED))


def json_objects(df: DataFrame, text: str = "record") -> DataFrame:
    """Rows whose text is a JSON object, with the parsed record in ``_record``."""
    return with_parsed_record(df, text).filter("_is_object").drop("_is_object")


def not_json_objects(df: DataFrame, text: str = "record") -> DataFrame:
    """Quarantine: rows whose text is not a JSON object (truncated, arrays, scalars, NULL)."""
    return with_parsed_record(df, text).filter(~F.col("_is_object")).drop("_is_object", PARSED)


@contextmanager
def parsed_landing(landed: DataFrame, text: str = "record") -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse every landed row once, for use in several outputs: its JSON objects, and the rows that are none.

    The objects come with the parsed record (VARIANT) in place of its text, the others unchanged.  Both are kept as Parquet
    files in the session's shared folder until the end of the ``with`` block, so a lost executor costs a reread, not the parse.
    """
    spark = landed.sparkSession
    path = fs.fresh_dir(spark, "parsed")
    store_parsed(landed, path, text)
    try:
        yield read_parsed(spark, path), read_rejected(spark, path)
    finally:
        fs.delete_tree(spark, path)


def store_parsed(landed: DataFrame, path: str, text: str = "record") -> None:
    """Write a landing with its records parsed: JSON objects as VARIANT, the text of all other rows, apart from each other."""
    rows = with_parsed_record(landed, text)
    rows = (rows.withColumn(text, F.when(~F.col("_is_object"), F.col(text)))
            .withColumn(PARSED, F.when(F.col("_is_object"), F.col(PARSED))))
    rows.write.partitionBy("_is_object").parquet(path)
    fs.write_text(landed.sparkSession, f"{path}/_schema", rows.schema.json())  # a landing without rows has no file that tells


def _stored(spark: SparkSession, path: str, objects: bool) -> DataFrame:
    schema = StructType.fromJson(json.loads(fs.read_text(spark, f"{path}/_schema")))
    return spark.read.schema(schema).parquet(path).filter(F.col("_is_object") == F.lit(objects)).drop("_is_object")


def read_parsed(spark: SparkSession, path: str, text: str = "record") -> DataFrame:
    """JSON objects of a landing written by ``store_parsed``, ready for ``read_records``."""
    return _stored(spark, path, True).drop(text)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a landing written by ``store_parsed`` that are not JSON objects, as they were."""
    return _stored(spark, path, False).drop(PARSED)


def _text_fields(fields=RECORD_FIELDS) -> str:
    """Type of a record's declared fields under their feed keys: tag lists as string arrays, everything else as text.

    Reading numbers as text keeps integers, fractions and quoted numbers alike; they are parsed strictly afterwards.
    """
    return "struct<" + ", ".join(
        f"`{RECORD_KEYS.get(c, c)}` {'array<string>' if c in TAG_COLUMNS else 'string'}" for c in fields) + ">"


def read_records(landed: DataFrame, keep: tuple[str, ...] = ("run_id",), text: str = "record") -> DataFrame:
    """Typed records: kept columns, then every declared field (absent keys are NULL).

    ``landed`` has the records as JSON text, of which rows that are not JSON objects are left out, or already parsed
    (see ``parsed_landing``).  Tag lists stay arrays in order, [] stays empty and an absent list is NULL.  All declared fields
    are taken from the parsed record in one pass; a field of the wrong JSON type is NULL on its own.
    """
    objects = landed if PARSED in landed.columns else json_objects(landed, text)
    fields = with_computed_once(objects.select(*keep, PARSED), F.try_variant_get(PARSED, "$", _text_fields()), "_fields")

    def typed(c: str) -> Column:
        x = F.col("_fields").getField(RECORD_KEYS.get(c, c))
        return (x if c in TAG_COLUMNS else typed_field(x, c)).alias(c)

    return fields.select(*keep, *map(typed, RECORD_FIELDS))


def flatten_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give typed records the flat 25-column catalog shape.

    Tag arrays are joined by ',' (NULL elements skipped, NULL or empty array
    gives ''), and last_updated_datetime is derived from last_updated_t in UTC.
    """
    cols = []
    for c in CATALOG_COLUMNS:
        if c in TAG_COLUMNS:
            cols.append(join_tags(c).alias(c))
        elif c == "last_updated_datetime":
            cols.append(epoch_to_iso("last_updated_t").alias(c))
        else:
            cols.append(F.col(c))
    return records.select(*keep, *cols)


def read_record_files(spark, path: str, layout: str = "lines") -> DataFrame:
    """Read landed record files as rows of (record) JSON text, ready for ``read_records``.

    ``layout="lines"``: JSON Lines, one object per line; files split across
    tasks, which is how landings are written.  ``layout="array"``: each file
    is one JSON array of objects (possibly pretty-printed), as a single-machine
    fetch writes it; such a file is parsed whole by one task, so this layout
    suits small landings only.  An empty array gives no rows; a file that is not
    one whole array, such as a truncated one, is an error.
    """
    if layout == "lines":
        return spark.read.text(path).select(F.col("value").alias("record")).filter(F.trim("record") != "")
    if layout != "array":
        raise ValueError(f"unknown layout {layout!r}; use 'lines' or 'array'")
    whole = spark.read.text(path, wholetext=True)
    items = F.coalesce(F.try_variant_get(F.try_parse_json("value"), "$", "array<variant>"),
                       F.raise_error(F.concat(F.lit("not one whole JSON array: "), F.col("_metadata.file_path"))))
    return whole.select(F.explode(items).alias("_v")).select(F.to_json("_v").alias("record"))
