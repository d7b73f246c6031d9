"""Feed records as JSON text: validation and typed field access.

Records are sparse and dirty: keys may be absent or null, numbers may be
integers, fractions or quoted text, a few objects are pretty-printed and a few
lines are truncated.  Parsing goes through Spark's VARIANT type once per row;
fields are then read from the binary variant, so a bad field never nulls the
whole record and unknown keys are simply ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapcat.functions.text import parse_decimal, parse_whole_number
from snapcat.spec import BIGINT_COLUMNS, DOUBLE_COLUMNS, RECORD_KEYS, TAG_COLUMNS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_computed_once(df, expr: Column, name: str):
    """Add ``expr`` as column ``name`` so that it is evaluated once per row.

    Filters on values derived from a column are normally pushed below the
    projection that computes it, with the expression copied into the filter;
    for a JSON parse that means parsing the same text again for every
    condition.  Producing the value through a one-element ``explode`` (a
    generator) keeps later filters above it, so the text is parsed once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def parse_record(c: Column | str) -> Column:
    """Parse JSON text into a VARIANT; invalid JSON gives NULL."""
    return F.try_parse_json(_col(c))


def is_json_object(text: Column | str, parsed: Column | str) -> Column:
    """True when the text is valid JSON whose top-level value is an object."""
    return _col(parsed).isNotNull() & F.coalesce(_col(text).rlike(r"^\s*\{"), F.lit(False))


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def record_text(v: Column | str, key: str) -> Column:
    """A top-level field as text: strings as they are, numbers as written, NULL when absent."""
    return F.try_variant_get(_col(v), _path(key), "string")


def record_field(v: Column | str, column: str) -> Column:
    """A record field typed as its catalog column (feed key spelling resolved).

    Tag lists stay arrays; see ``typed_field`` for numbers.
    """
    key = RECORD_KEYS.get(column, column)
    if column in TAG_COLUMNS:
        return F.try_variant_get(_col(v), _path(key), "array<string>")
    return typed_field(record_text(v, key), column)


def typed_field(text: Column, column: str) -> Column:
    """The text of a record field typed as its catalog column.

    Numbers are parsed strictly, so integers, fractions and quoted numbers all work and other text is NULL.  A whole number
    may be written with a fraction of zero, as some services do with update times.
    """
    if column in DOUBLE_COLUMNS:
        return parse_decimal(text)
    if column in BIGINT_COLUMNS:
        return parse_whole_number(text)
    return text
