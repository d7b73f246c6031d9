"""Text cleaning and strict number parsing for dirty text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal literal: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer literal: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """An empty text becomes NULL; every other value, blanks included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when a text is NULL or exactly ''."""
    x = _col(c)
    return x.isNull() | (x == F.lit(""))


def parse_decimal(c: Column | str) -> Column:
    """Trimmed decimal-literal text as DOUBLE; anything else ('1,5', 'n/a', 'NaN') is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_whole_number(c: Column | str) -> Column:
    """Trimmed decimal-literal text without a fractional part as BIGINT, so '12', '12.0' and '1.2e1' are all 12."""
    t = F.trim(_col(c))
    exact = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,18)"))
    return F.coalesce(parse_integer(t), F.when(exact == F.floor(exact), exact.try_cast("bigint")))


def parse_integer(c: Column | str) -> Column:
    """Trimmed integer text as BIGINT; fractions, other text and overflow give NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
