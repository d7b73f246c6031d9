"""Tag and display lists: comma-joined text in flat files, arrays in feed records."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tags(c: Column | str, sep: str = ",", trim: bool = False) -> Column:
    """Split a delimited list into an array.

    Pieces are kept as written, empty ones included ('' gives ['']); NULL stays
    NULL.  With ``trim=True`` every piece loses its leading and trailing white space,
    so a spaced list such as 'Snacks, Chocolates' matches by element.
    """
    parts = F.split(_col(c), re.escape(sep), -1)
    if trim:
        return F.transform(parts, lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
    return parts


def has_tag(c: Column | str, value: str) -> Column:
    """Whole-element, case-sensitive membership; NULL for a NULL array."""
    return F.array_contains(_col(c), F.lit(value))


def join_tags(c: Column | str, sep: str = ",") -> Column:
    """Join an array's elements in order, skipping NULL elements.

    An empty, NULL or absent array gives ''.  ``concat_ws`` is used rather than
    ``array_join`` because it skips NULL elements and turns a NULL array into ''.
    """
    return F.concat_ws(sep, _col(c))
