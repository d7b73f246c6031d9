"""Catalog version numbers carried in directory names such as 'chocolates_1706610000'."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_pattern(name: str) -> str:
    """Anchored pattern of a committed-version directory name of catalog ``name``."""
    return "^" + re.escape(name) + r"_([0-9]+)$"


def path_version(c: Column | str, name: str) -> Column:
    """The digits after '<name>_' as BIGINT when the name is exactly '<name>_<digits>', else NULL.

    Suffixed names ('_temp'), names without digits and other catalogs give NULL.
    Works on a bare directory name or on the last element of a path.
    """
    x = F.col(c) if isinstance(c, str) else c
    last = F.regexp_extract(x, r"([^/]+)/?$", 1)
    digits = F.regexp_extract(last, version_pattern(name), 1)
    return F.when(digits != "", digits.try_cast("bigint"))
