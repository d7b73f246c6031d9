"""Epoch-second helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(c: Column | str) -> Column:
    """UTC calendar day of an epoch-seconds value, as DATE."""
    t = _col(c).cast("bigint")
    return F.date_from_unix_date(F.floor(t / _DAY).cast("int"))


def epoch_to_iso(c: Column | str) -> Column:
    """Epoch seconds as 'yyyy-MM-ddTHH:mm:ssZ' in UTC, whatever the session zone.

    Built from integer arithmetic on the day and the second of the day, so no
    zone rule (such as a daylight-saving gap) can shift the result.
    """
    t = _col(c).cast("bigint")
    secs = F.pmod(t, F.lit(_DAY))
    return F.when(
        t.isNotNull(),
        F.format_string(
            "%sT%02d:%02d:%02dZ",
            epoch_day(t).cast("string"),
            (secs / 3600).cast("int"),
            ((secs % 3600) / 60).cast("int"),
            (secs % 60).cast("int"),
        ),
    )


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds as a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(c).cast("bigint"))
