"""Replay of landings whose times are not whole seconds."""

from __future__ import annotations

import datetime as dt

from snapcat.plans.files import replay_versions
from tests.test_merge import catalog
from tests.test_streaming import record


def test_landing_between_seconds_is_applied(spark, scratch):
    at = dt.datetime(2024, 2, 1, 0, 0, 0, 500_000, tzinfo=dt.timezone.utc)
    landed = spark.createDataFrame([(1, at, record("0009", 1_700_000_300))],
                                   "run_id long, landed_at timestamp, record string")
    steps = replay_versions(spark, catalog(spark, [("1", 1, "a")]), landed, 1_700_000_000, scratch)
    assert [s[1:] for s in steps] == [(2, 1, 0, 1)]
