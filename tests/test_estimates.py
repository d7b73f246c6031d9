"""Approximate summaries against exact brute-force answers, within their stated bounds."""

from __future__ import annotations

import math

import pytest

from snapcat.plans import analytics
from snapcat.plans.sqlparts import OBJECTS, dec, jfield
from tests.compare import duck
from tests.conftest import data_dir


def lower_quantile(ordered, q):
    """The smallest value with at least q * n values at or below it."""
    return ordered[max(0, math.ceil(q * len(ordered)) - 1)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    d = data_dir(request.param)
    return d, duck(d)


def test_distinct_codes_within_five_percent(spark, tables):
    d, con = tables
    exact = dict(con.execute(f"SELECT run_id, count(DISTINCT {jfield('code')}) FROM {OBJECTS} "
                             f"WHERE {jfield('code')} IS NOT NULL GROUP BY 1").fetchall())
    got = {r.run_id: r.est_codes for r in analytics.approx_distinct_codes_by_run(spark, d).collect()}
    assert got.keys() == exact.keys()
    for run, n in exact.items():
        assert abs(got[run] - n) <= 0.05 * n


def test_energy_quantiles_within_two_percent(spark, tables):
    d, con = tables
    rows = con.execute(f"SELECT main_category, list({dec('energy_kcal_100g')}) FROM dump_rows "
                       f"WHERE main_category IS NOT NULL AND {dec('energy_kcal_100g')} IS NOT NULL GROUP BY 1").fetchall()
    exact = {}
    for cat, values in rows:
        v = sorted(values)
        exact[cat] = (len(v), lower_quantile(v, 0.5), lower_quantile(v, 0.9))
    got = {r.main_category: (r.n, r.p50, r.p90) for r in analytics.approx_energy_quantiles(spark, d).collect()}
    assert got.keys() == exact.keys()
    for cat, (n, p50, p90) in exact.items():
        assert got[cat][0] == n
        assert abs(got[cat][1] - p50) <= 0.02 * abs(p50)
        assert abs(got[cat][2] - p90) <= 0.02 * abs(p90)


def test_top_creators_share_rule(spark, tables):
    d, con = tables
    total = con.execute("SELECT count(*) FROM dump_rows").fetchall()[0][0]
    counts = dict(con.execute("SELECT creator, count(*) FROM dump_rows GROUP BY 1").fetchall())
    got = {r.creator: r.est_rows for r in analytics.approx_top_creators(spark, d).collect()}
    for creator, n in counts.items():
        if n >= 0.01 * total:
            assert creator in got and abs(got[creator] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert creator not in got
