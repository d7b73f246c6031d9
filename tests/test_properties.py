"""Laws of the upsert on generated catalogs and deltas (made-up rows, NULL codes and repeats included)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapcat.operators import merge
from tests.test_merge import catalog

codes = st.sampled_from(["1", "01", "2", "3", None])
rows = st.lists(st.tuples(codes, st.integers(0, 5), st.sampled_from(["a", "b", None])), max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base_rows=rows, delta_rows=rows)
def test_upsert_laws(spark, base_rows, delta_rows):
    base = catalog(spark, base_rows)
    winners = merge.newest_per_key(catalog(spark, delta_rows))
    out = merge.upsert(base, winners)
    got = Counter((r.code, r.last_updated_t, r.product_name) for r in out.collect())

    delta_keys = {c for c, _, _ in delta_rows if c is not None}
    base_keys = {c for c, _, _ in base_rows if c is not None}
    assert {c for c, _, _ in got.elements() if c is not None} == base_keys | delta_keys
    assert sum(n for (c, _, _), n in got.items() if c in delta_keys) == len(delta_keys)
    kept = Counter(r for r in base_rows if r[0] is None or r[0] not in delta_keys)
    assert Counter({k: n for k, n in got.items() if k[0] is None or k[0] not in delta_keys}) == kept

    report = merge.merge_report(base, winners.select("code")).first()
    assert report.rows_after == sum(got.values())
    assert report.inserted == len(delta_keys - base_keys) and report.updated == len(delta_keys & base_keys)
    again = Counter((r.code, r.last_updated_t, r.product_name) for r in merge.upsert(out, winners).collect())
    assert again == got
