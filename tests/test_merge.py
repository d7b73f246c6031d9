"""Merge operators: literal merge, upsert, newest row per key and the merge report."""

from __future__ import annotations

from snapcat.operators import merge
from snapcat.spec import CATALOG_COLUMNS, CATALOG_DDL


def catalog(spark, rows):
    """Catalog rows from (code, last_updated_t, product_name) triples; other columns NULL."""
    full = []
    for code, t, name in rows:
        r = dict.fromkeys(CATALOG_COLUMNS)
        r.update(code=code, last_updated_t=t, product_name=name)
        full.append(tuple(r[c] for c in CATALOG_COLUMNS))
    return spark.createDataFrame(full, CATALOG_DDL)


def triples(df):
    return sorted(((r.code, r.last_updated_t, r.product_name) for r in df.collect()), key=repr)


def test_literal_merge_blanks_products_missing_from_delta(spark):
    base = catalog(spark, [("1", 1, "a"), ("2", 1, "b")])
    delta = catalog(spark, [("2", 2, "B"), ("3", 2, "C")])
    assert triples(merge.merge_delta_side(base, delta)) == sorted([(None, None, None), ("2", 2, "B"), ("3", 2, "C")], key=repr)


def test_literal_merge_repeats_matches_and_keeps_rows_without_a_code(spark):
    base = catalog(spark, [("1", 1, "a"), ("1", 2, "b"), (None, 3, "c")])
    delta = catalog(spark, [("1", 5, "A"), ("1", 6, "B"), (None, 7, "C")])
    assert triples(merge.merge_delta_side(base, delta)) == sorted(
        [("1", 5, "A")] * 2 + [("1", 6, "B")] * 2 + [(None, 7, "C"), (None, None, None)], key=repr)


def test_alignment_keeps_both_sides(spark):
    base = catalog(spark, [("1", 1, "a"), ("2", 2, "b"), ("2", None, "b"), (None, 3, "c")])
    delta = catalog(spark, [("2", 5, "B"), ("3", 6, "C"), (None, 7, "D")])
    assert sorted(map(tuple, merge.align_on_key(base, delta).collect()), key=repr) == sorted([
        ("1", True, False, 1, None), ("2", True, True, 2, 5), ("2", True, True, None, 5), (None, True, False, 3, None),
        ("3", False, True, None, 6), (None, False, True, None, 7)], key=repr)


def test_a_hot_code_is_streamed_through_the_merges(spark):
    # 50,000 rows of one code on both sides: 2.5 billion result rows, of which a few are taken.
    hot = spark.range(50_000).selectExpr("'1' as code", "id as last_updated_t")
    side = hot.selectExpr("*", *[f"null as {c}" for c in CATALOG_COLUMNS if c not in hot.columns])
    assert len(merge.align_on_key(hot, hot).take(5)) == 5
    assert len(merge.merge_delta_side(hot, side).take(5)) == 5


def test_upsert_inserts_replaces_and_keeps(spark):
    base = catalog(spark, [("1", 1, "a"), ("2", 1, "b"), (None, 1, "nocode")])
    delta = catalog(spark, [("2", 2, "B"), ("3", 2, "C")])
    out = merge.upsert(base, merge.newest_per_key(delta))
    assert triples(out) == sorted([("1", 1, "a"), ("2", 2, "B"), ("3", 2, "C"), (None, 1, "nocode")], key=repr)


def test_upsert_is_idempotent_and_empty_delta_changes_nothing(spark):
    base = catalog(spark, [("1", 1, "a"), ("2", 1, "b"), ("2", 1, "b")])
    delta = merge.newest_per_key(catalog(spark, [("2", 5, "B")]))
    once = merge.upsert(base, delta)
    twice = merge.upsert(once, delta)
    assert triples(once) == triples(twice)
    empty = merge.newest_per_key(catalog(spark, []))
    assert triples(merge.upsert(base, empty)) == triples(base)


def test_newest_per_key_prefers_latest_then_greatest_other_columns(spark):
    delta = catalog(spark, [("7", 1, "old"), ("7", 3, "a"), ("7", 3, "b"), ("7", None, "zzz"), ("007", 2, "x")])
    assert triples(merge.newest_per_key(delta)) == [("007", 2, "x"), ("7", 3, "b")]


def test_leading_zeros_are_different_products(spark):
    base = catalog(spark, [("007", 1, "zeros")])
    delta = merge.newest_per_key(catalog(spark, [("7", 2, "plain")]))
    assert triples(merge.upsert(base, delta)) == [("007", 1, "zeros"), ("7", 2, "plain")]


def test_merge_report_adds_up(spark):
    base = catalog(spark, [("1", 1, "a"), ("2", 1, "b"), ("2", 1, "b"), (None, 1, "x")])
    keys = catalog(spark, [("2", 2, "B"), ("3", 2, "C")]).select("code")
    r = merge.merge_report(base, keys).first()
    assert (r.rows_before, r.inserted, r.updated, r.untouched, r.rows_after, r.net_change) == (4, 1, 1, 2, 4, 0)
    assert r.untouched + r.inserted + r.updated == r.rows_after
