"""Segment, completeness and change-cutoff filters on hand-made rows."""

from __future__ import annotations


from snapcat.operators import segment
from snapcat.spec import CHOCOLATES_FR
from tests.test_merge import catalog


def test_changed_since_bound_is_inclusive_and_drops_null(spark):
    df = catalog(spark, [("a", 99, "x"), ("b", 100, "x"), ("c", 101, "x"), ("d", None, "x")])
    assert sorted(r.code for r in segment.changed_since(df, 100).collect()) == ["b", "c"]


def complete_row(**over):
    r = dict(code="1", last_updated_t=1, product_name="p", quantity="q", brands_tags="b", categories="c",
             categories_tags="t", countries="n", countries_tags="u", ecoscore_score=0.0, unique_scans_n=0,
             energy_kcal_100g=0.0, fat_100g=0.0, saturated_fat_100g=0.0, carbohydrates_100g=0.0, sugars_100g=0.0,
             proteins_100g=0.0, nutrition_score_fr_100g=0.0)
    r.update(over)
    return r


def test_completeness_rules(spark):
    from snapcat.spec import CATALOG_COLUMNS, CATALOG_DDL

    rows = [complete_row(), complete_row(code="2", quantity=""), complete_row(code="3", fat_100g=float("nan")),
            complete_row(code="4", product_name=None), complete_row(code="5", quantity=" ")]
    df = spark.createDataFrame([tuple(r.get(c) for c in CATALOG_COLUMNS) for r in rows], CATALOG_DDL)
    assert sorted(r.code for r in segment.require_complete(df).collect()) == ["1", "5"]
    assert sorted(r.code for r in segment.require_non_null(df).collect()) == ["1", "2", "5"]
    missing = {r.code: r.m for r in df.select("code", segment.missing_columns().alias("m")).collect()}
    assert missing == {"1": "", "2": "quantity", "3": "fat_100g", "4": "product_name", "5": ""}


def test_segment_facets_with_null_lists(spark):
    rows = [
        ("a", None, "en:france", "Chocolates", None),           # country by tag, category by name
        ("b", "France", None, None, "en:chocolates"),            # country by name, category by tag
        ("c", "Spain, France", "en:spain", "Snacks, Chocolates", "en:snacks"),  # spaced lists only
        ("d", None, None, "Chocolates", "en:chocolates"),        # no country at all
    ]
    df = spark.createDataFrame(rows, "code string, countries string, countries_tags string, categories string, "
                                     "categories_tags string")
    assert sorted(r.code for r in segment.filter_segment(df, CHOCOLATES_FR).collect()) == ["a", "b"]
    assert sorted(r.code for r in segment.filter_segment(df, CHOCOLATES_FR, trim=True).collect()) == ["a", "b", "c"]


def test_many_segments_from_one_scan_equal_single_runs(spark):
    from itertools import product

    from snapcat.operators.segment import filter_segment, with_segments
    from snapcat.spec import CatalogSpec, Facet

    places = [("France", "en:france"), ("Spain", "en:spain"), ("Italy", "en:italy"), ("Peru", "en:peru")]
    kinds = [("Chocolates", "en:chocolates"), ("Teas", "en:teas"), ("Snacks", "en:snacks"), ("Jams", "fr:jams"), ("Oils", "en:oils")]
    specs = [CatalogSpec(f"{p[1][3:]}-{k[1][3:]}", (Facet("countries", p[0], "countries_tags", p[1]),
                                                   Facet("categories", k[0], "categories_tags", k[1])))
             for p, k in product(places, kinds)]
    lists = [None, "", "France", "Spain,France", "Snacks, Teas", "Teas,Snacks", "Peru,Peru"]
    tags = [None, "", "en:france,en:italy", "en:teas,en:oils,en:teas", "fr:jams"]
    rows = [(str(i), *r) for i, r in enumerate(product(lists, tags, lists, tags))]
    df = spark.createDataFrame(rows, "code string, countries string, countries_tags string, categories string, categories_tags string")
    for trim in (False, True):
        got = sorted(tuple(r) for r in with_segments(df, specs, trim=trim).select("segment", "code").collect())
        single = None
        for spec in specs:
            part = filter_segment(df, spec, trim=trim).selectExpr(f"'{spec.name}'", "code")
            single = part if single is None else single.union(part)
        assert got == sorted(map(tuple, single.collect())) and len(got) > 100


def test_a_spread_sample_covers_many_brands_and_repeats(spark):
    from snapcat.operators.segment import spread_sample

    rows = spark.range(2000).selectExpr("cast(id as string) as code", "case when id < 1900 then 'big' else concat('b', id % 10) end as brands_tags")
    first = [tuple(r) for r in spread_sample(rows, 22).collect()]
    assert first == [tuple(r) for r in spread_sample(rows.repartition(7), 22).collect()]
    assert len(first) == 22 and [sum(b == x for _, b in first) for x in ("big", "b1", "b9")] == [2, 2, 2]
