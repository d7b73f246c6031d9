"""The catalog jobs end to end on made-up inputs: bootstrap, stage, apply, refresh, feed landing."""

from __future__ import annotations

import datetime as dt

import pytest

from snapcat.plans import jobs
from snapcat.sinks.landing import read_landing
from snapcat.sources.delimited import read_csv_table
from snapcat.sources.dump import read_dump
from snapcat.sources.snapshots import list_catalog_root, current_version, publish_snapshot, read_version
from snapcat.spec import DUMP_COLUMNS
from tests.recorded import RecordedTransport
from tests.test_merge import catalog, triples
from tests.test_paged import body, options, searches
from tests.test_streaming import record

UTC = dt.timezone.utc


def write_dump(path, rows):
    """A made-up tab-separated dump: header with hyphenated nutrient names, columns in dump order."""
    header = [c.replace("energy_kcal", "energy-kcal").replace("saturated_fat", "saturated-fat")
              .replace("nutrition_score_fr", "nutrition-score-fr") for c in DUMP_COLUMNS]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\t".join(header) + "\n")
        for r in rows:
            f.write("\t".join(r.get(c, "") for c in DUMP_COLUMNS) + "\n")


def dump_row(code, **over):
    r = {"code": code, "creator": "c", "last_modified_t": "1", "last_modified_datetime": "x", "last_updated_t": "1700000000",
         "product_name": "Noir", "quantity": "100 g", "brands_tags": "b", "categories": "Chocolates",
         "categories_tags": "en:chocolates", "countries": "France", "countries_tags": "en:france",
         "ecoscore_score": "40", "unique_scans_n": "3", "energy_kcal_100g": "500", "fat_100g": "30",
         "saturated_fat_100g": "18", "carbohydrates_100g": "50", "sugars_100g": "40", "proteins_100g": "6",
         "nutrition_score_fr_100g": "20"}
    r.update(over)
    return r


def test_bootstrap_then_refresh_publishes_versions(spark, scratch):
    write_dump(f"{scratch}/dump.csv", [
        dump_row("0001"), dump_row("0002", countries="Spain, France", countries_tags="en:spain"),
        dump_row("0003", fat_100g="1,5"), dump_row("0004", categories="Snacks", categories_tags="en:chocolates-mini"),
        dump_row("0005", product_name=""),
    ])
    root = f"{scratch}/catalog"
    jobs.run_bootstrap(spark, read_dump(spark, f"{scratch}/dump.csv"), root, 1_700_000_100)
    assert [r.code for r in read_version(spark, root, "chocolates").collect()] == ["0001"]

    landed = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, tzinfo=UTC), record("0001", 1_700_000_200, "Noir 2")),
        (1, dt.datetime(2024, 1, 1, tzinfo=UTC), record("0009", 1_700_000_300)),
        (1, dt.datetime(2024, 1, 1, tzinfo=UTC), record("0008", 1_600_000_000)),  # older than the watermark
        (1, dt.datetime(2024, 1, 1, tzinfo=UTC), "not json"),  # made-up broken line
    ], "run_id bigint, landed_at timestamp, record string")
    target, counts = jobs.run_refresh(spark, landed, root, 1_700_000_400, quarantine_path=f"{scratch}/q")
    assert target.endswith("chocolates_1700000400")
    assert (counts.rows_before, counts.inserted, counts.updated, counts.untouched, counts.rows_after) == (1, 1, 1, 0, 2)
    assert sorted((r.code, r.product_name) for r in read_version(spark, root, "chocolates").collect()) == [
        ("0001", "Noir 2"), ("0009", "Chocolat")]
    assert spark.read.parquet(f"{scratch}/q").count() == 1
    with pytest.raises(FileExistsError):
        jobs.run_refresh(spark, landed, root, 1_700_000_400)
    assert current_version(list_catalog_root(spark, root), "chocolates")[0] == 1_700_000_400


def test_stage_writes_text_delta_then_apply_publishes(spark, scratch):
    root = f"{scratch}/catalog"
    publish_snapshot(catalog(spark, [("1", 100, "a")]), root, "chocolates", 100, keep=None)
    landed = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, tzinfo=UTC), record("1", 150, 'b, "quoted"\nline'))],
                                   "run_id bigint, landed_at timestamp, record string")
    assert jobs.run_stage(spark, landed, root, f"{scratch}/delta") == 100
    delta = read_csv_table(spark, f"{scratch}/delta")
    assert [r.product_name for r in delta.collect()] == ['b, "quoted"\nline']
    target, counts = jobs.run_apply(spark, delta, root, 200)
    assert counts.updated == 1 and triples(read_version(spark, root, "chocolates")) == [("1", 150, 'b, "quoted"\nline')]


def test_feed_landing_lands_complete_runs_and_reports_missing_pages(spark, scratch):
    log = [(1, 1, 200, body(1, 2)), (1, 2, 200, body(2, 2)), (1, 3, 200, body(3, 1)),
           (2, 1, 200, body(1, 2)), (2, 2, 429, None), (2, 3, 200, body(3, 1))]
    jobs.run_fetch(spark, searches(spark, 1, 2), options(log), f"{scratch}/landing", f"{scratch}/report", parallelism=2,
                   transport=RecordedTransport)
    landed = read_landing(spark, f"{scratch}/landing").collect()
    assert {r.run_id for r in landed} == {1} and len(landed) == 5
    assert [(r.run_id, r.missing_pages) for r in spark.read.parquet(f"{scratch}/report").collect()] == [(2, [2])]


def test_catalogs_cut_together_equal_those_cut_alone(spark, scratch):
    from dataclasses import replace

    from snapcat.spec import CHOCOLATES_FR, Facet

    spain = replace(CHOCOLATES_FR, name="spain", facets=(Facet("countries", "Spain", "countries_tags", "en:spain"),))
    write_dump(f"{scratch}/dump.csv", [dump_row("1"), dump_row("2", countries="Spain,France"), dump_row("3", countries="Spain", fat_100g=""),
                                       dump_row("4", countries="Spain", countries_tags="en:spain", categories="Tea", categories_tags="en:tea")])
    dump = read_dump(spark, f"{scratch}/dump.csv")
    jobs.run_bootstrap_all(spark, dump, f"{scratch}/all", 5, [CHOCOLATES_FR, spain])
    for spec in (CHOCOLATES_FR, spain):
        jobs.run_bootstrap(spark, dump, f"{scratch}/one", 5, spec)
        together, alone = (triples(read_version(spark, f"{scratch}/{r}", spec.name)) for r in ("all", "one"))
        assert together == alone and len(alone) == 2


def test_updates_older_than_the_watermark_are_recovered(spark):
    base = catalog(spark, [("1", 50, "Newer"), ("2", 10, "Older"), (None, 1, "x")])
    texts = [record("1", 40), record("2", 40, "Late"), record("2", 30), record("3", 40), record("4", 100), record("5", 40, "")]
    found = jobs.recovered_updates(spark.createDataFrame([(t,) for t in texts], "record string"), base, 100)
    assert sorted((r.code, r.product_name, r.catalog_t) for r in found.collect()) == [("2", "Late", 10), ("3", "Chocolat", None)]
