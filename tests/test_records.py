"""Typed reading and flattening of made-up, deliberately odd feed records."""

from __future__ import annotations

from snapcat.sources import records as rec

# Made-up records for the test, several of them malformed on purpose.
RECORDS = [
    '{"code": "007", "last_updated_t": 1711852200, "fat_100g": "43.5", "energy-kcal_100g": 1e3, '
    '"unique_scans_n": 6.0, "brands_tags": ["a", null, "b"], "extra": {"k": 1}}',
    '{\n  "code": "7",\n  "product_name": "Caf\\u00e9 \\"noir\\"",\n  "brands_tags": "not-a-list",\n'
    '  "labels_tags": [],\n  "nutrition-score-fr_100g": -2\n}',
    '{"code": "8", "last_updated_t": "1711852200", "ecoscore_score": "n/a", "sugars_100g": " 12 "}',
    '{"code": "9", "last_updated_t": 1711',
    '[{"code": "10"}]',
    '"just text"',
]


def test_read_records_types_every_field_on_its_own(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(RECORDS)], "run_id bigint, record string")
    rows = {r.code: r for r in rec.read_records(df).collect()}
    assert sorted(rows) == ["007", "7", "8"]
    a, b, c = rows["007"], rows["7"], rows["8"]
    assert (a.fat_100g, a.energy_kcal_100g, a.unique_scans_n, a.brands_tags) == (43.5, 1000.0, 6, ["a", None, "b"])
    assert a.last_updated_t == 1711852200 and a.product_name is None
    assert (b.product_name, b.brands_tags, b.labels_tags, b.nutrition_score_fr_100g) == ('Café "noir"', None, [], -2.0)
    assert (c.last_updated_t, c.ecoscore_score, c.sugars_100g) == (1711852200, None, 12.0)


def test_flatten_joins_tags_and_formats_time(spark):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(RECORDS)], "run_id bigint, record string")
    flat = {r.code: r for r in rec.flatten_records(rec.read_records(df, keep=())).collect()}
    assert flat["007"].brands_tags == "a,b" and flat["007"].last_updated_datetime == "2024-03-31T02:30:00Z"
    assert flat["7"].brands_tags == "" and flat["7"].labels_tags == "" and flat["7"].last_updated_datetime is None
    bad = {r.record for r in rec.not_json_objects(df).collect()}
    assert bad == set(RECORDS[3:])


def test_whole_numbers_may_have_a_fraction_of_zero_on_every_path(spark, scratch):
    """Made-up records whose update time is written in several ways."""
    from pyspark.sql import functions as F

    from snapcat.functions.json_records import record_field
    from snapcat.plans.jobs import staged_rows

    times = ['1707336841.0', '"1707336841.0"', '"1707336841"', '1.707336841e9', '1707336841.5', '"soon"']
    df = spark.createDataFrame([(i, f'{{"code": "{i}", "last_updated_t": {t}}}') for i, t in enumerate(times)],
                               "run_id bigint, record string")
    read = {r.run_id: r.last_updated_t for r in rec.read_records(df).collect()}
    assert read == {0: 1707336841, 1: 1707336841, 2: 1707336841, 3: 1707336841, 4: None, 5: None}
    assert sorted(r.code for r in staged_rows(df, 1707336841).collect()) == ["0", "1", "2", "3"]
    single = rec.json_objects(df).select("run_id", record_field(rec.PARSED, "last_updated_t").alias("t"))
    assert dict(single.collect()) == read
    with rec.parsed_landing(df.union(spark.createDataFrame([(9, "{broken")], df.schema))) as (objects, rejected):
        plan = rec.read_records(objects)._jdf.queryExecution().executedPlan().toString().lower()
        assert "parse_json" not in plan and "from_json" not in plan and "jsontostructs" not in plan
        assert dict(rec.read_records(objects).select("run_id", "last_updated_t").collect()) == read
        assert [tuple(r) for r in rejected.collect()] == [(9, "{broken")]
    with rec.parsed_landing(df.where(F.lit(False))) as (objects, rejected):
        assert rec.read_records(objects).count() == rejected.count() == 0
