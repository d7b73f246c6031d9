"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations


from snapcat.functions import (
    epoch_to_iso, has_tag, is_json_object, join_tags, parse_decimal, parse_integer, parse_record, path_version,
    record_field, split_tags,
)


def one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


def test_split_keeps_pieces_and_empties(spark):
    df = spark.createDataFrame([("a, b",), ("",), ("a,,b",), (None,)], "x string")
    rows = [r[0] for r in df.select(split_tags("x")).collect()]
    assert rows == [["a", " b"], [""], ["a", "", "b"], None]
    trimmed = [r[0] for r in df.select(split_tags("x", trim=True)).collect()]
    assert trimmed[0] == ["a", "b"]


def test_split_separator_is_literal(spark):
    assert one(spark, split_tags("x", sep="|"), "a|b") == ["a", "b"]


def test_has_tag_is_whole_element_and_case_sensitive(spark):
    df = spark.createDataFrame([("en:chocolates-mini",), ("en:Chocolates",), ("en:snacks,en:chocolates",), (None,)], "x string")
    got = [r[0] for r in df.select(has_tag(split_tags("x"), "en:chocolates")).collect()]
    assert got == [False, False, True, None]


def test_join_tags_skips_nulls_and_blank_arrays(spark):
    df = spark.createDataFrame([(["a", None, "b"],), ([],), (None,)], "x array<string>")
    assert [r[0] for r in df.select(join_tags("x")).collect()] == ["a,b", "", ""]


def test_epoch_to_iso_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        assert one(spark, epoch_to_iso("x"), 1711852200, "x bigint") == "2024-03-31T02:30:00Z"
        assert one(spark, epoch_to_iso("x"), 0, "x bigint") == "1970-01-01T00:00:00Z"
        assert one(spark, epoch_to_iso("x"), None, "x bigint") is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_decimal_is_strict(spark):
    cases = {" 12": 12.0, "6.5": 6.5, "20.0": 20.0, "1e3": 1000.0, "-0.5": -0.5, "1,5": None, "n/a": None,
             "NaN": None, "": None, "Infinity": None, None: None}
    for text, want in cases.items():
        assert one(spark, parse_decimal("x"), text) == want, text


def test_parse_integer_needs_integer_text(spark):
    cases = {"42": 42, " 7 ": 7, "20.0": None, "1707336841000": 1707336841000, "x": None,
             "99999999999999999999": None}
    for text, want in cases.items():
        assert one(spark, parse_integer("x"), text) == want, text


def test_path_version_needs_exact_name(spark):
    names = ["chocolates_10", "chocolates_1_temp", "chocolates_backup", "biscuits_5", "/root/cat/chocolates_12/",
             "xchocolates_3"]
    df = spark.createDataFrame([(n,) for n in names], "x string")
    got = [r[0] for r in df.select(path_version("x", "chocolates")).collect()]
    assert got == [10, None, None, None, 12, None]


def test_records_parse_sparse_and_dirty_json(spark):
    rows = [
        ('{"code": "007", "fat_100g": "43.5", "energy-kcal_100g": 597, "brands_tags": [], "extra": 1}',),
        ('{\n  "code": "7",\n  "brands_tags": ["a", null],\n  "product_name": "Caf\\u00e9"\n}',),
        ('{"code": "8", "last_updated_t": 1706610000',),  # truncated line, made up for the test
        ('[1, 2]',),
        (None,),
    ]
    df = spark.createDataFrame(rows, "record string").withColumn("v", parse_record("record"))
    out = df.select(
        is_json_object("record", "v").alias("ok"), record_field("v", "code").alias("code"),
        record_field("v", "fat_100g").alias("fat"), record_field("v", "energy_kcal_100g").alias("energy"),
        record_field("v", "brands_tags").alias("brands"), record_field("v", "product_name").alias("name"),
    ).collect()
    assert [r.ok for r in out] == [True, True, False, False, False]
    assert out[0].code == "007" and out[0].fat == 43.5 and out[0].energy == 597.0 and out[0].brands == []
    assert out[1].brands == ["a", None] and out[1].name == "Café" and out[1].fat is None


def test_trimmed_pieces_lose_all_white_space(spark):
    row = spark.createDataFrame([("\tSnacks , Chocolates\n",)], "c string").select(split_tags("c", trim=True).alias("t")).first()
    assert row.t == ["Snacks", "Chocolates"]
