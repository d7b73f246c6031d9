"""Round trips through delimited text and JSON Lines keep every value."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import PySparkException

from snapcat.sinks.landing import land_records, read_landing
from snapcat.sources.delimited import read_csv_table, write_csv_table
from snapcat.sources.dump import read_dump
from snapcat.sources.records import read_record_files, read_records
from snapcat.spec import CATALOG_COLUMNS, CATALOG_DDL


def test_csv_round_trip_is_lossless(spark, scratch):
    tricky = ["0012", "a,b", 'say "hi"', "line1\nline2", "  padded  ", "Café ü 日本", "", None, "\\N", "\\\\N", "\\", "N", "\\N\n"]
    rows = []
    for i, text in enumerate(tricky):
        r = dict.fromkeys(CATALOG_COLUMNS)
        r.update(code=f"00{i}", product_name=text, labels=text, last_updated_t=i, fat_100g=i / 8,
                 ecoscore_score=float("nan") if i == 0 else None)
        rows.append(tuple(r[c] for c in CATALOG_COLUMNS))
    df = spark.createDataFrame(rows, CATALOG_DDL)
    write_csv_table(df, f"{scratch}/t")
    back = read_csv_table(spark, f"{scratch}/t")

    def key(r):
        return tuple("nan" if isinstance(v, float) and v != v else v for v in r)

    assert sorted(map(key, back.collect()), key=repr) == sorted(map(key, df.collect()), key=repr)


def test_dump_is_read_by_header_name(spark, scratch):
    # A made-up dump whose columns are in a different order than the catalog's.
    header = ["product_name", "code", "energy-kcal_100g", "categories"]
    body = ["Chocolat noir\t0042\t550\tSnacks, Chocolates", "\t0043\t\tSnacks"]
    path = f"{scratch}/dump.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\t".join(header) + "\n" + "\n".join(body) + "\n")
    df = read_dump(spark, path)
    got = sorted((r.code, r.product_name, r.energy_kcal_100g, r.categories) for r in df.collect())
    assert got == [("0042", "Chocolat noir", "550", "Snacks, Chocolates"), ("0043", None, None, "Snacks")]
    assert df.select("last_modified_by").distinct().collect()[0][0] is None


def test_dump_values_may_begin_with_a_quote(spark, scratch):
    with open(f"{scratch}/dump.csv", "w", encoding="utf-8") as f:
        f.write('code\tproduct_name\n1\t"Noir\n2\tLait "doux"\n3\t"Blanc"\n')
    got = sorted((r.code, r.product_name) for r in read_dump(spark, f"{scratch}/dump.csv").collect())
    assert got == [("1", '"Noir'), ("2", 'Lait "doux"'), ("3", '"Blanc"')]


@pytest.mark.parametrize("text", ['[{"code": "1"}, {"code": "2"', '{"code": "1"}'])
def test_a_record_file_that_is_no_whole_array_is_an_error(spark, scratch, text):
    with open(f"{scratch}/a.json", "w", encoding="utf-8") as f:
        f.write(text)  # cut off or not an array on purpose
    with pytest.raises(PySparkException, match="not one whole JSON array"):
        read_record_files(spark, f"{scratch}/a.json", layout="array").collect()


def test_json_lines_landing_keeps_keys_values_and_text(spark, scratch):
    records = [
        (1, '{\n  "code": "0007",\n  "product_name": "Chocolat \\u00e0 la fleur de sel",\n  "brands_tags": ["a", "b"]\n}'),
        (1, '{"code": "0007", "product_name": "Chocolat", "brands_tags": []}'),
        (2, '{"code": "9", "fat_100g": 38.5, "nested": {"k": [1, 2]}}'),
        (2, '{"code": "10", "truncated": '),  # made-up broken line
    ]
    df = spark.createDataFrame(records, "run_id bigint, record string")
    land_records(df, f"{scratch}/landing")
    back = read_landing(spark, f"{scratch}/landing")
    got = sorted((r.run_id, json.dumps(json.loads(r.record), sort_keys=True)) for r in back.collect())
    want = sorted((rid, json.dumps(json.loads(t), sort_keys=True)) for rid, t in records[:3])
    assert got == want


def test_record_files_in_both_layouts(spark, scratch):
    # Made-up landing files: a pretty-printed array, an empty array and JSON Lines.
    with open(f"{scratch}/a.json", "w", encoding="utf-8") as f:
        f.write('[\n  {"code": "0012", "fat_100g": 1.5},\n  {"code": "12", "brands_tags": ["x"]}\n]\n')
    with open(f"{scratch}/empty.json", "w", encoding="utf-8") as f:
        f.write("[]")
    with open(f"{scratch}/b.jsonl", "w", encoding="utf-8") as f:
        f.write('{"code": "1"}\n{"code": "2", "fat_100g": "3"}\n')
    arr = read_records(read_record_files(spark, f"{scratch}/*.json", layout="array"), keep=())
    assert sorted((r.code, r.fat_100g, r.brands_tags) for r in arr.collect()) == [("0012", 1.5, None), ("12", None, ["x"])]
    lines = read_records(read_record_files(spark, f"{scratch}/b.jsonl"), keep=())
    assert sorted((r.code, r.fat_100g) for r in lines.collect()) == [("1", None), ("2", 3.0)]


def test_empty_landing_reads_as_no_rows(spark, scratch):
    assert read_landing(spark, f"{scratch}/nothing-landed").count() == 0


def test_landing_replaces_all_or_only_the_written_runs(spark, scratch):
    first = spark.createDataFrame([(1, '{"code": "a"}'), (2, '{"code": "b"}')], "run_id bigint, record string")
    second = spark.createDataFrame([(2, '{"code": "c"}')], "run_id bigint, record string")
    land_records(first, f"{scratch}/all")
    land_records(second, f"{scratch}/all")
    assert sorted((r.run_id, json.loads(r.record)["code"]) for r in read_landing(spark, f"{scratch}/all").collect()) == [(2, "c")]
    land_records(first, f"{scratch}/runs", replace="runs")
    land_records(second, f"{scratch}/runs", replace="runs")
    got = sorted((r.run_id, json.loads(r.record)["code"]) for r in read_landing(spark, f"{scratch}/runs").collect())
    assert got == [(1, "a"), (2, "c")]
