"""Moving a catalog of comma-separated text over: made-up parts with odd headers, quotes and leftovers."""

from __future__ import annotations

import pathlib

import pytest

from snapcat.sources.csv_catalog import import_csv_catalog
from snapcat.sources.snapshots import read_committed


def test_committed_versions_are_published_again(spark, scratch):
    def write(name, text):
        path = pathlib.Path(scratch, "old", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())

    write("chocolates_5/part-0.csv", 'code,product_name,energy-kcal_100g,extra\n007,"a, \\"b\\"\nc",5.5,x\n\n8,"",n/a\n,,,\n')
    write("chocolates_5/part-1.csv", "unique_scans_n,code\n 3 , 9 \n4.5,10,surplus\n")
    write("chocolates_5/_part-2.csv", "code\nno\n")
    write("chocolates_5/_SUCCESS", "")
    write("chocolates_6/part-0.csv", "code\nno\n")
    write("chocolates_7_temp/part-0.csv", "code\nno\n")
    write("chocolates_7_temp/_SUCCESS", "")
    [(version, path)] = import_csv_catalog(spark, f"{scratch}/old", f"{scratch}/new", "chocolates")
    rows = read_committed(spark, path).select("code", "product_name", "energy_kcal_100g", "unique_scans_n").collect()
    assert version == 5 and sorted(map(tuple, rows), key=repr) == sorted([
        ("007", 'a, "b"\nc', 5.5, None), ("8", None, None, None), (None, None, None, None), (" 9 ", None, None, 3),
        ("10", None, None, None)], key=repr)
    with pytest.raises(FileExistsError):
        import_csv_catalog(spark, f"{scratch}/old", f"{scratch}/new", "chocolates")


def test_a_catalog_of_text_is_refreshed_in_place(spark, scratch):
    from snapcat.plans.jobs import run_refresh_csv, staged_rows
    from snapcat.sources.csv_catalog import read_csv_version
    from snapcat.sources.snapshots import root_version
    from tests.test_streaming import record

    old = pathlib.Path(scratch, "chocolates_5")
    old.mkdir()
    (old / "part-0.csv").write_bytes(b'product_name,code,energy-kcal_100g\n"a, \\"b\\"\nc",007,5.5\n,,\nOld,8,1\n" x \\\\",9,\n')
    (old / "_SUCCESS").touch()
    # Made-up names with every sign that the format must quote.
    texts = [record("8", 3, 'New "8", \\ and\nmore\\'), record("10", 3, " ten "), record("11", 3, "")]
    delta = staged_rows(spark.createDataFrame([(t,) for t in texts], "record string"), 0)
    before = sorted(((r.code, r.product_name) for r in read_csv_version(spark, str(old)).collect()), key=repr)
    target, rows_before, rows_after = run_refresh_csv(spark, delta, scratch, 9)
    after = sorted(((r.code, r.product_name) for r in read_csv_version(spark, target).collect()), key=repr)
    assert (rows_before, rows_after) == (4, 5)
    assert after == sorted([r for r in before if r[0] != "8"] + [("8", 'New "8", \\ and\nmore\\'), ("10", " ten ")], key=repr)
    assert root_version(spark, scratch, "chocolates")[0] == 9
    header = next(p for p in pathlib.Path(target).glob("*.csv")).read_text().split("\n")[0]
    assert "energy-kcal_100g" in header and "saturated_fat_100g" in header
    with pytest.raises(Exception, match="(?i)exists"):
        run_refresh_csv(spark, delta, scratch, 9)
