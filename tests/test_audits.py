"""Repeated codes: what tells two lines apart, and what is shuffled to find out."""

from __future__ import annotations

from snapcat.operators import audits
from snapcat.plans import reports
from tests.conftest import data_dir


def test_lines_of_a_code_are_told_apart_by_every_value(spark):
    lines = [
        ("null or text", None, "x"), ("null or text", "x", None),
        ("null or empty", None, ""), ("null or empty", "", None), ("null or empty", None, None),
        ("comma", "a,b", "c"), ("comma", "a", "b,c"),
        ("same", "é", None), ("same", "é", None),
        ("both", "a", "b"), ("both", "a", "b"), ("both", "a", "B"),
        ("once", "a", "b"),
        (None, "a", "b"), (None, "a", "b"),
    ]
    found = audits.duplicate_code_report(spark.createDataFrame(lines, "code string, a string, b string"), ["code", "a", "b"])
    assert {r.code: (r.n_rows, r.n_distinct_rows) for r in found.collect()} == {
        "null or text": (2, 2), "null or empty": (3, 3), "comma": (2, 2), "same": (2, 1), "both": (3, 2), None: (2, 1)}


def test_texts_of_the_dump_are_not_shuffled(spark):
    text = reports.duplicate_code_report(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "product_name" in text and "product_name" not in text[:text.rindex("Exchange")]
