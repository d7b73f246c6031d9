"""Column functions against plain-Python versions on many generated values, in one Spark job each."""

from __future__ import annotations

import datetime as dt
import random
import re

from snapcat.functions import epoch_to_iso, join_tags, parse_decimal, parse_integer, split_tags

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")


def test_epoch_to_iso_matches_python(spark):
    rnd = random.Random(3)
    values = [rnd.randint(-2_000_000_000, 4_000_000_000) for _ in range(2000)] + [0, -1, 86_399, 86_400, 1711852200]
    got = spark.createDataFrame([(v,) for v in values], "t bigint").select("t", epoch_to_iso("t").alias("iso")).collect()
    epoch = dt.datetime(1970, 1, 1)
    for r in got:
        assert r.iso == (epoch + dt.timedelta(seconds=r.t)).strftime("%Y-%m-%dT%H:%M:%SZ"), r.t


def python_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    # An overflowing literal is infinity, as a DOUBLE cast gives.
    return float(t) if DECIMAL.fullmatch(t) else None


def python_integer(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not INTEGER.fullmatch(t):
        return None
    v = int(t)
    return v if -2**63 <= v < 2**63 else None


def test_number_parsing_matches_python(spark):
    rnd = random.Random(5)
    pieces = ["1", "12", "0", "-", "+", ".", "5", "e", "E3", ",", " ", "n/a", "7.25", "1e-2", "\t", "x", "99999999999999999999"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 4))) for _ in range(3000)] + [None]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", parse_decimal("s").alias("d"), parse_integer("s").alias("i")).collect()
    for r in rows:
        want = python_decimal(r.s)
        assert (r.d is None and want is None) or (r.d is not None and want is not None and (
            r.d == want or abs(r.d - want) <= 1e-9 * max(1, abs(want)))), r.s
        assert r.i == python_integer(r.s), r.s


def test_split_and_join_match_python(spark):
    rnd = random.Random(9)
    alphabet = ["a", "b", "é", ",", " ", "en:x", ""]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(2000)] + [None]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        "s", split_tags("s").alias("parts"), split_tags("s", trim=True).alias("trimmed"),
        join_tags(split_tags("s")).alias("joined")).collect()
    for r in rows:
        if r.s is None:
            assert r.parts is None and r.trimmed is None and r.joined == ""
            continue
        assert r.parts == r.s.split(",")
        assert r.trimmed == [p.strip(" ") for p in r.s.split(",")]
        assert r.joined == r.s
