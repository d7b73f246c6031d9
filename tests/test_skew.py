"""Operators on made-up data where one key holds about a third of all rows, against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapcat.operators import audits, merge
from snapcat.spec import CATALOG_COLUMNS, CATALOG_DDL

N = 6000
HOT = "0000000000001"


def rows(seed, n=N):
    """Made-up catalog rows: a third carry the hot code, brands are skewed the same way."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        code = HOT if i % 3 == 0 else f"{rnd.randint(2, n // 4):013d}"
        r = dict.fromkeys(CATALOG_COLUMNS)
        r.update(code=code, last_updated_t=rnd.randint(0, 50), product_name=f"p{rnd.randint(0, 9)}",
                 brands_tags="hot,other" if i % 3 else "hot", unique_scans_n=rnd.randint(0, 30),
                 energy_kcal_100g=float(rnd.randint(0, 900)))
        if i % 97 == 0:
            r["code"] = None
        out.append(tuple(r[c] for c in CATALOG_COLUMNS))
    return out


@pytest.fixture(scope="module")
def base(spark):
    return rows(1)


@pytest.fixture(scope="module")
def delta(spark):
    return rows(2, N // 2)


def as_df(spark, data):
    return spark.createDataFrame(data, CATALOG_DDL)


def idx(c):
    return CATALOG_COLUMNS.index(c)


def newest(data):
    best = {}
    key = [c for c in CATALOG_COLUMNS if c not in ("code", "last_updated_t")]

    def rank(r):
        return tuple((0, 0) if r[idx(c)] is None else (1, r[idx(c)]) for c in ["last_updated_t", *key])

    for r in data:
        if r[0] is None:
            continue
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return best


def test_newest_per_key_and_upsert_with_a_hot_code(spark, base, delta):
    winners = newest(delta)
    got = merge.newest_per_key(as_df(spark, delta))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(winners.values(), key=repr)
    up = merge.upsert(as_df(spark, base), got)
    want = [r for r in base if r[0] is None or r[0] not in winners] + list(winners.values())
    assert Counter(map(tuple, up.collect())) == Counter(want)


def test_literal_merge_and_alignment_multiply_hot_pairs(spark, base, delta):
    b = [(r[0], r[idx("last_updated_t")]) for r in base]
    d = [(r[0], r[idx("last_updated_t")]) for r in delta]
    bc, dc = Counter(k for k, _ in b if k is not None), Counter(k for k, _ in d if k is not None)
    literal = merge.merge_delta_side(as_df(spark, base), as_df(spark, delta))
    want_rows = sum(bc[k] * dc[k] for k in bc if k in dc) + sum(n for k, n in bc.items() if k not in dc) \
        + sum(1 for k, _ in b if k is None) + sum(n for k, n in dc.items() if k not in bc) + sum(1 for k, _ in d if k is None)
    assert literal.count() == want_rows
    aligned = merge.align_on_key(as_df(spark, base), as_df(spark, delta))
    assert aligned.count() == want_rows
    assert aligned.filter(F.col("in_base") & F.col("in_delta") & (F.col("code") == HOT)).count() == bc[HOT] * dc[HOT]


def test_directory_audit_with_a_hot_code(spark, base):
    df = as_df(spark, base).withColumn("snapshot", F.lit("v"))
    r = audits.blanked_rows_audit(df).first()
    counts = Counter(x[0] for x in base)
    assert r.rows == len(base) and r.null_code_rows == counts[None]
    assert r.distinct_codes == len([k for k in counts if k is not None])
    assert r.repeated_code_rows == sum(n for k, n in counts.items() if k is not None and n > 1)
