"""Catalog versions laid out by code: same rows, joined without a shuffle, and kept up by merges."""

from __future__ import annotations

from dataclasses import replace

import pytest

from snapcat.operators import merge
from snapcat.plans import jobs
from snapcat.sources.buckets import bucket_count
from snapcat.sources.snapshots import committed_data, publish_snapshot, read_committed, read_version
from tests.test_merge import catalog, triples


@pytest.fixture()
def shuffled_joins(spark):
    """Small tables would be broadcast otherwise, which hides what happens to large ones."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def versions(spark, root, buckets):
    old = [(str(i), i, "old") for i in range(200)] + [("7", 1, "again"), (None, 3, "no code")]
    new = [(str(i), i + 1, "new") for i in range(100, 300)] + [(None, 4, "no code")]
    return [read_committed(spark, publish_snapshot(catalog(spark, rows), root, "x", v, buckets=buckets))
            for v, rows in ((1, old), (2, new))]


def exchanges(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_versions_in_buckets_join_without_a_shuffle(spark, scratch, shuffled_joins):
    plain = merge.align_on_key(*versions(spark, f"{scratch}/plain", None))
    laid_out = merge.align_on_key(*versions(spark, f"{scratch}/it's laid out", 4))
    assert exchanges(plain) > 0 and exchanges(laid_out) == 0
    assert sorted(map(tuple, laid_out.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith(("reading_", "writing_"))]


def test_merges_keep_the_layout(spark, scratch):
    spec = replace(jobs.CHOCOLATES_FR, required=("product_name",))
    publish_snapshot(catalog(spark, [("1", 1, "a"), ("2", 1, "b"), (None, 1, "c")]), scratch, spec.name, 1, buckets=3)
    target, counts = jobs.run_apply(spark, catalog(spark, [("2", 5, "B"), ("3", 5, "C")]), scratch, 2, spec)
    assert bucket_count(spark, committed_data(spark, target)) == 3
    assert triples(read_version(spark, scratch, spec.name)) == sorted(
        [("1", 1, "a"), ("2", 5, "B"), ("3", 5, "C"), (None, 1, "c")], key=repr)
    assert (counts.inserted, counts.updated, counts.rows_after) == (1, 1, 4)


def test_only_parquet_has_buckets(spark, scratch):
    with pytest.raises(ValueError, match="Parquet"):
        publish_snapshot(catalog(spark, []), scratch, "x", 1, fmt="orc", buckets=2)
