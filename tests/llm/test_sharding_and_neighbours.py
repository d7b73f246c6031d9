"""Shards and nearest vectors against brute force, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapcat.llm.components import connected_components
from snapcat.llm.neighbours import CentreGraph, _listed, fit_clusters, nearest_vectors
from snapcat.llm.sharding import shard_rows


def test_shards_are_even_gapless_and_keep_groups(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i), int(rng.integers(1, 50)), f"g{i // 3}" if i > 2000 else "hot", "x") for i in range(6000)]
    frame = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, size long, grp string, shard_note string")
    found = shard_rows(frame, 8, "size", "grp", "doc_id").toPandas()
    assert len(found) == 6001
    totals = found.groupby("shard")["size"].sum()
    assert len(totals) == 8 and totals.max() <= 1.02 * totals.mean() and totals.min() >= 0.98 * totals.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in found.groupby("shard").slot)
    split = found[found.grp != "hot"].groupby("grp").shard.nunique()
    assert (split > 1).sum() <= 7
    assert shard_rows(frame.limit(0), 8, "size", "grp", "doc_id").count() == 0


def test_neighbours_match_brute_force_with_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + 0.3 * rng.normal(size=16)).tolist() for i in range(1500)]
    vectors[100:400] = [vectors[100]] * 300
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = nearest_vectors(rows, F.col("vec_id") % 50 == 0).toPandas()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for query, own in found.groupby("query_id"):
        score = unit @ unit[query]
        order = [int(j) for j in np.lexsort((np.arange(1500), -score.round(12))) if j != query][:5]
        own = own.sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, score[own.vec_id])
        hits, total = hits + len(set(order) & set(own.vec_id)), total + 5
    assert total == 150 and hits >= 0.9 * total
    assert nearest_vectors(rows.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_lists_hold_one_topic_each_with_thousands_of_centres():
    rng = np.random.default_rng(5)
    topic = rng.integers(0, 50, 8192)
    vectors = rng.normal(size=(50, 16))[topic] + 0.02 * rng.normal(size=(8192, 16))
    centres = fit_clusters(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 4096)
    batch = pa.record_batch({"id": topic, "vector": list(vectors)})
    lists = pa.Table.from_batches(_listed(CentreGraph(centres), 1)(batch)).group_by("list").aggregate([("id", "count_distinct")])
    assert np.mean(lists["id_count_distinct"].to_numpy() == 1) > 0.95


@pytest.mark.parametrize("topics", [0, 30, 1500])
def test_graph_finds_the_nearest_of_thousands_of_centres(topics):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(20_512, 32))
    if topics:
        vectors = 0.1 * vectors + rng.normal(size=(topics, 32))[rng.integers(0, topics, len(vectors))]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centres = fit_clusters(vectors[512:], 4096)
    graph = CentreGraph(centres)
    found = np.concatenate([graph.search(vectors[i:i + 128], 1.25)[0].argmin(axis=1) for i in range(0, 512, 128)])
    assert np.mean(found == (vectors[:512] @ centres.T).argmax(axis=1)) > 0.95


@pytest.mark.parametrize("exact", [False, True])
@pytest.mark.parametrize("topics", [0, 40])
def test_neighbours_of_many_vectors(spark, topics, exact):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(20_000, 64))
    if topics:
        vectors = 0.05 * vectors + rng.normal(size=(topics, 64))[rng.integers(0, topics, len(vectors))]
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(20_000), "embedding": list(vectors)}))
    found = nearest_vectors(rows, F.col("vec_id") % 50 == 0, exact=exact).toPandas().sort_values(["query_id", "rank"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = unit[::50] @ unit.T
    score[np.arange(400), np.arange(0, 20_000, 50)] = -9
    wanted, got = np.argsort(-score, axis=1)[:, :5], found.vec_id.to_numpy().reshape(400, 5)
    hits = sum(len(set(a) & set(b)) for a, b in zip(wanted.tolist(), got.tolist(), strict=True))
    assert hits == 2000 if exact else hits >= 1900


def test_tiny_and_huge_numbers_and_repeated_ids(spark):
    rows = [(0, [1e-200, 0.0]), (1, [1e200, 1e199]), (2, [1.0, 1.0]), (2, [0.0, 1.0]), (50, [0.0, -3.0]), (50, [5.0, 0.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    near = {(r.query_id, r["rank"]): (r.vec_id, round(r.score, 6)) for r in found.collect()}
    assert near == {(0, 1): (50, 1.0), (0, 2): (1, 0.995037), (0, 3): (2, 0.707107),
                    (50, 1): (0, 0.0), (50, 2): (1, -0.099504), (50, 3): (2, -0.707107)}


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = {r.node: r.label for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
