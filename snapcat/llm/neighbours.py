"""Nearest vectors by cosine through balanced posting lists.

A bounded sample of the vectors is halved again and again at its median along the line between two means, which gives clusters of
equal size.  The centres are searched through a graph in memory.  Every vector is listed under its nearest centre and, if it lies
at a boundary, under others that are nearly as near.  A query reads the lists whose centres are not much farther than the nearest
one: this ratio of distances alone decides how many, so few where topics are apart and many where vectors have no structure.
Lists that follow each other in the halving are near each other and form a block, which a query visits once.

``exact`` finds every neighbour instead.  Each list is cut in rings by the angle to its centre, and angles obey the triangle
inequality, so a query reads every ring that can hold one of its nearest vectors.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcat.llm.work import map_batches, read_table, saved

#: Vectors that the clusters are fitted on, about, and the most clusters.
SAMPLE, MOST_CLUSTERS = 20_000, 4096
#: A vector is listed under centres up to SPREAD times as far as its nearest, COPIES at most; a query reads up to REACH times.
SPREAD, COPIES, REACH = 1.1, 3, 1.25
#: Width of a ring in radians.
RING = 0.125
#: Numbers in the vectors of a block, and queries, that are compared in one place, at most.
BLOCK_NUMBERS, BLOCK_QUERIES = 1 << 22, 1 << 16


class CentreGraph:
    """Centres of length 1, each linked to its nearest ones, in layers of which each holds every eighth centre of the next.

    Centres come in the order of the halving, where near ones follow each other.  A group of centres that is larger than the
    links of its members, and so may link to itself only, thus has members in the layer above, from where it is entered.
    """

    def __init__(self, centres: np.ndarray, links: int = 16, step: int = 8, top: int = 64):
        self.centres, self.layers, self.stride = centres.astype(np.float32), [], 1
        self.gap = np.zeros(len(centres), np.float32)
        while len(centres) > top * self.stride:
            own = self.centres[::self.stride]
            near = np.vstack([np.argsort(-(own[i:i + 512] @ own.T), axis=1)[:, :links + 1] for i in range(0, len(own), 512)])
            one, other = np.repeat(np.arange(len(own)), links + 1), near.ravel()
            pairs = np.unique(np.concatenate((one * len(own) + other, other * len(own) + one)))
            start = np.searchsorted(pairs, np.arange(len(own) + 1) * len(own))
            self.layers.insert(0, (self.stride, start, pairs % len(own) * self.stride))
            self.stride *= step
        for i in range(0, len(centres), 512):
            far = self._far(self.centres[i:i + 512] @ self.centres.T)
            far[np.arange(len(far)), np.arange(i, i + len(far))] = 4
            self.gap[i:i + 512] = far.min(axis=1)

    @staticmethod
    def _far(cosine: np.ndarray) -> np.ndarray:
        return np.maximum(2 - 2 * cosine, 0)

    def search(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance of each vector (of length 1) to the centres that the search met, infinite for others, and a limit.

        In each layer the search follows the links of all centres within the limit, which is ``ratio`` times the distance of
        the nearest one or, for a vector closer to it than that, of the nearest one's own neighbour.
        """
        vectors = vectors.astype(np.float32)
        far = np.full((len(vectors), len(self.centres)), np.inf, np.float32)
        far[:, ::self.stride] = self._far(vectors @ self.centres[::self.stride].T)
        every = np.arange(len(far))

        def limit() -> np.ndarray:
            best = far.argmin(axis=1)
            return ratio**2 * np.maximum(far[every, best], self.gap[best])[:, None]

        for stride, start, other in self.layers:
            waits = np.isfinite(far)
            while True:
                row, centre = np.nonzero(waits & (far <= limit()))
                if not len(row):
                    break
                waits[row, centre] = False
                begin = start[centre // stride]
                count = start[centre // stride + 1] - begin
                place = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
                met = np.zeros_like(waits)
                met[np.repeat(row, count), other[place]] = True
                row, centre = np.nonzero(met & np.isinf(far))
                far[row, centre] = self._far(np.einsum("ij,ij->i", vectors[row], self.centres[centre]))
                waits[row, centre] = True
        return far, limit()


def fit_clusters(sample: np.ndarray, clusters: int) -> np.ndarray:
    """Centres, of length 1, of balanced clusters of vectors of length 1, by halving."""
    parts = [np.arange(len(sample))]
    random = np.random.default_rng(3)
    while len(parts) < clusters and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            own = sample[part]
            a, b = own[random.choice(len(own), 2, replace=False)]
            for _ in range(4):
                side = own @ (a - b) > np.median(own @ (a - b))
                if side.any():
                    a, b = own[side].mean(axis=0), own[~side].mean(axis=0)
            order = np.argsort(own @ (a - b), kind="stable")
            halves += [part[order[:len(order) // 2]], part[order[len(order) // 2:]]]
        parts = halves
    centres = np.array([sample[p].mean(axis=0) for p in parts])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors times powers of two, which changes no cosine but keeps squares of tiny and huge numbers in range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _matrix(column: pa.Array) -> np.ndarray:
    return _scaled(column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1))


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _listed(graph: CentreGraph, copies: int):
    """Lists of each vector: those of its nearest centre and of up to ``copies`` - 1 nearly as near, and its angle to each."""

    def make(batch: pa.RecordBatch):
        for at in range(0, len(batch), 128):
            part = batch.slice(at, 128)
            unit = _units(_matrix(part.column("vector")))
            far, _ = graph.search(unit, SPREAD)
            row, centre = np.nonzero(far <= SPREAD**2 * far.min(axis=1, keepdims=True))
            order = np.lexsort((far[row, centre], row))
            row, centre = row[order], centre[order]
            near = np.arange(len(row)) - np.searchsorted(row, row) < copies
            row, centre = row[near], centre[near]
            angle = np.arccos(np.clip(np.einsum("ij,ij->i", unit[row], graph.centres[centre].astype(np.float64)), -1, 1))
            yield pa.RecordBatch.from_arrays([pa.array(centre), pa.array(angle), *part.take(pa.array(row)).columns],
                                             ["list", "angle", *part.schema.names])

    return make


def _near_lists(centres: np.ndarray, rings: pa.Table):
    """Rings that each vector reads: all of the lists within reach."""
    lists, of = np.unique(rings["list"].to_numpy(), return_inverse=True)
    graph = CentreGraph(centres[lists])  # without empty lists

    def reads(unit: np.ndarray) -> np.ndarray:
        far, limit = graph.search(unit, REACH)
        return (far <= limit)[:, of]

    return reads


def _needed_rings(centres: np.ndarray, rings: pa.Table, count: int):
    """Rings that can hold one of the ``count`` nearest vectors of each vector."""
    of, low, high, ids = (rings[c].to_numpy() for c in ("list", "low", "high", "ids"))
    few = min(count + 1, len(of))

    def reads(unit: np.ndarray) -> np.ndarray:
        angles = np.arccos(np.clip(unit @ _units(centres).T, -1, 1))[:, of]
        # The rings that are nearest at their far side hold enough vectors: the query itself and ``count`` others.
        far = angles + high
        near = np.argpartition(far, few - 1, axis=1)[:, :few]
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), axis=1), 1)
        enough = np.minimum((np.cumsum(ids[near], axis=1) <= count).sum(axis=1), few - 1)
        bound = far[np.arange(len(far)), near[np.arange(len(far)), enough]]
        # The centres of the graph are rounded, and so are angles near 0.
        return np.maximum(angles - high, low - angles) <= bound[:, None] + 1e-5

    return reads


def _asked(reads, rings: pa.Table, size: int, blocks: int):
    """Blocks of about ``size`` vectors that each query visits, as they have a ring that it reads."""
    start, end = rings["start"].to_numpy(), rings["end"].to_numpy()
    edges = np.arange(blocks) * size
    first, last = np.searchsorted(end, edges, "right"), np.searchsorted(start, np.append(edges[1:], end[-1]), "left")

    def make(batch: pa.RecordBatch):
        for at in range(0, len(batch), 128):
            part = batch.slice(at, 128)
            before = np.pad(np.cumsum(reads(_units(_matrix(part.column("vector")))), axis=1), ((0, 0), (1, 0)))
            row, block = np.nonzero(before[:, last] > before[:, first])
            yield pa.RecordBatch.from_arrays([pa.array(block), *part.take(pa.array(row)).columns],
                                             ["block", *part.schema.names])

    return make


def _compare(count: int):
    """Nearest vectors of each query among one block, where a vector can come from several lists."""
    enough = COPIES * (count + 1)

    def run(queries: pa.Table, listed: pa.Table) -> pa.Table:
        out: list[tuple[int, int, float]] = []
        if len(queries) and len(listed):
            ids = listed["ids"].combine_chunks()
            vectors, asked = (_matrix(t["vector"].combine_chunks()) for t in (listed, queries))
            length = np.linalg.norm(vectors, axis=1)
            unit = vectors / length[:, None]
            for at, query in enumerate(queries["id"].to_pylist()):
                if at % 64 == 0:
                    near = asked[at:at + 64] @ unit.T
                vector, size = asked[at], np.linalg.norm(asked[at])
                own = near[at % 64]
                least = np.partition(own, -enough)[-enough] - 1e-9 * size if len(own) > enough else -np.inf
                # The product of many vectors at once rounds differently from place to place; scores must not.
                hits = np.flatnonzero(own >= least)
                score = np.einsum("ij,j->i", vectors[hits], vector) / (length[hits] * size)
                found = sorted({(-value, other) for value, others in zip(score, ids.take(pa.array(hits)).to_pylist(), strict=True)
                                for other in others if other != query})
                out += [(query, other, -value) for value, other in found[:count]]
        query, other, score = zip(*out, strict=True) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(other, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    return run


def nearest_vectors(vectors: DataFrame, is_query, count: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding", exact: bool = False) -> DataFrame:
    """For every row that ``is_query`` holds for, its ``count`` nearest other rows: query_id, rank, vec_id and score.

    Nearness is the cosine of the original vectors in double precision; ties go to the smaller id.  Some neighbours can be missed,
    fewer than one in ten in tests; ``exact`` finds all of them and reads more.  Vectors that are null, zero or of another length
    than most, and those with a null or non-finite number, take no part, nor do null ids.  Copies of one vector tie everywhere, so
    they are one entry that names the ``count`` + 1 smallest ids, which are all that can be in a result.  Ids should be unique: of
    rows that share one, that with the smallest vector asks, and a query near several of them can return fewer rows.
    """
    numbers = F.col(vector_col).cast("array<double>")
    rows = vectors.where(F.col(id_col).isNotNull() & numbers.isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), numbers.alias("vector"), is_query.alias("asks"))
    fine = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists("vector", lambda x: x != 0))
    most = fine.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    if most is None:
        return vectors.sparkSession.createDataFrame([], empty)
    fine = saved(fine.where(F.size("vector") == most.n), "vectors")
    order = Window.partitionBy("vector").orderBy("id")
    entries = saved(fine.select("id", "vector").distinct().withColumn("place", F.row_number().over(order))
                    .where(F.col("place") <= count + 1).groupBy("vector")
                    .agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids", "vector"),
                    "vector-entries")
    total = entries.count()
    share = min(1.0, SAMPLE / total)
    sample = np.array([r.vector for r in entries.where(
        F.pmod(F.xxhash64("vector"), F.lit(1000003)) < share * 1000003).select("vector").toLocalIterator()])
    if not len(sample):
        sample = np.array([entries.first().vector])
    centres = fit_clusters(_units(_scaled(sample)), min(MOST_CLUSTERS, max(1, total // 64), max(1, len(sample) // 4)))

    listed = saved(map_batches(entries, _listed(CentreGraph(centres), 1 if exact else COPIES),
                               "list bigint, angle double, ids array<bigint>, vector array<double>")
                   .withColumn("ring", F.floor(F.col("angle") / RING)), "posting-lists")
    rings = (listed.groupBy("list", "ring").agg(F.min("angle").alias("low"), F.max("angle").alias("high"),
                                                F.sum(F.size("ids")).alias("ids"), F.count("*").alias("entries"))
             .toArrow().sort_by([("list", "ascending"), ("ring", "ascending")]))
    end = np.cumsum(rings["entries"].to_numpy())
    rings = rings.append_column("start", pa.array(end - rings["entries"].to_numpy())).append_column("end", pa.array(end))
    # Blocks grow with the table, so that queries are sent to few, but many enough to be compared side by side.
    size = max(64, min(int(16 * total**0.5), BLOCK_NUMBERS // most.n))
    blocks = max(1, int(end[-1]) // size)
    asks = fine.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    parts = max(1, ceil(asks.count() / BLOCK_QUERIES))
    reads = _needed_rings(centres, rings, count) if exact else _near_lists(centres, rings)
    left = (map_batches(asks, _asked(reads, rings, size, blocks), "block bigint, id bigint, vector array<double>")
            .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")))
    places = vectors.sparkSession.createDataFrame(rings.select(["list", "ring", "start", "entries"]))
    right = (listed.join(F.broadcast(places), ["list", "ring"])
             .withColumn("block", F.expr(f"least((start + pmod(xxhash64(vector), entries)) div {size}, {blocks - 1})"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    found = (left.groupBy("block", "part").cogroup(right.select("block", "part", "ids", "vector").groupBy("block", "part"))
             .applyInArrow(_compare(count), "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest ``embeddings`` of every row whose id is divisible by 50, among all rows."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
