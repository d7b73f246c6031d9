"""Ranked lexical search: the documents with the highest BM25 scores for each query, by the Best Position Algorithm.

Documents are dealt into shards of bounded size.  A shard has one impact list for each query term, highest impact first.  A query
reads its lists in parallel, a deeper piece each time.  Every document met is scored at once by direct access to all
lists, which also marks its position in each.  A document not met yet must stand behind the best position of every list: the end of
its unbroken run of marked entries.  The impacts that follow there add up to a bound for all of them.  It falls faster than one from the
positions last read, and once it lies strictly below the k-th best score, the shard is done, equal scores included.  The
best of all shards are then ranked together.

Scores are whole numbers: BM25 with k1 = 0.8 and b = 0.9, so results do not depend on the order in which terms are added.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from snapcat.llm.words import text_slices, words
from snapcat.llm.work import lists, map_batches, read_table, saved

#: Distinct query terms searched at once; more queries take further passes.
BLOCK_TERMS = 8192
#: Documents times query terms of a shard.
SHARD_CELLS = 1 << 24


@dataclass
class Query:
    """A query's number and the hashes of its distinct terms."""

    number: int
    terms: np.ndarray


def _query_blocks(queries: DataFrame):
    """Queries (``number``, ``text``) in blocks of bounded size, each with the ascending hashes of all its terms."""
    def hashed(batch: pa.RecordBatch):
        for rows, texts in text_slices(batch, "text"):
            found = words(texts, lower=True, plain=True)
            yield pa.RecordBatch.from_arrays([rows.column(0), lists(found.hash.view(np.int64), found.first)], ["number", "terms"])

    block, known = [], np.zeros(0, np.uint64)
    for number, terms in map_batches(queries, hashed, "number bigint, terms array<bigint>").toLocalIterator():
        own = np.unique(np.array(terms, np.int64).view(np.uint64))
        wider = np.union1d(known, own)
        if block and len(wider) > BLOCK_TERMS:
            yield block, known
            block, wider = [], own
        if len(own):
            block.append(Query(number, own))
            known = wider
    if block:
        yield block, known


def _postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Each document with a term: its number of terms, and which of the ``known`` terms it holds how often."""
    def count(batch: pa.RecordBatch):
        for rows, texts in text_slices(batch, "text"):
            found = words(texts, lower=True, plain=True)
            at = np.minimum(np.searchsorted(known, found.hash), len(known) - 1)
            hit = known[at] == found.hash
            pairs, times = np.unique(found.row[hit] * len(known) + at[hit], return_counts=True)
            first = np.searchsorted(pairs, np.arange(len(found.first)) * len(known))
            size = np.diff(found.first)
            out = pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(size), lists((pairs % len(known)).astype(np.int32), first), lists(times, first)],
                ["id", "size", "terms", "times"])
            yield out.filter(pa.array(size > 0))

    schema = StructType([StructField("id", docs.schema["id"].dataType),
                         *StructType.fromDDL("size bigint, terms array<int>, times array<bigint>").fields])
    return saved(map_batches(docs, count, schema), "postings")


def _statistics(postings: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Number of documents, their terms with repeats, and how many documents hold each query term."""
    def count(batch: pa.RecordBatch):
        held = np.bincount(pc.list_flatten(batch.column(1)).to_numpy(), minlength=terms)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-2, terms)), pa.array(np.concatenate(([len(batch), pc.sum(batch.column(0)).as_py()], held)))],
            ["term", "n"])

    total = np.zeros(terms + 2, np.int64)
    for term, n in (map_batches(postings.select("size", "terms"), count, "term bigint, n bigint")
                    .groupBy("term").agg(F.sum("n")).collect()):
        total[term + 2] = n
    return int(total[0]), int(total[1]), total[2:]


@dataclass
class ImpactLists:
    """Impact lists of a shard, end to end, each closed by an entry of impact 0.

    ``place`` has the entry of each document (row) and term (column); without one, it is the very last, of impact 0.
    """

    impact: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, docs: int, terms: int) -> ImpactLists:
        every = np.arange(terms)
        doc, term = np.concatenate((doc, np.full(terms, docs))), np.concatenate((term, every))
        impact = np.concatenate((impact, np.full(terms, -1)))
        order = np.lexsort((-impact, term))
        doc, term, impact = doc[order], term[order], np.maximum(impact[order], 0)
        place = np.full((docs + 1, terms), len(doc), np.int32)
        place[doc, term] = np.arange(len(doc))
        return cls(np.append(impact, 0), doc, np.searchsorted(term, np.arange(terms + 1)), place)


def best_documents(shard: ImpactLists, terms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` documents with the highest sums of impacts above 0, equal sums by ascending number.

    Returns the documents, their sums, and how many documents were scored.
    """
    begin, end = shard.first[terms], shard.first[terms + 1] - 1
    marked = np.zeros(len(shard.impact), bool)
    met = np.zeros(len(shard.place), bool)
    met[-1] = True
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    ahead, read, depth = begin.copy(), 0, 2 * k
    while True:
        new = np.unique(np.concatenate([shard.doc[a + read:min(a + read + depth, b)] for a, b in zip(begin, end, strict=True)]))
        new = new[~met[new]]
        met[new] = True
        at = shard.place[new[:, None], terms]
        marked[at] = True
        docs, scores = np.concatenate((docs, new)), np.concatenate((scores, shard.impact[at].sum(axis=1)))
        best = np.lexsort((docs, -scores))[:k]
        docs, scores = docs[best], scores[best]
        read, depth = read + depth, 2 * depth
        ahead = np.array([a + marked[a:b + 1].argmin() for a, b in zip(ahead, end, strict=True)])
        if (len(docs) == k and shard.impact[ahead].sum() < scores[-1]) or (ahead == end).all():
            return docs[scores > 0], scores[scores > 0], int(met.sum()) - 1


def _search(block: list[Query], known: np.ndarray, postings: DataFrame, k: int) -> DataFrame:
    """Best documents of each shard for every query of a block: ``number``, ``id`` and ``score``."""
    count, length, held = _statistics(postings, len(known))
    weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    terms = [(q.number, np.searchsorted(known, q.terms)) for q in block]
    most = max(64, SHARD_CELLS // len(known))

    def search(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.take(pc.sort_indices(rows["id"])).combine_chunks()
        size = rows["size"].to_numpy()
        held = pc.list_value_length(rows["terms"]).to_numpy()
        doc, term = np.repeat(np.arange(len(size)), held), pc.list_flatten(rows["terms"]).to_numpy()
        times = pc.list_flatten(rows["times"]).to_numpy()
        long = 10 + 90 * size * count // length
        impact = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * long[doc]))
        shard = ImpactLists.of(doc, term, impact, len(size), len(known))
        found = [(number, *best_documents(shard, own, k)[:2]) for number, own in terms]
        docs = np.concatenate([d for _, d, _ in found])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([n for n, _, _ in found], [len(d) for _, d, _ in found])),
             rows["id"].combine_chunks().take(pa.array(docs)), pa.array(np.concatenate([s for _, _, s in found]))],
            ["number", "id", "score"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            at = 0
            while at < len(batch):
                part = batch.slice(at, most - size)
                held, size, at = [*held, part], size + len(part), at + len(part)
                if size == most:
                    yield search(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield search(pa.Table.from_batches(held))

    schema = StructType([StructField("number", LongType()), StructField("id", postings.schema["id"].dataType),
                         StructField("score", LongType())])
    return postings.mapInArrow(run, schema)


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: ``query``, ``rank`` (from 1), ``id`` and ``score``.

    Terms are runs of letters and digits, letters A to Z lower-cased; every term of a query counts once.  Only documents with a
    score above 0 are returned, equal scores by ascending id.  Null or blank texts match nothing, on either side.  Repeated documents are
    ranked one by one, and so are repeated queries, which then share an id.  Other columns are ignored.
    """
    asked = saved(queries.select(F.monotonically_increasing_id().alias("number"), F.col(query_col).alias("query"),
                                 F.col(query_text_col).alias("text")), "queries")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = None
    for block, known in _query_blocks(asked.select("number", "text")):
        part = _search(block, known, _postings(texts, known), k)
        found = part if found is None else found.union(part)
    if found is None:
        found = texts.limit(0).select(F.lit(0).cast("bigint").alias("number"), "id", F.lit(0).cast("bigint").alias("score"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("number", "query"), "number").select("query", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ``documents`` that match the words of each ``benchmark`` item best."""
    found = ranked_search(*(read_table(spark, tables_dir, name) for name in ("documents", "benchmark")))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
