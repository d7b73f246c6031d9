"""Near-duplicate documents: a Jaccard join on word n-grams through parity sketches.

Two documents link when their n-gram sets A and B have |A and B| / |A or B| >= t.  Then their symmetric difference
has at most (1 - t) / (1 + t) * (|A| + |B|) members.  A parity sketch flips one bit of a long bit string for every
member, so the bits in which two sketches differ are never more than the members in which the sets differ.  Cut into
more blocks than that, two linked sketches agree in at least one whole block (pigeonhole principle), and an equality
join on blocks finds every linked pair.  A block is held as the XOR of random words for its set bits, in which a bit
set twice cancels as in the sketch itself.  Sets of similar size share a size band with one number of blocks; a
document also enters the next band where a partner could be.

The pairs are never listed.  Equal sets are one node from the start.  The documents of a block meet at the smallest
one, each document once at each such leader, where bit sketches rule out most pairs and the rest are verified on the
sets, leaving out pairs that are connected already.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.llm.components import connected_components
from snapcat.llm.work import map_batches, read_table, release_memory, saved, with_id
from snapcat.llm.words import Texts, mix, shingle_sets, text_slices, words

#: Ratio between the bounds of a size band.
BAND = 1.5
#: Documents that one task compares at a time; a leader with more is dealt out in blocks.
BLOCK = 1024


def most_different(size_sum: int, percent: int) -> int:
    """Largest symmetric difference of two linked sets whose sizes add up to ``size_sum``."""
    return size_sum * (100 - percent) // (100 + percent)


@lru_cache(None)
def blocks_of(band: int, percent: int) -> tuple[int, int]:
    """Blocks of a size band, and how many of a set's blocks may be empty without hiding a partner.

    Most of the band's smallest sets have no more empty blocks than that.
    """
    largest, smallest = math.ceil(BAND ** (band + 1)) - 1, BAND**band * percent / 100
    different, spare = most_different(2 * largest, percent), 0
    while True:
        blocks = different + 1 + spare
        needed = int(blocks * math.exp(-smallest / blocks))
        if needed <= spare:
            return blocks, spare
        spare = needed


def block_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Join keys of one set, given as ascending hashes; linked sets have a key in common.

    Empty blocks are left out: they would join unrelated sets.  A set with more of them than the band can spare also
    gives the keys of another, independent sketch, as do all its partners of which that is true.
    """
    if not len(members):
        return np.zeros(0, np.uint64)
    band = int(math.log(len(members)) / math.log(BAND) + 1e-9)
    out = []
    for b in (band, band + 1):
        if b > band and len(members) * 100 < percent * BAND ** b:
            break
        blocks, spare = blocks_of(b, percent)
        current, turn = members, 0
        while True:
            block = ((current >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            begin = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
            bits = np.bitwise_xor.reduceat(mix(current ^ np.uint64(0x5851F42D4C957F2D)), begin)
            out.append(mix(bits ^ mix(block[begin] + np.uint64((b << 40) + (turn << 34)))))
            if blocks - len(begin) <= spare:
                break
            turn += 1
            current = np.sort(mix(members + np.uint64(turn)))
    return np.concatenate(out)


def _shingled(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle sets of some texts, where each text's begin, and one hash for each whole set (0 if empty)."""
    members, first = shingle_sets(words(texts, lower=True), size)
    counts = np.diff(first)
    nodes = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        nodes[full] = mix(np.bitwise_xor.reduceat(mix(members), first[full]) + counts[full].astype(np.uint64))
    return members, first, nodes


def _sized(size: int):
    """Each row's set size and node, the hash that equal sets share."""
    def make(batch: pa.RecordBatch):
        for rows, texts in text_slices(batch, "text"):
            _, first, nodes = _shingled(texts, size)
            counts = np.diff(first)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(counts, pa.int64()), pa.array(nodes.view(np.int64), mask=counts == 0)],
                ["id", "text_hash", "n_shingles", "node"])

    return make


def _keyed(size: int, percent: int):
    """Join keys of all sets, for each task only once, however many copies of a text it has."""
    def run(batches):
        done: set[int] = set()
        for batch in batches:
            for _, texts in text_slices(batch, "text"):
                members, first, nodes = _shingled(texts, size)
                new = [i for i in np.flatnonzero(np.diff(first)).tolist() if not (nodes[i] in done or done.add(nodes[i]))]
                if new:
                    keys = [block_keys(members[first[i]:first[i + 1]], percent) for i in new]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(nodes[new], [len(k) for k in keys]).view(np.int64)),
                         pa.array(np.concatenate(keys).view(np.int64))], ["node", "key"])
        release_memory()

    return run


def _verified(size: int, percent: int):
    """Compare the documents that met at a leader; yields a forest of links, not all of them."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, position = np.unique(table["node"].to_numpy(), return_index=True)
        batch = table.take(position).combine_chunks().to_batches()[0]
        side = batch.column(batch.schema.get_field_index("chunk")).to_numpy()
        sets: list[np.ndarray] = []
        for _, texts in text_slices(batch, "text"):
            members, first = shingle_sets(words(texts, lower=True), size)
            sets += [members[a:b].copy() for a, b in zip(first[:-1], first[1:], strict=True)]
        sizes = np.array([len(s) for s in sets])
        width = max(64, int(sizes.max()) * 4 // 64 * 64)
        sketch = np.zeros((len(sets), width // 64), np.uint64)
        for row, members in zip(sketch, sets, strict=True):
            odd = np.bincount((members % np.uint64(width)).astype(np.int64), minlength=width).astype(np.uint8) & 1
            row[:] = np.packbits(odd, bitorder="little").view(np.uint64)
        root = list(range(len(sets)))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        crossing = len(np.unique(side)) > 1
        for i in range(len(sets) - 1):
            rest = slice(i + 1, len(sets))
            apart = np.bitwise_count(sketch[i] ^ sketch[rest]).sum(axis=1, dtype=np.int64)
            fits = apart <= (sizes[i] + sizes[rest]) * (100 - percent) // (100 + percent)
            if crossing:
                fits &= side[rest] != side[i]
            for j in (np.flatnonzero(fits) + i + 1).tolist():
                a, b = find(i), find(j)
                if a != b:
                    common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        root[max(a, b)] = min(a, b)
        top = np.array([find(x) for x in range(len(sets))])
        linked = np.flatnonzero(top != np.arange(len(top)))
        return pa.table({"a": nodes[linked], "b": nodes[top[linked]]})

    return compare


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Group documents whose sets of lower-cased word n-grams are similar, directly or through others.

    ``size`` is the n-gram's number of words, ``percent`` the least Jaccard similarity of a link, 70 or more.  Returns one row for
    each input row: ``id``, ``n_shingles`` (size of its set) and ``group_id`` (smallest id of its group).  A null or
    blank text has an empty set and stands alone, as does every document without a link.  A text with fewer words than
    ``size`` is one n-gram.  Repeated rows and equal texts are one group.  Other columns are ignored.
    """
    if not 70 <= percent <= 100:
        raise ValueError("parity sketches need a similarity of 70 to 100 percent")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).alias("text"))
    sized = saved(map_batches(rows, _sized(size), with_id(docs, id_col, "text_hash bigint, n_shingles bigint, node bigint")), "sets")
    first = saved(sized.where("node is not null").groupBy("node").agg(F.min(F.struct("id", "text_hash")).alias("one"))
                  .select("node", "one.id", "one.text_hash"), "nodes")
    # Keys go straight from the texts into one exchange, which serves both the leaders and the join with them.  A hot text cannot
    # weigh down a task: each of its many keys comes once from every task that has the text.
    keys = rows.select("text").mapInArrow(_keyed(size, percent), "node bigint, key bigint").repartition("key")
    leaders = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    met = saved(keys.join(leaders.select("key", "leader"), "key").select("leader", "node").distinct(), "candidates")

    parts = met.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    dealt = (met.join(parts, "leader")
             .withColumn("chunk", F.expr("cast(pmod(xxhash64(node), parts) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("leader", "node", "chunk", F.least("chunk", "other").alias("low"),
                     F.greatest("chunk", "other").alias("high")))
    wanted = first.join(met.select("node").distinct(), "node", "left_semi").select("node", "id", "text_hash")
    # Saved, so that the whole texts of this shuffle are off the disks before the next ones deal out those that met.
    texts = saved(rows.join(wanted.withColumnRenamed("id", "id1"), "text_hash").where("id <=> id1")
                  .select("node", "text"), "candidate-texts")
    links = (dealt.join(texts, "node").select("leader", "low", "high", "chunk", "node", "text")
             .groupBy("leader", "low", "high").applyInArrow(_verified(size, percent), "a bigint, b bigint"))
    labels = connected_components(links)
    grouped = sized.select("id", "n_shingles", "node").join(labels, "node", "left")
    grouped = grouped.withColumn("group", F.coalesce("label", "node"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("group_id"))
    return grouped.join(smallest, "group", "left").select(
        "id", "n_shingles", F.coalesce("group_id", "id").alias("group_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group ``documents`` that share nine tenths of their three-word shingles, one row for each."""
    found = near_duplicate_groups(read_table(spark, tables_dir, "documents"), size=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("group_id").alias("component_id"))
