"""Shards of nearly equal size by histogram sort.

Every row gets a 64-bit sort key.  To find the keys that cut the sorted rows into equal parts, candidate boundaries are
counted exactly: each task sums the bytes between them, the sums are added up, and every boundary that is not yet close
enough gets new candidates between its neighbours.  Then the rows are exchanged once.  The upper bits of the key come from the
group (equal texts) and the lower bits from the row, so a group stays in one shard unless it is too large for that.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.llm.work import map_batches, read_table, saved

#: Lower bits of a key, which tell the rows of a group apart.
ROW_BITS = 24
PROBES = 1024


@dataclass(frozen=True)
class Boundary:
    """A key, with the bytes and rows whose keys are below it."""

    key: int
    size: int
    rows: int


def _histogram(keys: DataFrame, probes: list[int]) -> list[Boundary]:
    """Exact bytes and rows below each probe; as many sums as probes reach the driver."""
    edges = np.array(probes, np.int64)

    def count(batch: pa.RecordBatch):
        bucket = np.searchsorted(edges, batch.column(0).to_numpy(), "right")
        rows = np.bincount(bucket, minlength=len(edges) + 1)
        size = np.zeros(len(rows), np.int64)
        np.add.at(size, bucket, batch.column(1).to_numpy())
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(rows[used])],
                                         ["bucket", "size", "rows"])

    size, rows = [0] * (len(probes) + 1), [0] * (len(probes) + 1)
    for r in (map_batches(keys, count, "bucket bigint, size bigint, rows bigint")
              .groupBy("bucket").agg(F.sum("size").alias("size"), F.sum("rows").alias("n")).collect()):
        size[r.bucket], rows[r.bucket] = r.size, r.n
    below_size, below_rows, out = 0, 0, []
    for i, key in enumerate(probes):
        below_size, below_rows = below_size + size[i], below_rows + rows[i]
        out.append(Boundary(key, below_size, below_rows))
    return out


def find_boundaries(keys: DataFrame, parts: int, tolerance: float) -> list[Boundary]:
    """Boundaries of ``parts`` nearly equal parts of rows (key, size), the first below all rows, the last above.

    Each is within ``tolerance`` of a part's size of its place, or splits rows of one key.
    """
    low, high = -2**63, 2**63 - 1
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    first, last = Boundary(low, 0, 0), Boundary(high, total[0], total[1])
    targets = [total[0] * i / parts for i in range(1, parts)]
    around = {i: (first, last) for i in range(len(targets))}
    found: dict[int, Boundary] = {}
    while around:
        each, probes = max(8, PROBES // len(around)), set()
        for a, b in set(around.values()):
            between = {a.key + (b.key - a.key) * j // (each + 1) for j in range(1, each + 1)}
            groups = {k >> ROW_BITS << ROW_BITS for k in between}
            inside = {k for k in groups if a.key < k < b.key}
            probes |= inside or {k for k in between if a.key < k < b.key}
        counted = _histogram(keys, sorted(probes)) if probes else []
        for i, (a, b) in list(around.items()):
            own = [a, *(c for c in counted if a.key < c.key < b.key), b]
            best = min(own, key=lambda c: abs(c.size - targets[i]))
            if abs(best.size - targets[i]) <= tolerance * total[0] / parts or len(own) == 2:
                found[i] = best
                del around[i]
            else:
                at = next(k for k in range(1, len(own)) if own[k].size > targets[i] or k == len(own) - 1)
                around[i] = own[at - 1], own[at]
    return [first, *(found[i] for i in range(len(targets))), last]


def shard_rows(rows: DataFrame, shards: int, size_col: str, group_col: str, id_col: str, tolerance: float = 0.005,
               part_bytes: int = 1 << 30) -> DataFrame:
    """Deal rows into ``shards`` shards of nearly equal total ``size_col``.

    Returns all columns of ``rows`` with ``shard`` (from 0) and ``slot`` (row number within the shard, from 0 without gaps).
    Rows with one value of ``group_col`` stay together unless a boundary must fall among them.  Null groups and ids are
    values like others; a null size counts as 0; repeated rows stay.  A shard is written by one task for each
    ``part_bytes`` of it.
    """
    mask = (1 << ROW_BITS) - 1
    key = F.xxhash64(group_col).bitwiseAND(F.lit(~mask)).bitwiseOR(
        F.xxhash64(id_col, F.monotonically_increasing_id()).bitwiseAND(F.lit(mask)))
    keyed = saved(rows.select(key.alias("_key"), F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("_size"),
                              F.struct(*rows.columns).alias("_row")), "shard-keys")
    keys = keyed.select(F.col("_key").alias("key"), F.col("_size").alias("size"))
    total = keys.agg(F.sum("size")).first()[0] or 0
    split = max(1, -(-total // shards // part_bytes))
    bounds = find_boundaries(keys, shards * split, tolerance)
    edges = np.array([b.key for b in bounds[1:-1]], np.int64)
    before = np.array([b.rows - bounds[i // split * split].rows for i, b in enumerate(bounds[:-1])], np.int64)

    def deal(batch: pa.RecordBatch):
        part = np.searchsorted(edges, batch.column(0).to_numpy(), "right")
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32)), pa.array(before[part])],
                                         [*batch.schema.names, "_part", "_before"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema)
    dealt = (map_batches(keyed, deal, f"{fields}, _part int, _before bigint")
             .repartitionById(shards * split, F.col("_part")).sortWithinPartitions("_part", "_key", "_row"))
    # The lower bits of this id count the rows of a task, which holds one part in order.
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return dealt.select("_row.*", F.floor(F.col("_part") / split).cast("int").alias("shard"),
                        (F.col("_before") + number).alias("slot"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all ``documents`` into 16 shards of nearly equal bytes (each text's UTF-8 bytes and one more)."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    return shard_rows(docs, 16, "size", "text_hash", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
