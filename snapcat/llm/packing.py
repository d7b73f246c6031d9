"""Token ids packed into sequences of a fixed length without padding.

A document first fills whole sequences; what remains of it is shorter than one.  Remainders are packed by minimum bin slack: a
dynamic program over bit sets finds which sums the lengths at hand can reach, and backtracking gives how many of each length
fill a sequence best.  It works on the count of each length, so a filling is repeated as often as the counts allow
and the program runs on a few thousand numbers whatever the number of documents.  Remainders that fill no sequence
exactly are laid end to end and cut; the last of these sequences are powers of two long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapcat.llm.tokens import SLICE_BYTES, encoder, tokenizer_path
from snapcat.llm.words import text_slices
from snapcat.llm.work import map_batches, read_table, release_memory, saved


def best_filling(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as near to ``room`` as possible, and not above it.

    Longer pieces are preferred, which leaves short ones for later fillings.
    """
    reached, steps = 1, []
    within = (1 << room + 1) - 1
    for length in sorted((x for x in counts if x <= room and counts[x]), reverse=True):
        steps.append((length, reached))
        left, take = min(counts[length], room // length), 1
        while left:  # 1, 2, 4, ... pieces give every number up to the count
            take = min(take, left)
            reached |= reached << take * length & within
            left, take = left - take, take * 2
        if reached >> room & 1:
            break
    total, out = reached.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            out[length] = out.get(length, 0) + 1
    return out


@dataclass(frozen=True)
class Plan:
    """Where the pieces of each length go, as rows sorted by length and rank.

    Pieces of ``length`` from rank ``first`` on go ``uses`` at a time into sequences from ``sequence`` on, the first of them at
    ``offset``; if ``uses`` is 0 they are laid end to end from ``offset`` on, in sequences that end at ``ends``.
    """

    length: np.ndarray
    first: np.ndarray
    uses: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    ends: np.ndarray
    tail: int


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Plan sequences for ``counts`` pieces of each length below the capacity."""
    left, taken, rows, sequence, loose = dict(counts), dict.fromkeys(counts, 0), [], 0, []
    for length in sorted(counts, reverse=True):
        while left[length]:
            left[length] -= 1
            filling = best_filling(left, capacity - length)
            left[length] += 1
            filling[length] = filling.get(length, 0) + 1
            if sum(k * n for k, n in filling.items()) < capacity:
                loose.append((length, taken[length], left[length]))
                left[length] = 0
                break
            times, offset = min(left[k] // n for k, n in filling.items()), 0
            for k, n in filling.items():
                rows.append((k, taken[k], n, sequence, offset))
                offset += k * n
                taken[k] += times * n
                left[k] -= times * n
            sequence += times
    at = 0
    for length, first, count in loose:
        rows.append((length, first, 0, sequence, at))
        at += length * count
    ends, rest = [at // capacity * capacity], at % capacity
    ends += [ends[0] + sum(1 << b for b in range(bit, 12 + capacity.bit_length()) if rest >> b & 1)
             for bit in reversed(range(capacity.bit_length())) if rest >> bit & 1]
    columns = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return Plan(*columns, np.array(ends, np.int64), sequence)


def place_pieces(plan: Plan, capacity: int, length: np.ndarray, rank: np.ndarray) -> list[list[tuple[int, int, int, int]]]:
    """Cuts of each piece: start within it, length, sequence and offset there."""
    at = np.searchsorted(plan.length * 2**40 + plan.first, length * 2**40 + rank, "right") - 1
    within, uses = rank - plan.first[at], plan.uses[at]
    sequence = plan.sequence[at] + within // np.maximum(uses, 1)
    offset = plan.offset[at] + within % np.maximum(uses, 1) * length
    out = [[(0, n, s, o)] for n, s, o in zip(length.tolist(), sequence.tolist(), offset.tolist(), strict=True)]
    whole = int(plan.ends[0])
    for i in np.flatnonzero(uses == 0).tolist():
        size, place, done, cuts = int(length[i]), int(plan.offset[at[i]] + within[i] * length[i]), 0, []
        while done < size:
            if place < whole:
                number, begin, end = place // capacity, place // capacity * capacity, (place // capacity + 1) * capacity
            else:
                k = int(np.searchsorted(plan.ends, place, "right"))
                number, begin, end = whole // capacity + k - 1, int(plan.ends[k - 1]), int(plan.ends[k])
            part = min(size - done, end - place)
            cuts.append((done, part, plan.tail + number, place - begin))
            done, place = done + part, place + part
        out[i] = cuts
    return out


_CUTS = "array<struct<start:bigint,length:bigint,sequence:bigint,offset:bigint>>"


def pack_documents(docs: DataFrame, capacity: int = 2048, vocabulary: str | None = None, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode all texts, end each with ``end_id`` and pack them into sequences of ``capacity`` token ids.

    Returns one row for each piece: ``id``, ``start`` (token ids of its document before it), ``length``, ``ids`` (four bytes
    each), ``doc_tokens``, ``sequence_id`` and ``offset`` there.  Sequences are full, but for at most one of each smaller power
    of two.  A null text is empty and has just the end id.  Repeated rows and ids are packed as documents of their own.
    """
    path, kind = tokenizer_path(vocabulary), docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]):
        ids, before = encoder(path), 0  # whole sequences of the rows that this task has encoded so far
        end = np.array([end_id], ids.dtype).tobytes()
        for batch in batches:
            for rows, texts in text_slices(batch, "text", SLICE_BYTES) if batch.num_rows else ():
                own = [x + end for x in ids.encode_bytes(texts)]
                n = np.array([len(x) // ids.dtype.itemsize for x in own])
                full = n // capacity
                after = before + np.cumsum(full)
                cuts = (full * capacity * ids.dtype.itemsize).tolist()
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([x[:c] for x, c in zip(own, cuts, strict=True)], pa.binary()),
                     pa.array([x[c:] for x, c in zip(own, cuts, strict=True)], pa.binary()), pa.array(n, pa.int64()),
                     pa.array(after - full, pa.int64())], ["id", "whole", "remainder", "n", "before"])
                before = int(after[-1])
        release_memory()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encoded = saved(rows.mapInArrow(encode, f"id {kind}, whole binary, remainder binary, n bigint, before bigint")
                    .withColumn("row", F.monotonically_increasing_id()), "token-ids")

    # A row's number has its write task in the upper bits: ranks are counted within tasks, then moved by the tasks before.
    encoded = encoded.withColumns({"task": F.shiftright("row", 33), "rest": F.col("n") % capacity,
                                   "full": F.floor(F.col("n") / capacity)})
    remainders = encoded.where("rest > 0")
    plan = plan_packing({r.rest: r["count"] for r in remainders.groupBy("rest").count().collect()}, capacity)
    tail = plan.tail + len(plan.ends) + int(plan.ends[0]) // capacity

    # Whole sequences, most of a long text, are not shuffled: to be numbered they need just one number for each write task.
    by_task = encoded.groupBy("task").agg(F.sum("full").alias("count")).select("task", F.coalesce(F.sum("count").over(
        Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("tasks_before"))
    whole = encoded.where("full > 0").join(F.broadcast(by_task), "task").select(
        "id", F.col("whole").alias("ids"), F.lit(0).cast("bigint").alias("first"), "n", F.expr(
            f"transform(sequence(0, full - 1), i -> struct(i * {capacity} as start, {capacity} as length, "
            f"{tail} + tasks_before + before + i as sequence, 0 as offset))").cast(_CUTS).alias("cuts"))

    earlier = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_rest = remainders.groupBy("task", "rest").agg(F.count("*").alias("count")).select(
        "task", "rest", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("ranks_before"))
    ranked = (remainders.select("row", "task", "rest")
              .withColumn("rank", F.row_number().over(Window.partitionBy("task", "rest").orderBy("row")) - 1)
              .join(by_rest, ["task", "rest"]).select("row", "rest", (F.col("rank") + F.col("ranks_before")).alias("rank")))

    def place(batch: pa.RecordBatch):
        length, rank = (batch.column(i).to_numpy().astype(np.int64) for i in (1, 2))
        cuts = [[dict(zip(("start", "length", "sequence", "offset"), c, strict=True)) for c in own]
                for own in place_pieces(plan, capacity, length, rank)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(cuts, pa.list_(pa.struct(
                [(k, pa.int64()) for k in ("start", "length", "sequence", "offset")])))], ["row", "cuts"])

    placed = remainders.join(map_batches(ranked, place, f"row bigint, cuts {_CUTS}"), "row").select(
        "id", F.col("remainder").alias("ids"), (F.col("full") * capacity).alias("first"), "n", "cuts")

    def cut(batch: pa.RecordBatch):
        dtype, out, size = encoder(path).dtype, [], 0
        for key, own, first, n, cuts in zip(*(batch.column(i) for i in range(5)), strict=True):
            ids = np.frombuffer(own.as_buffer(), dtype).astype("<u4")
            doc, begin, tokens = key.as_py(), first.as_py(), n.as_py()
            out += [(doc, begin + s, k, ids[s:s + k].tobytes(), tokens, q, o) for s, k, q, o in map(dict.values, cuts.as_py())]
            size += ids.nbytes
            if size > 1 << 22:
                yield piece_batch(out, batch.schema.field(0).type)
                out, size = [], 0
        if out:
            yield piece_batch(out, batch.schema.field(0).type)

    return map_batches(whole.union(placed), cut,
                       f"id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
                       "offset bigint")


def piece_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = (kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                      ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of 2048 token ids; one row for each piece."""
    return pack_documents(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        "offset")
