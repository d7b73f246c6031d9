"""Passages that repeat across documents, found with suffix automata and cut out of all but the first document.

A window of words is repeated if its word sequence also starts in a document with a smaller id.  Equal windows have the same
smallest n-gram hash, their anchor, so only stretches whose anchor occurs in several documents can hold a repeat.  All
distinct stretches of an anchor meet in one place.  There a suffix automaton is built from the stretches of the
documents in ascending order; each stretch is first streamed through it, which gives at every word how far back the text
matches an earlier document (matching statistics).  Where that is a whole window, its words are removed.

A copy of a whole text needs none of this, and a stretch that many documents share is looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from snapcat.llm.words import Words, ngrams, sequence_hashes, text_slices, words
from snapcat.llm.work import map_batches, read_table, saved

#: Distinct stretches of one anchor that are compared in one place; more are dealt out in blocks.
BLOCK = 2000


class SuffixAutomaton:
    """Suffix automaton of several word sequences, each state knowing the first sequence that holds its words."""

    def __init__(self, window: int):
        self.window = window
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [None]

    def _state(self, after: dict[int, int], link: int, length: int, first) -> int:
        self.after.append(after)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.after) - 1

    def _split(self, state: int, word: int) -> int:
        """State for the words of ``state`` followed by ``word``, cut out of a state that also holds longer ones."""
        old = self.after[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(dict(self.after[old]), self.link[old], self.length[state] + 1, self.first[old])
        self.link[old] = new
        while state != -1 and self.after[state].get(word) == old:
            self.after[state][word] = new
            state = self.link[state]
        return new

    def add(self, sequence: list[int], name) -> None:
        """Add a sequence; those added earlier must have smaller names."""
        last = 0
        for word in sequence:
            if word in self.after[last]:
                last = self._split(last, word)
                continue
            new, state = self._state({}, 0, self.length[last] + 1, name), last
            while state != -1 and word not in self.after[state]:
                self.after[state][word] = new
                state = self.link[state]
            if state != -1:
                self.link[new] = self._split(state, word)
            last = new

    def first_holders(self, sequence: list[int]) -> list:
        """For each window of the sequence, the first sequence that holds it, or None."""
        out, state, size, window = [], 0, 0, self.window
        after, link, length = self.after, self.link, self.length
        for at, word in enumerate(sequence):
            while state and word not in after[state]:
                state = link[state]
                size = length[state]
            if word in after[state]:
                state, size = after[state][word], size + 1
                while length[link[state]] >= window:
                    state = link[state]
                    size = length[state]
            if at >= window - 1:
                out.append(self.first[state] if size >= window else None)
        return out


def _stretches(found: Words, window: int) -> tuple[np.ndarray, ...]:
    """Maximal runs of windows with one anchor: row, first word, number of windows, anchor and a hash of the words."""
    size = max(1, window * 2 // 5)
    hashes, at = ngrams(found, size)
    width = window - size + 1
    if len(hashes) < width:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    least, span = hashes, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:len(hashes) - width + 1], least[width - span:])
    row = found.row[at]
    inside = np.flatnonzero(row[:len(least)] == row[width - 1:])
    least, row, begin = least[inside], row[inside], at[inside]
    change = np.flatnonzero(np.concatenate(([len(least) > 0], (least[1:] != least[:-1]) | (row[1:] != row[:-1]))))
    count = np.diff(np.append(change, len(least)))
    first = begin[change]
    return (row[change], first - found.first[row[change]], count, least[change],
            sequence_hashes(found, first, first + count + window - 1))


def _anchored(window: int):
    def make(batch: pa.RecordBatch):
        for rows, texts in text_slices(batch, "text"):
            found = words(texts)
            row, first, count, anchor, content = _stretches(found, window)
            parts = pa.StructArray.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(first, pa.int32()),
                 pa.array(count, pa.int32())], ["anchor", "content", "start", "windows"])
            bounds = np.searchsorted(row, np.arange(rows.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts)],
                ["id", "text_hash", "parts"])

    return make


def _stretch_words(window: int):
    """Word hashes of chosen stretches of each text."""

    def make(batch: pa.RecordBatch):
        for rows, texts in text_slices(batch, "text"):
            found = words(texts)
            out = []
            for row, chosen in enumerate(rows.column(2).to_pylist()):
                for part in chosen:
                    start = found.first[row] + part["start"]
                    held = found.hash[start:start + part["windows"] + window - 1]
                    out.append((part["anchor"], part["content"], row, held.tobytes()))
            if out:
                anchor, content, row, held = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor, pa.int64()), pa.array(content, pa.int64()), rows.column(0).take(pa.array(row)),
                     pa.array(held, pa.binary())], ["anchor", "content", "first", "words"])

    return make


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of sorted batches, one list for each (anchor, low, high)."""
    group, key = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if (now := (row["anchor"], row["low"], row["high"])) != key and group:
                yield group
                group = []
            key = now
            group.append(row)
    if group:
        yield group


def _matched(window: int, kind: pa.DataType):
    """For each distinct stretch: runs of windows and the first document that holds them."""

    def run(batches: Iterator[pa.RecordBatch]):
        out: list[tuple] = []

        def flush():
            columns = list(zip(*out, strict=True))
            out.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), kind),
                                                strict=True)], ["anchor", "content", "from", "to", "first"])

        for group in _grouped(batches):
            automaton = SuffixAutomaton(window)
            for row in group:
                sequence = np.frombuffer(row["words"], np.uint64).tolist()
                count = len(sequence) - window + 1
                holders = automaton.first_holders(sequence) if len(automaton.after) > 1 else [None] * count
                begin = 0
                for at in range(1, count + 1):
                    if at == count or holders[at] != holders[begin]:
                        first = row["first"] if holders[begin] is None else holders[begin]
                        out.append((row["anchor"], row["content"], begin, at, first))
                        begin = at
                if len(group) > 1:
                    automaton.add(sequence, row["first"])
            if len(out) > 20000:
                yield flush()
        if out:
            yield flush()

    return run


def _cut(window: int):
    def make(batch: pa.RecordBatch):
        texts, spans, copies = (batch.column(i) for i in (1, 2, 3))
        total, removed, kept = [], [], []
        for text, cuts, copy in zip(texts, spans.to_pylist(), copies.to_pylist(), strict=True):
            own = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            total.append(len(own))
            if copy and len(own) >= window:
                own = []
            elif cuts:
                left, at = [], 0
                for cut in sorted(cuts, key=lambda c: c["from"]):
                    left += own[at:cut["from"]]
                    at = max(at, cut["to"])
                own = left + own[at:]
            removed.append(total[-1] - len(own))
            kept.append(b" ".join(own))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    return make


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Remove every word in a window of ``window`` words that also starts in a document with a smaller id.

    Returns one row for each input row: ``id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one
    blank.  All windows are judged on the input.  A null text has no words.  A row without an id keeps its words and takes none
    from others; rows with the same id do not count as earlier than each other.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType
    name = kind.simpleString()
    parts = "array<struct<anchor:bigint,content:bigint,start:int,windows:int>>"
    anchored = saved(map_batches(rows.where("id is not null"), _anchored(window),
                                 f"id {name}, text_hash bigint, parts {parts}").where("size(parts) > 0"), "anchors")
    copies = anchored.groupBy("text_hash").agg(F.min("id").alias("earliest"))
    known = saved(anchored.join(copies, "text_hash").where("id = earliest").select("id", "text_hash", "parts")
                  .dropDuplicates(["id", "text_hash"]), "distinct-texts")
    parts = known.select("id", "text_hash", F.inline("parts"))
    shared = (parts.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
              .select("anchor"))
    hits = saved(parts.join(shared, "anchor"), "shared-anchors")

    contents = hits.groupBy("anchor", "content").agg(F.min(F.struct("id", "text_hash", "start", "windows")).alias("one"))
    chosen = contents.groupBy("one.id", "one.text_hash").agg(
        F.collect_list(F.struct("anchor", "content", "one.start", "one.windows")).alias("chosen"))
    held = map_batches(
        rows.join(chosen, ["id", "text_hash"]).dropDuplicates(["id", "text_hash"]).select("id", "text", "chosen"),
        _stretch_words(window), f"anchor bigint, content bigint, first {name}, words binary")
    held = saved(held, "stretches")
    blocks = held.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (held.join(blocks, "anchor").withColumn("own", F.expr("cast(pmod(xxhash64(content), blocks) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("anchor", "content", "first", "words", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    runs = (dealt.repartition("anchor", "low", "high").sortWithinPartitions("anchor", "low", "high", "first")
            .mapInArrow(_matched(window, to_arrow_type(kind)),
                        f"anchor bigint, content bigint, `from` int, `to` int, first {name}"))
    spans = (hits.join(runs, ["anchor", "content"]).where("first < id")
             .groupBy("id", "text_hash").agg(F.collect_set(F.struct(
                 (F.col("start") + F.col("from")).alias("from"),
                 (F.col("start") + F.col("to") + window - 1).alias("to"))).alias("spans")))
    decided = (anchored.select("id", "text_hash").distinct().join(copies, "text_hash")
               .select("id", "text_hash", (F.col("id") > F.col("earliest")).alias("copy"))
               .join(spans, ["id", "text_hash"], "left").where("copy or spans is not null"))
    return map_batches(rows.join(decided, ["id", "text_hash"], "left").select("id", "text", "spans", "copy"),
                       _cut(window), f"id {name}, n_words bigint, n_removed bigint, kept string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has out of all ``documents``; one row for each."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
