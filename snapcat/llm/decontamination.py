"""Documents that hold items of a test set, also edited or paraphrased ones.

Word n-grams of the test items, whole and with one word left open, are looked up in every document.  Where some are found that
are rare in the corpus, or several,
the words around them are aligned with the item (Smith-Waterman: the best local alignment, with changed, missing and added
words).  The score is the alignment's share of a perfect one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.llm.words import Texts, Words, mix, ngrams, text_slices, words
from snapcat.llm.work import map_batches, read_table, saved

MATCH, CHANGE, GAP = 2, -1, 1
#: Words of test items that are looked up at a time; a larger test set takes more passes over the documents.
ITEM_WORDS = 2_000_000
#: A rare n-gram occurs in at most this many distinct texts, or in this share of all documents if that is more.
RARE_TEXTS, RARE = 1000, 0.001


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: score, and the first and the last-but-one place in the text."""
    score, end = _best(text, item)
    if not score:
        return 0, 0, 0
    _, back = _best(text[:end][::-1], item[::-1], score)
    return score, end - back, end


def _best(text: np.ndarray, item: np.ndarray, enough: int | None = None) -> tuple[int, int]:
    """Highest score, and the place after its end; one row of the alignment table at a time."""
    place = np.arange(len(text) + 1) * GAP
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, CHANGE))
        row = np.maximum.accumulate(new + place) - place  # words of the text left out
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
            if best == enough:
                break
    return best, end


def seeds(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of ``size`` words, and of all with any one further word in their middle; and where each begins.

    The open ones are found even where every third word was changed.
    """
    whole, at = ngrams(found, size)
    half, begin = ngrams(found, size // 2)
    row, span = found.row, size // 2 + 1
    hashes = np.zeros(len(row) + span, np.uint64)
    hashes[begin] = half
    held = np.zeros(len(row) + span, bool)
    held[begin] = True
    first = begin[held[begin + span]]
    first = first[row[first] == row[first + span]]
    return (np.concatenate((whole, mix(hashes[first] + mix(hashes[first + span] ^ np.uint64(size))))), np.concatenate((at, first)))


class TestItems:
    """Words and n-grams of some test items."""

    def __init__(self, items: list[tuple[object, str]], size: int):
        encoded = [text.encode() for _, text in items]
        found = words(Texts(np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])), True, True)
        self.size, self.names = size, [name for name, _ in items]
        self.words = [found.hash[a:b].copy() for a, b in zip(found.first[:-1], found.first[1:], strict=True)]
        grams, at = seeds(found, size)
        row = found.row[at]
        order = np.argsort(grams, kind="stable")
        self.grams, self.item, self.place = grams[order], row[order], (at - found.first[row])[order]

    def find(self, batch: pa.RecordBatch):
        """Stretches of documents around n-grams of an item: one row for each stretch and item."""
        for rows, texts in text_slices(batch, "text"):
            found = words(texts, True, True)
            grams, at = seeds(found, self.size)
            low, high = (np.searchsorted(self.grams, grams, side) for side in ("left", "right"))
            count = high - low
            hit = np.repeat(np.flatnonzero(count), count[count > 0])
            if not len(hit):
                continue
            first = np.repeat(np.cumsum(count[count > 0]) - count[count > 0], count[count > 0])
            entry = low[hit] + np.arange(len(hit)) - first
            row, item = found.row[at[hit]], self.item[entry]
            begin = at[hit] - self.place[entry]
            order = np.lexsort((begin, item, row))
            row, item, begin, gram = row[order], item[order], begin[order], grams[hit][order]
            length = np.array([len(w) for w in self.words])[item]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (begin[1:] - begin[:-1] > length[1:])
            out, edges = [], np.append(np.flatnonzero(new), len(row))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                spare = int(length[a]) // 2
                start = max(int(found.first[row[a]]), int(begin[a]) - spare)
                end = min(int(found.first[row[a] + 1]), int(begin[b - 1] + length[a]) + spare)
                out.append((int(row[a]), int(item[a]), np.unique(gram[a:b]).view(np.int64).tolist(),
                            start - int(found.first[row[a]]), found.hash[start:end].tobytes()))
            own, item, gram, start, held = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(own)), rows.column(1).take(pa.array(own)), pa.array(item, pa.int32()),
                 pa.array(gram, pa.list_(pa.int64())), pa.array(start, pa.int64()), pa.array(held, pa.binary())],
                ["id", "text_hash", "item", "grams", "start", "words"])

    def score(self, batch: pa.RecordBatch):
        """Align every stretch with its item."""
        out = []
        for item, start, held in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True):
            score, begin, end = align(np.frombuffer(held, np.uint64), self.words[item])
            out.append((item, score / (MATCH * max(1, len(self.words[item]))), start + begin, start + end))
        item, score, begin, end = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(item, pa.int32()), pa.array(score, pa.float64()),
             pa.array(begin, pa.int64()), pa.array(end, pa.int64())],
            ["id", "text_hash", "item", "score", "first_word", "end_word"])


def _item_blocks(items: DataFrame, size: int):
    """Test items in blocks of bounded size, read one after the other."""
    block, count = [], 0
    for name, text in items.toLocalIterator():
        block.append((name, text))
        count += len(text.split())
        if count >= ITEM_WORDS:
            yield TestItems(block, size)
            block, count = [], 0
    if block:
        yield TestItems(block, size)


def find_test_items(docs: DataFrame, items: DataFrame, least: float = 0.5, size: int = 4, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Test items in documents: ``id``, ``text_hash``, ``item_id``, ``score`` (0 to 1), ``first_word`` and ``end_word``.

    Returns the best alignment of each document and item that scores ``least`` or more, with its place in words.  Words are
    compared without case and signs.  An item with fewer than ``size`` words cannot be told from chance and is not looked for, nor are
    null items; null texts hold nothing.  Equal rows give one result; a repeated item gives one for each of its ids.
    """
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), items.schema[item_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    total, out = None, None
    for block in _item_blocks(items.select(item_col, item_text_col).dropna(), size):
        total = docs.count() if total is None else total
        found = saved(map_batches(rows, block.find, f"id {kind}, text_hash bigint, item int, grams array<bigint>, "
                                                    "start bigint, words binary"), "test-item-seeds")
        rare = (found.select("text_hash", F.explode("grams").alias("gram")).distinct().groupBy("gram").count()
                .where(F.col("count") <= max(RARE_TEXTS, RARE * total)).select("gram"))
        seeded = (found.withColumn("several", F.size("grams") > 1)
                  .withColumn("gram", F.when(F.size("grams") == 1, F.col("grams")[0])))
        chosen = seeded.where("several").unionByName(seeded.where("not several").join(rare, "gram", "left_semi"))
        scored = map_batches(chosen.select("id", "text_hash", "item", "start", "words"), block.score,
                             f"id {kind}, text_hash bigint, item int, score double, first_word bigint, end_word bigint")
        names = docs.sparkSession.createDataFrame(
            list(enumerate(block.names)), f"item int, item_id {item_kind.simpleString()}")
        best = (scored.where(F.col("score") >= least).groupBy("id", "text_hash", "item")
                .agg(F.max(F.struct("score", -F.col("first_word"), "end_word")).alias("best")).join(names, "item")
                .select("id", "text_hash", "item_id", "best.score", (-F.col("best.col2")).alias("first_word"),
                        "best.end_word"))
        out = best if out is None else out.unionByName(best)
    if out is None:
        return docs.sparkSession.createDataFrame(
            [], f"id {kind}, text_hash bigint, item_id {item_kind.simpleString()}, score double, first_word bigint, "
                "end_word bigint")
    return out


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of all ``documents`` that hold an item of ``benchmark``, whole or edited; one row for each pair."""
    return find_test_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).select(
        F.col("id").alias("doc_id"), "item_id", "score", "first_word", "end_word")
