"""Groups spelling variants: rare words one edit away from a much more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Every such pair is found from one
side: from the longer word by a deletion, or from the one whose letter comes first in the alphabet by a replacement.  The edits
of a word are hashed, never written out, and looked up in a Bloom filter of all words with one section for each word length,
where each key has its four bits in one 64-bit block.  Only edits that the filter lets through become text and are shuffled to a join with
the vocabulary, which removes the false ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcat.llm.words import mix
from snapcat.llm.work import map_batches, saved

#: A run of letters of the Latin-1 alphabet in lower-cased UTF-8: code points a to z and 0xC0 to 0xFF.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_NO_RUN = re.compile(rb"[^a-z\x80-\xff]")
#: Bytes of text searched at once, and words counted by a task before it hands them on.
SLICE, HELD_WORDS = 1 << 20, 200_000
#: Bits of the filter for each word, and its largest size in bytes.  Beyond that it lets more false edits through, which the join removes.
BITS_PER_WORD, FILTER_BYTES = 20, 128 << 20
#: Longest word length with a filter section of its own; longer words share one.
SECTIONS = 64
#: Blocks of the filter that travel as one row.
PAGE = 1 << 13
#: Letters of words that are edited at once.
EDITED = 1 << 15

_RANDOM = np.random.default_rng(20250131)
_LETTER = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = int(_RANDOM.integers(0, 2**60, dtype=np.uint64)) * 8 + 5
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def letter_slices(text: str):
    """The UTF-8 bytes of a whole text, letters A to Z lower-cased, in slices of about ``SLICE`` that cut no run."""
    data = text.encode().lower()  # bytes.lower changes the letters A to Z only
    at = 0
    while at < len(data):
        gap = _NO_RUN.search(data, at + SLICE)
        to = gap.end() if gap else len(data)
        yield data[at:to]
        at = to


def _counted(batches):
    held: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([*held], pa.binary()).cast(pa.string()), pa.array([*held.values()], pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            for part in letter_slices(text.as_py() or ""):
                held.update(RUN.findall(part))
                if len(held) > HELD_WORDS:
                    yield rows()
                    held.clear()
    if held:
        yield rows()


def vocabulary(docs: DataFrame, shortest: int = 6, least: int = 5, text_col: str = "text") -> DataFrame:
    """Words of all texts with their occurrences (``word``, ``n``): runs of Latin letters, only A to Z lower-cased.

    Words of fewer than ``shortest`` letters or ``least`` occurrences are left out.  Null texts have no words.
    """
    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(_counted, "word string, n bigint")
    return (counts.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least))


@dataclass
class Letters:
    """Letters of some words end to end: codes, places in their words, the words' rows, lengths and first letters."""

    code: np.ndarray
    place: np.ndarray
    row: np.ndarray
    length: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> Letters:
        length = np.array([len(w) for w in words], np.int64)
        first = np.concatenate(([0], np.cumsum(length)))
        row = np.repeat(np.arange(len(words)), length)
        return cls(np.frombuffer("".join(words).encode("latin-1"), np.uint8), np.arange(first[-1]) - first[row], row,
                   length, first)

    def hashes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each letter's factor and term in its word's hash, and sums of the terms before each letter (one more entry)."""
        power = np.full(int(self.length.max()) + 1, _BASE, np.uint64)
        power[0] = 1
        factor = np.cumprod(power)[self.place]
        terms = _LETTER[self.code] * factor
        return factor, terms, np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))


@dataclass(frozen=True)
class Sections:
    """Where the blocks of each word length begin in the filter (one more entry than sections)."""

    start: np.ndarray

    @classmethod
    def sized(cls, words: dict[int, int]) -> Sections:
        """Sections for so many words of each length, shrunk alike if all would exceed the filter's largest size."""
        blocks = np.array([math.ceil(words.get(n, 0) * BITS_PER_WORD / 64) for n in range(SECTIONS + 1)], np.float64)
        blocks = np.ceil(blocks * min(1, FILTER_BYTES / 8 / max(blocks.sum(), 1)))
        return cls(np.concatenate(([0], np.cumsum(np.maximum(blocks, 1)))).astype(np.uint64))

    def place(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Block and four bits of hashed words."""
        mixed, section = mix(hashes), np.minimum(length, SECTIONS)
        begin = self.start[section]
        block = begin + (((mixed >> np.uint64(32)) * (self.start[section + 1] - begin)) >> np.uint64(32))
        bits = np.zeros(len(mixed), np.uint64)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << ((mixed >> np.uint64(shift)) & np.uint64(63))
        return block.astype(np.int64), bits


def _filter(words: DataFrame, sections: Sections) -> Broadcast:
    """Build the filter where the words are; the driver gets its blocks, which ``FILTER_BYTES`` bounds."""

    def bits(batch: pa.RecordBatch):
        letters = Letters.of(batch.column(0).to_pylist())
        total = letters.hashes()[2]
        block, mask = sections.place(total[letters.first[1:]] - total[letters.first[:-1]], letters.length)
        yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(mask.view(np.int64))], ["block", "bits"])

    def page(rows: pa.Table) -> pa.Table:
        filled = np.zeros(PAGE, np.int64)
        filled[rows["block"].to_numpy() % PAGE] = rows["bits"].to_numpy()
        return pa.table({"page": rows["page"][:1], "blocks": pa.array([filled.tobytes()], pa.binary())})

    pages = (map_batches(words.select("word"), bits, "block bigint, bits bigint")
             .groupBy("block").agg(F.expr("bit_or(bits)").alias("bits"))
             .withColumn("page", F.expr(f"block div {PAGE}")).groupBy("page").applyInArrow(page, "page bigint, blocks binary"))
    blocks = np.zeros((int(sections.start[-1]) // PAGE + 1) * PAGE, np.uint64)
    for number, data in pages.collect():
        blocks[number * PAGE:(number + 1) * PAGE] = np.frombuffer(data, np.uint64)
    return words.sparkSession.sparkContext.broadcast(blocks)


def _edits(blocks: Broadcast, sections: Sections, alphabet: list[int]):
    """Edits of words that the filter knows: ``word``, ``n`` and the edited word ``near``."""

    def probe(batch: pa.RecordBatch):
        known = blocks.value
        words = batch.column(0).to_pylist()
        size = np.cumsum([len(w) for w in words])
        at = 0
        while at < len(words):
            to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + EDITED, "right")))
            found: list[tuple[int, str]] = []
            letters = Letters.of(words[at:to])
            factor, terms, before = letters.hashes()
            whole = (before[letters.first[1:]] - before[letters.first[:-1]])[letters.row]
            length = letters.length[letters.row]

            def let_through(hashes: np.ndarray, length: np.ndarray) -> np.ndarray:
                block, bits = sections.place(hashes, length)
                return (known[block] & bits) == bits

            ahead = before[:-1] - before[letters.first[letters.row]]
            shorter = ahead + (whole - ahead - terms) * _INVERSE
            again = np.zeros(len(terms), bool)  # of a run of one letter, deleting any gives the same word
            again[1:] = (letters.code[1:] == letters.code[:-1]) & (letters.place[1:] > 0)
            for i in np.flatnonzero(let_through(shorter, length - 1) & ~again & (length > 1)).tolist():
                word, k = words[at + letters.row[i]], letters.place[i]
                found.append((at + letters.row[i], word[:k] + word[k + 1:]))
            for code in alphabet:
                lower = np.flatnonzero(letters.code < code)
                changed = whole[lower] + (_LETTER[code] - _LETTER[letters.code[lower]]) * factor[lower]
                for i in lower[let_through(changed, length[lower])].tolist():
                    word, k = words[at + letters.row[i]], letters.place[i]
                    found.append((at + letters.row[i], word[:k] + chr(code) + word[k + 1:]))
            if found:
                rows, near = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in (0, 1)), pa.array(near)],
                    ["word", "n", "near"])
            at = to

    return probe


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words in both directions: ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` has distinct words (``word``) of code points below 256 and their occurrences (``n``).
    """
    lengths = {r[0]: r[1] for r in words.groupBy(F.least(F.length("word"), F.lit(SECTIONS))).count().collect()}
    if not lengths:
        return words.selectExpr("word", "n", "word as near", "n as near_n")
    alphabet = sorted(ord(r[0]) for r in words.select(F.explode(F.split("word", ""))).distinct().collect() if r[0])
    sections = Sections.sized(lengths)
    tried = map_batches(words.select("word", "n"), _edits(_filter(words, sections), sections, alphabet),
                        "word string, n bigint, near string")
    pairs = tried.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                 F.col("n").alias("near_n")))).alias("pair")).select("pair.*")


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Link every word to the form that it is a variant of.

    A word's form is the most frequent near word (of equally frequent ones the first in code-point order), if that occurs at least
    ``times`` as often as the word.  Returns one row for each of ``words`` (distinct ``word`` with its occurrences ``n``): ``word``,
    ``form`` (null if it has none), ``root`` (the last form that can be reached, the word itself if it has none), ``n``,
    ``n_near`` (number of near words) and ``form_n``.  No words give no rows.
    """
    words = saved(words.select("word", "n"), "words")
    best = saved(near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best")), "near-words")
    judged = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(-F.col("best.minus") >= times * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.minus")).alias("form_n")))
        .alias("to")), "forms")
    # Each round doubles how far a word has followed its forms.  Forms grow ``times``-fold, so there are few rounds.
    roots = judged.where("to is not null").select("word", F.col("to.form").alias("root"))
    while True:
        further = saved(roots.alias("a").join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
                        .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return judged.join(roots, "word", "left").select(
        "word", "to.form", F.coalesce("root", "word").alias("root"), "n", "n_near", "to.form_n")
