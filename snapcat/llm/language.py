"""Language identification with hyperdimensional letter-trigram profiles.

Every letter has a random vector of +1 and -1.  A trigram is bound by multiplying its letters' vectors, each first
rotated by the letter's place, so that "the" and "het" differ.  A text is the sum (bundle) of its trigrams; a language is the
sum of its training texts, each scaled to length one.  A text gets the language whose vector has the largest cosine with
its own.  Texts are bundled many at a time as one product of trigram counts and trigram vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.llm.words import Texts, text_slices
from snapcat.llm.work import lists, map_batches, read_table, with_id

DIMENSIONS = 1024
#: Letter vectors: one for everything between words, one for each of a to z; other letters share the rest by hash.
SYMBOLS = 64
#: Texts bundled at once.
BUNDLE = 128
UNKNOWN = "und"

_LETTERS = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
_PLACED = [np.roll(_LETTERS, shift, axis=1) for shift in (2, 1, 0)]
_symbol_of: np.ndarray | None = None


def _symbols() -> np.ndarray:
    """Symbol of each code point: 0 for all but letters, the same for capital and small letters."""
    global _symbol_of
    if _symbol_of is None:
        table = np.zeros(0x110000, np.uint8)
        for code in range(len(table)):
            letter = chr(code)
            if letter.isalpha():
                small = ord(letter.lower()[0])
                table[code] = small - 96 if 97 <= small <= 122 else 27 + small * 2654435761 % 2**32 % (SYMBOLS - 27)
        _symbol_of = table
    return _symbol_of


def text_vectors(texts: Texts) -> np.ndarray:
    """One vector of length 1 for each text, zero if it has no letter."""
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begin = np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))[texts.offsets]
    symbol = _symbols()[codes].astype(np.int64)
    before, after = np.zeros_like(symbol), np.zeros_like(symbol)
    before[1:], after[:-1] = symbol[:-1], symbol[1:]
    inner = begin[(begin > 0) & (begin < len(symbol))]
    before[inner], after[inner - 1] = 0, 0
    trigram = (before * SYMBOLS + symbol) * SYMBOLS + after
    out = np.zeros((len(begin) - 1, DIMENSIONS), np.float32)
    for at in range(0, len(out), BUNDLE):
        bounds = begin[at:at + BUNDLE + 1]
        part = slice(bounds[0], bounds[-1])
        lettered = symbol[part] > 0
        found = trigram[part][lettered]
        if not len(found):
            continue
        used = np.flatnonzero(np.bincount(found, minlength=SYMBOLS**3))
        place = np.zeros(SYMBOLS**3, np.int64)
        place[used] = np.arange(len(used))
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[lettered]
        counts = np.bincount(row * len(used) + place[found], minlength=(len(bounds) - 1) * len(used))
        bound = (_PLACED[0][used // SYMBOLS**2] * _PLACED[1][used // SYMBOLS % SYMBOLS]
                 * _PLACED[2][used % SYMBOLS]).astype(np.float32)
        out[at:at + BUNDLE] = counts.reshape(-1, len(used)).astype(np.float32) @ bound
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _language_sums(batch: pa.RecordBatch):
    for rows, texts in text_slices(batch, "text"):
        vectors = text_vectors(texts)
        names = rows.column(0).dictionary_encode()
        sums = np.zeros((len(names.dictionary), DIMENSIONS))
        np.add.at(sums, names.indices.to_numpy(), vectors)
        yield pa.RecordBatch.from_arrays(
            [names.dictionary, lists(sums.ravel(), np.arange(len(sums) + 1) * DIMENSIONS)], ["language", "vector"])


def fit_profiles(labeled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """Language vectors from labeled texts; rows without a language or text are left out.

    All texts are used.  The result has one vector for each language, which is all that reaches the driver.
    """
    rows = labeled.select(F.col(lang_col).alias("language"), F.col(text_col).alias("text")).dropna()
    sums = (map_batches(rows, _language_sums, "language string, vector array<double>")
            .select("language", F.posexplode("vector")).groupBy("language", "pos").agg(F.sum("col").alias("total")))
    profiles: dict[str, np.ndarray] = {}
    for language, place, total in sums.toLocalIterator():
        profiles.setdefault(language, np.zeros(DIMENSIONS))[place] = total
    return {k: (v / n).astype(np.float32) for k, v in sorted(profiles.items()) if (n := np.linalg.norm(v))}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Language of every text: ``id``, ``language`` and ``score``, the cosine (0 if negative).

    A null text or one without letters has the language ``und`` and the score 0, as have all texts without profiles.
    Of equal cosines the first language in alphabetical order wins.  Repeated rows stay.
    """
    names = [*profiles, UNKNOWN]
    matrix = np.array([*profiles.values()], np.float32).reshape(-1, DIMENSIONS)

    def score(batch: pa.RecordBatch):
        for rows, texts in text_slices(batch, "text"):
            vectors = text_vectors(texts)
            cosines = np.hstack((vectors @ matrix.T, np.full((len(vectors), 1), -2, np.float32)))
            cosines[~vectors.any(axis=1), :-1] = -3
            best = cosines.argmax(axis=1)
            value = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(names).take(pa.array(best)), pa.array(value)], ["id", "language", "score"])

    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), score,
                       with_id(docs, id_col, "language string, score double"))


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of all ``documents``, learning from three quarters of them; one row for each."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = fit_profiles(docs.where(fold("doc_id", 4) != 2))
    return identify_language(docs, profiles).select(
        F.col("id").alias("doc_id"), (fold("id", 4) == 2).alias("held_out"), F.col("language").alias("lang_pred"),
        "score")
