"""Toxicity from a factorization machine over hashed terms.

A text's terms are its distinct words and their beginnings, as insults may be inflected.  Its logit is a bias, plus a weight for
each term, plus the product of two short vectors for each pair of terms.  The pairs find what a sum of weights misses, such as an insult that counts only beside the mention of
a group.  The products of all pairs come from sums over single terms: half the squared sum of the vectors less the
sum of their squares.  Only terms that tell toxic texts from others get values, so the many neutral words of a long text
add no noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.llm.language import fold
from snapcat.llm.samples import labeled_sample
from snapcat.llm.words import Texts, mix, text_slices, words
from snapcat.llm.work import lists, map_batches, read_table, with_id

#: Buckets that terms are hashed to, and the length of a term's vector.
BUCKETS, FACTORS = 1 << 20, 4
#: Bytes of a word's beginnings.
BEGINNINGS = (4, 5)
#: Most documents that the model is fitted on, and most terms of all of them together.
TRAINING_DOCUMENTS, TRAINING_TERMS = 8_000, 12_000_000
#: Terms that get values: those of the strongest evidence, seen in this many documents at least.
FITTED_TERMS, LEAST_DOCUMENTS = 2048, 3


def term_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term buckets of each text, letters A to Z lower-cased, and where each text's begin."""
    found = words(texts, lower=True, plain=True)
    small = texts.data | ((texts.data >= 65) & (texts.data <= 90)).astype(np.uint8) * np.uint8(32)
    start, length, row = found.start, found.end - found.start, found.row
    keys, rows = [found.hash], [row]
    begun = np.zeros(len(start), np.uint64)
    for place in range(max(BEGINNINGS, default=0)):
        longer = length > place
        start, length, row, begun = start[longer], length[longer], row[longer], begun[longer]
        begun = begun << np.uint64(8) | small[start + place]
        if place + 1 in BEGINNINGS:
            keys.append(mix(begun))
            rows.append(row)
    pairs = np.unique(np.concatenate(rows) * BUCKETS + (np.concatenate(keys) % np.uint64(BUCKETS)).astype(np.int64))
    return pairs % BUCKETS, np.searchsorted(pairs, np.arange(len(texts.offsets)) * BUCKETS)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; an empty run has zero."""
    out = np.zeros((len(first) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0)
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Bias, and for each bucket the weight and the vector of its words."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Logit of each text, given its distinct buckets."""
        told = np.concatenate(([0], np.cumsum((self.weights[terms] != 0) | self.vectors[terms].any(axis=1))))
        kept = terms[np.diff(told) > 0]
        first = told[first]
        vectors = self.vectors[kept]
        pairs = (_sums(vectors, first) ** 2 - _sums(vectors**2, first)).sum(axis=1) / 2
        return self.bias + _sums(self.weights[kept], first) + pairs


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def _telling(terms: np.ndarray, of_toxic: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """Buckets whose share of toxic texts departs most from that of all texts, by the likelihood ratio."""
    with_term = np.bincount(terms, minlength=BUCKETS)
    bad = np.bincount(terms[of_toxic], minlength=BUCKETS)
    used = np.flatnonzero(with_term >= LEAST_DOCUMENTS)
    seen, bad = with_term[used], bad[used]
    share = toxic / (toxic + clean)
    ratio = sum(n * np.log(np.maximum(n, 1e-9) / (seen * p)) for n, p in ((bad, share), (seen - bad, 1 - share)))
    return np.sort(used[np.argsort(-ratio, kind="stable")[:FITTED_TERMS]])


def fit_factors(terms: np.ndarray, first: np.ndarray, label: np.ndarray, rounds: int = 200,
                sparsity: float = 0.5, pairs: float = 1.0) -> ToxicityModel:
    """Fit the machine on the distinct buckets of labeled texts (1 toxic, 0 not).

    Each round moves all values along the gradient of the mean logistic loss, with a step for each value (Adam), and then
    towards zero, at which a value stays unless the loss of that many texts pulls it away: ``sparsity`` for weights, ``pairs``
    for vectors.
    """
    weights, vectors = np.zeros(BUCKETS), np.zeros((BUCKETS, FACTORS))
    toxic = int(label.sum())
    share = min(max(toxic / max(len(label), 1), 1e-4), 1 - 1e-4) if len(label) else 0.5
    bias = float(np.log(share / (1 - share)))
    if toxic in (0, len(label)):
        return ToxicityModel(bias, weights, vectors)
    row = np.repeat(np.arange(len(label)), np.diff(first))
    used = _telling(terms, label[row] == 1, toxic, len(label) - toxic)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    kept = place[terms] >= 0
    has = np.zeros((len(label), len(used)), np.float32)
    has[row[kept], place[terms[kept]]] = 1
    value = np.zeros((len(used), 1 + FACTORS), np.float32)
    value[:, 1:] = np.random.default_rng(11).normal(0, 0.1, (len(used), FACTORS))
    pull_back = np.array([sparsity] + [pairs] * FACTORS, np.float32) / len(label)
    moment, speed = np.zeros_like(value), np.zeros_like(value)
    for t in range(1, rounds + 1):
        vector = value[:, 1:]
        sums = has @ np.column_stack((value, (vector**2).sum(axis=1)))
        logits = bias + sums[:, 0] + ((sums[:, 1:-1] ** 2).sum(axis=1) - sums[:, -1]) / 2
        error = ((_probability(logits) - label) / len(label)).astype(np.float32)
        pull = has.T @ np.column_stack((error, error[:, None] * sums[:, 1:-1]))
        gradient = np.column_stack((pull[:, 0], pull[:, 1:] - pull[:, :1] * vector))
        bias -= float(error.sum())
        moment += 0.1 * (gradient - moment)
        speed += 0.01 * (gradient**2 - speed)
        step = 0.1 / (np.sqrt(speed / (1 - 0.99**t)) + 1e-5)
        value -= step * moment / (1 - 0.9**t)
        value = np.sign(value) * np.maximum(np.abs(value) - step * pull_back, 0)
    weights[used], vectors[used] = value[:, 0], value[:, 1:]
    return ToxicityModel(bias, weights, vectors)


def fit_toxicity(labeled: DataFrame, text_col: str = "text", label_col: str = "label") -> ToxicityModel:
    """Fit the machine on labeled texts (1 toxic, 0 not).

    The first ``TRAINING_DOCUMENTS`` rows are used, fewer if they have over ``TRAINING_TERMS`` terms in all, which
    bounds what the driver holds; ``labeled_sample`` picks such rows.  Rows without a text or label are left out.  With none, or with labels
    of one kind only, all texts get the same score.
    """
    rows = labeled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropna()

    def features(batch: pa.RecordBatch):
        for part, texts in text_slices(batch, "text"):
            terms, first = term_sets(texts)
            yield pa.RecordBatch.from_arrays([part.column(1), lists(terms.astype(np.int32), first)], ["label", "terms"])

    labels, terms, total = [], [], 0
    for label, own in map_batches(rows, features, "label int, terms array<int>").toLocalIterator():
        total += len(own)
        if len(labels) == TRAINING_DOCUMENTS or total > TRAINING_TERMS:
            break
        labels.append(label)
        terms.append(np.array(own, np.int64))
    return fit_factors(np.concatenate([np.zeros(0, np.int64), *terms]), np.cumsum([0, *map(len, terms)]), np.array(labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every document: ``id`` and ``score`` from 0 to 1 (toxic).

    A null text or one without words gets the score of the bias alone.  Repeated rows stay, other columns are ignored.
    """

    def score(batch: pa.RecordBatch):
        for rows, texts in text_slices(batch, "text"):
            found = _probability(model.logits(*term_sets(texts)))
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found)], ["id", "score"])

    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), score,
                       with_id(docs, id_col, "score double"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``, learning from two thirds of those in ``labels``; one row for each."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    model = fit_toxicity(labeled_sample(docs, labels, "toxic", TRAINING_DOCUMENTS))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), (fold("id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
