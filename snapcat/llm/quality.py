"""Text quality from a linear-chain conditional random field over the lines of a document.

Every line is labeled good or bad.  Its evidence is the look of the line and of the lines before and after it: shares of
letters, capitals, digits and symbols, repeated words, word lengths.  The chain learns how labels follow each other.
The probability that a line is good comes from the forward-backward algorithm, and a document's quality is the mean over its
lines, weighted by their lengths.  Only documents are labeled, so in training a document's label is that of all its lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.llm.language import fold
from snapcat.llm.samples import labeled_sample
from snapcat.llm.words import Texts, text_slices, words
from snapcat.llm.work import map_batches, read_table

#: Most labeled documents that the model is fitted on, and most lines of each, from its start.
TRAINING_DOCUMENTS, TRAINING_LINES = 4000, 200
BINS = 8

_CLASS = np.full(256, 0, np.uint8)  # 0: small letters, and bytes of letters beyond ASCII
for _kind, _members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b".,;:?'\"()-",
                                  b"!", b"|/\\<>{}[]=_~^`+", b"#$%&*@"), start=1):
    _CLASS[list(_members)] = _kind
_CLASS[:9] = _CLASS[14:32] = 7
_KINDS = 8
_LINE_FEATURES = _KINDS + 4
_WEIGHTS = 3 * _LINE_FEATURES * BINS


@dataclass
class Lines:
    """Lines with text of some documents: binned features, lengths, and the first line of each document."""

    bins: np.ndarray
    length: np.ndarray
    first: np.ndarray


def line_features(texts: Texts) -> Lines:
    """Features of every line that has a word, in eight steps each."""
    data, n = texts.data, len(texts.data)
    breaks = np.zeros(n + 1, bool)
    breaks[1:][data == 10] = True
    breaks[texts.offsets[texts.offsets < n]] = True
    start = np.flatnonzero(breaks[:n])
    if not len(start):
        return Lines(np.zeros((0, _LINE_FEATURES), np.uint8), np.zeros(0), np.zeros(len(texts.offsets), np.int64))
    line = np.cumsum(breaks[:n]) - 1
    counts = np.bincount(line * _KINDS + _CLASS[data], minlength=len(start) * _KINDS).reshape(-1, _KINDS)
    found = words(texts)
    at = line[found.start]
    number = np.bincount(at, minlength=len(start))
    again = np.zeros(len(at), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (at[1:] == at[:-1])
    length = counts.sum(axis=1)
    shares = np.sqrt(counts / np.maximum(length, 1)[:, None])
    repeated = np.sqrt(np.bincount(at[again], minlength=len(start)) / np.maximum(number, 1))
    capitals = counts[:, 1] / np.maximum(counts[:, 0] + counts[:, 1], 1)
    features = np.column_stack((shares, repeated, capitals, np.log1p(number) / 6,
                                (length - counts[:, 3]) / np.maximum(number, 1) / 16))
    keep = number > 0
    bins = np.minimum(features[keep] * BINS, BINS - 1).astype(np.uint8)
    return Lines(bins, length[keep].astype(np.float64), np.searchsorted(start[keep], texts.offsets))


def _evidence_index(lines: Lines) -> np.ndarray:
    """Weights that a line uses: those of its own features and of both neighbours' (none beyond a document's ends)."""
    own = lines.bins.astype(np.int64) + np.arange(_LINE_FEATURES) * BINS
    index = np.full((len(own), 3 * _LINE_FEATURES), _WEIGHTS, np.int64)
    index[:, :_LINE_FEATURES] = own
    document = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
    same = np.flatnonzero(document[1:] == document[:-1]) + 1
    size = _LINE_FEATURES * BINS
    index[same, _LINE_FEATURES:2 * _LINE_FEATURES] = own[same - 1] + size
    index[same - 1, 2 * _LINE_FEATURES:] = own[same] + 2 * size
    return index


def marginals(score: np.ndarray, first: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all documents at once, a line of each at a time.

    ``score`` is a line's evidence for good, ``follow`` the 2 x 2 scores of a label after another.  Returns the probability
    that each line is good, and the expected number of times that each label follows each other.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    local = np.ones((len(score), 2))
    local[:, 1] = np.exp(np.clip(score, -50, 50))
    local /= local.sum(axis=1, keepdims=True)
    step = np.exp(follow - follow.max())
    ahead, back = np.empty_like(local), np.ones_like(local)
    for t in range(steps):
        at = begin[:active[t]] + t
        value = local[at] * (ahead[at - 1] @ step if t else 1)
        ahead[at] = value / value.sum(axis=1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        at = begin[:active[t + 1]] + t
        value = (local[at + 1] * back[at + 1]) @ step.T
        back[at] = value / value.sum(axis=1, keepdims=True)
    good = ahead * back
    good /= good.sum(axis=1, keepdims=True)
    inner = np.ones(len(score), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1][:, :, None] * step * (local[at] * back[at])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return good[:, 1], pairs.sum(axis=0)


@dataclass(frozen=True)
class QualityModel:
    """Fitted field: weights of line features for the label good, and scores of labels that follow each other."""

    weights: np.ndarray
    follow: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        """Quality of each text from 0 to 1; a text without words has 0."""
        lines = line_features(texts)
        good, _ = marginals(self.weights[_evidence_index(lines)].sum(axis=1), lines.first, self.follow)
        total = np.concatenate(([[0.0, 0.0]], np.cumsum(np.column_stack((good * lines.length, lines.length)), axis=0)))
        part = total[lines.first[1:]] - total[lines.first[:-1]]
        return np.clip(part[:, 0] / np.maximum(part[:, 1], 1), 0, 1)


def fit_quality(labeled: DataFrame, text_col: str = "text", label_col: str = "label",
                documents: int = TRAINING_DOCUMENTS, rounds: int = 150) -> QualityModel:
    """Fit the field on labeled documents (1 good, 0 bad) by gradient ascent on its likelihood.

    The first ``documents`` rows are used, of at most ``TRAINING_LINES`` lines each; this bounds what the driver holds, and
    ``labeled_sample`` picks such rows.  Rows without a text or label are left out; without any, every line is as likely good as bad.
    """
    rows = labeled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropna()

    def features(batch: pa.RecordBatch):
        for part, texts in text_slices(batch, "text"):
            lines = line_features(texts)
            bounds = zip(lines.first[:-1], lines.first[1:], strict=True)
            bins = [lines.bins[a:min(b, a + TRAINING_LINES)].tobytes() for a, b in bounds]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(bins, pa.binary())], ["label", "bins"])

    found = map_batches(rows, features, "label int, bins binary").toLocalIterator()
    got = [(label, np.frombuffer(bins, np.uint8).reshape(-1, _LINE_FEATURES)) for label, bins in islice(found, documents) if bins]
    weights, follow = np.zeros(_WEIGHTS + 1), np.zeros((2, 2))
    if not got:
        return QualityModel(weights, follow)
    first = np.cumsum([0, *(len(b) for _, b in got)])
    label = np.repeat([x for x, _ in got], np.diff(first))
    index = _evidence_index(Lines(np.concatenate([b for _, b in got]), np.zeros(0), first))
    inner = np.ones(len(label), bool)
    inner[first[:-1]] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[np.flatnonzero(inner) - 1], label[inner]), 1)
    moment, speed = np.zeros(_WEIGHTS + 5), np.zeros(_WEIGHTS + 5)
    for t in range(1, rounds + 1):
        good, pairs = marginals(weights[index].sum(axis=1), first, follow)
        gradient = np.bincount(index.ravel(), np.repeat(label - good, index.shape[1]), minlength=_WEIGHTS + 1)
        gradient[_WEIGHTS] = 0
        gradient = np.concatenate((gradient, (seen - pairs).ravel())) / len(got)
        gradient -= 1e-4 * np.concatenate((weights, follow.ravel()))
        moment += 0.1 * (gradient - moment)
        speed += 0.01 * (gradient**2 - speed)
        change = 0.1 * (moment / (1 - 0.9**t)) / (np.sqrt(speed / (1 - 0.99**t)) + 1e-8)
        weights, follow = weights + change[:_WEIGHTS + 1], follow + change[_WEIGHTS + 1:].reshape(2, 2)
    return QualityModel(weights, follow)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every document: ``id`` and ``score`` from 0 (bad) to 1 (good).

    A null text or one without words has the score 0.  Repeated rows stay, other columns are ignored.
    """

    def score(batch: pa.RecordBatch):
        for rows, texts in text_slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.scores(texts))], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), score,
                       f"id {kind}, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``, learning from four fifths of those in ``labels``; one row for each."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    model = fit_quality(labeled_sample(docs, labels, "quality", TRAINING_DOCUMENTS))
    return score_quality(docs, model).select(
        F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
