"""Spelling variants, ranked search and toxicity against plain Python versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from snapcat.llm import search, spelling
from snapcat.llm.samples import labeled_sample
from snapcat.llm.search import ImpactLists, best_documents, ranked_search
from snapcat.llm.spelling import spelling_variants, vocabulary
from snapcat.llm.toxicity import document_toxicity, fit_toxicity, score_toxicity
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, id string, word int, n string, number int"


def rows_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, None, None) for i, t in enumerate(texts)], SCHEMA)


def plain_variants(counts: dict[str, int], times: int = 5) -> set[tuple]:
    letters = {c for w in counts for c in w}
    near, form = {}, {}
    for w in counts:
        edits = {w[:i] + w[i + 1:] for i in range(len(w))}
        edits |= {w[:i] + c + w[i + j:] for i in range(len(w) + 1) for j in (0, 1) for c in letters}
        near[w] = sorted((x for x in edits if x in counts and x != w), key=lambda x: (-counts[x], x))
        form[w] = near[w][0] if near[w] and counts[near[w][0]] >= times * counts[w] else None

    def root(w: str) -> str:
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 64])
def test_spelling_variants_match_all_edits(spark, monkeypatch, filter_bytes):
    """Also with a filter far too small for its words, which lets nearly every edit through."""
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)
    rng = random.Random(4)
    counts = {"aaaaaaa": 700, "aaaaaa": 100, "aaaaab": 9, "éÿaaab": 50, "a" * 90: 8, "a" * 91: 80, "b": 5, "ab": 30, "ba": 30}
    for _ in range(300):
        counts["".join(rng.choices("abcdé", k=rng.randint(5, 8)))] = rng.choice([5, 6, 40, 300, 5000])
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    got = {tuple(r) for r in spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n").collect()}
    assert got == plain_variants(counts)
    assert spelling_variants(words.limit(0)).count() == 0


def test_vocabulary_counts_letter_runs_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SLICE", 7)
    monkeypatch.setattr(spelling, "HELD_WORDS", 3)
    texts = [None, "", "12 !", "ÉCOLEÉ écoleé-Naïveté×y", "日本naïveté日本 " * 3, "x" * 50_000, "Straße_straße\nSTRASSE ıabcdefg"] * 2
    expected = Counter(
        "".join(c.lower() if c < "\x80" else c for c in run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = dict(vocabulary(rows_of(spark, texts), shortest=2, least=2).select("word", "n").collect())
    assert found == {w: n for w, n in expected.items() if len(w) >= 2 and n >= 2}


def plain_search(texts, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = {i: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    length = sum(c.total() for c in docs.values())
    out = []
    for item, text in items:
        scores = Counter()
        for term in set(terms(text)):
            held = [i for i, c in docs.items() if c[term]]
            weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * len(held) + 1)))
            for i in held:
                long = 10 + 90 * docs[i].total() * len(docs) // length
                scores[i] += weight * (10**9 * docs[i][term] // (1000 * docs[i][term] + 8 * long))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, start=1)]
    return sorted(out)


def test_ranked_search_matches_all_scores(spark, monkeypatch):
    """With shards of few documents and several blocks of queries, ties from copies, long texts and blanks."""
    monkeypatch.setattr(search, "SHARD_CELLS", 1)
    monkeypatch.setattr(search, "BLOCK_TERMS", 20)
    rng = random.Random(8)
    words = [f"{c}{i}" for i in range(40) for c in "aé"]
    weights = [1 / (i + 1) for i in range(80)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(250)]
    texts += [texts[3], texts[3].upper().replace("É", "é"), None, "", "-!", "a0 " * 9000] * 3
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(12)] + [(50, None), (51, "?"), (52, "unseen")]
    queries = spark.createDataFrame([(*r, "x") for r in items], "item_id int, text string, doc_id string")
    found = ranked_search(rows_of(spark, texts), queries, k=5)
    assert sorted(tuple(r) for r in found.collect()) == plain_search(texts, items, 5)
    assert ranked_search(rows_of(spark, []), queries).count() == 0
    assert ranked_search(rows_of(spark, texts), queries.limit(0)).count() == 0


def test_search_stops_before_it_has_met_all_documents():
    docs = np.arange(5000)
    impact = np.concatenate((1_000_000 // (docs + 1), 1_000_000 // (docs[::-1] + 1)))
    shard = ImpactLists.of(np.tile(docs, 2), np.repeat([0, 1], 5000), impact, 5000, 2)
    best, scores, met = best_documents(shard, np.array([0, 1]), 4)
    assert best.tolist() == [0, 4999, 1, 4998] and scores[0] == scores[1] == 1_000_200
    assert met < 100


def test_toxicity_learns_from_pairs_of_words(spark):
    """Made-up rows: an insult or a group alone is harmless, however often; both together are not, which no sum of weights can tell."""
    rng = random.Random(2)
    insults, groups, plain = ([f"{kind}{i}word" for i in range(n)] for kind, n in (("ins", 3), ("grp", 3), ("pla", 60)))
    texts, labels = [], []
    for i in range(1600):
        some = {0: rng.sample(insults, 2), 1: rng.sample(groups, 2), 2: [], 3: [rng.choice(insults), rng.choice(groups)]}[i % 4]
        own = some + rng.choices(plain, k=rng.randint(3, 15))
        rng.shuffle(own)
        texts.append(" ".join(own))
        labels.append((i, int(i % 4 == 3)))
    docs = rows_of(spark, [*texts, None, "", "unseen"])
    known = spark.createDataFrame([*labels[:1200], (None, 1), (1601, 1), (1599, None)], "doc_id long, toxic int")
    sample = labeled_sample(docs, known, "toxic", 1100)
    assert sample.count() in (1099, 1100)
    found = dict(score_toxicity(docs, fit_toxicity(sample)).collect())
    right = [(found[i] > 0.5) == bool(label) for i, label in labels[1200:]]
    assert np.mean(right) > 0.97
    assert found[1600] == found[1601] == found[1602] < 0.5
    same = fit_toxicity(sample.where("label = 0"))
    assert {r.score < 0.01 for r in score_toxicity(docs, same).collect()} == {True}
    assert score_toxicity(docs.limit(0), fit_toxicity(sample.limit(0))).count() == 0


def test_toxicity_on_held_out_documents(spark):
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = document_toxicity(spark, tables).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in scored if r.toxic]
    assert sum(toxic) >= 0.75 * len(toxic)
    assert sum(r.predicted for r in scored if not r.toxic) <= 0.002 * len(scored)
