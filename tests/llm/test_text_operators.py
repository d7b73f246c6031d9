"""Operators on texts against plain Python versions, on small made-up rows with nulls, blanks, copies and odd columns."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from snapcat.llm.decontamination import find_test_items
from snapcat.llm.language import document_languages, fit_profiles, identify_language
from snapcat.llm.near_duplicates import near_duplicate_groups
from snapcat.llm.packing import best_filling, pack_documents, plan_packing
from snapcat.llm.passages import remove_repeated_passages
from snapcat.llm.quality import QualityModel, document_quality, fit_quality, marginals, score_quality
from snapcat.llm.records import read_one, read_record, read_token_records, write_token_records
from snapcat.llm.secrets import RULES, SecretScanner, find_secrets
from snapcat.llm.tokens import TokenEncoder, encoder, tokenizer_path
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, node int, keys string"


def made_up_texts() -> list[str | None]:
    """Invented prose with exact copies, edited copies, shared passages, short texts and nulls."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeilmnorstu", k=rng.randint(2, 8))) for _ in range(4000)]
    passage = rng.choices(words, k=70)
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "two words", "é ü"]
    for _ in range(25):
        own = rng.choices(words, k=rng.randint(60, 240))
        texts.append(" ".join(own))
        for _ in range(rng.randint(0, 4)):
            edited = own[:]
            for _ in range(rng.randint(0, 6)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append("\n".join((" ".join(edited[:40]), " ".join(edited[40:]))))
        if rng.random() < 0.4:
            texts.append(" ".join(own[:30] + passage + own[30:]))
    return texts + texts[10:14]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("others", [0, 1200])
def test_edited_test_items_match_all_alignments(spark, texts, others):
    """Every pair whose best alignment scores half or more, in small and larger tables alike."""
    rng = random.Random(6)
    plain = texts[7].split()
    items = [plain[:4], plain[10:22], plain[30:60]]
    rows = [" ".join(items[0]), " ".join(w if i % 3 else "new" for i, w in enumerate(items[2], start=1)), " ".join(items[1][3:])]
    for k in range(40):
        own = [w if rng.random() > k / 80 else rng.choice(("x", "y z", "")) for w in rng.choice(items[1:])]
        rows.append(" ".join(("before it", *own, "after it")))
    rows += [" ".join(rng.choices(texts[20].split(), k=20)) for _ in range(others)]

    def best(text: list[str], item: list[str]) -> int:
        table = np.zeros((len(item) + 1, len(text) + 1), int)
        for i, a in enumerate(item, start=1):
            for j, b in enumerate(text, start=1):
                table[i, j] = max(0, table[i - 1, j - 1] + (2 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
        return int(table.max())

    expected = {(i, k) for i, text in enumerate(rows[:43]) for k, item in enumerate(items) if best(text.split(), item) >= len(item)}
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    asked = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id int, text string")
    found = {(r.id, r.item_id) for r in find_test_items(docs, asked).collect()}
    assert found == expected and len(expected) >= 30


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (2, 70)])
def test_near_duplicates_match_all_pairs(docs, texts, size, percent):
    sets = []
    for text in texts:
        own = WORD.findall((text or "").lower())
        sets.append({tuple(own[i:i + size]) for i in range(len(own) - size + 1)} or ({tuple(own)} if own else set()))
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    found = {r.id: (r.n_shingles, r.group_id) for r in near_duplicate_groups(docs, size, percent).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_repeated_passages_match_all_windows(docs, texts):
    seen, expected = {}, {}
    for i, text in enumerate(texts):
        own = WORD.findall(text or "")
        cut = set()
        for k in range(len(own) - 49):
            if seen.setdefault(tuple(own[k:k + 50]), i) < i:
                cut |= set(range(k, k + 50))
        expected[i] = (len(own), len(cut), " ".join(w for k, w in enumerate(own) if k not in cut))
    found = {r.id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs).collect()}
    assert found == expected
    assert sum(n for _, n, _ in expected.values()) > 500


def test_secrets_match_a_plain_search(spark):
    rng = random.Random(1)
    # Made-up pieces of credentials; none is real.
    bits = ["password", "token", "=", ":", " ", '"', "secret", "api_key", "AKIA", "ABCD1234", "deadbeef01", "\n", "é",
            "x", "TOKEN", "abc", "passwd", "0123456789abcdef", "-"]
    own = ["".join(rng.choices(bits, k=rng.randint(0, 50))) for _ in range(800)] + [None]
    expected = {}
    for i, text in enumerate(own):
        spans = []
        for order, rule in enumerate(RULES):
            spans += [(m.start(), order, rule.kind, m.end()) for m in re.finditer(rule.pattern, text or "")
                      if len(m[rule.group]) >= rule.least]
        expected[i] = [(k, s, e) for s, _, k, e in sorted(spans)]
    rows = spark.createDataFrame(list(enumerate(own)), "doc_id long, text string")
    found = {r.id: ([tuple(s) for s in r.spans], r.redacted) for r in find_secrets(rows, redact="*").collect()}
    assert {i: spans for i, (spans, _) in found.items()} == expected
    assert found[len(own) - 1] == ([], None)
    assert all((text == own[i]) == (not spans) for i, (spans, text) in found.items())
    assert len(SecretScanner().begins.accepts) < 1000


def reference_ids(texts: list[str | None], end: int) -> list[list[int]]:
    tokenizer = encoder(tokenizer_path()).tokenizer
    return [e.ids + [end] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_wise_encoding_equals_whole_text_encoding():
    rng = random.Random(3)
    bits = ["foo", "Bar", "\n", " ", "  ", ".", ",", "'s", "é", "12", "\t", "<|endoftext|>", "a.", "\r\n", "日本", "\xa0", "ß,"]
    own = ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(3000)]
    tool = encoder(tokenizer_path())
    assert [np.frombuffer(x, tool.dtype).tolist() for x in tool.encode(own)] == [x[:-1] for x in reference_ids(own, 0)]


def test_new_words_are_encoded_as_one_text():
    tool, asked = TokenEncoder(tokenizer_path()), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, tool.tokenizer = tool.tokenizer, Recorder()
    own = " ".join(f"wörd{i}x" for i in range(1000))
    assert np.frombuffer(tool.encode([own])[0], tool.dtype).tolist() == tokenizer.encode(own).ids
    assert len(asked) < 10


def test_words_of_letters_need_the_merges_only():
    tool, asked = TokenEncoder(tokenizer_path()), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, tool.tokenizer = tool.tokenizer, Recorder()
    own = ["(blorp) Blörp; zwörf!\nvarné-quem \"ждлор\"", "blorp's, zwörf", None, ""]
    assert [np.frombuffer(x, tool.dtype).tolist() for x in tool.encode(own)] == [x[:-1] for x in reference_ids(own, 0)]
    assert not re.search(r"\w{2}", " ".join(asked))


def test_places_between_words_hold_beside_any_white_space_and_sign():
    rng, tool = random.Random(4), encoder(tokenizer_path())
    bits = [*" \n\t\x1c\x85\xa0\u1680\u2003\u2028\u3000'.-(«“”×÷\u0301\x00", "'s", "'re", "ab", "é", "з", "日", "א", "ʰ", "7", " "]
    own = ["".join(rng.choices(bits, k=rng.randint(0, 20))) for _ in range(5000)]
    assert [np.frombuffer(x, tool.dtype).tolist() for x in tool.encode(own)] == [x[:-1] for x in reference_ids(own, 0)]


def test_token_records_round_trip(spark, docs, texts, scratch):
    files = write_token_records(docs, f"file://{scratch}/records")
    rows = read_token_records(files).orderBy("id").collect()
    start = 0
    for i, (row, ids) in enumerate(zip(rows, reference_ids(texts, 0), strict=True)):
        assert (row.id, row.start, row.n_tokens) == (i, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    first = files.orderBy("part").first()
    assert read_one(first.path, first.records - 1)


def test_damaged_record_is_an_error(docs, scratch):
    name = write_token_records(docs, f"file://{scratch}/damaged").first().path.removeprefix("file://")
    with open(name, "rb") as stream:
        data = bytearray(stream.read())
    data[20] ^= 1  # corrupted on purpose
    copy = os.path.join(scratch, "copy")
    with open(copy, "wb") as stream:
        stream.write(data)
    with open(copy, "rb") as stream, pytest.raises(ValueError, match="damaged"):
        read_record(stream)


def test_best_filling_is_the_best_subset_sum():
    rng = random.Random(9)
    for _ in range(60):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(5)}
        sums = {0}
        for length, count in counts.items():
            sums = {s + length * n for s in sums for n in range(count + 1)}
        filling = best_filling(counts, 60)
        assert all(filling[k] <= counts[k] for k in filling)
        assert sum(k * n for k, n in filling.items()) == max(s for s in sums if s <= 60)
    assert plan_packing({}, 64).tail == 0


def test_packing_keeps_every_token_id_once_without_padding(docs, texts):
    rows = pack_documents(docs, capacity=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(reference_ids(texts, 1)):
        assert [x for _, part in sorted(pieces[i]) for x in part] == ids
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_packed_sequences_are_full_for_repeated_and_missing_ids_of_several_tasks(spark, texts):
    rows = [(None if i % 5 == 0 else i % 7, t) for i, t in enumerate(texts)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id int, text string").repartition(5), capacity=64).collect()
    filled = defaultdict(int)
    for r in packed:
        filled[r.sequence_id] += r.length
    ids = defaultdict(list)
    for (key, _), own in zip(rows, reference_ids(texts, 1), strict=True):
        ids[key] += own
    assert max(filled.values()) == 64 and sum(n < 64 for n in filled.values()) <= 6
    found = defaultdict(list)
    for r in packed:
        found[r.id] += np.frombuffer(r.ids, "<u4").tolist()
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in ids.items()}


def test_only_remainders_of_documents_are_shuffled(spark, docs):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table
    try:
        packed = pack_documents(docs, capacity=64)
        text = spark._jvm.PythonSQLUtils.explainString(packed._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    columns = {c for x in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text) for c in re.findall(r"(\w+)#", x)}
    assert "remainder" in columns and not columns & {"whole", "ids", "text"}


def test_edited_test_items_are_found_and_clean_documents_are_not(spark, texts):
    item = " ".join(texts[7].split()[:40])
    edited = item.split()
    edited[5:7], edited[20] = ["Changed"], "other,"
    rows = spark.createDataFrame([(1, f"Before it. {item} After."), (2, " ".join(edited).upper()), (3, texts[20]),
                                  (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None), (7, "short")], "item_id int, text string")
    found = {r.id: r for r in find_test_items(rows, items).collect()}
    assert set(found) == {1, 2}
    assert (found[1].item_id, found[1].score, found[1].first_word, found[1].end_word) == (9, 1.0, 2, 42)
    assert 0.7 < found[2].score < 1


def test_models_on_held_out_documents(spark):
    tables = data_dir("sf0.01")
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    languages = document_languages(spark, tables).where("held_out").join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in languages) >= 0.98 * len(languages)
    scored = document_quality(spark, tables).where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in scored) >= 0.95 * len(scored)


def test_texts_without_words_have_defined_results(spark, docs):
    blank = docs.where("doc_id < 3")
    assert {(r.language, r.score) for r in identify_language(blank, {"en": np.ones(1024, np.float32)}).collect()} == {("und", 0.0)}
    model = fit_quality(spark.createDataFrame([], "text string, label int"))
    assert isinstance(model, QualityModel)
    assert [r.score for r in score_quality(blank, model).collect()] == [0.0] * 3


def test_line_probabilities_match_all_labelings():
    """Forward-backward against the sum over every way to label the lines of a document."""
    rng = np.random.default_rng(3)
    first = np.array([0, 4, 4, 5, 8])
    score, follow = rng.normal(0, 2, 8), rng.normal(0, 1, (2, 2))
    good, pairs = marginals(score, first, follow)
    expected, followed = np.zeros(8), np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:], strict=True):
        ways = list(product((0, 1), repeat=b - a))
        weight = np.exp([score[a:b] @ way + sum(follow[x, y] for x, y in zip(way, way[1:])) for way in ways])
        for way, share in zip(ways, weight / weight.sum(), strict=True):
            expected[a:b] += share * np.array(way)
            for x, y in zip(way, way[1:]):
                followed[x, y] += share
    assert np.allclose(good, expected) and np.allclose(pairs, followed)


def test_empty_tables_give_no_rows(spark, nothing, scratch):
    items = spark.createDataFrame([], "item_id int, text string")
    for result in (near_duplicate_groups(nothing), remove_repeated_passages(nothing), find_secrets(nothing),
                   pack_documents(nothing), find_test_items(nothing, items), identify_language(nothing, {}),
                   read_token_records(write_token_records(nothing, f"file://{scratch}/none"))):
        assert result.count() == 0


def test_checksum_of_ids_matches_plain_bytes(spark, docs, texts):
    from pyspark.sql import functions as F

    row = pack_documents(docs.where("doc_id = 5")).select(F.crc32("ids").alias("c"), "length").first()
    ids = reference_ids([texts[5]], 1)[0][:row.length]
    assert row.c == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_a_language_of_many_copies_has_a_profile_of_all_its_texts(spark):
    copies = spark.range(60_000).selectExpr("concat('aa', element_at(array('bcd', 'efg', 'hij'), cast(id % 3 + 1 as int))) as text",
                                            "'xx' as lang")
    found = fit_profiles(copies)
    few = fit_profiles(copies.distinct())
    assert set(found) == {"xx"} and found["xx"] @ few["xx"] > 0.999
