"""Stages of the corpus pipeline on made-up documents with nulls, repeated rows, repeated ids and clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, id string, text_hash int, spans string"


def sentence(seed, n=60):
    """Made-up words that no other seed gives."""
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(n))


ITEM = sentence("item", 30)
# A made-up password.
SECRET = sentence("secret") + " password = hunter2hunter2 " + sentence("after")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", None if t is None else len(t), "x", 1, None) for i, t in rows], SCHEMA)


def after(spark, tables, stage, rows):
    docs = table(spark, rows)
    out = stage(spark, docs, tables)
    assert out.columns == docs.columns and [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)


def test_language_drops_texts_without_letters_only(spark, tables):
    a, b = sentence("a"), sentence("b")
    rows = [(1, a), (1, a), (1, "12 34"), (2, None), (3, ""), (None, b), (4, "?!")]
    assert after(spark, tables, pipeline.keep_known_languages, rows) == sorted([(1, a), (1, a), (None, b)], key=repr)


def test_texts_with_letters_stay_when_no_row_has_a_language(spark, tables):
    docs = table(spark, [(1, "some words"), (2, "12 34"), (3, None), (None, "\u6587\u5b57"), (4, "")])
    kept = pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), tables)
    assert {r.text for r in kept.collect()} == {"some words", "\u6587\u5b57"}


def test_one_row_of_each_group_of_near_duplicates_stays(spark, tables):
    a, b, c = sentence("a", 200), sentence("b"), sentence("c")
    rows = [(5, a), (5, a), (3, a + " more"), (None, a), (7, b), (7, c), (None, sentence("d")), (8, None), (9, "")]
    assert after(spark, tables, pipeline.drop_near_duplicates, rows) == sorted(
        [(3, a + " more"), (7, b), (7, c), (None, sentence("d")), (8, None), (9, "")], key=repr)


def test_rows_with_test_items_go_whatever_their_id(spark, tables):
    a = sentence("a")
    held = a + " " + ITEM + " " + a
    rows = [(1, held), (1, a), (None, held), (None, a), (2, None), (3, "")]
    assert after(spark, tables, pipeline.drop_contaminated, rows) == sorted([(1, a), (None, a), (2, None), (3, "")], key=repr)


def test_secrets_are_redacted_in_their_own_row(spark, tables):
    a = sentence("a")
    clean = SECRET.replace("password = hunter2hunter2", "[secret]")
    rows = [(1, SECRET), (1, SECRET), (1, a), (None, SECRET), (2, None), (3, "")]
    got = after(spark, tables, pipeline.redact_secrets, rows)
    assert got == sorted([(1, clean), (1, clean), (1, a), (None, clean), (2, None), (3, "")], key=repr)


def test_packing_holds_every_row(spark, tables):
    rows = [(1, "one"), (1, "one"), (1, "two words"), (None, "three"), (2, None), (3, "")]
    pieces = pipeline.pack_sequences(spark, table(spark, rows), tables).collect()
    assert sorted({r.doc_id for r in pieces}, key=repr) == sorted([1, 2, 3, None], key=repr)
    assert sum(r.length for r in pieces if r.doc_id in (2, 3)) == 2


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_an_empty_table_gives_no_rows(spark, tables, stage):
    assert stage(spark, table(spark, []), tables).count() == 0
