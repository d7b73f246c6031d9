"""Turns ``documents`` into training sequences: five stages, each over all that the one before it kept.

Every stage takes (spark, docs, tables_dir) and returns a table; all but the last return the columns of ``documents``.
``run`` writes each stage's result to the session's shared folder and starts the next from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.llm.decontamination import find_test_items
from snapcat.llm.language import UNKNOWN, fit_profiles, identify_language
from snapcat.llm.near_duplicates import near_duplicate_groups
from snapcat.llm.packing import pack_documents
from snapcat.llm.secrets import find_secrets
from snapcat.llm.work import read_table, saved


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its text: an operator that takes it as the id returns it, so no join is needed."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``, the same for rows with equal id and text only; rows without an id come last in its order."""
    return docs.withColumn("_key", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64("text").alias("hash")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rows whose text is null or has no letter, for which no language can be told.

    Every text with a letter stays, whatever its language and however unsure that is, also if no row has a language to learn from.
    """
    profiles = fit_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(_whole_rows(docs), profiles, id_col="row")
    return found.where(F.col("language") != UNKNOWN).select("id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group that shares four fifths of its five-word shingles.

    Of rows with the same id and text one stays, of rows with the same id and other text the one with the smallest hash.
    """
    keyed = _keyed(docs)
    first = saved(near_duplicate_groups(keyed, id_col="_key").where("id = group_id").groupBy(F.col("id").alias("_key"))
                  .agg((F.count("*") > 1).alias("_repeated")), "first-of-group")
    # Only rows that repeat are brought together.
    single = keyed.join(first.where("not _repeated"), "_key", "left_semi")
    repeated = keyed.join(first.where("_repeated"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.union(repeated).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop rows that hold an item of ``benchmark``, whole or edited."""
    keyed = _keyed(docs)
    found = find_test_items(keyed, read_table(spark, tables_dir, "benchmark"), id_col="_key")
    return keyed.join(found.select(F.col("id").alias("_key")), "_key", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep every row, with a mark in place of its passwords, keys and tokens."""
    found = find_secrets(_whole_rows(docs), redact="[secret]", id_col="row")

    def column(name: str):
        old = F.col("id").getField(name)
        if name == "text":
            return F.col("redacted")
        if name == "n_chars":
            return F.when(F.size("spans") > 0, F.length("redacted")).otherwise(old).cast(docs.schema[name].dataType)
        return old

    return found.select(*(column(c).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2048; one row for each piece."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
