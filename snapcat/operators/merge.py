"""Merging a delta into a catalog by product code.

``upsert`` is the catalog's merge: new codes are inserted, matched codes are
replaced whole by the delta's newest row and all other rows are kept.
``merge_delta_side`` reproduces the historical full-outer merge that keeps only
the delta's columns and blanks every product missing from the delta.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapcat.spec import CATALOG_COLUMNS


def newest_per_key(df: DataFrame, key: str = "code", order: str = "last_updated_t",
                   columns=CATALOG_COLUMNS, first: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-NULL key: the largest ``order`` value, NULL lowest.

    Ties go to the row greatest on the other columns in output order, NULL
    lowest, so the result is deterministic and exact repeats collapse.  This is
    one aggregation of ``max(struct)``: it combines map-side before the shuffle,
    so a key repeated millions of times costs one row per map task, not a sort
    of all its rows in one task.  ``first`` names columns compared before
    ``order`` (largest wins).
    """
    rest = [c for c in columns if c not in (key, order) and c not in first]
    ranked = F.struct(*[F.col(c) for c in first], F.col(order), *[F.col(c) for c in rest]).alias("w")
    best = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(ranked).alias("w"))
    return best.select(*[(F.col(key) if c == key else F.col(f"w.{c}")).alias(c) for c in columns])


def _sides(base: DataFrame, delta: DataFrame, key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parts of a full outer match: delta rows with a key, delta rows without one, and unmatched base rows.

    Only the first part still has to be joined with the base.  Rows without a key match nothing, so they stay out of
    every join; base rows are matched against the distinct keys of the delta.
    """
    keys = delta.filter(F.col(key).isNotNull()).select(key).distinct()
    base_keyed = base.filter(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*base.columns)
    return (delta.filter(F.col(key).isNotNull()), delta.filter(F.col(key).isNull()),
            base_keyed.unionByName(base.filter(F.col(key).isNull())))


def align_on_key(base: DataFrame, delta: DataFrame, key: str = "code") -> DataFrame:
    """Full outer match on the key; NULL keys never match and repeated keys multiply.

    Returns the key from whichever side has it, presence flags for both sides
    and each side's ``last_updated_t``.  The match is a left join from the
    delta, whose rows stream through it one by one, so Spark can split a hot key.
    """
    base = base.select(key, F.col("last_updated_t").alias("base_t"))
    delta = delta.select(key, F.col("last_updated_t").alias("delta_t"))
    keyed, keyless, base_only = _sides(base, delta, key)

    def aligned(df: DataFrame, in_base, in_delta) -> DataFrame:
        times = [F.col(c) if c in df.columns else F.lit(None).cast("bigint").alias(c) for c in ("base_t", "delta_t")]
        return df.select(key, in_base.alias("in_base"), in_delta.alias("in_delta"), *times)

    yes, no = F.lit(True), F.lit(False)
    matched = keyed.join(base.withColumn("_b", yes), key, "left")
    return (aligned(matched, F.col("_b").isNotNull(), yes).union(aligned(keyless, no, yes))
            .union(aligned(base_only, yes, no)))


def merge_delta_side(base: DataFrame, delta: DataFrame, key: str = "code", columns=CATALOG_COLUMNS) -> DataFrame:
    """The literal historical merge: full outer match on the key, delta columns only.

    Matched and delta-only rows carry delta values, once per matching base
    row; a base row without a match becomes a row of NULLs, key included.  Kept
    to audit old snapshots; new versions are built with ``upsert``.
    """
    delta = delta.select(*columns)
    keyed, keyless, base_only = _sides(base.select(key), delta, key)
    blank = base_only.select(*[F.lit(None).cast(delta.schema[c].dataType).alias(c) for c in columns])
    return keyed.join(base.select(key), key, "left").select(*columns).union(keyless).union(blank)


def upsert(base: DataFrame, winners: DataFrame, key: str = "code", columns=CATALOG_COLUMNS) -> DataFrame:
    """Base rows whose key is not a winner's, unchanged, plus the winners.

    ``winners`` must hold one row per key (see ``newest_per_key``).  The anti
    join needs only the winners' keys; Spark broadcasts them when their
    measured size is under the broadcast threshold and shuffles otherwise.
    Base rows with a NULL key never match, so they are kept.
    """
    kept = base.join(winners.select(key), key, "left_anti")
    return kept.select(*columns).unionByName(winners.select(*columns))


def merge_report(base: DataFrame, winner_keys: DataFrame, key: str = "code") -> DataFrame:
    """Counts of an upsert: rows before and after, inserted, updated and untouched.

    ``winner_keys`` holds the distinct delta keys.  Base rows are first reduced
    to one count per key (map-side combined), so the join carries one row per
    key rather than every row.
    """
    per_key = base.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    d = winner_keys.select(F.col(key).alias("_dk"), F.lit(True).alias("_d"))
    j = per_key.join(d, per_key[key] == d["_dk"], "full_outer")
    in_base = F.col("_n").isNotNull()
    in_delta = F.col("_d").isNotNull()
    agg = j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_before"),
        F.count_if(in_delta & ~in_base).alias("inserted"),
        F.count_if(in_delta & in_base).alias("updated"),
        F.coalesce(F.sum(F.when(~in_delta, F.col("_n"))), F.lit(0)).alias("untouched"),
    )
    return agg.select(
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("updated").cast("bigint").alias("updated"),
        F.col("untouched").cast("bigint").alias("untouched"),
        (F.col("untouched") + F.col("inserted") + F.col("updated")).cast("bigint").alias("rows_after"),
        (F.col("untouched") + F.col("inserted") + F.col("updated") - F.col("rows_before")).cast("bigint").alias("net_change"),
    )
