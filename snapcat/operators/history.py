"""Comparing committed catalog versions: diffs and per-product validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapcat.spec import CATALOG_COLUMNS


def snapshot_diff(prev: DataFrame, cur: DataFrame, columns=CATALOG_COLUMNS) -> DataFrame:
    """Added, removed and changed codes between two versions, with the columns that changed.

    A code changed when its sets of distinct rows differ.  Distinct rows are
    grouped by (code, row) with a side flag — one shuffle, combined map-side.
    Only the codes found changed are unpivoted per column to name the columns
    whose value sets differ, so the per-column work is proportional to the
    change, not to the catalog.
    """
    others = [c for c in columns if c != "code"]
    tagged = (prev.select(*columns, F.lit(1).alias("_p"), F.lit(0).alias("_c"))
              .unionByName(cur.select(*columns, F.lit(0).alias("_p"), F.lit(1).alias("_c")))
              .filter(F.col("code").isNotNull()))
    per_row = tagged.groupBy(*columns).agg(F.max("_p").alias("p"), F.max("_c").alias("c"))
    per_code = per_row.groupBy("code").agg(
        F.max("p").alias("in_prev"), F.max("c").alias("in_cur"),
        F.count_if((F.col("p") == 0) | (F.col("c") == 0)).alias("one_sided"),
    )
    status = (F.when(F.col("in_prev") == 0, "added").when(F.col("in_cur") == 0, "removed")
              .when(F.col("one_sided") > 0, "changed"))
    coded = per_code.select("code", status.alias("status")).filter(F.col("status").isNotNull())

    changed = coded.filter(F.col("status") == "changed").select("code")
    rows = tagged.join(changed, "code", "left_semi")
    stack = "stack({n}, {items}) AS (col_idx, val)".format(
        n=len(others), items=", ".join(f"{i}, CAST(`{c}` AS STRING)" for i, c in enumerate(others)))
    cells = rows.selectExpr("code", "_p", "_c", stack)
    per_val = cells.groupBy("code", "col_idx", "val").agg(F.max("_p").alias("p"), F.max("_c").alias("c"))
    diff_cols = (per_val.filter((F.col("p") == 0) | (F.col("c") == 0)).select("code", "col_idx").distinct()
                 .groupBy("code").agg(F.sort_array(F.collect_list("col_idx")).alias("idx")))
    names = F.array(*[F.lit(c) for c in others])
    listed = diff_cols.select("code", F.array_join(F.transform("idx", lambda i: F.element_at(names, i + 1)), ",")
                              .alias("changed_columns"))
    out = coded.join(listed, "code", "left")
    return out.select("code", "status",
                      F.when(F.col("status") == "changed", F.coalesce("changed_columns", F.lit(""))).alias("changed_columns"))


def version_history(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Validity intervals of each product across committed versions.

    ``rows`` holds (snapshot, code, last_updated_t); ``versions`` (dir_name,
    version) lists committed versions.  Each product's value in a version is
    its largest update time there.  Versions are numbered densely so that a
    version where the product is absent breaks its interval.  The per-product
    window sees one row per version, however many rows the product has.
    """
    seq = versions.select("dir_name", "version", F.dense_rank().over(Window.orderBy("version")).alias("seq"))
    per = (rows.filter(F.col("code").isNotNull())
           .join(F.broadcast(seq), rows["snapshot"] == seq["dir_name"])
           .groupBy("code", "version", "seq").agg(F.max("last_updated_t").alias("t")))
    w = Window.partitionBy("code").orderBy("seq")
    starts = per.withColumn(
        "_new",
        F.when((F.lag("seq").over(w) == F.col("seq") - 1) & F.lag("t").over(w).eqNullSafe(F.col("t")), 0).otherwise(1),
    ).withColumn("_grp", F.sum("_new").over(w))
    return starts.groupBy("code", "_grp").agg(
        F.min("version").alias("valid_from"), F.max("version").alias("valid_to"), F.first("t").alias("last_updated_t")
    ).drop("_grp")


def version_growth(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Per committed version: rows, distinct codes, and codes added or removed since the previous version.

    Versions are numbered densely; each version's distinct codes are matched
    with the previous version's by an anti join on (number, code), in both
    directions, so the work is two shuffles of distinct codes, never a
    comparison of whole versions on one task.
    """
    seq = versions.select("dir_name", "version", F.dense_rank().over(Window.orderBy("version")).alias("seq"))
    tagged = rows.join(F.broadcast(seq), rows["snapshot"] == seq["dir_name"])
    sizes = tagged.groupBy("seq", "version").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.countDistinct("code").alias("distinct_codes"))
    codes = tagged.filter(F.col("code").isNotNull()).select("seq", "code").distinct()
    nxt = codes.select((F.col("seq") + 1).alias("seq"), "code")
    last = seq.agg(F.max("seq")).first()[0] or 0
    added = codes.join(nxt, ["seq", "code"], "left_anti").groupBy("seq").agg(F.count(F.lit(1)).alias("added_codes"))
    removed = (nxt.filter(F.col("seq") <= last).join(codes, ["seq", "code"], "left_anti")
               .groupBy("seq").agg(F.count(F.lit(1)).alias("removed_codes")))
    out = (seq.select("seq", "version").join(sizes.drop("version"), "seq", "left")
           .join(added, "seq", "left").join(removed, "seq", "left"))
    return out.select(
        "version", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("distinct_codes", F.lit(0)).cast("bigint").alias("distinct_codes"),
        F.coalesce("added_codes", F.lit(0)).cast("bigint").alias("added_codes"),
        F.coalesce("removed_codes", F.lit(0)).cast("bigint").alias("removed_codes"),
    )


def value_drift(rows: DataFrame, versions: DataFrame, column: str, bound: float) -> DataFrame:
    """Per code, changes of ``column`` from one committed version holding the code to the next that does.

    A code's value in a version is the largest non-NULL value among its rows
    there.  Versions without the code are passed over, so a version that lost
    it does not hide a change.  ``flagged`` marks changes of at least ``bound``.
    """
    known = versions.select("dir_name", "version")
    per = (rows.filter(F.col("code").isNotNull()).join(F.broadcast(known), rows["snapshot"] == known["dir_name"])
           .groupBy("code", "version").agg(F.max(column).alias("score_after")))
    earlier = Window.partitionBy("code").orderBy("version")
    pairs = (per.withColumn("from_version", F.lag("version").over(earlier))
             .withColumn("score_before", F.lag("score_after").over(earlier))
             .filter(F.col("from_version").isNotNull()).withColumnRenamed("version", "to_version"))
    change = F.col("score_after") - F.col("score_before")
    return (pairs.filter(~F.col("score_before").eqNullSafe(F.col("score_after")))
            .select("code", "from_version", "to_version", "score_before", "score_after", change.alias("change"),
                    F.coalesce(F.abs(change) >= F.lit(bound), F.lit(False)).alias("flagged")))
