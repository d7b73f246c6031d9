"""Data-quality audits of the dump, the landing and the catalog directories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapcat.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, is_blank, parse_decimal
from snapcat.spec import BIGINT_COLUMNS, CATALOG_COLUMNS

NUMERIC_DUMP_COLUMNS = (
    "last_updated_t", "ecoscore_score", "unique_scans_n", "energy_kcal_100g", "fat_100g",
    "saturated_fat_100g", "carbohydrates_100g", "sugars_100g", "proteins_100g", "nutrition_score_fr_100g",
)


def number_parse_report(dump: DataFrame, columns=NUMERIC_DUMP_COLUMNS) -> DataFrame:
    """Per numeric text column: values missing, parsing and not parsing.

    One pass over the dump with three conditional counts per column, then the
    single result row is unpivoted; no shuffle of the dump itself.
    """
    aggs = []
    for c in columns:
        pattern = INTEGER_PATTERN if c in BIGINT_COLUMNS else DECIMAL_PATTERN
        missing = is_blank(c)
        parsed = ~missing & F.trim(F.col(c)).rlike(pattern)
        aggs += [F.count_if(missing).alias(f"{c}__m"), F.count_if(parsed).alias(f"{c}__p"),
                 F.count_if(~missing & ~parsed).alias(f"{c}__u")]
    wide = dump.agg(*aggs)
    stack = "stack({n}, {items}) AS (column_name, n_missing, n_parsed, n_unparsed)".format(
        n=len(columns),
        items=", ".join(f"'{c}', `{c}__m`, `{c}__p`, `{c}__u`" for c in columns),
    )
    return wide.selectExpr(stack)


# Per-100 g plausibility rules, in reporting order: (name, condition that fires).
def _bounds_rules() -> list[tuple[str, Column]]:
    v = {c: parse_decimal(c) for c in ("fat_100g", "saturated_fat_100g", "carbohydrates_100g",
                                       "sugars_100g", "proteins_100g", "energy_kcal_100g")}

    def outside(x, lo, hi):
        return (x < lo) | (x > hi)

    return [
        ("fat_range", outside(v["fat_100g"], 0, 100)),
        ("saturated_fat_range", outside(v["saturated_fat_100g"], 0, 100)),
        ("carbohydrates_range", outside(v["carbohydrates_100g"], 0, 100)),
        ("sugars_range", outside(v["sugars_100g"], 0, 100)),
        ("proteins_range", outside(v["proteins_100g"], 0, 100)),
        ("energy_range", outside(v["energy_kcal_100g"], 0, 900)),
        ("saturated_over_fat", v["saturated_fat_100g"] > v["fat_100g"]),
        ("sugars_over_carbohydrates", v["sugars_100g"] > v["carbohydrates_100g"]),
    ]


def nutrient_bounds_check(dump: DataFrame) -> DataFrame:
    """Rows with physically impossible nutrient values, naming the rules they break."""
    fired = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in _bounds_rules()])
    return dump.select("code", fired.alias("violations")).filter(F.col("violations") != "")


def blanked_rows_audit(rows: DataFrame, columns=CATALOG_COLUMNS) -> DataFrame:
    """Per catalog directory: rows, all-NULL rows, NULL codes, distinct codes, rows of repeated codes.

    Two aggregations: rows are first counted per (directory, code), which
    combines map-side, then summed per directory.
    """
    blank = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in columns])
    per_code = rows.groupBy("snapshot", "code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(blank).alias("blank"))
    return per_code.groupBy("snapshot").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("blank").cast("bigint").alias("blank_rows"),
        F.coalesce(F.sum(F.when(F.col("code").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_code_rows"),
        F.count("code").cast("bigint").alias("distinct_codes"),
        F.coalesce(F.sum(F.when(F.col("code").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .cast("bigint").alias("repeated_code_rows"),
    )


def _line_digest(columns) -> Column:
    """SHA-256 of a whole line of text columns; the lengths in front keep NULL, '' and shifted texts apart."""
    lengths = [F.coalesce(F.octet_length(c), F.lit(-1)) for c in columns]
    return F.unhex(F.sha2(F.concat_ws(",", *lengths, *columns), 256))


def duplicate_code_report(dump: DataFrame, columns) -> DataFrame:
    """Codes on more than one line: how many lines and how many distinct lines.

    Lines are first counted per distinct (code, line) — combined map-side, so
    exact repeats of a hot code shrink before the shuffle — then per code.  A
    digest stands for the line, so its texts are not shuffled.
    """
    per_line = dump.groupBy("code", _line_digest(columns).alias("line")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("code")
        .agg(F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"))
        .filter(F.col("n_rows") > 1)
    )


def zero_stripped_code_pairs(dump: DataFrame) -> DataFrame:
    """Codes distinct as text but equal without leading zeros, grouped by the stripped value.

    Distinct codes are taken first; a stripped value can only gather the
    zero-padded spellings of one number, so each group stays small.
    """
    codes = dump.select("code").filter(F.col("code").isNotNull()).distinct()
    stripped = codes.select(F.regexp_replace("code", "^0+", "").alias("stripped"), "code")
    return (
        stripped.groupBy("stripped")
        .agg(F.sort_array(F.collect_list("code")).alias("codes"))
        .filter(F.size("codes") >= 2)
    )
