"""Selecting and shaping catalog rows: segment facets, completeness, projection, change cutoff."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapcat.functions.tags import has_tag, split_tags
from snapcat.spec import CATALOG_COLUMNS, DOUBLE_COLUMNS, REQUIRED_COLUMNS, CatalogSpec

# Array columns added next to the delimited lists of the dump, and their sources.
TAG_ARRAYS = {
    "categories_tags_array": "categories_tags",
    "categories_en_array": "categories",
    "countries_array": "countries",
    "countries_tags_array": "countries_tags",
}


def with_tag_arrays(df: DataFrame, arrays: dict[str, str] = TAG_ARRAYS, trim: bool = False) -> DataFrame:
    """Add an array column next to each delimited list, split on ',' (one projection)."""
    return df.withColumns({name: split_tags(src, trim=trim) for name, src in arrays.items()})


def _either(a: Column, b: Column) -> Column:
    # A NULL list does not reject a row that the other list admits.
    return F.coalesce(a, F.lit(False)) | F.coalesce(b, F.lit(False))


def segment_condition(spec: CatalogSpec, trim: bool = False) -> Column:
    """AND over the spec's facets of (display list has the name OR tag list has the tag)."""
    conds = [
        _either(has_tag(split_tags(f.name_column, trim=trim), f.name_value),
                has_tag(split_tags(f.tag_column), f.tag_value))
        for f in spec.facets
    ]
    return reduce(lambda a, b: a & b, conds)


def filter_segment(df: DataFrame, spec: CatalogSpec, trim: bool = False) -> DataFrame:
    """Keep rows of the spec's segment; elements match whole and case-sensitive.

    Without ``trim``, 'Snacks, Chocolates' does not match 'Chocolates' by name,
    as the display lists are split exactly as written.
    """
    return df.filter(segment_condition(spec, trim=trim))


def with_segments(df: DataFrame, specs: Sequence[CatalogSpec], column: str = "segment", trim: bool = False) -> DataFrame:
    """Each row once for every segment that it is in, with the segment's name; rows in none are dropped.

    Every list is split once, and one lookup of its elements tells which facets of all segments they meet, so the cost of a scan
    hardly grows with the number of segments.
    """
    wanted: dict[str, dict[str, list[str]]] = {}
    for spec in specs:
        for i, f in enumerate(spec.facets):
            for source, value in ((f.name_column, f.name_value), (f.tag_column, f.tag_value)):
                wanted.setdefault(source, {}).setdefault(value, []).append(f"{spec.name}/{i}")
    tags = {f.tag_column for spec in specs for f in spec.facets}

    def met(source: str, values: dict[str, list[str]]) -> Column:
        facets = F.create_map(*[x for v, ids in values.items() for x in (F.lit(v), F.array(*map(F.lit, ids)))])
        elements = F.array_intersect(split_tags(source, trim=trim and source not in tags), F.map_keys(facets))
        return F.coalesce(F.flatten(F.transform(elements, lambda e: facets[e])), F.array().cast("array<string>"))

    needed = F.array(*[F.struct(F.lit(s.name).alias("name"), F.array(*[F.lit(f"{s.name}/{i}") for i in range(len(s.facets))])
                                .alias("facets")) for s in specs])
    found = df.withColumn("_met", F.flatten(F.array(*[met(*item) for item in wanted.items()])))
    fits = F.filter(needed, lambda s: F.size(F.array_except(s["facets"], F.col("_met"))) == 0)
    return found.withColumn(column, F.explode(F.transform(fits, lambda s: s["name"]))).drop("_met")


def require_non_blank(df: DataFrame, columns=REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any required text column is NULL or ''; values are not parsed."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & (F.col(c) != "") for c in columns])
    return df.filter(cond)


def _present(c: str, blank_counts: bool) -> Column:
    x = F.col(c)
    if c in DOUBLE_COLUMNS:
        return x.isNotNull() & ~F.isnan(x)
    if blank_counts and c not in ("last_updated_t", "unique_scans_n"):
        return x.isNotNull() & (x != "")
    return x.isNotNull()


def require_non_null(df: DataFrame, columns=REQUIRED_COLUMNS) -> DataFrame:
    """Drop typed rows where a required column is NULL or NaN; '' counts as present."""
    return df.filter(reduce(lambda a, b: a & b, [_present(c, False) for c in columns]))


def complete_condition(columns=REQUIRED_COLUMNS) -> Column:
    """A typed row is complete when no required column is NULL, NaN or ''."""
    return reduce(lambda a, b: a & b, [_present(c, True) for c in columns])


def require_complete(df: DataFrame, columns=REQUIRED_COLUMNS) -> DataFrame:
    """Keep typed rows that pass both completeness rules, whatever format they came from."""
    return df.filter(complete_condition(columns))


def missing_columns(columns=REQUIRED_COLUMNS) -> Column:
    """Names of the required columns a typed row lacks, joined by ',' in rule order."""
    return F.concat_ws(",", *[F.when(~_present(c, True), F.lit(c)) for c in columns])


def project_columns(df: DataFrame, columns=CATALOG_COLUMNS) -> DataFrame:
    """Keep the catalog columns by name in their fixed order; drop everything else."""
    return df.select(*columns)


def changed_since(df: DataFrame, watermark: int, column: str = "last_updated_t") -> DataFrame:
    """Keep rows updated at or after the watermark; NULL update times are dropped."""
    return df.filter(F.col(column) >= F.lit(int(watermark)))


def spread_sample(df: DataFrame, n: int, by: str = "brands_tags", key: str = "code") -> DataFrame:
    """``n`` rows spread over the values of a column, the same on every run.

    Each value gives its row with the smallest hash of the key first, then its second, and so on.  Tasks keep only ``n`` rows of each
    value, so nothing is sorted as a whole.
    """
    within = Window.partitionBy(by).orderBy(F.xxhash64(key), *[F.col(c).asc_nulls_last() for c in df.columns])
    ranked = df.withColumn("_turn", F.row_number().over(within)).filter(F.col("_turn") <= n)
    return ranked.orderBy("_turn", F.xxhash64(by, key), by, key).limit(n).drop("_turn")
