"""Catalog layout: column names, types and the segment a catalog keeps."""

from __future__ import annotations

from dataclasses import dataclass, field

# The 25 catalog columns, in their fixed output order.
CATALOG_COLUMNS = (
    "code", "creator", "last_modified_by", "last_updated_t", "last_updated_datetime",
    "product_name", "quantity", "brands_tags", "categories", "categories_tags", "labels",
    "labels_tags", "countries", "countries_tags", "food_groups", "food_groups_tags",
    "ecoscore_score", "unique_scans_n", "energy_kcal_100g", "fat_100g", "saturated_fat_100g",
    "carbohydrates_100g", "sugars_100g", "proteins_100g", "nutrition_score_fr_100g",
)

# The 33 columns of the bulk dump, in header order.
DUMP_COLUMNS = (
    "code", "creator", "last_modified_t", "last_modified_datetime", "last_modified_by",
    "last_updated_t", "last_updated_datetime", "product_name", "quantity", "brands_tags",
    "categories", "categories_tags", "categories_en", "labels", "labels_tags", "labels_en",
    "countries", "countries_tags", "countries_en", "food_groups", "food_groups_tags",
    "food_groups_en", "ecoscore_score", "unique_scans_n", "main_category", "main_category_en",
    "energy_kcal_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g",
    "proteins_100g", "nutrition_score_fr_100g",
)

NUTRIENT_COLUMNS = (
    "energy_kcal_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g",
    "sugars_100g", "proteins_100g", "nutrition_score_fr_100g",
)

# Typed catalog columns; every other catalog column is text.
DOUBLE_COLUMNS = ("ecoscore_score",) + NUTRIENT_COLUMNS
BIGINT_COLUMNS = ("last_updated_t", "unique_scans_n")

# A record is complete when none of these 18 columns is missing.
REQUIRED_COLUMNS = (
    "code", "last_updated_t", "product_name", "quantity", "brands_tags", "categories",
    "categories_tags", "countries", "countries_tags", "ecoscore_score", "unique_scans_n",
    "energy_kcal_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g", "sugars_100g",
    "proteins_100g", "nutrition_score_fr_100g",
)

# The five tag lists: arrays in feed records, comma-joined text in the catalog.
TAG_COLUMNS = ("brands_tags", "categories_tags", "labels_tags", "countries_tags", "food_groups_tags")

# Feed record keys that differ from catalog column names (the feed uses hyphens).
RECORD_KEYS = {
    "energy_kcal_100g": "energy-kcal_100g",
    "saturated_fat_100g": "saturated-fat_100g",
    "nutrition_score_fr_100g": "nutrition-score-fr_100g",
}

# Fields of a feed record, in the order the typed record layout lists them.
RECORD_FIELDS = (
    "code", "creator", "last_modified_by", "last_updated_t", "product_name", "quantity",
    "brands_tags", "categories", "categories_tags", "labels", "labels_tags", "countries",
    "countries_tags", "food_groups", "food_groups_tags", "ecoscore_score", "unique_scans_n",
    "main_category", "energy_kcal_100g", "fat_100g", "saturated_fat_100g", "carbohydrates_100g",
    "sugars_100g", "proteins_100g", "nutrition_score_fr_100g",
)

# Top-level record keys the declared record layout knows (feed spelling).
DECLARED_RECORD_KEYS = frozenset(
    [RECORD_KEYS.get(c, c) for c in RECORD_FIELDS] + ["last_updated_datetime"]
)


def spark_type(column: str) -> str:
    """Spark SQL type of a catalog column."""
    if column in DOUBLE_COLUMNS:
        return "double"
    if column in BIGINT_COLUMNS:
        return "bigint"
    return "string"


CATALOG_DDL = ", ".join(f"{c} {spark_type(c)}" for c in CATALOG_COLUMNS)


@dataclass(frozen=True)
class Facet:
    """One segment condition: a display list or a tag list must hold a value."""

    name_column: str
    name_value: str
    tag_column: str
    tag_value: str


@dataclass(frozen=True)
class CatalogSpec:
    """What a catalog keeps and how it is named and keyed."""

    name: str
    facets: tuple[Facet, ...]
    key: str = "code"
    change_column: str = "last_updated_t"
    required: tuple[str, ...] = REQUIRED_COLUMNS
    columns: tuple[str, ...] = CATALOG_COLUMNS
    search_fields: tuple[str, ...] = field(default=RECORD_FIELDS)


# Products sold in France that are chocolates: matched by display name or by tag.
CHOCOLATES_FR = CatalogSpec(
    name="chocolates",
    facets=(
        Facet("countries", "France", "countries_tags", "en:france"),
        Facet("categories", "Chocolates", "categories_tags", "en:chocolates"),
    ),
)
