"""Reading and shaping the catalog's inputs: dump, landed records, staged delta, snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.functions.json_records import record_field
from snapcat.functions.tags import has_tag, join_tags
from snapcat.functions.tags import split_tags as split_tags_col
from snapcat.functions.time import epoch_to_iso
from snapcat.functions.versions import path_version as version_of
from snapcat.operators import segment
from snapcat.plans import inputs
from snapcat.plans.sqlparts import (
    COLS, CUR_ROWS, FLAT_FIELDS, NON_NULL, OBJECTS, TYPED_DELTA, VERSIONS, WATERMARK, flat_field, jfield,
)
from snapcat.sinks import fs
from snapcat.sources import records as rec
from snapcat.sources.snapshots import latest_version as resolve_latest
from snapcat.spec import CATALOG_COLUMNS, CHOCOLATES_FR, DUMP_COLUMNS, RECORD_FIELDS, TAG_COLUMNS

DUMP_COLS = ", ".join(DUMP_COLUMNS)


def read_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulk dump, all 33 columns as text by header name; '' becomes NULL."""
    return inputs.dump(spark, tables_dir)


READ_DUMP_SQL = "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in DUMP_COLUMNS) + " FROM dump_rows"


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records in the declared typed record layout, tag lists as arrays.

    The landing is parsed once and kept with its rejected rows apart (``read_rejected``).
    """
    return rec.read_records(_parsed(spark, tables_dir))


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = fs.fresh_dir(spark, "parsed-landing")
    rec.store_parsed(inputs.landed(spark, tables_dir), path)
    return rec.read_parsed(spark, path)


READ_RECORDS_SQL = (
    "SELECT run_id, " + ", ".join(f"{jfield(c)} AS {c}" for c in RECORD_FIELDS) + f" FROM {OBJECTS}"
)


def read_csv_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged flat delta typed as the 25 catalog columns, without guessing types."""
    return inputs.typed_delta(spark, tables_dir)


READ_CSV_TABLE_SQL = f"SELECT * FROM {TYPED_DELTA}"


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest committed catalog version, unchanged."""
    return inputs.current(spark, tables_dir)


READ_SNAPSHOT_SQL = f"SELECT * FROM {CUR_ROWS}"


def latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, version and directory of the newest committed catalog version."""
    return resolve_latest(inputs.listing(spark, tables_dir), inputs.CATALOG)


LATEST_VERSION_SQL = f"SELECT 'chocolates' AS name, max(version) AS version, arg_max(dir_name, version) AS dir_name FROM {VERSIONS}"


def path_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version number of every catalog directory name, NULL when it is not a version."""
    dirs = inputs.listing(spark, tables_dir).filter(F.col("file_name").isNull())
    return dirs.select("dir_name", version_of("dir_name", inputs.CATALOG).alias("version"))


PATH_VERSION_SQL = (
    "SELECT dir_name, CASE WHEN regexp_full_match(dir_name, 'chocolates_[0-9]+') "
    "THEN TRY_CAST(substr(dir_name, 12) AS BIGINT) END AS version FROM snapshot_dirs WHERE file_name IS NULL"
)


def with_tag_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Array versions of the category and country lists of the dump, split on ','."""
    df = segment.with_tag_arrays(inputs.raw_dump(spark, tables_dir))
    return df.select("code", *segment.TAG_ARRAYS)


WITH_TAG_ARRAYS_SQL = (
    "SELECT code, string_split(categories_tags, ',') AS categories_tags_array, "
    "string_split(categories, ',') AS categories_en_array, string_split(countries, ',') AS countries_array, "
    "string_split(countries_tags, ',') AS countries_tags_array FROM dump_rows"
)


def split_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump's category display list split into elements, as written and trimmed."""
    df = inputs.raw_dump(spark, tables_dir)
    return df.select("code", split_tags_col("categories").alias("tags"),
                     split_tags_col("categories", trim=True).alias("trimmed"))


SPLIT_TAGS_SQL = (
    "SELECT code, string_split(categories, ',') AS tags, "
    "list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS trimmed FROM dump_rows"
)


def has_tag_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each dump row's tag lists hold the chocolate category and the France country tag."""
    df = inputs.raw_dump(spark, tables_dir)
    return df.select(
        "code",
        has_tag(split_tags_col("categories_tags"), "en:chocolates").alias("has_chocolates"),
        has_tag(split_tags_col("countries_tags"), "en:france").alias("has_france"),
    )


HAS_TAG_SQL = (
    "SELECT code, list_contains(string_split(categories_tags, ','), 'en:chocolates') AS has_chocolates, "
    "list_contains(string_split(countries_tags, ','), 'en:france') AS has_france FROM dump_rows"
)


def join_tag_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five tag arrays of landed records joined into comma-separated text."""
    objs = rec.json_objects(inputs.landed(spark, tables_dir))
    return objs.select(
        "run_id", record_field(rec.PARSED, "code").alias("code"),
        *[join_tags(record_field(rec.PARSED, c)).alias(c) for c in TAG_COLUMNS],
    )


JOIN_TAGS_SQL = (
    f"SELECT run_id, {jfield('code')} AS code, " + ", ".join(flat_field(c) for c in TAG_COLUMNS) + f" FROM {OBJECTS}"
)


def epoch_to_iso_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct landed update time as ISO-8601 UTC text."""
    objs = rec.json_objects(inputs.landed(spark, tables_dir))
    t = objs.select(record_field(rec.PARSED, "last_updated_t").alias("last_updated_t"))
    return t.filter(F.col("last_updated_t").isNotNull()).distinct().select(
        "last_updated_t", epoch_to_iso("last_updated_t").alias("iso"))


EPOCH_TO_ISO_SQL = (
    f"SELECT DISTINCT {jfield('last_updated_t')} AS last_updated_t, "
    f"strftime(make_timestamp({jfield('last_updated_t')} * 1000000), '%Y-%m-%dT%H:%M:%SZ') AS iso "
    f"FROM {OBJECTS} WHERE {jfield('last_updated_t')} IS NOT NULL"
)


def filter_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows of products sold in France that are chocolates, unchanged."""
    return segment.filter_segment(inputs.raw_dump(spark, tables_dir), CHOCOLATES_FR)


def _segment_sql(trim: bool) -> str:
    def lst(c):
        return f"list_transform(string_split({c}, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g'))" if trim else f"string_split({c}, ',')"
    return (
        f"(coalesce(list_contains({lst('countries')}, 'France'), false) OR "
        f"coalesce(list_contains(string_split(countries_tags, ','), 'en:france'), false)) AND "
        f"(coalesce(list_contains(string_split(categories_tags, ','), 'en:chocolates'), false) OR "
        f"coalesce(list_contains({lst('categories')}, 'Chocolates'), false))"
    )


SEGMENT_SQL = _segment_sql(False)
FILTER_SEGMENT_SQL = f"SELECT {DUMP_COLS} FROM dump_rows WHERE {SEGMENT_SQL}"


def filter_segment_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The segment with display-list elements trimmed, so spaced lists match by name."""
    df = segment.filter_segment(inputs.raw_dump(spark, tables_dir), CHOCOLATES_FR, trim=True)
    return df.select("code", "product_name")


FILTER_SEGMENT_TRIMMED_SQL = f"SELECT code, product_name FROM dump_rows WHERE {_segment_sql(True)}"


def require_non_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows holding every required field, an empty text counting as missing."""
    return segment.require_non_blank(inputs.raw_dump(spark, tables_dir))


REQUIRE_NON_BLANK_SQL = (
    f"SELECT {DUMP_COLS} FROM dump_rows WHERE "
    + " AND ".join(f"({c} IS NOT NULL AND {c} <> '')" for c in CHOCOLATES_FR.required)
)


def require_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed delta rows holding every required field, NULL or NaN counting as missing."""
    return segment.require_non_null(inputs.typed_delta(spark, tables_dir))


REQUIRE_NON_NULL_SQL = f"SELECT * FROM {TYPED_DELTA} WHERE {NON_NULL}"


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump reduced to the 25 catalog columns in their fixed order."""
    return segment.project_columns(inputs.raw_dump(spark, tables_dir))


PROJECT_COLUMNS_SQL = f"SELECT {COLS} FROM dump_rows"


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed JSON-object record in the flat 25-column catalog shape; the others are kept apart."""
    return rec.flatten_records(rec.read_records(_parsed(spark, tables_dir), keep=()))


FLATTEN_RECORDS_SQL = f"SELECT {FLAT_FIELDS} FROM {OBJECTS}"


def changed_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records updated at or after the watermark of the newest committed version."""
    w = inputs.watermark(spark, tables_dir)
    objs = rec.json_objects(inputs.landed(spark, tables_dir))
    typed_rows = objs.select("run_id", "landed_at", record_field(rec.PARSED, "code").alias("code"),
                             record_field(rec.PARSED, "last_updated_t").alias("last_updated_t"))
    return segment.changed_since(typed_rows, w)


CHANGED_SINCE_SQL = (
    f"SELECT run_id, landed_at, {jfield('code')} AS code, {jfield('last_updated_t')} AS last_updated_t "
    f"FROM {OBJECTS} WHERE {jfield('last_updated_t')} >= {WATERMARK}"
)


def preview(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """The first ``n`` rows of the current version in a repeatable order, for inspection.

    A top-n sort: each task keeps its best ``n`` rows and only those are merged.
    """
    cur = inputs.current(spark, tables_dir)
    return cur.orderBy(*[F.col(c).asc_nulls_last() for c in CATALOG_COLUMNS]).limit(n)


PREVIEW_SQL = f"SELECT * FROM {CUR_ROWS} ORDER BY " + ", ".join(f"{c} ASC NULLS LAST" for c in CATALOG_COLUMNS) + " LIMIT 30"


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every catalog directory, blank and repeated rows included."""
    rows = inputs.snapshot_table(spark, tables_dir)
    return rows.groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"))


ROW_COUNT_SQL = "SELECT snapshot, count(*) AS rows FROM snapshot_rows GROUP BY snapshot"

