"""Summaries of the catalog, the dump and the landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.functions.json_records import record_field
from snapcat.functions.tags import has_tag, split_tags
from snapcat.functions.text import parse_decimal
from snapcat.functions.time import epoch_day
from snapcat.operators import analytics as ops
from snapcat.operators.merge import newest_per_key
from snapcat.plans import inputs
from snapcat.plans.sqlparts import COLS, CUR_ROWS, NEWEST_ORDER, OBJECTS, dec, jfield
from snapcat.plans.sqlparts import VERSIONS as VERSIONS_SQL
from snapcat.sources import records as rec
from snapcat.sources.snapshots import committed_versions
from snapcat.spec import CHOCOLATES_FR

_BRANDS = "list_distinct(list_filter(string_split(brands_tags, ','), lambda b: b <> ''))"


def nutrition_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per brand of the current catalog: products and mean nutrition values."""
    return ops.nutrition_by_brand(inputs.current(spark, tables_dir))


NUTRITION_BY_BRAND_SQL = f"""
SELECT brand, count(DISTINCT code) AS products, avg(energy_kcal_100g) AS avg_energy_kcal, avg(fat_100g) AS avg_fat,
  avg(sugars_100g) AS avg_sugars, avg(nutrition_score_fr_100g) AS avg_nutrition_score
FROM (SELECT *, unnest({_BRANDS}) AS brand FROM (SELECT DISTINCT {COLS} FROM {CUR_ROWS} WHERE code IS NOT NULL))
GROUP BY brand
"""


def rank_within_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each brand's three most scanned products in the current catalog, ties sharing a rank."""
    return ops.rank_within_brand(inputs.current(spark, tables_dir))


RANK_WITHIN_BRAND_SQL = f"""
SELECT brand, code, scans, CAST(rk AS INTEGER) AS rank FROM (
  SELECT brand, code, scans, rank() OVER (PARTITION BY brand ORDER BY scans DESC) AS rk FROM (
    SELECT brand, code, max(unique_scans_n) AS scans FROM (SELECT code, unique_scans_n, unnest({_BRANDS}) AS brand
      FROM {CUR_ROWS} WHERE code IS NOT NULL AND unique_scans_n IS NOT NULL) GROUP BY brand, code)) WHERE rk <= 3
"""


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows carrying each category tag."""
    return ops.tag_frequency(inputs.raw_dump(spark, tables_dir))


TAG_FREQUENCY_SQL = (
    "SELECT tag, count(*) AS n_rows FROM (SELECT unnest(list_distinct(list_filter(string_split(categories_tags, ','), "
    "lambda t: t <> ''))) AS tag FROM dump_rows) GROUP BY tag"
)


def segment_match_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How dump rows enter the France-chocolates segment, per facet: name, tag or both."""
    return ops.segment_match_paths(inputs.raw_dump(spark, tables_dir), CHOCOLATES_FR.facets)


def _path_sql(n: str, t: str) -> str:
    return (f"CASE WHEN coalesce({n}, false) AND coalesce({t}, false) THEN 'both' WHEN coalesce({n}, false) THEN 'name' "
            f"WHEN coalesce({t}, false) THEN 'tag' END")


SEGMENT_MATCH_PATHS_SQL = f"""
SELECT country_path, category_path, count(*) AS rows FROM (SELECT
  {_path_sql("list_contains(string_split(countries, ','), 'France')", "list_contains(string_split(countries_tags, ','), 'en:france')")} AS country_path,
  {_path_sql("list_contains(string_split(categories, ','), 'Chocolates')", "list_contains(string_split(categories_tags, ','), 'en:chocolates')")} AS category_path
  FROM dump_rows) WHERE country_path IS NOT NULL AND category_path IS NOT NULL GROUP BY ALL
"""


def _landed_fields(spark: SparkSession, tables_dir: str, *fields: str) -> DataFrame:
    objs = rec.json_objects(inputs.landed(spark, tables_dir))
    return objs.select("run_id", "landed_at", *[record_field(rec.PARSED, f).alias(f) for f in fields])


def change_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed product changes per UTC day of their update time."""
    df = _landed_fields(spark, tables_dir, "code", "last_updated_t").filter(F.col("last_updated_t").isNotNull())
    return df.groupBy(epoch_day("last_updated_t").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("code").alias("distinct_codes"))


CHANGE_VOLUME_BY_DAY_SQL = f"""
SELECT CAST(make_timestamp(t * 1000000) AS DATE) AS day, count(*) AS records, count(DISTINCT code) AS distinct_codes
FROM (SELECT {jfield('code')} AS code, {jfield('last_updated_t')} AS t FROM {OBJECTS}) WHERE t IS NOT NULL GROUP BY 1
"""


def editor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per last editor of landed records: records, products and the span of update times."""
    df = _landed_fields(spark, tables_dir, "code", "last_modified_by", "last_updated_t")
    return df.filter(F.col("last_modified_by").isNotNull()).groupBy(F.col("last_modified_by").alias("editor")).agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("code").alias("distinct_codes"),
        F.min("last_updated_t").alias("first_update"), F.max("last_updated_t").alias("last_update"))


EDITOR_ACTIVITY_SQL = f"""
SELECT editor, count(*) AS records, count(DISTINCT code) AS distinct_codes, min(t) AS first_update, max(t) AS last_update
FROM (SELECT {jfield('last_modified_by')} AS editor, {jfield('code')} AS code, {jfield('last_updated_t')} AS t FROM {OBJECTS})
WHERE editor IS NOT NULL GROUP BY editor
"""


def freshness_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing run: how long after their update the records landed (lower median and maximum).

    The (run, lag) pairs are checkpointed once, since the exact median reads
    them three times; the median itself never gathers a run in one task.
    """
    from snapcat.sinks import fs

    df = _landed_fields(spark, tables_dir, "last_updated_t").filter(F.col("last_updated_t").isNotNull())
    fs.scratch_root(spark)
    lags = df.select("run_id", (F.unix_seconds("landed_at") - F.col("last_updated_t")).alias("lag")).checkpoint(eager=True)
    per_run = lags.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("records"), F.max("lag").alias("max_lag"), F.count_if(F.col("lag") < 0).alias("ahead"))
    median = ops.exact_lower_quantile(lags, "run_id", "lag", 0.5).withColumnRenamed("quantile", "median_lag")
    return per_run.join(median, "run_id").select("run_id", "records", "median_lag", "max_lag", "ahead")


FRESHNESS_LAG_SQL = f"""
SELECT run_id, count(*) AS records, quantile_disc(lag, 0.5) AS median_lag, max(lag) AS max_lag, count_if(lag < 0) AS ahead
FROM (SELECT run_id, epoch(landed_at)::BIGINT - {jfield('last_updated_t')} AS lag FROM {OBJECTS}) WHERE lag IS NOT NULL GROUP BY run_id
"""


def duplicate_product_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump products that look like one article under several codes: same name, first brand and quantity."""
    return ops.duplicate_product_candidates(inputs.raw_dump(spark, tables_dir))


DUPLICATE_PRODUCT_CANDIDATES_SQL = """
SELECT name, brand, quantity, count(DISTINCT code) AS n_codes FROM (
  SELECT trim(regexp_replace(lower(product_name), '\\s+', ' ', 'g')) AS name, string_split(brands_tags, ',')[1] AS brand,
         nullif(lower(trim(quantity)), '') AS quantity, code
  FROM dump_rows WHERE product_name <> '' AND brands_tags <> '' AND code IS NOT NULL)
GROUP BY ALL HAVING count(DISTINCT code) >= 2
"""


def approx_distinct_codes_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products per landing run (HyperLogLog++, 1% relative standard deviation)."""
    df = _landed_fields(spark, tables_dir, "code").filter(F.col("code").isNotNull())
    return df.groupBy("run_id").agg(F.approx_count_distinct("code", rsd=0.01).cast("double").alias("est_codes"))


APPROX_DISTINCT_CODES_BY_RUN_SQL = f"""
SELECT run_id, CAST(count(DISTINCT code) AS DOUBLE) AS est_codes FROM (SELECT run_id, {jfield('code')} AS code FROM {OBJECTS})
WHERE code IS NOT NULL GROUP BY run_id
"""


def approx_energy_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per main category of the dump: median and 90th percentile of energy per 100 g (sketch-based)."""
    df = inputs.raw_dump(spark, tables_dir).select("main_category", parse_decimal("energy_kcal_100g").alias("e"))
    df = df.filter(F.col("main_category").isNotNull() & F.col("e").isNotNull())
    return df.groupBy("main_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("e", [0.5, 0.9], 10000).alias("q"),
    ).select("main_category", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


APPROX_ENERGY_QUANTILES_SQL = f"""
SELECT main_category, count(*) AS n, quantile_disc(e, 0.5) AS p50, quantile_disc(e, 0.9) AS p90
FROM (SELECT main_category, {dec('energy_kcal_100g')} AS e FROM dump_rows) WHERE main_category IS NOT NULL AND e IS NOT NULL GROUP BY 1
"""


def approx_top_creators(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Creators with at least ``share`` of the dump's rows, with their row counts.

    Counts are exact: a grouped count combines map-side, so a creator holding
    a large share of the rows costs one partial count per task.  The total is
    a row count (answered from Parquet footers) used as a literal threshold.
    """
    dump = inputs.raw_dump(spark, tables_dir)
    total = dump.count()
    counts = dump.groupBy("creator").agg(F.count(F.lit(1)).alias("est_rows"))
    return (counts.filter(F.col("est_rows") >= F.lit(total * share))
            .select("creator", F.col("est_rows").cast("double").alias("est_rows")))


def label_coverage_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed catalog version and label tag: products carrying it and their share of the version.

    Follows catalog quality across versions (for example the share of organic
    or fair-trade products), reading every committed version at once.
    """
    versions = committed_versions(inputs.listing(spark, tables_dir), inputs.CATALOG)
    rows = inputs.snapshot_table(spark, tables_dir).join(
        F.broadcast(versions.withColumnRenamed("dir_name", "snapshot")), "snapshot")
    out = ops.tag_coverage(rows, "version", "labels_tags")
    return out.select("version", F.col("tag").alias("label"), "products", "share")


LABEL_COVERAGE_BY_VERSION_SQL = f"""
WITH v AS {VERSIONS_SQL},
r AS (SELECT v.version, s.code, s.labels_tags FROM snapshot_rows s JOIN v ON s.snapshot = v.dir_name WHERE s.code IS NOT NULL),
t AS (SELECT version, count(DISTINCT code) AS total FROM r GROUP BY version),
l AS (SELECT version, label, count(DISTINCT code) AS products FROM
      (SELECT version, code, unnest(list_distinct(list_filter(string_split(labels_tags, ','), lambda x: x <> ''))) AS label FROM r)
      GROUP BY version, label)
SELECT l.version, l.label, l.products, l.products / t.total AS share FROM l JOIN t ON l.version = t.version
"""


CLAIMS = {
    "organic": (("organic", "bio", "ecológico", "bio européen", "ab agriculture biologique", "en:organic"), "en:organic"),
    "fair-trade": (("fair trade", "commerce équitable", "fairer handel", "comercio justo", "fairtrade international",
                    "en:fair-trade", "en:fairtrade-international"), "en:fair-trade"),
}


def label_claims_vs_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed version, products whose display labels make a claim that their label tags do not confirm.

    Such products are missing from every count by tag.
    """
    versions = committed_versions(inputs.listing(spark, tables_dir), inputs.CATALOG)
    rows = (inputs.snapshot_table(spark, tables_dir).join(versions.withColumnRenamed("dir_name", "snapshot"), "snapshot")
            .filter(F.col("code").isNotNull()))
    shown = F.transform(split_tags("labels", trim=True), F.lower)
    open_claims = F.array(*[
        F.when(F.arrays_overlap(shown, F.array(*map(F.lit, names)))
               & ~F.coalesce(has_tag(split_tags("labels_tags"), tag), F.lit(False)), F.lit(claim))
        for claim, (names, tag) in CLAIMS.items()])
    return rows.select("version", "code", F.explode(F.array_compact(open_claims)).alias("claim")).distinct()


LABEL_CLAIMS_VS_TAGS_SQL = "WITH v AS " + VERSIONS_SQL + " " + " UNION ".join(
    f"SELECT v.version, code, '{claim}' AS claim FROM snapshot_rows s JOIN v ON s.snapshot = v.dir_name WHERE code IS NOT NULL "
    f"AND list_has_any(list_transform(string_split(labels, ','), lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), {list(names)}) "
    f"AND NOT coalesce(list_contains(string_split(labels_tags, ','), '{tag}'), false)"
    for claim, (names, tag) in CLAIMS.items())

# A net weight without white space: count, amount, unit and the estimated sign.
PACK = r"^(?:([0-9]+)x)?([0-9]+(?:[.,][0-9]+)?)(g|kg|oz)e?$"
PACK_VALUES = {"energy_kcal": "energy_kcal_100g", "fat_g": "fat_100g", "saturated_fat_g": "saturated_fat_100g",
               "sugars_g": "sugars_100g", "proteins_g": "proteins_100g"}


def nutrition_per_pack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a whole pack of each current product holds, from its free-text quantity and its values per 100 g.

    A quantity that is no weight gives NULL.
    """
    text = F.lower(F.regexp_replace("quantity", r"\s+", ""))
    count, amount, unit = (F.regexp_extract(text, PACK, i) for i in (1, 2, 3))
    grams = F.when(unit == "g", 1.0).when(unit == "kg", 1000.0).when(unit == "oz", 28.349523125)
    pack = (F.when(count == "", 1.0).otherwise(count.try_cast("double"))
            * F.replace(amount, F.lit(","), F.lit(".")).try_cast("double") * grams)
    rows = inputs.current(spark, tables_dir).filter(F.col("code").isNotNull()).withColumn("pack_g", pack)
    return rows.select("code", "quantity", "pack_g",
                       *[(F.col(c) * F.col("pack_g") / 100).alias(name) for name, c in PACK_VALUES.items()])


NUTRITION_PER_PACK_SQL = f"""
WITH q AS (SELECT *, regexp_extract(lower(regexp_replace(quantity, '\\s+', '', 'g')), '{PACK}', ['n', 'a', 'u']) AS p
  FROM {CUR_ROWS} WHERE code IS NOT NULL),
w AS (SELECT *, CASE p.n WHEN '' THEN 1 ELSE TRY_CAST(p.n AS DOUBLE) END * TRY_CAST(replace(p.a, ',', '.') AS DOUBLE)
  * CASE p.u WHEN 'g' THEN 1 WHEN 'kg' THEN 1000 WHEN 'oz' THEN 28.349523125::DOUBLE END AS pack_g FROM q)
SELECT code, quantity, pack_g, {', '.join(f'{c} * pack_g / 100 AS {name}' for name, c in PACK_VALUES.items())} FROM w
"""


def brand_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country tag of the current catalog: each brand's products and share of the country's products."""
    cur = inputs.current(spark, tables_dir).filter(F.col("code").isNotNull())
    per_country = cur.select("code", "brands_tags", F.explode(F.array_distinct(F.filter(
        F.split("countries_tags", ","), lambda t: t != ""))).alias("country"))
    out = ops.tag_coverage(per_country, "country", "brands_tags")
    return out.select("country", F.col("tag").alias("brand"), "products", "share")


BRAND_SHARE_BY_COUNTRY_SQL = f"""
WITH r AS (SELECT code, brands_tags, unnest(list_distinct(list_filter(string_split(countries_tags, ','), lambda x: x <> ''))) AS country
           FROM {CUR_ROWS} WHERE code IS NOT NULL),
t AS (SELECT country, count(DISTINCT code) AS total FROM r GROUP BY country),
b AS (SELECT country, brand, count(DISTINCT code) AS products FROM
      (SELECT country, code, unnest(list_distinct(list_filter(string_split(brands_tags, ','), lambda x: x <> ''))) AS brand FROM r)
      GROUP BY country, brand)
SELECT b.country, b.brand, b.products, b.products / t.total AS share FROM b JOIN t ON b.country = t.country
"""


def healthier_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three products of the same kind with a better nutrition score, for each product of the current version."""
    return ops.better_scored(newest_per_key(inputs.current(spark, tables_dir)))


HEALTHIER_ALTERNATIVES_SQL = f"""
WITH p AS (SELECT code, string_split(categories_tags, ',')[-1] AS kind, nutrition_score_fr_100g AS score, unique_scans_n
  FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY {NEWEST_ORDER}) AS rn FROM {CUR_ROWS} WHERE code IS NOT NULL)
  WHERE rn = 1 AND nutrition_score_fr_100g IS NOT NULL AND NOT isnan(nutrition_score_fr_100g)),
a AS (SELECT p.code, q.code AS alternative_code, p.score, q.score AS alternative_score, row_number() OVER (
    PARTITION BY p.code ORDER BY q.score, q.unique_scans_n DESC NULLS LAST, q.code) AS position
  FROM p JOIN p q ON p.kind = q.kind AND q.score < p.score WHERE p.kind <> '')
SELECT code, position, alternative_code, score, alternative_score FROM a WHERE position <= 3
"""
