"""Audits and histories: parse quality, impossible values, duplicates, late records, diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.functions.json_records import record_field
from snapcat.operators import audits, history
from snapcat.plans import inputs
from snapcat.plans.sqlparts import COLS, DEC_RE, INT_RE, OBJECTS, VERSIONS, WATERMARK, dec, jfield
from snapcat.sources import records as rec
from snapcat.sources.snapshots import NoCommittedVersion, committed_versions
from snapcat.spec import CATALOG_COLUMNS, DECLARED_RECORD_KEYS, DUMP_COLUMNS


def number_parse_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per numeric dump column: values missing, parsing and not parsing."""
    return audits.number_parse_report(inputs.raw_dump(spark, tables_dir))


NUMBER_PARSE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL OR {c} = '') AS n_missing, "
    f"count_if({c} <> '' AND regexp_full_match(trim({c}), '{INT_RE if c in ('last_updated_t', 'unique_scans_n') else DEC_RE}')) AS n_parsed, "
    f"count_if({c} <> '' AND NOT regexp_full_match(trim({c}), '{INT_RE if c in ('last_updated_t', 'unique_scans_n') else DEC_RE}')) AS n_unparsed "
    f"FROM dump_rows"
    for c in audits.NUMERIC_DUMP_COLUMNS
)


def nutrient_bounds_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump rows with physically impossible nutrient values per 100 g."""
    return audits.nutrient_bounds_check(inputs.raw_dump(spark, tables_dir))


def _bounds_sql() -> str:
    fat, sat, carb, sug, prot, en = (dec(c) for c in ("fat_100g", "saturated_fat_100g", "carbohydrates_100g",
                                                      "sugars_100g", "proteins_100g", "energy_kcal_100g"))
    rules = [
        ("fat_range", f"({fat} < 0 OR {fat} > 100)"),
        ("saturated_fat_range", f"({sat} < 0 OR {sat} > 100)"),
        ("carbohydrates_range", f"({carb} < 0 OR {carb} > 100)"),
        ("sugars_range", f"({sug} < 0 OR {sug} > 100)"),
        ("proteins_range", f"({prot} < 0 OR {prot} > 100)"),
        ("energy_range", f"({en} < 0 OR {en} > 900)"),
        ("saturated_over_fat", f"({sat} > {fat})"),
        ("sugars_over_carbohydrates", f"({sug} > {carb})"),
    ]
    fired = "concat_ws(',', " + ", ".join(f"CASE WHEN {cond} THEN '{n}' END" for n, cond in rules) + ")"
    return f"SELECT code, violations FROM (SELECT code, {fired} AS violations FROM dump_rows) WHERE violations <> ''"


NUTRIENT_BOUNDS_CHECK_SQL = _bounds_sql()


def blanked_rows_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog directory: blank rows left by a faulty merge, NULL codes and repeated codes."""
    return audits.blanked_rows_audit(inputs.snapshot_table(spark, tables_dir))


BLANKED_ROWS_AUDIT_SQL = f"""
SELECT snapshot, count(*) AS rows,
  count_if({' AND '.join(f'{c} IS NULL' for c in CATALOG_COLUMNS)}) AS blank_rows,
  count_if(code IS NULL) AS null_code_rows,
  count(DISTINCT code) AS distinct_codes,
  count_if(code IS NOT NULL AND n > 1) AS repeated_code_rows
FROM (SELECT *, count(*) OVER (PARTITION BY snapshot, code) AS n FROM snapshot_rows) GROUP BY snapshot
"""


def duplicate_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump codes on more than one line, exact repeats told from conflicting versions."""
    return audits.duplicate_code_report(inputs.raw_dump(spark, tables_dir), DUMP_COLUMNS)


DUPLICATE_CODE_REPORT_SQL = (
    f"SELECT code, sum(n) AS n_rows, count(*) AS n_distinct_rows FROM "
    f"(SELECT {', '.join(DUMP_COLUMNS)}, count(*) AS n FROM dump_rows GROUP BY ALL) GROUP BY code HAVING sum(n) > 1"
)


def zero_stripped_code_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump codes distinct as text but equal once leading zeros are removed."""
    return audits.zero_stripped_code_pairs(inputs.raw_dump(spark, tables_dir))


ZERO_STRIPPED_CODE_PAIRS_SQL = (
    "SELECT ltrim(code, '0') AS stripped, list_sort(list(DISTINCT code)) AS codes FROM dump_rows "
    "WHERE code IS NOT NULL GROUP BY 1 HAVING count(DISTINCT code) >= 2"
)


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing run: records the watermark would drop, without update time, or dated after landing."""
    w = inputs.watermark(spark, tables_dir)
    parsed = rec.with_parsed_record(inputs.landed(spark, tables_dir))
    t = record_field(rec.PARSED, "last_updated_t")
    obj = F.col("_is_object")
    return parsed.groupBy("run_id").agg(
        F.count_if(obj).cast("bigint").alias("records"),
        F.count_if(~obj).cast("bigint").alias("unparsed"),
        F.count_if(obj & (t < w)).cast("bigint").alias("late"),
        F.count_if(obj & t.isNull()).cast("bigint").alias("no_time"),
        F.count_if(obj & (t > F.unix_seconds("landed_at"))).cast("bigint").alias("ahead"),
    )


LATE_RECORD_REPORT_SQL = f"""
WITH l AS (SELECT run_id, landed_at, CASE WHEN json_valid(record) THEN record END AS j FROM landed_records),
m AS (SELECT run_id, landed_at, coalesce(json_type(j) = 'OBJECT', false) AS obj, {jfield('last_updated_t')} AS t FROM l)
SELECT run_id, count_if(obj) AS records, count_if(NOT obj) AS unparsed,
  count_if(obj AND t < {WATERMARK}) AS late, count_if(obj AND t IS NULL) AS no_time,
  count_if(obj AND t > epoch(landed_at)) AS ahead FROM m GROUP BY run_id
"""


def schema_drift_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys of landed records that the declared record layout does not know."""
    objs = rec.json_objects(inputs.landed(spark, tables_dir))
    top = F.try_variant_get(F.col(rec.PARSED), "$", "map<string,variant>")
    keys = objs.select(F.explode(F.map_keys(top)).alias("field"))
    unknown = keys.filter(~F.col("field").isin(*sorted(DECLARED_RECORD_KEYS)))
    return unknown.groupBy("field").agg(F.count(F.lit(1)).alias("n_records"))


SCHEMA_DRIFT_FIELDS_SQL = (
    f"SELECT field, count(*) AS n_records FROM (SELECT DISTINCT rid, unnest(json_keys(j)) AS field FROM "
    f"(SELECT row_number() OVER () AS rid, j FROM {OBJECTS})) WHERE field NOT IN ("
    + ", ".join(f"'{k}'" for k in sorted(DECLARED_RECORD_KEYS)) + ") GROUP BY field"
)


def _two_newest(spark: SparkSession, tables_dir: str) -> list[str]:
    versions = committed_versions(inputs.listing(spark, tables_dir), inputs.CATALOG)
    top = versions.orderBy(F.col("version").desc()).limit(2).collect()  # two directory names
    return [r["dir_name"] for r in top]


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed and changed codes between the two newest committed versions."""
    rows = inputs.snapshot_table(spark, tables_dir)
    names = _two_newest(spark, tables_dir)
    if not names:
        raise NoCommittedVersion(f"catalog '{inputs.CATALOG}' has no committed version to compare")
    cur_dir = names[0]
    prev_dir = names[1] if len(names) > 1 else None
    cur = rows.filter(F.col("snapshot") == cur_dir).select(*CATALOG_COLUMNS)
    prev = rows.filter(F.col("snapshot") == F.lit(prev_dir)).select(*CATALOG_COLUMNS)
    return history.snapshot_diff(prev, cur)


def _snapshot_diff_sql() -> str:
    others = [c for c in CATALOG_COLUMNS if c != "code"]
    vals = " UNION ALL ".join(
        f"SELECT code, {i} AS idx, '{c}' AS col, CAST({c} AS VARCHAR) AS val, side FROM r" for i, c in enumerate(others))
    return f"""
WITH v AS (SELECT dir_name, version, row_number() OVER (ORDER BY version DESC) AS k FROM {VERSIONS}),
r AS (SELECT DISTINCT {COLS}, CASE WHEN v.k = 1 THEN 'cur' ELSE 'prev' END AS side
      FROM snapshot_rows s JOIN v ON s.snapshot = v.dir_name WHERE v.k <= 2 AND code IS NOT NULL),
rowsets AS (SELECT {COLS}, count_if(side = 'prev') AS p, count_if(side = 'cur') AS c FROM r GROUP BY ALL),
codes AS (SELECT code, max(p) AS ip, max(c) AS ic, count_if(p = 0 OR c = 0) AS one FROM rowsets GROUP BY code),
st AS (SELECT code, CASE WHEN ip = 0 THEN 'added' WHEN ic = 0 THEN 'removed' WHEN one > 0 THEN 'changed' END AS status FROM codes),
cells AS ({vals}),
dc AS (SELECT code, idx, col FROM cells GROUP BY code, idx, col, val HAVING count_if(side = 'prev') = 0 OR count_if(side = 'cur') = 0),
names AS (SELECT code, string_agg(col, ',' ORDER BY idx) AS changed_columns FROM (SELECT DISTINCT code, idx, col FROM dc) GROUP BY code)
SELECT st.code, st.status, CASE WHEN st.status = 'changed' THEN coalesce(names.changed_columns, '') END AS changed_columns
FROM st LEFT JOIN names ON st.code = names.code WHERE st.status IS NOT NULL
"""


SNAPSHOT_DIFF_SQL = _snapshot_diff_sql()


def product_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every product across committed versions."""
    versions = committed_versions(inputs.listing(spark, tables_dir), inputs.CATALOG)
    rows = inputs.snapshot_table(spark, tables_dir).select("snapshot", "code", "last_updated_t")
    return history.version_history(rows, versions).select("code", "valid_from", "valid_to", "last_updated_t")


PRODUCT_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT dir_name, version, dense_rank() OVER (ORDER BY version) AS seq FROM {VERSIONS}),
p AS (SELECT code, version, seq, max(last_updated_t) AS t FROM snapshot_rows s JOIN v ON s.snapshot = v.dir_name
      WHERE code IS NOT NULL GROUP BY code, version, seq),
f AS (SELECT *, CASE WHEN lag(seq) OVER w = seq - 1 AND lag(t) OVER w IS NOT DISTINCT FROM t THEN 0 ELSE 1 END AS nw
      FROM p WINDOW w AS (PARTITION BY code ORDER BY seq)),
g AS (SELECT *, sum(nw) OVER (PARTITION BY code ORDER BY seq) AS grp FROM f)
SELECT code, min(version) AS valid_from, max(version) AS valid_to, any_value(t) AS last_updated_t FROM g GROUP BY code, grp
"""


def catalog_growth_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committed version: rows, distinct codes, and codes added or removed since the previous version."""
    versions = committed_versions(inputs.listing(spark, tables_dir), inputs.CATALOG)
    rows = inputs.snapshot_table(spark, tables_dir).select("snapshot", "code")
    return history.version_growth(rows, versions)


CATALOG_GROWTH_BY_VERSION_SQL = f"""
WITH v AS (SELECT dir_name, version, dense_rank() OVER (ORDER BY version) AS seq FROM {VERSIONS}),
r AS (SELECT v.seq, v.version, s.code FROM snapshot_rows s JOIN v ON s.snapshot = v.dir_name),
c AS (SELECT DISTINCT seq, code FROM r WHERE code IS NOT NULL),
sz AS (SELECT seq, count(*) AS rows, count(DISTINCT code) AS distinct_codes FROM r GROUP BY seq),
a AS (SELECT seq, count(*) AS n FROM c WHERE NOT EXISTS (SELECT 1 FROM c p WHERE p.seq = c.seq - 1 AND p.code = c.code) GROUP BY seq),
d AS (SELECT p.seq + 1 AS seq, count(*) AS n FROM c p WHERE p.seq < (SELECT max(seq) FROM v)
      AND NOT EXISTS (SELECT 1 FROM c WHERE c.seq = p.seq + 1 AND c.code = p.code) GROUP BY 1)
SELECT v.version, coalesce(sz.rows, 0) AS rows, coalesce(sz.distinct_codes, 0) AS distinct_codes,
       coalesce(a.n, 0) AS added_codes, coalesce(d.n, 0) AS removed_codes
FROM v LEFT JOIN sz ON v.seq = sz.seq LEFT JOIN a ON v.seq = a.seq LEFT JOIN d ON v.seq = d.seq
"""


def nutriscore_drift(spark: SparkSession, tables_dir: str, bound: float = 5.0) -> DataFrame:
    """Per product, nutrition-score changes from one committed version holding it to the next, flagged from 5 points.

    A jump of several points usually means a recipe change or a data-entry
    error worth a look before the next publish.
    """
    versions = committed_versions(inputs.listing(spark, tables_dir), inputs.CATALOG)
    rows = inputs.snapshot_table(spark, tables_dir).select("snapshot", "code", "nutrition_score_fr_100g")
    return history.value_drift(rows, versions, "nutrition_score_fr_100g", bound)


NUTRISCORE_DRIFT_SQL = f"""
WITH v AS (SELECT dir_name, version FROM {VERSIONS}),
p AS (SELECT s.code, v.version, max(s.nutrition_score_fr_100g) AS val FROM snapshot_rows s JOIN v ON s.snapshot = v.dir_name
      WHERE s.code IS NOT NULL GROUP BY s.code, v.version),
a AS (SELECT p.*, (SELECT max(q.version) FROM p q WHERE q.code = p.code AND q.version < p.version) AS from_version FROM p)
SELECT a.code, a.from_version, a.version AS to_version, b.val AS score_before, a.val AS score_after,
       a.val - b.val AS change, coalesce(abs(a.val - b.val) >= 5.0, false) AS flagged
FROM a JOIN p b ON a.code = b.code AND b.version = a.from_version WHERE a.val IS DISTINCT FROM b.val
"""
