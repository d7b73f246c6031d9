"""DuckDB fragments shared by the statements that state what each catalog job returns."""

from __future__ import annotations

from snapcat.spec import BIGINT_COLUMNS, CATALOG_COLUMNS, DOUBLE_COLUMNS, RECORD_KEYS, REQUIRED_COLUMNS, TAG_COLUMNS

DEC_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INT_RE = r"[+-]?[0-9]+"


def dec(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{DEC_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def integer(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '{INT_RE}') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def whole(x: str) -> str:
    """A decimal literal without a fractional part as an integer."""
    exact = f"(CASE WHEN regexp_full_match(trim({x}), '{DEC_RE}') THEN TRY_CAST(trim({x}) AS DECIMAL(38, 18)) END)"
    return f"coalesce({integer(x)}, CASE WHEN {exact} = floor({exact}) THEN TRY_CAST({exact} AS BIGINT) END)"


def typed(c: str, src: str | None = None) -> str:
    x = src or c
    if c in DOUBLE_COLUMNS:
        return f"{dec(x)} AS {c}"
    if c in BIGINT_COLUMNS:
        return f"{integer(x)} AS {c}"
    return f"{x} AS {c}"


COLS = ", ".join(CATALOG_COLUMNS)

VERSIONS = (
    "(SELECT DISTINCT dir_name, CAST(regexp_extract(dir_name, '^chocolates_([0-9]+)$', 1) AS BIGINT) AS version "
    "FROM snapshot_dirs WHERE regexp_full_match(dir_name, 'chocolates_[0-9]+') "
    "AND dir_name IN (SELECT dir_name FROM snapshot_dirs WHERE file_name = '_SUCCESS'))"
)
CUR_DIR = f"(SELECT arg_max(dir_name, version) FROM {VERSIONS})"
WATERMARK = f"(SELECT max(version) FROM {VERSIONS})"
CUR_ROWS = f"(SELECT {COLS} FROM snapshot_rows WHERE snapshot = {CUR_DIR})"

TYPED_DELTA = "(SELECT " + ", ".join(typed(c) for c in CATALOG_COLUMNS) + " FROM staged_delta)"


def present(c: str, blank: bool = True) -> str:
    if c in DOUBLE_COLUMNS:
        return f"({c} IS NOT NULL AND NOT isnan({c}))"
    if blank and c not in BIGINT_COLUMNS:
        return f"({c} IS NOT NULL AND {c} <> '')"
    return f"({c} IS NOT NULL)"


COMPLETE = " AND ".join(present(c) for c in REQUIRED_COLUMNS)
NON_NULL = " AND ".join(present(c, False) for c in REQUIRED_COLUMNS)

# Landed rows that are JSON objects, with the JSON value in j.
OBJECTS = (
    "(SELECT * FROM (SELECT *, CASE WHEN json_valid(record) THEN record END AS j FROM landed_records) "
    "WHERE coalesce(json_type(j) = 'OBJECT', false))"
)


def jtext(key: str, j: str = "j") -> str:
    return f"json_extract_string({j}, '$.\"{key}\"')"


def jfield(c: str, j: str = "j") -> str:
    key = RECORD_KEYS.get(c, c)
    if c in TAG_COLUMNS:
        return f"(CASE WHEN json_type({j}, '$.\"{key}\"') = 'ARRAY' THEN json_extract_string({j}, '$.\"{key}\"[*]') END)"
    if c in DOUBLE_COLUMNS:
        return dec(jtext(key, j))
    if c in BIGINT_COLUMNS:
        return whole(jtext(key, j))
    return jtext(key, j)


def iso(t: str) -> str:
    return f"strftime(make_timestamp({t} * 1000000), '%Y-%m-%dT%H:%M:%SZ')"


def flat_field(c: str, j: str = "j") -> str:
    if c in TAG_COLUMNS:
        return f"coalesce(array_to_string(list_filter({jfield(c, j)}, lambda x: x IS NOT NULL), ','), '') AS {c}"
    if c == "last_updated_datetime":
        return f"{iso(jfield('last_updated_t', j))} AS {c}"
    return f"{jfield(c, j)} AS {c}"


FLAT_FIELDS = ", ".join(flat_field(c) for c in CATALOG_COLUMNS)


def order_desc(cols) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


NEWEST_ORDER = "last_updated_t DESC NULLS LAST, " + order_desc([c for c in CATALOG_COLUMNS if c not in ("code", "last_updated_t")])
