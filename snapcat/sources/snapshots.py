"""Versioned catalog snapshots: resolve, read, publish and retire.

A catalog named N lives under a root as directories ``N_<epoch seconds>``.
A directory is a committed version only when it holds a ``_SUCCESS`` file and
its name is exactly ``N_<digits>``; versions compare as numbers.  Suffixed
copies (``_temp``), crashed writes and backups never count.  A version written
here keeps its rows in an ``attempt=<id>`` folder named by its ``_SUCCESS``;
a version written in one piece by other tools (empty ``_SUCCESS``) is read
from the directory itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapcat.functions.versions import path_version
from snapcat.sinks import fs
from snapcat.sources.buckets import bucket_count, read_buckets, write_buckets
from snapcat.spec import CATALOG_COLUMNS

SUCCESS = "_SUCCESS"


#: Names the version that follows a version and the attempt that holds its rows; written once.
NEXT = "_NEXT"


class NoCommittedVersion(LookupError):
    """Raised when a catalog has no committed version to read or to take a watermark from."""


class VersionSuperseded(RuntimeError):
    """Raised when another job has published since the version that a result was built on; nothing was committed."""


def committed_versions(listing: DataFrame, name: str) -> DataFrame:
    """(dir_name, version) of every committed version in a root listing.

    ``listing`` has one row per directory or file, with ``dir_name`` and
    ``file_name`` (NULL for the directory itself), as ``list_catalog_root`` gives.
    """
    committed = listing.filter(F.col("file_name") == SUCCESS).select("dir_name")
    return (
        listing.select("dir_name", path_version("dir_name", name).alias("version"))
        .filter(F.col("version").isNotNull())
        .join(committed, "dir_name", "left_semi")
        .distinct()
    )


def latest_version(listing: DataFrame, name: str) -> DataFrame:
    """One row (name, version, dir_name) for the newest committed version.

    Fails with ``NoCommittedVersion`` when there is none.  The listing is
    directory metadata, so resolving it is a small job.
    """
    version, dir_name = current_version(listing, name)
    spark = listing.sparkSession
    return spark.createDataFrame([(name, version, dir_name)], "name string, version bigint, dir_name string")


def current_version(listing: DataFrame, name: str) -> tuple[int, str]:
    """(version, dir_name) of the newest committed version; it is also the next watermark."""
    row = committed_versions(listing, name).agg(
        F.max("version").alias("v"), F.max_by("dir_name", "version").alias("d")
    ).first()
    if row is None or row["v"] is None:
        raise NoCommittedVersion(f"catalog '{name}' has no committed version (no {name}_<digits> with {SUCCESS})")
    return int(row["v"]), row["d"]


def snapshot_rows(rows: DataFrame, dir_name: str) -> DataFrame:
    """The 25 catalog columns of one directory of a table of snapshot contents."""
    return rows.filter(F.col("snapshot") == F.lit(dir_name)).select(*CATALOG_COLUMNS)


def read_snapshot(rows: DataFrame, listing: DataFrame, name: str) -> DataFrame:
    """Rows of the current version, unchanged: blank and repeated rows included."""
    _, dir_name = current_version(listing, name)
    return snapshot_rows(rows, dir_name)


def list_catalog_root(spark: SparkSession, root: str) -> DataFrame:
    """A listing of a catalog root: one row per directory and per file inside it."""
    rows = []
    for d in fs.list_dir(spark, root):
        if not d.is_dir:
            continue
        rows.append((d.path, d.name, None, 0, d.modified_ms))
        base = d.path.rstrip("/") + "/"
        for f in fs.list_files_recursive(spark, d.path):
            rows.append((f.path, d.name, f.path[len(base):], f.size, f.modified_ms))
    schema = "path string, dir_name string, file_name string, size_bytes bigint, modified_ms bigint"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("modified_at", F.timestamp_millis("modified_ms")).drop("modified_ms")


def committed_data(spark: SparkSession, version_dir: str) -> str:
    """Folder holding the data of a committed version.

    ``publish_snapshot`` writes each attempt to its own ``attempt=<id>``
    folder and names the committed one in the version's ``_SUCCESS``; a
    version written in one piece (an empty ``_SUCCESS``) keeps its data at
    the top.  Readers must go through this so a crashed attempt is never read.
    """
    marker = f"{version_dir.rstrip('/')}/{SUCCESS}"
    if not fs.exists(spark, marker):
        raise NoCommittedVersion(f"{version_dir} is not committed (no {SUCCESS})")
    attempt = fs.read_text(spark, marker).strip()
    if not attempt and any(e.name.startswith("attempt=") for e in fs.list_dir(spark, version_dir)):
        raise NoCommittedVersion(f"{version_dir} names no committed attempt in its {SUCCESS}")
    return f"{version_dir.rstrip('/')}/{attempt}" if attempt else version_dir


def read_committed(spark: SparkSession, version_dir: str, fmt: str = "parquet") -> DataFrame:
    """The catalog rows of one committed version directory; a version in buckets joins others without a shuffle."""
    data = committed_data(spark, version_dir)
    rows = read_buckets(spark, data) if bucket_count(spark, data) else spark.read.format(fmt).load(data)
    return rows.select(*CATALOG_COLUMNS)


def version_dirs(spark: SparkSession, root: str, name: str) -> list[tuple[int, str]]:
    """(version, path) of every committed version under a catalog root, from the directory listing alone."""
    return [(int(digits), e.path) for e in fs.list_dir(spark, root) if e.is_dir
            for digits in [_digits(e.name, name)] if digits is not None and fs.exists(spark, f"{e.path}/{SUCCESS}")]


def root_version(spark: SparkSession, root: str, name: str) -> tuple[int, str]:
    """(version, dir_name) of the newest committed version under a catalog root.

    Resolved from the directory listing alone (one listing call and one
    existence check per candidate), without running a Spark job.
    """
    best = None
    for e in fs.list_dir(spark, root):
        digits = _digits(e.name, name) if e.is_dir else None
        if digits is None or not fs.exists(spark, f"{e.path}/{SUCCESS}"):
            continue
        if best is None or int(digits) > best[0]:
            best = (int(digits), e.name)
    if best is None:
        raise NoCommittedVersion(f"catalog '{name}' has no committed version (no {name}_<digits> with {SUCCESS})")
    return best


def read_version(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read the current committed version of catalog ``name`` stored under ``root``."""
    _, dir_name = root_version(spark, root, name)
    return read_committed(spark, f"{root.rstrip('/')}/{dir_name}", fmt)


# Version directories published by this process; only these may be retired by it.
_PUBLISHED: set[str] = set()


def publish_snapshot(df: DataFrame, root: str, name: str, version: int, keep: int | None = 2,
                     fmt: str = "parquet", replace_partial: bool = False, parent: int | None = None,
                     buckets: int | None = None) -> str:
    """Publish rows as committed version ``<name>_<version>`` and retire older versions.

    The rows are written to a fresh ``attempt=<id>`` folder inside the version
    directory; once every data file is written, a top-level ``_SUCCESS`` naming
    that attempt commits the version.  A committed version is never written
    again.  An uncommitted directory of the same version, left by an
    interrupted publish, is an error unless ``replace_partial`` is set; then
    the new attempt is written beside the old one, which is never read and
    never deleted.  After the commit, versions beyond the newest ``keep`` are
    retired if this process published them; versions written by earlier runs
    are left in place for the storage's retention rules.  Returns the version
    directory.

    ``parent`` names the version that the rows were built on.  The commit then fails with ``VersionSuperseded`` if another
    job has published since, so of two jobs that start from one version only one can follow it, and the other's caller merges again.
    With ``buckets``, the rows are laid out by code in so many parts (see ``write_buckets``).
    """
    if buckets and fmt != "parquet":
        raise ValueError("only Parquet versions can have buckets")
    spark = df.sparkSession
    target = f"{root.rstrip('/')}/{name}_{int(version)}"
    if fs.exists(spark, target):
        if fs.exists(spark, f"{target}/{SUCCESS}") or not replace_partial:
            raise FileExistsError(f"version {name}_{version} already exists under {root}")
    attempt = f"attempt={uuid.uuid4().hex[:12]}"
    if buckets:
        write_buckets(df, f"{target}/{attempt}", buckets)
    else:
        df.write.mode("errorifexists").format(fmt).save(f"{target}/{attempt}")
    if parent is not None:
        _follow(spark, root, name, parent, int(version), attempt)
    fs.commit_text(spark, f"{target}/{SUCCESS}", attempt)
    _PUBLISHED.add(fs.qualify(spark, target))
    if keep is not None:
        retire_versions(spark, root, name, keep)
    return target


def _follow(spark: SparkSession, root: str, name: str, parent: int, version: int, attempt: str) -> None:
    """Become the one version that follows ``parent``, or fail.

    The parent's ``_NEXT`` file can be made only once.  Its owner has all rows written by then, so should it stop before
    its own marker is there, the next job to come along sets that marker for it.
    """
    if version <= parent:
        raise ValueError(f"version {version} does not come after {parent}, which it was built on")
    claim = f"{root.rstrip('/')}/{name}_{parent}/{NEXT}"
    newest = root_version(spark, root, name)[0]
    if newest == parent:
        try:
            fs.commit_text(spark, claim, f"{version} {attempt}")
            return
        except FileExistsError:
            complete_commit(spark, root, name, parent)
            newest = root_version(spark, root, name)[0]
    raise VersionSuperseded(f"{name}_{newest} was published since {name}_{parent}, on which version {version} was built")


def complete_commit(spark: SparkSession, root: str, name: str, parent: int) -> None:
    """Set the marker of the version that follows ``parent`` if its job stopped just before that."""
    claim = f"{root.rstrip('/')}/{name}_{parent}/{NEXT}"
    if not fs.exists(spark, claim):
        return
    version, attempt = fs.read_text(spark, claim).split()
    marker = f"{root.rstrip('/')}/{name}_{version}/{SUCCESS}"
    if not fs.exists(spark, marker):
        try:
            fs.commit_text(spark, marker, attempt)
        except FileExistsError:  # its job, or another one, was faster
            return


def retire_versions(spark: SparkSession, root: str, name: str, keep: int) -> list[str]:
    """Remove committed versions of ``name`` beyond the newest ``keep`` that this process published."""
    versions = sorted(version_dirs(spark, root, name), reverse=True)
    removed = []
    for _, path in versions[keep:]:
        qualified = fs.qualify(spark, path)
        if qualified in _PUBLISHED:
            fs.delete_tree(spark, path)
            _PUBLISHED.discard(qualified)
            removed.append(path)
    return removed


def _digits(dir_name: str, name: str) -> str | None:
    prefix = name + "_"
    rest = dir_name[len(prefix):] if dir_name.startswith(prefix) else ""
    return rest if rest.isdigit() and rest.isascii() else None
