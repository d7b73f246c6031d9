"""Committed versions: resolving, publishing, refusing to overwrite, retiring and restarting."""

from __future__ import annotations

import os

import pytest

from snapcat.sinks import fs
from snapcat.sources.snapshots import (
    NoCommittedVersion, VersionSuperseded, current_version, list_catalog_root, publish_snapshot, read_version,
)
from tests.test_merge import catalog, triples


def make_dir(path, committed):
    os.makedirs(path)
    open(os.path.join(path, "part-0.parquet"), "w").close()
    if committed:
        open(os.path.join(path, "_SUCCESS"), "w").close()


def test_current_version_ignores_temp_uncommitted_and_text_order(spark, scratch):
    make_dir(f"{scratch}/x_9", True)
    make_dir(f"{scratch}/x_10", True)
    make_dir(f"{scratch}/x_11_temp", True)
    make_dir(f"{scratch}/x_12", False)
    make_dir(f"{scratch}/y_99", True)
    assert current_version(list_catalog_root(spark, scratch), "x") == (10, "x_10")


def test_no_committed_version_is_a_clear_error(spark, scratch):
    make_dir(f"{scratch}/x_12", False)
    with pytest.raises(NoCommittedVersion, match="no committed version"):
        current_version(list_catalog_root(spark, scratch), "x")


def test_publish_refuses_existing_version_and_keeps_old_data(spark, scratch):
    rows = catalog(spark, [("1", 1, "a")])
    publish_snapshot(rows, scratch, "x", 100, keep=None)
    with pytest.raises(FileExistsError):
        publish_snapshot(catalog(spark, [("2", 2, "b")]), scratch, "x", 100, keep=None)
    assert triples(read_version(spark, scratch, "x")) == [("1", 1, "a")]


def test_publish_retires_all_but_newest_two_after_commit(spark, scratch):
    make_dir(f"{scratch}/x_backup", True)
    make_dir(f"{scratch}/x_5_temp", True)
    for v in (1, 2, 3):
        publish_snapshot(catalog(spark, [(str(v), v, "p")]), scratch, "x", v, keep=2)
    names = sorted(e.name for e in fs.list_dir(spark, scratch))
    assert names == ["x_2", "x_3", "x_5_temp", "x_backup"]
    assert triples(read_version(spark, scratch, "x")) == [("3", 3, "p")]


def test_restart_replaces_partial_write_of_same_version(spark, scratch):
    publish_snapshot(catalog(spark, [("1", 1, "a")]), scratch, "x", 1, keep=None)
    make_dir(f"{scratch}/x_2", False)
    assert current_version(list_catalog_root(spark, scratch), "x")[0] == 1
    publish_snapshot(catalog(spark, [("9", 9, "z")]), scratch, "x", 2, keep=None, replace_partial=True)
    assert triples(read_version(spark, scratch, "x")) == [("9", 9, "z")]
    with pytest.raises(FileExistsError):
        publish_snapshot(catalog(spark, [("8", 8, "y")]), scratch, "x", 2, keep=None, replace_partial=True)


def test_versions_written_by_earlier_runs_are_never_deleted(spark, scratch):
    make_dir(f"{scratch}/x_1", True)
    for v in (2, 3, 4):
        publish_snapshot(catalog(spark, [(str(v), v, "p")]), scratch, "x", v, keep=2)
    names = sorted(e.name for e in fs.list_dir(spark, scratch))
    assert names == ["x_1", "x_3", "x_4"]


def test_partial_attempt_is_kept_but_never_read(spark, scratch):
    publish_snapshot(catalog(spark, [("1", 1, "a")]), scratch, "x", 1, keep=None)
    os.makedirs(f"{scratch}/x_2/attempt=crashed")
    open(f"{scratch}/x_2/attempt=crashed/part-0.parquet", "w").close()
    publish_snapshot(catalog(spark, [("9", 9, "z")]), scratch, "x", 2, keep=None, replace_partial=True)
    assert os.path.exists(f"{scratch}/x_2/attempt=crashed/part-0.parquet")
    assert triples(read_version(spark, scratch, "x")) == [("9", 9, "z")]


def test_root_listing_and_listing_table_agree(spark, scratch):
    from snapcat.sources.snapshots import root_version

    for d, committed in [("x_9", True), ("x_10", True), ("x_11_temp", True), ("x_12", False), ("y_99", True)]:
        make_dir(f"{scratch}/{d}", committed)
    assert root_version(spark, scratch, "x") == current_version(list_catalog_root(spark, scratch), "x") == (10, "x_10")
    with pytest.raises(NoCommittedVersion):
        root_version(spark, scratch, "z")


def test_table_jobs_fail_clearly_without_a_committed_version(spark, scratch):
    import datetime as dt

    from snapcat.plans import reads, reports

    # A made-up listing: one catalog directory that was never committed.
    spark.createDataFrame([("/c/chocolates_5", "chocolates_5", None, 0, dt.datetime(2024, 1, 1)),
                           ("/c/chocolates_5/part-0", "chocolates_5", "part-0", 10, dt.datetime(2024, 1, 1))],
                          "path string, dir_name string, file_name string, size_bytes bigint, modified_at timestamp"
                          ).write.parquet(f"{scratch}/snapshot_dirs.parquet")
    catalog(spark, [("1", 1, "a")]).selectExpr("'chocolates_5' AS snapshot", "*").write.parquet(
        f"{scratch}/snapshot_rows.parquet")
    for job in (reads.read_snapshot, reads.latest_version, reports.snapshot_diff):
        with pytest.raises(NoCommittedVersion, match="no committed version"):
            job(spark, scratch)


def test_marker_without_an_attempt_is_not_a_commit(spark, scratch):
    publish_snapshot(catalog(spark, [("1", 1, "a")]), scratch, "x", 1, keep=None)
    open(f"{scratch}/x_1/_SUCCESS", "w").close()  # emptied on purpose, as a write that stopped half-way leaves it
    os.remove(f"{scratch}/x_1/._SUCCESS.crc") if os.path.exists(f"{scratch}/x_1/._SUCCESS.crc") else None
    with pytest.raises(NoCommittedVersion, match="no committed attempt"):
        read_version(spark, scratch, "x")


def test_drift_passes_over_versions_without_the_code(spark):
    from snapcat.operators.history import value_drift

    versions = spark.createDataFrame([("x_1", 1), ("x_2", 2), ("x_3", 3)], "dir_name string, version long")
    rows = spark.createDataFrame([("x_1", "a", 3.0), ("x_3", "a", 9.0), ("x_1", "b", 1.0), ("x_2", "b", 1.0),
                                  ("x_2", None, 5.0)], "snapshot string, code string, score double")
    assert [tuple(r) for r in value_drift(rows, versions, "score", 5.0).collect()] == [("a", 1, 3, 3.0, 9.0, 6.0, True)]


def test_of_two_jobs_from_one_version_only_one_follows_it(spark, scratch):
    publish_snapshot(catalog(spark, [("1", 1, "a")]), scratch, "x", 1, keep=None)
    publish_snapshot(catalog(spark, [("2", 2, "b")]), scratch, "x", 5, keep=None, parent=1)
    for version in (4, 6):
        with pytest.raises(VersionSuperseded, match="x_5 was published"):
            publish_snapshot(catalog(spark, [("3", 3, "c")]), scratch, "x", version, keep=None, parent=1)
    with pytest.raises(ValueError, match="does not come after"):
        publish_snapshot(catalog(spark, [("3", 3, "c")]), scratch, "x", 3, keep=None, parent=5)
    assert triples(read_version(spark, scratch, "x")) == [("2", 2, "b")]


def test_a_job_stopped_between_claim_and_marker_is_completed(spark, scratch, monkeypatch):
    publish_snapshot(catalog(spark, [("1", 1, "a")]), scratch, "x", 1, keep=None)
    commit = fs.commit_text

    def stopped(session, path, text):
        if path.endswith("x_2/_SUCCESS"):
            raise RuntimeError("stopped")
        commit(session, path, text)

    with monkeypatch.context() as patch:
        patch.setattr(fs, "commit_text", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            publish_snapshot(catalog(spark, [("2", 2, "b")]), scratch, "x", 2, keep=None, parent=1)
    assert triples(read_version(spark, scratch, "x")) == [("1", 1, "a")]
    with pytest.raises(VersionSuperseded, match="x_2 was published"):
        publish_snapshot(catalog(spark, [("3", 3, "c")]), scratch, "x", 3, keep=None, parent=1)
    assert triples(read_version(spark, scratch, "x")) == [("2", 2, "b")]


def test_two_deltas_applied_to_one_version_are_both_kept(spark, scratch, monkeypatch):
    """The second job publishes while the first one merges."""
    from snapcat.plans import jobs
    from tests.test_streaming import record

    def delta(code, name):
        return jobs.staged_rows(spark.createDataFrame([(record(code, 2, name),)], "record string"), 0)

    publish_snapshot(catalog(spark, [("1", 1, "a")]), scratch, "chocolates", 1, keep=None)
    publish, others = jobs.publish_snapshot, [3]

    def late(*args, **kwargs):
        if others:
            jobs.run_apply(spark, delta("2", "second"), scratch, others.pop(), keep=None)
        return publish(*args, **kwargs)

    monkeypatch.setattr(jobs, "publish_snapshot", late)
    _, counts = jobs.run_apply(spark, delta("7", "first"), scratch, 9, keep=None)
    assert (counts.rows_before, counts.inserted, counts.rows_after) == (2, 1, 3)
    assert [(c, n) for c, _, n in triples(read_version(spark, scratch, "chocolates"))] == [("1", "a"), ("2", "second"), ("7", "first")]
