"""Streaming jobs on a made-up landing directory, restarted after every landing."""

from __future__ import annotations

import datetime as dt
import json
import pathlib

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from snapcat.sinks.landing import land_records
from snapcat.sources.snapshots import publish_snapshot, read_version
from snapcat.streaming import landing as stream
from tests.test_merge import catalog, triples

UTC = dt.timezone.utc


def record(code, t, name="Chocolat", **extra):
    """A made-up complete feed record."""
    r = {"code": code, "last_updated_t": t, "product_name": name, "quantity": "100 g", "brands_tags": ["b"],
         "categories": "Chocolates", "categories_tags": ["en:chocolates"], "countries": "France",
         "countries_tags": ["en:france"], "ecoscore_score": 40, "unique_scans_n": 3, "energy-kcal_100g": 500,
         "fat_100g": 30, "saturated-fat_100g": 18, "carbohydrates_100g": 50, "sugars_100g": 40,
         "proteins_100g": 6, "nutrition-score-fr_100g": 20}
    r.update(extra)
    return json.dumps(r)


LANDINGS = [
    (1, dt.datetime(2024, 2, 1, tzinfo=UTC), [record("1", 200_000), record("2", 200_100), record("1", 200_000), "{broken"]),
    (2, dt.datetime(2024, 2, 2, tzinfo=UTC), [record("1", 300_000, "New"), record("3", 10), record("2", 200_100)]),
    (3, dt.datetime(2024, 2, 3, tzinfo=UTC), [record("4", 400_000), record("5", 300_000 - 86_400 - 1)]),
]


def hour_start(t):
    return t - t % 3600


def replay(spark, work, run):
    """Write each landing, then run the job once, so each landing restarts it from its checkpoint."""
    for run_id, at, recs in LANDINGS:
        df = spark.createDataFrame([(run_id, at, r) for r in recs], stream.LANDING_SCHEMA)
        df.write.parquet(f"{work}/landing/{run_id}")
        run(f"{work}/landing")


def test_stage_landing_stages_each_row_once(spark, scratch):
    replay(spark, scratch, lambda landing: stream.stage_landing(spark, landing, f"{scratch}/delta", f"{scratch}/ck", 100_000,
                                                                quarantine_dir=f"{scratch}/q"))
    got = sorted((r.code, r.last_updated_t) for r in stream.read_staged(spark, f"{scratch}/delta").collect())
    assert [r.record for r in spark.read.parquet(f"{scratch}/q").collect()] == ["{broken"]
    assert got == [("1", 200_000), ("1", 200_000), ("1", 300_000), ("2", 200_100), ("2", 200_100), ("4", 400_000), ("5", 213_599)]


def test_dedupe_keeps_first_arrival(spark, scratch):
    replay(spark, scratch, lambda landing: stream.dedupe_landing(spark, landing, f"{scratch}/v", f"{scratch}/ck"))
    got = sorted((r.code, r.last_updated_t, r.first_landed_at.day) for r in stream.read_first_arrivals(spark, f"{scratch}/v").collect())
    assert got == [("1", 200_000, 1), ("1", 300_000, 2), ("2", 200_100, 1), ("3", 10, 2), ("4", 400_000, 3), ("5", 213_599, 3)]


def test_hourly_counts_drop_late_records_once(spark, scratch):
    replay(spark, scratch, lambda landing: stream.change_counts_by_hour(spark, landing, f"{scratch}/h", f"{scratch}/ck"))
    counts = stream.read_change_counts(spark, f"{scratch}/h").select(
        F.unix_seconds("window_start").alias("h"), "records").collect()
    got = sorted((r.h, r.records) for r in counts)
    # Landing 2: watermark 200100 - 86400 drops t=10 and keeps the repeated 200100.
    # Landing 3: watermark 300000 - 86400 = 213600 drops 213599.
    assert got == sorted([(hour_start(200_000), 4), (hour_start(300_000), 1), (hour_start(400_000), 1)])


def test_continuous_refresh_commits_each_batch(spark, scratch):
    root = f"{scratch}/catalog"
    publish_snapshot(catalog(spark, [("1", 100_000, "Old"), ("9", 1, "Kept")]), root, "chocolates", 100_000, keep=None)
    replay(spark, scratch, lambda landing: stream.continuous_refresh(spark, landing, root, f"{scratch}/ck", 100_000, keep=None))
    got = triples(read_version(spark, root, "chocolates"))
    assert got == [("1", 300_000, "New"), ("2", 200_100, "Chocolat"), ("4", 400_000, "Chocolat"),
                   ("5", 213_599, "Chocolat"), ("9", 1, "Kept")]
    versions = sorted(p.name for p in pathlib.Path(root).iterdir())
    assert len(versions) == 4


def test_continuous_refresh_with_two_landings_in_one_trigger(spark, scratch):
    root = f"{scratch}/catalog"
    publish_snapshot(catalog(spark, [("1", 100_000, "Old")]), root, "chocolates", 100_000, keep=None)
    # Made-up landings: the later landing carries an older update time for the same code.
    early = spark.createDataFrame([(1, dt.datetime(2024, 2, 1, tzinfo=UTC), record("1", 300_000, "Early"))],
                                  stream.LANDING_SCHEMA)
    late = spark.createDataFrame([(2, dt.datetime(2024, 2, 2, tzinfo=UTC), record("1", 200_000, "Late"))],
                                 stream.LANDING_SCHEMA)
    early.write.parquet(f"{scratch}/landing/1")
    late.write.parquet(f"{scratch}/landing/2")
    stream.continuous_refresh(spark, f"{scratch}/landing", root, f"{scratch}/ck", 100_000, keep=None)
    assert triples(read_version(spark, root, "chocolates")) == [("1", 200_000, "Late")]


# Made-up ways for the same landings to arrive: each list is one trigger, each entry a landing and the part of its records.
ARRIVALS = {
    "one by one": [[(0, slice(None))], [(1, slice(None))], [(2, slice(None))]],
    "all waiting": [[(0, slice(None)), (1, slice(None)), (2, slice(None))]],
    "one split over two triggers": [[(0, slice(None)), (1, slice(0, 1))], [(1, slice(1, None))], [(2, slice(None))]],
    "the oldest last": [[(1, slice(None))], [(2, slice(None))], [(0, slice(None))]],
}


@pytest.mark.parametrize("arrival", ARRIVALS)
def test_results_do_not_depend_on_how_landings_arrive(spark, scratch, arrival):
    root = f"{scratch}/catalog"
    publish_snapshot(catalog(spark, [("1", 100_000, "Old"), ("9", 1, "Kept")]), root, "chocolates", 100_000, keep=None)
    # The second landing comes half a second after the first and holds an older update of product 2.
    start = dt.datetime(2024, 2, 1, tzinfo=UTC)
    landings = [(start, [record("1", 200_000), record("2", 250_000, "Early")]),
                (start + dt.timedelta(milliseconds=500), [record("2", 200_100, "Late"), record("1", 300_000, "New")]),
                (start + dt.timedelta(days=1), [record("4", 400_000), record("5", 213_599), record("1", 200_000)])]
    for k, trigger in enumerate(ARRIVALS[arrival]):
        for i, part in trigger:
            at, records = landings[i]
            df = spark.createDataFrame([(i, at, r) for r in records[part]], stream.LANDING_SCHEMA)
            df.write.parquet(f"{scratch}/landing/{k}-{i}")
        stream.continuous_refresh(spark, f"{scratch}/landing", root, f"{scratch}/ck1", 100_000, keep=None)
        stream.dedupe_landing(spark, f"{scratch}/landing", f"{scratch}/v", f"{scratch}/ck2")
        stream.change_counts_by_hour(spark, f"{scratch}/landing", f"{scratch}/h", f"{scratch}/ck3")
    assert triples(read_version(spark, root, "chocolates")) == [
        ("1", 200_000, "Chocolat"), ("2", 200_100, "Late"), ("4", 400_000, "Chocolat"), ("5", 213_599, "Chocolat"),
        ("9", 1, "Kept")]
    first = {(r.code, r.last_updated_t): r.first_landed_at.microsecond
             for r in stream.read_first_arrivals(spark, f"{scratch}/v").collect()}
    assert first == {("1", 200_000): 0, ("2", 250_000): 0, ("2", 200_100): 500_000, ("1", 300_000): 500_000,
                     ("4", 400_000): 0, ("5", 213_599): 0}
    hours = stream.read_change_counts(spark, f"{scratch}/h").select(F.unix_seconds("window_start").alias("h"), "records")
    # The last landing's watermark is 300000 - 86400 = 213600, which drops 213599 and the repeated 200000.
    assert sorted(map(tuple, hours.collect())) == [(198_000, 2), (hour_start(250_000), 1), (hour_start(300_000), 1),
                                                   (hour_start(400_000), 1)]


def test_streams_read_what_the_landing_writer_writes(spark, scratch):
    landed = spark.createDataFrame([(1, record("1", 200_000)), (1, record("2", 200_100))], "run_id bigint, record string")
    land_records(landed, f"{scratch}/landing")
    stream.stage_landing(spark, f"{scratch}/landing", f"{scratch}/delta", f"{scratch}/ck", 0, layout="runs")
    assert sorted(r.code for r in stream.read_staged(spark, f"{scratch}/delta").collect()) == ["1", "2"]
    stream.dedupe_landing(spark, f"{scratch}/landing", f"{scratch}/v", f"{scratch}/ck2", layout="runs")
    assert len({r.first_landed_at for r in stream.read_first_arrivals(spark, f"{scratch}/v").collect()}) == 1


def test_what_other_jobs_published_between_batches_stays(spark, scratch):
    root = f"{scratch}/catalog"
    publish_snapshot(catalog(spark, [("9", 1, "Kept")]), root, "chocolates", 100_000, keep=None)

    def land(day, *records):
        at = dt.datetime(2024, 2, day, tzinfo=UTC)
        rows = spark.createDataFrame([(day, at, r) for r in records], stream.LANDING_SCHEMA)
        rows.write.parquet(f"{scratch}/landing/{day}")
        stream.continuous_refresh(spark, f"{scratch}/landing", root, f"{scratch}/ck", 100_000, keep=None,
                                  quarantine_dir=f"{scratch}/q")

    land(2, record("1", 300_000), record("2", 300_000), record("3", 300_000), "{broken")
    # Made up: another job removes product 1 and edits product 2.
    others = catalog(spark, [("2", 500_000, "Edited"), ("3", 300_000, "Chocolat"), ("9", 1, "Kept")])
    publish_snapshot(others, root, "chocolates", 1_706_900_000, keep=None)
    # The next landing repeats an older state of products 1 and 2, late, and changes product 3.
    land(1, record("1", 300_000), record("2", 200_000))
    land(3, record("3", 400_000, "New"), "[1]")
    assert triples(read_version(spark, root, "chocolates")) == [("2", 500_000, "Edited"), ("3", 400_000, "New"), ("9", 1, "Kept")]
    assert not (pathlib.Path(scratch) / "ck" / "winners").exists()
    assert sorted(r.record for r in spark.read.parquet(f"{scratch}/q").collect()) == ["[1]", "{broken"]
    land(4, record("1", 600_000, "Back"))
    assert ("1", 600_000, "Back") in triples(read_version(spark, root, "chocolates"))


@pytest.mark.parametrize("committed", [False, True])
def test_a_batch_stopped_around_its_commit_is_applied_once(spark, scratch, monkeypatch, committed):
    root = f"{scratch}/catalog"
    publish_snapshot(catalog(spark, [("1", 100_000, "Old")]), root, "chocolates", 100_000, keep=None)

    def stopped(*args, **kwargs):
        if committed:
            publish_snapshot(*args, **kwargs)
        raise RuntimeError("stopped")

    landed = spark.createDataFrame([(1, dt.datetime(2024, 2, 1, tzinfo=UTC), record("1", 300_000, "New"))], stream.LANDING_SCHEMA)
    landed.write.parquet(f"{scratch}/landing/1")
    with monkeypatch.context() as patch:
        patch.setattr(stream, "publish_snapshot", stopped)
        with pytest.raises(StreamingQueryException):
            stream.continuous_refresh(spark, f"{scratch}/landing", root, f"{scratch}/ck", 100_000, keep=None)
    stream.continuous_refresh(spark, f"{scratch}/landing", root, f"{scratch}/ck", 100_000, keep=None)
    assert triples(read_version(spark, root, "chocolates")) == [("1", 300_000, "New")]
    assert len(list(pathlib.Path(root).iterdir())) == 2
