"""Physical plans: no Python in the hot path, no shuffle where none is needed, filters reach the scan."""

from __future__ import annotations

import re

import pytest

from snapcat.plans import analytics, inputs, jobs, merges, reads, reports
from snapcat.sources.tables import table
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reads.flatten_records, merges.upsert, merges.merge_report, jobs.refresh_catalog,
                                 analytics.nutrition_by_brand, reports.snapshot_diff, reports.late_record_report])
def test_no_python_evaluation(spark, job):
    text = plan(job(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_bootstrap_cut_is_one_narrow_stage(spark):
    text = plan(jobs.bootstrap_rows(inputs.raw_dump(spark, data_dir("sf0.01"))))
    assert "Exchange" not in text


def test_snapshot_read_pushes_directory_filter_to_the_scan(spark):
    text = reads.read_snapshot(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(snapshot), EqualTo(snapshot," in text


def test_rank_within_brand_limits_groups_before_the_shuffle(spark):
    text = plan(analytics.rank_within_brand(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text


def test_refresh_does_not_shuffle_the_catalog_for_the_anti_join(spark):
    base, w = inputs.current_with_watermark(spark, data_dir("sf0.01"))
    delta = jobs.staged_rows(inputs.landed(spark, data_dir("sf0.01")), w)
    text = plan(jobs.applied_rows(base, delta, winners=jobs.materialized_winners(delta)))
    assert re.search(r"BroadcastHashJoin \[code#\d+\], \[code#\d+\], LeftAnti, BuildRight", text)


def test_records_are_parsed_once_even_under_filters(spark):
    # The strict parse shows as parseJson once the plan is optimized.
    text = reads.changed_since(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("parseJson") == 1
    staged = jobs.staged_rows(table(spark, data_dir("sf0.01"), "landed_records"), 0)
    text = jobs.refresh_winners(staged)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("parseJson") == 1 and text.count("variant_get") == 1 and "from_json" not in text
