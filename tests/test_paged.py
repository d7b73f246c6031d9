"""The paged search on made-up responses: retries, derived page count, one request per page, refusal of runs."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from snapcat.plans.live import land_complete
from snapcat.sources.paged import fetch_runs, register_paged_search
from tests.recorded import RecordedSearch, RecordedTransport


def body(page, n, count=5, size=2, page_count=1):
    products = [{"code": f"{page}{i}", "last_updated_t": 100 + i} for i in range(n)]
    return json.dumps({"count": count, "page": page, "page_count": page_count, "page_size": size,
                       "products": products, "skip": 0})


def options(log, retries=1):
    return {"log": json.dumps(log), "asked": tempfile.mkdtemp(prefix="snapcat-test-"), "max_retries": retries,
            "requests_per_second": 0, "backoff_seconds": 0}


def searches(spark, *runs):
    return spark.createDataFrame([(r, "en:chocolates", "en:france") for r in runs],
                                 "run_id bigint, category_tag string, country_tag string")


def test_pages_follow_from_the_count_and_are_asked_for_once(spark):
    # page_count says 1 but count / page_size needs 3; page 2 of run 1 fails once, that of run 2 always.
    opts = options([(1, 1, 200, body(1, 2)), (1, 2, 429, None), (1, 2, 200, body(2, 2)), (1, 3, 200, body(3, 1)),
                    (2, 1, 200, body(1, 2, count=4)), (2, 2, 503, None)])
    pages = fetch_runs(searches(spark, 1, 2, 3), opts, parallelism=3, transport=RecordedTransport)
    got = sorted((r.run_id, r.page, r.answered, r.attempts) for r in pages.collect())
    assert got == [(1, 1, True, 1), (1, 2, True, 2), (1, 3, True, 1), (2, 1, True, 1), (2, 2, False, 2), (3, 1, False, 2)]
    assert sorted(r.code for r in land_complete(pages).collect()) == ["10", "11", "20", "21", "30"]
    asked = sorted(name.rsplit("-", 1)[0] for name in os.listdir(opts["asked"]))
    assert asked == ["1-1-0", "1-2-0", "1-2-1", "1-3-0", "2-1-0", "2-2-0", "2-2-1", "3-1-0", "3-1-1"]


def test_a_missing_page_size_is_that_of_the_first_page(spark):
    opts = options([(1, p, 200, body(p, n, size=None)) for p, n in [(1, 2), (2, 2), (3, 1)]])
    assert fetch_runs(searches(spark, 1), opts, transport=RecordedTransport).count() == 3


def test_an_unknown_number_of_pages_is_an_error(spark):
    with pytest.raises(PySparkException, match="told neither"):
        fetch_runs(searches(spark, 1), options([(1, 1, 200, body(1, 2, count=None))]), transport=RecordedTransport)


def read_search(spark, log, **more):
    register_paged_search(spark, RecordedSearch)
    opts = options(log) | more
    return spark.read.format("recorded_search").options(**opts).load(), opts["asked"]


def test_a_search_reads_as_a_table_of_pages(spark):
    log = [(1, p, 200, body(p, 2, count=9)) for p in range(1, 5)] + [(1, 5, 503, None), (1, 5, 200, body(5, 1, count=9))]
    pages, asked = read_search(spark, log, pages_per_task=2)
    got = pages.select("page", "body").collect()
    assert sorted(map(tuple, got)) == [(p, body(p, 2 if p < 5 else 1, count=9)) for p in range(1, 6)]
    requests = sorted(name.rsplit("-", 1)[0] for name in os.listdir(asked))
    assert requests == ["1-1-0", "1-2-0", "1-3-0", "1-4-0", "1-5-0", "1-5-1"]


def test_filters_of_a_search_become_request_parameters(spark):
    pages, asked = read_search(spark, [(1, p, 200, body(p, 2, count=4)) for p in (1, 2)])
    found = pages.where("category_tag = 'en:chocolates' and country_tag = 'en:france' and page > 1")
    assert [r[:3] for r in found.collect()] == [("en:chocolates", "en:france", 2)]
    sent = []
    for name in os.listdir(asked):
        with open(os.path.join(asked, name), encoding="utf-8") as request:
            sent.append(json.load(request))
    assert sent and all(p == {"categories_tags": "en:chocolates", "countries_tags": "en:france"} for p in sent)


def test_a_page_that_stays_unanswered_fails_the_read(spark):
    pages, _ = read_search(spark, [(1, 1, 200, body(1, 2, count=4)), (1, 2, 503, None)])
    with pytest.raises(PySparkException, match="page 2 of the search was not answered in 2 attempts"):
        pages.collect()
