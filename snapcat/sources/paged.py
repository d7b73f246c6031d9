"""A paged search service, read by executors.

Page 1 of a search tells its result count.  The pages that the count requires (``ceil(count / page_size)``, never the
reported ``page_count``) are then spread over tasks.  Each request is retried a bounded number of times with backoff,
and each task keeps to a request rate.

``fetch_runs`` takes many searches and returns a page that stays unanswered as such, so the landing step can refuse the whole
run.  ``spark.read.format("paged_search")`` (after ``register_paged_search``) reads one search as a table, whose filters on
category and country are sent to the service; there an unanswered page is an error.
"""

from __future__ import annotations

import json
import math
import sys
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, InputPartition

from snapcat.sinks import fs

# The functions below run on executors; shipping this module's code with the tasks means executors need no installed
# package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = "run_id bigint, page bigint, answered boolean, attempts int, status_code int, body string"


class HttpTransport:
    """GET ``endpoint`` with the search parameters and the page number; gives status and body."""

    def __init__(self, options: dict):
        self.endpoint = options["endpoint"]
        self.params = {k[len("param."):]: v for k, v in options.items() if k.startswith("param.")}
        self.timeout = float(options.get("timeout", "30"))

    def fetch(self, run_id: int, page: int, attempt: int, params: dict) -> tuple[int, str | None]:
        import urllib.error
        import urllib.parse
        import urllib.request

        query = urllib.parse.urlencode({**self.params, **params, "page": page})
        try:
            with urllib.request.urlopen(f"{self.endpoint}?{query}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None
        except OSError:
            return 0, None


def _answered(status: int, body: str | None) -> bool:
    if status != 200 or body is None:
        return False
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


@dataclass(frozen=True)
class Answer:
    """What a page gave after all attempts; without an answer, ``body`` is None."""

    attempts: int
    status: int
    body: str | None


class PageFetcher:
    """Asks a service for pages, each a bounded number of times with backoff, at a bounded request rate."""

    def __init__(self, options: dict, transport_class=HttpTransport):
        self.transport = transport_class(options)
        self.retries = int(options.get("max_retries", "3"))
        self.rate = float(options.get("requests_per_second", "2"))
        self.backoff = float(options.get("backoff_seconds", "1"))

    def fetch(self, run_id: int, page: int, params: dict) -> Answer:
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(min(self.backoff * 2 ** (attempt - 1), 30))
            started = time.monotonic()
            status, body = self.transport.fetch(run_id, page, attempt, params)
            if self.rate > 0:
                time.sleep(max(0.0, 1 / self.rate - (time.monotonic() - started)))
            if _answered(status, body):
                return Answer(attempt + 1, status, body)
        return Answer(self.retries + 1, status, None)


def pages_needed(body: str) -> int:
    """Pages that the result count of a first page requires.

    A service that does not tell its page size has filled page 1, unless that holds all results.  Without a count, or
    with results but neither a page size nor products, the number of pages is unknown, which is an error.
    """
    first = json.loads(body)

    def number(key: str) -> int:
        try:
            return int(first.get(key))
        except (TypeError, ValueError):
            return -1

    count, size = number("count"), number("page_size")
    if count == 0:
        return 1
    if size <= 0:
        size = len(first.get("products") or [])
    if count < 0 or size == 0:
        raise ValueError("the search service told neither how many results nor how many pages there are")
    return math.ceil(count / size)


def _fetch_batches(options: dict, transport_class):
    """mapInPandas body: fetch every requested (run, page); page 1 also tells how many pages its run needs."""
    def run(batches):
        import pandas as pd

        fetcher = PageFetcher(options, transport_class)
        for batch in batches:
            out = []
            for rec in batch.itertuples(index=False):
                got = fetcher.fetch(int(rec.run_id), int(rec.page),
                                    {"categories_tags": rec.category_tag, "countries_tags": rec.country_tag})
                needed = pages_needed(got.body) if rec.page == 1 and got.body is not None else 1
                out.append((int(rec.run_id), int(rec.page), got.body is not None, got.attempts, int(got.status), got.body, needed))
            yield pd.DataFrame(out, columns=["run_id", "page", "answered", "attempts", "status_code", "body", "needed"])

    return run


def fetch_runs(searches: DataFrame, options: dict, parallelism: int = 8, transport=HttpTransport) -> DataFrame:
    """Fetch every page of many searches, distributed over executors, each page once.

    ``searches`` holds one row per run: (run_id, category_tag, country_tag).
    Page 1 of every run is fetched and kept first, as it tells the result count; the other
    pages are then spread over ``parallelism`` tasks.  The service sees at most
    ``parallelism * requests_per_second`` requests a second, retries included.  No
    page list or response passes through the driver.
    """
    fs.scratch_root(searches.sparkSession)
    fetch = _fetch_batches({k: str(v) for k, v in options.items()}, transport)

    def fetched(pages: DataFrame) -> DataFrame:
        return (pages.select("run_id", F.col("page").cast("bigint").alias("page"), "category_tag", "country_tag")
                .repartition(parallelism).mapInPandas(fetch, f"{PAGE_SCHEMA}, needed bigint").checkpoint(eager=True))

    first = fetched(searches.withColumn("page", F.lit(1)))
    others = searches.join(first.filter("needed >= 2").select("run_id", "needed"), "run_id").withColumn(
        "page", F.explode(F.sequence(F.lit(2).cast("bigint"), F.col("needed"))))
    return first.unionByName(fetched(others)).drop("needed")


#: Columns that the service filters by, with the request parameters that do so.
SEARCH_PARAMETERS = {"category_tag": "categories_tags", "country_tag": "countries_tags"}


@dataclass
class PageRange(InputPartition):
    """Pages ``first`` to before ``end`` of a search, or the body of page 1, which was needed to plan the others."""

    first: int
    end: int
    body: str | None = None


class PagedSearchReader(DataSourceReader):
    """Reads one search, a range of pages in each task."""

    def __init__(self, options: dict, transport_class):
        self.options = options
        self.transport_class = transport_class
        self.params: dict[str, str] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Send equality on a category or country to the service; Spark applies all other filters."""
        for f in filters:
            name = f.attribute[0] if isinstance(f, EqualTo) and len(f.attribute) == 1 else None
            if name in SEARCH_PARAMETERS and SEARCH_PARAMETERS[name] not in self.params:
                self.params[SEARCH_PARAMETERS[name]] = f.value
            else:
                yield f

    def _body(self, fetcher: PageFetcher, page: int) -> str:
        got = fetcher.fetch(int(self.options.get("run_id", "1")), page, self.params)
        if got.body is None:
            raise RuntimeError(f"page {page} of the search was not answered in {got.attempts} attempts (status {got.status})")
        return got.body

    def partitions(self) -> list[PageRange]:
        body = self._body(PageFetcher(self.options, self.transport_class), 1)
        step, end = int(self.options.get("pages_per_task", "20")), pages_needed(body) + 1
        return [PageRange(1, 2, body), *(PageRange(at, min(at + step, end)) for at in range(2, end, step))]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        tags = [self.params.get(name) or self.options.get(f"param.{name}") for name in SEARCH_PARAMETERS.values()]
        fetcher = PageFetcher(self.options, self.transport_class)
        for page in range(partition.first, partition.end):
            yield (*tags, page, partition.body or self._body(fetcher, page))


class PagedSearch(DataSource):
    """A search as a table of its pages: the category and country asked for, the page number and the response.

    Options are those of ``fetch_runs`` (``endpoint``, ``param.*``, ``max_retries``, ``requests_per_second``, ``backoff_seconds``), and
    ``pages_per_task``.
    """

    transport_class = HttpTransport

    @classmethod
    def name(cls) -> str:
        return "paged_search"

    def schema(self) -> str:
        return "category_tag string, country_tag string, page bigint, body string"

    def reader(self, schema) -> PagedSearchReader:
        return PagedSearchReader(dict(self.options), self.transport_class)


def register_paged_search(spark: SparkSession, source: type[PagedSearch] = PagedSearch) -> None:
    """Make the format available to a session, with its filters sent to the service."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(source)
