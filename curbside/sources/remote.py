"""Fetch a run's pages from the source's query endpoint.

Pages are fetched on executors and materialized before use, so no single machine holds them all and a
downstream failure does not trigger a refetch. A failed request fails its task, which Spark retries.
"""

import json
import sys
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.parsing import parse_time
from curbside.functions.times import as_utc, subtract_clamped, time_literal
from curbside.schema import FIELDS
from curbside.sources.page_audit import describe_pages
from curbside.sources.pages import explode_records
from curbside.sources.pull import MAX_PAGES, PAGE_SIZE
from curbside.storage.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PageRequest:
    """A request for one page (1-based) of records created after a UTC time, with an optional inclusive upper bound."""

    after: datetime
    number: int
    size: int
    until: datetime | None = None

    def query(self) -> str:
        """Build the page's query, using the key as a tiebreaker so that pages have no overlaps or gaps."""
        upper_bound = (
            f" AND created_date <= '{_format_source_time(self.until)}'"
            if self.until
            else ""
        )
        return (
            f"SELECT {', '.join(FIELDS)} WHERE created_date > '{_format_source_time(self.after)}'{upper_bound} "
            f"ORDER BY created_date ASC, unique_key ASC LIMIT {self.size} OFFSET {(self.number - 1) * self.size}"
        )


# A callable that returns the response body for a page request. It runs on executors.
PageSource = Callable[[PageRequest], str]


@dataclass(frozen=True)
class Endpoint:
    """An HTTP page source that POSTs the query as JSON and returns the response body."""

    url: str
    token: str | None = field(default=None, repr=False)
    timeout_seconds: int = 60

    def __call__(self, page: PageRequest) -> str:
        request = urllib.request.Request(
            self.url, json.dumps({"query": page.query()}).encode(), method="POST"
        )
        request.add_header("Content-Type", "application/json")
        if self.token:
            request.add_unredirected_header("X-App-Token", self.token)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return response.read().decode("utf-8-sig")


@dataclass(frozen=True)
class FetchResult:
    """The pages of one pull. ``complete`` is false if a malformed page ended it early, possibly mid-second."""

    pages: DataFrame
    complete: bool


def fetch_pages(
    spark: SparkSession,
    source: PageSource,
    run_id: int,
    now: datetime,
    cursor: datetime,
    page_size: int = PAGE_SIZE,
    max_pages: int = MAX_PAGES,
    lookback: timedelta = timedelta(0),
) -> FetchResult:
    """Fetch pages after the cursor, oldest first, through the first partial page. Page IDs start at 1.

    ``max_pages`` applies to new records only. The lookback window and the rest of the second in which the
    limit is reached are also fetched in full. A pull therefore never splits a second, and always advances
    past the cursor's second if the source has later records.
    """
    if min(page_size, max_pages) < 1:
        raise ValueError("page_size and max_pages must be at least 1.")
    fetcher = _PageFetcher(spark, source, run_id, now)
    cursor = as_utc(cursor)
    if lookback:
        fetcher.fetch(
            PageRequest(subtract_clamped(cursor, lookback), 1, page_size, until=cursor)
        )
    # A second pass is needed if already-pulled records in the cursor's second exhaust the limit.
    for after in (cursor, _end_of_second(cursor)):
        first_request = PageRequest(after, 1, page_size)
        if not fetcher.fetch(first_request, max_pages):
            break
        until = _end_of_second(fetcher.newest(cursor))
        fetcher.fetch(replace(first_request, number=max_pages + 1, until=until))
        if until > _end_of_second(cursor) or not fetcher.complete:
            break
    return FetchResult(fetcher.pages(), fetcher.complete)


@dataclass
class _PageFetcher:
    """Fetches and accumulates the pages of one run."""

    spark: SparkSession
    source: PageSource
    run_id: int
    now: datetime
    waves: list[DataFrame] = field(default_factory=list)
    last_id: int = 0
    complete: bool = True

    def pages(self) -> DataFrame:
        run_id = F.lit(self.run_id).cast("bigint")
        fetched_at = time_literal(self.now)
        bodies = reduce(DataFrame.union, self.waves)
        return bodies.select(
            "page_id", run_id.alias("run_id"), fetched_at.alias("fetched_at"), "body"
        )

    def newest(self, lower_bound: datetime) -> datetime:
        max_created_at = F.greatest(
            F.max(parse_time("created_date")), time_literal(lower_bound)
        )
        return explode_records(self.pages()).agg(max_created_at).first()[0]

    def fetch(self, first_request: PageRequest, limit: int = sys.maxsize) -> bool:
        """Fetch from ``first_request`` through the first partial page; return whether the limit was reached first.

        Requests are sent in batches that double in size. A typical day needs one request, while a long
        backfill runs in parallel and requests at most twice as many pages as it needs.
        """
        num_fetched = 0
        while num_fetched < limit:
            page_ids = range(
                self.last_id + 1,
                self.last_id + 1 + min(num_fetched + 1, limit - num_fetched),
            )
            batch_df = materialize(
                _request_pages(
                    self.spark,
                    self.source,
                    replace(first_request, number=first_request.number + num_fetched),
                    page_ids,
                )
            )
            page_stats = describe_pages(batch_df).select("page_id", "shape", "records")
            partial_page = (
                page_stats.filter(F.col("records") < first_request.size)
                .orderBy("page_id")
                .first()
            )
            self.last_id = partial_page.page_id if partial_page else page_ids[-1]
            self.waves.append(batch_df.filter(F.col("page_id") <= self.last_id))
            if partial_page:
                self.complete &= partial_page.shape not in ("invalid", "no_list")
                return False
            num_fetched += len(page_ids)
        return True


def _end_of_second(timestamp: datetime) -> datetime:
    """Return the last millisecond of the timestamp's second, as the source has millisecond precision."""
    return timestamp.replace(microsecond=999_000)


def _format_source_time(timestamp: datetime) -> str:
    return timestamp.isoformat(
        timespec="milliseconds" if timestamp.microsecond else "seconds"
    )


def _request_pages(
    spark: SparkSession, source: PageSource, first_request: PageRequest, page_ids: range
) -> DataFrame:
    """Fetch the bodies of consecutive pages, one task per page, and assign them the given IDs."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_id in batch["id"].to_pylist():
                body = source(
                    replace(
                        first_request,
                        number=first_request.number + page_id - page_ids.start,
                    )
                )
                yield pa.record_batch(
                    {"page_id": [page_id], "body": pa.array([body], pa.string())}
                )

    page_ids_df = spark.range(
        page_ids.start, page_ids.stop, numPartitions=len(page_ids)
    )
    return page_ids_df.mapInArrow(fetch_partition, "page_id bigint, body string")
