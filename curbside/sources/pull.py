"""Incremental pulls from a table of source records."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.parsing import parse_time
from curbside.functions.times import (
    as_utc,
    date_literal,
    subtract_clamped,
    period_number,
    period_start,
    time_literal,
)
from curbside.operators.filters import filter_without_pushdown
from curbside.operators.ordering import add_global_row_number, running_total
from curbside.operators.packing import pack_in_order
from curbside.storage.scratch import cached

# The source's pagination limits per run.
PAGE_SIZE = 50_000
MAX_PAGES = 5


def pull_after(
    source: DataFrame,
    cursor: datetime | None,
    row_limit: int | None = None,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Return records created strictly after the cursor, with the parsed creation time as ``created_at``.

    ``row_limit`` selects the oldest records but never splits a second: cursors have second precision, so
    any records left in that second would be skipped permanently. ``lookback`` also includes records from
    that interval before the cursor. When it is set, even to zero, previously pulled records (including the
    rest of the cursor's second) do not count towards the limit; otherwise the cursor might never advance.
    """
    last_second = None
    if row_limit is not None:
        seen_until = (
            cursor.replace(microsecond=999_999)
            if cursor and lookback is not None
            else cursor
        )
        counts_per_second = (
            _filter_created_between(source, seen_until)
            .groupBy(period_number("created_at").alias("second"))
            .count()
        )
        limit_reached_df = running_total(
            counts_per_second, [], "second", "count"
        ).filter(F.col("running_total") >= row_limit)
        last_second = limit_reached_df.agg(period_start("min(second)")).first()[0]
    return _filter_created_between(
        source,
        cursor and subtract_clamped(cursor, lookback or timedelta(0)),
        last_second,
    )


def pull_pages(
    source: DataFrame,
    cursor: datetime | None,
    page_size: int = PAGE_SIZE,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Run one row-limited pull, oldest first, adding each record's ``position`` and ``page_number``."""
    with cached(pull_after(source, cursor, page_size * max_pages)) as pulled_df:
        numbered_df = add_global_row_number(pulled_df, ["created_at", "record_id"])
    return numbered_df.withColumn(
        "page_number", F.expr(f"CAST((position - 1) DIV {page_size} + 1 AS INT)")
    )


def plan_catch_up(history: DataFrame, row_limits: Sequence[int]) -> DataFrame:
    """Plan a backfill as a sequence of contiguous row-limited pulls, producing one plan per limit."""
    counts_per_second = history.groupBy(
        period_number("created_date").alias("position")
    ).agg(F.count("*").alias("weight"))
    return pack_in_order(counts_per_second, row_limits).select(
        F.col("pack_limit").cast("int").alias("row_limit"),
        F.col("pack").alias("pull_number"),
        period_start("first").alias("first_second"),
        period_start("last").alias("last_second"),
        F.col("weight").alias("requests"),
    )


def _filter_created_between(
    source: DataFrame, after: datetime | None, last_second: datetime | None = None
) -> DataFrame:
    """Keep records with a valid ``created_at`` in (``after``, end of ``last_second``]; both bounds are optional."""
    created_at = F.col("created_at")
    in_range = created_at > time_literal(after) if after else created_at.isNotNull()
    if last_second:
        in_range &= created_at < time_literal(last_second) + timedelta(seconds=1)
    candidates = source.filter(_pushdown_filter_after(after)) if after else source
    return filter_without_pushdown(
        candidates.withColumn("created_at", parse_time("created_date")), in_range
    )


def _pushdown_filter_after(timestamp: datetime) -> Column:
    """Build a predicate on the raw string that can be pushed down to Parquet, to avoid parsing old records.

    Time zone offsets are less than a day, so a string dated earlier than the day before ``timestamp`` is too old.
    """
    previous_day = F.date_sub(date_literal(as_utc(timestamp).date()), 1).cast("string")
    return (F.col("created_date") >= previous_day) | (F.col("created_date") < "0")
