"""Change data capture: compare each staged row with the version it replaces.

The stored table and the staged batches together hold every version of a request. Each version has its
fields in a ``content`` struct, plus a ``run_id`` that is null for the stored row. Rows are deduplicated
before the shuffle, leaving at most one row per key and run, so window partitions stay small.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbside.functions.rules import differing_fields, matching_condition_names
from curbside.functions.times import time_literal
from curbside.operators.joins import broadcast_if_small
from curbside.operators.ordering import keep_latest_per_key
from curbside.schema import FIELDS, KEY, VALUE_FIELDS
from curbside.storage.scratch import materialize_with_metrics


def content_struct(fields: Sequence[str] = VALUE_FIELDS) -> Column:
    """Pack the given fields into a struct. In struct comparisons, null equals null and NaN equals NaN."""
    return F.expr(f"struct({', '.join(fields)}) AS content")


def get_matching_stored_rows(staged: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the stored requests whose key also appears in the staged batches."""
    return requests.join(staged.select(KEY).distinct(), KEY, "left_semi")


def with_previous_content(
    requests: DataFrame, staged: DataFrame, fields: Sequence[str] = VALUE_FIELDS
) -> DataFrame:
    """Return one row per staged run and key, with its ``content``, ``copies`` count and ``previous`` content if any."""
    return (
        staged.groupBy(KEY, "run_id", *fields)
        .agg(F.count("*").alias("copies"))
        .unionByName(
            get_matching_stored_rows(staged, requests).select(KEY, *fields),
            allowMissingColumns=True,
        )
        .select(KEY, "run_id", "copies", content_struct(fields))
        .withColumn("previous", F.lag("content").over(_run_order_window()))
        .filter("run_id IS NOT NULL")
    )


def count_changes(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Count each run's upserted rows, broken down into inserted, updated and unchanged rows."""
    return (
        with_previous_content(requests, staged)
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS upserted_rows"),
            F.expr("count_if(previous IS NULL) AS inserted_rows"),
            F.expr("count_if(content != previous) AS updated_rows"),
            F.expr("count_if(content = previous) AS unchanged_rows"),
            F.expr(
                "count_if(to_date(content.created_date) != to_date(previous.created_date)) AS moved_rows"
            ),
            F.expr("sum(copies - 1) AS repeated_rows"),
        )
    )


def change_feed(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each run's inserts and updates, excluding no-ops, with the fields they changed or set to null."""
    is_erased = {
        name: F.expr(f"content.{name} IS NULL AND previous.{name} IS NOT NULL")
        for name in sorted(VALUE_FIELDS)
    }
    return (
        with_previous_content(requests, staged)
        .filter("NOT content <=> previous")
        .select(
            "run_id",
            KEY,
            F.expr("IF(previous IS NULL, 'insert', 'update') AS change_type"),
            differing_fields("content", "previous", VALUE_FIELDS).alias(
                "changed_fields"
            ),
            matching_condition_names(is_erased).alias("erased_fields"),
        )
    )


def build_version_history(requests: DataFrame, staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every request; unchanged rows do not create a new version.

    Only staged keys go through the window. All other stored rows pass through as version 1.
    """
    window = _run_order_window()
    staged_keys, metrics = materialize_with_metrics(staged.select(KEY).distinct())
    staged_keys = broadcast_if_small(staged_keys, metrics["rows"])
    stored = requests.selectExpr(*FIELDS, "loaded_at AS valid_from")
    return (
        staged.selectExpr(*FIELDS, "run_id", "staged_at AS valid_from")
        .distinct()
        .unionByName(
            stored.join(staged_keys, KEY, "left_semi"), allowMissingColumns=True
        )
        .select(KEY, "run_id", "valid_from", content_struct())
        .withColumn("previous", F.lag("content").over(window))
        .filter("NOT content <=> previous")
        .select(
            KEY,
            F.row_number().over(window).alias("version"),
            "content.*",
            "run_id",
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
        )
        .unionByName(
            stored.join(staged_keys, KEY, "left_anti").withColumn("version", F.lit(1)),
            allowMissingColumns=True,
        )
    )


def table_as_of(requests: DataFrame, staged: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the table, with the ``run_id`` that each row came from."""
    loaded = requests.filter(F.col("loaded_at") <= time_literal(as_of)).select(*FIELDS)
    upserted = staged.filter(F.col("staged_at") <= time_literal(as_of)).select(
        *FIELDS, "run_id"
    )
    unchanged = loaded.join(upserted.select(KEY).distinct(), KEY, "left_anti")
    return unchanged.unionByName(
        keep_latest_per_key(upserted, [KEY], ["run_id"]), allowMissingColumns=True
    )


def _run_order_window() -> WindowSpec:
    return Window.partitionBy(KEY).orderBy(F.asc_nulls_first("run_id"))
