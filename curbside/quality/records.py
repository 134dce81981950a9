"""Record-level quality checks on landed data: bad records, field profiles, duplicate keys and reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.parsing import strip
from curbside.functions.rules import (
    differing_fields,
    has_bad_borough,
    is_loadable,
    matching_condition_names,
)
from curbside.operators.filters import filter_without_pushdown
from curbside.operators.joins import join_lookup
from curbside.quality.cleaning import (
    GLOBAL_DEDUP_KEYS,
    CHECKED_FIELDS,
    PARSERS,
    PER_RUN_DEDUP_KEYS,
    get_latest_records,
    type_records,
)
from curbside.schema import (
    ARRIVAL_COLUMNS,
    FIELDS,
    KEY,
    NUMBER_FIELDS,
    TEXT_FIELDS,
    TIME_FIELDS,
    VALUE_FIELDS,
)


def find_bad_records(records: DataFrame) -> DataFrame:
    """Return the records that cleaning drops or that fail a check, with their raw values and all ``reasons``.

    ``dropped`` distinguishes the two cases: a record whose only issue is a bad borough is still loaded.
    """
    typed = type_records(records.withColumn("sent", F.struct(*FIELDS)), CHECKED_FIELDS)
    # Only loadable records take part in deduplication, so the others get a null sort key.
    typed = typed.withColumn(
        "place", F.when(is_loadable(), F.struct("page_id", "position"))
    )
    duplicate_keys = (
        typed.groupBy(*PER_RUN_DEDUP_KEYS)
        .agg(F.max("place").alias("kept_place"), F.count("place").alias("copies"))
        .filter("copies > 1")
    )
    drop_rules = {
        "bad_key": F.expr("unique_key IS NULL"),
        "bad_created_date": F.expr("created_date IS NULL"),
        "superseded": F.expr("place < kept_place"),
    }
    flagged = join_lookup(
        typed,
        duplicate_keys,
        PER_RUN_DEDUP_KEYS,
        spread_by="struct(page_id, position)",
        how="left",
    )
    flagged = flagged.withColumn(
        "reasons",
        matching_condition_names({**drop_rules, "bad_borough": has_bad_borough()}),
    )
    is_dropped = F.arrays_overlap("reasons", F.lit(list(drop_rules))).alias("dropped")
    return filter_without_pushdown(flagged, F.size("reasons") > 0).select(
        *ARRIVAL_COLUMNS, "received_at", "reasons", is_dropped, "sent.*"
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the null, blank, padded and unparseable value counts and the maximum length, per run and field."""
    field = F.col("field_name")
    is_unparseable = F.coalesce(
        *[
            F.when(field == name, parse("sent").isNull())
            for name, parse in PARSERS.items()
        ]
    )
    return (
        records.unpivot("run_id", FIELDS, "field_name", "sent")
        .withColumns({"stripped": strip("sent"), "is_lost": is_unparseable})
        .groupBy("run_id", "field_name")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count_if(sent IS NULL) AS null_values"),
            F.expr("count_if(stripped = '') AS blank_values"),
            F.expr("count_if(stripped != '' AND stripped != sent) AS padded_values"),
            F.expr("count_if(stripped != '' AND is_lost) AS unreadable_values"),
            F.expr("max(length(sent)) AS max_length"),
        )
    )


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return the keys received more than once, with their version and conflict counts and ``last_arrival``.

    Aggregates in three stages (by version, run and key) so that no task collects all records of a key; only the
    distinct runs of each version are collected. Versions are compared by SHA-256 digest to avoid shuffling the fields.
    Records with a null ``run_id`` are excluded from the record and run counts, and together add one to their
    key's version count.
    """
    version_stats = (
        filter_without_pushdown(type_records(records, [KEY]), F.col(KEY).isNotNull())
        .transform(type_records, VALUE_FIELDS)
        .select(KEY, *ARRIVAL_COLUMNS, _content_digest().alias("content"))
        .groupBy(KEY, "content")
        .agg(
            F.count("run_id").alias("records"),
            # Wrap run_id in a struct because collect_set drops nulls.
            F.collect_set(F.struct("run_id")).alias("runs"),
            F.max(F.struct(*ARRIVAL_COLUMNS)).alias("last_arrival"),
        )
    )
    # A version counts as a variant in every run it appears in, but toward the key's totals only in its last run.
    run_stats = (
        version_stats.select(KEY, "records", "last_arrival", F.inline("runs"))
        .groupBy(*PER_RUN_DEDUP_KEYS)
        .agg(
            F.expr("count(*) AS variants"),
            F.expr("count_if(run_id <=> last_arrival.run_id) AS versions"),
            F.expr("sum(IF(run_id <=> last_arrival.run_id, records, 0)) AS records"),
            F.expr("max(last_arrival) AS last_arrival"),
        )
    )
    return (
        run_stats.groupBy(KEY)
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("count(run_id) AS runs"),
            F.expr("coalesce(sum(versions + IF(run_id IS NULL, 1, 0)), 0) AS versions"),
            F.expr("count_if(run_id IS NOT NULL AND variants > 1) AS conflicting_runs"),
            F.expr("max(last_arrival) AS last_arrival"),
        )
        .filter("records > 1")
    )


def reconcile(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare the latest landed version of each request with its stored row.

    ``state`` is ``missing``, ``same`` or ``different``; ``different_fields`` is empty unless it is ``different``.
    """
    landed = get_latest_records(records, GLOBAL_DEDUP_KEYS).select(
        KEY, *ARRIVAL_COLUMNS, F.struct(*VALUE_FIELDS).alias("landed")
    )
    stored = requests.select(KEY, F.struct(*VALUE_FIELDS).alias("stored"))
    is_missing = F.col("stored").isNull()
    differences = F.when(is_missing, F.array()).otherwise(
        differing_fields("landed", "stored", VALUE_FIELDS)
    )
    state = (
        F.when(is_missing, "missing")
        .when(F.size("different_fields") == 0, "same")
        .otherwise("different")
    )
    return (
        landed.join(stored, KEY, "left")
        .withColumn("different_fields", differences)
        .select(KEY, *ARRIVAL_COLUMNS, state.alias("state"), "different_fields")
    )


def _content_digest() -> Column:
    """Hash the typed fields, serialized so that two records produce the same JSON if and only if their values match."""
    # By default, to_json truncates timestamps to milliseconds, replaces invalid UTF-8 and distinguishes -0.0 from 0.0.
    time_cols = [F.col(name).cast("string") for name in TIME_FIELDS]
    text_cols = [F.col(name).cast("binary") for name in TEXT_FIELDS]
    number_cols = [F.col(name) + 0.0 for name in NUMBER_FIELDS]
    return F.unhex(
        F.sha2(F.to_json(F.struct(*time_cols, *text_cols, *number_cols)), 256)
    )
