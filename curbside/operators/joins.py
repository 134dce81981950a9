"""Skew-tolerant joins using size-checked broadcasts and hot key salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.storage.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_BYTES_CONF = "spark.curbside.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# A key with more rows than this is salted into buckets of about this size.
ROWS_PER_SALT = 100_000
# Salt at most this many of the most frequent keys; any remaining key holds a tiny share of the rows.
MAX_HOT_KEYS = 100_000

# Estimated size of one value in a hash table, excluding string contents.
_BYTES_PER_VALUE = 16


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, values: int, text_bytes: int = 0) -> bool:
    """Return whether ``values`` values plus ``text_bytes`` of string data fit the session's broadcast limit."""
    return values * _BYTES_PER_VALUE + text_bytes <= get_broadcast_limit(spark)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to a DataFrame of fixed-width columns if it fits, given an upper bound on its row count."""
    return (
        F.broadcast(df)
        if fits_broadcast(df.sparkSession, rows * len(df.columns))
        else df
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the given keys with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup table with a few rows per key.

    The lookup is materialized once and broadcast if it is small enough. Otherwise both sides are shuffled,
    with hot keys salted by a hash of ``spread_by``, which is deterministic across task retries.
    """
    length_exprs = [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in lookup.dtypes
        if dtype in ("string", "binary")
    ]
    text_bytes = F.expr(
        f"coalesce(sum({' + '.join(['0L', *length_exprs])}), 0) AS text_bytes"
    )
    lookup, metrics = materialize_with_metrics(lookup, text_bytes)
    if fits_broadcast(
        lookup.sparkSession,
        metrics["rows"] * len(lookup.columns),
        metrics["text_bytes"],
    ):
        return null_safe_join(rows, F.broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, spread_by, how)


def with_group_aggregates(
    rows: DataFrame, group_col: str, spread_by: str, **aggregates: Column
) -> DataFrame:
    """Add the named per-group aggregates to each row, like a window but without shuffling a group to one task."""
    rows = materialize(rows)
    aggregated = rows.groupBy(group_col).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return join_lookup(rows, aggregated, [group_col], spread_by)


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str, how: str
) -> DataFrame:
    """Run a shuffle join with hot keys salted. Use instead of ``join_lookup`` when the lookup is known to be large.

    A hot key's lookup rows are replicated once per salt; all other keys have a single salt and no extra cost.
    """
    rows, lookup = (df.withColumn("_key", F.xxhash64(*keys)) for df in (rows, lookup))
    # Use a total ordering so that both sides salt the same keys even if the list is recomputed for each.
    hot_key_counts = (
        rows.groupBy("_key")
        .count()
        .filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), "_key")
    )
    hot_keys = F.broadcast(
        hot_key_counts.limit(MAX_HOT_KEYS).selectExpr(
            "_key", f"count DIV {ROWS_PER_SALT} + 1 AS _salts"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(hot_keys, "_key", "left")
            .withColumn("_salt", F.expr(salt_expr))
            .drop("_salts")
        )

    salted_rows = add_salt(rows, f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))")
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return null_safe_join(
        salted_rows, replicated_lookup, ["_key", "_salt", *keys], how
    ).drop("_key", "_salt")
