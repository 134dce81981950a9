"""Exact ranks, running totals and percentiles without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.joins import join_lookup, null_safe_join
from curbside.storage.scratch import materialize, materialize_with_metrics

# Maximum number of a group's positions in one window partition of ``running_total``.
BLOCK = 2**16

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def top_n_per_group(
    rows: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in a ``rank`` column.

    Spark also applies limits of up to 1,000 before the shuffle, so a task receives at most ``limit``
    rows per group from each upstream task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(f"rank <= {limit}")


def keep_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. List the most selective key first."""
    return top_n_per_group(rows, keys, [F.desc(name) for name in order_by], 1).drop(
        "rank"
    )


def cluster_within_partitions(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows with equal values in ``columns`` within each partition to improve shuffle compression.

    Spark eliminates a sort that directly precedes a shuffle, so a no-op generator is added as an optimizer barrier.
    """
    sorted_df = rows.sortWithinPartitions(F.xxhash64(*columns))
    return sorted_df.withColumn("_once", F.explode(F.lit([True]))).drop("_once")


def running_total(
    rows: DataFrame, group_cols: Sequence[str], position: str, weight: str
) -> DataFrame:
    """Add ``running_total``, the group's cumulative sum of weights up to and including the row's position.

    Positions must be non-negative integers, unique within a group. Sums are computed in blocks, so a
    window partition holds either one block's positions or one row per block of the group.
    """
    rows = rows.withColumn("_block", F.expr(f"{position} DIV {BLOCK}"))
    block_window = Window.partitionBy(*group_cols).orderBy("_block")
    offsets = (
        rows.groupBy(*group_cols, "_block")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *group_cols,
            "_block",
            (F.sum("_weight").over(block_window) - F.col("_weight")).alias("_offset"),
        )
    )
    sum_within_block = F.sum(weight).over(
        Window.partitionBy(*group_cols, "_block").orderBy(position)
    )
    return (
        null_safe_join(rows, offsets, [*group_cols, "_block"])
        .withColumn("running_total", F.col("_offset") + sum_within_block)
        .drop("_block", "_offset")
    )


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a 1-based row number over a total ordering, by sorting range partitions in parallel.

    The sorted partitions are materialized before they are counted, so the numbering is stable across task retries.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_range", F.shiftright("_slot", _ROW_BITS))
    partition_offsets = (
        indexed_df.groupBy("_range")
        .agg(F.count("*").alias("_rows"), F.min("_slot").alias("_first_slot"))
        .selectExpr(
            "_range",
            "sum(_rows) OVER (ORDER BY _range) - _rows - _first_slot + 1 AS _shift",
        )
    )
    return (
        indexed_df.join(F.broadcast(partition_offsets), "_range")
        .withColumn("position", F.expr("_slot + _shift"))
        .drop("_range", "_slot", "_shift")
    )


def add_stored_row_number(rows: DataFrame) -> DataFrame:
    """Add ``position``, a 1-based row number in the order the rows were written to a Parquet directory.

    A scan does not preserve file order, so a sorted table is not read back sorted. This recovers the order
    from file names and row counts, without shuffling the rows. Input that is not a scan of complete Parquet
    files is first materialized in its current order.
    """
    try:
        file_metadata = rows.metadataColumn("_metadata")
        indexed_df = rows.select(
            "*",
            file_metadata["file_path"].alias("_file"),
            file_metadata["row_index"].alias("_row"),
        )
    except AnalysisException:
        return add_stored_row_number(materialize(rows))
    row_counts = indexed_df.groupBy("_file").agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    file_stats, metrics = materialize_with_metrics(
        row_counts, F.expr("count_if(_rows != _last + 1) AS partial")
    )
    if metrics["partial"]:
        return add_stored_row_number(materialize(rows))
    # Sort by length first, because the part number in a file name gains digits after 99,999.
    file_offsets = file_stats.selectExpr(
        "_file", "sum(_rows) OVER (ORDER BY length(_file), _file) - _last AS _shift"
    )
    joined_df = join_lookup(indexed_df, file_offsets, ["_file"], spread_by="_row")
    return joined_df.withColumn("position", F.expr("_row + _shift")).drop(
        "_file", "_row", "_shift"
    )


def summarise_values(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    spread_by: str,
) -> DataFrame:
    """Return each group's count of ``rows`` and of non-null ``values``, their ``mean`` and exact percentiles.

    For n values, each named quantile q is the ceil(q * n)-th smallest. Values must be non-negative integers.
    The first pass builds a coarse histogram and finds the bucket containing each target rank; the second
    pass ranks the distinct values of those buckets only.
    """
    rows = rows.selectExpr(
        *group_cols,
        spread_by,
        f"{value_col} AS _value",
        f"{value_col} DIV {BLOCK * BLOCK} AS _bucket",
    )
    buckets = materialize(
        rows.groupBy(*group_cols, "_bucket").agg(
            F.expr("count(*) AS count"), F.expr("sum(double(_value)) AS total")
        )
    )
    group_stats = buckets.groupBy(*group_cols).agg(
        F.expr("sum(count) AS rows"),
        F.expr("sum(IF(_bucket IS NULL, 0, count)) AS values"),
        F.expr("sum(total) / sum(IF(_bucket IS NULL, NULL, count)) AS mean"),
    )
    target_ranks = _locate_ranks(
        buckets.filter("_bucket IS NOT NULL"), group_cols, quantiles
    )
    candidates = join_lookup(rows, target_ranks, [*group_cols, "_bucket"], spread_by)
    value_counts = candidates.groupBy(*group_cols, "_name", "_rank", "_value").count()
    percentiles = (
        running_total(value_counts, [*group_cols, "_name"], "_value", "count")
        .filter("running_total >= _rank")
        .groupBy(*group_cols)
        .agg(
            *[
                F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name)
                for name in quantiles
            ]
        )
    )
    return null_safe_join(group_stats, percentiles, group_cols, "left")


def _locate_ranks(
    buckets: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """For each group and quantile, return the ``_bucket`` containing the value and its ``_rank`` in that bucket."""
    window = Window.partitionBy(*group_cols)
    group_size = F.sum("count").over(window)
    preceding_count = F.sum("count").over(window.orderBy("_bucket")) - F.col("count")
    ranks = [
        F.expr(
            f"struct('{name}' AS _name, (_size * {quantile.numerator} - 1) DIV {quantile.denominator} + 1 AS _rank)"
        )
        for name, quantile in quantiles.items()
    ]
    return (
        buckets.withColumns({"_size": group_size, "_before": preceding_count})
        .select("*", F.inline(F.array(*ranks)))
        .filter("_rank > _before AND _rank <= _before + count")
        .selectExpr(*group_cols, "_bucket", "_name", "_rank - _before AS _rank")
    )
