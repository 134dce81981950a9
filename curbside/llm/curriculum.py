"""Curriculum data mixing, with source weights that change over the course of training.

A source's schedule is piecewise linear, with weights at evenly spaced knots from the start of training to the
end. Its integral determines the source's share of the word budget. The source's documents are shuffled
deterministically and repeated in that order each epoch. Each copy is scheduled at the point where the source's
cumulative demand reaches the copy's midpoint. Sorting all copies by that point gives the training order.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.llm.tasks import make_sliced_udf
from curbside.llm.words import Words
from curbside.operators.joins import join_lookup, null_safe_join
from curbside.operators.ordering import add_global_row_number
from curbside.storage.scratch import materialize, materialize_with_metrics

# Schedules with mean weights of 1, 2 and 3. During training, low-weight sources ramp down and high-weight ones ramp up.
DEFAULT_SCHEDULES = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))

_TRAINING_ORDER = ("progress", "source", "epoch", "queued")


@dataclass(frozen=True)
class Budget:
    """Word budget for the mix: ``share`` times the corpus word count, using each document at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign schedules round-robin, as ``weights``, to each ``source`` in code point order with nulls last."""
    sources = add_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    schedule_array = F.array(
        *[F.lit([float(weight) for weight in weights]) for weights in schedules]
    )
    return sources.select(
        "source",
        schedule_array[((F.col("position") - 1) % len(schedules)).cast("int")].alias(
            "weights"
        ),
    )


def plan_mix(
    docs: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Build the sampling plan, with one row per input document.

    Each row has ``doc_id``, ``source``, its ``size`` in words, the source's ``source_size`` and ``target``, the
    number of words ``taken`` from the document, and the 1-based ``positions`` of its copies in the training order.

    ``schedules`` has one row per ``source`` with non-negative ``weights``. A source without a schedule has zero
    weight; null is treated as a regular source. Budget that a source cannot fill within the epoch limit is
    redistributed to the others by weight. Documents are never split, so a source misses its target by at most
    half a document. Documents without words are never sampled. Duplicate rows and rows with a null id are
    treated as separate documents.
    """
    allocated = materialize(
        _allocate_copies(materialize(_with_word_counts(docs)), schedules, budget)
    )
    columns = ["doc_id", "source", "size", "source_size", "target"]
    ordered = add_global_row_number(
        _explode_copies(allocated).select(*dict.fromkeys([*columns, *_TRAINING_ORDER])),
        _TRAINING_ORDER,
    )
    sampled = ordered.groupBy(*columns, "queued").agg(
        F.sort_array(F.collect_list("position")).alias("positions")
    )
    unsampled = allocated.filter("copies = 0").withColumn(
        "positions", F.array().cast("array<bigint>")
    )
    output_columns = [
        *columns,
        (F.col("size") * F.size("positions")).alias("taken"),
        "positions",
    ]
    return sampled.select(*output_columns).unionByName(
        unsampled.select(*output_columns)
    )


def mix_documents(
    docs: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Return the rows that ``plan_mix`` samples, with all their columns, once per copy and in training order."""
    allocated = _allocate_copies(
        _with_word_counts(docs, F.struct("*").alias("row")), schedules, budget
    )
    return _explode_copies(allocated).orderBy(*_TRAINING_ORDER).select("row.*")


def _with_word_counts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    word_count = make_sliced_udf(lambda texts: Words.of(texts).counts(), "bigint")(
        "text"
    )
    return docs.select(
        "doc_id",
        "source",
        F.xxhash64("doc_id", "text").alias("draw"),
        *extra_columns,
        word_count.alias("size"),
    )


def _allocate_copies(
    docs: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Add source-level statistics, each row's word offset in its source (``queued``) and its number of ``copies``.

    The running total is computed over about sqrt(n) hash blocks, where n is the total row count, so that no
    window partition holds more than about sqrt(n) rows, however large the source.
    """
    docs = docs.withColumn("block", F.pmod("draw", F.lit(math.isqrt(docs.count()) + 1)))
    block_sizes = materialize(
        docs.groupBy("source", "block").agg(F.sum("size").alias("words"))
    )
    source_sizes = block_sizes.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    block_start = F.sum("words").over(
        Window.partitionBy("source").orderBy("block")
    ) - F.col("words")
    block_offsets = block_sizes.select(
        "source", "block", block_start.alias("block_start")
    )
    block_offsets = null_safe_join(
        block_offsets, _with_source_targets(source_sizes, schedules, budget), ["source"]
    )
    block_window = (
        Window.partitionBy("source", "block")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    epochs_within_target = "floor((target - queued - size / 2) / source_size) + 1"
    return (
        join_lookup(docs, block_offsets, ["source", "block"], spread_by="draw")
        .withColumn(
            "queued",
            F.col("block_start") + F.sum("size").over(block_window) - F.col("size"),
        )
        .withColumn(
            "copies",
            F.expr(
                f"IF(size = 0, 0, least({epochs_within_target}, {budget.max_epochs}))"
            ),
        )
    )


def _with_source_targets(
    sources: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Add each source's ``target``, its ``weights`` and their cumulative integral at each knot (``areas``)."""
    integrated = (
        schedules.selectExpr("source", "CAST(weights AS array<double>) AS weights")
        .filter("size(weights) > 0")
        .withColumn(
            "weights",
            F.expr("IF(size(weights) = 1, concat(weights, weights), weights)"),
        )
        .withColumn(
            "areas",
            F.expr(
                """aggregate(sequence(1, size(weights) - 1), array(0D),
            (areas, i) -> array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2))"""
            ),
        )
    )
    weighted = null_safe_join(sources, integrated, ["source"], "left").selectExpr(
        "*",
        "coalesce(element_at(areas, -1) / (size(areas) - 1), 0D) AS weight",
        f"source_size * {budget.max_epochs} AS supply",
    )
    weighted, metrics = materialize_with_metrics(
        weighted, F.expr("coalesce(sum(source_size), 0) AS words")
    )
    words_per_weight = _solve_water_filling(weighted, budget.share * metrics["words"])
    return weighted.withColumn(
        "target", F.least("supply", words_per_weight * F.col("weight"))
    ).drop("weight", "supply")


def _solve_water_filling(sources: DataFrame, target_words: float) -> float:
    """Find the words per unit of weight at which the sources, each capped at its supply, total ``target_words``."""
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("supply") <= level * F.col("weight")
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("supply")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (target_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _explode_copies(allocated: DataFrame) -> DataFrame:
    """Explode to one row per copy, with its ``epoch`` and the training ``progress`` (0 to 1) at which it is scheduled.

    Between two knots the schedule's integral is quadratic, and it is inverted at the copy's cumulative demand.
    """
    column_expressions = {
        "epoch": "explode(sequence(0L, copies - 1))",
        "demand": "least((epoch * source_size + queued + size / 2) / target, 1) * element_at(areas, -1)",
        "leg": "size(filter(areas, area -> area < demand)) - 1",
        "rest": "demand - areas[leg]",
        "weight_then": "sqrt(greatest(pow(weights[leg], 2) + 2 * (weights[leg + 1] - weights[leg]) * rest, 0))",
        "progress": "(leg + 2 * rest / (weights[leg] + weight_then)) / (size(weights) - 1)",
    }
    copies = allocated.filter("copies > 0")
    for name, expression in column_expressions.items():
        copies = copies.withColumn(name, F.expr(expression))
    return copies
