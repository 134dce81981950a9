"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, but evaluate the columns in the condition only once.

    Predicate pushdown moves a filter below the projection that computes its columns, evaluating them twice.
    Generators are not pushed down, so the filter is expressed as an explode that yields one row or none.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.lit([True])))).drop(
        "_kept"
    )
