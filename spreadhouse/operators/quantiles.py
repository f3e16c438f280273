"""Exact quantiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.operators.series import Series


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Return one row per group with a column per quantile, interpolated at index ``q * (n - 1)``.

    Spark's ``percentile`` buffers a group's distinct values in one task's memory. This function
    ranks them across many tasks and keeps only those at the required indices. Nulls are ignored.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*by, value_col).count()
    )
    count = F.col("count")
    count_below = F.col("below")
    ranked = (
        Series.of(value_counts, by, [value_col])
        .around(before={"below": (F.sum, count)}, after={"above": (F.sum, count)})
        .rows.fillna(0, ["below", "above"])
    )
    last_index = count_below + count + F.col("above") - 1

    def value_at(index: Column) -> Column:
        covers_index = index.between(count_below, count_below + count - 1)
        return F.max(F.when(covers_index, F.col(value_col)))

    def interpolate(quantile: float) -> Column:
        index = last_index * quantile
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * F.max(index - F.floor(index))

    return ranked.groupBy(*by).agg(
        *(interpolate(q).alias(name) for name, q in quantiles.items())
    )
