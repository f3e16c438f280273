"""Helpers for DataFrame unions and projections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like :func:`union_all`, but prepend a ``label_col`` column holding each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    With ``withColumns``, the optimizer inlines an expression into every downstream filter that
    references it. A single-row generator blocks predicate pushdown for those filters, while other
    filters are still pushed down to the scan.
    """
    temp_names = {name: f"_once_{name}" for name in columns}
    computed_df = df.withColumns(
        {temp_names[name]: column for name, column in columns.items()}
    )
    values_struct = F.struct(*(F.col(temp_names[name]).alias(name) for name in columns))
    return computed_df.select("*", F.inline(F.array(values_struct))).drop(
        *temp_names.values()
    )
