"""Compute pairwise spread correlations between order books."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.functions.times import utc_date
from spreadhouse.market.quotes import TIMESTAMP_COL

_MOMENTS_SCHEMA = (
    "book_a string, book_b string, minutes bigint, product double,"
    " mean_a double, square_a double, low_a double, high_a double,"
    " mean_b double, square_b double, low_b double, high_b double"
)


def _compute_daily_moments(minute_spreads: DataFrame) -> DataFrame:
    """Compute daily centred co-moments for each pair of books over their overlapping minutes."""

    def compute_moments(day_pdf: pd.DataFrame) -> pd.DataFrame:
        pivoted = day_pdf.pivot(
            index="minute", columns="book", values="spread"
        ).sort_index(axis=1)
        books = pivoted.columns.to_numpy()
        values = pivoted.to_numpy()
        has_value = ~np.isnan(values)
        matrix_rows = []
        for index, book in enumerate(books):
            overlap_mask = has_value[:, [index]] & has_value[:, index + 1 :]
            count = overlap_mask.sum(axis=0)
            row = {"book_a": book, "book_b": books[index + 1 :], "minutes": count}
            centred = {}
            for side, spreads in (
                ("a", values[:, [index]]),
                ("b", values[:, index + 1 :]),
            ):
                row[f"mean_{side}"] = np.where(overlap_mask, spreads, 0).sum(
                    axis=0
                ) / count.clip(min=1)
                centred[side] = np.where(overlap_mask, spreads - row[f"mean_{side}"], 0)
                row[f"square_{side}"] = (centred[side] ** 2).sum(axis=0)
                row[f"low_{side}"] = np.where(overlap_mask, spreads, np.inf).min(axis=0)
                row[f"high_{side}"] = np.where(overlap_mask, spreads, -np.inf).max(
                    axis=0
                )
            row["product"] = (centred["a"] * centred["b"]).sum(axis=0)
            matrix_rows.append(pd.DataFrame(row)[count > 0])
        return pd.concat(matrix_rows)

    return minute_spreads.groupBy("day").applyInPandas(compute_moments, _MOMENTS_SCHEMA)


def compute_spread_correlation(quotes: DataFrame, min_minutes: int = 3) -> DataFrame:
    """Compute the Pearson correlation of per-minute maximum spreads for each pair of books.

    A pair needs at least ``min_minutes`` overlapping minutes. The correlation is null if either
    spread is constant over those minutes. To avoid a self-join on quotes, each day (at most 1,440
    values per book) is reduced to a matrix of moments, and the daily matrices are merged.
    """
    minute_spreads = quotes.groupBy(
        "book",
        utc_date(TIMESTAMP_COL).alias("day"),
        F.floor(F.unix_seconds(TIMESTAMP_COL) / 60).alias("minute"),
    ).agg(F.max("spread").alias("spread"))

    pair_window = Window.partitionBy("book_a", "book_b")
    weight = F.col("minutes")

    def compute_mean_delta(side: str) -> Column:
        daily_mean = F.col(f"mean_{side}")
        return daily_mean - F.sum(weight * daily_mean).over(pair_window) / F.sum(
            weight
        ).over(pair_window)

    def merge_moments(moment_col: str, left: str, right: str) -> Column:
        return F.sum(
            F.col(moment_col)
            + weight * F.col(f"drift_{left}") * F.col(f"drift_{right}")
        )

    both_have_variance = (F.min("low_a") < F.max("high_a")) & (
        F.min("low_b") < F.max("high_b")
    )
    denominator = F.sqrt(merge_moments("square_a", "a", "a")) * F.sqrt(
        merge_moments("square_b", "b", "b")
    )
    correlation = F.when(
        both_have_variance,
        F.try_divide(merge_moments("product", "a", "b"), denominator),
    )
    return (
        _compute_daily_moments(minute_spreads)
        .withColumns(
            {"drift_a": compute_mean_delta("a"), "drift_b": compute_mean_delta("b")}
        )
        .groupBy("book_a", "book_b")
        .agg(F.sum(weight).alias("shared_minutes"), correlation.alias("correlation"))
        .where(F.col("shared_minutes") >= min_minutes)
    )
