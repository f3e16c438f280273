"""Mean and standard deviation over a trailing time window, in linear time.

A sliding window frame re-aggregates the entire window for every row, and needs the whole group in
one task. This module splits time into blocks of the window's length, so a row's window is the
*tail* of the previous block plus the *head* of its own, and both are running aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.times import floor_timestamp, shift
from spreadhouse.operators.frames import union_all
from spreadhouse.operators.joins import lookup_join
from spreadhouse.operators.series import Aggregate, Series
from spreadhouse.storage import materialize

_AT, _BLOCK, _PART = "_at", "_block", "_part"
_HEAD, _TAIL = "_head", "_tail"


def trailing_moments(
    df: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Compute statistics of ``history`` per key over ``[t - lookback, t)`` for each row at time ``t``.

    Adds ``trailing``, a struct of the ``count``, ``mean``, sample ``stddev``, ``lowest`` and
    ``highest`` of ``value_col``. ``history`` is read twice, so materialize it first.
    """
    values = history.filter(all_not_null(*by, time_col, value_col)).select(
        *by, F.col(time_col).alias(_AT), F.col(value_col).alias("_value")
    )
    # Input rows have a null _PART, so they sort before history values with the same timestamp. Each
    # row therefore aggregates strictly earlier head values and tail values that have not yet expired.
    timeline = union_all(
        [
            df.withColumn(_AT, F.col(time_col)),
            _explode_head_and_tail(values, by, lookback),
        ]
    )
    timeline = timeline.withColumn(_BLOCK, floor_timestamp(_AT, lookback))
    series = Series.of(timeline, [*by, _BLOCK], [_AT, _PART])
    aggregated = series.around(
        before=_moment_aggregates(_HEAD), after=_moment_aggregates(_TAIL)
    ).rows
    return aggregated.filter(F.col(_PART).isNull()).select(
        *df.columns, _merge_moments().alias("trailing")
    )


def _explode_head_and_tail(
    values: DataFrame, by: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Emit two rows per value: a head row at its event time and a tail row at its expiry time.

    A head always contains its block's first value and a tail the last. Shifting values by that
    ``_origin`` keeps small variances numerically stable, regardless of outliers outside the window.
    """
    values = values.withColumn(_BLOCK, floor_timestamp(_AT, lookback))
    origins = values.groupBy(*by, _BLOCK).agg(
        F.min_by("_value", _AT).alias(_HEAD), F.max_by("_value", _AT).alias(_TAIL)
    )
    return (
        lookup_join(values, materialize(origins), [*by, _BLOCK])
        .unpivot([*by, _AT, "_value"], [_HEAD, _TAIL], _PART, "_origin")
        .withColumn(
            _AT,
            F.when(F.col(_PART) == _TAIL, shift(_AT, lookback)).otherwise(F.col(_AT)),
        )
    )


def _moment_aggregates(part: str) -> dict[str, Aggregate]:
    value, origin = F.col("_value"), F.col("_origin")
    aggregates = {
        "count": (F.sum, F.lit(1)),
        "origin": (F.max, origin),
        "offsets": (F.sum, value - origin),
        "squares": (F.sum, (value - origin) * (value - origin)),
        "lowest": (F.min, value),
        "highest": (F.max, value),
    }
    return {
        f"{part}_{name}": (function, F.when(F.col(_PART) == part, column))
        for name, (function, column) in aggregates.items()
    }


class _Moments(NamedTuple):
    """Count, mean and sum of squared deviations of a head or tail; all 0 if it is empty."""

    size: Column
    mean: Column
    scatter: Column


def _moments_from_aggregates(part: str) -> _Moments:
    count = F.col(f"{part}_count")
    offset_sum = F.col(f"{part}_offsets")
    return _Moments(
        F.coalesce(count, F.lit(0)),
        F.coalesce(F.col(f"{part}_origin") + offset_sum / count, F.lit(0.0)),
        F.greatest(
            F.col(f"{part}_squares") - offset_sum * offset_sum / count, F.lit(0.0)
        ),
    )


def _merge_moments() -> Column:
    """Merge the head and tail moments (Chan, Golub and LeVeque, 1979)."""
    head = _moments_from_aggregates(_HEAD)
    tail = _moments_from_aggregates(_TAIL)
    count = head.size + tail.size
    head_weight = F.try_divide(head.size, count)
    tail_weight = F.try_divide(tail.size, count)
    delta = head.mean - tail.mean
    sum_squared_deviations = (
        head.scatter + tail.scatter + delta * delta * head.size * tail_weight
    )
    return F.struct(
        count.alias("count"),
        (head.mean * head_weight + tail.mean * tail_weight).alias("mean"),
        F.sqrt(F.try_divide(sum_squared_deviations, count - 1)).alias("stddev"),
        F.least(f"{_HEAD}_lowest", f"{_TAIL}_lowest").alias("lowest"),
        F.greatest(f"{_HEAD}_highest", f"{_TAIL}_highest").alias("highest"),
    )
