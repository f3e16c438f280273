"""As-of joins and trailing-window aggregates that avoid range joins."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.numbers import negate
from spreadhouse.functions.times import shift
from spreadhouse.operators.frames import union_all
from spreadhouse.operators.series import Series

_EVENT_TIME_COL = "_at"
_ROLE_COL = "_role"
# Sort order for equal timestamps: history entering the window, then lookup rows, then expiries.
_ENTERS, _LOOKS, _EXPIRES = range(3)


def _at(df: DataFrame, event_time: Column, role: int) -> DataFrame:
    return df.withColumns({_EVENT_TIME_COL: event_time, _ROLE_COL: F.lit(role)})


def asof_join(
    df: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    time: str,
    **value_exprs: Column,
) -> DataFrame:
    """Left join each row to the latest ``history`` row with the same key, at or before its time.

    Both DataFrames must have the ``by`` and ``time`` columns. Each of ``value_exprs`` is evaluated
    on ``history`` and its running maximum is taken, so pass either the timestamp itself or a struct
    of the timestamp, any tie-breakers and the payload. Unmatched rows are kept with null values.
    """
    entries = _at(history.filter(all_not_null(*by, time)), F.col(time), _ENTERS).select(
        *by,
        _EVENT_TIME_COL,
        _ROLE_COL,
        *(value.alias(name) for name, value in value_exprs.items()),
    )
    timeline = Series.of(
        union_all([_at(df, F.col(time), _LOOKS), entries]),
        by,
        [_EVENT_TIME_COL, _ROLE_COL],
    )
    forward_filled = timeline.up_to(
        **{name: (F.max, F.col(name)) for name in value_exprs}
    )
    return forward_filled.rows.filter(F.col(_ROLE_COL) == _LOOKS).drop(
        _EVENT_TIME_COL, _ROLE_COL
    )


def trailing_sums(
    df: DataFrame,
    history: DataFrame,
    by: Sequence[str],
    time: str,
    lookback: timedelta,
    *,
    newest: str | None = None,
    **sums: Column,
) -> DataFrame:
    """Add sums of ``history`` per key over ``[t - lookback, t]`` to each row at time ``t``.

    Both bounds are inclusive. A value is added at its event time and subtracted when it expires, so
    sum only integers and decimals. An empty window gives 0 or null. ``newest`` names an optional
    output column for the timestamp of the latest history row at or before ``t``.
    """
    history = history.filter(all_not_null(*by, time))
    entries = _at(history, F.col(time), _ENTERS).select(
        *by,
        _EVENT_TIME_COL,
        _ROLE_COL,
        *(value.alias(name) for name, value in sums.items()),
    )
    expiries = _at(history, shift(time, lookback), _EXPIRES).select(
        *by,
        _EVENT_TIME_COL,
        _ROLE_COL,
        *(negate(value).alias(name) for name, value in sums.items()),
    )
    aggregates = {name: (F.sum, F.col(name)) for name in sums}
    if newest is not None:
        aggregates[newest] = (
            F.max,
            F.when(F.col(_ROLE_COL) == _ENTERS, F.col(_EVENT_TIME_COL)),
        )
    timeline = union_all([_at(df, F.col(time), _LOOKS), entries, expiries])
    running_sums = Series.of(timeline, by, [_EVENT_TIME_COL, _ROLE_COL]).up_to(
        **aggregates
    )
    return running_sums.rows.filter(F.col(_ROLE_COL) == _LOOKS).drop(
        _EVENT_TIME_COL, _ROLE_COL
    )
