"""Running aggregates over ordered groups of any size.

A standard window sends a whole group to one task, and this data is skewed: one order book or bot
account can hold a third of all rows. A :class:`Series` instead range-partitions the rows into
slices of roughly equal size and evaluates the window within each slice. When a group spans slices,
each starts with a carry-in row holding the aggregate of the preceding slices, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from spreadhouse.operators.frames import with_columns_evaluated_once, union_all
from spreadhouse.storage import materialize

# Session config key for the minimum number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.spreadhouse.minSliceRows"
_MIN_SLICE_ROWS = 25_000
_TARGET_SLICE_ROWS = 4_000_000
_MIN_SLICES, _MAX_SLICES = 16, 50_000
_SAMPLES_PER_SLICE = 20

_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

_ROW = "_row"
_SLICE = "_slice"
_IS_CUT = "_is_cut"
_BROUGHT_FORWARD = "_brought_forward"

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input.
Aggregate = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class _RunningAggregate:
    """A running aggregate with its sort direction and frame end (0: current row, -1: previous row)."""

    name: str
    function: Callable[[str], Column]
    column: Column
    direction: Callable[[str], Column]
    frame_end: int


def _build_running_aggregates(
    aggregates: Mapping[str, Aggregate],
    direction: Callable[[str], Column],
    frame_end: int,
) -> list[_RunningAggregate]:
    return [
        _RunningAggregate(name, *aggregate, direction, frame_end)
        for name, aggregate in aggregates.items()
    ]


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``by`` and sorted by ``order``, ascending with nulls first.

    Ties in ``order`` are broken arbitrarily but consistently::

        Series.of(trades, ["book"], ["time"]).up_to(volume=(F.sum, F.col("size"))).rows
    """

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    slices: int
    row_count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        weight: Column | None = None,
    ) -> Series:
        """Materialize ``df`` and range-partition it into slices. Select only the columns you need.

        ``weight`` is a row's size relative to a typical row, so that slices hold fewer wide rows.
        """
        materialized = materialize(df.withColumn(_ROW, F.monotonically_increasing_id()))
        row_count = materialized.count()
        num_slices = _choose_slice_count(materialized, row_count)
        if weight is not None:
            slices_by_weight = math.ceil(
                (materialized.agg(F.sum(weight)).first()[0] or 0) / _TARGET_SLICE_ROWS
            )
            num_slices = max(num_slices, min(slices_by_weight, row_count, _MAX_SLICES))
        sort_key = F.struct(*by, *order, _ROW)
        bounds = (
            _sample_range_bounds(materialized, sort_key, row_count, num_slices)
            if num_slices > 1
            else []
        )
        sliced = _assign_slices(materialized, by, sort_key, bounds)
        return cls(sliced, tuple(by), (*order, _ROW), len(bounds) + 1, row_count)

    @property
    def rows(self) -> DataFrame:
        """The input rows with every column added so far."""
        return self.sliced.drop(_ROW, _SLICE, _IS_CUT)

    def up_to(self, **aggregates: Aggregate) -> Series:
        """Add aggregates over the group's rows up to and including the current row."""
        return self._run(_build_running_aggregates(aggregates, F.asc, frame_end=0))

    def before(self, **aggregates: Aggregate) -> Series:
        """Add aggregates over the group's preceding rows; null on its first row."""
        return self.around(before=aggregates, after={})

    def after(self, **aggregates: Aggregate) -> Series:
        """Add aggregates over the group's following rows; null on its last row."""
        return self.around(before={}, after=aggregates)

    def around(
        self, *, before: Mapping[str, Aggregate], after: Mapping[str, Aggregate]
    ) -> Series:
        """Add aggregates over both the preceding and the following rows, with a single shuffle."""
        return self._run(
            _build_running_aggregates(before, F.asc, frame_end=-1)
            + _build_running_aggregates(after, F.desc, frame_end=-1)
        )

    def numbered(self, name: str) -> Series:
        """Add a 1-based row number within each group."""
        return self.up_to(**{name: (F.sum, F.lit(1).cast("bigint"))})

    def _run(self, aggregates: list[_RunningAggregate]) -> Series:
        def aggregate_within_slice(agg: _RunningAggregate) -> Column:
            window = (
                Window.partitionBy(_SLICE, _IS_CUT, *self.by)
                .orderBy(F.desc(_BROUGHT_FORWARD), *map(agg.direction, self.order))
                .rowsBetween(Window.unboundedPreceding, agg.frame_end)
            )
            return agg.function(agg.name).over(window)

        inputs = {agg.name: agg.column for agg in aggregates}
        df = self.sliced.withColumns({**inputs, _BROUGHT_FORWARD: F.lit(False)})
        if self.slices > 1:
            with_carry_in = union_all([df, self._brought_forward(df, aggregates)])
            df = with_carry_in.repartitionById(self.slices, _SLICE)
        aggregated = df.withColumns(
            {agg.name: aggregate_within_slice(agg) for agg in aggregates}
        )
        return replace(
            self,
            sliced=aggregated.filter(~F.col(_BROUGHT_FORWARD)).drop(_BROUGHT_FORWARD),
        )

    def _brought_forward(
        self, df: DataFrame, aggregates: list[_RunningAggregate]
    ) -> DataFrame:
        """Build the carry-in rows for groups that span slices, at most two per slice."""

        def aggregate_preceding_slices(agg: _RunningAggregate) -> Column:
            window = (
                Window.partitionBy(_IS_CUT, *self.by)
                .orderBy(agg.direction(_SLICE))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return agg.function(agg.name).over(window)

        return (
            df.filter(_IS_CUT)
            .groupBy(_SLICE, _IS_CUT, *self.by)
            .agg(*(agg.function(agg.name).alias(agg.name) for agg in aggregates))
            .withColumns(
                {agg.name: aggregate_preceding_slices(agg) for agg in aggregates}
            )
            .withColumn(_BROUGHT_FORWARD, F.lit(True))
        )


def _choose_slice_count(df: DataFrame, row_count: int) -> int:
    """Aim for two slices per core, or more if they would exceed the target size."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
    cores = spark.sparkContext.defaultParallelism
    target_slices = max(
        2 * cores, math.ceil(row_count / _TARGET_SLICE_ROWS), _MIN_SLICES
    )
    return max(1, min(target_slices, row_count // min_rows, _MAX_SLICES))


def _sample_range_bounds(
    df: DataFrame, sort_key: Column, row_count: int, num_slices: int
) -> list[str]:
    """Return up to ``num_slices - 1`` evenly spaced bounds from a small sample, ascending, as JSON."""
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count)
    sample = df.select(sort_key.alias("position")).sample(fraction, seed=1)
    sorted_sample = sample.agg(F.sort_array(F.collect_list("position")).alias("sample"))
    stride = F.ceil(F.size("sample") / num_slices)
    bounds = F.filter("sample", lambda _, index: (index > 0) & (index % stride == 0))
    return sorted_sample.select(
        F.transform(bounds, lambda bound: F.to_json(bound, _JSON))
    ).first()[0]


def _assign_slices(
    df: DataFrame, by: Sequence[str], sort_key: Column, bounds: list[str]
) -> DataFrame:
    """Assign each row a slice by binary search over ``bounds``, and flag groups containing a bound.

    The bounds are literals in the query plan, so a row gets the same slice in every branch and on
    every retry. Each search step is a separate projection, which keeps the search in generated code.
    """
    search = df.withColumns(
        {"_position": sort_key, "_half": F.lit(0), "_met": F.lit(False)}
    )
    bounds_schema = ArrayType(search.schema["_position"].dataType)
    bound, range_index = F.col("_cut"), F.col("_half")
    bound_in_group = reduce(
        and_, (bound[name].eqNullSafe(F.col(name)) for name in by), F.lit(True)
    )
    search_step = {
        "_half": 2 * range_index + F.when(bound <= F.col("_position"), 1).otherwise(0),
        "_met": F.col("_met") | bound_in_group,
    }
    for stride in (2**power for power in reversed(range(len(bounds).bit_length()))):
        midpoints = F.lit(f"[{','.join(bounds[stride - 1 :: 2 * stride])}]")
        search = search.withColumn(
            "_cut", F.get(F.from_json(midpoints, bounds_schema, _JSON), range_index)
        )
        search = search.withColumns(search_step)
    sliced = with_columns_evaluated_once(
        search, **{_SLICE: range_index, _IS_CUT: F.col("_met")}
    )
    return sliced.select(*df.columns, _SLICE, _IS_CUT)
