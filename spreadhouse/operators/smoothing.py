"""Parallel exponential smoothing of long series."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spreadhouse.operators.frames import union_all
from spreadhouse.operators.series import Series

BLOCK_ROWS = 4096


def exponential_average(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_col: str,
    alpha: float,
    output_col: str,
    *,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the exponential moving average ``alpha * value + (1 - alpha) * previous`` as ``output_col``.

    The average starts at each group's first value and uses the full history without truncation. It
    is clamped to the running minimum and maximum so rounding errors cannot push it out of range.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    series = Series.of(df, by, order)
    running_stats = series.up_to(
        _number=(F.sum, F.lit(1).cast("bigint")),
        _least=(F.min, F.col(value_col)),
        _greatest=(F.max, F.col(value_col)),
    )
    weight = F.when(F.col("_number") == 1, 1.0).otherwise(alpha)
    terms = running_stats.rows.withColumns(
        {"_place": F.col("_number") - 1, "_sum": weight * F.col(value_col)}
    )
    sums = _decayed_sums(terms, by, (1 - alpha, 1.0), series.row_count, block_rows)
    clamped_average = F.greatest("_least", F.least("_sum", "_greatest"))
    return sums.select(*df.columns, clamped_average.alias(output_col))


def _decayed_sums(
    terms: DataFrame,
    by: Sequence[str],
    decay: tuple[float, float],
    max_length: int,
    block_rows: int,
) -> DataFrame:
    """Compute decayed running sums of ``_sum`` by ``_place``, for series of up to ``max_length`` rows.

    A task evaluates the recurrence over one block, seeded with the previous block's final sum.
    Those final sums follow the same recurrence, with one step per block. The decay is split into
    two factors because over many rows it can underflow even though a very large sum would still
    contribute to the result.
    """
    first_factor, second_factor = decay
    blocks = terms.withColumn("_block", F.floor(F.col("_place") / block_rows))
    schema = blocks.schema.toNullable()
    # Spark passes timestamps in the session time zone, but expects them back in UTC.
    output_schema = to_arrow_schema(schema)

    def decay_and_add(acc, term):
        return term + acc * first_factor * second_factor

    def accumulate_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("_place")
        sums = pa.array(
            accumulate(block["_sum"].to_pylist(), decay_and_add), pa.float64()
        )
        return block.set_column(block.column_names.index("_sum"), "_sum", sums).cast(
            output_schema
        )

    if max_length > block_rows:
        sorted_terms = F.sort_array(F.collect_list(F.struct("_place", "_sum")))["_sum"]
        block_sums = blocks.groupBy(*by, "_block").agg(
            F.aggregate(sorted_terms, F.lit(0.0), decay_and_add).alias("_sum")
        )
        half_block_decay = max(
            (first_factor * second_factor) ** (block_rows / 2), math.ulp(0)
        )
        block_end_sums = _decayed_sums(
            block_sums.withColumnRenamed("_block", "_place"),
            by,
            (half_block_decay, half_block_decay),
            math.ceil(max_length / block_rows),
            block_rows,
        )
        carry_in_rows = block_end_sums.withColumns(
            {"_block": F.col("_place") + 1, "_place": F.lit(-1)}
        )
        blocks = union_all([blocks, carry_in_rows])
    running_sums = blocks.groupBy(*by, "_block").applyInArrow(accumulate_block, schema)
    return running_sums.where(F.col("_place") >= 0).drop("_block")
