"""Convert full order-book snapshots into a price-level change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.numbers import parse_amount, parse_double, total
from spreadhouse.market.quotes import TIMESTAMP_COL, TIME_ORDER
from spreadhouse.operators.series import Series
from spreadhouse.session import estimate_heavy_task_count

# Comparing a level takes about as much memory as sorting this many plain rows.
_ROWS_PER_LEVEL = 8


def _valid_levels(side: str) -> Column:
    """Return one side's levels with a positive price and amount, parsing amounts exactly."""

    def parse_level(level: Column) -> Column:
        return F.struct(
            F.lit(side).alias("side"),
            parse_double(level["price"], trim=True).alias("price"),
            parse_amount(F.btrim(level["amount"], F.lit(" \t\n\v\f\r"))).alias(
                "amount"
            ),
        )

    levels = F.transform(F.coalesce(f"{side}s", F.array()), parse_level)
    return F.filter(levels, lambda level: (level["price"] > 0) & (level["amount"] > 0))


def compute_level_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot, side and price whose volume changed since the previous snapshot.

    ``change_kind`` is ``added``, ``removed`` or ``resized``. Each book's first snapshot is compared
    with an empty book, so replaying the changes in time order reconstructs every snapshot.
    """
    timestamped = snapshots.filter(F.col("updated_at").isNotNull()).withColumnRenamed(
        "updated_at", TIMESTAMP_COL
    )
    levels = F.sort_array(F.concat(_valid_levels("bid"), _valid_levels("ask")))
    snapshot_levels = timestamped.select("book", *TIME_ORDER, levels.alias("new"))
    series = Series.of(
        snapshot_levels, ["book"], TIME_ORDER, weight=_ROWS_PER_LEVEL * F.size("new")
    )
    with_previous = series.before(previous=(F.max, F.struct(*TIME_ORDER, "new"))).rows

    key_cols = ["snapshot_id", "book", TIMESTAMP_COL]
    versions = (
        F.struct(F.lit(version).alias("age"), F.col(version).alias("levels"))
        for version in ("old", "new")
    )
    # Repartition by snapshot before exploding, so aggregating the levels needs no further shuffle.
    exploded_levels = (
        with_previous.select(*key_cols, "new", F.col("previous.new").alias("old"))
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .repartition(
            max(series.slices, estimate_heavy_task_count(snapshots)), *key_cols
        )
        .select(*key_cols, F.inline(F.array(*versions)))
        .select(*key_cols, "age", F.inline("levels"))
    )

    def sum_volume(version: str) -> Column:
        return total(F.when(F.col("age") == version, F.col("amount"))).alias(
            f"{version}_volume"
        )

    old_volume = F.col("old_volume")
    new_volume = F.col("new_volume")
    change_kind = (
        F.when(old_volume == 0, "added")
        .when(new_volume == 0, "removed")
        .otherwise("resized")
    )
    volumes = exploded_levels.groupBy(*key_cols, "side", "price").agg(
        sum_volume("old"), sum_volume("new")
    )
    return volumes.filter(old_volume != new_volume).withColumn(
        "change_kind", change_kind
    )
