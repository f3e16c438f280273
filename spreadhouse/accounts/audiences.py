"""Approximate distinct user counts using fixed-size, mergeable sketches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from spreadhouse.functions.activity import is_qualifying_transaction
from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.times import utc_date
from spreadhouse.operators.series import Series
from spreadhouse.schemas import DATE, INT, schema_of
from spreadhouse.sinks.merge_table import MergeTable

# Sketches keep 2**14 entries, for a standard error of 0.8%.
_LG_CONFIG_K = 14


def _user_id_hash() -> Column:
    # Hash the id because sketches ignore empty strings, which are valid user ids.
    return F.xxhash64("user_id")


@dataclass(frozen=True)
class ActiveUserSketches:
    """Daily HyperLogLog sketches of active users, about 8 KB each, stored under ``path``."""

    spark: SparkSession
    path: str

    @property
    def _table(self) -> MergeTable:
        schema = schema_of(event_date=DATE, sketch=BinaryType(), year=INT)
        return MergeTable(
            self.spark, self.path, schema, key=("event_date",), partition="year"
        )

    def add(self, transactions: DataFrame) -> None:
        """Merge transactions into the daily sketches. Safe for late-arriving and duplicate rows."""
        event_date = utc_date("event_timestamp")
        sketches = (
            transactions.filter(is_qualifying_transaction())
            .groupBy(event_date.alias("event_date"), F.year(event_date).alias("year"))
            .agg(F.hll_sketch_agg(_user_id_hash(), _LG_CONFIG_K).alias("sketch"))
        )

        def merge_sketches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            by_day = existing.unionByName(incoming).groupBy("event_date", "year")
            return by_day.agg(F.hll_union_agg("sketch").alias("sketch"))

        self._table.merge(sketches, merge_sketches)

    def active_users(self) -> DataFrame:
        """Estimate daily, weekly (Monday start) and monthly active users from stored sketches."""
        event_date = F.col("event_date")
        periods = [
            event_date.alias("day"),
            F.date_sub(event_date, F.weekday(event_date)).alias("week"),
            F.trunc(event_date, "month").alias("month"),
        ]
        return (
            self._table.read()
            .unpivot(["sketch"], periods, "grain", "period_start")
            .groupBy("grain", "period_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users"))
        )


def estimate_currency_overlap(transactions: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of users for each currency pair.

    Transactions are aggregated into one theta sketch per currency. Sketches are indexed in currency
    order and paired with an equi-join on that index, so the join cost scales with the output size.
    """
    sketches = (
        transactions.filter(is_qualifying_transaction() & all_not_null("currency"))
        .groupBy("currency")
        .agg(F.theta_sketch_agg(_user_id_hash(), _LG_CONFIG_K).alias("sketch"))
    )
    ranked = Series.of(sketches, [], ["currency"]).numbered("place")
    indexed = ranked.rows.select("place", "currency", "sketch")
    right_df = (
        indexed.filter(F.col("place") > 1)
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("place") - 1)))
        .toDF("place", "currency_b", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _LG_CONFIG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return right_df.join(
        indexed.toDF("place", "currency_a", "sketch_a"), "place"
    ).select(
        "currency_a",
        "currency_b",
        union_size.alias("users_either"),
        F.least(intersection_size, union_size).alias("users_both"),
    )
