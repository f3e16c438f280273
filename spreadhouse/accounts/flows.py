"""Deposit and withdrawal flow aggregations. All sums are exact to 18 decimal places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.accounts.transactions import is_deposit, signed_amount
from spreadhouse.functions.activity import is_complete, is_qualifying_transaction
from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.numbers import total
from spreadhouse.functions.times import utc_date, utc_month
from spreadhouse.operators.series import Series
from spreadhouse.session import estimate_heavy_task_count


def compute_daily_currency_flows(transactions: DataFrame) -> DataFrame:
    """Compute inflow, outflow, net inflow and cumulative net inflow per currency and day."""
    amount = F.col("amount")
    cumulative_window = Window.partitionBy("currency").orderBy("event_date")
    return (
        transactions.filter(
            is_complete() & all_not_null("event_timestamp", "currency", "amount")
        )
        .groupBy("currency", utc_date("event_timestamp").alias("event_date"))
        .agg(
            total(F.when(is_deposit(), amount)).alias("deposited"),
            total(F.when(~is_deposit(), amount)).alias("withdrawn"),
            total(signed_amount()).alias("net_inflow"),
        )
        .withColumn("cumulative_net", F.sum("net_inflow").over(cumulative_window))
    )


def compute_user_net_funding(transactions: DataFrame) -> DataFrame:
    """Compute running net funding per user and currency, with one row per timestamp.

    Transactions delivered more than once are deduplicated.
    """
    account_keys = ["user_id", "currency"]
    net_changes = (
        transactions.filter(
            is_complete() & all_not_null(*account_keys, "event_timestamp", "amount")
        )
        .drop("batch_date")
        .distinct()
        .groupBy(*account_keys, "event_timestamp")
        .agg(F.sum(signed_amount()).alias("net_change"))
    )
    series = Series.of(net_changes, account_keys, ["event_timestamp"])
    return series.up_to(net_funded=(F.sum, F.col("net_change"))).rows


def build_transaction_cube(transactions: DataFrame) -> DataFrame:
    """Cube row counts, user counts and amounts per entity by month, currency, status and interface.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1 respectively), which
    distinguishes subtotals from actual null values. Amounts are never summed across currencies.
    """
    dimension_bits = {"event_month": 8, "currency": 4, "tx_status": 2, "interface": 1}
    cube_keys = ["entity", "rolled_up", *dimension_bits]
    sum_exprs = [
        F.sum("transactions").alias("transactions"),
        total(F.col("amount")).alias("amount"),
    ]

    def null_if_rolled_up(dimension: str, column: str) -> Column:
        return F.when(
            F.col("rolled_up").bitwiseAND(dimension_bits[dimension]) == 0, F.col(column)
        )

    # cube() with a distinct count would shuffle each user's cells 16 times. Instead, repartition
    # by user once and roll up within each partition. A task then holds 16 cells per input cell,
    # each about twice as wide as a source row.
    user_cells = (
        transactions.withColumn("event_month", utc_month("event_timestamp"))
        .groupBy("user_id", "entity", *dimension_bits)
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("amount"))
        .repartition(estimate_heavy_task_count(transactions, growth=32), "user_id")
        .withColumn(
            "rolled_up",
            F.explode(F.sequence(F.lit(0), F.lit(sum(dimension_bits.values())))),
        )
        .withColumns(
            {
                dimension: null_if_rolled_up(dimension, dimension)
                for dimension in dimension_bits
            }
        )
        .withColumn("amount", null_if_rolled_up("currency", "amount"))
        .groupBy("user_id", *cube_keys)
        .agg(*sum_exprs)
    )
    cube = user_cells.groupBy(*cube_keys).agg(
        *sum_exprs, F.count("user_id").alias("user_count")
    )
    total_amount = null_if_rolled_up("currency", "amount").alias("total_amount")
    return cube.select(*cube_keys, "transactions", "user_count", total_amount)


def find_top_depositors(deposits: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` depositors by amount per currency and month, with their volume share."""
    group_keys = ["currency", "event_month"]
    deposits = deposits.filter(
        is_qualifying_transaction() & all_not_null("currency")
    ).withColumn("event_month", utc_month("event_timestamp"))
    volumes = deposits.groupBy(*group_keys).agg(F.sum("amount").alias("volume"))
    # Spark applies the rank limit in each task before the shuffle, avoiding a full sort per group.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("total_amount"), "user_id"
    )
    top_depositors = (
        deposits.groupBy(*group_keys, "user_id")
        .agg(F.sum("amount").alias("total_amount"), F.count("*").alias("deposit_count"))
        .withColumn("depositor_rank", F.row_number().over(rank_window))
        .filter(F.col("depositor_rank") <= top_n)
    )
    volume_share = F.col("total_amount").cast("double") / F.col("volume").cast("double")
    return top_depositors.join(volumes, group_keys).select(
        *group_keys,
        "depositor_rank",
        "user_id",
        "total_amount",
        "deposit_count",
        volume_share.alias("volume_share"),
    )
