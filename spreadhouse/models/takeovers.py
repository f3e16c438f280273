"""Daily account takeover detection for insured accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.times import utc_date, utc_hour
from spreadhouse.models.classifier import LogisticModel
from spreadhouse.operators.joins import lookup_join
from spreadhouse.session import estimate_heavy_task_count
from spreadhouse.storage import materialize

_ACCOUNT_DAY = ["user_id", "event_date"]
_HABITS = ["hours", "interface", "currency", "action"]
# Actions typical of an account takeover; each is a separate feature.
_RISKY_ACTIONS = (
    "login_failed",
    "password_reset",
    "raise_limit",
    "withdrawals",
    "deposits",
)
# Prior weight: an account's history outweighs the global prior beyond this many other days.
_PRIOR_DAYS = 2
# Memory expansion factor: up to four habit values per row, held in three sorts and an aggregate.
_GROWTH = 16


def predict_takeovers(
    activity: DataFrame, claims: DataFrame, is_held_out: Column
) -> DataFrame:
    """Predict the probability that a takeover claim would be upheld, per account and active day.

    Features measure deviation from the account's other days in hours, interface, currencies,
    actions and withdrawal amounts. Many takeovers are never claimed, so use the score to rank days
    for review: a high-scoring day that is not ``upheld`` is worth investigating. Accounts matching
    ``is_held_out`` are scored, but their claims are excluded from training.
    """
    verdict = F.lower(F.trim("verdict"))
    upheld_df = claims.filter(verdict == "upheld").select(
        "user_id",
        F.col("claimed_date").alias("event_date"),
        F.lit(True).alias("upheld"),
    )
    valid_df = activity.filter(all_not_null("user_id", "event_timestamp")).withColumn(
        "event_date", utc_date("event_timestamp")
    )
    num_partitions = estimate_heavy_task_count(activity, growth=_GROWTH)
    account_days_df = materialize(
        _compute_surprisal_features(valid_df, num_partitions)
        .repartition(num_partitions, *_ACCOUNT_DAY)
        .join(
            _compute_withdrawal_log_ratios(valid_df, num_partitions),
            _ACCOUNT_DAY,
            "left",
        )
        .join(upheld_df.distinct(), _ACCOUNT_DAY, "left")
        .withColumns({"upheld": F.col("upheld").isNotNull(), "held_out": is_held_out})
    )
    features = {name: F.col(name) for name in (*_HABITS, *_RISKY_ACTIONS, "excess")}
    model = LogisticModel.fit(
        account_days_df.filter(~F.col("held_out")), "upheld", features
    )
    probability = model.probability().alias("takeover_probability")
    return account_days_df.select(*_ACCOUNT_DAY, "held_out", "upheld", probability)


def _compute_surprisal_features(activity: DataFrame, num_partitions: int) -> DataFrame:
    """Compute mean relative surprisal per habit and risky action indicators for each account day.

    Relative surprisal is the log ratio of a value's global frequency to its account frequency.
    """
    habit_cols = [
        F.floor(utc_hour("event_timestamp") / 3).cast("string").alias("hours"),
        "interface",
        "currency",
        F.coalesce("event_name", "entity").alias("action"),
    ]
    partitioned_df = activity.select(*_ACCOUNT_DAY, *habit_cols).repartition(
        num_partitions, *_ACCOUNT_DAY
    )
    # Unlike unpivot(), a generator preserves partitioning, so deduplication needs no extra shuffle.
    habit_structs = (
        F.struct(F.lit(name).alias("habit"), F.col(name).alias("value"))
        for name in _HABITS
    )
    # Count each value once per account day so duplicates and high-volume accounts add no weight.
    distinct_df = materialize(
        partitioned_df.select(*_ACCOUNT_DAY, F.inline(F.array(*habit_structs)))
        .dropna()
        .distinct()
    )
    global_counts_df = distinct_df.groupBy("habit", "value").count()
    totals_df = global_counts_df.groupBy("habit").agg(F.sum("count").alias("total"))
    frequencies_df = lookup_join(
        global_counts_df, totals_df, ["habit"], likely_small=True
    )
    global_freq = F.col("count") / F.col("total")

    def count_over(*partition_cols: str) -> Column:
        return F.count("*").over(
            Window.partitionBy("user_id", "habit", *partition_cols)
        )

    other_days_count = count_over() - count_over("event_date")
    account_freq = (count_over("value") - 1 + _PRIOR_DAYS * global_freq) / (
        other_days_count + _PRIOR_DAYS
    )
    joined_df = lookup_join(
        distinct_df, frequencies_df, ["habit", "value"], likely_small=True
    )
    habit = F.col("habit")
    surprisal = F.col("surprise")
    action = F.when(habit == "action", F.col("value"))
    return (
        joined_df.repartition(num_partitions, "user_id")
        .withColumn("surprise", F.log(global_freq / account_freq))
        .groupBy(*_ACCOUNT_DAY)
        .agg(
            *(F.avg(F.when(habit == name, surprisal)).alias(name) for name in _HABITS),
            *(F.count_if(action == name).alias(name) for name in _RISKY_ACTIONS),
        )
    )


def _compute_withdrawal_log_ratios(
    activity: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute the log ratio of each account day's largest withdrawal to other days' amounts."""
    log_amount = F.log(F.col("amount").cast("double"))
    daily_df = (
        activity.filter(all_not_null("amount"))
        .groupBy(*_ACCOUNT_DAY, "currency")
        .agg(
            F.avg(log_amount).alias("size"),
            F.max(F.when(F.col("entity") == "withdrawals", log_amount)).alias(
                "largest"
            ),
        )
        .repartition(num_partitions, "user_id")
    )
    window = Window.partitionBy("user_id", "currency")
    baseline_sum_and_count = (
        F.sum("size").over(window) - F.col("size"),
        F.count("size").over(window) - 1,
    )
    log_ratios_df = daily_df.withColumn(
        "excess", F.col("largest") - F.try_divide(*baseline_sum_and_count)
    )
    return log_ratios_df.groupBy(*_ACCOUNT_DAY).agg(
        F.asinh(F.max("excess")).alias("excess")
    )
