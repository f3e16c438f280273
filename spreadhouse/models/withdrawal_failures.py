"""Withdrawal failure prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.activity import STATUS_COMPLETE
from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.times import start_of_day
from spreadhouse.models.classifier import (
    LogisticModel,
    compute_base_rate,
    log_odds_lift,
)
from spreadhouse.operators.joins import lookup_join

# Columns to target-encode by historical failure rate, with each one's prior weight in rows.
_PRIOR_TRIALS = {"interface": 50, "currency": 200, "user_id": 15}


def _aggregate_failure_history(train_df: DataFrame, column: str) -> DataFrame:
    agg_exprs = [
        F.count_if("failed").alias(f"{column}_hits"),
        F.count("*").alias(f"{column}_trials"),
    ]
    if column == "currency":
        agg_exprs += [
            F.avg("size").alias("usual_size"),
            F.stddev("size").alias("size_stddev"),
        ]
    return train_df.groupBy(column).agg(*agg_exprs)


def _build_features(base_rate: float) -> dict[str, Column]:
    def target_encode(column: str) -> Column:
        # Use leave-one-out counts for training rows to prevent target leakage.
        own_trial = F.col("is_training").cast("int")
        failures = F.col(f"{column}_hits") - own_trial * F.col("failed").cast("int")
        trials = F.col(f"{column}_trials") - own_trial
        return log_odds_lift(failures, trials, base_rate, _PRIOR_TRIALS[column])

    size_z_score = F.try_divide(F.col("size") - F.col("usual_size"), "size_stddev")
    return {
        **{column: target_encode(column) for column in _PRIOR_TRIALS},
        "size": F.tanh(size_z_score),
    }


def predict_withdrawal_failures(
    withdrawals: DataFrame, scoring_start: date
) -> DataFrame:
    """Score settled withdrawals from ``scoring_start`` onwards with a model trained on earlier ones.

    Features are the historical failure rates by interface, currency and user, and the amount
    standardized within its currency. Categories not seen in training default to the base rate.
    """
    settled_df = withdrawals.filter(
        F.col("tx_status").isin(STATUS_COMPLETE, "failed")
        & all_not_null("event_timestamp")
    ).withColumns(
        {
            "failed": F.col("tx_status") == "failed",
            "size": F.log(F.col("amount").cast("double")),
            "is_training": F.col("event_timestamp") < start_of_day(scoring_start),
        }
    )
    train_df = settled_df.filter("is_training")
    scoring_df = settled_df.filter(~F.col("is_training"))

    def join_failure_history(df: DataFrame) -> DataFrame:
        for column in _PRIOR_TRIALS:
            history_df = _aggregate_failure_history(train_df, column)
            df = lookup_join(df, history_df, [column], "left", likely_small=True)
        return df

    features = _build_features(compute_base_rate(train_df, "failed"))
    model = LogisticModel.fit(join_failure_history(train_df), "failed", features)
    return join_failure_history(scoring_df).select(
        "id",
        "event_timestamp",
        "user_id",
        "interface",
        "failed",
        model.probability().alias("failure_probability"),
    )
