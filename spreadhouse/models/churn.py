"""User churn prediction from login activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.activity import is_login
from spreadhouse.functions.times import utc_date
from spreadhouse.models.classifier import LogisticModel
from spreadhouse.storage import materialize

_TRAINING_PERIODS = 3


def _build_login_histories(
    login_days_df: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build login statistics and a churn label per cutoff for each user with a login by that date."""
    age_days = F.datediff("cutoff", "day")
    is_observed = age_days >= 0
    return (
        login_days_df.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("user_id", "cutoff")
        .agg(
            F.min(F.when(is_observed, age_days)).alias("idle_days"),
            F.max(age_days).alias("tenure_days"),
            F.count_if(is_observed).alias("active_days"),
            F.count_if(is_observed & (age_days < horizon_days)).alias("recent_days"),
            F.count_if(is_observed & (age_days < 3 * horizon_days)).alias(
                "season_days"
            ),
            (F.count_if(age_days.between(-horizon_days, -1)) == 0).alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )


def _build_features() -> dict[str, Column]:
    count_cols = (
        "idle_days",
        "tenure_days",
        "active_days",
        "recent_days",
        "season_days",
    )
    avg_login_interval = (F.col("tenure_days") - F.col("idle_days") + 7) / F.col(
        "active_days"
    )
    return {
        **{name: F.log1p(name) for name in count_cols},
        "missed_visits": F.log1p(F.col("idle_days") / avg_login_interval),
        "idle_months": F.col("idle_days") / 30,
    }


def predict_churn(events: DataFrame, as_of: date, horizon_days: int = 30) -> DataFrame:
    """Predict the probability that a user does not log in within ``horizon_days`` after ``as_of``.

    Only users with a login by ``as_of`` are scored. The model is trained on cutoffs one, two and
    three horizons earlier, whose labels were known by ``as_of``. ``churned`` is the actual outcome,
    for evaluation only.
    """
    login_date = utc_date("event_timestamp").alias("day")
    login_days_df = materialize(
        events.filter(is_login()).select("user_id", login_date).distinct()
    )
    train_cutoffs = [
        as_of - timedelta(days=horizon_days * n)
        for n in range(1, _TRAINING_PERIODS + 1)
    ]
    model = LogisticModel.fit(
        _build_login_histories(login_days_df, train_cutoffs, horizon_days),
        "churned",
        _build_features(),
    )
    return _build_login_histories(login_days_df, [as_of], horizon_days).select(
        "user_id",
        "idle_days",
        "churned",
        model.probability().alias("churn_probability"),
    )
