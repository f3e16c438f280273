"""Anomaly detection on daily activity, relative to each account's baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from spreadhouse.accounts.transactions import is_deposit
from spreadhouse.functions.activity import has_login_name
from spreadhouse.functions.nulls import all_not_null
from spreadhouse.functions.times import utc_date
from spreadhouse.operators.frames import with_columns_evaluated_once, union_all
from spreadhouse.operators.joins import lookup_join
from spreadhouse.operators.series import Series
from spreadhouse.storage import materialize

_COUNT_COLS = ("logins", "failed_logins", "deposits", "withdrawals")
_SIZE_COLS = ("deposit_size", "withdrawal_size")
_ACCOUNT_DAY_KEYS = ["user_id", "event_date"]

# Prior weight: an account's history outweighs the global prior beyond this many other active days.
_PRIOR_DAYS = 5
# Variance floor for every account: the variance of the square root of a Poisson count.
_MIN_VARIANCE = 0.25


def _deduplicate_occurrences(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate re-sent and restated rows so they are not mistaken for an activity spike."""
    valid_df = df.filter(all_not_null("user_id", "event_timestamp"))
    distinct_df = valid_df.select(
        "id", "user_id", "event_timestamp", *columns
    ).distinct()
    return distinct_df.withColumn("event_date", utc_date("event_timestamp"))


def _aggregate_account_days(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate event counts and maximum currency-normalized amounts per account and active day."""
    is_failed_login = F.col("event_name") == "login_failed"
    logins_df = _deduplicate_occurrences(
        events.filter(has_login_name() | is_failed_login), "event_name"
    )

    log_amount = F.log(F.col("amount").cast("double"))
    currency_stats_df = transactions.groupBy("currency").agg(
        F.avg(log_amount).alias("usual_magnitude")
    )
    attempts_df = _deduplicate_occurrences(transactions, "entity", "currency", "amount")
    amounts_df = lookup_join(
        attempts_df, currency_stats_df, ["currency"], "left", likely_small=True
    )
    relative_size = log_amount - F.col("usual_magnitude")
    return (
        union_all(
            [
                logins_df,
                amounts_df.select(
                    *_ACCOUNT_DAY_KEYS, "entity", relative_size.alias("size")
                ),
            ]
        )
        .groupBy(*_ACCOUNT_DAY_KEYS)
        .agg(
            F.count_if(has_login_name()).alias("logins"),
            F.count_if(is_failed_login).alias("failed_logins"),
            F.count_if(is_deposit()).alias("deposits"),
            F.count_if(~is_deposit()).alias("withdrawals"),
            F.max(F.when(is_deposit(), F.col("size"))).alias("deposit_size"),
            F.max(F.when(~is_deposit(), F.col("size"))).alias("withdrawal_size"),
        )
    )


def _signal_with_account_baseline(signal: Column, global_stats: Row) -> Column:
    """Return the signal centred on the global mean, with the account's leave-one-out statistics."""
    account_window = Window.partitionBy("user_id")
    centred = signal - (global_stats.mean or 0.0)
    return F.struct(
        centred.alias("today"),
        (F.count(centred).over(account_window) - 1).alias("days"),
        (F.sum(centred).over(account_window) - centred).alias("sum"),
        (F.sum(centred * centred).over(account_window) - centred * centred).alias(
            "squares"
        ),
    )


def _excess(history: Column, global_stats: Row) -> Column:
    """Return the z-score of a day's signal against the account's other days, floored at 0."""
    weight = history["days"] + _PRIOR_DAYS
    mean = history["sum"] / weight
    sum_squares = history["squares"] + _PRIOR_DAYS * (global_stats.variance or 0.0)
    stddev = F.sqrt(
        F.greatest(sum_squares / weight - mean * mean, F.lit(_MIN_VARIANCE))
    )
    return F.greatest((history["today"] - mean) / stddev, F.lit(0.0))


def detect_anomalous_account_days(
    transactions: DataFrame, events: DataFrame, min_score: float = 3.0
) -> DataFrame:
    """Rank account days with an anomaly score of at least ``min_score``, highest first.

    Six signals are used: the counts of logins, failed logins, deposits and withdrawals, and the
    largest deposit and withdrawal, regardless of status. Each is compared with the account's other
    active days, smoothed towards global statistics to avoid false positives on short histories. A
    bot with consistently high activity is therefore not flagged. ``score`` is the L2 norm of the
    positive z-scores, and ``main_signal`` names the signal with the largest z-score.
    """
    account_days_df = materialize(_aggregate_account_days(transactions, events))
    signals = {
        **{name: F.sqrt(name) for name in _COUNT_COLS},
        **{name: F.col(name) for name in _SIZE_COLS},
    }
    global_stats = account_days_df.agg(
        *(
            F.struct(
                F.avg(signal).alias("mean"), F.var_pop(signal).alias("variance")
            ).alias(name)
            for name, signal in signals.items()
        )
    ).first()

    baselines_df = account_days_df.withColumns(
        {
            f"{name}_history": _signal_with_account_baseline(
                signals[name], global_stats[name]
            )
            for name in signals
        }
    )
    scored_df = with_columns_evaluated_once(
        baselines_df,
        **{
            f"{name}_excess": _excess(F.col(f"{name}_history"), global_stats[name])
            for name in signals
        },
    )
    z_scores = {name: F.col(f"{name}_excess") for name in signals}
    top_signal = F.greatest(
        *(
            F.struct(z.alias("excess"), F.lit(name).alias("name"))
            for name, z in z_scores.items()
        )
    )
    anomalies_df = scored_df.select(
        *_ACCOUNT_DAY_KEYS,
        F.sqrt(sum(z * z for z in z_scores.values())).alias("score"),
        top_signal["name"].alias("main_signal"),
        *_COUNT_COLS,
    ).filter(F.col("score") >= min_score)
    ranking = Series.of(
        anomalies_df.withColumn("order", -F.col("score")),
        [],
        ["order", *_ACCOUNT_DAY_KEYS],
    )
    return ranking.numbered("unusual_rank").rows.select(
        "unusual_rank", *anomalies_df.columns
    )
