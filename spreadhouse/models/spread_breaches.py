"""Early-warning model for spread threshold breaches."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.functions.times import (
    MINUTE,
    to_micros,
    micros_between,
    start_of_day,
    shift,
)
from spreadhouse.market.quotes import TIMESTAMP_COL
from spreadhouse.models.classifier import LogisticModel
from spreadhouse.operators.moments import trailing_moments
from spreadhouse.operators.series import Series
from spreadhouse.storage import materialize


def _label_non_breaching_quotes(
    quotes: DataFrame, threshold: float, horizon: timedelta
) -> DataFrame:
    """Return quotes at or below the threshold, with trailing moments and a future-breach label."""
    flagged_df = quotes.select(
        "snapshot_id",
        "book",
        TIMESTAMP_COL,
        "spread",
        (F.col("spread") <= threshold).alias("is_calm"),
    )
    # Breaches sort first on timestamp ties, so labels only reflect strictly later breaches.
    series = Series.of(flagged_df, ["book"], [TIMESTAMP_COL, "is_calm"])
    lookahead = series.after(
        next_breach=(F.min, F.when(~F.col("is_calm"), F.col(TIMESTAMP_COL)))
    )
    breached = F.coalesce(
        micros_between(TIMESTAMP_COL, "next_breach") <= to_micros(horizon), F.lit(False)
    )
    labelled_df = lookahead.rows.filter("is_calm").withColumn("breached", breached)
    return trailing_moments(
        labelled_df, series.rows, ["book"], TIMESTAMP_COL, "spread", horizon
    )


def _build_features(threshold: float) -> dict[str, Column]:
    """Build only two features to avoid overfitting: despite many quotes, distinct breaches are rare."""

    def scale_spread(spread: Column) -> Column:
        # asinh approximates a log near the threshold but is defined for locked and crossed books.
        return F.asinh(10 * spread / threshold)

    current = F.col("spread")
    return {
        "level": scale_spread(current),
        "rise": scale_spread(current)
        - scale_spread(F.coalesce("trailing.mean", current)),
    }


def predict_breaches(
    quotes: DataFrame,
    scoring_start: date,
    threshold: float = 0.5,
    horizon: timedelta = MINUTE,
) -> DataFrame:
    """Predict the probability of a breach within ``horizon`` of each non-breaching quote.

    Features measure the spread relative to the threshold and to its trailing mean. Quotes from
    ``scoring_start`` onwards are scored; training uses only quotes whose horizon ends before that
    date. ``breached`` is the actual outcome, for evaluation only.
    """
    labelled_df = materialize(_label_non_breaching_quotes(quotes, threshold, horizon))
    train_df = labelled_df.filter(
        shift(TIMESTAMP_COL, horizon) < start_of_day(scoring_start)
    )
    model = LogisticModel.fit(train_df, "breached", _build_features(threshold))
    return labelled_df.filter(
        F.col(TIMESTAMP_COL) >= start_of_day(scoring_start)
    ).select(
        "snapshot_id",
        "book",
        "spread",
        "breached",
        model.probability().alias("breach_probability"),
    )
