"""Logistic regression trained with Spark ML and scored as a native column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadhouse.storage import materialize


def _finite_or_zero(feature: Column) -> Column:
    """Cast a feature to double, replacing null, NaN and infinite values with 0."""
    value = feature.cast("double")
    return F.when(F.abs(value) < math.inf, value).otherwise(0.0)


def log_odds_lift(
    positives: Column, trials: Column, base_rate: float, prior_trials: float
) -> Column:
    """Return a group's log odds ratio against ``base_rate``, shrinking small groups towards 0."""
    smoothed_rate = (positives + prior_trials * base_rate) / (trials + prior_trials)
    return F.log(smoothed_rate / (1 - smoothed_rate)) - math.log(
        base_rate / (1 - base_rate)
    )


def compute_base_rate(df: DataFrame, label_col: str) -> float:
    """Return the fraction of rows where ``label_col`` is true, smoothed to avoid 0 and 1."""
    positives, trials = df.agg(F.count_if(label_col), F.count("*")).first()
    return (positives + 0.5) / (trials + 1)


@dataclass(frozen=True)
class LogisticModel:
    """Named feature expressions and their fitted weights. Null features are treated as 0."""

    features: Mapping[str, Column]
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, label_col: str, features: Mapping[str, Column]
    ) -> LogisticModel:
        """Fit the boolean ``label_col``. Empty or single-class data gives an intercept-only model."""
        train_df = materialize(
            df.select(
                label_col,
                F.array(*map(_finite_or_zero, features.values())).alias("features"),
            )
        )
        positives, trials = train_df.agg(F.count_if(label_col), F.count("*")).first()
        if positives in (0, trials):
            return cls(
                features, {}, math.log((positives + 0.5) / (trials - positives + 0.5))
            )
        # Regularization stabilizes the fit on small training sets and weakens as they grow.
        model = LogisticRegression(regParam=1 / trials, tol=1e-5).fit(
            train_df.select(
                F.col(label_col).cast("double").alias("label"),
                array_to_vector("features").alias("features"),
            )
        )
        return cls(
            features,
            dict(zip(features, map(float, model.coefficients))),
            model.intercept,
        )

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the features' input columns."""
        terms = (
            weight * _finite_or_zero(self.features[name])
            for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))
