"""Shared training utilities for the supervised models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# By default, models train on readings before this timestamp and predict on those at or after it.
TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble numeric columns, which must not contain nulls, into the ``features`` vector that MLlib expects."""
    return array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    ).alias("features")


def fit_concentration(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column | None:
    """Fit a linear regression and return a non-negative prediction expression, or ``None`` for empty input.

    The normal equations are accumulated in one pass, and a small ridge penalty keeps them solvable for any input.
    """
    if train_df.isEmpty():
        return None
    regression = LinearRegression(labelCol=label_col, solver="normal", regParam=1e-3)
    model = regression.fit(train_df.select(assemble_features(features), label_col))
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients.toArray())
    )
    return F.greatest(sum(terms, F.lit(model.intercept)), F.lit(0.0))


def shrink_to_prior(
    estimate: Column, num_samples: Column, prior: Column, prior_samples: int
) -> Column:
    """Shrink a station's estimate toward the prior, weighted by sample count. Use the prior if it has no samples."""
    return F.coalesce(
        (estimate * num_samples + prior * prior_samples)
        / (num_samples + prior_samples),
        prior,
    )
