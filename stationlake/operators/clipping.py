"""Iterative sigma clipping: remove values far from the mean until an iteration removes nothing.

The input is a histogram, so duplicate values add no cost. A series with a small histogram runs all its
iterations in one task. Larger series stay distributed and take two aggregations per iteration.
To avoid overflow, both paths normalise the weights and halve values before subtracting them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.sources.scratch import materialize

DISTINCT_VALUES_PER_TASK = 1_000_000

# The bounds are inclusive. This tolerance stops rounding errors from clipping a value exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-12
_RESULT_SCHEMA = "value_count long, kept long, rounds int, baseline double, deviation double, max_kept double"


def _clip_histogram(values: np.ndarray, weights: np.ndarray, threshold: float) -> tuple:
    """Sigma-clip one series, given its values in ascending order. Scaling by the half-range keeps squares finite."""
    value_count, iterations = weights.sum(), 0
    while values[0] < values[-1]:
        norm_weights = weights / weights.sum()
        half_range = values[-1] / 2 - values[0] / 2
        mean = (values * norm_weights).sum()
        stddev = (
            np.sqrt(
                (((values / 2 - mean / 2) / half_range * 2) ** 2 * norm_weights).sum()
            )
            * half_range
        )
        with np.errstate(over="ignore"):
            low, high = (mean / 2 + stddev / 2 * np.array([-threshold, threshold])) * 2
        in_bounds = (values >= low) & (values <= high)
        if in_bounds.all() or not in_bounds.any():
            return value_count, weights.sum(), iterations, mean, stddev, values[-1]
        values = values[in_bounds]
        weights = weights[in_bounds]
        iterations = iterations + 1
    return value_count, weights.sum(), iterations, values[0], 0.0, values[0]


def _clip_within_tasks(
    counts_df: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    def clip_batch(values: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                _clip_histogram(*histogram, threshold)
                for histogram in zip(values, weights)
            ]
        )

    histograms_df = counts_df.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("value", "count"))).alias("bars")
    )
    clipped = F.pandas_udf(clip_batch, _RESULT_SCHEMA)("bars.value", "bars.count")
    return histograms_df.select(*group_cols, clipped.alias("result")).select(
        *group_cols, "result.*"
    )


def _run_clipping_iteration(
    counts_df: DataFrame, group_cols: list[str], bounds_df: DataFrame, threshold: float
) -> DataFrame:
    """Compute statistics for the values within each series' bounds, and the tighter bounds for the next iteration."""
    remaining_df = counts_df.join(bounds_df, group_cols).where(
        "value BETWEEN low AND high"
    )
    mean = "sum(value * (count / value_count)) / sum(count / value_count)"
    baselines_df = remaining_df.groupBy(*group_cols).agg(
        F.expr(f"least(greatest({mean}, min(value)), max(value)) AS baseline"),
        F.expr("max(value) / 2 - min(value) / 2 AS width"),
    )
    sum_of_squares = (
        "sum(power(try_divide(value / 2 - baseline / 2, width) * 2, 2) * count)"
    )
    return (
        remaining_df.join(baselines_df, group_cols)
        .groupBy(*group_cols, "value_count", "baseline", "width")
        .agg(
            F.sum("count").alias("kept"),
            F.expr(
                f"coalesce(sqrt({sum_of_squares} / sum(count)) * width, 0) AS deviation"
            ),
            F.min("value").alias("min_kept"),
            F.max("value").alias("max_kept"),
        )
        .withColumn(
            "low",
            F.expr(
                f"greatest(min_kept, (baseline / 2 - deviation / 2 * {threshold}D) * 2)"
            ),
        )
        .withColumn(
            "high",
            F.expr(
                f"least(max_kept, (baseline / 2 + deviation / 2 * {threshold}D) * 2)"
            ),
        )
        .withColumn("settled", F.expr("low = min_kept AND high = max_kept"))
    )


def clip_outliers(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    sigma: float = 3,
    values_per_task: int = DISTINCT_VALUES_PER_TASK,
) -> DataFrame:
    """Sigma-clip each series, returning ``value_count``, ``kept``, ``baseline``, ``deviation`` and ``max_kept``.

    ``counts_df`` has one row per series and finite ``value``, with its frequency in ``count``. All statistics
    except ``value_count`` describe the retained values. ``rounds`` counts the iterations that removed values.
    """
    group_cols = list(group_cols)
    threshold = sigma * _TOLERANCE_FACTOR
    counts_df = materialize(counts_df, "histograms")
    sizes_df = counts_df.groupBy(*group_cols).agg(
        F.count("*").alias("bars"),
        F.sum("count").alias("value_count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    pending_df = materialize(sizes_df.where(F.col("bars") > values_per_task), "ranges")
    result_dfs = [
        _clip_within_tasks(
            counts_df.join(pending_df, group_cols, "left_anti"), group_cols, threshold
        )
    ]
    while not pending_df.isEmpty():
        bounds_df = pending_df.select(*group_cols, "value_count", "low", "high")
        stats_df = materialize(
            _run_clipping_iteration(counts_df, group_cols, bounds_df, threshold),
            "ranges",
        )
        converged_df = stats_df.where("settled").withColumn(
            "rounds", F.lit(len(result_dfs) - 1)
        )
        result_dfs.append(converged_df.select(*result_dfs[0].columns))
        pending_df = stats_df.where("NOT settled")
    return reduce(DataFrame.unionByName, result_dfs)
