"""Short-term forecasting of hourly NO2 per station."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.periods import hour_number, hours
from stationlake.models.fitting import (
    TRAINING_CUTOFF,
    fit_concentration,
    shrink_to_prior,
)
from stationlake.operators.sequences import rolling_total
from stationlake.plans.series import compute_hourly_means
from stationlake.sources import exports
from stationlake.sources.scratch import materialize

# Rolling window sizes for estimating the level at the forecast origin. An expanding window is also used.
_LOOKBACK_HOURS = (1, 4, 24)


def _with_daily_cycle(
    hourly_df: DataFrame, trained_until: datetime, horizon_hours: int
) -> DataFrame:
    """Add ``usual_now`` and ``usual_then``: seasonal indices (typical NO2 / mean) for the origin and target hours.

    Stations with little or no training data fall back to the network-wide daily cycle.
    """
    station_window = Window.partitionBy("id_estacion")
    ratios_df = (
        hourly_df.filter(F.col("fecha_hora") < trained_until)
        .groupBy("id_estacion", F.hour("fecha_hora").alias("hour"))
        .agg(F.avg("no2").alias("no2"), F.count("*").alias("days"))
        .withColumn("ratio", F.try_divide("no2", F.avg("no2").over(station_window)))
    )
    ratio_by_hour = dict(ratios_df.groupBy("hour").agg(F.avg("ratio")).collect())
    network_cycle = F.lit([ratio_by_hour.get(hour) or 1.0 for hour in range(24)])
    cycles_df = ratios_df.groupBy("id_estacion").agg(
        F.expr("map_from_entries(collect_list((hour, (ratio, days)))) AS cycle")
    )
    seasonal_cols = {}
    for name, offset_hours in {"usual_now": 0, "usual_then": horizon_hours}.items():
        hour = F.pmod(hour_number("fecha_hora") + offset_hours, F.lit(24)).cast("int")
        hour_stats = F.try_element_at("cycle", hour)
        seasonal_cols[name] = shrink_to_prior(
            hour_stats.ratio, hour_stats.days, network_cycle[hour], prior_samples=5
        )
    return (
        hourly_df.join(cycles_df, "id_estacion", "left")
        .withColumns(seasonal_cols)
        .drop("cycle")
    )


def forecast_no2(
    readings: DataFrame,
    trained_until: datetime = TRAINING_CUTOFF,
    horizon_hours: int = 6,
) -> DataFrame:
    """Return forecasts and actuals for every origin station-hour with NO2 at or after ``trained_until``.

    Recent levels are deseasonalised, scaled by the target hour's seasonal index and combined by linear
    regression. Training uses only targets before ``trained_until``, so no data from after an origin
    hour leaks into its forecast.
    """
    hourly_df = materialize(
        compute_hourly_means(readings, "no2").filter("no2 IS NOT NULL"), "hours"
    )
    window = Window.partitionBy("id_estacion").orderBy("hour_number")
    no2_sum = F.sum("no2")
    index_sum = F.sum("usual_now")
    levels = [
        F.try_divide(
            rolling_total(no2_sum, window, n), rolling_total(index_sum, window, n)
        )
        for n in _LOOKBACK_HOURS
    ]
    levels.append(F.try_divide(no2_sum.over(window), index_sum.over(window)))
    features = {
        f"carried_{n}": F.zeroifnull(level * F.col("usual_then"))
        for n, level in enumerate(levels)
    }
    features_df = materialize(
        _with_daily_cycle(hourly_df, trained_until, horizon_hours)
        .withColumn("hour_number", hour_number("fecha_hora"))
        .select(
            "id_estacion",
            F.col("fecha_hora").alias("origin_hour"),
            (F.col("fecha_hora") + hours(horizon_hours)).alias("target_hour"),
            F.col("no2").alias("origin_no2"),
            F.max("no2")
            .over(window.rangeBetween(horizon_hours, horizon_hours))
            .alias("actual_no2"),
            *(level.alias(name) for name, level in features.items()),
        ),
        "cases",
    )
    train_df = features_df.filter(
        (F.col("target_hour") < trained_until) & F.col("actual_no2").isNotNull()
    )
    forecast = fit_concentration(
        train_df, [F.col(name) for name in features], "actual_no2"
    )
    return (
        features_df.filter(F.col("origin_hour") >= trained_until)
        .withColumn(
            "forecast_no2", F.col("origin_no2") if forecast is None else forecast
        )
        .drop(*features)
    )


def forecast_no2_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``forecast_no2`` on the export in ``data_dir``."""
    return forecast_no2(exports.read_readings(spark, data_dir))
