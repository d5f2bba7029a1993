"""Imputation of missing hourly PM2.5 values from the other pollutants."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.models.fitting import (
    TRAINING_CUTOFF,
    fit_concentration,
    shrink_to_prior,
)
from stationlake.plans.series import compute_hourly_means
from stationlake.sources import exports
from stationlake.sources.scratch import materialize


def impute_pm25(
    readings: DataFrame, trained_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return measured and estimated PM2.5 for every station-hour with PM10 at or after ``trained_until``.

    The PM2.5/PM10 ratio is fairly stable at each station. A regression combines it with the network-wide
    ratio and NO2, a combustion indicator. Only PM2.5 values before the cutoff affect the estimates.
    """
    hourly_df = materialize(
        compute_hourly_means(readings, "pm10", "pm25", "no2").filter(
            "pm10 IS NOT NULL"
        ),
        "hours",
    )
    is_training = (F.col("fecha_hora") < trained_until) & F.col("pm25").isNotNull()
    train_df = hourly_df.filter(is_training)
    pm25_ratio = F.try_divide(F.sum("pm25"), F.sum("pm10"))
    station_ratios_df = train_df.groupBy("id_estacion").agg(
        pm25_ratio.alias("share"), F.count("*").alias("hours")
    )
    network_ratio = train_df.agg(F.zeroifnull(pm25_ratio)).first()[0]
    joined_df = hourly_df.join(station_ratios_df, "id_estacion", "left")
    features = [
        F.col("pm10"),
        F.col("pm10")
        * shrink_to_prior(
            F.col("share"), F.col("hours"), F.lit(network_ratio), prior_samples=24
        ),
        F.zeroifnull("no2"),
        F.col("no2").isNull().cast("int"),
    ]
    estimate = fit_concentration(joined_df.filter(is_training), features, "pm25")
    return joined_df.filter(F.col("fecha_hora") >= trained_until).select(
        "id_estacion",
        "fecha_hora",
        F.col("pm25").alias("measured_pm25"),
        F.lit(estimate).cast("double").alias("estimated_pm25"),
    )


def impute_pm25_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``impute_pm25`` on the export in ``data_dir``."""
    return impute_pm25(exports.read_readings(spark, data_dir))
