"""Exceedances of the legal air quality limits, which a monitoring network must report annually."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import exact
from stationlake.functions.measures import reportable
from stationlake.functions.periods import hours
from stationlake.plans.series import filter_dated, group_by_station_hour
from stationlake.session import tune_partitions
from stationlake.sources import exports

# Short-term limit values from Directive 2008/50/EC. Maps (pollutant, averaging period) to the limit in
# micrograms per cubic metre and the number of exceedances allowed per calendar year.
LIMITS = {
    ("no2", "hour"): (200, 18),
    ("pm10", "day"): (50, 35),
    ("so2", "hour"): (350, 24),
    ("so2", "day"): (125, 3),
}

# The same directive's target value for the daily maximum eight-hour rolling mean of ozone.
OZONE_TARGET = 120

# A statistic needs 75% hourly coverage to be valid: 18 of 24 hours, or 6 of 8.
_NEEDED_OF_24, _NEEDED_OF_8 = 18, 6


def _hourly_hundredths(readings: DataFrame, *pollutants: str) -> DataFrame:
    """Compute hourly means and dropped-value counts. Means are in whole hundredths so that later sums are exact."""
    dropped_flags = {
        f"{name}_dropped": F.isnotnull(name) & reportable(name).isNull()
        for name in pollutants
    }
    df = tune_partitions(filter_dated(readings))
    return (
        group_by_station_hour(
            df.withColumns(
                dropped_flags | {name: reportable(name) for name in pollutants}
            )
        )
        .agg(
            *exact.totals(*pollutants),
            *(F.count_if(name).alias(name) for name in dropped_flags),
        )
        .withColumns(
            {
                pollutant: F.rint(exact.rounded_mean(pollutant) * 100)
                for pollutant in pollutants
            }
        )
    )


def _mean_of_hourly_means(pollutant: str) -> Column:
    return F.try_divide(F.sum(pollutant), F.count(pollutant) * 100)


def _daily_exceedance_stats(pollutant: str, period: str) -> Column:
    """Aggregate a station's hourly means for one day into a struct of exceedance statistics for one limit."""
    limit, allowed = LIMITS[pollutant, period]
    if period == "hour":
        valid_count = F.count(pollutant)
        exceedances = F.count_if(F.col(pollutant) > limit * 100)
        max_mean = F.max(pollutant) / 100
    else:
        max_mean = F.when(
            F.count(pollutant) >= _NEEDED_OF_24, _mean_of_hourly_means(pollutant)
        )
        valid_count = max_mean.isNotNull().cast("long")
        exceedances = (max_mean > limit).eqNullSafe(True).cast("long")
    fields = {
        "pollutant": pollutant,
        "period": period,
        "limit_value": limit,
        "allowed": allowed,
    }
    fields |= {
        "valid": valid_count,
        "above": exceedances,
        "highest": max_mean,
        "dropped": F.sum(f"{pollutant}_dropped"),
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def count_exceedances(readings: DataFrame) -> DataFrame:
    """Count valid periods and exceedances per station, year and limit, and flag breaches of the annual allowance.

    Hourly means are rounded to two decimals, and a daily mean is the mean of its hourly means. High values are never
    filtered out. Error codes, negative and non-finite values are excluded and counted in ``dropped_values``.
    """
    return (
        _hourly_hundredths(readings, *sorted({pollutant for pollutant, _ in LIMITS}))
        .groupBy("id_estacion", F.to_date("fecha_hora").alias("fecha"))
        .agg(
            F.array(
                *(_daily_exceedance_stats(*limit_key) for limit_key in LIMITS)
            ).alias("limits")
        )
        .select("id_estacion", F.year("fecha").alias("anio"), F.inline("limits"))
        .groupBy("id_estacion", "anio", "pollutant", "period", "limit_value", "allowed")
        .agg(
            F.sum("valid").alias("valid_periods"),
            F.sum("above").alias("exceedances"),
            F.max("highest").alias("highest_mean"),
            F.sum("dropped").alias("dropped_values"),
        )
        .filter("valid_periods > 0 OR dropped_values > 0")
        .withColumn("breached", F.col("exceedances") > F.col("allowed"))
    )


def compute_daily_ozone_peaks(readings: DataFrame) -> DataFrame:
    """Compute the maximum eight-hour rolling ozone mean per station and day, and flag days above the target value.

    Each rolling mean is computed from hourly means and assigned to the day of its last hour.
    """
    return (
        _hourly_hundredths(readings.filter(reportable("o3").isNotNull()), "o3")
        # Each hour falls in eight sliding windows, so shuffle once here, before the rows are replicated.
        .repartition("id_estacion")
        .groupBy("id_estacion", F.window("fecha_hora", "8 hours", "1 hour"))
        .agg(F.count("*").alias("hours"), _mean_of_hourly_means("o3").alias("mean"))
        .filter(F.col("hours") >= _NEEDED_OF_8)
        .groupBy(
            "id_estacion", F.to_date(F.col("window.end") - hours(1)).alias("fecha")
        )
        .agg(F.count("*").alias("running_means"), F.max("mean").alias("max_8h_mean"))
        .withColumn("complete", F.col("running_means") >= _NEEDED_OF_24)
        .withColumn("above_target", F.col("max_8h_mean") > OZONE_TARGET)
    )


def exceedances_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``count_exceedances`` on the export in ``data_dir``."""
    return count_exceedances(exports.read_readings(spark, data_dir))


def ozone_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_daily_ozone_peaks`` on the export in ``data_dir``."""
    return compute_daily_ozone_peaks(exports.read_readings(spark, data_dir))
