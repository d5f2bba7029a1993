"""Trend detection per station and pollutant, using Theil-Sen slopes and the Mann-Kendall test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions import exact
from stationlake.functions.measures import ERROR_CODES
from stationlake.functions.periods import count_slots
from stationlake.plans.series import filter_dated, group_by_station_day
from stationlake.schema import MEASURES
from stationlake.sources import exports

# Two-sided critical value of the standard normal distribution at the 5% significance level.
SIGNIFICANT_Z = 1.96

_SERIES_KEY = ("id_estacion", "pollutant")


def _daily_hundredths(readings: DataFrame, least_hours: int) -> DataFrame:
    valid_values = {
        name: F.when((F.col(name) >= 0) & (F.col(name) < max(ERROR_CODES)), F.col(name))
        for name in MEASURES
    }
    hour_counts = (
        count_slots(F.when(F.isnotnull(name), F.col("hour"))).alias(f"{name}_hours")
        for name in MEASURES
    )
    scaled_means = {
        name: F.when(
            F.col(f"{name}_hours") >= least_hours,
            F.rint(exact.rounded_mean(name) * 100),
        )
        for name in MEASURES
    }
    return (
        group_by_station_day(
            filter_dated(readings).withColumns(
                valid_values | {"hour": F.hour("fecha_carg")}
            )
        )
        .agg(*exact.totals(*MEASURES), *hour_counts)
        .withColumns(scaled_means)
        .unpivot(["id_estacion", "fecha"], MEASURES, "pollutant", "hundredths")
        .filter("hundredths IS NOT NULL")
    )


def _kendall_variance_term(count: Column) -> Column:
    """Return 18 times the variance of Kendall's S statistic for ``count`` untied values."""
    return count * (count - 1) * (2 * count + 5)


def compute_station_trends(
    readings: DataFrame, least_hours: int = 18, least_days: int = 7
) -> DataFrame:
    """Compute the Theil-Sen slope (median pairwise change per day) and its significance per station and pollutant.

    Only days with at least ``least_hours`` hours of data are included. Each series is collected into one row,
    whose size is bounded by the date range. Day pairs are generated within that row, so they are never shuffled.
    """

    def compute_pairwise_slopes(point: Column, index: Column) -> Column:
        later_points = F.slice("series", index + 2, F.size("series"))
        return F.transform(
            later_points,
            lambda later: (later.hundredths - point.hundredths)
            / (100 * (later.day - point.day)),
        )

    daily_point = F.struct(F.unix_date("fecha").alias("day"), "hundredths")
    slopes = F.col("slopes")
    kendall_s = F.col("kendall_s")
    z = F.col("z")
    return (
        _daily_hundredths(readings, least_hours)
        # Repartition by the series key so both aggregations share one shuffle.
        .repartition(*_SERIES_KEY)
        .groupBy(*_SERIES_KEY, "hundredths")
        .agg(F.count("*").alias("tied"), F.collect_list(daily_point).alias("series"))
        .groupBy(*_SERIES_KEY)
        .agg(
            F.sum("tied").alias("days"),
            (
                (
                    _kendall_variance_term(F.sum("tied"))
                    - F.sum(_kendall_variance_term(F.col("tied")))
                )
                / 18
            ).alias("variance"),
            F.sort_array(F.flatten(F.collect_list("series"))).alias("series"),
        )
        .filter(F.col("days") >= max(least_days, 2))
        .withColumn(
            "slopes",
            F.sort_array(F.flatten(F.transform("series", compute_pairwise_slopes))),
        )
        .withColumns(
            {
                "slope_per_day": F.expr(
                    "(slopes[(size(slopes) - 1) div 2] + slopes[size(slopes) div 2]) / 2"
                ),
                "kendall_s": F.aggregate(
                    slopes, F.lit(0.0), lambda acc, slope: acc + F.signum(slope)
                ).cast("long"),
            }
        )
        .withColumn(
            "z",
            F.zeroifnull(
                F.try_divide(kendall_s - F.signum(kendall_s), F.sqrt("variance"))
            ),
        )
        .withColumn(
            "trend",
            F.when(z > SIGNIFICANT_Z, "rising")
            .when(z < -SIGNIFICANT_Z, "falling")
            .otherwise("none"),
        )
        .select(*_SERIES_KEY, "days", "slope_per_day", "kendall_s", "z", "trend")
    )


def station_trends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_station_trends`` on an export."""
    return compute_station_trends(exports.read_readings(spark, data_dir))
