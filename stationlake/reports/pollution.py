"""Per-station pollution time series reports.

All windows run over hourly or daily aggregates, so their size is bounded by the time range rather than the
sampling frequency. Unless stated otherwise, implausible values are excluded and station names are ignored.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions import exact
from stationlake.functions.bands import (
    DANGEROUS_PM25,
    NO2_SCALE,
    PM25_SCALE,
    POLLUTED_PM25,
)
from stationlake.functions.measures import finite, sums_and_counts
from stationlake.functions.periods import hour_number
from stationlake.operators.clipping import clip_outliers
from stationlake.operators.sequences import rolling_total
from stationlake.plans.series import (
    filter_dated,
    compute_hourly_means,
    group_by_station_day,
    group_by_station_hour,
    nullify_implausible,
)
from stationlake.sources import exports


def find_episodes(readings: DataFrame, least_hours: int = 3) -> DataFrame:
    """Find runs of consecutive hours in which a station's mean PM2.5 is in the two worst bands."""
    polluted_hours = (
        group_by_station_hour(
            nullify_implausible(readings, "pm25").filter("pm25 IS NOT NULL")
        )
        .agg(*exact.totals("pm25"))
        .withColumns({"mean": exact.mean("pm25"), "level": exact.banding_mean("pm25")})
        .filter(F.col("level") > POLLUTED_PM25)
    )
    # Gaps and islands: the hour number minus the row number is constant across consecutive hours.
    run_key = hour_number("fecha_hora") - F.row_number().over(
        Window.partitionBy("id_estacion").orderBy("fecha_hora")
    )
    return (
        polluted_hours.withColumn("stretch", run_key)
        .groupBy("id_estacion", "stretch")
        .agg(
            F.min("fecha_hora").alias("first_hour"),
            F.max("fecha_hora").alias("last_hour"),
            F.count("*").alias("hours"),
            F.avg("mean").alias("mean_pm25"),
            F.max("mean").alias("peak_pm25"),
            F.count_if(F.col("level") > DANGEROUS_PM25).alias("dangerous_hours"),
        )
        .filter(F.col("hours") >= least_hours)
        .drop("stretch")
    )


def compute_rolling_particle_means(
    readings: DataFrame, hours_needed: int = 18
) -> DataFrame:
    """Compute trailing 24-hour PM2.5 and PM10 means per station and hour, or null if too few hours have data."""
    pollutants = ("pm25", "pm10")
    station_window = Window.partitionBy("id_estacion").orderBy("hour_number")
    coverage = {
        name: rolling_total(F.count(name), station_window, 24) for name in pollutants
    }
    means = {
        name: rolling_total(F.sum(name), station_window, 24) / coverage[name]
        for name in pollutants
    }
    hourly_means = compute_hourly_means(readings, *pollutants).withColumn(
        "hour_number", hour_number("fecha_hora")
    )
    return hourly_means.select(
        "id_estacion",
        "fecha_hora",
        *(coverage[name].alias(f"hours_{name}") for name in pollutants),
        *(
            F.when(coverage[name] >= hours_needed, means[name]).alias(f"{name}_24h")
            for name in pollutants
        ),
    )


def compute_hour_weekday_profile(readings: DataFrame) -> DataFrame:
    """Compute means per station, weekday and hour, plus the ratio of NO2 to the station's overall mean."""
    partial_agg_columns = ["no2_sum", "no2_count", "pm25_sum", "pm25_count"]
    hourly_totals = group_by_station_hour(
        nullify_implausible(readings, "no2", "pm25")
    ).agg(F.count("*").alias("rows"), *sums_and_counts("no2", "pm25"))
    profile_totals = hourly_totals.groupBy(
        "id_estacion",
        F.dayofweek("fecha_hora").alias("dia_semana"),
        F.hour("fecha_hora").alias("hora_del_dia"),
    ).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("days"),
        *(F.sum(name).alias(name) for name in partial_agg_columns),
    )
    station_window = Window.partitionBy("id_estacion")
    station_mean_no2 = F.try_divide(
        F.sum("no2_sum").over(station_window), F.sum("no2_count").over(station_window)
    )
    return (
        profile_totals.withColumns(
            {
                f"mean_{name}": F.try_divide(f"{name}_sum", f"{name}_count")
                for name in ("no2", "pm25")
            }
        )
        .withColumn("no2_ratio", F.try_divide("mean_no2", station_mean_no2))
        .drop(*partial_agg_columns)
    )


def count_monthly_band_days(readings: DataFrame) -> DataFrame:
    """Count the days in each band per station, month and pollutant, and report the highest daily mean."""
    level = F.col("level")
    band = F.when(F.col("pollutant") == "pm25", PM25_SCALE.classify(level)).otherwise(
        NO2_SCALE.classify(level)
    )
    return (
        group_by_station_day(nullify_implausible(readings, "pm25", "no2"))
        .agg(*exact.totals("pm25", "no2"))
        .unpivot(["id_estacion", "fecha"], ["pm25", "no2"], "pollutant", "total")
        .filter("total.count > 0")
        .withColumn("level", exact.banding_mean("total"))
        .groupBy(
            "id_estacion",
            F.trunc("fecha", "month").alias("mes"),
            "pollutant",
            band.alias("band"),
        )
        .agg(F.count("*").alias("days"), F.max(exact.mean("total")).alias("worst_mean"))
        .withColumn(
            "share",
            F.col("days")
            / F.sum("days").over(Window.partitionBy("id_estacion", "mes", "pollutant")),
        )
        .select(
            "id_estacion", "mes", "pollutant", "band", "days", "share", "worst_mean"
        )
    )


def interpolate_hourly_gaps(
    readings: DataFrame, longest_gap_hours: int = 3
) -> DataFrame:
    """Return hourly NO2 and PM2.5 series with short gaps filled by linear interpolation."""
    series_window = Window.partitionBy("id_estacion", "pollutant").orderBy("fecha_hora")
    return (
        compute_hourly_means(readings, "no2", "pm25")
        .unpivot(["id_estacion", "fecha_hora"], ["no2", "pm25"], "pollutant", "mean")
        .filter("mean IS NOT NULL")
        .withColumns(
            {
                "next_hour": F.lead("fecha_hora").over(series_window),
                "next_mean": F.lead("mean").over(series_window),
            }
        )
        .withColumn("span", hour_number("next_hour") - hour_number("fecha_hora"))
        .withColumn(
            "step",
            F.expr(
                f"explode(sequence(0, if(span - 1 <= {longest_gap_hours}, span - 1, 0)))"
            ),
        )
        .selectExpr(
            "id_estacion",
            "pollutant",
            "fecha_hora + step * INTERVAL 1 HOUR AS fecha_hora",
            "if(step = 0, mean, mean + (next_mean - mean) * step / span) AS concentration",
            "step > 0 AS filled",
        )
    )


def compute_pollutant_correlations(
    readings: DataFrame, least_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation and least-squares fit of hourly means per station and pollutant pair."""
    pollutants = ("no2", "o3", "pm10", "pm25")
    pairs = [f"'{x}', '{y}', {x}, {y}" for x, y in combinations(pollutants, 2)]
    moments = (
        group_by_station_hour(nullify_implausible(readings, *pollutants))
        .agg(*exact.totals(*pollutants))
        .select("id_estacion", *(exact.mean(name).alias(name) for name in pollutants))
        .selectExpr(
            "id_estacion",
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (pollutant_x, pollutant_y, x, y)",
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("id_estacion", "pollutant_x", "pollutant_y")
        .agg(
            F.count("*").alias("hours"),
            F.covar_pop("x", "y").alias("covariance"),
            *(F.avg(name).alias(f"mean_{name}") for name in "xy"),
            # Floating-point error can give a constant series a tiny nonzero variance.
            *(
                F.expr(
                    f"if(min({name}) < max({name}), var_pop({name}), 0) AS variance_{name}"
                )
                for name in "xy"
            ),
        )
        .filter(F.col("hours") >= least_hours)
    )
    stddev_product = "nullif(sqrt(variance_x * variance_y), 0)"
    return moments.selectExpr(
        "id_estacion",
        "pollutant_x",
        "pollutant_y",
        "hours",
        f"least(greatest(covariance, -{stddev_product}), {stddev_product}) / {stddev_product} AS correlation",
        "try_divide(if(variance_y = 0, 0, covariance), variance_x) AS slope",
        "mean_y - slope * mean_x AS intercept",
    )


def compute_clipped_baselines(readings: DataFrame) -> DataFrame:
    """Compute a baseline per station and pollutant: the mean of finite values after iterative outlier removal."""
    pollutants = ["no2", "pm10", "pm25"]
    wide_df = filter_dated(readings).select(
        "id_estacion", *(finite(name).alias(name) for name in pollutants)
    )
    long_df = wide_df.unpivot("id_estacion", pollutants, "pollutant", "value").filter(
        "value IS NOT NULL"
    )
    return clip_outliers(
        long_df.groupBy("id_estacion", "pollutant", "value").count(),
        ["id_estacion", "pollutant"],
    )


def episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_episodes`` on an export."""
    return find_episodes(exports.read_readings(spark, data_dir))


def rolling_particle_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_rolling_particle_means`` on an export."""
    return compute_rolling_particle_means(exports.read_readings(spark, data_dir))


def hour_weekday_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_hour_weekday_profile`` on an export."""
    return compute_hour_weekday_profile(exports.read_readings(spark, data_dir))


def monthly_band_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``count_monthly_band_days`` on an export."""
    return count_monthly_band_days(exports.read_readings(spark, data_dir))


def hourly_gap_fill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``interpolate_hourly_gaps`` on an export."""
    return interpolate_hourly_gaps(exports.read_readings(spark, data_dir))


def pollutant_correlations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_pollutant_correlations`` on an export."""
    return compute_pollutant_correlations(exports.read_readings(spark, data_dir))


def clipped_baselines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_clipped_baselines`` on an export."""
    return compute_clipped_baselines(exports.read_readings(spark, data_dir))
