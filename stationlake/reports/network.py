"""Network-wide reports: hourly and site-type summaries and worst-station rankings. Implausible values are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions import exact
from stationlake.functions.bands import POLLUTED_PM25
from stationlake.functions.measures import pooled_means, sums_and_counts
from stationlake.functions.periods import count_slots, week_start
from stationlake.plans.series import (
    group_by_station_day,
    group_by_station_hour,
    nullify_implausible,
)
from stationlake.sources import exports
from stationlake.sources.scratch import materialize


def compute_hourly_summary(readings: DataFrame) -> DataFrame:
    """Summarize each hour: stations reporting, their mean, median and maximum PM2.5, and the count in the worst bands.

    Station means are rounded to two decimals and bounded by the plausible range, so the exact median
    keeps at most 50,001 counters per hour, regardless of the number of stations.
    """
    station_means = (
        group_by_station_hour(nullify_implausible(readings, "pm25"))
        .agg(*exact.totals("pm25"))
        .withColumn("pm25", exact.rounded_mean("pm25"))
    )
    sort_key = F.when(
        F.col("pm25").isNotNull(),
        F.struct((-F.col("pm25")).alias("level"), "id_estacion"),
    )
    return station_means.groupBy("fecha_hora").agg(
        F.count("*").alias("stations"),
        F.count("pm25").alias("stations_pm25"),
        F.avg("pm25").alias("mean_pm25"),
        F.median("pm25").alias("median_pm25"),
        F.max("pm25").alias("worst_pm25"),
        F.min(sort_key).id_estacion.alias("worst_station"),
        F.count_if(F.col("pm25") > POLLUTED_PM25).alias(
            f"stations_over_{POLLUTED_PM25}"
        ),
    )


def compute_zone_emission_summary(readings: DataFrame) -> DataFrame:
    """Compute weekly means by zone type and emission type, with subtotals. Station-days are weighted equally."""
    type_cols = {
        name: F.expr(f"coalesce(nullif(lower(trim({source})), ''), 'unknown')")
        for name, source in {
            "tipo_zona": "tipozona",
            "tipo_emision": "tipoemisio",
        }.items()
    }
    # Aggregate first so that the types are normalized once per raw value and day, not once per reading.
    by_raw_type = group_by_station_day(
        nullify_implausible(readings, "no2", "pm25"), "tipozona", "tipoemisio"
    )
    daily_means = (
        by_raw_type.agg(*sums_and_counts("no2", "pm25"))
        .withColumns(type_cols)
        .groupBy("id_estacion", "fecha", *type_cols)
        .agg(*pooled_means("no2", "pm25"))
        .withColumn("inicio_semana", week_start("fecha"))
    )
    grouping_sets = [
        ["inicio_semana", *cols]
        for cols in (type_cols, ["tipo_zona"], ["tipo_emision"], [])
    ]
    level_expr = """CASE WHEN tipo_zona IS NULL THEN if(tipo_emision IS NULL, 'all', 'emission')
                    ELSE if(tipo_emision IS NULL, 'zone', 'both') END AS level"""
    return (
        daily_means.groupingSets(grouping_sets, "inicio_semana", *type_cols)
        .agg(
            F.count_distinct("id_estacion").alias("stations"),
            F.count("*").alias("units"),
            F.avg("no2").alias("mean_no2"),
            F.avg("pm25").alias("mean_pm25"),
        )
        .selectExpr(
            "inicio_semana",
            level_expr,
            *type_cols,
            "stations",
            "units",
            "mean_no2",
            "mean_pm25",
        )
    )


def rank_worst_stations_weekly(
    readings: DataFrame, places: int = 10, days_needed: int = 4
) -> DataFrame:
    """Return each week's top ``places`` stations by mean PM2.5, with their previous week's mean and rank.

    No week is fully ranked. Each task emits only its local top N, and a top station's previous rank is
    computed by counting the stations that ranked above it.
    """
    join_keys = ["inicio_semana", "id_estacion"]
    weekly_means = materialize(
        nullify_implausible(readings, "pm25")
        .filter("pm25 IS NOT NULL")
        .groupBy(week_start("fecha_carg").alias("inicio_semana"), "id_estacion")
        .agg(
            count_slots(F.dayofweek("fecha_carg")).alias("days"), *exact.totals("pm25")
        )
        .filter(F.col("days") >= days_needed)
        .select(*join_keys, "days", exact.rounded_mean("pm25").alias("mean_pm25")),
        "weeks",
    )
    rank_window = Window.partitionBy("inicio_semana").orderBy(
        F.desc("mean_pm25"), "id_estacion"
    )
    previous_week = weekly_means.select(
        F.date_add("inicio_semana", 7), "id_estacion", "mean_pm25"
    )
    top_stations = (
        weekly_means.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= places)
        .join(previous_week.toDF(*join_keys, "previous_mean"), join_keys, "left")
    )
    # Safe to broadcast: there are at most ``places`` rows per calendar week.
    previous_ranks = (
        F.broadcast(top_stations)
        .join(
            previous_week.toDF("inicio_semana", "rival", "rival_mean"), "inicio_semana"
        )
        .filter(
            "rival_mean > previous_mean OR rival_mean = previous_mean AND rival <= id_estacion"
        )
        .groupBy(*join_keys)
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    return top_stations.join(previous_ranks, join_keys, "left").select(
        "inicio_semana",
        "rank",
        "id_estacion",
        "days",
        "mean_pm25",
        "previous_mean",
        "previous_rank",
    )


def hourly_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_hourly_summary`` on the export in ``data_dir``."""
    return compute_hourly_summary(exports.read_readings(spark, data_dir))


def zone_emission_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_zone_emission_summary`` on the export in ``data_dir``."""
    return compute_zone_emission_summary(exports.read_readings(spark, data_dir))


def worst_stations_weekly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``rank_worst_stations_weekly`` on the export in ``data_dir``."""
    return rank_worst_stations_weekly(exports.read_readings(spark, data_dir))
