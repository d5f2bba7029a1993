"""Spatial pollution reports: daily grid means, neighbour comparisons and regional episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions import exact
from stationlake.functions.bands import POLLUTED_PM25
from stationlake.functions.measures import pooled_means, sums_and_counts
from stationlake.operators.components import with_component
from stationlake.operators.proximity import Neighbourhoods, build_neighbourhoods
from stationlake.plans.series import (
    group_by_station_day,
    get_latest_positions,
    nullify_implausible,
    with_position,
)
from stationlake.session import run_concurrently
from stationlake.sources import exports
from stationlake.sources.scratch import materialize

NEIGHBOUR_RADIUS_KM = 5.0


def _grid_cell_index(col_name: str) -> Column:
    """Return floor(coordinate * 10), correcting for floating-point error at cell boundaries."""
    return F.expr(
        f"int(rint({col_name} * 10)) - int(rint({col_name} * 10) / 10 > {col_name})"
    )


def compute_daily_grid_means(readings: DataFrame) -> DataFrame:
    """Compute daily NO2 and PM2.5 means per 0.1-degree grid cell, weighting stations equally.

    Rows are pre-aggregated by the raw position string, so a station's position is parsed once per day.
    """
    pollutants = ("no2", "pm25")
    daily_totals = group_by_station_day(
        nullify_implausible(readings, *pollutants), "geo_point_2d"
    ).agg(*sums_and_counts(*pollutants))
    return (
        with_position(daily_totals)
        .groupBy(
            "fecha",
            *(_grid_cell_index(name).alias(f"cell_{name}") for name in ("lat", "lon")),
            "id_estacion",
        )
        .agg(*pooled_means(*pollutants))
        .groupBy("fecha", "cell_lat", "cell_lon")
        .agg(
            F.count("*").alias("stations"),
            *(F.avg(name).alias(f"mean_{name}") for name in pollutants),
            F.max("pm25").alias("worst_pm25"),
        )
    )


def compute_with_neighbourhoods(
    readings: DataFrame, station_days: DataFrame, radius_km: float
) -> tuple[DataFrame, Neighbourhoods]:
    """Materialize ``station_days`` and build the station neighbourhoods concurrently."""
    materialized_days, neighbourhoods = run_concurrently(
        readings.sparkSession,
        lambda: materialize(station_days, "days"),
        lambda: build_neighbourhoods(
            get_latest_positions(readings), "id_estacion", radius_km
        ),
    )
    return materialized_days, neighbourhoods


def _aggregate_daily_pm25(readings: DataFrame) -> DataFrame:
    return group_by_station_day(
        nullify_implausible(readings, "pm25").filter("pm25 IS NOT NULL")
    ).agg(*exact.totals("pm25"))


def compare_with_neighbours(
    readings: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    least_neighbours: int = 2,
) -> DataFrame:
    """Compare each station's daily PM2.5 with its neighbours' median to detect sensor drift and local sources."""
    daily_means = _aggregate_daily_pm25(readings).select(
        "id_estacion", "fecha", exact.mean("pm25").alias("own_pm25")
    )
    station_days, neighbourhoods = compute_with_neighbourhoods(
        readings, daily_means, radius_km
    )
    return (
        neighbourhoods.medians(station_days, ["fecha"], "own_pm25")
        .filter(F.col("neighbours") >= least_neighbours)
        .withColumnRenamed("median", "neighbour_pm25")
        .withColumn("ratio", F.try_divide("own_pm25", "neighbour_pm25"))
    )


def regional_episodes(
    readings: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Find regional pollution episodes as connected components of polluted station-days.

    Edges link neighbouring stations on the same date and consecutive days at the same station. Consecutive
    days are first collapsed into one node (``spell``), giving the graph fewer nodes and much shorter paths.
    """
    # Gaps and islands: the date minus the row number is constant across consecutive dates.
    run_key = F.date_sub(
        "fecha", F.row_number().over(Window.partitionBy("id_estacion").orderBy("fecha"))
    )
    polluted_days = (
        _aggregate_daily_pm25(readings)
        .filter(exact.banding_mean("pm25") > POLLUTED_PM25)
        .select(
            "id_estacion",
            "fecha",
            exact.mean("pm25").alias("mean"),
            run_key.alias("stretch"),
        )
        .withColumn("day_number", F.monotonically_increasing_id())
        .withColumn(
            "spell",
            F.min("day_number").over(Window.partitionBy("id_estacion", "stretch")),
        )
    )
    station_days, neighbourhoods = compute_with_neighbourhoods(
        readings, polluted_days.drop("stretch", "day_number"), radius_km
    )
    return (
        with_component(
            station_days,
            "spell",
            neighbourhoods.links(station_days, ["fecha"], "spell"),
            "event",
        )
        .groupBy("event")
        .agg(
            F.expr(
                "min(struct(fecha AS first_date, id_estacion AS first_station)) AS start"
            ),
            F.max("fecha").alias("last_date"),
            F.count_distinct("id_estacion").alias("stations"),
            F.count("*").alias("station_days"),
            F.max("mean").alias("peak_pm25"),
        )
        .select("start.*", "last_date", "stations", "station_days", "peak_pm25")
    )


def grid_daily_map_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_daily_grid_means`` on an export."""
    return compute_daily_grid_means(exports.read_readings(spark, data_dir))


def neighbour_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compare_with_neighbours`` on an export."""
    return compare_with_neighbours(exports.read_readings(spark, data_dir))


def regional_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``regional_episodes`` on an export."""
    return regional_episodes(exports.read_readings(spark, data_dir))
