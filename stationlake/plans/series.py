"""Station time series used as input to the reports and models.

Readings are aggregated to hours or days as early as possible. Partial aggregation runs in each task before
the shuffle, and even a continuously reporting station is reduced to at most one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stationlake.functions.geo import coordinates, is_on_earth, is_zero_point
from stationlake.functions.measures import plausible
from stationlake.functions.periods import hour_start
from stationlake.operators.merge import max_row_per_key


def filter_dated(readings: DataFrame) -> DataFrame:
    """Keep bronze rows with a non-null timestamp and rename the station ID to ``id_estacion``."""
    return readings.filter("fecha_carg IS NOT NULL").withColumnRenamed(
        "objectid", "id_estacion"
    )


def nullify_implausible(readings: DataFrame, *pollutants: str) -> DataFrame:
    """Return the timestamped rows with implausible values of the given pollutants set to null."""
    return filter_dated(readings).withColumns(
        {pollutant: plausible(pollutant) for pollutant in pollutants}
    )


def group_by_station_hour(df: DataFrame) -> GroupedData:
    """Group timestamped rows by ``id_estacion`` and ``fecha_hora``."""
    return df.groupBy("id_estacion", hour_start("fecha_carg").alias("fecha_hora"))


def group_by_station_day(df: DataFrame, *extra_cols: str) -> GroupedData:
    """Group timestamped rows by ``id_estacion``, ``fecha`` and any ``extra_cols``."""
    return df.groupBy(
        "id_estacion", F.to_date("fecha_carg").alias("fecha"), *extra_cols
    )


def compute_hourly_means(readings: DataFrame, *pollutants: str) -> DataFrame:
    """Average each pollutant's plausible values for every station and hour with at least one row."""
    means = (F.avg(pollutant).alias(pollutant) for pollutant in pollutants)
    return group_by_station_hour(nullify_implausible(readings, *pollutants)).agg(*means)


def with_position(df: DataFrame) -> DataFrame:
    """Parse ``geo_point_2d`` into ``lat`` and ``lon``, keeping only rows with a valid position."""
    lat, lon = F.col("lat"), F.col("lon")
    return df.select("*", coordinates("geo_point_2d")).filter(
        is_on_earth(lat, lon) & ~is_zero_point(lat, lon)
    )


def get_latest_positions(readings: DataFrame) -> DataFrame:
    """Return each station's latest valid position. Each distinct position is parsed once, not once per reading."""
    positions = (
        filter_dated(readings)
        .groupBy("id_estacion", "geo_point_2d")
        .agg(F.max("fecha_carg").alias("last_seen"))
    )
    valid_positions = with_position(positions).drop("geo_point_2d")
    return max_row_per_key(
        valid_positions, ["id_estacion"], ["last_seen", "lat", "lon"]
    ).drop("last_seen")
