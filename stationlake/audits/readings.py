"""Audits of bronze readings: coordinates, duplicates, ingestion latency, declared pollutants and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.bands import measurement_bands
from stationlake.functions.geo import is_on_earth, is_zero_point
from stationlake.functions.json_values import decimal_number, json_type, parse_value
from stationlake.functions.measures import finite, finite_sql
from stationlake.functions.periods import whole_seconds_between
from stationlake.operators.sequences import exact_percentile, with_ranks
from stationlake.plans import silver
from stationlake.plans.series import filter_dated, group_by_station_day
from stationlake.schema import MEASURES
from stationlake.sources import exports
from stationlake.sources.scratch import materialize


def _coordinate_status(point_col: str) -> Column:
    """Return the first validation failure for a parsed ``geo_point_2d``, or ``ok``."""
    is_non_numeric = F.lit(False)
    is_missing = F.lit(False)
    coordinates = []
    for key in ("lat", "lon"):
        value_type = json_type(F.try_variant_get(point_col, f"$.{key}", "variant"))
        coordinate = decimal_number(F.try_variant_get(point_col, f"$.{key}", "string"))
        is_non_numeric |= value_type.isin("boolean", "string") & coordinate.isNull()
        is_missing |= value_type.isNull() | ~value_type.isin("number", "string")
        coordinates.append(coordinate)
    return (
        F.when(is_non_numeric, "not_numeric")
        .when(is_missing, "missing")
        .when(is_zero_point(*coordinates), "zero_point")
        .when(is_on_earth(*coordinates), "ok")
        .otherwise("out_of_range")
    )


def coordinate_audit(readings: DataFrame) -> DataFrame:
    """Count rows per station and coordinate validation status, with first and last seen times.

    Rows are pre-aggregated by raw coordinate string, so each distinct string is parsed once per station.
    """
    point_counts = (
        filter_dated(readings)
        .groupBy("id_estacion", "geo_point_2d")
        .agg(
            F.count("*").alias("rows"),
            F.min("fecha_carg").alias("first"),
            F.max("fecha_carg").alias("last"),
        )
    )
    return (
        point_counts.withColumn("point", parse_value("geo_point_2d"))
        .groupBy("id_estacion", _coordinate_status("point").alias("problem"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def duplicate_bias(readings: DataFrame) -> DataFrame:
    """Measure how duplicates and corrections inflate the row count and bias the PM2.5 mean per station and day."""
    # Values are finite, so infinity is a safe sentinel for null and min < max detects any conflict.
    null_safe_values = [
        f"coalesce({finite_sql(measure)}, double('inf'))" for measure in MEASURES
    ]
    has_conflict = F.expr(
        " OR ".join(f"min({value}) < max({value})" for value in null_safe_values)
    )
    timestamp_stats = (
        filter_dated(readings)
        .groupBy("id_estacion", "fecha_carg")
        .agg(
            F.count("*").alias("rows"),
            has_conflict.alias("conflicting"),
            F.sum(finite("pm25")).alias("pm25_sum"),
            F.count(finite("pm25")).alias("pm25_count"),
        )
    )
    return group_by_station_day(timestamp_stats).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("instants"),
        F.count_if(F.col("rows") > 1).alias("repeated_instants"),
        F.count_if("conflicting").alias("conflicting_instants"),
        F.try_divide(F.sum("pm25_sum"), F.sum("pm25_count")).alias("mean_all_rows"),
        F.avg(F.try_divide("pm25_sum", "pm25_count")).alias("mean_per_instant"),
    )


def arrival_delays(readings: DataFrame) -> DataFrame:
    """Compute each station's exact latency distribution, in seconds from measurement to first bronze load.

    Percentiles are computed from a histogram of delays to avoid sorting a station's readings in a single partition.
    """
    delay = whole_seconds_between("fecha_carg", F.min("loaded_at")).alias("delay")
    delays = filter_dated(readings).groupBy("id_estacion", "fecha_carg").agg(delay)
    histogram = materialize(delays.groupBy("id_estacion", "delay").count(), "delays")
    return (
        with_ranks(histogram, ["id_estacion"], "delay", F.shiftright("delay", 16))
        .groupBy("id_estacion")
        .agg(
            F.sum("count").alias("readings"),
            F.min("delay").alias("min_seconds"),
            *(
                exact_percentile("delay", percent).alias(f"p{percent}_seconds")
                for percent in (50, 95, 99)
            ),
            F.max("delay").alias("max_seconds"),
            *(
                F.expr(f"sum(if(delay > {hours * 3600}, count, 0)) AS over_{hours}h")
                for hours in (1, 24)
            ),
        )
    )


def declared_vs_measured(readings: DataFrame) -> DataFrame:
    """Count, per station, the rows that declare each pollutant in ``parametros`` and the rows that have a value."""
    declaration_counts = readings.groupBy(
        F.col("objectid").alias("id_estacion"), "parametros"
    ).agg(
        F.count("*").alias("rows"),
        *(F.count(finite(measure)).alias(measure) for measure in MEASURES),
    )
    entries = F.expr(
        "transform(split(coalesce(parametros, ''), ','), entry -> replace(lower(trim(entry)), '.', ''))"
    )
    return (
        declaration_counts.withColumn("entries", entries)
        .unpivot(["id_estacion", "rows", "entries"], MEASURES, "pollutant", "measured")
        .withColumn("declared", F.expr("array_contains(entries, pollutant)"))
        .groupBy("id_estacion", "pollutant")
        .agg(
            F.expr("sum(if(declared, rows, 0)) AS declared_rows"),
            F.expr("sum(measured) AS measured_rows"),
            F.expr("sum(if(declared, rows - measured, 0)) AS missing_rows"),
            F.expr("sum(if(declared, 0, measured)) AS undeclared_rows"),
        )
        .withColumn(
            "capture", F.expr("try_divide(declared_rows - missing_rows, declared_rows)")
        )
    )


def label_band_agreement(readings: DataFrame) -> DataFrame:
    """Cross-tabulate the feed's air quality labels against the PM2.5 and NO2 bands."""
    label_total = F.sum("row_count").over(Window.partitionBy("estado_calidad_aire"))
    return (
        silver.measurements(readings)
        .groupBy("estado_calidad_aire", *measurement_bands())
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id_estacion").alias("stations"),
        )
        .withColumn("share_of_label", F.col("row_count") / label_total)
    )


def coordinate_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``coordinate_audit`` on an export."""
    return coordinate_audit(exports.read_readings(spark, data_dir))


def duplicate_bias_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``duplicate_bias`` on an export."""
    return duplicate_bias(exports.read_readings(spark, data_dir))


def arrival_delays_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``arrival_delays`` on an export."""
    return arrival_delays(exports.read_readings(spark, data_dir))


def declared_vs_measured_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``declared_vs_measured`` on an export."""
    return declared_vs_measured(exports.read_readings(spark, data_dir))


def label_band_agreement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``label_band_agreement`` on an export."""
    return label_band_agreement(exports.read_readings(spark, data_dir))
