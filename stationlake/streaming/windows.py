"""Windowed aggregates with a lateness threshold, over a stream of complete loads in load order.

Lateness is based on each row's own load time, so results do not depend on batch boundaries. The
watermark only evicts the state of windows that can no longer receive on-time rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake import schema
from stationlake.functions import exact
from stationlake.functions.measures import is_plausible
from stationlake.functions.periods import hour_start, hours
from stationlake.plans.marts import HOURLY, STATION_COLUMNS
from stationlake.plans.series import filter_dated
from stationlake.session import run_concurrently
from stationlake.sources.lake import Lake
from stationlake.sources.tables import empty_dataframe
from stationlake.streaming.batches import (
    process_available_batches,
    replay_in_order,
    append_to_audit_table,
)
from stationlake.streaming.live_marts import select_mart_inputs
from stationlake.streaming.running_totals import RunningTotals


def _with_watermark(df: DataFrame, time_column: str, delay_hours: int) -> DataFrame:
    """Add a watermark on ``time_column`` that never advances past the load time.

    Otherwise, one row dated a year ahead would close every window. Spark uses the minimum of a stream's
    watermarks, so a second branch that emits no rows adds a watermark on the load time.
    """
    delay = f"{delay_hours} hours"
    load_time_df = (
        df.select(F.col("loaded_at").alias(time_column))
        .withWatermark(time_column, delay)
        .filter(F.col(time_column).isNull())
    )
    return df.withWatermark(time_column, delay).unionByName(
        load_time_df, allowMissingColumns=True
    )


def _upsert_windows(
    lake: Lake, name: str, windowed_df: DataFrame, key: list[str]
) -> DataFrame:
    """Upsert each window into a gold table whenever it changes, so that open windows are visible too."""
    table = lake.dated_table("gold", name, windowed_df.schema, key[0])
    process_available_batches(
        lake,
        name,
        windowed_df,
        lambda batch_df, _: table.merge(batch_df, key),
        [table.folder],
        output_mode="update",
    )
    return table.read()


def update_hourly_mart(
    lake: Lake, readings: DataFrame, open_hours: int = 3
) -> DataFrame:
    """Update the hourly mart with rows loaded within ``open_hours`` of their hour's end. Other rows go to an audit table.

    The mart itself holds each hour's totals, so the closed hours of a backlog never pass through a state store.
    """
    is_on_time = F.coalesce(
        F.col("loaded_at") < hour_start("fecha_carg") + hours(1 + open_hours),
        F.lit(False),
    )
    name = "hourly_timely"
    key = [HOURLY.period, *STATION_COLUMNS]
    output_columns = HOURLY.figures()

    def compute_totals(measurements: DataFrame) -> DataFrame:
        return HOURLY.summarize(measurements).select(
            *key, *schema.MEASURES, "measurements"
        )

    template_df = compute_totals(
        select_mart_inputs(lake, empty_dataframe(lake.spark, schema.READINGS))
    )
    merge_exprs = [
        *exact.merged_totals(*schema.MEASURES),
        F.sum("measurements").alias("measurements"),
    ]
    mart = RunningTotals(lake, name, template_df, key, merge_exprs, output_columns)
    on_time_df = select_mart_inputs(lake, readings.filter(is_on_time))
    run_concurrently(
        lake.spark,
        lambda: process_available_batches(
            lake,
            name,
            on_time_df,
            lambda batch_df, batch_id: mart.add(compute_totals(batch_df), batch_id),
            [mart.table.folder],
        ),
        lambda: append_to_audit_table(
            lake, "hourly_late_rows", readings.filter(~is_on_time)
        ),
    )
    return mart.table.read().select(*mart.table.columns.names[: len(output_columns)])


def update_ozone_means(
    lake: Lake, readings: DataFrame, lateness_hours: int = 24
) -> DataFrame:
    """Update each station's ozone means over eight-hour windows that slide by one hour."""
    is_on_time = F.col("loaded_at") <= F.col("fecha_carg") + hours(lateness_hours)
    valid_df = (
        filter_dated(readings)
        .filter(is_plausible("o3") & is_on_time)
        .select("id_estacion", "fecha_carg", "o3", "loaded_at")
    )
    windowed_df = (
        _with_watermark(valid_df, "fecha_carg", lateness_hours)
        .groupBy("id_estacion", F.window("fecha_carg", "8 hours", "1 hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg("o3").alias("mean_o3"),
            F.max("o3").alias("max_o3"),
        )
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .select(
            "id_estacion",
            "window_start",
            "window_end",
            "row_count",
            "mean_o3",
            "max_o3",
        )
    )
    return _upsert_windows(
        lake, "ozone_8h", windowed_df, ["window_start", "id_estacion"]
    )


def hourly_mart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an export's loads through ``update_hourly_mart``, restarting the stream partway through."""
    return replay_in_order(spark, data_dir, update_hourly_mart)


def ozone_means_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay an export's loads through ``update_ozone_means``, restarting the stream partway through."""
    return replay_in_order(spark, data_dir, update_ozone_means)
