"""Running data quality counts per load hour, used to detect a broken feed before the marts are built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.measures import finite, is_plausible
from stationlake.functions.periods import hour_start, hours
from stationlake.schema import MEASURES
from stationlake.sources import exports
from stationlake.sources.lake import Lake, sandbox
from stationlake.streaming.batches import process_available_batches
from stationlake.streaming.running_totals import RunningTotals

_STREAM_NAME = "load_monitor"


def _quality_flags(late_after_hours: int) -> dict[str, Column]:
    measured_at = F.col("fecha_carg")
    loaded_at = F.col("loaded_at")
    return {
        "undated": measured_at.isNull(),
        "unnamed": F.col("nombre").isNull(),
        "no_measures": F.coalesce(*map(finite, MEASURES)).isNull(),
        "out_of_range": ~(
            is_plausible("no2") & is_plausible("pm25") & is_plausible("pm10")
        ),
        "late": loaded_at > measured_at + hours(late_after_hours),
        "future": measured_at > loaded_at,
    }


def update_load_monitor(
    lake: Lake, readings: DataFrame, late_after_hours: int = 3
) -> DataFrame:
    """Update and return the quality counts from a stream of bronze rows, which may arrive out of order.

    Totals are stored per hour and station, which keeps the station count exact and makes issues traceable
    to a station. Hourly counts are recomputed from these totals for the dates each batch affects.
    """
    flags = _quality_flags(late_after_hours)
    key = ["load_hour", "objectid"]
    flagged_df = readings.select(
        hour_start("loaded_at").alias("load_hour"),
        "objectid",
        F.lit(1).alias("row_count"),
        *(
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in flags.items()
        ),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("row_count", *flags)]
    station_totals = RunningTotals(
        lake,
        f"{_STREAM_NAME}_stations",
        flagged_df.groupBy(*key).agg(*sum_exprs),
        key,
        sum_exprs,
    )

    def compute_hourly_counts(dates: list[str]) -> DataFrame:
        hourly_df = (
            station_totals.table.read(dates)
            .groupBy("load_hour")
            .agg(F.count("*").alias("stations"), *sum_exprs)
        )
        return hourly_df.select("load_hour", "row_count", "stations", *flags)

    counts_table = lake.dated_table(
        "gold", _STREAM_NAME, compute_hourly_counts([]).schema, "load_hour"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = station_totals.add(
            batch_df.groupBy(*key).agg(*sum_exprs), batch_id
        )
        counts_table.merge(compute_hourly_counts(affected_dates), ["load_hour"])

    process_available_batches(
        lake, _STREAM_NAME, flagged_df, process_batch, [station_totals.table.folder]
    )
    return counts_table.read()


def load_monitor_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``update_load_monitor`` on a stream of an export's bronze rows."""
    return update_load_monitor(sandbox(spark), exports.stream_readings(spark, data_dir))
