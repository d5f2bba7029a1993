"""Streaming marts that, after every batch, match a full rebuild over all rows received so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake import schema
from stationlake.plans import silver
from stationlake.plans.marts import (
    DAILY,
    STATION_COLUMNS,
    WEEKLY,
    Mart,
    merge_summaries,
)
from stationlake.sources import exports
from stationlake.sources.lake import Lake, sandbox
from stationlake.sources.tables import empty_dataframe
from stationlake.streaming.batches import process_available_batches
from stationlake.streaming.running_totals import RunningTotals


def select_mart_inputs(lake: Lake, readings: DataFrame) -> DataFrame:
    """Select the silver columns the summaries need. Batches are read in full, so columns must be pruned on the stream."""
    measurements = silver.measurements(readings, lake.settings().city)
    return measurements.select(
        silver.TIME_COLUMN, *STATION_COLUMNS, *schema.MEASURES, "loaded_at"
    )


class LiveMart:
    """The ``<mart>_live`` table of an hourly, daily or weekly mart. Only one stream may write to it."""

    def __init__(self, lake: Lake, mart: Mart) -> None:
        self.name = f"{mart.name}_live"
        self._mart = mart
        template_df = self._summaries(
            select_mart_inputs(lake, empty_dataframe(lake.spark, schema.READINGS))
        )
        output_columns = mart.figures()
        merge_exprs = [
            *merge_summaries(),
            F.max("last_loaded_at").alias("last_loaded_at"),
        ]
        self._totals = RunningTotals(
            lake,
            self.name,
            template_df,
            [*mart.grain, *STATION_COLUMNS],
            merge_exprs,
            output_columns,
        )
        self.folder = self._totals.table.folder
        self._published = self._totals.table.columns.names[: len(output_columns)]

    def add(self, measurements: DataFrame, batch_id: int) -> None:
        """Aggregate one batch of ``select_mart_inputs`` rows and merge it into the mart."""
        self._totals.add(self._summaries(measurements), batch_id)

    def read(self) -> DataFrame:
        """Return the mart's columns and the latest load time of each group."""
        return self._totals.table.read().select(*self._published, "last_loaded_at")

    def _summaries(self, measurements: DataFrame) -> DataFrame:
        return self._mart.summarize(
            measurements, F.max("loaded_at").alias("last_loaded_at")
        )


def update_live_mart(lake: Lake, readings: DataFrame, mart: Mart) -> DataFrame:
    """Update and return a live mart from a stream of bronze rows, which may arrive out of order."""
    live_mart = LiveMart(lake, mart)
    process_available_batches(
        lake,
        live_mart.name,
        select_mart_inputs(lake, readings),
        live_mart.add,
        [live_mart.folder],
    )
    return live_mart.read()


def update_daily_mart(lake: Lake, readings: DataFrame) -> DataFrame:
    """Update the daily mart, correcting past days when late rows arrive."""
    return update_live_mart(lake, readings, DAILY)


def update_weekly_mart(lake: Lake, readings: DataFrame) -> DataFrame:
    """Update the weekly mart without overwriting a completed week with partial data."""
    return update_live_mart(lake, readings, WEEKLY)


def daily_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``update_daily_mart`` on a stream of an export's bronze rows."""
    return update_daily_mart(sandbox(spark), exports.stream_readings(spark, data_dir))


def weekly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``update_weekly_mart`` on a stream of an export's bronze rows."""
    return update_weekly_mart(sandbox(spark), exports.stream_readings(spark, data_dir))
