"""Streaming deduplication of readings that are redelivered by polling and repeated loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.periods import hours
from stationlake.operators.merge import null_safe_join
from stationlake.plans import silver
from stationlake.schema import MEASURES
from stationlake.session import run_concurrently
from stationlake.sources.lake import Lake
from stationlake.sources.scratch import cached
from stationlake.sources.tables import collect_distinct_dates
from stationlake.streaming.batches import (
    process_available_batches,
    make_load_id,
    replay_in_order,
    append_to_audit_table,
)

_STREAM_NAME = "distinct_readings"
_DEDUP_KEY = ("id_estacion", silver.TIME_COLUMN, *MEASURES)


def _deduplicate_readings(df: DataFrame) -> DataFrame:
    return df.groupBy(*_DEDUP_KEY).agg(F.min("loaded_at").alias("first_loaded_at"))


def distinct_readings(
    lake: Lake, readings: DataFrame, lateness_hours: int = 48
) -> DataFrame:
    """Append each new combination of station, time and measures to a silver table, and return that table.

    Rows that have no event time or arrive too late go to an audit table. The output table serves as the
    deduplication state: each batch is anti-joined with the stored readings for its dates. A watermark would
    evict a future-dated reading from state while duplicates of it could still arrive.
    """
    is_on_time = F.coalesce(
        F.col("loaded_at") <= F.col("fecha_carg") + hours(lateness_hours), F.lit(False)
    )
    valid_df = silver.measurements(readings.filter(is_on_time)).select(
        *_DEDUP_KEY, "loaded_at"
    )
    output_table = lake.load_table(
        "silver",
        _STREAM_NAME,
        _deduplicate_readings(valid_df).schema,
        silver.TIME_COLUMN,
    ).create()

    def append_new_readings(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_deduplicate_readings(batch_df)) as deduped_df:
            new_df = deduped_df
            if output_table.has_loads():
                new_df = null_safe_join(
                    deduped_df,
                    output_table.read_dates(
                        collect_distinct_dates(deduped_df, silver.TIME_COLUMN)
                    ),
                    _DEDUP_KEY,
                    "left_anti",
                )
            output_table.append(new_df, make_load_id(_STREAM_NAME, batch_id))

    run_concurrently(
        lake.spark,
        lambda: process_available_batches(
            lake, _STREAM_NAME, valid_df, append_new_readings, [output_table.folder]
        ),
        lambda: append_to_audit_table(
            lake, "unusable_readings", readings.filter(~is_on_time)
        ),
    )
    return output_table.read()


def distinct_readings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``distinct_readings`` on an export's loads, restarting the stream partway through."""
    return replay_in_order(spark, data_dir, distinct_readings)
