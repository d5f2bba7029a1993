"""Streaming ingestion of raw files. Each is loaded exactly once, regardless of its hour folder or arrival time.

A file source over the raw zone would track every file name on the driver. Instead, tasks list the zone and record new
files in an arrivals table inside the checkpoint. The stream reads that table, and each batch opens the files it lists.
Records already in bronze, from another job or an earlier checkpoint, are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake import schema
from stationlake.jobs import bronze
from stationlake.plans import records
from stationlake.plans.marts import HOURLY
from stationlake.session import run_concurrently
from stationlake.sources import exports, raw_files
from stationlake.sources.folders import Folder
from stationlake.sources.lake import Lake, sandbox
from stationlake.sources.raw_files import BYTES_PER_STEP
from stationlake.sources.tables import LoadTable
from stationlake.streaming.batches import (
    CheckpointMismatchError,
    process_available_batches,
    make_load_id,
    get_stream_id,
)
from stationlake.streaming.live_marts import LiveMart, select_mart_inputs


def _load_batch(
    lake: Lake, stream_name: str, lines_df: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch's valid records, rejected records and file names to their tables, and return all valid records.

    If this stream wrote every bronze load, its checkpoint guarantees that the files are new.
    """
    load_prefix = f"{stream_name}-{get_stream_id(lake, stream_name)}"
    load_id = make_load_id(load_prefix, batch_id)
    files_df = lines_df.filter("line_no = 1")
    if any(
        not existing_id.startswith(load_prefix)
        for existing_id in lake.bronze.load_ids()
    ):
        bronze.load_missing(lake, lines_df, load_id=load_id)
        lake.loaded_files.append(
            files_df.join(lake.loaded_files.read(), "file_path", "left_anti"), load_id
        )
        return records.accepted(lines_df).withColumn("loaded_at", F.current_timestamp())
    appended_df, *_ = run_concurrently(
        lake.spark,
        lambda: lake.append_readings(records.accepted(lines_df), load_id),
        lambda: lake.quarantine.append(records.rejected(lines_df), load_id),
        lambda: lake.loaded_files.append(files_df, load_id),
    )
    return appended_df


def _process_new_files(
    lake: Lake,
    stream_name: str,
    batch_handler: Callable[[DataFrame, int], object],
    sink_tables: Sequence[Folder],
    bytes_per_batch: int,
) -> None:
    """Call ``batch_handler`` with the parsed lines and id of each batch of new files, any interrupted batch first."""
    checkpoint = Folder(lake.spark, lake.checkpoint(stream_name))
    arrivals_table = LoadTable(
        lake.spark, checkpoint.join("arrivals"), schema.LISTED_FILES
    )
    known_files_df = None

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        with raw_files.read_listed(
            files_df, lake.raw_zone, kept_as=records.parsed
        ) as lines_df:
            batch_handler(lines_df, batch_id)

    def process_pending_batches() -> None:
        process_available_batches(
            lake,
            stream_name,
            arrivals_table.read_stream(),
            process_batch,
            sink_tables,
            follows_bronze=False,
        )

    lake.bronze.require()
    if arrivals_table.has_loads():
        process_pending_batches()
        known_files_df = arrivals_table.read()
    elif checkpoint.has_match("offsets/[0-9]*"):
        raise CheckpointMismatchError(
            f"{checkpoint.path} lacks its table of arrivals: reset it, and any mart that it keeps"
        )
    for files_df in raw_files.list_in_batches(
        lake.spark, lake.raw_zone, known_files_df, bytes_per_batch
    ):
        arrivals_table.create().append(files_df)
        process_pending_batches()


def ingest(lake: Lake, bytes_per_batch: int = BYTES_PER_STEP) -> None:
    """Load new raw files, writing valid records to bronze and everything else to quarantine."""
    _process_new_files(
        lake,
        "ingest",
        lambda lines_df, batch_id: _load_batch(lake, "ingest", lines_df, batch_id),
        [],
        bytes_per_batch,
    )


def ingest_to_hourly(lake: Lake, bytes_per_batch: int = BYTES_PER_STEP) -> DataFrame:
    """Like ``ingest``, but also add each file's records to the live hourly mart, and return the mart."""
    hourly_mart = LiveMart(lake, HOURLY)

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        hourly_mart.add(
            select_mart_inputs(
                lake, _load_batch(lake, hourly_mart.name, lines_df, batch_id)
            ),
            batch_id,
        )

    _process_new_files(
        lake, hourly_mart.name, process_batch, [hourly_mart.folder], bytes_per_batch
    )
    return hourly_mart.read().drop("last_loaded_at")


def summarize_ingested_files(lake: Lake) -> DataFrame:
    """Summarize the bronze and quarantine rows of each ingested file, including files that produced none."""
    return (
        lake.loaded_files.read()
        .unionByName(
            lake.bronze.read().select("file_path", "objectid", "fecha_carg"),
            allowMissingColumns=True,
        )
        .unionByName(
            lake.quarantine.read().select("file_path", "reason"),
            allowMissingColumns=True,
        )
        .groupBy("file_path")
        .agg(
            F.count("objectid").alias("loaded"),
            F.count_if(F.col("reason") == records.BAD_JSON).alias("bad_lines"),
            F.count_if(F.col("reason") != records.BAD_JSON).alias("bad_records"),
            F.count_distinct("objectid").alias("stations"),
            F.max("fecha_carg").alias("newest_reading"),
        )
    )


def _create_lake_with_raw_files(spark: SparkSession, data_dir: str) -> Lake:
    lake = sandbox(spark)
    raw_files.restore(exports.raw_lines(spark, data_dir), lake.raw_zone)
    return lake


def ingest_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and ingest the raw files of an export, and return a per-file summary."""
    lake = _create_lake_with_raw_files(spark, data_dir)
    ingest(lake)
    return summarize_ingested_files(lake)


def ingest_to_hourly_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the raw files of an export, and stream them into an hourly mart."""
    return ingest_to_hourly(_create_lake_with_raw_files(spark, data_dir))
