"""Readers for exports: directories with one Parquet file or directory per table, named ``<table>.parquet``.

The library's ``*_query`` functions take a session and an export directory, which they treat as read-only.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake import schema
from stationlake.session import configure
from stationlake.sources.tables import BOUNDED_BATCH_OPTIONS, UNLIMITED_FILE_AGE_OPTIONS

# Incremental jobs replay an export in two runs. By default, the first sees rows loaded before
# FIRST_RUN_AT, and the second sees all rows and uses SECOND_RUN_ON as its run date.
FIRST_RUN_AT = datetime(2025, 1, 5, 13, tzinfo=UTC)
SECOND_RUN_ON = date(2025, 1, 7)


def _read(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    return configure(spark).read.schema(table_schema).parquet(path)


def readings_path(data_dir: str) -> str:
    """Return the path to an export's bronze readings."""
    return f"{data_dir}/bronze_readings.parquet"


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze readings with their load timestamps."""
    return _read(spark, readings_path(data_dir), schema.READINGS)


def split_readings_at(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split the bronze readings into those loaded before ``cutoff`` and those loaded at or after it."""
    readings = read_readings(spark, data_dir)
    is_before_cutoff = F.col("loaded_at") < cutoff
    return readings.filter(is_before_cutoff), readings.filter(~is_before_cutoff)


def _read_stream(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    reader = (
        configure(spark)
        .readStream.schema(schema.READINGS)
        .options(**UNLIMITED_FILE_AGE_OPTIONS, **options)
    )
    # A streaming source cannot point at a single file, but a glob matches either a file or a directory.
    return reader.parquet(readings_path(data_dir).removesuffix("parquet") + "{parquet}")


def stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bronze readings directly from the export in bounded micro-batches, in no particular order."""
    return _read_stream(spark, data_dir, **BOUNDED_BATCH_OPTIONS)


def stream_loads(
    spark: SparkSession, data_dir: str, cutoff: datetime, resumed: bool
) -> DataFrame:
    """Stream complete bronze loads directly from the export: those before ``cutoff``, plus the rest if ``resumed``.

    A file source processes each file once, and a file may contain rows on both sides of the cutoff. The later
    rows therefore use a separate source, which matches no files until the stream is resumed.
    """
    is_before_cutoff = F.col("loaded_at") < cutoff
    resumed_stream = _read_stream(
        spark, data_dir, pathGlobFilter="*" if resumed else "_no_file"
    )
    return (
        _read_stream(spark, data_dir)
        .filter(is_before_cutoff)
        .unionByName(resumed_stream.filter(~is_before_cutoff))
    )


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw file contents, one row per line of text."""
    return _read(spark, f"{data_dir}/raw_lines.parquet", schema.RAW_LINES)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feeds' API responses, one row per request attempt."""
    return _read(spark, f"{data_dir}/api_responses.parquet", schema.RESPONSES)


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run history of the hourly bronze load and mart build."""
    return _read(spark, f"{data_dir}/job_runs.parquet", schema.JOB_RUNS)


def declared_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-defined data quality tests for the bronze table."""
    return _read(spark, f"{data_dir}/declared_tests.parquet", schema.DECLARED_TESTS)
