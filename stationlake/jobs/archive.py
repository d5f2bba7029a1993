"""Compact the raw zone's small files into a verified archive from which any file can be restored unchanged.

The archive is a compressed Parquet table of lines, partitioned by each file's landing date. A separate
manifest holds counts and checksums per city and day. The raw files are never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from stationlake import schema
from stationlake.operators.merge import semi_join, anti_join
from stationlake.session import configure
from stationlake.sources import exports, raw_files
from stationlake.sources.scratch import temporarily_materialized, create_scratch_folder
from stationlake.sources.tables import DatePartitionedTable, collect_distinct_dates

_LINE_KEY = ("file_path", "line_no")
_ARCHIVE_SCHEMA = StructType([*schema.RAW_LINES, StructField("fecha", DateType())])


class ArchiveMismatch(RuntimeError):
    """Raised when the archived lines do not exactly match the source."""


def _build_manifest(lines: DataFrame) -> DataFrame:
    city = F.get(F.split("file_path", "/"), 1).alias("city")
    return lines.groupBy(city, "fecha").agg(
        F.count_distinct("file_path").alias("files"),
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line")).alias("utf8_bytes"),
        F.sum(F.crc32(F.concat_ws(":", *_LINE_KEY, "line"))).alias("checksum"),
    )


def _verify(source_df: DataFrame, archived_df: DataFrame) -> None:
    """Verify the archive against the source line by line, shuffling digests instead of line contents."""
    digest = F.sha2("line", 256).alias("digest")
    expected_df, actual_df = (
        df.select(*_LINE_KEY, "landed_at", digest) for df in (source_df, archived_df)
    )
    actual_df = semi_join(actual_df, expected_df, ["file_path"])
    combined_df = expected_df.withColumn("side", F.lit(1)).union(
        actual_df.withColumn("side", F.lit(-1))
    )
    if (
        mismatches := combined_df.groupBy(*expected_df.columns)
        .agg(F.sum("side").alias("surplus"))
        .filter("surplus <> 0")
        .head(1)
    ):
        raise ArchiveMismatch(
            f"the archive differs from line {mismatches[0].line_no} of {mismatches[0].file_path}"
        )


class Archive:
    """An archive of raw lines and its manifest, stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.lines = DatePartitionedTable(
            configure(spark), f"{path}/lines", _ARCHIVE_SCHEMA, "fecha"
        )
        self.manifest = DatePartitionedTable(
            spark,
            f"{path}/manifest",
            _build_manifest(self.lines.read([])).schema,
            "fecha",
        )

    def add(self, lines: DataFrame) -> None:
        """Insert lines not yet archived, and update the manifest only after verification passes.

        ``lines`` must contain complete files. Only the partitions for their landing dates are read or written.
        """
        self.lines.recover()
        files_df = lines.groupBy("file_path").agg(
            F.to_date(F.min("landed_at")).alias("fecha")
        )
        with temporarily_materialized(files_df, "files") as file_dates_df:
            days = collect_distinct_dates(file_dates_df, "fecha")
            self.lines.insert(
                anti_join(lines, self.lines.read(days), _LINE_KEY).join(
                    file_dates_df, "file_path"
                )
            )
        _verify(lines, self.lines.read(days))
        self.manifest.merge(_build_manifest(self.lines.read(days)), ["fecha", "city"])

    def restore(self, root: str, days: Sequence[date] | None = None) -> None:
        """Restore the files that landed on ``days`` (all by default) to their original paths under ``root``."""
        partition_dates = None if days is None else [day.isoformat() for day in days]
        raw_files.restore(self.lines.require().read(partition_dates), root)


def archive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive an export's raw lines in the scratch folder, and return the manifest."""
    archive = Archive(spark, create_scratch_folder(spark, "archive").path)
    archive.add(exports.raw_lines(spark, data_dir))
    return archive.manifest.read()
