"""Bronze ingestion audits: feed health, schema drift and load coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake import schema
from stationlake.functions.json_values import json_type, parse_elements
from stationlake.functions.periods import count_slots
from stationlake.plans.records import conversions, with_record_counts
from stationlake.plans.responses import deliveries
from stationlake.plans.schedule import get_bronze_loads
from stationlake.sources import exports
from stationlake.sources.raw_files import folder_hour

POLLS_PER_DAY = 48


def feed_health(responses: DataFrame) -> DataFrame:
    """Count failed, empty and non-empty responses, records, and half-hour slots without data per city and day."""
    record_count = F.col("record_count")
    half_hour_slot = F.expr("hour(fetched_at) * 2 + minute(fetched_at) div 30")
    return (
        deliveries(responses)
        .groupBy("city", F.to_date("fetched_at").alias("fecha"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(record_count.isNull()).alias("failed"),
            F.count_if(record_count == 0).alias("empty"),
            F.count_if(record_count > 0).alias("useful"),
            F.zeroifnull(F.sum(record_count)).alias("records"),
            (
                POLLS_PER_DAY - count_slots(F.when(record_count > 0, half_hour_slot))
            ).alias("slots_missed"),
        )
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Profile the fields and JSON types of raw records, with counts and first and last seen times.

    A declared field missing from a record has type ``absent``. A duplicate key is counted once, using its last value.
    """
    record_type = "map<string, variant>"
    # Only lines with a non-object element, such as a number or array, are parsed a second time.
    records = F.coalesce(
        parse_elements("line", record_type),
        F.transform(parse_elements("line"), lambda x: x.try_cast(record_type)),
    )
    keys = F.map_keys("record")
    missing_keys = F.array_except(F.lit(schema.DECLARED.names), keys)
    entries = F.arrays_zip(
        F.concat(keys, missing_keys).alias("field"),
        F.map_values("record").alias("value"),
    )
    deduplicated = F.filter(
        entries,
        lambda x, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), x.field),
    )
    fields = F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(entries)
    return (
        lines.select("file_path", "landed_at", F.explode(records).alias("record"))
        .select("file_path", "landed_at", F.inline(fields))
        .groupBy(
            "field",
            F.coalesce(json_type(F.col("value")), F.lit("absent")).alias("json_type"),
        )
        .agg(
            F.col("field").isin(schema.DECLARED.names).alias("declared"),
            F.count("*").alias("records"),
            F.count_distinct("file_path").alias("files"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
    )


def unparseable_values(lines: DataFrame) -> DataFrame:
    """Count received values and unparseable values (stored as null in bronze) per landing date and field.

    These values do not cause a record to be rejected, so a feed switching to decimal commas would only show up here.
    """
    return (
        conversions(lines)
        .groupBy(F.to_date("landed_at").alias("fecha"), "field")
        .agg(F.count("*").alias("sent"), F.count_if("lost").alias("lost"))
        .withColumn("lost_share", F.col("lost") / F.col("sent"))
    )


def file_load_anomalies(lines: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Return the raw files that the hourly loads did not read exactly once, with the cause for each."""
    files = (
        lines.groupBy("file_path")
        .agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("line_count"))
        .withColumn("folder_hour", folder_hour("file_path"))
    )
    times_read = F.expr("count_if(status = 'ok' AND started_at >= landed_at)")
    cause = (
        F.when(times_read > 1, "read_again")
        .when(F.col("folder_hour").isNull(), "bad_path")
        .when(F.expr("bool_or(status = 'ok')"), "landed_after_run")
        .when(F.count("run_id") > 0, "run_failed")
        .otherwise("no_run")
    )
    return (
        files.join(get_bronze_loads(job_runs), "folder_hour", "left")
        .groupBy("file_path", "folder_hour", "landed_at", "line_count")
        .agg(times_read.alias("times_read"), cause.alias("cause"))
        .filter("times_read <> 1")
    )


def record_load_coverage(lines: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Count the valid records that the hourly loads ingested, missed or duplicated per city and landing date.

    A record is missed if no run read its file, or if it follows an error in its line. A backfill recovers both cases.
    """
    city = F.split_part("file_path", F.lit("/"), F.lit(2)).alias("city")
    landed_counts = (
        with_record_counts(lines)
        .groupBy(city, folder_hour("file_path").alias("folder_hour"), "landed_at")
        .agg(F.sum("good").alias("good"), F.sum("before_error").alias("before_error"))
    )
    return (
        landed_counts.join(get_bronze_loads(job_runs), "folder_hour", "left")
        .groupBy(*landed_counts.columns)
        .agg(
            F.expr("count_if(status = 'ok' AND started_at >= landed_at) AS times_read")
        )
        .groupBy("city", F.to_date("landed_at").alias("fecha"))
        .agg(
            F.expr("sum(good) AS records"),
            F.expr("sum(if(times_read > 0, before_error, 0)) AS loaded"),
            F.expr("sum(if(times_read = 0, good, 0)) AS lost_unread"),
            F.expr(
                "sum(if(times_read > 0, good - before_error, 0)) AS lost_after_error"
            ),
            F.expr("sum(greatest(times_read - 1, 0) * before_error) AS extra_copies"),
        )
    )


def feed_health_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``feed_health`` on an export."""
    return feed_health(exports.responses(spark, data_dir))


def schema_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``schema_drift`` on an export."""
    return schema_drift(exports.raw_lines(spark, data_dir))


def unparseable_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``unparseable_values`` on an export."""
    return unparseable_values(exports.raw_lines(spark, data_dir))


def file_load_anomalies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``file_load_anomalies`` on an export."""
    return file_load_anomalies(
        exports.raw_lines(spark, data_dir), exports.job_runs(spark, data_dir)
    )


def record_load_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``record_load_coverage`` on an export."""
    return record_load_coverage(
        exports.raw_lines(spark, data_dir), exports.job_runs(spark, data_dir)
    )
