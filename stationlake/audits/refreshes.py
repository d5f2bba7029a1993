"""Audits of incremental mart refreshes: merge key conflicts, freshness, late-arriving rows and truncated weeks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.measures import finite
from stationlake.functions.periods import (
    count_slots,
    hour_number,
    week_start,
    whole_seconds_between,
)
from stationlake.jobs import gold, silver_view
from stationlake.jobs.gold_replays import replay_all
from stationlake.operators.merge import find_duplicate_keys
from stationlake.operators.sequences import with_preceding_aggregate
from stationlake.plans import deltas, silver
from stationlake.plans.marts import MARTS, WEEKLY_LOOKBACK_DAYS, Mart
from stationlake.plans.schedule import get_mart_builds
from stationlake.plans.series import filter_dated, group_by_station_day
from stationlake.session import run_concurrently
from stationlake.sources import exports
from stationlake.sources.exports import FIRST_RUN_AT, SECOND_RUN_ON
from stationlake.sources.scratch import materialize


def merge_key_conflicts(
    measurements: DataFrame,
    stored: Mapping[Mart, DataFrame],
    run_date: date | None = None,
) -> DataFrame:
    """Find merge keys with multiple source rows in the next incremental run, without modifying any mart.

    A duplicate key would fail a strict merge if it already exists in the mart.
    """

    def find_conflicts(mart: Mart) -> DataFrame:
        incoming = mart.build(
            deltas.select_pending(
                measurements, stored[mart], mart.period, mart.policy, run_date
            )
        )
        duplicate_keys = materialize(
            find_duplicate_keys(incoming, mart.key, "incoming_rows"), "repeated"
        )
        recent = stored[mart].filter(
            F.col(mart.period) >= duplicate_keys.agg(F.min(mart.period)).scalar()
        )
        return duplicate_keys.join(
            recent.groupBy(*mart.key).count(), list(mart.key), "left"
        ).selectExpr(
            f"'{mart.name}' AS mart",
            f"timestamp({mart.period}) AS period_start",
            "id_estacion",
            "incoming_rows",
            "coalesce(count, 0) AS stored_rows",
            "count IS NOT NULL AS blocks_merge",
        )

    mart_conflicts = run_concurrently(
        measurements.sparkSession, *(partial(find_conflicts, mart) for mart in stored)
    )
    return reduce(DataFrame.unionByName, mart_conflicts)


def reconcile(measurements: DataFrame, stored: Mapping[Mart, DataFrame]) -> DataFrame:
    """Return the station-weeks where any stored mart's measurement count differs from the bronze row count."""
    sources = {"bronze_rows": (measurements, silver.TIME_COLUMN, F.lit(1))}
    sources |= {
        f"{mart.name}_rows": (df, mart.period, mart.measurements())
        for mart, df in stored.items()
    }
    source_counts = (
        df.select(
            week_start(time_col).alias("inicio_semana"),
            "id_estacion",
            weight.alias(name),
        )
        for name, (df, time_col, weight) in sources.items()
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_counts
        )
        .groupBy("inicio_semana", "id_estacion")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in sources))
        .filter(F.least(*sources) != F.greatest(*sources))
    )


def mart_freshness(
    readings: DataFrame, job_runs: DataFrame, due_hours: int = 1
) -> DataFrame:
    """Measure the latency from a bronze load to the first completed mart build that read it, per load date.

    Rows not yet read by a completed build are ``pending``; rows with latency above ``due_hours`` are ``overdue``.
    Loads and builds are unioned into one timeline and scanned in reverse order to avoid a range join.
    """
    loads = readings.groupBy(F.col("loaded_at").alias("moment")).agg(
        F.count("*").alias("rows")
    )
    builds = get_mart_builds(job_runs).withColumnRenamed("started_at", "moment")
    timeline = materialize(
        loads.unionByName(builds, allowMissingColumns=True), "timeline"
    )
    reverse_timeline = timeline.withColumns(
        {"countdown": -F.unix_micros("moment"), "is_load": F.isnotnull("rows")}
    )
    window_args = {
        "series": [],
        "order": ["countdown", "is_load"],
        "slices": -F.unix_date(F.to_date("moment")),
    }
    return (
        with_preceding_aggregate(
            reverse_timeline, "published_at", F.min, F.col("finished_at"), **window_args
        )
        .filter("is_load")
        .withColumn("wait", whole_seconds_between("moment", "published_at"))
        .groupBy(F.to_date("moment").alias("fecha"))
        .agg(
            F.expr("count(*) AS loads"),
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(if(wait IS NULL, rows, 0)) AS pending"),
            F.expr(f"sum(if(wait > {due_hours * 3600}, rows, 0)) AS overdue"),
            F.expr(
                "sum(double(wait) * rows) / sum(if(wait IS NULL, NULL, rows)) AS mean_wait_seconds"
            ),
            F.expr("max(wait) AS max_wait_seconds"),
        )
    )


def _high_water_marks_at_load(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return, for each load, the high-water mark set by the runs that started before it.

    Loads and runs are unioned into one timeline to avoid a range join. A run's high-water mark is the latest
    measurement time loaded before it, and each load takes the mark of the most recent preceding run.
    """
    loads = (
        filter_dated(readings)
        .groupBy(F.col("loaded_at").alias("moment"))
        .agg(F.max("fecha_carg").alias("newest"))
    )
    run_starts = runs.selectExpr(
        "started_at AS moment", "timestamp(NULL) AS newest"
    ).distinct()
    timeline = materialize(
        loads.unionByName(run_starts).withColumn("is_run", F.col("newest").isNull()),
        "timeline",
    )
    window_args = {
        "series": [],
        "order": ["moment", "is_run"],
        "slices": F.to_date("moment"),
    }
    timeline = with_preceding_aggregate(
        timeline, "seen", F.max, F.col("newest"), **window_args
    )
    timeline = with_preceding_aggregate(
        timeline, "mark", F.max, F.when(F.col("is_run"), F.col("seen")), **window_args
    )
    return timeline.filter("NOT is_run").selectExpr("moment AS loaded_at", "mark")


def rows_behind_high_water_mark(readings: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Count, per day, the late-arriving rows that each mart skipped because they were behind the high-water mark."""
    runs = get_mart_builds(job_runs)
    is_processed = F.coalesce(F.col("loaded_at") <= F.col("last_run"), F.lit(False))
    conditions = {
        "pending": ~is_processed,
        "lost_detail": is_processed & (F.col("fecha_carg") <= F.col("mark")),
        "lost_hourly": is_processed
        & (hour_number("fecha_carg") <= hour_number("mark")),
        "lost_daily": is_processed & (F.to_date("fecha_carg") < F.date_sub("mark", 1)),
    }
    load_counts = filter_dated(readings).groupBy("loaded_at", "fecha_carg").count()
    return (
        load_counts.join(_high_water_marks_at_load(readings, runs), "loaded_at")
        .withColumn("last_run", runs.agg(F.max("started_at")).scalar())
        .groupBy(F.to_date("fecha_carg").alias("fecha"))
        .agg(
            F.sum("count").alias("row_count"),
            *(
                F.sum(F.when(cond, F.col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
        )
    )


def _last_run_covering_date(days: DataFrame, runs: DataFrame) -> DataFrame:
    """Return, for each date, the start time of the last run whose lookback window covers it."""
    window_start = F.date_sub("started_at", WEEKLY_LOOKBACK_DAYS).alias("fecha")
    calendar = days.select("fecha").unionByName(
        runs.select(window_start, "started_at"), allowMissingColumns=True
    )
    return calendar.groupBy("fecha").agg(
        F.max(F.max("started_at")).over(Window.orderBy("fecha")).alias("reached_by")
    )


def _weekly_aggregates(prefix: str, condition: Column) -> list[Column]:
    def sum_matching(col_name: str) -> Column:
        return F.sum(F.when(condition, F.col(col_name)))

    return [
        F.zeroifnull(sum_matching("rows")).alias(f"{prefix}_rows"),
        count_slots(F.when(condition, F.dayofweek("fecha"))).alias(f"{prefix}_days"),
        F.try_divide(sum_matching("pm25_sum"), sum_matching("pm25_count")).alias(
            f"{prefix}_pm25"
        ),
    ]


def weekly_window_truncation(readings: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Compare each station-week's full aggregates with those stored by the scheduled seven-day refresh.

    Each run overwrites a week using only the rows in its lookback window, so the last run to read any of the
    week's rows determines the result. The first run that finds data does a full build with no lookback window.
    """
    runs = get_mart_builds(job_runs)
    week_key = ["inicio_semana", "id_estacion"]
    daily_loads = materialize(
        group_by_station_day(filter_dated(readings), "loaded_at").agg(
            F.count("*").alias("rows"),
            F.sum(finite("pm25")).alias("pm25_sum"),
            F.count(finite("pm25")).alias("pm25_count"),
        ),
        "arrivals",
    )
    runs_with_data = runs.filter(
        F.col("started_at") >= daily_loads.agg(F.min("loaded_at")).scalar()
    )
    loads_with_week = daily_loads.withColumns(
        {
            "inicio_semana": week_start("fecha"),
            "first_run": runs_with_data.agg(F.min("started_at")).scalar(),
        }
    )
    last_run_by_date = F.broadcast(_last_run_covering_date(daily_loads, runs))
    last_read_at = F.greatest("reached_by", "first_run")
    last_writes = (
        loads_with_week.join(last_run_by_date, "fecha")
        .groupBy(*week_key)
        .agg(
            F.max(F.when(F.col("loaded_at") <= last_read_at, last_read_at)).alias(
                "writer"
            )
        )
    )
    stored = F.expr(
        f"loaded_at <= writer AND (writer = first_run OR fecha >= date(writer) - {WEEKLY_LOOKBACK_DAYS})"
    )
    aggregates = [
        *_weekly_aggregates("true", F.lit(True)),
        *_weekly_aggregates("stored", stored),
    ]
    return (
        loads_with_week.join(last_writes, week_key).groupBy(*week_key).agg(*aggregates)
    )


def merge_key_conflicts_query(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = FIRST_RUN_AT,
    run_date: date = SECOND_RUN_ON,
) -> DataFrame:
    """Find merge key conflicts for a run on ``run_date`` against an export's marts as of ``first_run``."""
    initial_readings, _ = exports.split_readings_at(spark, data_dir, first_run)
    stored = {mart: mart.build(silver.measurements(initial_readings)) for mart in MARTS}
    return merge_key_conflicts(
        silver.measurements(exports.read_readings(spark, data_dir)), stored, run_date
    )


def reconcile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full and incremental refreshes on an export, then reconcile the stored marts."""
    lake = replay_all(spark, data_dir)
    return reconcile(
        silver_view.publish(lake),
        {mart: gold.table(lake, mart).read() for mart in MARTS},
    )


def mart_freshness_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``mart_freshness`` on an export."""
    return mart_freshness(
        exports.read_readings(spark, data_dir), exports.job_runs(spark, data_dir)
    )


def rows_behind_high_water_mark_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``rows_behind_high_water_mark`` on an export."""
    return rows_behind_high_water_mark(
        exports.read_readings(spark, data_dir), exports.job_runs(spark, data_dir)
    )


def weekly_window_truncation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``weekly_window_truncation`` on an export."""
    return weekly_window_truncation(
        exports.read_readings(spark, data_dir), exports.job_runs(spark, data_dir)
    )
