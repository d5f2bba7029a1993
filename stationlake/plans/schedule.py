"""Extract the runs of the two hourly jobs from the scheduler log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationlake.functions.periods import hour_start


def get_bronze_loads(job_runs: DataFrame) -> DataFrame:
    """Return bronze loads of any status. Each reads the ``folder_hour`` in which it started, even if it ran late."""
    return job_runs.filter("job = 'bronze_load'").withColumn(
        "folder_hour", hour_start("started_at")
    )


def get_mart_builds(job_runs: DataFrame) -> DataFrame:
    """Return successful mart builds. Each read the bronze rows loaded as of its start time."""
    return job_runs.filter("job = 'mart_build' AND status = 'ok'").select(
        "started_at", "finished_at"
    )
