"""Test that jobs return the same results when executor state is lost between steps."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from stationlake.definitions import get_definition
from stationlake.reports import spatial
from stationlake.streaming import alerts
from tests.comparing import assert_matches_sql

QUERIES = {
    "regional_episodes": spatial.regional_episodes_query,
    "band_alerts": alerts.band_alerts_query,
}


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle outputs, as Spark does when an executor is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", QUERIES)
def test_job_recovers_from_executor_loss_after_each_write(
    spark, odd_export, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    assert_matches_sql(
        QUERIES[name](spark, odd_export).toArrow(), get_definition(name), odd_export
    )
