"""Tests for shuffle volume and input size per task. All readings are synthetic."""

from __future__ import annotations

import gzip
import json
import random
import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stationlake import schema
from stationlake.jobs import gold, withdrawals
from stationlake.plans.marts import DETAIL
from stationlake.reports import stations
from stationlake.sources import exports
from stationlake.sources.tables import is_clustered_by_date
from tests.made_up import make_arrow_table, list_files, make_dataframe, make_reading

STATIONS, ROWS = 500, 40_000


def collect_stage_metrics(spark, job):
    """Run ``job`` and return the metrics for each of its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def measure_shuffle_write_bytes(spark, job):
    return sum(stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, job))


def measure_shuffle_write_records(spark, job):
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, job)
    )


@pytest.fixture
def polls(spark):
    """Return readings from consecutive polls of all stations. Each row repeats 256 bytes of station metadata."""
    readings_df = spark.range(0, ROWS, 1, 1).selectExpr(
        f"id % {STATIONS} AS objectid",
        f"timestamp_seconds(1735689600 + id div {STATIONS} * 1800) AS fecha_carg",
        "timestamp '2025-01-09' AS loaded_at",
        f"sha2(string(id % {STATIONS}), 512) AS geo_shape",
        f"sha2(string(id % {STATIONS}) || ' street', 512) AS direccion",
    )
    return readings_df.unionByName(make_dataframe(spark, []), allowMissingColumns=True)


def test_load_does_not_shuffle_station_metadata_per_row(spark, lake, polls):
    assert (
        measure_shuffle_write_bytes(spark, lambda: lake.bronze.append(polls))
        < 64 * ROWS
    )
    assert lake.bronze.read().count() == ROWS


@pytest.mark.parametrize(
    "broadcast_keys, most_rows", [(gold.BROADCAST_KEYS, 100), (0, 4 * ROWS)]
)
def test_withdrawal_stays_within_shuffle_record_limit(
    spark, lake, polls, monkeypatch, broadcast_keys, most_rows
):
    monkeypatch.setattr(gold, "BROADCAST_KEYS", broadcast_keys)
    lake.bronze.append(
        polls.unionByName(
            make_dataframe(spark, [make_reading(1, "2025-01-01 10:00", no2=-999.0)])
        )
    )
    gold.refresh_all(lake, marts=[DETAIL])
    assert (
        measure_shuffle_write_records(spark, lambda: withdrawals.withdraw(lake))
        < most_rows
    )
    assert lake.bronze.read().count() == gold.table(lake, DETAIL).read().count() == ROWS


def test_detail_mart_builds_from_date_partitioned_bronze_without_shuffle(
    spark, lake, polls
):
    lake.bronze.append(polls)
    assert (
        measure_shuffle_write_records(
            spark, lambda: gold.refresh_all(lake, marts=[DETAIL])
        )
        < 100
    )
    detail_table = gold.table(lake, DETAIL)
    assert (detail_table.read().count(), len(list_files(detail_table.folder.path))) == (
        ROWS,
        2,
    )
    assert not is_clustered_by_date(polls.repartition(4), "fecha_carg")


@pytest.fixture(scope="module")
def heavy_export(tmp_path_factory):
    """Write an export of four 10 MB Parquet files and return its data directory."""
    data_dir = str(tmp_path_factory.mktemp("heavy"))
    readings_dir = Path(exports.readings_path(data_dir))
    readings_dir.mkdir()
    for station_id in range(4):
        row = make_reading(
            station_id,
            "2025-01-01 10:00",
            mediciones=random.Random(station_id).randbytes(5_000_000).hex(),
        )
        pq.write_table(
            make_arrow_table([row], schema.READINGS),
            readings_dir / f"{station_id}.parquet",
            compression="none",
        )
    return data_dir
