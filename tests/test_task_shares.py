"""Tests that rows per task stay bounded regardless of session settings. All readings are synthetic."""

from __future__ import annotations

import pytest

from stationlake import session
from stationlake.jobs import gold
from stationlake.plans import marts, silver
from stationlake.reports import limits, stations
from stationlake.sources.lake import Lake
from tests.comparing import collect_tuples
from tests.made_up import parse_utc, make_dataframe
from tests.test_volumes import collect_stage_metrics

STATIONS, HOURS, SHARE = 2000, 6, 500
ROWS = STATIONS * HOURS


@pytest.fixture
def narrow(spark, monkeypatch):
    """A session with one shuffle partition and the rows-per-task target scaled down to fit the test data."""
    monkeypatch.setattr(session, "ROWS_PER_SHUFFLE_TASK", SHARE)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "1")
    new_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    new_session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return session.configure(new_session)


@pytest.fixture
def lake(narrow, tmp_path):
    return Lake(narrow, str(tmp_path / "lake")).create()


@pytest.fixture
def readings(narrow):
    df = narrow.range(0, ROWS, 1, 2).selectExpr(
        f"id % {STATIONS} AS objectid",
        f"timestamp_seconds(1735689600 + id div {STATIONS} * 3600) AS fecha_carg",
        "fecha_carg AS loaded_at",
        "250D AS no2",
    )
    return df.unionByName(make_dataframe(narrow, []), allowMissingColumns=True)


@pytest.fixture
def measurements(readings):
    return silver.measurements(readings)


def run_and_assert_task_counts(spark, job):
    """Run ``job``, assert that each stage has enough tasks for the shuffle records it reads, and return the result."""
    results = []
    stages = collect_stage_metrics(spark, lambda: results.append(job()))
    assert (
        max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages)
        <= 3 * SHARE
    )
    return results[0]


def test_tune_partitions_never_increases_partition_size(narrow, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_SCAN_TASK", SHARE)
    for initial_size, row_count, expected_size in [
        ("1g", SHARE, "1g"),
        ("1g", 8 * SHARE, "16m"),
        ("2m", 2 * SHARE, "2m"),
        ("1g", 0, "1g"),
    ]:
        narrow.conf.set("spark.sql.files.maxPartitionBytes", initial_size)
        session.tune_partitions(narrow.range(0, row_count, 1, 1))
        assert narrow.conf.get("spark.sql.files.maxPartitionBytes") == expected_size
    assert (
        narrow.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "8"
    )


def test_refresh_affected_keys_bounds_task_size(narrow, lake, measurements):
    since = parse_utc("2025-01-01 01:00")
    written_df = run_and_assert_task_counts(
        narrow,
        lambda: gold.refresh_affected_keys(lake, marts.HOURLY, measurements, since),
    )
    assert collect_tuples(written_df.groupBy("action").count()) == [
        ("inserted", ROWS - STATIONS)
    ]


def test_upsert_latest_bounds_task_size(narrow, lake, measurements):
    assert (
        run_and_assert_task_counts(
            narrow, lambda: gold.upsert_latest(lake, measurements)
        )
        .read()
        .count()
        == ROWS
    )


def test_hourly_mart_build_bounds_task_size(narrow, lake, measurements):
    assert (
        run_and_assert_task_counts(
            narrow, lambda: gold.refresh(lake, marts.HOURLY, measurements)
        )
        .read()
        .count()
        == ROWS
    )


def test_backlog_load_into_small_hourly_mart_bounds_task_size(
    narrow, lake, measurements
):
    gold.refresh(
        lake,
        marts.HOURLY,
        measurements.filter("id_estacion = 0 AND hour(loaded_at) = 0"),
    )
    table = run_and_assert_task_counts(
        narrow, lambda: gold.refresh(lake, marts.HOURLY, measurements)
    )
    assert table.read().count() == 1 + ROWS - STATIONS


def test_summarize_partitions_bounds_task_size(narrow, lake, measurements):
    for mart in marts.MARTS:
        gold.table(lake, mart).overwrite(mart.build(measurements))
    summary = run_and_assert_task_counts(
        narrow,
        lambda: collect_tuples(
            gold.summarize_partitions(lake), "stations", "measurements"
        ),
    )
    assert summary == [(STATIONS, ROWS)] * len(marts.MARTS)


def test_small_merge_into_large_mart_bounds_task_size(narrow, lake, measurements):
    narrow.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    mart = marts.hourly_with_lookback(2)
    gold.table(lake, mart).overwrite(mart.build(measurements))
    table = run_and_assert_task_counts(
        narrow, lambda: gold.refresh(lake, mart, measurements.filter("id_estacion = 0"))
    )
    assert table.read().count() == ROWS


def test_station_history_bounds_task_size(narrow, readings):
    versions = run_and_assert_task_counts(
        narrow,
        lambda: collect_tuples(stations.history(readings), "version", "instants"),
    )
    assert versions == [(1, HOURS)] * STATIONS


def test_count_exceedances_bounds_task_size(narrow, readings):
    exceedances = run_and_assert_task_counts(
        narrow,
        lambda: collect_tuples(
            limits.count_exceedances(readings), "pollutant", "exceedances"
        ),
    )
    assert exceedances == [("no2", HOURS)] * STATIONS


def test_latest_status_memory_does_not_scale_with_row_count(narrow):
    def measure_peak_memory(row_count):
        df = narrow.range(0, row_count, 1, 1).selectExpr(
            "id % 2 AS objectid",
            "timestamp_seconds(id) AS fecha_carg",
            "fecha_carg AS loaded_at",
            "double(id) AS no2",
        )
        readings = df.unionByName(make_dataframe(narrow, []), allowMissingColumns=True)
        stages = collect_stage_metrics(
            narrow, lambda: stations.latest_status(readings).collect()
        )
        return max(stage.peakExecutionMemory() for stage in stages)

    assert measure_peak_memory(3_000_000) < 1.5 * measure_peak_memory(1000)


@pytest.mark.parametrize("broadcast_stations", [0, stations.BROADCAST_STATIONS])
def test_latest_status_is_same_with_and_without_broadcast(
    readings, monkeypatch, broadcast_stations
):
    monkeypatch.setattr(stations, "BROADCAST_STATIONS", broadcast_stations)
    statuses = collect_tuples(
        stations.latest_status(readings.union(readings)),
        "id_estacion",
        silver.TIME_COLUMN,
    )
    assert statuses == [
        (station, parse_utc("2025-01-01 05:00")) for station in range(STATIONS)
    ]
