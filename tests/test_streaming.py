"""Streaming tests over multiple input batches, including retried micro-batches. Malformed lines are synthetic."""

from __future__ import annotations

import json
import os
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.streaming import DataStreamWriter

from stationlake import schema
from stationlake.definitions import get_definition
from stationlake.session import CLUSTER_SETTINGS
from stationlake.sources import exports
from stationlake.sources.lake import Lake
from stationlake.streaming import (
    alerts,
    batches,
    dedup,
    ingest,
    live_marts,
    monitor,
    windows,
)
from tests.comparing import assert_same_table, collect_tuples
from tests.made_up import (
    NAN,
    make_arrow_table,
    parse_utc,
    list_files,
    make_dataframe,
    write_raw_file,
    make_reading,
    make_record,
)

NEXT_YEAR = "2026-01-01 10:00"
INPUT_BATCHES = [
    [
        make_reading(1, "2025-01-01 10:00", "2025-01-01 10:45", pm25=0.01, o3=1.0),
        make_reading(2, NEXT_YEAR, "2025-01-01 10:45", pm25=7.0, o3=2.0),
        make_reading(
            2,
            None,
            "2025-01-01 10:45",
            geo_point_2d="{}",
            direccion="Quay 1",
            calidad_am="Good",
        ),
    ],
    [
        make_reading(
            1, "2025-01-01 10:00", "2025-01-01 11:45", pm25=0.01, o3=1.0, no2=NAN
        ),
        make_reading(1, "2025-01-01 10:30", "2025-01-01 12:45", pm25=0.025, o3=4.0),
        make_reading(
            3, "2025-01-01 13:00", "2025-01-01 13:59:59", pm25=30.0, nombre=None
        ),
    ],
    [
        make_reading(1, "2025-01-01 10:45", "2025-01-01 13:59:59.9", pm25=12.0, o3=8.0),
        make_reading(1, "2025-01-01 10:50", "2025-01-01 14:00", pm25=40.0, o3=8.0),
        make_reading(3, "2025-01-01 13:00", "2025-01-01 14:00", pm25=3.0, nombre=None),
        make_reading(2, NEXT_YEAR, "2025-01-09 10:45", pm25=7.0, o3=2.0),
        make_reading(1, "2024-12-30 10:00", "2025-01-09 10:45", pm25=50.0, o3=3.0),
    ],
]
JOBS = {
    "distinct_readings": dedup.distinct_readings,
    "timely_hourly_mart": windows.update_hourly_mart,
    "ozone_windows": windows.update_ozone_means,
    "live_daily_mart": live_marts.update_daily_mart,
    "live_weekly_mart": live_marts.update_weekly_mart,
    "band_alerts": alerts.band_alerts,
    "load_counts": monitor.update_load_monitor,
}
# Each job's quarantine table and the indices of its expected rows in the flattened INPUT_BATCHES.
EXPECTED_QUARANTINE = {
    "distinct_readings": ("unusable_readings", [2, 10]),
    "timely_hourly_mart": ("hourly_late_rows", [2, 7, 10]),
}


@contextmanager
def fail_before_commit():
    """Fail a micro-batch after its writes but before the checkpoint commit, so the next run retries it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handler):
        def handle_and_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, handle_and_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception) as exc_info:
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        yield
    assert all(
        "stopped by the test" in str(error)
        for error in getattr(exc_info.value, "exceptions", [exc_info.value])
    )


def compute_expected_table(name, rows):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        connection.register("bronze_readings", make_arrow_table(rows, schema.READINGS))
        return connection.sql(get_definition(name)).to_arrow_table()


def assert_quarantined_rows_match(lake, name):
    table_name, row_indices = EXPECTED_QUARANTINE[name]
    rows = [row for batch in INPUT_BATCHES for row in batch]
    expected_rows = make_arrow_table(
        [rows[index] for index in row_indices], schema.READINGS
    )
    quarantined_df = lake.spark.read.parquet(lake.path("audit", table_name)).select(
        schema.READINGS.names
    )
    assert_same_table(quarantined_df.toArrow(), expected_rows)


@pytest.mark.parametrize(
    "name, query",
    [
        ("distinct_readings", dedup.distinct_readings_query),
        ("timely_hourly_mart", windows.hourly_mart_query),
    ],
)
def test_replay_quarantines_rows_with_all_columns(
    spark, lake, monkeypatch, name, query
):
    make_dataframe(
        spark, [row for batch in INPUT_BATCHES for row in batch]
    ).write.parquet(exports.readings_path(lake.root))
    monkeypatch.setattr(batches, "sandbox", lambda _: lake)
    query(spark, lake.root)
    assert_quarantined_rows_match(lake, name)


@pytest.mark.parametrize("name", ["live_daily_mart", "band_alerts"])
def test_table_rejects_mismatched_checkpoint(spark, lake, monkeypatch, name):
    lake.bronze.append(make_dataframe(spark, INPUT_BATCHES[0]))
    JOBS[name](lake, lake.bronze.read_stream())
    monkeypatch.setattr(
        Lake, "checkpoint", lambda self, stream: self.path("new_checkpoints", stream)
    )
    with pytest.raises(Exception, match="another checkpoint"):
        JOBS[name](lake, lake.bronze.read_stream())


def test_future_dated_row_does_not_advance_watermark_past_load_time(spark, lake):
    lake.bronze.append(make_dataframe(spark, INPUT_BATCHES[0]))
    windows.update_ozone_means(lake, lake.bronze.read_stream())
    commit = (
        Path(lake.checkpoint("ozone_8h"), "commits", "0").read_text().splitlines()[-1]
    )
    assert (
        json.loads(commit)["nextBatchWatermarkMs"] / 1000
        == (parse_utc("2025-01-01 10:45") - timedelta(1)).timestamp()
    )


@pytest.fixture
def cluster_settings(spark):
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in CLUSTER_SETTINGS:
        spark.conf.unset(key)


def test_windows_resume_from_state_store_with_cluster_settings(
    spark, lake, cluster_settings
):
    for rows in INPUT_BATCHES[:2]:
        lake.bronze.append(make_dataframe(spark, rows))
        means_df = windows.update_ozone_means(lake, lake.bronze.read_stream())
    assert_same_table(
        means_df.toArrow(),
        compute_expected_table("ozone_windows", INPUT_BATCHES[0] + INPUT_BATCHES[1]),
    )
    assert list(Path(lake.checkpoint("ozone_8h")).rglob("*.changelog"))


def test_raw_files_are_ingested_exactly_once_including_late_arrivals(lake):
    write_raw_file(
        lake.raw_zone,
        "raw/Port/2025/01/08/10/a.json",
        [make_record(1), make_record("x"), make_record(1)],
        "[{",
    )
    write_raw_file(lake.raw_zone, "raw/Port/2025/01/08/11/b.json", [])
    with fail_before_commit():
        ingest.ingest(lake, bytes_per_batch=1)
    ingest.ingest(lake, bytes_per_batch=1)
    write_raw_file(lake.raw_zone, "raw/Port/2024/01/01/00/c.json", make_record(2))
    os.utime(Path(lake.raw_zone, "raw/Port/2024/01/01/00/c.json"), (1e9, 1e9))
    ingest.ingest(lake)
    ingest.ingest(lake)
    assert collect_tuples(
        ingest.summarize_ingested_files(lake),
        "right(file_path, 6)",
        "loaded",
        "bad_lines",
        "bad_records",
    ) == [
        ("a.json", 2, 1, 1),
        ("b.json", 0, 0, 0),
        ("c.json", 1, 0, 0),
    ]


def test_raw_files_are_aggregated_into_hourly_mart_exactly_once(lake):
    write_raw_file(
        lake.raw_zone,
        "a.json",
        [make_record(1, no2=0.01), make_record(1, "2026-01-08T10:00:00Z", no2=9)],
    )
    ingest.ingest_to_hourly(lake)
    write_raw_file(lake.raw_zone, "b.json", [make_record(1, no2=0.02)])
    with fail_before_commit():
        ingest.ingest_to_hourly(lake)
    assert collect_tuples(
        ingest.ingest_to_hourly(lake), "promedio_no2", "total_mediciones_hora"
    ) == [(0.02, 2), (9.0, 1)]
    assert lake.bronze.read().count() == 3


def test_backlog_is_listed_on_executors_and_ingested_in_bounded_batches(
    lake, no_central_listing
):
    for station in range(3):
        write_raw_file(
            lake.raw_zone,
            f"raw/Port/2025/01/08/10/{station}.json",
            make_record(station),
        )
    ingest.ingest(lake, bytes_per_batch=2 * len(json.dumps(make_record(0))))
    assert collect_tuples(lake.bronze.read(), "objectid") == [(0,), (1,), (2,)]
    assert [
        lake.bronze.read(load_id).count() for load_id in lake.bronze.load_ids()
    ] == [2, 1]


def test_ingest_rejects_checkpoint_without_arrivals_log(lake):
    write_raw_file(lake.checkpoint("ingest"), "offsets/0", "v1")
    with pytest.raises(batches.CheckpointMismatchError, match="arrivals"):
        ingest.ingest(lake)


def test_hourly_mart_aggregates_across_batches_with_distributed_listing(
    lake, no_central_listing
):
    for town, level in (("Port", 0.01), ("Vila", 0.02)):
        write_raw_file(
            lake.raw_zone, f"raw/{town}/2025/01/08/10/a.json", make_record(1, no2=level)
        )
    mart_df = ingest.ingest_to_hourly(lake, bytes_per_batch=1)
    assert collect_tuples(mart_df, "promedio_no2", "total_mediciones_hora") == [
        (0.02, 2)
    ]
    assert len(lake.bronze.load_ids()) == 2


def test_hourly_replay_is_stateless_and_reads_export_in_place(spark, lake, monkeypatch):
    rows = [row for batch in INPUT_BATCHES for row in batch]
    make_dataframe(spark, rows).coalesce(1).write.parquet(
        exports.readings_path(lake.root)
    )
    monkeypatch.setattr(batches, "sandbox", lambda _: lake)
    snapshots = []

    def update_and_snapshot(*args):
        snapshots.append(windows.update_hourly_mart(*args).toArrow())

    batches.replay_in_order(
        spark, lake.root, update_and_snapshot, parse_utc("2025-01-01 11:00")
    )
    for snapshot, input_rows in zip(snapshots, (INPUT_BATCHES[0], rows), strict=True):
        assert_same_table(
            snapshot, compute_expected_table("timely_hourly_mart", input_rows)
        )
    assert not list_files(lake.path("bronze"))
    assert not list_files(lake.checkpoint("hourly_timely"), "state/**/*")


def test_ozone_replay_reads_export_in_place(spark, lake, monkeypatch, cluster_settings):
    rows = [row for batch in INPUT_BATCHES for row in batch]
    make_dataframe(spark, rows).coalesce(1).write.parquet(
        exports.readings_path(lake.root)
    )
    monkeypatch.setattr(batches, "sandbox", lambda _: lake)
    means_df = batches.replay_in_order(
        spark, lake.root, windows.update_ozone_means, parse_utc("2025-01-01 12:00")
    )
    assert_same_table(means_df.toArrow(), compute_expected_table("ozone_windows", rows))
    assert len(list_files(lake.checkpoint("ozone_8h"), "commits/[0-9]")) == 2
    assert not list_files(lake.path("bronze"))
