"""Tests for raw files and stored tables: reads, selective partition rewrites and failure recovery."""

from __future__ import annotations

from pathlib import Path

import pytest

from stationlake import schema
from stationlake.session import run_concurrently
from stationlake.sources import scratch
from stationlake.sources.folders import Folder
from stationlake.sources.lake import Lake
from stationlake.sources.tables import DatePartitionedTable
from tests.comparing import collect_tuples
from tests.made_up import (
    parse_utc,
    list_files,
    make_dataframe,
    make_reading,
    inject_failure,
)

KEY = ["time", "station"]


def create_levels_df(spark, *rows):
    timestamped_rows = [
        (parse_utc(f"2025-01-{day:02d} 10:00"), station, level)
        for day, station, level in rows
    ]
    return spark.createDataFrame(
        timestamped_rows, "time timestamp, station int, level int"
    )


def read_table_rows(table):
    return collect_tuples(table.read(), "day(time)", "station", "level")


@pytest.fixture
def table(spark, tmp_path):
    levels_table = DatePartitionedTable(
        spark, str(tmp_path / "levels"), create_levels_df(spark).schema, "time"
    )
    levels_table.overwrite(
        create_levels_df(spark, (1, 1, 0), (2, 1, 0), (2, 2, 0), (3, 1, 0))
    )
    return levels_table


def test_merge_rewrites_only_partitions_with_matching_keys(spark, table):
    files_before = list_files(table.folder.path)
    table.merge(create_levels_df(spark, (2, 1, 5), (3, 2, 5), (4, 1, 5)), KEY)
    assert read_table_rows(table) == [
        (1, 1, 0),
        (2, 1, 5),
        (2, 2, 0),
        (3, 1, 0),
        (3, 2, 5),
        (4, 1, 5),
    ]
    assert {
        Path(file).parent.name for file in files_before - list_files(table.folder.path)
    } == {"dia=2025-01-02"}
    assert not table.folder.names(pattern="_merge*")


@pytest.mark.parametrize(
    "owner, step",
    [(DatePartitionedTable, "_prepare"), (Folder, "touch"), (Folder, "move")],
)
def test_interrupted_merge_is_atomic(spark, table, owner, step):
    rows_before = read_table_rows(table)
    updates_df = create_levels_df(spark, (2, 1, 5), (3, 2, 5), (4, 1, 5))
    rows_after = [(1, 1, 0), (2, 1, 5), (2, 2, 0), (3, 1, 0), (3, 2, 5), (4, 1, 5)]
    with inject_failure(owner, step, after=True):
        table.merge(updates_df, KEY)
    table.recover()
    assert read_table_rows(table) == (rows_before if step == "_prepare" else rows_after)
    table.merge(updates_df, KEY)
    assert read_table_rows(table) == rows_after


def test_recovered_merge_does_not_overwrite_later_merge(spark, table):
    with inject_failure(DatePartitionedTable, "_apply"):
        table.merge(create_levels_df(spark, (2, 1, 5)), KEY)
    table.merge(create_levels_df(spark, (2, 1, 6)), KEY)
    table.recover()
    assert (2, 1, 6) in read_table_rows(table)


def test_bronze_append_is_atomic_and_idempotent(spark, lake):
    df = make_dataframe(
        spark,
        [
            make_reading(1, "2025-01-01"),
            make_reading(2, None, "2025-01-01"),
            make_reading(3, "2025-01-02"),
        ],
    )
    with inject_failure(Folder, "move"):
        lake.bronze.append(df, "first")
    assert lake.bronze.read().isEmpty()
    for load_id in ("first", "first", "second"):
        lake.bronze.append(df, load_id)
    assert lake.bronze.read().count() == 6
    assert collect_tuples(lake.bronze.read_dates(["2025-01-01"]), "objectid") == [
        (1,),
        (1,),
        (2,),
        (2,),
    ]


def test_bronze_rejects_null_station_id(spark, lake):
    with pytest.raises(Exception, match="objectid is required"):
        lake.bronze.append(
            make_dataframe(spark, [make_reading(None, "2025-01-01 10:00")])
        )
    assert lake.bronze.read().isEmpty()


def test_emptied_partition_is_dropped_until_repopulated(spark, table):
    table.replace_dates(
        ["2025-01-02", "2025-01-03"], create_levels_df(spark, (2, 9, 9))
    )
    assert (read_table_rows(table), table.dates()) == (
        [(1, 1, 0), (2, 9, 9)],
        ["2025-01-01", "2025-01-02"],
    )
    table.merge(create_levels_df(spark, (3, 1, 5)), KEY)
    assert (read_table_rows(table)[-1], table.dates()[-1]) == ((3, 1, 5), "2025-01-03")


def test_namespaces_include_environment_suffix(spark, tmp_path):
    assert Lake(spark, str(tmp_path)).namespace("silver") == "air_quality_silver_dev"
    assert (
        Lake(spark, str(tmp_path), "prod").namespace("gold") == "air_quality_gold_prod"
    )
    with pytest.raises(ValueError, match="namespace"):
        Lake(spark, str(tmp_path), "../prod")


def test_intermediate_tables_are_written_to_shared_folder(spark):
    (file,) = scratch.materialize(spark.range(3).coalesce(1), "rows").inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file


def test_concurrent_jobs_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ExceptionGroup, match="1 of 2"):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
