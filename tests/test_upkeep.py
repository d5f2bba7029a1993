"""Tests for environment setup, SQL catalog registration, the raw archive, and withdrawals."""

from __future__ import annotations

import subprocess
import sys
import zlib
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import Catalog
from pyspark.sql import functions as F

import stationlake
from stationlake import schema
from stationlake.cli import main
from stationlake.jobs import environments, gold, withdrawals
from stationlake.jobs.archive import Archive, ArchiveMismatch
from stationlake.plans import silver
from stationlake.plans.marts import DETAIL, MARTS
from stationlake.sources import exports
from stationlake.sources.lake import Lake
from stationlake.sources.tables import DatePartitionedTable, LoadTable
from tests.comparing import assert_same_rows, collect_tuples
from tests.made_up import (
    parse_utc,
    list_files,
    make_dataframe,
    point,
    write_raw_file,
    make_reading,
    make_record,
    inject_failure,
)

RAW_FILE = "raw/Port/2025/01/08/10/a.json"


def test_new_process_loads_into_environment_by_root_path(spark, lake, tmp_path):
    main(["init", "--root", lake.root, "--city", "Alzira"])
    write_raw_file(lake.raw_zone, RAW_FILE, make_record(1))
    command = [
        sys.executable,
        "-m",
        "stationlake",
        "load-hour",
        "--root",
        lake.root,
        "--run-time",
        "2025-01-08T10:45",
    ]
    subprocess.run(
        command,
        cwd=Path(stationlake.__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=300,
    )
    main(["init", "--root", lake.root])
    main(["refresh", "--root", lake.root, "--marts", "hourly", "daily"])
    assert collect_tuples(
        spark.table("air_quality_gold_dev.daily"), "id_estacion", "ciudad"
    ) == [(1, "Alzira")]
    assert main(["test", "--root", lake.root]) == 0


def test_load_by_path_updates_view_and_registers_only_new_partitions(
    spark, lake, monkeypatch
):
    main(["refresh", "--root", lake.root, "--marts", "detail"])
    monkeypatch.setattr(
        Catalog, "recoverPartitions", lambda *_: pytest.fail("walked a whole table")
    )
    write_raw_file(lake.raw_zone, RAW_FILE, [make_record(1), make_record(2, None)])
    main(
        [
            "load-hour",
            "--input",
            lake.raw_zone,
            "--output",
            lake.bronze.folder.path,
            "--run-time",
            "2025-01-08T10:45",
        ]
    )
    assert collect_tuples(
        spark.table("air_quality_silver_dev.measurements"), "id_estacion"
    ) == [(1,)]
    assert collect_tuples(spark.table(lake.bronze.sql_name), "objectid") == [(1,), (2,)]
    main(["refresh", "--root", lake.root, "--marts", "detail"])
    assert spark.table("air_quality_gold_dev.detail").count() == 1


def test_view_raises_on_invalid_coordinates_only_in_strict_mode(spark, lake, capsys):
    lake.bronze.append(
        make_dataframe(
            spark, [make_reading(1, "2025-01-01", geo_point_2d=point("north", 1))]
        )
    )
    query_args = [
        "sql",
        "--root",
        lake.root,
        "SELECT latitud FROM air_quality_silver_dev.measurements",
    ]
    main(["init", "--root", lake.root, "--strict-coordinates"])
    with pytest.raises(Exception, match="not a number"):
        main(query_args)
    main(["init", "--root", lake.root, "--no-strict-coordinates"])
    main(query_args)
    assert "NULL" in capsys.readouterr().out


def test_jobs_fail_in_uninitialized_environment(spark, tmp_path):
    for command in ("load-hour", "refresh", "sql", "withdraw"):
        with pytest.raises(FileNotFoundError):
            main([command, "--root", str(tmp_path)])
    assert not list(tmp_path.iterdir())


def test_attach_preserves_derived_table_names(spark, lake):
    for layer in (None, "silver", " marts "):
        lake.save_derived(spark.range(2), "numbers", layer)
    environments.attach(Lake(spark, lake.root, name="air_quality_later"))
    for namespace in ("gold_dev", "silver_dev", "gold_dev_marts"):
        assert spark.table(f"air_quality_later_{namespace}.numbers").count() == 2


def test_environments_isolate_data_and_city_setting(spark, odd_export):
    summary_rows = environments.two_environments_query(spark, odd_export).collect()
    by_key = {(row.environment, row.relation): row for row in summary_rows}
    assert len({row.qualified_name for row in summary_rows}) == len(by_key) == 12
    assert {
        (row.environment, row.ciudad)
        for row in summary_rows
        if row.relation != "bronze"
    } == {
        ("prod", "Valencia"),
        ("dev", "Ensayo"),
    }
    agg_exprs = (
        "count(*)",
        "count(DISTINCT objectid)",
        "date(min(fecha_carg))",
        "date(max(fecha_carg))",
    )
    readings_df = exports.read_readings(spark, odd_export)
    assert [by_key["prod", "bronze"][4:]] == collect_tuples(readings_df, *agg_exprs)
    assert [by_key["prod", "detail"][4:]] == collect_tuples(
        readings_df.filter("fecha_carg IS NOT NULL"), *agg_exprs
    )
    assert (
        by_key["dev", "silver"][4:]
        == by_key["dev", "detail"][4:]
        != by_key["prod", "detail"][4:]
    )


def test_unclustered_input_writes_one_file_per_date_and_splits_skewed_date(spark, lake):
    skewed_timestamp = F.expr(
        "timestamp_seconds(if(id % 2 = 0, 0, id % 40) * 86400 + id div 2) AS fecha_carg"
    )
    skewed_df = spark.range(0, 60_000, 1, 16).select(
        F.xxhash64("id").alias("objectid"), skewed_timestamp
    )
    readings_df = skewed_df.unionByName(
        make_dataframe(spark, []), allowMissingColumns=True
    )
    # Use far more shuffle partitions than dates, as on a cluster.
    conf_overrides = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.shuffle.partitions": "1000",
    }
    original_conf = {key: spark.conf.get(key) for key in conf_overrides}
    try:
        for setting in conf_overrides.items():
            spark.conf.set(*setting)
        folder = gold.refresh(lake, DETAIL, silver.measurements(readings_df)).folder
    finally:
        for setting in original_conf.items():
            spark.conf.set(*setting)
    skewed_file_count, *other_file_counts = (
        len(list_files(folder.join(name))) for name in folder.names(pattern="dia=*")
    )
    assert skewed_file_count > 1 and other_file_counts == [1] * 20


def test_archive_recovers_from_failure_restores_selected_dates_and_detects_source_changes(
    spark, tmp_path
):
    raw_lines = [
        (RAW_FILE, 1, "2025-01-08 23:59", " ñ"),
        (RAW_FILE, 2, "2025-01-09", ""),
        ("b", 1, "2025-01-09", "[]"),
    ]
    rows = [
        dict(zip(schema.RAW_LINES.names, (path, line_no, parse_utc(time), line)))
        for path, line_no, time, line in raw_lines
    ]
    archive = Archive(spark, str(tmp_path / "archive"))
    lines_df = make_dataframe(spark, rows, schema.RAW_LINES)
    with inject_failure(DatePartitionedTable, "_apply"):
        archive.add(lines_df)
    assert archive.manifest.read().isEmpty()
    archive.add(lines_df)
    archive.add(lines_df)
    assert_same_rows(archive.lines.read().drop("fecha"), lines_df)
    checksums = [
        zlib.crc32(f"{path}:{line_no}:{line}".encode())
        for path, line_no, _, line in raw_lines
    ]
    assert collect_tuples(archive.manifest.read()) == [
        (None, date(2025, 1, 9), 1, 1, 2, checksums[2]),
        ("Port", date(2025, 1, 8), 1, 2, 3, sum(checksums[:2])),
    ]
    archive.restore(str(tmp_path / "restored"), [date(2025, 1, 8)])
    assert list_files(str(tmp_path / "restored"), "*") == {RAW_FILE}
    assert (tmp_path / "restored" / RAW_FILE).read_text("utf-8") == " ñ\n\n"
    with pytest.raises(ArchiveMismatch):
        archive.add(lines_df.withColumn("line", F.trim("line")))


@pytest.mark.parametrize("owner", [LoadTable, DatePartitionedTable])
def test_marts_match_full_rebuild_after_retrying_failed_withdrawal(spark, lake, owner):
    valid_rows = [
        make_reading(1, "2025-01-01 10:00", no2=2.0),
        *(make_reading(3, time, "2025-12-01") for time in ("2024-12-01", None)),
    ]
    invalid_rows = [
        make_reading(1, "2025-01-01 10:30", no2=9999.0),
        make_reading(2, None, "2025-01-01", co=-999.0),
    ]
    lake.bronze.append(make_dataframe(spark, valid_rows + invalid_rows))
    lake.bronze.append(
        make_dataframe(
            spark, [make_reading(2, "2026-01-01", "2025-01-01", nombre=None)]
        )
    )
    gold.refresh_all(lake)
    unaffected_files = {file for file in list_files(lake.root) if "2024-12-01" in file}
    with inject_failure(owner, "_apply", after=owner is LoadTable):
        withdrawals.withdraw(lake)
    for _ in range(2):
        changes = collect_tuples(
            withdrawals.withdraw(lake),
            "id_estacion",
            "action",
            "total_after",
            "no2_before",
            "no2_after",
        )
        assert (
            changes
            == [(1, "updated", 1, 5000.5, 2.0)] * 3
            + [(2, "deleted", 0, None, None)] * 3
        )
    assert lake.withdrawn.read().count() == 3 and unaffected_files <= list_files(
        lake.root
    )
    assert_same_rows(
        spark.table(lake.bronze.sql_name).select(schema.READINGS.names),
        make_dataframe(spark, valid_rows),
    )
    for mart in MARTS:
        expected_df = mart.build(silver.measurements(make_dataframe(spark, valid_rows)))
        assert_same_rows(
            spark.table(f"air_quality_gold_dev.{mart.name}").select(
                expected_df.columns
            ),
            expected_df,
        )
        assert gold.table(lake, mart).dates()[-1] <= "2025-01-01"
