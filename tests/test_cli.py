"""Test the CLI commands end to end, as a scheduler would invoke them."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from stationlake import schema
from stationlake.cli import main
from stationlake.sources.lake import Lake
from tests.comparing import collect_tuples
from tests.made_up import (
    make_dataframe,
    write_raw_file,
    make_reading,
    make_record,
    make_response,
)


@pytest.mark.parametrize(
    "arguments",
    [
        ["land", "--responses", "in"],
        ["land", "--responses", "", "--raw-zone", "out"],
        ["load-hour", "--input", "in"],
        ["refresh"],
    ],
)
def test_commands_require_path_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_pipeline_runs_end_to_end(spark, lake, tmp_path):
    responses_path = str(tmp_path / "responses")
    root_args = ["--root", lake.root]
    make_dataframe(
        spark,
        [make_response(1, {"results": [make_record(1, no2=900)]})],
        schema.RESPONSES,
    ).write.parquet(responses_path)
    commands = [
        ["init", *root_args],
        ["land", "--responses", responses_path, "--raw-zone", lake.raw_zone],
        [
            "load-hour",
            "--input",
            lake.raw_zone,
            "--output",
            lake.bronze.folder.path,
            "--run-time",
            "2025-01-14T10:45",
        ],
        ["refresh", *root_args, "--run-date", "2025-01-14", "--whole-weeks"],
        ["test", *root_args],
        ["stream", "daily", *root_args],
        ["report", "latest-status", *root_args],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert collect_tuples(
        spark.table("air_quality_gold_dev.weekly"), "maximo_no2_semana"
    ) == [(900.0,)]
    assert collect_tuples(
        spark.read.parquet(lake.path("gold", "daily_live")), "pico_no2"
    ) == [(900.0,)]
    assert collect_tuples(
        spark.read.parquet(lake.path("reports", "latest-status")), "clasificacion_no2"
    ) == [("Peligrosa",)]
    report_df = spark.read.parquet(lake.path("audit", "test_report"))
    assert collect_tuples(report_df.groupBy("status").count()) == [
        ("pass", 16),
        ("warn", 1),
    ]


def test_data_test_error_exits_nonzero_after_writing_report(spark, lake):
    with pytest.raises(FileNotFoundError):
        main(["test", "--root", lake.root])
    lake.append_readings(
        make_dataframe(spark, [make_reading(1, "2025-01-01", nombre=None)])
    )
    main(
        ["refresh", "--root", lake.root, "--marts", "hourly", "daily", "--full-refresh"]
    )
    assert main(["test", "--root", lake.root, "--store-failures"]) == 1
    assert spark.read.parquet(lake.path("audit", "test_report")).count() == 17
    assert spark.read.parquet(lake.path("audit", "test_failures")).count() == 2


def test_hourly_load_applies_declared_schema(spark, tmp_path):
    field_types = {
        "objectid": "INTEGER",
        "fecha_carg": "TIMESTAMP",
        "benzene": "FLOAT",
        "altitude": "INTEGER",
    }
    schema_path = tmp_path / "fields.json"
    table_path = tmp_path / "table"
    schema_path.write_text(
        json.dumps(
            [
                {"name": name, "type": data_type}
                for name, data_type in field_types.items()
            ]
        )
    )
    table_path.mkdir()
    write_raw_file(
        str(tmp_path),
        "in/2025/01/08/10/a.json",
        make_record(1, benzene="0.5", altitude=12),
    )
    path_args = [
        "--input",
        str(tmp_path / "in"),
        "--output",
        str(table_path),
        "--schema",
        str(schema_path),
    ]
    main(["load-hour", *path_args, "--run-time", "2025-01-08T11:45+01:00"])
    assert collect_tuples(
        spark.read.parquet(str(table_path)), "objectid", "benzene", "altitude"
    ) == [(1, 0.5, 12)]


def test_refresh_by_load_time_bypasses_future_dated_watermark(spark, lake):
    refresh_args = ["refresh", "--root", lake.root, "--marts", "hourly"]
    for row in (
        make_reading(1, "2026-01-01", "2025-01-01"),
        make_reading(1, "2025-01-02"),
    ):
        lake.bronze.append(make_dataframe(spark, [row]))
        main(refresh_args)
    assert spark.table("air_quality_gold_dev.hourly").count() == 1
    main([*refresh_args, "--loaded-since", "2025-01-02"])
    assert spark.table("air_quality_gold_dev.hourly").count() == 2


def test_hourly_load_into_catalog_table_is_visible_in_silver_view(spark, lake):
    main(["refresh", "--root", lake.root, "--marts", "detail"])
    write_raw_file(lake.raw_zone, "raw/Port/2025/01/08/10/a.json", make_record(1))
    main(
        [
            "load-hour",
            "--input",
            lake.raw_zone,
            "--table",
            lake.bronze.sql_name,
            "--run-time",
            "2025-01-08T10:45",
        ]
    )
    assert collect_tuples(
        spark.table("air_quality_silver_dev.measurements"), "id_estacion"
    ) == [(1,)]


def test_archived_files_are_restored_and_loaded_in_another_environment(
    spark, lake, tmp_path
):
    path = "raw/Port/2025/01/08/10/a.json"
    archive_args = ["--archive", str(tmp_path / "archive")]
    target_lake = Lake(spark, lake.root, "copy")
    target_args = ["--root", lake.root, "--environment", "copy"]
    write_raw_file(
        lake.raw_zone,
        path,
        [make_record(1), make_record(1), make_record(2, nombre=None)],
        "",
        "ñ\n",
    )
    main(["archive", "--root", lake.root, *archive_args])
    for command in (
        ["init"],
        ["restore", *archive_args],
        ["load-new"],
        ["refresh", "--marts", "daily"],
        ["publish"],
    ):
        main([*command, *target_args])
    main(["upsert-latest", *target_args, "--loaded-since", "2025-01-01"])
    assert (
        Path(target_lake.raw_zone, path).read_bytes()
        == Path(lake.raw_zone, path).read_bytes()
    )
    assert collect_tuples(
        spark.read.parquet(target_lake.path("gold", "detail_latest")), "id_estacion"
    ) == [(1,), (2,)]
    assert collect_tuples(
        spark.read.parquet(target_lake.path("gold", "daily_published")),
        "total_mediciones_dia",
    ) == [(1,)]


def test_load_new_reads_only_requested_days(lake):
    write_raw_file(lake.raw_zone, "raw/Port/2025/01/08/10/a.json", [make_record(1)])
    write_raw_file(
        lake.raw_zone, "raw/Port/2025/01/09/10/b.json", [make_record(2), make_record(2)]
    )
    main(["load-new", "--root", lake.root, "--days", "2025-01-09", "2025-01-10"])
    assert collect_tuples(lake.bronze.read(), "objectid") == [(2,)]


def test_reports_resolve_lake_and_external_inputs(spark, lake, tmp_path):
    def run_report(name, *options):
        main(["report", name, "--root", lake.root, *options])
        return spark.read.parquet(lake.path("reports", name))

    job_runs_path = str(tmp_path / "job_runs")
    make_dataframe(spark, [], schema.JOB_RUNS).write.parquet(job_runs_path)
    write_raw_file(
        lake.raw_zone, "raw/Port/2025/01/08/10/a.json", make_record(1, no2=7)
    )
    main(["refresh", "--root", lake.root])
    main(["backfill", "--root", lake.root])
    assert collect_tuples(
        run_report("records-missed", "--job-runs", job_runs_path), "city", "lost_unread"
    ) == [("Port", 1)]
    assert collect_tuples(
        run_report("reconciliation"), "bronze_rows", "daily_rows"
    ) == [(1, 0)]
    run_report("daily-summaries")
    assert collect_tuples(run_report("network-percentiles"), "level", "p50") == [
        ("all", 7.0),
        ("day", 7.0),
        ("week", 7.0),
    ]
    with pytest.raises(ValueError, match="job_runs"):
        run_report("freshness")


@pytest.mark.parametrize(
    "command, name", [("report", "stuck-sensors"), ("stream", "band-alerts")]
)
def test_help_describes_reports_and_streams(capsys, command, name):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert re.search(rf"^{name} +\w", capsys.readouterr().out, re.MULTILINE)


def test_query_command_runs_on_export_and_rejects_unknown_query(
    spark, odd_export, tmp_path
):
    main(
        [
            "query",
            "audits.intake.feed_health",
            "--export",
            odd_export,
            "--output",
            str(tmp_path / "health"),
        ]
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "health")).filter("city = 'São Brás'"),
        "useful",
    ) == [(4,)]
    with pytest.raises(SystemExit):
        main(["query", "audits.nothing", "--export", odd_export])
