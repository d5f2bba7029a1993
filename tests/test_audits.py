"""Test audits and regulatory reports against hand-computed results. Malformed lines are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stationlake import schema
from stationlake.audits import intake, refreshes
from stationlake.jobs import gold
from stationlake.plans import silver
from stationlake.plans.marts import DAILY, DETAIL, HOURLY, WEEKLY
from stationlake.reports import limits, trends
from tests.comparing import collect_tuples
from tests.made_up import (
    INF,
    NAN,
    parse_utc,
    make_dataframe,
    make_raw_lines,
    make_reading,
    make_record,
)


def make_hourly_readings(station_id, pollutant, values, start="2025-01-01"):
    return [
        make_reading(
            station_id, parse_utc(start) + timedelta(hours=n), **{pollutant: value}
        )
        for n, value in enumerate(values)
    ]


def build(started_at, duration_minutes=10, status="ok", job="mart_build"):
    finished_at = (
        parse_utc(started_at) + timedelta(minutes=duration_minutes)
        if duration_minutes
        else None
    )
    return {
        "job": job,
        "started_at": parse_utc(started_at),
        "finished_at": finished_at,
        "status": status,
    }


def replay_incremental_runs(lake, mart, readings_df, runs):
    """Refresh the mart for each successful run, using the rows loaded by its start time, and return the result."""
    for run in (run for run in runs if run["status"] == "ok"):
        snapshot_df = silver.measurements(
            readings_df.filter(F.col("loaded_at") <= run["started_at"])
        )
        gold.refresh(lake, mart, snapshot_df, run["started_at"].date())
    return gold.table(lake, mart).read()


def test_exceedances_include_extreme_readings_and_count_dropped_values(spark):
    rows = make_hourly_readings(1, "so2", [600.0] * 48)
    rows += make_hourly_readings(
        2, "no2", [200.0] + [200.01] * 18 + [9999.0, -999.0, -0.1, NAN, INF, None]
    )
    rows += make_hourly_readings(
        3, "pm10", [50.0] * 24 + [51.0] * 18 + [None] * 6 + [900.0] * 17
    ) + make_hourly_readings(4, "no2", [9999.0])
    metric_columns = (
        "valid_periods",
        "exceedances",
        "highest_mean",
        "dropped_values",
        "breached",
    )
    assert collect_tuples(
        limits.count_exceedances(make_dataframe(spark, rows)),
        "id_estacion",
        "period",
        *metric_columns,
    ) == [
        (1, "day", 2, 2, 600.0, 0, False),
        (1, "hour", 48, 48, 600.0, 0, True),
        (2, "hour", 19, 18, 200.01, 5, False),
        (3, "day", 2, 1, 51.0, 0, False),
        (4, "hour", 0, 0, None, 1, False),
    ]


def test_rolling_ozone_mean_is_assigned_to_date_of_last_hour(spark):
    rows = make_hourly_readings(1, "o3", [120.0] * 24) + make_hourly_readings(
        2, "o3", [30.0] * 5 + [600.0, 9999.0], "2025-01-01 19:00"
    )
    assert collect_tuples(
        limits.compute_daily_ozone_peaks(make_dataframe(spark, rows))
    ) == [
        (1, date(2025, 1, 1), 19, 120.0, True, False),
        (1, date(2025, 1, 2), 2, 120.0, False, False),
        (2, date(2025, 1, 2), 3, 125.0, False, True),
    ]


def test_trends_are_robust_to_outliers_and_corrected_for_ties(spark):
    def make_readings_from_daily_means(station_id, means):
        return make_hourly_readings(
            station_id, "co", [mean for mean in means for _ in range(24)]
        )

    rows = (
        make_readings_from_daily_means(1, [0.1, 0.2, 0.3, None, 0.5, 0.6, 0.7, 900.0])
        + make_readings_from_daily_means(2, [4.0] * 7)
        + make_readings_from_daily_means(3, [1.0] * 6 + [9999.0])
    )
    rows += make_readings_from_daily_means(4, [2.0] * 4 + [1.0] * 4)
    assert collect_tuples(
        trends.compute_station_trends(make_dataframe(spark, rows))
    ) == [
        (
            1,
            "co",
            7,
            pytest.approx(0.1),
            21,
            pytest.approx(20 / (7 * 6 * 19 / 18) ** 0.5),
            "rising",
        ),
        (2, "co", 7, 0.0, 0, 0.0, "none"),
        (
            4,
            "co",
            8,
            pytest.approx(-1 / 6),
            -16,
            pytest.approx(-15 / 48**0.5),
            "falling",
        ),
    ]


def test_freshness_measures_latency_until_first_build_including_row_finishes(spark):
    load_times = [
        "2025-01-01 10:00",
        "2025-01-01 10:00",
        "2025-01-01 10:00:01",
        "2025-01-02 09:00",
    ]
    runs = [
        build("2025-01-01 10:00", 60),
        build("2025-01-01 11:00", status="failed"),
        build("2025-01-01 12:00"),
    ]
    runs += [
        build("2025-01-01 11:30", 90),
        build("2025-01-02 10:00", None),
        build("2025-01-03", job="bronze_load"),
    ]
    readings_df = make_dataframe(spark, [make_reading(1, time) for time in load_times])
    assert collect_tuples(
        refreshes.mart_freshness(
            readings_df, make_dataframe(spark, runs, schema.JOB_RUNS)
        )
    ) == [
        (date(2025, 1, 1), 2, 3, 0, 1, pytest.approx((3600 + 3600 + 7799) / 3), 7799),
        (date(2025, 1, 2), 1, 1, 1, 0, None, None),
    ]


def test_unparseable_values_counts_non_null_inputs_parsed_as_null(spark):
    records = [
        make_record(1, no2="1,5"),
        make_record(2, "soon", no2="2.5"),
        make_record(3, None, no2=NAN, o3=None),
        make_record("x", no2="?"),
    ]
    report_df = intake.unparseable_values(
        make_raw_lines(spark, json.dumps(records), "[{")
    )
    assert collect_tuples(report_df, "field", "sent", "lost", "lost_share") == [
        ("fecha_carg", 2, 1, 0.5),
        ("no2", 3, 2, 2 / 3),
    ]


@pytest.mark.parametrize("wrapping", ["%s", "[%s, 0]"])
def test_schema_drift_counts_duplicate_key_once_with_last_type(spark, wrapping):
    duplicate_keys_json = (
        wrapping
        % '{"objectid": 1, "no2": "x", "no2": 2, "co": 1, "co": NaN, "CO": null, "CO": []}'
    )
    drift_df = intake.schema_drift(
        make_raw_lines(spark, duplicate_keys_json, '[{"no2": "2"}, null]', "[{")
    )
    assert collect_tuples(
        drift_df.filter("json_type <> 'absent'"),
        "field",
        "json_type",
        "declared",
        "records",
    ) == [
        ("CO", "array", False, 1),
        ("co", "number", True, 1),
        ("no2", "number", True, 1),
        ("no2", "string", True, 1),
        ("objectid", "number", True, 1),
    ]
    field_counts_df = drift_df.filter("declared").groupBy("field").sum("records")
    assert dict(collect_tuples(field_counts_df)) == dict.fromkeys(
        schema.DECLARED.names, 2
    )


def test_high_water_mark_audit_matches_incremental_runs(spark, lake):
    rows = [
        make_reading(1, "2025-01-05 10:10", "2025-01-05 11:00"),
        make_reading(9, "2025-01-05 12:30"),
    ]
    late_event_times = [
        "2025-01-03 23:59",
        "2025-01-04 00:00",
        "2025-01-05 10:10",
        "2025-01-05 10:11",
        "2025-01-05 11:00",
    ]
    readings_df = make_dataframe(
        spark,
        rows + [make_reading(2, time, "2025-01-05 11:10") for time in late_event_times],
    )
    runs = [
        build("2025-01-05 11:00"),
        build("2025-01-05 12:00"),
        build("2025-01-05 13:00", status="failed"),
    ]
    audit_df = refreshes.rows_behind_high_water_mark(
        readings_df, make_dataframe(spark, runs, schema.JOB_RUNS)
    )
    assert [row[1:] for row in collect_tuples(audit_df)] == [
        (1, 0, 1, 1, 1),
        (1, 0, 1, 1, 0),
        (5, 1, 1, 2, 0),
    ]
    for mart in (DETAIL, HOURLY, DAILY):
        actual_df = (
            replay_incremental_runs(lake, mart, readings_df, runs)
            .groupBy(F.to_date(mart.period))
            .agg(F.sum(mart.measurements()))
        )
        expected_df = audit_df.selectExpr(
            "fecha", f"row_count - pending - lost_{mart.name} AS taken"
        )
        assert collect_tuples(actual_df) == collect_tuples(
            expected_df.filter("taken > 0")
        )


def test_weekly_truncation_audit_matches_incremental_runs(spark, lake):
    rows = [
        make_reading(1, f"2025-01-{day:02d} 08:00", pm25=float(day))
        for day in (5, 5, 9, 11, 12, 20)
    ]
    readings_df = make_dataframe(
        spark, [*rows, make_reading(2, "2025-01-06", pm25=NAN)]
    )
    runs = [
        build("2025-01-01"),
        build("2025-01-14"),
        build("2025-01-16"),
        build("2025-01-18", status="failed"),
    ]
    audit_df = refreshes.weekly_window_truncation(
        readings_df, make_dataframe(spark, runs, schema.JOB_RUNS)
    )
    assert collect_tuples(audit_df) == [
        (date(2025, 1, 5), 1, 4, 3, 7.5, 2, 2, 10.0),
        (date(2025, 1, 5), 2, 1, 1, None, 1, 1, None),
        (date(2025, 1, 12), 1, 1, 1, 12.0, 1, 1, 12.0),
        (date(2025, 1, 19), 1, 1, 1, 20.0, 0, 0, None),
    ]
    metric_columns = (
        "total_mediciones_semana",
        "dias_con_datos",
        "promedio_semanal_pm25",
    )
    assert collect_tuples(
        replay_incremental_runs(lake, WEEKLY, readings_df, runs),
        *WEEKLY.key,
        *metric_columns,
    ) == collect_tuples(
        audit_df.filter("stored_rows > 0"),
        *WEEKLY.key,
        "stored_rows",
        "stored_days",
        "stored_pm25",
    )
