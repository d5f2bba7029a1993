"""Test the silver view, mart builds and mart refreshes on inputs small enough to verify by hand."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from stationlake.jobs import data_tests, gold
from stationlake.operators.merge import AmbiguousMergeError, upsert_strict
from stationlake.plans import deltas, silver
from stationlake.plans.marts import DAILY, DETAIL, HOURLY, MARTS, WEEKLY, WEEKLY_ALIGNED
from stationlake.sources.folders import Folder
from tests.comparing import assert_same_rows, collect_tuples
from tests.made_up import (
    parse_utc,
    list_files,
    make_dataframe,
    point,
    make_reading,
    inject_failure,
)


@pytest.fixture
def measured(spark):
    return lambda *rows: silver.measurements(make_dataframe(spark, rows))


def make_noon_readings(start_date: str, num_days: int) -> list[dict]:
    return [
        make_reading(
            1, parse_utc(f"{start_date} 12:00") + timedelta(day), pm25=float(day)
        )
        for day in range(num_days)
    ]


def test_strict_coordinates_reject_non_numeric_strings_but_allow_missing_values(spark):
    def parse_latitudes(*raw_values):
        readings_df = make_dataframe(
            spark,
            [
                make_reading(1, "2025-01-01", geo_point_2d=point(lat, 1))
                for lat in raw_values
            ],
        )
        return collect_tuples(
            silver.measurements(readings_df, strict_coordinates=True), "latitud"
        )

    assert parse_latitudes("39.5", None, {"degrees": 39}) == [(None,), (None,), (39.5,)]
    with pytest.raises(Exception, match="lat is not a number: 39,5"):
        parse_latitudes("39,5")


def test_weekly_mart_splits_week_at_year_boundary(measured):
    weekly_df = WEEKLY.build(measured(*make_noon_readings("2024-12-28", 9)))
    assert collect_tuples(
        weekly_df,
        "string(inicio_semana)",
        "anio",
        "numero_semana",
        "day(fin_semana)",
        "dias_con_datos",
    ) == [
        ("2024-12-22", 2024, 51, 28, 1),
        ("2024-12-29", 2024, 52, 4, 3),
        ("2024-12-29", 2025, 0, 4, 4),
        ("2025-01-05", 2025, 1, 11, 1),
    ]


def test_weekly_classification_uses_unrounded_mean(measured):
    rows = [
        make_reading(n, "2025-01-06", pm25=level)
        for n, level in enumerate([None, 10.0, 10.004, 25.0, 25.001])
    ]
    assert collect_tuples(
        WEEKLY.build(measured(*rows)), "promedio_semanal_pm25", "clasificacion_semana"
    ) == [
        (None, "Sin Datos"),
        (10.0, "Semana Buena"),
        (10.0, "Semana Moderada"),
        (25.0, "Semana Muy Contaminada"),
        (25.0, "Semana Pobre"),
    ]


@pytest.mark.parametrize(
    "mart", [DETAIL, HOURLY, DAILY, WEEKLY_ALIGNED], ids=lambda mart: mart.name
)
def test_incremental_refresh_of_on_time_rows_matches_full_build_after_failure(
    lake, measured, mart
):
    rows = make_noon_readings("2024-12-20", 19)
    run_date = date(2025, 1, 7)
    table = gold.refresh(lake, mart, measured(*rows[:15]))
    oldest_file = min(list_files(table.folder.path))
    with inject_failure(Folder, "move", after=True):
        gold.refresh(lake, mart, measured(*rows), run_date)
    for _ in range(2):
        assert_same_rows(
            gold.refresh(lake, mart, measured(*rows), run_date).read(),
            mart.build(measured(*rows)),
        )
    assert oldest_file in list_files(table.folder.path)


def test_rolling_window_truncates_completed_week(lake, measured):
    measurements_df = measured(*make_noon_readings("2025-01-05", 7))
    gold.refresh(lake, WEEKLY, measurements_df)
    assert collect_tuples(
        gold.refresh(lake, WEEKLY, measurements_df, date(2025, 1, 18)).read(),
        "dias_con_datos",
    ) == [(1,)]
    assert collect_tuples(
        gold.refresh(lake, WEEKLY_ALIGNED, measurements_df, date(2025, 1, 18)).read(),
        "dias_con_datos",
    ) == [(7,)]


def test_lookback_recovers_late_rows_skipped_by_watermark(lake, measured):
    rows = [
        make_reading(1, "2025-01-01 10:10"),
        make_reading(1, "2025-01-01 10:40"),
        make_reading(2, "2025-01-01 08:00"),
    ]
    lookback_mart = replace(
        HOURLY, policy=deltas.watermark_lookback(timedelta(hours=2))
    )
    gold.refresh(lake, HOURLY, measured(rows[0]))
    assert collect_tuples(
        gold.refresh(lake, HOURLY, measured(*rows)).read(), "total_mediciones_hora"
    ) == [(1,)]
    assert collect_tuples(
        gold.refresh(lake, lookback_mart, measured(*rows)).read(),
        "total_mediciones_hora",
    ) == [(1,), (2,)]


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
@pytest.mark.parametrize("broadcast_keys", [1000, 0])
def test_refresh_affected_keys_matches_full_build(
    lake, measured, monkeypatch, mart, broadcast_keys
):
    monkeypatch.setattr(gold, "BROADCAST_KEYS", broadcast_keys)
    initial_rows = make_noon_readings("2024-12-26", 9)
    late_rows = [
        make_reading(
            station_id, "2024-12-31 12:00", "2025-01-09", nombre="New", pm25=9.0
        )
        for station_id in (1, 2)
    ]
    gold.refresh(lake, mart, measured(*initial_rows))
    upserted_df = gold.refresh_affected_keys(
        lake, mart, measured(*initial_rows, *late_rows), parse_utc("2025-01-09")
    )
    assert set(collect_tuples(upserted_df, "id_estacion", "action")) == {
        (1, "updated"),
        (2, "inserted"),
    }
    assert_same_rows(
        gold.table(lake, mart).read(), mart.build(measured(*initial_rows, *late_rows))
    )


def test_empty_mart_gets_full_build_and_full_refresh_overwrites_all_partitions(
    lake, measured
):
    assert gold.refresh(lake, DETAIL, measured()).read().isEmpty()
    assert gold.refresh(
        lake, DETAIL, measured(*make_noon_readings("2025-01-05", 2))
    ).dates() == ["2025-01-05", "2025-01-06"]
    assert gold.refresh(
        lake, DETAIL, measured(*make_noon_readings("2025-01-01", 1)), full_refresh=True
    ).dates() == ["2025-01-01"]


def test_strict_upsert_rejects_renamed_station_and_leaves_table_unchanged(
    lake, measured
):
    rows = [
        make_reading(1, "2025-01-01 10:00"),
        make_reading(1, "2025-01-01 11:00", nombre="Renamed"),
    ]
    files_before = list_files(gold.refresh(lake, DAILY, measured(rows[0])).folder.path)
    with pytest.raises(AmbiguousMergeError):
        gold.refresh(lake, DAILY, measured(*rows), rule=upsert_strict)
    assert list_files(gold.table(lake, DAILY).folder.path) == files_before


def test_upsert_keeps_latest_version_with_out_of_order_batches(lake, measured):
    newer = make_reading(1, "2025-01-01", "2025-01-03")
    older = make_reading(1, "2025-01-01", "2025-01-02", no2=5.0)
    for batch in (newer, older, older):
        table = gold.upsert_latest(lake, measured(batch))
    assert collect_tuples(table.read(), "day(loaded_at)", "dioxido_nitrogeno") == [
        (3, None)
    ]


def test_failing_mart_fails_run_without_blocking_other_marts(spark, lake):
    lake.append_readings(make_dataframe(spark, make_noon_readings("2025-01-01", 2)))
    failing_mart = replace(
        DETAIL,
        figures=lambda: [
            silver.TIME_COLUMN,
            F.raise_error("broken on purpose").cast("int").alias("x"),
        ],
    )
    with pytest.raises(ExceptionGroup, match="1 of 3"):
        gold.refresh_all(lake, marts=[failing_mart, HOURLY, DAILY])
    assert [
        spark.table(f"air_quality_gold_dev.{name}").count()
        for name in ("hourly", "daily")
    ] == [2, 2]


def test_rejected_rows_are_quarantined_with_reasons(spark, lake, measured):
    rows = [
        make_reading(1, "2025-01-01", no2=500.01),
        make_reading(2, "2025-01-01"),
        make_reading(2, "2025-01-01", nombre=None),
    ]
    published_df = data_tests.publish_gated(lake, DAILY, DAILY.build(measured(*rows)))
    assert collect_tuples(published_df, "id_estacion", "warnings") == [(1, 1)]
    assert collect_tuples(
        spark.read.parquet(lake.path("audit", "daily_quarantine")), "reason"
    ) == [
        ("not_null:nombre_estacion, unique_combination:*",),
        ("unique_combination:*",),
    ]
