"""Tests for the physical plan properties that determine how jobs scale to large inputs."""

from __future__ import annotations

import re
from datetime import date

import pytest
from stationlake.plans import silver
from stationlake.plans.marts import DETAIL, MARTS
from stationlake.reports import network, spatial, stations
from stationlake.sources import exports


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_shuffles_at_most_once_and_prunes_columns(
    spark, odd_export, plan_of, mart
):
    plan = plan_of(
        mart.build(silver.measurements(exports.read_readings(spark, odd_export)))
    )
    assert extract_plan_operators(plan).count("Exchange") == (
        0 if mart is DETAIL else 1
    )
    assert "SortAggregate" not in extract_plan_operators(plan)
    assert not re.search(r"ReadSchema: .*(geo_|mediciones|direccion)", plan)


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_mart_codegen_stays_below_jit_method_size_limit(
    spark, odd_export, capsys, mart
):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        mart.build(
            silver.measurements(exports.read_readings(spark, odd_export))
        ).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize(
    "report", [stations.completeness, stations.outages, spatial.compare_with_neighbours]
)
def test_reports_use_only_equi_joins(spark, odd_export, plan_of, report):
    operators = set(
        extract_plan_operators(
            plan_of(report(exports.read_readings(spark, odd_export)))
        )
    )
    assert not operators & {"CartesianProduct", "BroadcastNestedLoopJoin"}


def test_weekly_ranking_applies_partial_top_n_before_shuffle(
    spark, odd_export, plan_of
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(network.worst_stations_weekly_query(spark, odd_export)),
    )
