"""Tests of the generic operators against brute-force implementations, including inputs with hot keys."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stationlake.operators import checks, merge
from stationlake.operators.clipping import clip_outliers
from stationlake.operators.components import with_component
from stationlake.operators.proximity import TASK_KEY, build_neighbourhoods
from stationlake.operators.sequences import (
    find_equal_value_runs,
    exact_percentile,
    rolling_total,
    with_preceding_aggregate,
    with_ranks,
    with_time_slice,
)
from tests.comparing import collect_tuples
from tests.made_up import NAN, parse_utc


def expected_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def haversine_km(point_a, point_b):
    (lat1, lon1), (lat2, lon2) = (
        map(math.radians, coords) for coords in (point_a, point_b)
    )
    haversine = (
        math.sin((lat1 - lat2) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(haversine))


def group_consecutive_runs(points):
    non_null_points = [point for point in points if point[1] is not None]
    return [
        list(run)
        for _, run in itertools.groupby(non_null_points, key=lambda point: point[1])
    ]


@pytest.fixture(scope="module")
def series_points():
    """Four time series with two values per timestamp: constant, varying, with nulls, and with long runs."""
    rng, points = random.Random(3), []
    for values in [[1], [1, 2], [None, 1, 1, 1, 1, 2], [1] * 30 + [2]]:
        minutes = itertools.accumulate(
            rng.choice([1, 20, 20, 60, 2000]) for _ in range(400)
        )
        points.append(
            [
                (
                    parse_utc("2025-01-01") + timedelta(minutes=n),
                    *rng.choices(values, k=2),
                )
                for n in minutes
            ]
        )
    return points


@pytest.fixture(params=[1000, 2])
def sliced(request, spark, series_points):
    rows = [
        (series_id, *point)
        for series_id, points in enumerate(series_points)
        for point in points
    ]
    return with_time_slice(
        spark.createDataFrame(rows, "s int, t timestamp, v int, w int"),
        ["s"],
        "t",
        request.param,
    )


def test_runs_are_merged_across_slices(series_points, sliced):
    expected = []
    for series_id, points in enumerate(series_points):
        runs = group_consecutive_runs((time, [value]) for time, value, _ in points)
        for run, next_run in itertools.zip_longest(runs, runs[1:]):
            expected.append(
                (
                    series_id,
                    run[0][0],
                    run[-1][0],
                    *run[0][1],
                    len(run),
                    next_run and next_run[0][0],
                )
            )
    runs_df = find_equal_value_runs(
        sliced.withColumn("v", F.struct("v")), ["s"], "t", ["v"]
    )
    assert (
        collect_tuples(
            runs_df, "s", "run_start", "run_end", "value.v", "instants", "next_time"
        )
        == expected
    )


def test_runs_are_computed_per_column_and_skip_nulls(series_points, sliced):
    expected = [
        (series_id, name, run[0][0], run[-1][0], run[0][1], len(run))
        for series_id, points in enumerate(series_points)
        for column_index, name in enumerate("vw", 1)
        for run in group_consecutive_runs(
            (point[0], point[column_index]) for point in points
        )
        if len(run) >= 3
    ]
    runs_df = find_equal_value_runs(
        sliced, ["s"], "t", ["v", "w"], keep=F.col("instants") >= 3
    )
    assert (
        collect_tuples(
            runs_df, "s", "name", "run_start", "run_end", "value", "instants"
        )
        == expected
    )


def test_rolling_total_matches_sliding_window(spark):
    df = (
        spark.range(200)
        .filter("id % 7 < 4 AND id NOT BETWEEN 50 AND 90")
        .selectExpr("id", "nullif(id % 5, 0) AS v")
    )
    window = Window.partitionBy(F.col("id") % 2).orderBy("id")
    for aggregate in (F.count("v"), F.sum("id")):
        expected_df = df.select("id", aggregate.over(window.rangeBetween(-23, 0)))
        assert collect_tuples(
            df.select("id", rolling_total(aggregate, window, 24))
        ) == collect_tuples(expected_df)


def test_only_high_volume_days_are_split_into_multiple_slices(spark):
    df = spark.range(8640).selectExpr(
        "int(id % 100 = 0) AS s", "timestamp_seconds(id * 10) AS t"
    )
    sizes_df = (
        with_time_slice(df, ["s"], "t", rows_per_slice=1000)
        .groupBy("s", "slice")
        .count()
    )
    assert collect_tuples(
        sizes_df.groupBy("s").agg(F.count("*"), F.max("count") <= 1000)
    ) == [(0, 9, True), (1, 1, True)]


def test_burst_is_split_into_bounded_slices(spark):
    daily_expr = "id * 86400000"
    burst_expr = "5000000000 + id * 3"
    duplicate_expr = "7000000000"
    micros = f"CASE WHEN id < 1000 THEN {daily_expr} WHEN id < 20000 THEN {burst_expr} ELSE {duplicate_expr} END"
    df = spark.range(30_000).selectExpr("0 AS s", f"timestamp_micros({micros}) AS t")
    slices = with_time_slice(df, ["s"], "t", rows_per_slice=1000).groupBy("slice")
    slice_stats = collect_tuples(
        slices.agg(F.min("t"), F.max("t"), F.count_distinct("t"), F.count("*"))
    )
    assert all(
        row[2] < next_row[1] for row, next_row in itertools.pairwise(slice_stats)
    )
    assert max(row[3] for row in slice_stats) <= 2000
    assert sum(row[4] for row in slice_stats) == 30_000


def test_preceding_aggregate_spans_slices(spark):
    df = spark.range(50).selectExpr("id % 2 AS s", "id")
    sums_df = with_preceding_aggregate(
        df,
        "sum",
        F.sum,
        F.col("id"),
        series=["s"],
        order=["id"],
        slices=F.expr("id div 7"),
    )
    assert collect_tuples(sums_df, "id", "sum") == [
        (n, sum(range(n % 2, n, 2)) if n > 1 else None) for n in range(50)
    ]


def test_percentiles_are_exact(spark):
    rng = random.Random(4)
    values = sorted([7] * 100 + [rng.randint(-50, 50) for _ in range(201)])
    counts_df = spark.createDataFrame(
        [(0, *value_count) for value_count in Counter(values).items()],
        "s int, v int, count long",
    )
    percentiles = (1, 50, 95, 100)
    result_df = with_ranks(counts_df, ["s"], "v", F.shiftright("v", 3)).agg(
        *(exact_percentile("v", p) for p in percentiles)
    )
    assert collect_tuples(result_df) == [
        tuple(values[math.ceil(len(values) * p / 100) - 1] for p in percentiles)
    ]


@pytest.mark.parametrize("edges_per_task", [10_000, 100])
def test_connected_components_of_long_chains_and_large_stars(spark, edges_per_task):
    rng = random.Random(5)
    nodes = list(range(-300, 600))
    rng.shuffle(nodes)
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((nodes[300], node) for node in nodes[300:600]),
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(150)] * 2
    edges_df = spark.createDataFrame(edges, "a long, b long")
    components_df = with_component(
        spark.range(-300, 600), "id", edges_df, edges_per_task=edges_per_task
    )
    assert dict(collect_tuples(components_df)) == expected_component_ids(nodes, edges)


def test_isolated_nodes_form_singleton_components(spark):
    assert collect_tuples(
        with_component(spark.range(2), "id", spark.range(1).selectExpr("id", "id AS b"))
    ) == [(0, 0), (1, 1)]


@pytest.fixture(scope="module")
def crowded_places():
    """Coordinates by ID: co-located points, a dense cluster, another at the edge of its radius, and points near a pole and the date line."""
    rng = random.Random(6)

    def sample_points(count, lat, lon, degrees):
        return [
            (lat + rng.uniform(0, degrees), lon + rng.uniform(0, degrees))
            for _ in range(count)
        ]

    locations = (
        [(40.0, 0.0)] * 60
        + sample_points(90, 40, 0, 0.004)
        + sample_points(20, 40.044, 0, 0.004)
    )
    locations += sample_points(50, 39.95, -0.05, 0.12) + [
        (10.0, 10.0),
        (0.0, 179.99),
        (0.0, -179.99),
        (0.0, 180.0),
    ]
    return dict(enumerate([*locations, (89.99, 0.0), (89.99, 180.0), (90.0, 7.0)]))


def compute_neighbourhoods(spark, locations, points_per_task):
    rows = [(point_id, *coords) for point_id, coords in locations.items()]
    return build_neighbourhoods(
        spark.createDataFrame(rows, "id long, lat double, lon double"),
        "id",
        5.0,
        points_per_task,
    )


@pytest.mark.parametrize(
    "points_per_task", [1000, 200, 0], ids=["no crowd", "some crowds", "only crowds"]
)
def test_neighbour_medians_and_components_match_brute_force(
    spark, crowded_places, points_per_task
):
    rng = random.Random(7)
    neighbourhoods = compute_neighbourhoods(spark, crowded_places, points_per_task)
    assert (neighbourhoods.crowd is None) == (points_per_task > len(crowded_places))
    values = {
        (point_id, day): float(rng.randrange(value_range))
        for day, (sample_rate, value_range) in enumerate(
            [(1, 1000), (0.8, 3), (0.3, 20), (0.04, 9), (1, 1)]
        )
        for point_id in crowded_places
        if rng.random() < sample_rate
    }
    nodes = {key: node for node, key in enumerate(values)}
    neighbours = {
        (point_id, day): [
            (other_id, day)
            for other_id, coords in crowded_places.items()
            if other_id != point_id
            and (other_id, day) in values
            and haversine_km(crowded_places[point_id], coords) <= 5
        ]
        for point_id, day in values
    }
    rows = [(*key, values[key], nodes[key]) for key in values]
    df = spark.createDataFrame(rows, "id long, day int, v double, n long")

    assert collect_tuples(neighbourhoods.medians(df, ["day"], "v")) == sorted(
        (
            *key,
            values[key],
            len(neighbour_keys),
            statistics.median(values[neighbour] for neighbour in neighbour_keys),
        )
        for key, neighbour_keys in neighbours.items()
        if neighbour_keys
    )
    all_pairs = [
        (nodes[key], nodes[neighbour])
        for key, neighbour_keys in neighbours.items()
        for neighbour in neighbour_keys
    ]
    edges = collect_tuples(neighbourhoods.links(df, ["day"], "n"))
    assert expected_component_ids(nodes.values(), edges) == expected_component_ids(
        nodes.values(), all_pairs
    )


@pytest.mark.parametrize("points_per_task", [10_000, 1000])
def test_edge_count_is_linear_in_dense_cluster_size(spark, points_per_task):
    rng = random.Random(8)
    locations = {
        point_id: (40 + rng.uniform(0, 0.002), rng.uniform(0, 0.002))
        for point_id in range(5000)
    }
    df = spark.range(len(locations)).selectExpr("id", "0 AS day", "id AS node")
    assert compute_neighbourhoods(spark, locations, points_per_task).links(
        df, ["day"], "node"
    ).count() <= 8 * len(locations)


def test_dense_area_on_single_date_is_split_across_tasks(spark):
    rng = np.random.default_rng(0)
    lat = rng.uniform(40, 40.18, 40_000)
    lon = rng.uniform(0, 0.235, 40_000)
    values = rng.normal(size=40_000)
    points = list(
        zip(range(len(lat)), lat.tolist(), lon.tolist(), values.round(3).tolist())
    )
    df = spark.createDataFrame(
        points, "point long, lat double, lon double, v double"
    ).withColumn("day", F.lit(0))
    neighbourhoods = build_neighbourhoods(df, "point", 5.0)
    task_sizes = collect_tuples(
        neighbourhoods.dealt(df, ["day"])
        .groupBy(*TASK_KEY)
        .agg(F.count_if("at_home").alias("n")),
        "n",
    )
    assert len(task_sizes) >= 20 and max(task_sizes) < (3000,)
    medians = collect_tuples(
        neighbourhoods.medians(df, ["day"], "v"), "point", "neighbours", "median"
    )
    assert len(medians) == len(points)
    for point in points[::2000]:
        neighbour_values = [
            other[3]
            for other in points
            if other != point and haversine_km(point[1:3], other[1:3]) <= 5
        ]
        assert medians[point[0]][1:] == (
            len(neighbour_values),
            statistics.median(neighbour_values),
        )


def test_splitting_tiles_across_tasks_preserves_results(spark, crowded_places):
    points = [(point_id, *coords) for point_id, coords in crowded_places.items()]
    points_df = spark.createDataFrame(points, "id long, lat double, lon double")
    df = points_df.selectExpr("id", "explode(array(2, 3)) AS day").filter(
        "id % day > 0"
    )
    df = df.selectExpr("*", "double(hash(id, day) % 50) AS v", "id * 10 + day AS n")
    unsplit, split = (
        build_neighbourhoods(points_df, "id", 5.0, residents_per_task=size)
        for size in (10_000, 30)
    )
    assert collect_tuples(split.medians(df, ["day"], "v")) == collect_tuples(
        unsplit.medians(df, ["day"], "v")
    )
    nodes = [node for (node,) in collect_tuples(df, "n")]
    expected, actual = (
        expected_component_ids(
            nodes, collect_tuples(neighbourhoods.links(df, ["day"], "n"))
        )
        for neighbourhoods in (unsplit, split)
    )
    assert expected == actual


@pytest.mark.parametrize("values_per_task", [1000, 1])
def test_local_and_distributed_clipping_agree_on_extreme_values(spark, values_per_task):
    histogram = [(0, 1.0, 2), (0, 1e308, 2), (1, -1.7e308, 1), (1, 1.7e308, 99)]
    counts_df = spark.createDataFrame(histogram, "s int, value double, count long")
    clipped = collect_tuples(
        clip_outliers(counts_df, ["s"], values_per_task=values_per_task),
        "kept",
        "baseline",
        "deviation",
    )
    assert clipped == [pytest.approx((4, 5e307, 5e307)), (99, 1.7e308, 0)]


@pytest.mark.parametrize("values_per_task", [1000, 1])
def test_local_and_distributed_clipping_match_exact_arithmetic(spark, values_per_task):
    rng = random.Random(9)
    series = [
        [0.1] * 7,
        [3.0],
        [0.1] * 9 + [0.7],
        [0.1] * 10 + [0.7],
        [1.0, 2.0] * 10 + [1e200],
    ]
    series.append(
        [round(rng.gauss(20, 3), 1) for _ in range(200)] + [-999.0, 9999.0, 60.0]
    )
    expected = []
    for series_id, values in enumerate(series):
        inliers = [Fraction(repr(value)) for value in values]
        for passes in itertools.count():
            mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
            if len(
                remaining := [
                    value for value in inliers if (value - mean) ** 2 <= 9 * variance
                ]
            ) == len(inliers):
                break
            inliers = remaining
        stats = (
            series_id,
            len(values),
            len(inliers),
            passes,
            float(mean),
            math.sqrt(variance),
            float(max(inliers)),
        )
        expected.append(pytest.approx(stats))
    histogram = [
        (series_id, *value_count)
        for series_id, values in enumerate(series)
        for value_count in Counter(values).items()
    ]
    counts_df = spark.createDataFrame(histogram, "s int, value double, count long")
    assert (
        collect_tuples(clip_outliers(counts_df, ["s"], values_per_task=values_per_task))
        == expected
    )


def test_salted_join_matches_plain_join(spark):
    left = spark.range(90).selectExpr("if(id < 60, 0, id) AS k", "id AS a")
    right = spark.range(20).selectExpr("id div 3 * 20 AS k", "id AS b")
    assert collect_tuples(
        merge.salted_join(left, right, ["k"], rows_per_salt=7)
    ) == collect_tuples(left.join(right, "k"))


def test_upserts_use_null_safe_key_matching(spark):
    target_df = spark.createDataFrame(
        [(None, 5), (1, 5), (1, 6), (2, 5)], "k int, v int"
    )
    updates_df = spark.createDataFrame(
        [(None, 1), (1, 9), (3, 1), (3, 2)], "k int, v int"
    )
    expected = [(None, 1), (1, 9), (2, 5), (3, 1), (3, 2)]
    assert collect_tuples(merge.upsert(target_df, updates_df, ["k"])) == expected
    assert collect_tuples(merge.upsert_strict(target_df, updates_df, ["k"])) == expected
    assert collect_tuples(merge.upsert_by_max("v")(target_df, updates_df, ["k"])) == [
        (None, 5),
        (1, 9),
        (2, 5),
        (3, 2),
    ]
    with pytest.raises(merge.AmbiguousMergeError):
        merge.upsert_strict(updates_df, target_df, ["k"])


def test_checks_count_failing_rows_values_and_combinations(spark):
    rows = [
        ("a", 0.0),
        ("a", 500.0),
        ("x", 500.01),
        ("x", NAN),
        ("", None),
        (None, -1.0),
        (None, 1.0),
    ]
    df = spark.createDataFrame(rows, "name string, level double")
    quality_checks = [
        checks.not_null("name"),
        checks.accepted_values("name", ["a"]),
        checks.accepted_values("name", ["a", "x", ""]),
        checks.accepted_range("level", 0, 500, checks.WARN),
        checks.accepted_range("level", None, None),
        checks.unique_combination(["name"]),
    ]
    results = [
        result[1:]
        for result in collect_tuples(
            checks.run_checks(df, quality_checks), "number", "failures", "status"
        )
    ]
    assert results == [
        (2, "error"),
        (2, "error"),
        (0, "pass"),
        (3, "warn"),
        (1, "error"),
        (3, "error"),
    ]
    assert collect_tuples(checks.run_checks(df.limit(0), quality_checks), "status") == [
        ("pass",)
    ] * len(quality_checks)
    assert collect_tuples(
        checks.with_failed_checks(df, quality_checks), "sum(size(broken))"
    ) == [(2 + 3 + 3 + 1 + 6,)]
