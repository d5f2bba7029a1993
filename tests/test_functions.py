"""Test column expressions against reference results computed in plain Python."""

from __future__ import annotations

import json
import math
import random
from datetime import date, timedelta
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from stationlake import schema
from stationlake.functions import exact
from stationlake.functions.bands import NO2_SCALE, PM25_SCALE
from stationlake.functions.geo import coordinates
from stationlake.functions.json_values import iso_timestamp, parse_elements, parse_value
from stationlake.functions.periods import (
    hour_start,
    week_number,
    week_start,
    whole_seconds_between,
)
from tests.comparing import collect_tuples
from tests.made_up import INF, NAN, parse_utc


def evaluate(spark, values, data_type, expression):
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [result for _, result in collect_tuples(df.select("n", expression))]


def test_means_from_partial_aggregates_match_exact_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = [
        [0.01, 0.02],
        [-0.01, -0.02],
        [1.005],
        [2.675],
        [-0.001],
        [None, NAN, INF],
        [1e300, -1e300, 0.015],
    ]
    groups += [
        [0.0049999999999, 0.0050000000001],
        [0.0049999999999, 0.005],
        [0.1 + 0.2, 49.7],
        [5e9 + 0.005],
    ]
    for _ in range(1500):
        magnitude, decimal_places = 10 ** rng.choice([0, 2, 2, 7]), rng.choice(
            [1, 2, 3, 4, 7]
        )
        values = [
            round(rng.uniform(-magnitude, magnitude), decimal_places)
            for _ in range(rng.randint(1, 4))
        ]
        mean = rng.choice([Fraction(25), Fraction(rng.randrange(-995, 995, 10), 1000)])
        groups += [
            values,
            [
                *values,
                float(
                    mean * (len(values) + 1) - sum(Fraction(repr(v)) for v in values)
                ),
            ],
        ]
    rows = [
        (n, rng.randrange(3), value)
        for n, values in enumerate(groups)
        for value in values
    ]
    partial_totals_df = (
        spark.createDataFrame(rows, "n int, part int, x double")
        .groupBy("n", "part")
        .agg(*exact.totals("x"))
    )
    totals_df = partial_totals_df.groupBy("n").agg(*exact.merged_totals("x"))

    for n, rounded_mean, exceeds_threshold, mean in collect_tuples(
        totals_df.select(
            "n", exact.rounded_mean("x"), exact.banding_mean("x") > 25, exact.mean("x")
        )
    ):
        finite_values = [
            Fraction(repr(value))
            for value in groups[n]
            if value is not None and math.isfinite(value)
        ]
        if not finite_values:
            assert (rounded_mean, exceeds_threshold, mean) == (None, None, None)
            continue
        expected_mean = sum(finite_values) / len(finite_values)
        hundredths = math.floor(abs(expected_mean) * 100 + Fraction(1, 2)) * (
            1 if expected_mean > 0 else -1
        )
        assert repr(rounded_mean) == repr(hundredths / 100), groups[n]
        assert exceeds_threshold == (expected_mean > 25), groups[n]
        assert mean == pytest.approx(float(expected_mean), rel=1e-12, abs=1e-9)


def test_large_values_cancel_exactly_in_any_order(spark):
    cases = {
        (1e22, 2000001.0, -1e22): 666667.0,
        (7e29, -3e29, -4e29, 0.02): 0.01,
        (1.234567890123e21, -1.234567890122e21, 1.0): 333333333.67,
        (9007199254740994.0, -9e15, -7199254740993.0): 0.33,
        (1e300, 3e17, -1e300, -2.99999999e17): 250000000.0,
    }
    permuted_cases = [
        (permutation, mean)
        for values, mean in cases.items()
        for permutation in permutations(values)
    ]
    rows = [
        (n, value)
        for n, (permutation, _) in enumerate(permuted_cases)
        for value in permutation
    ]
    totals_df = (
        spark.createDataFrame(rows, "n int, x double")
        .groupBy("n")
        .agg(*exact.totals("x"))
    )
    assert collect_tuples(totals_df.select("n", exact.rounded_mean("x"))) == [
        (n, mean) for n, (_, mean) in enumerate(permuted_cases)
    ]


def test_large_values_do_not_overflow(spark):
    totals_df = spark.createDataFrame([(1.5e308,), (1.7e308,)], "x double").agg(
        *exact.totals("x")
    )
    assert collect_tuples(
        totals_df.select(exact.rounded_mean("x"), exact.mean("x"))
    ) == [pytest.approx((1.6e308, 1.6e308))]


def test_band_bounds_are_inclusive(spark):
    values = [
        None,
        -1.0,
        5.0,
        5.001,
        10.0,
        15.0,
        25.0,
        35.0,
        35.001,
        40.0,
        50.0,
        50.001,
    ]
    expected_pm25 = [
        "Sin Datos",
        "Excelente",
        "Excelente",
        "Buena",
        "Buena",
        "Moderada",
        "Pobre",
        "Muy Pobre",
    ]
    expected_no2 = [
        "Sin Datos",
        *["Excelente"] * 4,
        "Buena",
        "Buena",
        *["Moderada"] * 3,
        "Pobre",
        "Peligrosa",
    ]
    assert (
        evaluate(spark, values, "double", PM25_SCALE.classify(F.col("value")))
        == expected_pm25 + ["Peligrosa"] * 4
    )
    assert (
        evaluate(spark, values, "double", NO2_SCALE.classify(F.col("value")))
        == expected_no2
    )


def test_weeks_start_on_sunday_across_years(spark):
    days = [date(2019, 12, 25) + timedelta(n) for n in range(4035)]
    assert evaluate(spark, days, "date", week_number("value")) == [
        int(day.strftime("%U")) for day in days
    ]
    assert evaluate(spark, days, "date", week_start("value")) == [
        day - timedelta(day.isoweekday() % 7) for day in days
    ]


def test_timestamps_are_floored_before_and_after_epoch(spark):
    timestamps = [
        parse_utc("1969-12-31 23:59:59.5"),
        parse_utc("1970-01-01 01:00:00.5"),
    ]
    assert evaluate(spark, timestamps, "timestamp", hour_start("value")) == [
        parse_utc("1969-12-31 23:00"),
        parse_utc("1970-01-01 01:00"),
    ]
    assert evaluate(
        spark,
        timestamps,
        "timestamp",
        whole_seconds_between(F.lit(parse_utc("1970-01-01")), "value"),
    ) == [-1, 3600]


def test_iso_timestamp_requires_date_and_time(spark):
    valid_inputs = [
        "2025-01-08T10:00:00",
        "2025-01-08 10:00:00Z",
        "2025-01-08T12:00:00+02:00",
        "2025-01-08T04:30-0530",
    ]
    invalid_inputs = [
        "2025-01-08",
        "10:00:00",
        "2025",
        "now",
        "2025-02-30T10:00:00",
        "2025-01-08T10:00:00 CET",
        "",
        None,
    ]
    expected = [parse_utc("2025-01-08 10:00")] * len(valid_inputs) + [None] * len(
        invalid_inputs
    )
    assert (
        evaluate(
            spark,
            valid_inputs + invalid_inputs,
            "string",
            iso_timestamp(F.col("value")),
        )
        == expected
    )


def test_json_validity_matches_python_parser(spark):
    # Fuzz valid JSON by truncating it and by deleting and inserting characters.
    rng = random.Random(2)
    valid_json = '[{"a": [1, NaN, "x\\n"], "b": {"c": true}}, {"a": null, "b": -1.5e3}]'
    texts = [valid_json, '"text"', "null", "", " ", "1 2", "1, 2", "[1],[2]"]
    texts += ["{} x", "{'a': 1}", "[1,]", "01", '1], "x": [2']
    for _ in range(1500):
        start = rng.randrange(len(valid_json))
        end = rng.choice([start, start + 1, rng.randrange(start, len(valid_json) + 1)])
        texts += [
            valid_json[:start] + rng.choice(["", *'[]{},:"\\ x\t']) + valid_json[end:],
            valid_json[start:] + valid_json[:end],
        ]

    def is_json(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    expected = list(map(is_json, texts))
    for parsed in (parse_value("value"), parse_elements("value")):
        assert evaluate(spark, texts, "string", parsed.isNotNull()) == expected
    parsed_with_schema = evaluate(
        spark, texts, "string", parse_elements("value", "struct<a: string>").isNotNull()
    )
    assert not [
        text
        for text, parsed, valid in zip(texts, parsed_with_schema, expected)
        if parsed and not valid
    ]


def test_coordinates_are_numbers_or_numeric_strings(spark):
    points = {
        '{"lon": -0.37, "lat": 39.47}': (39.47, -0.37),
        '{"lat":1,"lon":2}': (1.0, 2.0),
        ' { "lat" : "39.5" , "lon" : 1e1, "x": {"lat": 5} } ': (39.5, 10.0),
        '{"lat": "39,5", "lon": true}': (None, None),
        '{"lat": {"deg": 1}, "lon": 400}': (None, 400.0),
        '{"lat": "NaN", "lon": 1e999}': (None, None),
        '{"lat": 1, "lon": 2} x': (None, None),
        '[{"lat": 1, "lon": 2}]': (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(text,) for text in points], "text string").select(
        "text", coordinates("text")
    )
    assert {text: (lat, lon) for text, lat, lon in collect_tuples(df)} == points


def test_parse_declaration_builds_schema_and_rejects_unknown_types():
    fields = [
        {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
        {"name": "no2", "type": "FLOAT"},
    ]
    parsed_schema = schema.parse_declaration(json.dumps(fields))
    assert {field.simpleString(): field.nullable for field in parsed_schema} == {
        "id:bigint": False,
        "no2:double": True,
    }
    with pytest.raises(ValueError, match="GEOMETRY"):
        schema.parse_declaration('[{"name": "shape", "type": "GEOMETRY"}]')
