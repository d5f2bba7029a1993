"""Build a test export with synthetic edge cases: boundary values, ties, duplicates, nulls and malformed text."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stationlake import schema
from tests.made_up import (
    INF,
    NAN,
    make_arrow_table,
    parse_utc,
    point,
    make_reading,
    make_record,
    make_response,
)

_EDGE_CASE_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    -999.0,
    9999.0,
    0.0,
    -0.005,
    0.01,
    0.02,
    1.005,
    2.675,
    10.004,
    12.3456789,
    3e9 + 0.25,
]
_BOUNDARY_VALUES = [
    5.0,
    10.0,
    15.0,
    25.0,
    25.001,
    35.0,
    35.001,
    40.0,
    50.0,
    500.0,
    500.01,
    600.0,
]
_STATION_NAMES = [
    None,
    "",
    "Quay",
    "quay",
    "Quay ",
    "Café",
    "Café",
    "Ａ",
    "\U0001f332",
]
_LOAD_DELAYS = [
    timedelta(hours=hours) for hours in (-5, 0, 0, 1, 1, 1, 2, 3, 4, 24, 48, 49, 240)
]
_COORDINATES = [
    (39.47, -0.37),
    (39.47, -0.37),
    (39.4701, -0.3701),
    (39.5149, -0.37),
    (39.515, -0.37),
    (39.5, -0.3),
]
_COORDINATES += [
    (0.0, 179.99),
    (0.01, -179.99),
    (0.0, 180.0),
    (89.99, 0.0),
    (89.99, 180.0),
    (90.0, 45.0),
    (-0.01, -0.01),
]
_INVALID_POINTS = [
    None,
    "",
    "{}",
    "[1, 2]",
    "null",
    '{"lat": 1',
    '{"lat": 1, "lon": 2} x',
    point(0, 0),
    point(91, 0.5),
]
_INVALID_POINTS += [
    point("39,5", 1),
    point(True, None),
    point(None, 1),
    point({"deg": 1}, 2),
    point("", "x"),
]


def _make_readings(rng: random.Random) -> list[dict]:
    stations = dict(zip([-3, 0, 2**40, *range(101, 111)], _COORDINATES))
    rows = [
        make_reading(999, None, "2025-01-02 10:00"),
        make_reading(998, "1969-12-31 23:59:59.5", "2025-01-02 10:00"),
    ]
    for station_id, (lat, lon) in stations.items():
        for hour in range(24 * 19):
            if rng.random() < 0.25:
                continue
            start = parse_utc("2024-12-20 00:00") + timedelta(hours=hour)
            row = make_reading(
                station_id,
                start
                + timedelta(
                    microseconds=rng.choice([0, 0, 0, 1, 1_800_000_000, 3_599_999_999])
                ),
                start + rng.choice(_LOAD_DELAYS),
                fiwareid=rng.choice(
                    [None, " ", f"d{station_id // 2}", f" d{(station_id + 1) // 2} "]
                ),
                tipozona=rng.choice(["Urbana"] * 20 + [" URBANA", "", None]),
                tipoemisio=rng.choice(["Tráfico"] * 20 + ["TRÁFICO", "unknown", None]),
                calidad_am=rng.choice(["Limpio", "limpio", None]),
                parametros=rng.choice(
                    [None, "", " PM2.5,no2,NO2 ", "o3;co", "pm10,,so2"]
                ),
                geo_point_2d=rng.choice(
                    [point(lat, lon)] * 60
                    + [point(str(lat), f"{lon}")]
                    + _INVALID_POINTS
                ),
                **{
                    name: rng.choice(_EDGE_CASE_VALUES + _BOUNDARY_VALUES * 2)
                    for name in schema.MEASURES
                },
            )
            row["pm25"] = rng.choice(
                [row["pm25"]] + [24.9, 25.0, 25.1, 9.0 + (hour // 48) % 4 * 9] * 12
            )
            if station_id == 101:
                row |= {"no2": 0.1, "pm10": rng.choice([0.7] * 30 + [NAN, 3.0])}
            rows.append(row)
            while rng.random() < 0.25:
                overrides = [
                    {},
                    {"nombre": rng.choice(_STATION_NAMES)},
                    {"co": rng.choice(_EDGE_CASE_VALUES)},
                    {"fecha_carg": None},
                ]
                rows.append(
                    row
                    | rng.choice(
                        [*overrides, {"loaded_at": start + rng.choice(_LOAD_DELAYS)}]
                    )
                )
    rows.append(
        make_reading(101, "2026-01-06 10:00", "2025-01-06 10:00", pm25=40.0, o3=3.0)
    )
    rng.shuffle(rows)
    return rows


def _make_raw_lines(rng: random.Random) -> list[dict]:
    station_ids = [
        101,
        101,
        "101",
        " 102 ",
        102.9,
        -0.5,
        True,
        False,
        None,
        "x",
        "1.5",
        2**63,
        2**63 - 1,
        [1],
        {},
    ]
    timestamps = [
        "2025-01-07T23:00:00Z",
        "2025-01-08 01:00:00+02:00",
        "2025-01-08T10:00:00.25",
        "2026-01-08T10:00:00Z",
    ]
    timestamps += [
        "2024-12-22T03:00:00Z",
        "2025-02-30T10:00:00Z",
        "08/01/2025 10:00",
        "2025-01-08",
        "",
        None,
    ]
    folders = [
        "raw/Port/2025/01/08/10",
        "raw/La Vall d'Uixó/2025/01/08/10",
        "raw/_a%20b+[c]/2025/01/08/11",
    ]
    folders += [
        "raw/Port/2025/02/30/10",
        "raw/Port/2025/01/08/24",
        "raw/Port/misplaced",
        "raw/Port/2025/03/01/00",
    ]

    def make_line() -> str:
        no2_values = [1, 2.5, "3.25", "1,5", "", "n/d", NAN, True, None, [1]]
        records = [
            make_record(
                rng.choice(station_ids),
                rng.choice(timestamps),
                no2=rng.choice(no2_values),
                direccion=7,
                Extra={},
            )
            for _ in range(4)
        ]
        records.insert(
            rng.randrange(5),
            rng.choice([{}, {"nombre": "Lost"}, None, 3, "text", [], records[0]]),
        )
        payload = json.dumps(records)
        return rng.choice(
            [payload] * 9
            + [
                payload[:-9],
                payload + "]",
                json.dumps(records[0]),
                "",
                " ",
                "[]",
                "null",
            ]
        )

    rows = [
        {"file_path": "raw/Port/2025/01/08/10/nothing.json", "line_no": 1, "line": "[]"}
    ]
    for folder in folders:
        for name in "abc":
            rows += [
                {
                    "file_path": f"{folder}/{name}.json",
                    "line_no": n,
                    "line": make_line(),
                }
                for n in (1, 2, 3, 5)
            ]
    return [
        row
        | {
            "landed_at": parse_utc("2025-01-08 10:30")
            + timedelta(minutes=rng.choice([0, 15, 30]))
        }
        for row in rows
    ]


def _make_responses() -> list[dict]:
    valid_body = {
        "results": [
            make_record(101, "2025-01-14T09:00:00Z", pm25=NAN),
            None,
            make_record(102, "2025-01-14T09:00:00Z"),
        ]
    }
    bodies = [
        valid_body,
        {"results": make_record(103, "2025-01-14T09:30:00Z", no2=1)},
        None,
        "",
        "null",
        "[]",
        "{}",
        "{} {}",
    ]
    bodies += [
        {"results": results}
        for results in ([], {}, None, "", "text", 0, 1.5, True, False, [[], 1], [{}])
    ]
    rows = [
        make_response(-n, body, f"2025-01-14 10:{n:02d}")
        for n, body in enumerate(bodies, 1)
    ]
    rows += [
        make_response(-100 - n, valid_body, "2025-01-14 11:00", code)
        for n, code in enumerate([None, 399, 400, 599, 600])
    ]
    rows += [
        make_response(
            -200 - n, valid_body, f"2025-01-14 23:59:59.{n % 2}", city="São Brás"
        )
        for n in range(4)
    ]
    return rows


def _make_job_runs() -> list[dict]:
    runs = [("bronze_load", "2025-01-08 10:45", "ok")] * 2 + [
        ("bronze_load", "2025-03-01 00:45", "failed")
    ]
    runs += [("mart_build", f"2024-12-{day} 13:00", "ok") for day in (22, 22, 25, 31)]
    return [
        {
            "run_id": -n,
            "job": job,
            "scheduled_at": parse_utc(start),
            "started_at": parse_utc(start),
            "status": status,
        }
        for n, (job, start, status) in enumerate(runs, 1)
    ]


def _make_declared_tests() -> list[dict]:
    tests = [
        {"kind": "not_null", "column_names": names}
        for names in (None, [], [None], ["NO2"], ["no2", "no2"])
    ]
    tests += [
        {"kind": "accepted_values", "column_names": ["nombre"], "accepted": values}
        for values in (None, [], _STATION_NAMES)
    ]
    tests += [
        {"kind": "accepted_values", "column_names": ["objectid"], "accepted": ["101"]},
        {"kind": "accepted_range", "column_names": ["co"], "severity": "WARN"},
        {
            "kind": "accepted_range",
            "column_names": ["objectid"],
            "min_value": -2.5,
            "severity": "warn",
        },
        {"kind": "accepted_range", "column_names": ["fecha_carg"], "min_value": 0.0},
        {"kind": "unique_combination", "column_names": ["co", "nombre", "co"]},
    ]
    return [{"test_id": -n, **test} for n, test in enumerate(tests, 1)]


def write_edge_case_export(source_dir: Path, target_dir: Path, seed: int = 7) -> str:
    """Copy the export in ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    rng = random.Random(seed)
    edge_case_tables = {
        "bronze_readings": make_arrow_table(_make_readings(rng), schema.READINGS),
        "raw_lines": make_arrow_table(_make_raw_lines(rng), schema.RAW_LINES),
        "api_responses": make_arrow_table(_make_responses(), schema.RESPONSES),
        "job_runs": make_arrow_table(_make_job_runs(), schema.JOB_RUNS),
        "declared_tests": make_arrow_table(
            _make_declared_tests(), schema.DECLARED_TESTS
        ),
    }
    for table_name, edge_case_table in edge_case_tables.items():
        source_table = pq.read_table(source_dir / f"{table_name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{table_name}.parquet",
            row_group_size=2000,
        )
    return str(target_dir)
