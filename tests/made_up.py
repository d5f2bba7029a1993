"""Helpers for building synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake import schema

NAN, INF = float("nan"), float("inf")


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows: Iterable[dict], spark_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema.toNullable()))


def make_dataframe(
    spark: SparkSession,
    rows: Iterable[dict],
    spark_schema: StructType = schema.READINGS,
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, spark_schema), spark_schema.toNullable()
    )


def make_reading(
    station_id: int,
    event_time: str | datetime | None,
    load_time: str | datetime | None = None,
    **fields,
) -> dict:
    """Build a bronze row. The load time defaults to the event time."""
    event_time, load_time = (
        parse_utc(time) if isinstance(time, str) else time
        for time in (event_time, load_time or event_time)
    )
    return {
        "objectid": station_id,
        "nombre": f"Station {station_id}",
        "fecha_carg": event_time,
        "loaded_at": load_time,
        **fields,
    }


def point(lat: object, lon: object) -> str:
    return json.dumps({"lon": lon, "lat": lat})


def make_response(
    response_id: int,
    body: object,
    fetched_at: str = "2025-01-14 10:00",
    status: int | None = 200,
    city: str = "Port",
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {
        "response_id": response_id,
        "city": city,
        "fetched_at": parse_utc(fetched_at),
        "http_status": status,
        "body": text,
    }


def make_record(
    station_id: object, event_time: str = "2025-01-08T10:00:00Z", **fields
) -> dict:
    return {
        "objectid": station_id,
        "nombre": "Quay",
        "fecha_carg": event_time,
        **fields,
    }


def make_raw_lines(spark: SparkSession, *texts: str) -> DataFrame:
    rows = (
        {
            "file_path": "a.json",
            "line_no": line_no,
            "landed_at": parse_utc("2025-01-08"),
            "line": text,
        }
        for line_no, text in enumerate(texts)
    )
    return make_dataframe(spark, rows, schema.RAW_LINES)


def write_raw_file(root: str, relative_path: str, *lines: object) -> None:
    """Write a raw file, serialising non-string lines as JSON."""
    path = Path(root, relative_path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(
            line if isinstance(line, str) else json.dumps(line) for line in lines
        ),
        encoding="utf-8",
    )


def list_files(root: str, pattern: str = "*.parquet") -> set[str]:
    return {
        str(path.relative_to(root))
        for path in Path(root).rglob(pattern)
        if path.is_file()
    }


@contextmanager
def inject_failure(owner: object, step: str, after: bool = False) -> Iterator[None]:
    """Patch ``step`` on ``owner`` to raise before or after it runs, and assert that the job reaches it and fails."""
    original = getattr(owner, step)
    injected_failures = []

    def failing_step(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        injected_failures.append(step)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Exception):
        patch.setattr(owner, step, failing_step)
        yield
    assert injected_failures, f"the job failed without reaching {step}"
