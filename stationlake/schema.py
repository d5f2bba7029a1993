"""The shapes of the stored tables."""

from __future__ import annotations

import json

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampType()


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


MEASURES = ("so2", "no2", "o3", "co", "pm10", "pm25")

# The partition column of tables that are split by the date of a timestamp.
DAY_COLUMN = "dia"

# The 18 fields of a record, named and ordered as the feeds declare them.
DECLARED = StructType(
    [
        StructField("objectid", _LONG, nullable=False),
        *_struct_fields(
            fiwareid=_TEXT,
            nombre=_TEXT,
            direccion=_TEXT,
            tipozona=_TEXT,
            tipoemisio=_TEXT,
        ),
        *_struct_fields(
            calidad_am=_TEXT, fecha_carg=_TIME, parametros=_TEXT, mediciones=_TEXT
        ),
        *_struct_fields(**dict.fromkeys(MEASURES, _DOUBLE)),
        *_struct_fields(geo_shape=_TEXT, geo_point_2d=_TEXT),
    ]
)

# Where a record stood in the raw files.
ORIGIN = StructType(_struct_fields(file_path=_TEXT, line_no=_INT, position=_INT))

READINGS = StructType([*DECLARED, *_struct_fields(loaded_at=_TIME)])
# What a bronze table keeps about each record besides its declared fields.
PROVENANCE = StructType([*_struct_fields(loaded_at=_TIME), *ORIGIN])
QUARANTINE = StructType(
    [*ORIGIN, *_struct_fields(reason=_TEXT, good_after=_LONG, raw_text=_TEXT)]
)
# The whole rows that were taken out of bronze, each with the load that it was part of.
WITHDRAWN = StructType([*DECLARED, *PROVENANCE, *_struct_fields(bronze_load=_TEXT)])
LOADED_FILES = StructType(_struct_fields(file_path=_TEXT, landed_at=_TIME))
# Raw files with their stored names, and whether one task reads them whole.
LISTED_FILES = StructType(
    [*LOADED_FILES, *_struct_fields(name=_TEXT, length=_LONG, whole=BooleanType())]
)

RAW_LINES = StructType(
    _struct_fields(file_path=_TEXT, line_no=_INT, landed_at=_TIME, line=_TEXT)
)
RESPONSES = StructType(
    _struct_fields(
        response_id=_LONG, city=_TEXT, fetched_at=_TIME, http_status=_INT, body=_TEXT
    )
)
JOB_RUNS = StructType(
    _struct_fields(
        run_id=_LONG,
        job=_TEXT,
        scheduled_at=_TIME,
        started_at=_TIME,
        finished_at=_TIME,
        status=_TEXT,
    )
)
DECLARED_TESTS = StructType(
    [
        *_struct_fields(
            test_id=_LONG,
            kind=_TEXT,
            column_names=ArrayType(_TEXT),
            accepted=ArrayType(_TEXT),
        ),
        *_struct_fields(min_value=_DOUBLE, max_value=_DOUBLE, severity=_TEXT),
    ]
)

# Type names of a JSON table declaration.
_DECLARED_TYPES = {
    "INTEGER": _LONG,
    "FLOAT": _DOUBLE,
    "STRING": _TEXT,
    "TIMESTAMP": _TIME,
}


def select_declared_fields(*names: str) -> StructType:
    """Some of the declared fields, for a job that need not parse the others."""
    return StructType([DECLARED[name] for name in names])


def parse_declaration(text: str) -> StructType:
    """Read a table declared as a JSON list of ``{"name", "type", "mode"}`` objects."""
    fields = []
    for column in json.loads(text):
        if column["type"] not in _DECLARED_TYPES:
            raise ValueError(
                f"column {column['name']} has the unknown type {column['type']}"
            )
        fields.append(
            StructField(
                column["name"],
                _DECLARED_TYPES[column["type"]],
                column.get("mode") != "REQUIRED",
            )
        )
    return StructType(fields)
