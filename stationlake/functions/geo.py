"""Coordinate parsing from JSON, and distance calculations."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.json_values import (
    decimal_number_sql,
    let_sql,
    parse_value_sql,
)
from stationlake.functions.measures import finite_sql

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_PLAIN_NUMBER = r" ?-?(?:0|[1-9]\d{0,2})(?:\.\d++)?"
_PLAIN_POINT = (
    rf'^\{{"(lon|lat)":{_PLAIN_NUMBER}, ?"(?!\1)(?:lon|lat)":{_PLAIN_NUMBER}\}}\z'
)


def coordinate_sql(point: str, key: str, strict: bool = False) -> str:
    """Return SQL that reads the top-level ``key`` of the JSON ``point``: a finite number or numeric string, else null.

    With ``strict``, a boolean or any other string fails the query instead.
    Nearly all points contain just two plain numbers. These are extracted with substring operations,
    which are much cheaper than parsing the JSON.
    """
    after_key = f"""substring_index({point}, '"{key}":', -1)"""
    fast_path = (
        f"double(substring_index(substring_index({after_key}, ',', 1), '}}', 1))"
    )
    raw_value = f"try_variant_get({parse_value_sql(point)}, '$.{key}', 'string')"
    number = finite_sql(decimal_number_sql("spelled"))
    if strict:
        error_sql = f"raise_error('{key} is not a number: ' || spelled)"
        number = f"coalesce({number}, CASE WHEN left(spelled, 1) NOT IN ('[', '{{') THEN {error_sql} END)"
    parsed = let_sql("spelled", raw_value, number)
    return (
        f"CASE WHEN {point} RLIKE r'{_PLAIN_POINT}' THEN {fast_path} ELSE {parsed} END"
    )


def coordinates(point: str) -> Column:
    """Extract ``lat`` and ``lon`` columns from the named JSON string column.

    Using a generator prevents predicate pushdown, which would parse the JSON again for a filter on them.
    """
    return F.expr(
        f"inline(array(struct({coordinate_sql(point, 'lat')} lat, {coordinate_sql(point, 'lon')} lon)))"
    )


def is_on_earth(lat: Column, lon: Column) -> Column:
    """Return whether both coordinates are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def is_zero_point(lat: Column, lon: Column) -> Column:
    """Return whether both coordinates are 0, which devices send when they have no GPS fix."""
    return (lat == 0) & (lon == 0)


def cartesian(lat: Column, lon: Column) -> Column:
    """Convert a position to ``x``, ``y`` and ``z`` in kilometres, avoiding special cases at the poles and date line."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.struct(
        *(
            (component * EARTH_RADIUS_KM).alias(axis)
            for component, axis in zip(unit_vector, AXES)
        )
    )


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
