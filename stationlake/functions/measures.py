"""Validity and plausibility rules for pollutant values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum plausible concentration of each pollutant. The minimum is 0.
PLAUSIBLE_MAXIMUM = {
    "so2": 500,
    "no2": 500,
    "o3": 500,
    "co": 500,
    "pm10": 600,
    "pm25": 500,
}

# Sentinel values that instruments send instead of a reading.
ERROR_CODES = (-999, 9999)


def finite_sql(value: str) -> str:
    """Return SQL that nulls out ``value`` if it is NaN or infinite. Spark orders NaN above infinity."""
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} END"


def finite(name: str) -> Column:
    """Replace NaN and infinities in the named column with null."""
    return F.expr(finite_sql(name))


def reportable(pollutant: str) -> Column:
    """Replace error codes, negative and non-finite values with null, without applying an upper limit."""
    value = finite(pollutant)
    return F.when((value >= 0) & ~value.isin(*ERROR_CODES), value)


def is_plausible(pollutant: str) -> Column:
    """Return whether the pollutant's value is in its plausible range: false for NaN, null for null."""
    return F.expr(f"{pollutant} >= 0 AND {pollutant} <= {PLAUSIBLE_MAXIMUM[pollutant]}")


def plausible(pollutant: str) -> Column:
    """Replace values outside the plausible range, including error codes and NaN, with null."""
    return F.when(is_plausible(pollutant), F.col(pollutant))


def sums_and_counts(*names: str) -> list[Column]:
    """Return ``<name>_sum`` and ``<name>_count`` aggregates, so means can be rolled up to a coarser grain."""
    return [
        F.expr(f"{agg_func}({name}) AS {name}_{agg_func}")
        for name in names
        for agg_func in ("sum", "count")
    ]


def pooled_means(*names: str) -> list[Column]:
    """Aggregate ``sums_and_counts`` output into means under the original names, null if there are no values."""
    return [
        F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
        for name in names
    ]
