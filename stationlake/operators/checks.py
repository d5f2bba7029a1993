"""Declarative data quality checks for any DataFrame: count failures or identify the failing rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.merge import null_safe_join, find_duplicate_keys

NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
ACCEPTED_RANGE = "accepted_range"
UNIQUE_COMBINATION = "unique_combination"

WARN, ERROR = "warn", "error"


@dataclass(frozen=True)
class Check:
    """A data quality check. Use the factory functions below to create each kind."""

    kind: str
    columns: tuple[str, ...]
    severity: str = ERROR
    accepted: tuple[str, ...] = ()
    low: float | None = None
    high: float | None = None

    def offends(self) -> Column:
        """Return a predicate that is true for failing rows. Uniqueness cannot be evaluated row by row."""
        value = F.col(self.columns[0])
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == ACCEPTED_VALUES:
            return value.isNotNull() & ~value.isin(*self.accepted)
        is_out_of_range = (
            F.isnan(value) | (value < F.lit(self.low)) | (value > F.lit(self.high))
        )
        return F.coalesce(is_out_of_range, F.lit(False))

    def describe(self) -> list[Column]:
        """Return the literal columns that identify the check in a report."""
        column_name = "*" if self.kind == UNIQUE_COMBINATION else self.columns[0]
        metadata = {
            "test": self.kind,
            "column_name": column_name,
            "severity": self.severity,
        }
        return [F.lit(value).alias(name) for name, value in metadata.items()]


def not_null(column: str, severity: str = ERROR) -> Check:
    """Create a check that counts one failure per row with a null value. Empty strings pass."""
    return Check(NOT_NULL, (column,), severity)


def accepted_values(
    column: str, accepted: Iterable[str], severity: str = ERROR
) -> Check:
    """Create a check that counts one failure per distinct value not in ``accepted``. Nulls pass."""
    return Check(ACCEPTED_VALUES, (column,), severity, accepted=tuple(accepted))


def accepted_range(
    column: str, low: float | None, high: float | None, severity: str = ERROR
) -> Check:
    """Create a check that counts rows outside the inclusive bounds. ``None`` is unbounded; nulls pass, NaN fails."""
    return Check(ACCEPTED_RANGE, (column,), severity, low=low, high=high)


def unique_combination(columns: Iterable[str], severity: str = ERROR) -> Check:
    """Create a check that counts one failure per duplicated combination of values. Nulls compare equal."""
    return Check(UNIQUE_COMBINATION, tuple(dict.fromkeys(columns)), severity)


def _index_checks_of_kinds(checks: Sequence[Check], *kinds: str) -> dict[int, Check]:
    return {index: check for index, check in enumerate(checks) if check.kind in kinds}


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its list index (``number``), description, ``failures`` and ``status``.

    All null and range checks share one scan that shuffles no input rows. All accepted-value checks share a
    scan that shuffles only the distinct invalid values. Each uniqueness check groups by its own columns.
    """

    def count_failures(
        source_df: DataFrame, count_exprs: dict[int, Column]
    ) -> DataFrame:
        results = [
            F.struct(
                F.lit(index).alias("number"),
                *checks[index].describe(),
                count.alias("failures"),
            )
            for index, count in count_exprs.items()
        ]
        return source_df.agg(F.array(*results).alias("results")).select(
            F.inline("results")
        )

    result_dfs = []
    if row_checks := _index_checks_of_kinds(checks, NOT_NULL, ACCEPTED_RANGE):
        result_dfs.append(
            count_failures(
                df,
                {
                    index: F.count_if(check.offends())
                    for index, check in row_checks.items()
                },
            )
        )
    if value_checks := _index_checks_of_kinds(checks, ACCEPTED_VALUES):
        values = [
            F.when(check.offends(), F.col(check.columns[0]).cast("string"))
            for check in value_checks.values()
        ]
        invalid_rows_df = df.filter(
            reduce(or_, (check.offends() for check in value_checks.values()))
        )
        invalid_values_df = (
            invalid_rows_df.select(
                F.posexplode(F.array(*values)).alias("slot", "value")
            )
            .dropna()
            .distinct()
        )
        result_dfs.append(
            count_failures(
                invalid_values_df,
                {
                    index: F.count_if(F.col("slot") == pos)
                    for pos, index in enumerate(value_checks)
                },
            )
        )
    for index, check in _index_checks_of_kinds(checks, UNIQUE_COMBINATION).items():
        result_dfs.append(
            count_failures(
                find_duplicate_keys(df, check.columns, "_copies"), {index: F.count("*")}
            )
        )
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    return reduce(DataFrame.unionByName, result_dfs).withColumn("status", status)


def with_failed_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``broken``, an array describing each check the row fails, with the ``observed`` value for range checks."""
    flagged_df, violations = df, []
    for index, check in enumerate(checks):
        if check.kind == UNIQUE_COMBINATION:
            count_col = f"_copies_{index}"
            flagged_df = null_safe_join(
                flagged_df,
                find_duplicate_keys(df, check.columns, count_col),
                check.columns,
                "left",
            )
            is_invalid = F.col(count_col).isNotNull()
        else:
            is_invalid = check.offends()
        observed = (
            F.col(check.columns[0]) if check.kind == ACCEPTED_RANGE else F.lit(None)
        )
        violations.append(
            F.when(
                is_invalid,
                F.struct(*check.describe(), observed.cast("double").alias("observed")),
            )
        )
    return flagged_df.select(
        *df.columns, F.array_compact(F.array(*violations)).alias("broken")
    )
