"""Select the measurements that an incremental run processes.

A policy derives the start timestamp from the mart's watermark and the run date. The start is always
a constant, which allows partition pruning and Parquet predicate pushdown. A filter on a truncated
timestamp would not.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.periods import as_utc, week_start
from stationlake.plans.silver import TIME_COLUMN
from stationlake.schema import DAY_COLUMN


@dataclass(frozen=True)
class IncrementalPolicy:
    """Rule for where an incremental run starts.

    ``start`` maps the watermark and run date to the start timestamp. ``only_adds`` marks an append-only
    policy, which never reprocesses a stored period.
    """

    start: Callable[[Column, Column], Column]
    only_adds: bool = False


def after_watermark(period: timedelta) -> IncrementalPolicy:
    """Process only periods after the watermark. Late-arriving rows are never picked up."""
    return IncrementalPolicy(
        lambda watermark, run_date: watermark + F.lit(period), only_adds=True
    )


def watermark_lookback(lookback: timedelta) -> IncrementalPolicy:
    """Reprocess from ``lookback`` before the watermark. ``lookback`` must be a whole number of periods."""
    return IncrementalPolicy(lambda watermark, run_date: watermark - F.lit(lookback))


def last_days(days: int) -> IncrementalPolicy:
    """Reprocess from ``days`` days before the run date, even if that falls mid-week."""
    return IncrementalPolicy(
        lambda watermark, run_date: F.date_sub(run_date, days).cast("timestamp")
    )


def whole_weeks(days: int) -> IncrementalPolicy:
    """Like ``last_days``, but aligned to the start of the week so that no week is computed from partial data."""
    return IncrementalPolicy(
        lambda watermark, run_date: week_start(F.date_sub(run_date, days)).cast(
            "timestamp"
        )
    )


def select_pending(
    measurements: DataFrame,
    target_df: DataFrame,
    period_col: str,
    policy: IncrementalPolicy,
    run_date: date | None = None,
) -> DataFrame:
    """Return the measurements that ``policy`` selects given the target's watermark, or all if the target is empty."""
    watermark = target_df.agg(
        F.unix_micros(F.max(period_col).cast("timestamp"))
    ).first()[0]
    if watermark is None:
        return measurements
    start = policy.start(
        F.timestamp_micros(F.lit(watermark)),
        F.lit(run_date) if run_date else F.current_date(),
    )
    pending_df = measurements.filter(F.col(TIME_COLUMN) >= start)
    return (
        pending_df.filter(F.col(DAY_COLUMN) >= F.to_date(start))
        if DAY_COLUMN in pending_df.columns
        else pending_df
    )


def loaded_since(measurements: DataFrame, since: datetime) -> DataFrame:
    """Return the measurements loaded into bronze at or after ``since``, regardless of event time."""
    return measurements.filter(F.col("loaded_at") >= as_utc(since))


def filter_date_ranges(
    measurements: DataFrame, start_dates: Sequence[str], days: int = 1
) -> DataFrame:
    """Filter measurements to the ranges of ``days`` days that begin on each of ``start_dates``."""
    dates = {
        date.fromisoformat(start) + timedelta(offset)
        for start in start_dates
        for offset in range(days)
    }
    day_col = (
        F.col(DAY_COLUMN)
        if DAY_COLUMN in measurements.columns
        else F.to_date(TIME_COLUMN)
    )
    return measurements.filter(day_col.isin([day.isoformat() for day in sorted(dates)]))
