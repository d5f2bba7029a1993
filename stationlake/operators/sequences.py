"""Skew-resistant window operations on series of any length.

A window over a whole series would sort all of a hot station's rows in one task. These operators split
each series into slices, process the slices in parallel, and pass only one or two rows per slice through
a window over the whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationlake.functions.periods import HOUR_MICROS
from stationlake.sources.scratch import materialize

ROWS_PER_SLICE = 1_000_000

_DAY_MICROS = 24 * HOUR_MICROS
_BUCKETS_PER_BURST = 500


def with_time_slice(
    df: DataFrame,
    series: Sequence[str],
    time_col: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``slice``, a time bucket ID that is non-decreasing in ``time_col``.

    A slice is one day, or as much of an oversized day as a task can sort. The first pass over the series
    and time columns splits oversized days evenly. Later passes finely split any slice that a burst has
    left at over twice the target size. Rows with the same timestamp stay in the same slice.
    """
    micros = F.unix_micros(time_col)
    first_micros = F.col("_first")
    row_count = F.count("*")
    sliced = df.withColumn("slice", micros - F.pmod(micros, F.lit(_DAY_MICROS)))
    span = F.max(micros) - F.min(micros) + 1
    max_rows = rows_per_slice
    min_buckets = 2
    while True:
        width = F.ceil(
            span / F.greatest(F.ceil(row_count / rows_per_slice), F.lit(min_buckets))
        )
        slice_stats = sliced.groupBy(*series, "slice").agg(
            F.min(micros).alias("_first"),
            F.when(F.least(row_count, span) > max_rows, width).alias("_width"),
        )
        oversized = materialize(slice_stats.filter("_width IS NOT NULL"), "busy-slices")
        if oversized.isEmpty():
            return sliced
        bucket = F.coalesce(micros - (micros - first_micros) % F.col("_width"), "slice")
        sliced = sliced.join(oversized, [*series, "slice"], "left").select(
            *df.columns, bucket.alias("slice")
        )
        max_rows = 2 * rows_per_slice
        min_buckets = _BUCKETS_PER_BURST


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    series: Sequence[str],
    order: Sequence[str],
    slices: Column,
) -> DataFrame:
    """Add column ``name``, the aggregate of ``value`` over all preceding rows of the series (null for the first row).

    ``agg_func`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``. ``order``
    must be unique within a series, and ``slices`` must be non-decreasing in that order.
    """
    sliced = df.withColumns({"_slice": slices, name: value, "_own": F.lit(True)})
    preceding_frame = (Window.unboundedPreceding, -1)
    series_window = (
        Window.partitionBy(*series).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    prefix_aggregates = (
        sliced.groupBy(*series, "_slice")
        .agg(agg_func(name).alias(name))
        .withColumns({name: agg_func(name).over(series_window), "_own": F.lit(False)})
    )
    slice_window = (
        Window.partitionBy(*series, "_slice")
        .orderBy("_own", *order)
        .rowsBetween(*preceding_frame)
    )
    return (
        sliced.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(name, agg_func(name).over(slice_window))
        .filter("_own")
        .drop("_slice", "_own")
    )


def _find_runs_per_slice(
    df: DataFrame, series: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Find the runs within each slice, flagging the slice's first (``_opens``) and last (``_closes``) run.

    All value columns share one sort. Run starts are forward-filled, and each run is emitted from its last row.
    """
    window = Window.partitionBy(*series, "slice").orderBy(time_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    window_cols = {"next_time": F.lead(time_col).over(window)}
    run_start_cols = {}
    run_structs = {}
    for name in value_cols:
        for func_name in ("lag", "lead"):
            window_cols[f"{name}_{func_name}"] = F.expr(
                f"{func_name}({name}) IGNORE NULLS"
            ).over(window)
        window_cols[f"{name}_place"] = F.count(name).over(running_window)
        is_run_start = F.isnotnull(name) & ~F.equal_null(name, f"{name}_lag")
        run_start_cols[f"{name}_first_time"] = F.max(
            F.when(is_run_start, F.col(time_col))
        ).over(running_window)
        run_start_cols[f"{name}_first_place"] = F.max(
            F.when(is_run_start, F.col(f"{name}_place"))
        ).over(running_window)
        run_structs[name] = F.expr(
            f"""CASE WHEN {name} IS NOT NULL AND {name} IS DISTINCT FROM {name}_lead THEN struct(
                {name} AS value,
                {name}_first_time AS run_start,
                {time_col} AS run_end,
                {name}_place - {name}_first_place + 1 AS instants,
                {name}_first_place = 1 AS _opens,
                {name}_lead IS NULL AS _closes) END"""
        )
    id_cols = [*series, "slice", "next_time"]
    wide_df = (
        df.withColumns(window_cols).withColumns(run_start_cols).withColumns(run_structs)
    )
    return (
        wide_df.unpivot(id_cols, list(value_cols), "name", "piece")
        .dropna(subset="piece")
        .select(*id_cols, "name", "piece.*")
    )


def find_equal_value_runs(
    df: DataFrame,
    series: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    keep: Column | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive equal values (gaps and islands).

    ``df`` must come from ``with_time_slice`` and have unique timestamps per series. The ``value_cols``
    must share a type, and each has its own runs. Nulls are skipped and do not break a run.

    Each run has the series columns, the source column's ``name``, the ``value``, its first ``slice``,
    ``run_start``, ``run_end``, ``instants`` and, for a column without nulls, ``next_time``, the next run's start.

    ``keep`` is a filter on those columns. Runs in the interior of a slice are already complete, so they
    are filtered early, before partial runs are merged across slice boundaries.
    """
    keep = F.lit(True) if keep is None else keep
    is_interior = ~F.col("_opens") & ~F.col("_closes")
    # Boundary runs share one window partition per series, while interior runs stay partitioned by slice.
    partition_cols = [*series, "name", "_inside"]
    window = Window.partitionBy(*partition_cols).orderBy("run_start")
    continues_run = F.col("_opens") & F.equal_null("value", F.lag("value").over(window))
    return (
        _find_runs_per_slice(df, series, time_col, value_cols)
        .filter(~is_interior | keep)
        .withColumn("_inside", F.when(is_interior, F.col("slice")))
        .withColumns(
            {
                "_starts": ~continues_run,
                "next_time": F.coalesce("next_time", F.lead("run_start").over(window)),
            }
        )
        .withColumn(
            "_run",
            F.count_if("_starts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*partition_cols, "_run", "value")
        .agg(
            F.min("slice").alias("slice"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("instants").alias("instants"),
            F.max_by("next_time", "run_end").alias("next_time"),
        )
        .filter(keep)
        .drop("_inside", "_run")
    )


def with_ranks(
    value_counts: DataFrame, series: Sequence[str], value: str, slices: Column
) -> DataFrame:
    """Add ``below``, the number of smaller values in the series, and ``size``, its total number of values.

    ``value_counts`` has one row per series and ``value``, with its frequency in ``count``.
    ``slices`` must be non-decreasing in ``value``.
    """
    sliced = value_counts.withColumn("_slice", slices)
    series_window = Window.partitionBy(*series)
    slice_offsets = sliced.groupBy(*series, "_slice").agg(
        (
            F.sum(F.sum("count")).over(series_window.orderBy("_slice")) - F.sum("count")
        ).alias("below"),
        F.sum(F.sum("count")).over(series_window).alias("size"),
    )
    rank_in_slice = F.sum("count").over(
        Window.partitionBy(*series, "_slice").orderBy(value)
    ) - F.col("count")
    return (
        sliced.join(slice_offsets, [*series, "_slice"])
        .withColumn("below", F.col("below") + rank_in_slice)
        .drop("_slice")
    )


def rolling_total(agg_expr: Column, window: WindowSpec, length: int) -> Column:
    """Return a rolling sum or count over the last ``length`` steps of a numeric ordering, including the current one.

    Computed as the difference of two running totals, because a sliding frame is re-aggregated for every row.
    """
    expired_total = agg_expr.over(
        window.rangeBetween(Window.unboundedPreceding, -length)
    )
    return agg_expr.over(
        window.rangeBetween(Window.unboundedPreceding, 0)
    ) - F.coalesce(expired_total, F.lit(0))


def exact_percentile(value: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile (no interpolation) over the output of ``with_ranks``."""
    return F.expr(
        f"min(CASE WHEN (below + count) * 100 >= size * {percent} THEN {value} END)"
    )
