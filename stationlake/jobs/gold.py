"""Build and incrementally refresh the gold mart tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake import schema
from stationlake.jobs import silver_view
from stationlake.operators.merge import (
    MergeRule,
    max_row_per_key,
    upsert_by_max,
    upsert,
)
from stationlake.plans import deltas, silver
from stationlake.plans.marts import DETAIL, DETAIL_NAMES, MARTS, Mart
from stationlake.session import tune_partitions, run_concurrently
from stationlake.sources.lake import Lake
from stationlake.sources.scratch import materialize
from stationlake.sources.tables import (
    DatePartitionedTable,
    collect_distinct_dates,
    is_clustered_by_date,
    empty_dataframe,
)

# Maximum number of keys (16 bytes each) to broadcast.
BROADCAST_KEYS = 1_000_000

# Ordering columns for versions of a measurement; the highest-sorting version is the latest.
_VERSION_ORDER = ("loaded_at", *DETAIL_NAMES, "nombre_estacion", "estado_calidad_aire")


@cache
def _get_mart_schema(spark: SparkSession, mart: Mart) -> StructType:
    return mart.build(
        silver.measurements(empty_dataframe(spark, schema.READINGS))
    ).schema


def _build_mart(mart: Mart, measurements: DataFrame) -> DataFrame:
    """Build the mart, tuning the partition count to the input size for aggregated marts."""
    return mart.build(tune_partitions(measurements) if mart.grain else measurements)


def table(lake: Lake, mart: Mart) -> DatePartitionedTable:
    """Return the gold table for a mart."""
    return lake.dated_table(
        "gold", mart.name, _get_mart_schema(lake.spark, mart), mart.period
    )


def refresh(
    lake: Lake,
    mart: Mart,
    measurements: DataFrame,
    run_date: date | None = None,
    full_refresh: bool = False,
    rule: MergeRule = upsert,
) -> DatePartitionedTable:
    """Merge the measurements selected by the mart's incremental policy. A missing or empty mart is built in full.

    The high-water mark is read from the latest partition only, after recovering any interrupted merge.
    """
    target_table = table(lake, mart)
    if full_refresh or not target_table.is_built():
        in_place = (
            not mart.grain
            and schema.DAY_COLUMN in measurements.columns
            and is_clustered_by_date(measurements, schema.DAY_COLUMN)
        )
        target_table.overwrite(_build_mart(mart, measurements), in_place)
    else:
        target_table.recover()
        latest_partition_df = target_table.read(target_table.dates()[-1:])
        updates_df = _build_mart(
            mart,
            deltas.select_pending(
                measurements, latest_partition_df, mart.period, mart.policy, run_date
            ),
        )
        if mart.policy.only_adds:
            target_table.insert(updates_df)
        else:
            target_table.merge(updates_df, mart.key, rule)
    return target_table


def refresh_all(
    lake: Lake,
    run_date: date | None = None,
    full_refresh: bool = False,
    marts: Sequence[Mart] = MARTS,
    rule: MergeRule = upsert,
    loaded_since: datetime | None = None,
) -> None:
    """Publish the silver view, refresh the marts from it and register them in the gold namespace.

    Marts refresh concurrently. A failure in one does not stop the others, but fails the run. With
    ``loaded_since``, an existing mart recomputes the keys affected since then instead of following its policy.
    """
    measurements = silver_view.publish(lake)
    namespace = lake.create_namespace("gold")

    def publish(mart: Mart) -> None:
        target_table = table(lake, mart)
        if loaded_since and not full_refresh and target_table.is_built():
            refresh_affected_keys(lake, mart, measurements, loaded_since, rule)
        else:
            refresh(lake, mart, measurements, run_date, full_refresh, rule)
        target_table.register(f"{namespace}.{mart.name}")

    run_concurrently(lake.spark, *(partial(publish, mart) for mart in marts))


def refresh_affected_keys(
    lake: Lake,
    mart: Mart,
    measurements: DataFrame,
    loaded_since: datetime,
    rule: MergeRule = upsert,
) -> DataFrame:
    """Recompute every key with rows loaded at or after ``loaded_since``, in any period, so late data is not lost.

    Returns the rows written, with the ``action`` taken for each key.
    """
    target_table = table(lake, mart)
    key_columns = list(mart.key)
    target_table.recover()
    incoming_df = mart.with_periods(
        tune_partitions(deltas.loaded_since(measurements, loaded_since))
    )
    affected_keys_df = materialize(
        incoming_df.select(*key_columns).distinct(), "touched"
    )
    dates = collect_distinct_dates(affected_keys_df, mart.period)
    candidates_df = mart.with_periods(
        tune_partitions(
            deltas.filter_date_ranges(measurements, dates, mart.days_per_partition)
        )
    )
    if affected_keys_df.count() <= BROADCAST_KEYS:
        affected_keys_df = F.broadcast(affected_keys_df)
        updates_df = mart.build(
            candidates_df.join(affected_keys_df, key_columns, "left_semi")
        )
    else:
        # Aggregate first to avoid skew: a shuffle join would send all of a hot key's measurements to one task.
        updates_df = mart.build(candidates_df).join(
            affected_keys_df, key_columns, "left_semi"
        )
    existing_keys_df = (
        target_table.read(dates)
        .join(affected_keys_df, key_columns, "left_semi")
        .select(*key_columns, F.lit("updated").alias("action"))
        .distinct()
    )
    updates_df = updates_df.join(existing_keys_df, key_columns, "left")
    changes_df = materialize(
        updates_df.select(*target_table.columns.names, "action").fillna(
            {"action": "inserted"}
        ),
        "written",
    )
    target_table.merge(changes_df, key_columns, rule)
    return changes_df


def upsert_latest(lake: Lake, measurements: DataFrame) -> DatePartitionedTable:
    """Upsert a batch into ``detail_latest``, which holds the most recently loaded version of each measurement.

    Versions are totally ordered, so the upsert is idempotent and independent of batch order.
    """
    versions_df = tune_partitions(measurements).select(
        *DETAIL.key, "ciudad", *_VERSION_ORDER
    )
    latest_df = max_row_per_key(versions_df, DETAIL.key, _VERSION_ORDER).select(
        *DETAIL.figures(), "loaded_at"
    )
    target_table = lake.dated_table(
        "gold", "detail_latest", latest_df.schema, DETAIL.period
    )
    target_table.merge(
        latest_df,
        DETAIL.key,
        upsert_by_max(*(DETAIL_NAMES.get(name, name) for name in _VERSION_ORDER)),
    )
    return target_table


def summarize_partitions(lake: Lake) -> DataFrame:
    """Return summary statistics for each partition of each stored mart."""

    def select_summary_columns(mart: Mart) -> DataFrame:
        mart_df = table(lake, mart).read()
        return mart_df.select(
            F.lit(mart.name).alias("mart"),
            F.to_date(mart.period).alias("partition_date"),
            "id_estacion",
            mart.measurements().alias("measurements"),
            F.col(mart.pm25).alias("pm25"),
        )

    return (
        tune_partitions(
            reduce(DataFrame.unionByName, map(select_summary_columns, MARTS))
        )
        .groupBy("mart", "partition_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id_estacion").alias("stations"),
            F.sum("measurements").alias("measurements"),
            F.max("pm25").alias("max_pm25"),
        )
    )
