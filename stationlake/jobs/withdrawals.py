"""Withdraw invalid readings from bronze and correct the marts that aggregated them.

A merge only upserts rows, so it would leave a stale row for a period with no remaining readings. This job deletes
such rows. The withdrawn rows are persisted first. Every later step derives from them and is idempotent, so an
interrupted run is completed by the next one.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake import schema
from stationlake.functions.measures import ERROR_CODES
from stationlake.functions.periods import hours
from stationlake.jobs import gold
from stationlake.operators.merge import null_safe_join, semi_join, anti_join
from stationlake.plans import deltas, silver
from stationlake.plans.marts import DAILY, HOURLY, MARTS, WEEKLY, Mart
from stationlake.session import run_concurrently
from stationlake.sources import exports
from stationlake.sources.lake import Lake, sandbox
from stationlake.sources.scratch import materialize
from stationlake.sources.tables import LoadTable, collect_distinct_dates

MAX_READING_AGE_DAYS = 365

_FINISHED = "finished"
_LOGGED_MEANS = ("no2", "pm10", "pm25")
_MEAN_PREFIXES = {
    HOURLY: "promedio",
    DAILY: "promedio_diario",
    WEEKLY: "promedio_semanal",
}
_CHANGE_LOG_SCHEMA = (
    "mart string, period_start timestamp, anio int, id_estacion long, nombre_estacion string, action string, "
    "total_before long, total_after long, no2_before double, no2_after double, "
    "pm10_before double, pm10_after double, pm25_before double, pm25_after double"
)


def is_invalid_reading() -> Column:
    """Return whether a bronze row has an error code, or was measured after its load time or over a year before it."""
    measured_at = F.col("fecha_carg")
    loaded_at = F.col("loaded_at")
    invalid_timestamp = (measured_at > loaded_at) | (
        measured_at < loaded_at - hours(24 * MAX_READING_AGE_DAYS)
    )
    return reduce(
        or_,
        (F.col(name).isin(*ERROR_CODES) for name in schema.MEASURES),
        invalid_timestamp,
    ).eqNullSafe(True)


def change_log(lake: Lake) -> LoadTable:
    """Return the audit table of before and after values for corrected hourly, daily and weekly mart rows."""
    return lake.load_table(
        "audit", "withdrawal_changes", StructType.fromDDL(_CHANGE_LOG_SCHEMA)
    )


class _MartCorrection:
    """The correction to one mart for one withdrawal. Only the affected keys are recomputed."""

    def __init__(
        self, lake: Lake, mart: Mart, withdrawn_df: DataFrame, remaining_df: DataFrame
    ) -> None:
        self.mart = mart
        self.table = gold.table(lake, mart)
        self.sql_name = f"{lake.namespace('gold')}.{mart.name}"
        self.table.recover()
        self.gone = mart.with_periods(withdrawn_df)
        self.dates = sorted(
            set(collect_distinct_dates(self.gone, mart.period))
            & set(self.table.dates())
        )
        self.stored = self.table.read(self.dates)
        keys_df = self.gone.select(*mart.key).distinct()
        self.has_few_keys = keys_df.count() <= gold.BROADCAST_KEYS
        self.keys = F.broadcast(keys_df) if self.has_few_keys else keys_df
        self.before = semi_join(self.stored, self.keys, mart.key)
        candidates_df = mart.with_periods(
            deltas.filter_date_ranges(remaining_df, self.dates, mart.days_per_partition)
        )
        # A shuffle join would send a hot key's measurements to one task, so large key sets are joined after aggregation.
        rebuilt_df = mart.build(
            semi_join(candidates_df, self.keys, mart.key)
            if self.has_few_keys
            else candidates_df
        )
        self.after = materialize(
            semi_join(rebuilt_df, self.before, mart.key), "corrected"
        )

    def changes(self) -> DataFrame:
        mart = self.mart
        join_keys = [*self.mart.grain, "id_estacion", "nombre_estacion"]
        metrics = {"total": mart.count} | {
            name: f"{_MEAN_PREFIXES[mart]}_{name}" for name in _LOGGED_MEANS
        }
        before_df, after_df = (
            df.select(
                *join_keys,
                *(
                    F.col(column).alias(f"{name}_{suffix}")
                    for name, column in metrics.items()
                ),
            )
            for df, suffix in (
                (semi_join(self.before, self.gone, join_keys), "before"),
                (self.after, "after"),
            )
        )
        return null_safe_join(before_df, after_df, join_keys, "left").withColumns(
            {
                "mart": F.lit(mart.name),
                "period_start": F.col(mart.period).cast("timestamp"),
                "anio": F.col("anio") if "anio" in join_keys else F.year(mart.period),
                "action": F.when(F.isnull("total_after"), "deleted").otherwise(
                    "updated"
                ),
                "total_after": F.zeroifnull("total_after"),
            }
        )

    def apply(self) -> None:
        unaffected_df = anti_join(self.stored, self.keys, self.mart.key)
        if self.has_few_keys:
            self.table.replace_dates(self.dates, self.after, kept=unaffected_df)
        else:
            self.table.replace_dates(self.dates, unaffected_df.unionByName(self.after))
        if self.table.spark.catalog.tableExists(self.sql_name):
            self.table.register(self.sql_name)


def _apply_withdrawal(lake: Lake, withdrawal_id: str) -> None:
    withdrawn_df = lake.withdrawn.read(withdrawal_id)
    city = lake.settings().city
    remaining_df = silver.measurements(
        lake.bronze.read_partitioned().filter(~is_invalid_reading()), city
    )
    existing_marts = [mart for mart in MARTS if gold.table(lake, mart).folder.exists()]
    corrections = run_concurrently(
        lake.spark,
        *(
            partial(
                _MartCorrection,
                lake,
                mart,
                silver.measurements(withdrawn_df, city),
                remaining_df,
            )
            for mart in existing_marts
        ),
    )
    if change_dfs := [
        correction.changes().select(change_log(lake).columns.names)
        for correction in corrections
        if correction.mart.grain
    ]:
        change_log(lake).append(
            reduce(DataFrame.unionByName, change_dfs), withdrawal_id
        )
    partitions_df = withdrawn_df.selectExpr(
        "bronze_load AS load", f"date(fecha_carg) AS {schema.DAY_COLUMN}"
    )
    delete_invalid = partial(lake.bronze.delete, is_invalid_reading(), partitions_df)
    run_concurrently(
        lake.spark, delete_invalid, *(correction.apply for correction in corrections)
    )
    lake.withdrawn.folder.note(_FINISHED, withdrawal_id)


def withdraw(lake: Lake) -> DataFrame:
    """Move invalid bronze rows to ``withdrawn``, correct the marts, and return the full change log.

    Only partitions with invalid rows are rewritten. A stream reading bronze would treat the rewritten files as new
    rows, so such streams refuse to continue until they are reset. Backfills do not restore withdrawn rows.
    """
    lake.bronze.require().recover()
    withdrawn_table = lake.withdrawn.create()
    log_table = change_log(lake).create()
    for pending_id in sorted(
        set(withdrawn_table.load_ids()) - set(withdrawn_table.folder.notes(_FINISHED))
    ):
        _apply_withdrawal(lake, pending_id)
    invalid_df = (
        lake.bronze.read_partitioned()
        .filter(is_invalid_reading())
        .withColumnRenamed("load", "bronze_load")
    )
    if not invalid_df.isEmpty():
        withdrawal_id = uuid.uuid4().hex
        withdrawn_table.append(invalid_df, withdrawal_id)
        _apply_withdrawal(lake, withdrawal_id)
    return log_table.read()


def withdraw_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy an export's bronze rows into a sandbox, build the marts, and withdraw the invalid readings."""
    lake = sandbox(spark)
    lake.bronze.append(exports.read_readings(spark, data_dir))
    gold.refresh_all(lake)
    return withdraw(lake)
