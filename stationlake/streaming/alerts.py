"""Emit an alert whenever a station's current PM2.5 band changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.bands import PM25_SCALE
from stationlake.functions.measures import is_plausible
from stationlake.operators.merge import max_row_per_key
from stationlake.operators.sequences import with_preceding_aggregate
from stationlake.plans.series import filter_dated
from stationlake.session import run_concurrently
from stationlake.sources.lake import Lake
from stationlake.sources.scratch import cached
from stationlake.sources.tables import empty_dataframe, save
from stationlake.streaming.batches import (
    process_available_batches,
    make_load_id,
    replay_in_order,
)

_STREAM_NAME = "band_alerts"


def _get_latest_per_load(df: DataFrame) -> DataFrame:
    """Return the latest reading per station and load. Across loads, the greatest ``reading`` struct is current."""
    latest_df = df.groupBy("id_estacion", "loaded_at").agg(
        F.max(F.struct("fecha_carg", "pm25")).alias("newest")
    )
    reading_expr = "struct(newest.fecha_carg AS time, -unix_micros(loaded_at) AS seniority, newest.pm25 AS pm25) AS reading"
    return latest_df.selectExpr("id_estacion", "loaded_at", reading_expr)


def _detect_band_changes(candidates_df: DataFrame) -> DataFrame:
    """Return the candidates that are newer than all previously loaded ones and change the station's band."""
    window_args = {
        "series": ["id_estacion"],
        "order": ["loaded_at"],
        "slices": F.to_date("loaded_at"),
    }
    previous = F.col("previous")
    return (
        with_preceding_aggregate(
            candidates_df, "previous", F.max, F.col("reading"), **window_args
        )
        .filter("previous IS NULL OR reading.time > previous.time")
        .select(
            "id_estacion",
            "loaded_at",
            F.col("reading.time").alias("fecha_hora_medicion"),
            "reading.pm25",
            F.when(previous.isNotNull(), PM25_SCALE.classify(previous.pm25)).alias(
                "previous_band"
            ),
            PM25_SCALE.classify(F.col("reading.pm25")).alias("band"),
        )
        .filter("band IS DISTINCT FROM previous_band")
    )


def band_alerts(lake: Lake, readings: DataFrame) -> DataFrame:
    """Append the alerts for a stream of complete loads, in load order, and return all alerts so far.

    A stateful operator would send all of a station's rows to one task. Instead, each batch is first reduced
    to one candidate per station and load, and each station's current reading is kept in a state table. Batches
    alternate between two copies of that table, so a replayed batch can still read its original input state.
    """
    valid_df = filter_dated(readings).filter(
        is_plausible("pm25") & (F.col("fecha_carg") <= F.col("loaded_at"))
    )
    pm25_df = valid_df.select("id_estacion", "loaded_at", "fecha_carg", "pm25")
    empty_state_df = _get_latest_per_load(empty_dataframe(lake.spark, pm25_df.schema))
    alerts_table = lake.load_table(
        "gold", _STREAM_NAME, _detect_band_changes(empty_state_df).schema
    ).create()

    def get_state_path(batch_id: int) -> str:
        return lake.path("state", _STREAM_NAME, f"copy-{batch_id % 2}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = (
            lake.spark.read.schema(empty_state_df.schema).parquet(
                get_state_path(batch_id - 1)
            )
            if batch_id
            else empty_state_df
        )
        with cached(
            _get_latest_per_load(batch_df).unionByName(state_df)
        ) as candidates_df:
            new_alerts_df = _detect_band_changes(candidates_df).join(
                state_df, ["id_estacion", "loaded_at"], "left_anti"
            )
            new_state_df = max_row_per_key(candidates_df, ["id_estacion"], ["reading"])
            run_concurrently(
                lake.spark,
                lambda: alerts_table.append(
                    new_alerts_df, make_load_id(_STREAM_NAME, batch_id)
                ),
                lambda: save(new_state_df, get_state_path(batch_id)),
            )

    process_available_batches(
        lake, _STREAM_NAME, pm25_df, process_batch, [alerts_table.folder]
    )
    return alerts_table.read()


def band_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``band_alerts`` on an export's loads, restarting the stream partway through."""
    return replay_in_order(spark, data_dir, band_alerts)
