"""Helpers for running a stream in micro-batches and replaying an export as a stream."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.sources import exports
from stationlake.sources.folders import Folder
from stationlake.sources.lake import Lake, sandbox
from stationlake.sources.tables import empty_dataframe

logger = logging.getLogger(__name__)


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint and its table are out of sync."""


def get_stream_id(lake: Lake, name: str) -> str:
    """Return the query id that Spark assigned when it created the checkpoint ``name``."""
    return json.loads(Folder(lake.spark, lake.checkpoint(name)).read_text("metadata"))[
        "id"
    ]


def _bind_table_to_stream(table: Folder, stream_id: str, withdrawal_count: int) -> None:
    if set(table.notes("stream")) - {stream_id}:
        raise CheckpointMismatchError(
            f"{table.path} belongs to another checkpoint: restore that, or reset the table too"
        )
    if set(table.notes("withdrawals")) - {str(withdrawal_count)}:
        raise CheckpointMismatchError(
            f"a withdrawal has rewritten bronze: reset {table.path} and its checkpoint"
        )
    table.note("stream", stream_id)
    table.note("withdrawals", str(withdrawal_count))


def process_available_batches(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], object],
    sink_tables: Sequence[Folder],
    output_mode: str = "append",
    follows_bronze: bool = True,
) -> None:
    """Call ``batch_handler`` with each available micro-batch and its id, using the lake's checkpoint ``name``.

    The ``sink_tables`` depend on these batch ids, so they record the checkpoint's id and reject any other. They
    also reject bronze files rewritten by a later withdrawal, because those rows have already been processed.
    """

    def process_in_lake_session(batch_df: DataFrame, batch_id: int) -> None:
        for table in sink_tables:
            _bind_table_to_stream(
                table,
                get_stream_id(lake, name),
                len(lake.withdrawn.load_ids()) if follows_bronze else 0,
            )
        # A stateful stream's session disables adaptive query execution, which the table writes rely on.
        batch_handler(
            empty_dataframe(lake.spark, batch_df.schema).union(batch_df), batch_id
        )
        logger.info("stream %s has written batch %d", name, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", lake.checkpoint(name)
    )
    writer.foreachBatch(process_in_lake_session).trigger(
        availableNow=True
    ).start().awaitTermination()


def make_load_id(name: str, batch_id: int) -> str:
    """Return a deterministic load id for a micro-batch, so that appending it is idempotent."""
    return f"{name}-{batch_id:09d}"


def append_to_audit_table(lake: Lake, name: str, stream_df: DataFrame) -> None:
    """Append the available rows of a stream to the audit table ``name``."""
    table = lake.load_table("audit", name, stream_df.schema).create()
    process_available_batches(
        lake,
        name,
        stream_df,
        lambda batch_df, batch_id: table.append(batch_df, make_load_id(name, batch_id)),
        [table.folder],
    )


def replay_in_order(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Lake, DataFrame], DataFrame],
    stop_at: datetime = exports.FIRST_RUN_AT,
) -> DataFrame:
    """Replay an export's bronze rows through a job that requires complete loads in load order.

    Export files are not ordered by load, so the job first runs on the loads before ``stop_at`` and is
    then restarted on the rest. Returns the result of the resumed run.
    """
    lake = sandbox(spark)
    for resumed in (False, True):
        result_df = job(lake, exports.stream_loads(spark, data_dir, stop_at, resumed))
    return result_df
