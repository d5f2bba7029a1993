"""Intermediate tables stored in a folder shared by all executors, so that results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stationlake.session import is_local
from stationlake.sources.folders import WorkFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured in ``spark.checkpoint.dir``. It may be left unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    temp_folder = WorkFolder(spark, f"file://{tempfile.gettempdir()}", "stationlake")
    temp_folder.remove_at_exit()
    spark.sparkContext.setCheckpointDir(temp_folder.path)
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Create a subfolder of the shared folder that is removed when the application exits."""
    folder = WorkFolder(spark, get_shared_folder(spark), purpose)
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` and read them back, to truncate the lineage and give the planner accurate size statistics."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def temporarily_materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits. Intended for jobs with many steps."""
    folder = WorkFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), purpose
    )
    try:
        yield _write_and_reload(rows, folder)
    finally:
        folder.remove()


def _write_and_reload(rows: DataFrame, folder: WorkFolder) -> DataFrame:
    rows.write.parquet(folder.join("rows"))
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.join("rows"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, for reuse across several writes. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
