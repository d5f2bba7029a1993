"""Helpers for reading corpus tables, building document row keys and materializing intermediate results."""

from __future__ import annotations

import os
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.session import configure
from stationlake.sources.folders import WorkFolder
from stationlake.sources.scratch import create_scratch_folder

ROW_KEY = ["id", "tag"]

_NULL_ID_SENTINEL = 2**63 - 1
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one table from a corpus folder: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    if configure(spark).conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        # Texts take several times more memory once split or encoded, so send smaller batches to Python workers.
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def row_key() -> list[Column]:
    """Return the non-null key columns ``id`` and ``tag``, which distinguish documents even with null or duplicate ids.

    Keys sort in ``doc_id`` order, with nulls last. Rows with the same id and text have the same key.
    """
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("id"),
        F.xxhash64(doc_id, "text").alias("tag"),
    ]


def select_documents_by_key(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs_df`` for each row key in ``keys_df``.

    Among rows with the same id and text, keep the one whose other columns sort first when cast to a string.
    """
    row_struct = F.struct("*")
    keyed_df = docs_df.select(
        *row_key(),
        row_struct.alias("row"),
        row_struct.dropFields("text").cast("string").alias("rest"),
    )
    deduplicated_df = keyed_df.groupBy(*ROW_KEY).agg(
        F.min_by("row", "rest").alias("row")
    )
    return deduplicated_df.join(keys_df.select(*ROW_KEY), ROW_KEY, "left_semi").select(
        "row.*"
    )


def materialize(
    df: DataFrame, name: str, folder: WorkFolder | None = None
) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. Its shuffle files are cleaned up immediately.

    Materialize an aggregate before joining it back to its source rows, because only then can Spark split a skewed key.
    """
    spark = df.sparkSession
    path = (folder or create_scratch_folder(spark, "corpus")).join(name)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def assign_node_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ``node`` id to each row. The result is materialized so that task retries cannot change the ids."""
    return materialize(df.withColumn("node", F.monotonically_increasing_id()), name)


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))
