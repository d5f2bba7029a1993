"""Exact deduplication against a persistent index of the SHA-256 digests of all texts seen so far.

The index is a Parquet table, bucketed and sorted by digest. Each delivery is aggregated to one row per digest, and
a sort-merge anti-join finds the new digests, which are appended. Neither the index nor the texts are shuffled.
Duplicates are pre-aggregated within each task, so a text may be repeated any number of times.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.corpus import (
    ROW_KEY,
    select_documents_by_key,
    assign_node_ids,
    row_key,
    materialize,
    text_or_empty,
)
from stationlake.sources.folders import Folder
from stationlake.sources.scratch import create_scratch_folder

_BUCKETS_MARKER = "_buckets_"
_MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"


class DigestIndex:
    """A digest index stored at ``path``, which is created if missing. Supports only one writer at a time.

    ``buckets`` applies only to a new index, and defaults to the session's number of shuffle partitions.
    Without a ``path``, the index is stored in the shared scratch folder until the application ends.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, buckets: int | None = None
    ) -> None:
        folder = (
            Folder(spark, path) if path else create_scratch_folder(spark, "digests")
        )
        if not folder.names(pattern=f"{_BUCKETS_MARKER}*"):
            default_buckets = min(
                int(spark.conf.get(key))
                for key in ("spark.sql.shuffle.partitions", _MAX_BUCKETS_CONF)
            )
            folder.make()
            folder.touch(f"{_BUCKETS_MARKER}{buckets or default_buckets}")
        (marker,) = folder.names(pattern=f"{_BUCKETS_MARKER}*")
        self.spark = spark
        self.buckets = int(marker.removeprefix(_BUCKETS_MARKER))
        self.table = f"digest_index_{hashlib.sha256(folder.location().encode()).hexdigest()[:24]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}",
            location=folder.location(),
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text: its ``digest``, the kept document's ``keep_id`` and its first ``delivery``."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        return df.join(self.entries().hint("merge"), "digest", "left_anti")

    def _add(self, docs_df: DataFrame, delivery: str | None) -> DataFrame:
        delivery = delivery or uuid.uuid4().hex
        digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
        digests_df = assign_node_ids(
            docs_df.select(F.col("doc_id").cast("long"), *row_key(), digest), "digests"
        )
        groups_df = digests_df.groupBy("digest").agg(
            F.max(F.struct("doc_id", "tag", "node")).alias("best"),
            F.count("*").alias("group_size"),
        )
        groups_df = materialize(groups_df, "groups")
        new_entries_df = self.unseen(groups_df).select(
            "digest", "best.doc_id", F.lit(delivery)
        )
        new_entries_df.repartition(self.buckets, "digest").write.insertInto(self.table)
        kept_node = F.when(F.col("delivery") == delivery, F.col("best.node")).alias(
            "stays"
        )
        resolved_df = groups_df.join(self.entries().hint("merge"), "digest").select(
            "digest", "keep_id", "group_size", kept_node
        )
        annotated_df = digests_df.join(materialize(resolved_df, "verdicts"), "digest")
        return annotated_df.selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "node <=> stays AS kept",
            "digest",
            *ROW_KEY,
        )

    def add(self, docs_df: DataFrame, delivery: str | None = None) -> DataFrame:
        """Index the texts and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each row.

        A text from an earlier delivery keeps its original document. Among duplicates of a new text, exactly one row
        is kept: the one with the largest ``doc_id``, even if that row is itself duplicated. Null ids sort lowest.
        ``group_size`` counts the identical texts in this delivery. Texts are compared in full without normalisation,
        with null treated as empty. Other columns are ignored, and empty input leaves the index unchanged.

        Retrying with the same rows and ``delivery`` name completes an interrupted run and returns its result.
        """
        return self._add(docs_df, delivery).drop(*ROW_KEY)

    def drop_copies(self, docs_df: DataFrame, delivery: str | None = None) -> DataFrame:
        """Like ``add``, but return only the kept rows, with all their columns."""
        return select_documents_by_key(
            docs_df, self._add(docs_df, delivery).filter("kept")
        )
