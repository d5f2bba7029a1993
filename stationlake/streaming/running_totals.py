"""Incremental aggregates that accept arbitrarily late rows.

No watermark could ever evict their state, so it is not kept in a state store. The target table itself
holds mergeable totals, and each batch reads and rewrites only the date partitions it affects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.merge import anti_join
from stationlake.sources.lake import Lake


class RunningTotals:
    """A date-partitioned gold table to which each batch of a stream adds its totals exactly once.

    ``template_df`` defines the schema of a batch's totals, and ``key`` lists the key columns, time column first.
    ``merge_exprs`` are the aggregate expressions that combine totals. ``figures`` are the output columns stored
    alongside the totals, and must include the key.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        template_df: DataFrame,
        key: Sequence[str],
        merge_exprs: Sequence[Column],
        figures: Sequence[Column | str] | None = None,
    ) -> None:
        self._key = key
        self._merged = merge_exprs
        self._parts = [column for column in template_df.columns if column not in key]
        self._figures = figures or key
        self.table = lake.dated_table(
            "gold", name, self._rows(template_df, 0).schema, key[0]
        )

    def add(self, totals_df: DataFrame, batch_id: int) -> list[str]:
        """Merge a batch's totals into the table and return the affected dates.

        Each row stores the ID of the batch that last wrote it, so replaying that batch is idempotent.
        """

        def merge_totals(
            existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
        ) -> DataFrame:
            unapplied_df = anti_join(
                updates_df, existing_df.filter(F.col("last_batch") >= batch_id), key
            )
            return self._rows(
                existing_df.unionByName(unapplied_df).groupBy(*key).agg(*self._merged),
                batch_id,
            )

        return self.table.merge(
            self._rows(totals_df, batch_id), self._key, merge_totals
        )

    def _rows(self, totals_df: DataFrame, batch_id: int) -> DataFrame:
        return totals_df.select(
            *self._figures,
            *self._parts,
            F.lit(batch_id).cast("long").alias("last_batch"),
        )
