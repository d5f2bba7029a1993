"""Test that operators return the same results when all executor state is lost between steps."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from stationlake.llm import queries
from tests.llm.made_up import sort_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages_query,
        queries.near_copies_query,
        queries.packed_pieces_query,
    ],
)
def test_operator_recovers_from_executor_loss_after_each_write(
    spark, data_root, monkeypatch, query
):
    original_write = DataFrameWriter.parquet
    data_dir = str(data_root / "sf0.001")
    expected = sort_rows(query(spark, data_dir))

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    result_df = query(spark, data_dir)
    assert sort_rows(result_df) == expected
    simulate_executor_loss(spark)
    assert sort_rows(result_df) == expected
