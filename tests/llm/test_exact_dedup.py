from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stationlake.definitions import get_definition
from stationlake.llm import queries
from stationlake.llm.exact_dedup import DigestIndex
from tests.llm.made_up import sort_rows, make_documents

LONG_TEXT = "long " * 400_000
ROWS = [(1, "a"), (3, "a"), (3, "a"), (None, "a"), (2, "A"), (2, "a ")]
ROWS += [(4, None), (5, ""), (None, "b"), (6, LONG_TEXT), (7, LONG_TEXT)]


def test_keeps_one_row_with_largest_id_per_text(spark):
    assert sort_rows(
        DigestIndex(spark).add(make_documents(spark, ROWS)).drop("digest")
    ) == sort_rows(
        [
            *[(1, 3, 4, False), (3, 3, 4, True), (3, 3, 4, False), (None, 3, 4, False)],
            *[(2, 2, 1, True), (2, 2, 1, True), (4, 5, 2, False), (5, 5, 2, True)],
            *[(None, None, 1, True), (6, 7, 2, False), (7, 7, 2, True)],
        ]
    )


def test_deduplication_preserves_all_columns(spark):
    deduplicated_df = DigestIndex(spark).drop_copies(make_documents(spark, ROWS))
    assert sort_rows(deduplicated_df) == sort_rows(
        make_documents(
            spark, [(3, "a"), (2, "A"), (2, "a "), (5, ""), (None, "b"), (7, LONG_TEXT)]
        )
    )


def test_reopened_index_retains_earlier_deliveries_and_replay_is_idempotent(
    spark, tmp_path
):
    original_index = DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    original_index.add(make_documents(spark, [(1, "a"), (2, "b")]))
    spark.sql(f"DROP TABLE {original_index.table}")
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=99)
    for _ in range(2):
        result_df = index.add(
            make_documents(spark, [(2, "b"), (8, "a"), (9, "c")]), delivery="tuesday"
        )
        assert sort_rows(result_df.select("doc_id", "keep_id", "kept")) == [
            (2, 2, False),
            (8, 1, False),
            (9, 9, True),
        ]
    assert (index.buckets, index.entries().count()) == (3, 3)


def test_index_is_sorted_and_not_shuffled_in_joins(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=8)
    index.add(make_documents(spark, [(doc_id, str(doc_id)) for doc_id in range(200)]))
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist()
        for path in (tmp_path / "index").glob("*.parquet")
    ]
    assert len(digests_per_file) == 8 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    unseen_df = index.unseen(
        spark.range(9).select(F.col("id").cast("string").cast("binary").alias("digest"))
    )
    plan = unseen_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_handles_empty_input(spark):
    assert DigestIndex(spark).drop_copies(make_documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    expected = connection.execute(get_definition("exact_copies")).fetchall()
    assert sort_rows(queries.exact_copies_query(spark, corpus_dir)) == sort_rows(
        expected
    )
