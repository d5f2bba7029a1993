"""Near-duplicate detection for embeddings using product quantisation.

Every distinct vector is *indexed* in one inverted list, its home list, and probes the few nearest lists as a
*query*. Within a list, lookup tables give the distance from each query to each indexed vector's code. A pair is
pruned only if that distance is too large even after allowing for the known quantisation error, so links can be
missed only through the choice of probed lists. The remaining pairs are verified by exact cosine similarity. Vectors
in and around a dense cluster also probe as many extra lists as needed to miss no links.

Lists are partitioned into cells with a bounded number of indexed and query vectors. A cell returns link counts and
a spanning forest, never individual pairs. Identical vectors are collapsed into one node up front.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    list_offsets,
    to_list_array,
    unpack_strings,
)
from stationlake.llm.corpus import broadcast, assign_node_ids, materialize
from stationlake.llm.linking import with_component_id
from stationlake.llm.quantiser import Quantiser, unit_vectors
from stationlake.operators.components import union_components

MAX_SAMPLE = 20_000
VECTORS_PER_CELL = 4096

_QUERIES_PER_STEP = 128
# Allow for rounding error in the single-precision lookup tables.
_TOLERANCE = 1e-4
_SEARCH_RESULT_SCHEMA = "node long, root long, links long"


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _encode(vectors: pa.Array, quantiser: Quantiser) -> pa.Array:
    normalised = unit_vectors(_to_matrix(vectors))
    probes, codes, errors = quantiser.encode(normalised)
    extra_probes, extra_counts = quantiser.further_probes(normalised, probes)
    row_offsets = np.arange(len(vectors) + 1)
    probe_offsets = row_offsets * probes.shape[1]
    all_probes = to_list_array(
        np.insert(
            probes.ravel(), np.repeat(probe_offsets[1:], extra_counts), extra_probes
        ),
        probe_offsets + sizes_to_offsets(extra_counts),
    )
    fields = [
        all_probes,
        to_binary_array(codes.ravel(), row_offsets * codes.shape[1]),
        errors,
    ]
    return pa.StructArray.from_arrays(fields, ["probes", "code", "error"])


def _find_similar_pairs(
    indexed: pa.Table, queries: pa.Table, quantiser: Quantiser, threshold: float
) -> Iterator[tuple]:
    """Yield, per query batch, the (indexed, query) row indices of pairs with cosine similarity >= ``threshold``."""
    indexed_vectors = unit_vectors(_to_matrix(indexed["vector"]))
    query_vectors = unit_vectors(_to_matrix(queries["vector"]))
    codes = unpack_strings(indexed["code"].combine_chunks())[0].reshape(
        len(indexed), -1
    )
    max_sq_distances = (
        math.sqrt(2 - 2 * threshold) + indexed["error"].to_numpy()[:, None]
    ) ** 2 + _TOLERANCE
    for start in range(0, len(query_vectors), _QUERIES_PER_STEP):
        batch = query_vectors[start : start + _QUERIES_PER_STEP]
        is_candidate = (
            quantiser.squared_distances(indexed["list"][0].as_py(), codes, batch)
            <= max_sq_distances
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        match_rows, match_columns = np.nonzero(
            is_candidate[np.ix_(rows, columns)]
            & (indexed_vectors[rows] @ batch[columns].T >= threshold)
        )
        yield rows[match_rows], start + columns[match_columns]


def _probe_mask(probes: pa.Array, list_ids: np.ndarray) -> np.ndarray:
    """Return a mask of which ``list_ids`` each row of ``probes`` contains. ``list_ids`` must be sorted and distinct."""
    rows = np.repeat(np.arange(len(probes)), np.diff(list_offsets(probes)))
    probed_ids = probes.flatten().to_numpy()
    is_requested = np.isin(probed_ids, list_ids)
    mask = np.zeros((len(probes), len(list_ids)), bool)
    mask[rows[is_requested], np.searchsorted(list_ids, probed_ids[is_requested])] = True
    return mask


def _search_cell(cell: pa.Table, quantiser: Quantiser, threshold: float) -> pa.Table:
    indexed = cell.filter(cell["code"].is_valid())
    queries = cell.filter(cell["code"].is_null())
    combined = pa.concat_tables([indexed, queries])
    nodes, copy_counts, home_lists = (
        combined[name].to_numpy() for name in ("node", "copies", "home")
    )
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    if len(indexed) and len(queries):
        distinct_home_lists, home_list_idx = np.unique(home_lists, return_inverse=True)
        is_probed = _probe_mask(indexed["probes"].combine_chunks(), distinct_home_lists)
        for indexed_rows, query_idx in _find_similar_pairs(
            indexed, queries, quantiser, threshold
        ):
            query_rows = len(indexed) + query_idx
            # If two vectors probe each other's list, count the pair only when the query has the smaller node id.
            should_count = (nodes[query_rows] < nodes[indexed_rows]) | ~is_probed[
                indexed_rows, home_list_idx[query_rows]
            ]
            pairs = np.column_stack([indexed_rows, query_rows])[should_count]
            np.add.at(link_counts, pairs.ravel(), copy_counts[pairs[:, ::-1]].ravel())
            roots = union_components(roots, pairs)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _assign_cells(encoded_df: DataFrame, vectors_per_cell: int) -> DataFrame:
    """Assign vectors to cells so that every (indexed, query) pair of a list shares exactly one cell."""
    indexed_df = encoded_df.withColumns(
        {"home": F.col("probes")[0], "list": F.col("probes")[0]}
    )
    queries_df = indexed_df.select(
        "node", "copies", "vector", "home", F.explode("probes").alias("list")
    )
    # Small enough to broadcast: one row per list, and there are fewer lists than vectors in the bounded sample.
    grid_sizes_df = queries_df.groupBy("list").agg(
        F.ceil(F.count_if(F.col("home") == F.col("list")) / vectors_per_cell).alias(
            "rows"
        ),
        F.ceil(F.count("*") / vectors_per_cell).alias("columns"),
    )

    def assign_to_grid(
        vectors_df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        sized_df = vectors_df.join(
            F.broadcast(grid_sizes_df.filter("rows > 0")), "list"
        )
        hashed_df = sized_df.withColumn(
            hash_axis, F.pmod(F.xxhash64("node"), hash_axis)
        )
        return hashed_df.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )

    return assign_to_grid(indexed_df, "rows", "columns").unionByName(
        assign_to_grid(queries_df, "columns", "rows"), allowMissingColumns=True
    )


def _search(
    nodes_df: DataFrame,
    num_vectors: int,
    threshold: float,
    recall: float,
    max_sample: int,
    vectors_per_cell: int,
) -> DataFrame:
    """Find near-duplicates among ``num_vectors`` distinct vectors of the same dimension."""
    sample_hash = F.xxhash64("vector")
    sample = (
        nodes_df.filter(F.pmod(sample_hash, num_vectors) < max_sample)
        .orderBy(sample_hash)
        .limit(max_sample)
        .select("vector")
        .toArrow()
    )
    num_lists = max(1, min(math.isqrt(num_vectors), len(sample) // 4))
    quantiser = Quantiser(
        unit_vectors(_to_matrix(sample["vector"])), num_lists, threshold, recall
    )
    broadcast_quantiser = broadcast(nodes_df.sparkSession, quantiser)

    def encode(vectors: pa.Array) -> pa.Array:
        return _encode(vectors, broadcast_quantiser.value)

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, broadcast_quantiser.value, threshold)

    encoding = F.arrow_udf(encode, "probes array<int>, code binary, error double")(
        "vector"
    )
    encoded_df = materialize(
        nodes_df.withColumn("coding", encoding).select(
            "node", "copies", "vector", "coding.*"
        ),
        "coded",
    )
    return (
        _assign_cells(encoded_df, vectors_per_cell)
        .groupBy("list", "rows", "columns")
        .applyInArrow(search, _SEARCH_RESULT_SCHEMA)
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(
        vector, lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    return is_finite & F.exists(vector, lambda value: value != 0)


def near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    max_sample: int = MAX_SAMPLE,
    vectors_per_cell: int = VECTORS_PER_CELL,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the connected component's smallest id) and ``kept`` per row.

    Rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``threshold``.
    There are no false positives. The index is trained on a hash-based sample of at most ``max_sample`` vectors and
    contains all vectors. The number of lists is the square root of the vector count, capped at one per four sampled
    vectors, so increase the sample for very large tables. In the tight lists of a dense cluster, every link is
    found. Elsewhere, enough lists are probed to achieve ``recall`` both for pairs exactly at the threshold and for
    the sample's weakest links. A ``recall`` of 1 misses no links, but a vector may then probe most lists.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked. Only vectors of the
    same dimension are compared. Each row counts as a separate vector, so duplicate rows link to each other.
    ``component_id`` is null only if all ids in the component are null. Other columns are ignored, and empty input
    gives empty output. ``vectors_per_cell`` bounds task memory and does not affect the result.
    """
    vectors_df = embeddings_df.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    valid_df = vectors_df.filter(_is_finite_nonzero(F.col("vector")))
    distinct_df = valid_df.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    nodes_df = assign_node_ids(distinct_df, "vectors")
    search_dfs = [
        _search(
            nodes_df.filter(F.size("vector") == dimension),
            num_vectors,
            threshold,
            recall,
            max_sample,
            vectors_per_cell,
        )
        for dimension, num_vectors in nodes_df.groupBy(F.size("vector"))
        .count()
        .filter("count > 1")
        .collect()
    ]
    exact_duplicates_df = nodes_df.filter("copies > 1").selectExpr(
        "node", "node AS root", "copies - 1 AS links"
    )
    matches_df = materialize(
        reduce(DataFrame.unionByName, search_dfs, exact_duplicates_df), "findings"
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("n_links"))
    components_df = with_component_id(
        nodes_df.select("node", "least_id"), matches_df.select("node", "root")
    ).join(degrees_df, "node")

    def fingerprint() -> Column:
        return F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias(
            "fingerprint"
        )

    linked_df = nodes_df.select("node", fingerprint()).join(components_df, "node")
    component_id = F.coalesce("component_id", "vec_id")
    return (
        vectors_df.select(
            "vec_id",
            F.when(_is_finite_nonzero(F.col("vector")), fingerprint()).alias(
                "fingerprint"
            ),
        )
        .join(linked_df, "fingerprint", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
