"""Near-duplicate detection with circulant MinHash (Li and Li, "C-MinHash", 2022).

The signature needs only two permutations. The first permutes a document's shingles, and coordinate ``k`` is their
minimum under the second, shifted circularly by ``k``. Documents that match on an LSH band are candidates, and each
link is verified with the exact Jaccard similarity of the full shingle sets.

Documents with identical shingle sets are first collapsed into one equivalence class. Only candidate texts are compared.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import (
    hash_strings,
    to_list_array,
    mix64,
    apply_text_udf,
    split_words,
)
from stationlake.llm.corpus import (
    ROW_KEY,
    broadcast,
    select_documents_by_key,
    assign_node_ids,
    row_key,
    materialize,
)
from stationlake.llm.linking import link_buckets, with_component_id

_UNIVERSE_SIZE = 1 << 20
_SHINGLES_PER_STEP = 512
_PARITY_WORDS = 64
_SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"


class CirculantMinHash:
    """Computes MinHash signatures and their LSH buckets from two permutations (8 MB in total)."""

    def __init__(self, bands: int, rows: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.scatter = rng.permutation(_UNIVERSE_SIZE).astype(np.int32)
        self.circle = np.resize(
            rng.permutation(_UNIVERSE_SIZE).astype(np.int32),
            _UNIVERSE_SIZE + bands * rows - 1,
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the signature matrix, with one row per set of hashed shingles."""
        shifts = sliding_window_view(self.circle, self.bands * self.rows)
        signatures = np.full(
            (len(shingle_sets), shifts.shape[1]), _UNIVERSE_SIZE, np.int32
        )
        for signature, shingles in zip(signatures, shingle_sets, strict=True):
            indices = self.scatter[shingles % _UNIVERSE_SIZE]
            for start in range(0, len(indices), _SHINGLES_PER_STEP):
                np.minimum(
                    signature,
                    shifts[indices[start : start + _SHINGLES_PER_STEP]].min(axis=0),
                    out=signature,
                )
        return signatures

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one bucket hash per band for each shingle set."""
        indexed_values = np.arange(self.bands * self.rows) << 32 | self.signatures(
            shingle_sets
        )
        return (
            mix64(indexed_values.view(np.uint64))
            .reshape(-1, self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )


def _hashed_shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.distinct)[words.codes]
    remaining_words = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(hashes)
    )
    shingles = hashes
    for offset in range(1, size):
        shingles = np.where(
            remaining_words > offset,
            mix64(shingles) + np.roll(hashes, -offset),
            shingles,
        )
    ranges = (
        (start, min(end, max(start + 1, end - size + 1)))
        for start, end in pairwise(words.bounds.tolist())
    )
    return [
        np.unique(shingles[start:end], return_counts=True)[0] for start, end in ranges
    ]


def _sketch(texts: pa.Array, size: int, minhash: CirculantMinHash) -> pa.Array:
    sets = _hashed_shingles(texts, size)
    digests = pa.array(
        [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]
    )
    buckets = to_list_array(
        minhash.buckets(sets).ravel(), np.arange(len(sets) + 1) * minhash.bands
    )
    return pa.StructArray.from_arrays(
        [pa.array(map(len, sets)), digests, buckets],
        ["n_shingles", "digest", "buckets"],
    )


def _summaries(texts: pa.Array, size: int) -> pa.Array:
    """Summarize each shingle set as its size followed by a parity bitmap, in which every shingle flips one bit."""
    num_bits = 64 * _PARITY_WORDS
    sets = _hashed_shingles(texts, size)
    parity_bits = [
        np.bincount((shingles % num_bits).astype(int), minlength=num_bits) % 2 == 1
        for shingles in sets
    ]
    summaries = np.column_stack(
        [list(map(len, sets)), np.packbits(parity_bits, axis=1).view(np.int64)]
    )
    return to_list_array(
        summaries.ravel(), np.arange(len(sets) + 1) * summaries.shape[1]
    )


def _passes_similarity_bound(
    one: np.ndarray, others: np.ndarray, share: Fraction
) -> np.ndarray:
    """Prefilter pairs by bitmap Hamming distance and size difference, both lower bounds on the symmetric difference.

    ``share`` is the maximum symmetric difference allowed, as a fraction of the sum of the two set sizes.
    """
    dist = np.bitwise_count((others[:, 1:] ^ one[1:]).view(np.uint64)).sum(
        axis=1, dtype=np.int64
    )
    return (
        np.maximum(dist, abs(others[:, 0] - one[0])) * share.denominator
        <= (others[:, 0] + one[0]) * share.numerator
    )


def _shingles(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(
        zip(*(words[offset:] for offset in range(min(size, len(words)))), strict=False)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, size: int, threshold: Fraction
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity, computed on unhashed shingles, meets ``threshold``."""

    def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        results = []
        previous_right = None
        right_shingles = set()
        for left, right in zip(
            left_texts.to_pylist(), right_texts.to_pylist(), strict=True
        ):
            if right != previous_right:
                previous_right = right
                right_shingles = _shingles(right, size)
            left_shingles = _shingles(left, size)
            overlap = len(left_shingles & right_shingles)
            results.append(
                overlap
                >= threshold * (len(left_shingles) + len(right_shingles) - overlap)
            )
        return pa.array(results, pa.bool_())

    with_texts = pairs.join(texts, "node").join(
        texts.toDF("other", "its_text"), "other"
    )
    return with_texts.filter(
        F.arrow_udf(is_similar, "boolean")("text", "its_text")
    ).select("node", "other")


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a node id and its first document's row key and id."""
    first = F.min(F.struct(*ROW_KEY, "doc_id", "n_shingles", "buckets")).alias("first")
    distinct = sketches.filter("n_shingles > 0").groupBy("digest").agg(first)
    return assign_node_ids(distinct.select("digest", "first.*"), "sets")


def _shared_buckets(classes: DataFrame) -> DataFrame:
    banded = classes.select("node", F.explode("buckets").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return materialize(banded.join(materialize(shared, "buckets"), "bucket"), "members")


def _find_links(
    keyed_docs: DataFrame, classes: DataFrame, size: int, threshold: Fraction
) -> DataFrame:
    """Link near-duplicate classes by comparing one representative text for each class that shares a bucket."""
    members = _shared_buckets(classes)
    candidate_keys = classes.join(members.select("node").distinct(), "node").select(
        *ROW_KEY, "node", "n_shingles"
    )
    summary = apply_text_udf(partial(_summaries, size=size), "array<long>", "text")
    candidate_docs = keyed_docs.join(candidate_keys, ROW_KEY).dropDuplicates(["node"])
    candidates = materialize(
        candidate_docs.select("node", "text", summary.alias("summary")), "candidates"
    )
    texts = candidates.select("node", F.col("text").cast("binary"))
    verify = partial(_verify_pairs, texts=texts, size=size, threshold=threshold)
    could_link = partial(
        _passes_similarity_bound, share=(1 - threshold) / (1 + threshold)
    )
    return link_buckets(
        members, candidates.select("node", "summary"), could_link, verify
    )


def _assign_components(
    docs: DataFrame, size: int, threshold: float, bands: int, rows: int
) -> DataFrame:
    """Return each row's key and id as ``own``, and those of its component's first row as ``first``."""
    minhash = broadcast(docs.sparkSession, CirculantMinHash(bands, rows))
    sketch = apply_text_udf(
        lambda texts: _sketch(texts, size, minhash.value), _SKETCH_SCHEMA, "text"
    )
    keyed_docs = docs.select(F.col("doc_id").cast("long"), *row_key(), "text")
    sketches = materialize(
        keyed_docs.withColumn("sketch", sketch).select("doc_id", *ROW_KEY, "sketch.*"),
        "sketches",
    )
    classes = _distinct_shingle_sets(sketches)
    own = F.struct(*ROW_KEY, "doc_id")
    links = _find_links(keyed_docs, classes, size, Fraction(f"{threshold:.6f}"))
    components = with_component_id(
        classes.select("digest", "node", own.alias("least_id")), links
    )
    assigned = sketches.join(
        components.select("digest", "component_id"), "digest", "left"
    )
    return assigned.select(
        "doc_id",
        "n_shingles",
        own.alias("own"),
        F.coalesce("component_id", own).alias("first"),
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    rows: int = 6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Texts are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``shingle_words`` words forms
    one shingle. Texts are never truncated, and there are no false positive links. A pair with similarity ``s`` is
    missed with a probability of about ``(1 - s ** rows) ** bands``, by default five in a million at the threshold.

    Null and blank texts have no shingles and are never linked. Each row is evaluated on its own text, even with
    duplicate ids, and ``kept`` is true if its id equals ``component_id``. ``component_id`` is null only if every id
    in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    min_id = F.col("first.doc_id")
    return _assign_components(docs, shingle_words, threshold, bands, rows).select(
        "doc_id",
        "n_shingles",
        min_id.alias("component_id"),
        min_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    rows: int = 6,
) -> DataFrame:
    """Keep exactly one full row per ``near_duplicates`` component: the one with the lowest id, breaking ties by hash."""
    representatives = _assign_components(
        docs, shingle_words, threshold, bands, rows
    ).filter("own <=> first")
    return select_documents_by_key(docs, representatives.select("own.*"))
