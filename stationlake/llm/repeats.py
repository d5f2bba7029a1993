"""Exact substring deduplication using a distributed suffix array.

A *window* is the first ``length`` bytes of a suffix. Identical windows have the same *minimiser*, the minimum hash
of their short substrings, so the suffix array can be built in independent buckets, one per minimiser. Adjacent
windows usually share a minimiser and are shuffled together as one *segment* of text.

1. Count segments by minimiser, without their text. A minimiser that occurs once cannot be part of a duplicate.
2. Repartition the remaining segments by minimiser and sort their suffixes with ``suffix_sort``. The first suffix
   in each run of ties is the first occurrence of its window.
3. Remove from each document the candidate windows that are not first occurrences.

A skewed bucket with too many suffixes for one sort is split by partitioning each window on its own hash. Segments
are deduplicated before the shuffle, keeping the earliest. Hashes are used only for partitioning; equality is
checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    list_offsets,
    to_list_array,
    mix64,
    slice_by_size,
    concat_ranges,
    run_starts,
    unpack_strings,
)
from stationlake.llm.corpus import ROW_KEY, row_key, materialize, text_or_empty
from stationlake.llm.suffix_sort import KEY_BYTES, sort_suffixes
from stationlake.sources.scratch import create_scratch_folder

SUFFIXES_PER_SORT = 400_000

_WINDOWS_PER_STEP = 1 << 16
_BYTES_PER_STEP = 2 << 20
_POSITION_SCHEMA = "id long, tag long, start int"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

Batches = Iterator[pa.RecordBatch]


def _minimisers(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimiser and whether it occurs at the start of the window."""
    hashes, width = (
        mix64(np.ndarray(len(text) - KEY_BYTES + 1, "<u8", text, strides=1).copy()),
        KEY_BYTES,
    )
    while 6 * width <= length:
        hashes, width = mix64(hashes[:-width]) + hashes[width:], 2 * width
    rolling_min = hashes
    for covered in (1 << power for power in range((length - width).bit_length())):
        step = min(covered, length - width + 1 - covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    return rolling_min.view(np.int64), rolling_min == hashes[: len(rolling_min)]


def _split_into_segments(batches: Batches, length: int) -> Batches:
    """Yield each segment's position, minimiser, window count and a lower bound on the minimiser's occurrences in it."""
    for batch in batches:
        text, offsets = unpack_strings(batch["text"])
        chunks = []
        for chunk_start in range(0, len(text) - length + 1, _WINDOWS_PER_STEP):
            keys, is_occurrence = _minimisers(
                text[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1], length
            )
            boundaries = np.concatenate([offsets, offsets - length + 1]) - chunk_start
            local_starts = np.union1d(
                run_starts(keys),
                boundaries[(boundaries >= 0) & (boundaries < len(keys))],
            )
            windows = np.diff(local_starts, append=len(keys))
            is_occurrence[local_starts + windows - 1] = True
            chunks.append(
                (
                    chunk_start + local_starts,
                    keys[local_starts],
                    windows,
                    np.add.reduceat(is_occurrence, local_starts, dtype=np.int32),
                )
            )
        if chunks:
            starts, keys, windows, occurrences = map(
                np.concatenate, zip(*chunks, strict=True)
            )
            rows = np.searchsorted(offsets, starts, side="right") - 1
            position = {name: batch[name].take(rows) for name in ROW_KEY} | {
                "start": np.int32(starts - offsets[rows])
            }
            segments = pa.record_batch(
                position
                | {
                    "key": keys,
                    "windows": np.int32(windows),
                    "occurrences": occurrences,
                }
            )
            yield segments.filter(starts + length <= offsets[rows + 1])


def _find_shared_segments(
    texts: DataFrame, length: int, suffixes_per_sort: int
) -> DataFrame:
    """Collect the segments with a repeated minimiser for each document that has any. A null key marks a split bucket."""
    folder = create_scratch_folder(texts.sparkSession, "repeats")
    schema = f"{_POSITION_SCHEMA}, key long, windows int, occurrences int"
    segments = materialize(
        texts.mapInArrow(partial(_split_into_segments, length=length), schema),
        "pieces",
        folder,
    )
    buckets = segments.groupBy("key").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("windows").alias("suffixes")
    )
    shared_buckets = materialize(
        buckets.filter("occurrences > 1").drop("occurrences"), "buckets", folder
    )
    segment = F.struct(
        "start",
        "windows",
        F.when(F.col("suffixes") <= suffixes_per_sort, F.col("key")).alias("key"),
    )
    by_document = (
        segments.join(shared_buckets, "key")
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(segment)).alias("shared"))
    )
    shared_segments = materialize(by_document, "shared", folder)
    folder.remove("pieces")
    return shared_segments


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate segments by their bytes, keeping the first occurrence."""
    codes = segments["bytes"].dictionary_encode().indices.to_numpy()
    return segments.take(run_starts(np.maximum.accumulate(codes)))


def _flatten_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a list column into the row index, start offset and window count of each entry."""
    runs = column.flatten()
    rows = np.repeat(np.arange(len(column)), np.diff(list_offsets(column)))
    return (
        rows,
        runs.field("start").to_numpy(),
        runs.field("windows").to_numpy().astype(np.int64),
    )


def _emit_segments(batches: Batches, length: int) -> Batches:
    for unsorted in batches:
        batch = unsorted.filter(unsorted["shared"].is_valid()).sort_by(
            [(name, "ascending") for name in ROW_KEY]
        )
        text, offsets = unpack_strings(batch["text"])
        rows, starts, windows = _flatten_runs(batch["shared"])
        keys = batch["shared"].flatten().field("key")
        num_splits = np.where(keys.is_null().to_numpy(zero_copy_only=False), windows, 1)
        sizes = windows - num_splits + length
        for chunk in slice_by_size(num_splits * sizes, _BYTES_PER_STEP):
            indices = np.repeat(np.arange(chunk.start, chunk.stop), num_splits[chunk])
            start = concat_ranges(starts[chunk], num_splits[chunk])
            content = to_binary_array(
                text[concat_ranges(offsets[rows[indices]] + start, sizes[indices])],
                sizes_to_offsets(sizes[indices]),
            )
            position = {name: batch[name].take(rows[indices]) for name in ROW_KEY} | {
                "start": np.int32(start)
            }
            yield _deduplicate_segments(
                pa.record_batch(
                    position | {"key": keys.take(indices), "bytes": content}
                )
            )


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Deduplicate sorted segments, keeping the first, and rebatch them so that no bucket spans two batches."""
    pending = []
    for batch in batches:
        segments = _deduplicate_segments(pa.concat_batches([*pending, batch]))
        last_bucket_start = run_starts(segments["key"].to_numpy())[-1]
        pending = [segments[last_bucket_start:]]
        yield segments[:last_bucket_start]
    yield from pending


def _first_occurrences_in_batch(
    segments: pa.RecordBatch, bucket_sizes: np.ndarray, length: int
) -> pa.RecordBatch:
    text, offsets = unpack_strings(segments["bytes"])
    suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    order, is_tied = sort_suffixes(text, suffixes, bucket_sizes, length)
    first_occurrences = np.delete(suffixes, order[is_tied])
    runs = run_starts(first_occurrences - np.arange(len(first_occurrences)))
    rows = np.searchsorted(offsets, first_occurrences[runs], side="right") - 1
    start = segments["start"].to_numpy()[rows] + first_occurrences[runs] - offsets[rows]
    position = {name: segments[name].take(rows) for name in ROW_KEY} | {
        "start": np.int32(start)
    }
    return pa.record_batch(
        position | {"windows": np.int32(np.diff(runs, append=len(first_occurrences)))}
    )


def _find_first_occurrences(batches: Batches, length: int) -> Batches:
    """Yield the runs of windows that have no earlier occurrence."""
    for segments in filter(len, _rebatch_by_bucket(batches)):
        bucket_offsets = np.append(
            run_starts(segments["key"].to_numpy()), len(segments)
        )
        bucket_sizes = np.diff(
            sizes_to_offsets(
                pc.binary_length(segments["bytes"]).to_numpy() - length + 1
            )[bucket_offsets]
        )
        for chunk in slice_by_size(bucket_sizes, _WINDOWS_PER_STEP):
            yield _first_occurrences_in_batch(
                segments[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]],
                bucket_sizes[chunk],
                length,
            )


def _removed_spans(
    batch: pa.RecordBatch, doc_starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the merged spans covered by duplicate windows, each offset by its document's entry in ``doc_starts``."""
    boundaries = []
    for column in ("shared", "earliest"):
        rows, starts, windows = _flatten_runs(batch[column])
        boundaries += [doc_starts[rows] + starts, doc_starts[rows] + starts + windows]
    # First-occurrence runs are contained in shared runs, so each unpaired boundary starts or ends a duplicate run.
    positions, counts = np.unique(np.concatenate(boundaries), return_counts=True)
    spans = positions[counts % 2 == 1].reshape(-1, 2) + [0, length - 1]
    has_gap = np.ones(len(spans) + 1, bool)
    has_gap[1:-1] = spans[1:, 0] > spans[:-1, 1]
    return np.column_stack([spans[has_gap[:-1], 0], spans[has_gap[1:], 1]])


def _remove_spans(batches: Batches, length: int) -> Batches:
    for batch in batches:
        text, offsets = unpack_strings(batch["text"])
        doc_starts = offsets + np.arange(len(offsets))
        spans = _removed_spans(batch, doc_starts, length)
        span_offsets = np.searchsorted(spans[:, 0], doc_starts)
        rows = np.repeat(np.arange(len(batch)), np.diff(span_offsets))[:, None]
        run_lengths = np.diff((spans - rows).ravel(), prepend=0, append=len(text))
        retained_bytes = text[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        removed_spans = pa.StructArray.from_arrays(
            list((spans - doc_starts[rows]).T), ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(removed_spans, span_offsets),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - sizes_to_offsets(run_lengths[1::2])[span_offsets],
                ),
            }
        )


def remove_repeats(
    docs: DataFrame, length: int = 100, suffixes_per_sort: int = SUFFIXES_PER_SORT
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also starts earlier in the input.

    Occurrences are ordered by ``doc_id``, then by offset. Texts are compared as UTF-8 bytes, and substrings never
    span documents. Each output row has ``doc_id``, ``n_bytes``, the merged ``removed`` byte spans (``start``,
    exclusive ``end``) and the ``kept`` bytes, which may contain partial multi-byte characters.

    Null texts are treated as empty, and texts are never truncated. Null ids sort last. Different texts with the
    same id are ordered by hash. Rows with the same id and text are treated as one document, and each receives
    its result. Other columns are ignored, and empty input returns no rows.
    ``suffixes_per_sort`` limits per-task memory and does not affect the result.
    """
    if length < KEY_BYTES:
        raise ValueError(f"length must be at least {KEY_BYTES}")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        *row_key(),
        text_or_empty().cast("binary").alias("text"),
    )
    # Both consumers of this join reuse the same exchange, so the texts are shuffled only once.
    candidates = texts.join(
        _find_shared_segments(texts, length, suffixes_per_sort), ROW_KEY, "left"
    )
    first_occurrences = (
        candidates.mapInArrow(
            partial(_emit_segments, length=length),
            f"{_POSITION_SCHEMA}, key long, bytes binary",
        )
        .withColumn("key", F.coalesce("key", F.xxhash64("bytes")))
        .repartition("key")
        .sortWithinPartitions("key", *ROW_KEY, "start")
        .mapInArrow(
            partial(_find_first_occurrences, length=length),
            f"{_POSITION_SCHEMA}, windows int",
        )
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct("start", "windows")).alias("earliest"))
    )
    return candidates.join(first_occurrences, ROW_KEY, "left").mapInArrow(
        partial(_remove_spans, length=length), _CLEANED_SCHEMA
    )
