"""Array helpers for processing Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.llm.corpus import text_or_empty

BLOCK_BYTES = 5 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding each slice's last item, is less than ``limit``."""
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data = large_binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``unpack_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of each list within ``lists.flatten()``. Null lists are treated as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    data, offsets = unpack_strings(strings)
    return mix64(
        segment_sums(
            mix64((concat_ranges(1, np.diff(offsets)) << 8 | data).view(np.uint64)),
            offsets,
        )
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Process ``distinct`` once, then index the result by ``codes``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace: space and the control characters from tab to carriage return."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    offsets = list_offsets(word_lists)
    empty_idx = np.flatnonzero(codes == words.dictionary.index("").as_py())
    return TokenizedTexts(
        words.dictionary,
        np.delete(codes, empty_idx),
        offsets - np.searchsorted(empty_idx, offsets),
    )


def apply_in_blocks(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to whole texts in blocks of a few megabytes, then release unused Arrow memory."""
    results = [
        func(texts[block])
        for block in slice_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
    ]
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(results)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Run ``apply_in_blocks`` on a text column as an Arrow UDF. Null is treated as an empty string."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return apply_in_blocks(func, texts)

    # Spark would re-evaluate a deterministic UDF wherever its result feeds another one.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        text_or_empty(text)
    )
