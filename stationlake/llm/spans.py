"""Column expressions for finding and replacing text spans. Positions are zero-based code point offsets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.json_values import let

_CONTEXT_CHARACTERS = 32
_BLOCK_SIZE = 256


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of ``values`` under ``merge``, including the initial value of zero.

    Appending to an array copies it, so the result is built in blocks.
    """

    def append_value(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(merge(F.element_at(acc, -1), value)))

    def scan_in_blocks(array: Column) -> Column:
        def append_block(acc: Column, offset: Column) -> Column:
            block = F.aggregate(
                F.slice(array, offset + 1, _BLOCK_SIZE),
                F.slice(acc, -1, 1),
                append_value,
            )
            return F.concat(acc, F.slice(block, 2, _BLOCK_SIZE))

        return F.aggregate(
            F.sequence(F.lit(0), F.size(array), F.lit(_BLOCK_SIZE)),
            F.array(F.lit(0)),
            append_block,
        )

    return let(values, scan_in_blocks)


def matches(text: Column, pattern: Column) -> Column:
    """Return leftmost non-overlapping matches with ``start``, ``end``, ``value`` and ``before``/``after`` context."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_span(ends: Column, value: Column, i: Column) -> Column:
            return F.struct(
                (ends[i + 1] - F.length(value)).alias("start"),
                ends[i + 1].alias("end"),
                value.alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
            )

        strides = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(strides, lambda total, stride: total + stride),
            lambda ends: F.transform(
                values, lambda value, i: build_span(ends, value, i)
            ),
        )

    def locate_if_nonempty(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), locate_if_nonempty)


def running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, then the overall maximum. Spans must be sorted by start."""
    return prefix_scan(spans["end"], lambda max_end, end: F.greatest(max_end, end))


def _substring_from_blocks(blocks: Column, start: Column, length: Column) -> Column:
    """Extract a substring from text split into blocks, which avoids scanning from the start of the full text."""
    covering_blocks = F.slice(
        blocks,
        (start / _BLOCK_SIZE).cast("int") + 1,
        (length / _BLOCK_SIZE).cast("int") + 2,
    )
    return F.substring(
        F.array_join(covering_blocks, ""), start % _BLOCK_SIZE + 1, length
    )


def replace(text: Column, spans: Column, marker: Callable[[Column], Column]) -> Column:
    """Replace each span with a marker, skipping those already fully covered. Spans may overlap but must be sorted."""

    def rewrite(max_ends: Column, blocks: Column) -> Column:
        def render_span(span: Column, i: Column) -> Column:
            gap = _substring_from_blocks(
                blocks, max_ends[i], F.greatest(span["start"] - max_ends[i], F.lit(0))
            )
            return F.when(span["end"] > max_ends[i], F.concat(gap, marker(span)))

        return F.concat(
            F.array_join(F.transform(spans, render_span), ""),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0)
    rewritten = let(
        running_max_ends(spans),
        lambda max_ends: let(text_blocks, lambda blocks: rewrite(max_ends, blocks)),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)
