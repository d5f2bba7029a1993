from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.llm import queries
from stationlake.llm.repeats import remove_repeats
from stationlake.llm.suffix_sort import sort_suffixes
from tests.llm.made_up import (
    sort_rows,
    make_documents,
    replace_random_words,
    generate_text,
)


def brute_force_remove_repeats(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                repeat_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte
            for byte, is_repeat in zip(data, repeat_mask, strict=True)
            if not is_repeat
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            [match.span() for match in re.finditer(b"x+", repeat_mask)],
            retained_bytes,
        )
    return [results[row] for row in rows]


def run_remove_repeats(spark, rows, **options) -> list[tuple]:
    results = remove_repeats(make_documents(spark, rows), **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in results
    )


REPETITIVE_BYTES = st.sampled_from(
    [b"a", b"\0", b"\xff", b"ab" * 20, b"a" * 70, bytes(range(90, 140))]
)


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=25), st.integers(8, 60))
def test_deep_shallow_sort_matches_reference_stable_sort(parts, depth):
    text = b"".join(parts) + b"z" * depth
    num_suffixes = len(text) - depth + 1
    order, is_tied = sort_suffixes(
        np.frombuffer(text, np.uint8),
        np.arange(num_suffixes),
        np.array([1, num_suffixes - 1]),
        depth,
    )
    expected = [
        0,
        *sorted(range(1, num_suffixes), key=lambda start: text[start : start + depth]),
    ]
    windows = [text[start : start + depth] for start in expected]
    assert order.tolist() == expected
    assert is_tied.tolist() == [
        i > 1 and windows[i] == windows[i - 1] for i in range(num_suffixes)
    ]


def test_removes_only_later_occurrences_meeting_min_length(spark):
    rows = [
        (2, "--0123456789++"),
        (1, "0123456789"),
        (3, "012345678"),
        (4, "01234"),
        (5, "56789"),
        (6, "a" * 12),
    ]
    assert run_remove_repeats(spark, rows, length=10) == [
        (1, 10, [], b"0123456789"),
        (2, 14, [(2, 12)], b"--++"),
        (3, 9, [], b"012345678"),
        (4, 5, [], b"01234"),
        (5, 5, [], b"56789"),
        (6, 12, [(1, 12)], b"a"),
    ]


@pytest.mark.parametrize(
    ("length", "suffixes_per_sort"), [(100, 400_000), (100, 150), (8, 400_000), (37, 1)]
)
def test_edge_case_corpus_matches_brute_force(spark, length, suffixes_per_sort):
    passage = generate_text("passage", 60)
    base = generate_text("base", 300)
    texts = [
        None,
        "",
        "é" * 49,
        "é" * 50,
        "é" * 51,
        "a" * 70_000,
        "ab" * 400,
        base,
        base,
    ]
    texts += [generate_text("long", 30_000) + passage]
    texts += [replace_random_words(base, 4, seed) for seed in range(40)]
    texts += [
        generate_text(seed, 20) + passage[: 20 + 7 * seed] + generate_text(-seed, 20)
        for seed in range(50)
    ]
    random.Random(1).shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, base + passage),
        (900, passage * 2),
        (900, passage * 2),
    ][::-1]
    assert run_remove_repeats(
        spark, rows, length=length, suffixes_per_sort=suffixes_per_sort
    ) == sort_rows(brute_force_remove_repeats(rows, length))


def test_shared_passage_is_kept_once_for_texts_with_same_id(spark):
    results = run_remove_repeats(
        spark, [(1, "0123456789a"), (1, "0123456789b")], length=10
    )
    assert sorted(len(row[3]) for row in results) == [1, 11]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(1, 100))]])
def test_handles_corpora_without_repeats(spark, rows):
    assert run_remove_repeats(spark, rows) == brute_force_remove_repeats(rows, 100)


def test_query_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, retained_bytes in brute_force_remove_repeats(
            corpus_texts, 100
        )
    ]
    assert sort_rows(queries.repeated_passages_query(spark, corpus_dir)) == sort_rows(
        expected
    )
