from __future__ import annotations

import hashlib
import random
import sys
import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import models

from stationlake.llm import corpus, packing, queries
from stationlake.llm.bpe import ID_TYPE, Codec
from stationlake.llm.token_counts import (
    WordPieceAutomaton,
    count_tokens,
    load_wordpiece_vocabulary,
)
from tests.llm.made_up import sort_rows, make_documents, generate_text

# Synthetic edge cases: special tokens, final sigma, combining marks, unusual whitespace and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "Hello, WORLD! It's 2024; they'RE here.",
    "Hello, WORLD! It's 2024; they'RE here.",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|>\u0338 </w>",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301a \u1100\u1161",
    "a\u00a0b\u2003c\x1cd\x85e\u200bf\ufeffg\0h\x0bi",
    "日本語のテキスト、한국어 Привет 🙂🙂 ½ ٣",
    "a" * 63 + " " + "a" * 64 + " " + "a" * 65 + " " + "=" * 1000,
    generate_text("word", 20_000).replace(" ", ""),
    generate_text("text", 200_000),
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode_match_reference_tokenizer(spark, codec, tokenizer):
    characters = list(
        map(
            chr,
            [
                *range(0xD800),
                *range(0xE000, 0x20000),
                *range(0x20000, sys.maxunicode, 997),
            ],
        )
    )
    unicode_texts = [
        " ".join(f"A{char}1{char}{char}'s" for char in characters[offset::40])
        for offset in range(40)
    ]
    texts = EDGE_CASE_TEXTS + unicode_texts
    encoded_df = make_documents(spark, enumerate(texts)).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    for doc_id, ids, decoded in encoded_df.withColumn(
        "decoded", codec.decode("ids")
    ).collect():
        assert ids == reference_token_ids(tokenizer, texts[doc_id])
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_restore_returns_normalised_text(spark, codec):
    docs_df = make_documents(spark, [(1, "Señor  O'Neil's\n日本 42"), (2, None)])
    assert sort_rows(docs_df.select(codec.restore(codec.encode("text")))) == [
        ("señor o ' neil 's 日本 4 2 ",),
        ("",),
    ]


def test_decode_skips_invalid_token_ids(spark, codec):
    df = spark.createDataFrame(
        [([0, None, -1, 99_999, 256],), (None,), ([],)], "ids array<int>"
    )
    assert [row[0] for row in df.select(codec.decode("ids")).collect()] == [
        "! !</w>",
        "",
        "",
    ]


def test_codec_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word-end"):
        Codec(spark, corpus.tokenizer_file("byte_bpe_50k.json"))


def test_bpe_query_matches_reference_tokenizer(
    spark, corpus_dir, corpus_texts, tokenizer
):
    ids_by_doc = {
        doc_id: reference_token_ids(tokenizer, text) for doc_id, text in corpus_texts
    }
    assert sort_rows(queries.bpe_round_trip_query(spark, corpus_dir)) == sort_rows(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in ids_by_doc.items()
    )


def test_pack_splits_documents_at_sequence_boundaries(spark, codec):
    docs_df = make_documents(
        spark, [(7, "a b c"), (None, None), (5, "a b c d e f g"), (5, "")]
    )
    pieces_df = packing.pack(docs_df, codec, length=4)
    assert [
        tuple(row)
        for row in pieces_df.drop("ids").orderBy("sequence_id", "offset").collect()
    ] == [
        (7, 0, 4, 4, 0, 0),
        (None, 0, 1, 1, 1, 0),
        (5, 0, 3, 8, 1, 1),
        (5, 3, 4, 8, 2, 0),
        (5, 7, 1, 8, 3, 0),
        (5, 0, 1, 1, 3, 1),
    ]


@pytest.mark.parametrize(
    ("texts", "padded"), [(EDGE_CASE_TEXTS, True), (["a b c"], False), (["a b"], True)]
)
def test_assembled_sequences_preserve_all_tokens_in_order(
    spark, codec, tokenizer, texts, padded
):
    sequences_df = packing.assemble_sequences(
        packing.pack(make_documents(spark, ((1, text) for text in texts)), codec),
        pad_id=9,
    )
    expected_ids = [
        token_id
        for text in texts
        for token_id in [*reference_token_ids(tokenizer, text), 1]
    ]
    packed = b"".join(row.ids for row in sequences_df.orderBy("sequence_id").collect())
    assert np.frombuffer(packed, ID_TYPE).tolist() == expected_ids + [9] * (
        -len(expected_ids) % 2048 * padded
    )


def test_packing_query_covers_documents_and_sequences_without_gaps_or_overlaps(
    spark, corpus_dir, corpus_texts, tokenizer
):
    ids_by_doc = {
        doc_id: np.array([*reference_token_ids(tokenizer, text), 1], ID_TYPE)
        for doc_id, text in corpus_texts
    }
    position = 0
    doc_offsets = dict.fromkeys(ids_by_doc, 0)
    for piece in (
        queries.packed_pieces_query(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        position, doc_offsets[piece.doc_id] = (
            position + piece.length,
            piece.start + piece.length,
        )
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


def make_wordpiece_model(vocabulary: list[str]) -> models.WordPiece:
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    return models.WordPiece(
        token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**9
    )


def reference_token_counts(
    model: models.WordPiece, text: str | None
) -> tuple[int, int, int]:
    words = (text or "").encode().split()
    token_ids = [token.id for word in words for token in model.tokenize(word.decode())]
    return len(words), len(token_ids), token_ids.count(0)


@pytest.mark.parametrize("seed", range(20))
def test_automaton_counts_match_reference_wordpiece(seed):
    words = [
        "".join(letters)
        for length in range(1, 7)
        for letters in product("ab#", repeat=length)
    ]
    vocabulary = random.Random(seed).sample(
        [prefix + word for prefix in ("", "##") for word in words[:39]], 30
    )
    automaton = WordPieceAutomaton(vocabulary)
    model = make_wordpiece_model(vocabulary)
    for word in words:
        _, token_count, unknown_count = reference_token_counts(model, word)
        assert automaton.count(word) == token_count - unknown_count


def test_count_tokens_handles_edge_cases(spark):
    rows = [
        (1, "abab abx a"),
        (1, "abab abx a"),
        (None, None),
        (2, " \n"),
        (3, "ab" * 500_000),
    ]
    assert sort_rows(
        count_tokens(make_documents(spark, rows), ["a", "ab", "##ab", "##b", "ababx"])
    ) == sort_rows(
        [(1, 3, 4, 1), (1, 3, 4, 1), (None, 0, 0, 0), (2, 0, 0, 0), (3, 1, 500_000, 0)]
    )


def test_token_counts_query_matches_reference_tokenizer(
    spark, corpus_dir, corpus_texts
):
    model = make_wordpiece_model(
        load_wordpiece_vocabulary(corpus.tokenizer_file(queries.WORD_PIECE_FILE))
    )
    expected = [
        (doc_id, *reference_token_counts(model, text)) for doc_id, text in corpus_texts
    ]
    assert sort_rows(queries.token_counts_query(spark, corpus_dir)) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark, codec):
    docs_df = make_documents(spark, [])
    assert docs_df.select(codec.decode(codec.encode("text"))).collect() == []
    assert packing.assemble_sequences(packing.pack(docs_df, codec)).collect() == []
    assert count_tokens(docs_df, ["a"]).collect() == []
