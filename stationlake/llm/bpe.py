"""Byte-pair encoding and decoding for ``tokenizers`` JSON vocabularies that use an end-of-word suffix.

Each short word is stored as a row of tokens and a contiguous row of merge ranks for its adjacent pairs. Each step
scans for the lowest rank, merges that pair and updates the two neighbouring ranks. Steps are vectorised across the
distinct words of a batch. Scanning is quadratic, so long words use a heap to apply the same merges.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from stationlake.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    list_offsets,
    to_list_array,
    apply_text_udf,
    concat_ranges,
    split_words,
    unpack_strings,
)
from stationlake.llm.corpus import broadcast

ID_TYPE = np.dtype("<u4")

_SHORT_WORD_BYTES = 64
_NO_MERGE = np.iinfo(np.int32).max
# Characters that are composed, lowercased and classified identically in every Unicode version: Latin, Cyrillic,
# common punctuation, kana, Chinese and Hangul. All others must go through the tokenizer's own Unicode tables.
_NORMALISATION_STABLE_CHARS = "!-~¡-įı-ɏЀ-џ‐-‧、。ぁ-ゔァ-ヺ一-龥가-힣"


def _byte_symbols() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to code points from U+0100."""
    extra_code_points = count(256)
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(extra_code_points))
        for byte in range(256)
    ]


def _delete_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``matrix`` with the entry at ``columns[i]`` removed from each row ``i``."""
    return np.where(
        np.arange(matrix.shape[1] - 1) < columns[:, None], matrix[:, :-1], matrix[:, 1:]
    )


def _concat_by_codes(
    strings: pa.Array, codes: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Look up strings by ``codes`` and concatenate those between consecutive offsets."""
    data, byte_offsets = unpack_strings(strings.take(codes))
    return to_binary_array(data, byte_offsets[offsets])


class _MergeTable:
    """Encodes words by applying ranked BPE merges."""

    def __init__(self, model: dict) -> None:
        vocab, symbols = model["vocab"], _byte_symbols()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self.inner_bytes = np.array([vocab[symbol] for symbol in symbols], np.int32)
        self.last_bytes = np.array(
            [vocab[symbol + model["end_of_word_suffix"]] for symbol in symbols],
            np.int32,
        )
        self.rank_of = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        self.pairs = pd.Index(list(self.rank_of))
        self.pair_ranks = np.array([*self.rank_of.values(), _NO_MERGE], np.int32)
        self.merged = np.array([vocab[left + right] for left, right in pairs], np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return self.pair_ranks[self.pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(positions))
        tokens[rows, positions] = self.merged[ranks[rows, positions]]
        tokens = _delete_per_row(tokens, positions + 1)
        ranks = _delete_per_row(ranks, positions)
        for neighbours in (positions - 1, positions):
            in_bounds = (neighbours >= 0) & (neighbours < tokens.shape[1] - 1)
            row = rows[in_bounds]
            column = neighbours[in_bounds]
            ranks[row, column] = self._ranks(
                tokens[row, column], tokens[row, column + 1]
            )
        return tokens, ranks

    def _merge_short(
        self, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge short words in place, longest first. After each merge, a word is batched with those of its new length."""
        initial_sizes = sizes.copy()
        max_width = initial_sizes[initial_sizes <= _SHORT_WORD_BYTES].max(initial=0)
        word_idx, tokens, ranks = np.empty(0, np.int64), *np.empty(
            (2, 0, max_width), np.int32
        )
        for width in range(max_width, 0, -1):
            new_word_idx = np.flatnonzero(initial_sizes == width)
            new_tokens = ids[starts[new_word_idx, None] + np.arange(width)]
            new_ranks = np.full_like(new_tokens, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            word_idx = np.append(word_idx, new_word_idx)
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack([ranks, new_ranks])
            positions = ranks.argmin(axis=1)
            done = ranks[np.arange(len(positions)), positions] == _NO_MERGE
            (
                ids[starts[word_idx[done], None] + np.arange(width)],
                sizes[word_idx[done]],
            ) = (tokens[done], width)
            word_idx, (tokens, ranks) = word_idx[~done], self._merge_at(
                tokens[~done], ranks[~done], positions[~done]
            )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merge in the same order as ``_merge_short``, using a heap over a linked list. Removed tokens are marked -1."""
        tokens = [*tokens, -1]
        prev_pos = list(range(-1, len(tokens)))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(pos: int) -> int | None:
            return (
                self.rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])
                if tokens[pos] >= 0
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(tokens))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            min_rank, pos = heapq.heappop(heap)
            if get_rank(pos) == min_rank:
                tokens[pos], tokens[next_pos[pos]] = int(self.merged[min_rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token >= 0]

    def encode(self, words: pa.Array) -> pa.Array:
        data, offsets = unpack_strings(words)
        ids = self.inner_bytes[data]
        starts = offsets[:-1]
        sizes = np.diff(offsets)
        last_byte_idx = offsets[1:][sizes > 0] - 1
        ids[last_byte_idx] = self.last_bytes[data[last_byte_idx]]
        self._merge_short(ids, starts, sizes)
        for word_idx in np.flatnonzero(sizes > _SHORT_WORD_BYTES):
            merged = self._merge_long(
                ids[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            ids[starts[word_idx] : starts[word_idx] + len(merged)], sizes[word_idx] = (
                merged,
                len(merged),
            )
        return to_binary_array(
            ids[concat_ranges(starts, sizes)].astype(ID_TYPE),
            sizes_to_offsets(sizes) * ID_TYPE.itemsize,
        )


class _PreTokenizer:
    """Normalises whitespace-free chunks of text and splits them into words and special tokens."""

    def __init__(self, path: str, config: dict) -> None:
        self.pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_patterns = [
            re.escape(token) for token in sorted(self.specials, key=len, reverse=True)
        ]
        self.special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self.delicate = "|".join(
            [f"[^{_NORMALISATION_STABLE_CHARS}]", *special_patterns]
        )
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.cutter = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)

    def _split_delicate(self, chunk: str) -> list[str]:
        words = []
        for part in self.special.split(chunk):
            if part in self.specials:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self.cutter.pre_tokenize_str(
                        self.normalizer.normalize_str(part)
                    )
                ]
        return words

    def split(self, chunks: pa.Array) -> pa.Array:
        """Return a list of words for each chunk. Some words may be empty strings."""
        needs_fallback = pc.match_substring_regex(chunks, self.delicate)
        lowercased = pc.utf8_lower(pc.if_else(needs_fallback, "", chunks))
        delimited = pc.replace_substring_regex(lowercased, self.pattern, r"\0 ")
        fast_path_words = pc.ascii_split_whitespace(
            pc.ascii_rtrim_whitespace(delimited)
        )
        fallback_words = pa.array(
            [
                self._split_delicate(chunk)
                for chunk in chunks.filter(needs_fallback).to_pylist()
            ],
            fast_path_words.type,
        )
        indices = np.arange(len(chunks))
        indices[needs_fallback.to_numpy(zero_copy_only=False)] = len(
            chunks
        ) + np.arange(len(fallback_words))
        return pa.concat_arrays([fast_path_words, fallback_words]).take(indices)


def _encode(
    texts: pa.Array, pre_tokenizer: _PreTokenizer, merge_table: _MergeTable
) -> pa.Array:
    chunks = split_words(texts)
    word_lists = pre_tokenizer.split(chunks.distinct)
    words = word_lists.flatten().dictionary_encode()
    encoded_words = merge_table.encode(words.dictionary)
    for special_token, token_id in pre_tokenizer.specials.items():
        encoded_words = pc.if_else(
            pc.equal(words.dictionary, special_token),
            np.array(token_id, ID_TYPE).tobytes(),
            encoded_words,
        )
    return _concat_by_codes(
        _concat_by_codes(encoded_words, words.indices, list_offsets(word_lists)),
        chunks.codes,
        chunks.bounds,
    )


def _validate_tokenizer_config(config: dict) -> None:
    normalizer_types = [
        step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
    ]
    pre_tokenizer_types = [
        step["type"]
        for step in (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    ]
    steps_supported = normalizer_types == [
        "NFC",
        "Replace",
        "Lowercase",
    ] and pre_tokenizer_types == ["Split", "ByteLevel"]
    if not steps_supported or not config["model"].get("end_of_word_suffix"):
        raise ValueError(
            "expected a lower-casing, byte-level BPE tokenizer with word-end marks"
        )


class Codec:
    """Column functions that encode and decode with the tokenizer file at ``path``.

    They run row by row without a shuffle, so duplicate rows, other columns and empty tables need no special handling.
    Texts are never truncated. Null or blank text encodes to no ids, and null ids decode to an empty string.
    The file is read once and broadcast; its size does not depend on the corpus.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        pre_tokenizer = _PreTokenizer(path, config)
        self._spark = spark
        self._tables = broadcast(spark, (pre_tokenizer, _MergeTable(config["model"])))
        self._tokens = {
            token_id: token
            for token, token_id in (
                config["model"]["vocab"] | pre_tokenizer.specials
            ).items()
        }
        self._word_end = config["model"]["end_of_word_suffix"]

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function for use inside tasks that encodes each text as little-endian 32-bit token ids."""
        tables = self._tables
        return lambda texts: _encode(texts, *tables.value)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. No special tokens are added; those in the text get their own ids."""
        encoder = self.encoder()

        def encode_to_lists(texts: pa.Array) -> pa.Array:
            data, offsets = unpack_strings(encoder(texts))
            return to_list_array(
                data.view(ID_TYPE).astype(np.int32), offsets // ID_TYPE.itemsize
            )

        return apply_text_udf(encode_to_lists, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to space-separated vocabulary tokens. Unknown and null ids are skipped."""
        return self._spell(
            ids,
            {token_id: token.encode() for token_id, token in self._tokens.items()},
            b" ",
        )

    def restore(self, ids: Column | str) -> Column:
        """Decode ids to readable text: normalised words, each followed by a space."""
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        raw_tokens = {
            token_id: bytes(map(symbol_to_byte.get, token))
            for token_id, token in self._tokens.items()
        }
        id_to_bytes = {
            token_id: token.replace(self._word_end.encode(), b" ")
            for token_id, token in raw_tokens.items()
        }
        return F.make_valid_utf8(self._spell(ids, id_to_bytes, b""))

    def _spell(
        self, ids: Column | str, id_to_bytes: dict[int, bytes], separator: bytes
    ) -> Column:
        vocab = broadcast(
            self._spark,
            pa.array([id_to_bytes[token_id] for token_id in range(len(id_to_bytes))]),
        )

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            token_ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = list_offsets(id_lists)
            unknown_idx = np.flatnonzero(
                (token_ids < 0) | (token_ids >= len(vocab.value))
            )
            tokens = vocab.value.take(np.delete(token_ids, unknown_idx))
            return pc.binary_join(
                to_list_array(tokens, offsets - np.searchsorted(unknown_idx, offsets)),
                separator,
            )

        return F.arrow_udf(decode_batch, "binary")(ids).cast("string")
