"""Greedy WordPiece token counting in linear time, without materialising the tokens.

The vocabulary is a trie with failure links, as in Song et al., "Fast WordPiece Tokenization" (2021). When a
node has no edge for the next character, its failure link points to the node for the suffix that remains after
popping the longest matching tokens. Only the number of popped tokens is stored, and counting never backtracks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from stationlake.llm.batches import apply_text_udf, split_words, segment_sums
from stationlake.llm.corpus import broadcast

CONTINUATION_PREFIX = "##"

_WORD_START, _WITHIN_WORD, _NOWHERE = 0, 1, -1
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


def load_wordpiece_vocabulary(sentencepiece_file: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece format. Single characters can both start and continue a word."""
    model = SentencePieceProcessor(model_file=sentencepiece_file)
    vocabulary = set()
    for piece_id in range(model.vocab_size()):
        piece = model.id_to_piece(piece_id)
        text = piece.removeprefix("▁")
        is_special = (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        )
        if text and "▁" not in text and not is_special:
            vocabulary |= (
                {text, CONTINUATION_PREFIX + text}
                if len(text) == 1
                else {CONTINUATION_PREFIX * (text == piece) + text}
            )
    return sorted(vocabulary)


class WordPieceAutomaton:
    """Counts the WordPiece tokens in a word. Continuation tokens are prefixed with ``##``."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = set()
        for token in filter(None, vocabulary):
            terminal_nodes.add(self._insert(_WORD_START, token))
            if token.startswith(CONTINUATION_PREFIX) and token != CONTINUATION_PREFIX:
                terminal_nodes.add(
                    self._insert(_WITHIN_WORD, token.removeprefix(CONTINUATION_PREFIX))
                )
        self.failure, self.popped = [_NOWHERE] * len(self.edges), [0] * len(self.edges)
        queue = deque([_WORD_START, _WITHIN_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                link = (
                    (_WITHIN_WORD, 1)
                    if node in terminal_nodes
                    else self._fail_over(parent, character)
                )
                self.failure[node], self.popped[node] = link
                queue.append(node)

    def _insert(self, node: int, text: str) -> int:
        for character in text:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _fail_over(self, node: int, character: str) -> tuple[int, int]:
        """Follow failure links to an edge for ``character``. Return its target node and the number of tokens popped."""
        popped = 0
        while self.failure[node] != _NOWHERE:
            node, popped = self.failure[node], popped + self.popped[node]
            if character in self.edges[node]:
                return self.edges[node][character], popped
        return _NOWHERE, 0

    def count(self, word: str) -> int:
        """Return the longest-match-first token count, or 0 if the word is out of vocabulary."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, num_tokens = _WORD_START, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                node, num_tokens = failure[node], num_tokens + popped[node]
                if node == _NOWHERE:
                    return 0
            node = next_node
        while node > _WITHIN_WORD:
            node, num_tokens = failure[node], num_tokens + popped[node]
        return num_tokens if node == _WITHIN_WORD else 0


def _count_batch_tokens(texts: pa.Array, automaton: WordPieceAutomaton) -> pa.Array:
    words = split_words(texts)
    num_tokens = np.fromiter(
        map(automaton.count, words.distinct.to_numpy(zero_copy_only=False)), np.int64
    )[words.codes]
    num_unknown = segment_sums((num_tokens == 0).astype(np.int64), words.bounds)
    return pa.StructArray.from_arrays(
        [
            np.diff(words.bounds),
            segment_sums(num_tokens, words.bounds) + num_unknown,
            num_unknown,
        ],
        _COUNT_COLUMNS,
    )


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. An out-of-vocabulary word counts as one unknown
    token. Null and blank texts have zero counts. Duplicate rows and null ids are processed like any other row.
    Other columns are ignored, and empty input returns no rows. Only the vocabulary is broadcast.
    """
    automaton = broadcast(docs.sparkSession, WordPieceAutomaton(vocabulary))
    return_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    counts = apply_text_udf(
        lambda texts: _count_batch_tokens(texts, automaton.value), return_schema, "text"
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
