"""A fastText-style quality classifier using subword embeddings, based on Joulin et al., "Bag of Tricks for Efficient
Text Classification" (2016).

A word vector is the mean of the embeddings of the hashed word and its hashed character n-grams. A document vector
is the mean of its word vectors, and a softmax layer maps it to label probabilities. Averaging discards word order,
so a word that repeats the previous one is replaced with a special repeat token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    hash_strings,
    mix64,
    apply_text_udf,
    slice_by_size,
    concat_ranges,
    split_words,
    segment_sums,
    unpack_strings,
)
from stationlake.llm.corpus import ROW_KEY, broadcast, row_key, text_or_empty

MAX_EXAMPLES = 3_000
MAX_EXAMPLE_BYTES = 16 << 20

_BUCKETS = 1 << 18
_DIMENSIONS = 8
_NGRAM_SIZES = (2, 3, 4)
_REPEAT_TOKEN = "〃"
_BYTES_PER_STEP = 1 << 20


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    distinct, codes, offsets = split_words(texts)
    is_repeat = np.concatenate([[False], codes[1:] == codes[:-1], [False]])
    is_repeat[offsets] = False
    vocabulary = pa.concat_arrays([distinct, pa.array([_REPEAT_TOKEN], distinct.type)])
    return TokenizedTexts(
        vocabulary, np.where(is_repeat[: len(codes)], len(distinct), codes), offsets
    )


def _hash_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all word and n-gram features as a flat array, along with per-word offsets."""
    padded = pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    code_points = np.frombuffer(
        unpack_strings(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(padded).to_numpy()
    remaining = -concat_ranges(-lengths, lengths)
    buckets = np.full((len(code_points), 1 + len(_NGRAM_SIZES)), -1, np.int32)
    buckets[sizes_to_offsets(lengths)[:-1], 0] = hash_strings(words) % _BUCKETS
    hashes = np.zeros(len(code_points), np.uint64)
    for n in range(1, max(_NGRAM_SIZES) + 1):
        hashes = mix64(hashes + np.roll(code_points, 1 - n))
        if n in _NGRAM_SIZES:
            buckets[:, 1 + _NGRAM_SIZES.index(n)] = np.where(
                remaining >= n, (hashes % _BUCKETS).astype(np.int32), -1
            )
    return buckets[buckets >= 0], sizes_to_offsets(
        1 + sum(np.maximum(lengths - n + 1, 0) for n in _NGRAM_SIZES)
    )


def _bags_of_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their weights in the document vector."""
    for chunk in slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_STEP):
        words = _tokenize(texts[chunk])
        features, offsets = _hash_features(words.distinct)
        for start, end in pairwise(words.bounds):
            codes, counts = np.unique(words.codes[start:end], return_counts=True)
            sizes = offsets[codes + 1] - offsets[codes]
            buckets, inverse = np.unique(
                features[concat_ranges(offsets[codes], sizes)], return_inverse=True
            )
            yield buckets, np.bincount(
                inverse, np.repeat(counts / sizes / max(end - start, 1), sizes)
            ).astype("f4")


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """The learned embeddings and softmax layer, with a fixed total size of 8 MB."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to the new directory ``path``, to score later batches without labels."""
        weights = pa.table(
            {name: [values.ravel()] for name, values in vars(self).items()}
        )
        spark.createDataFrame(weights).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        weights = spark.read.parquet(path).select("vectors", "output", "bias").toArrow()
        vectors, output, bias = (
            column[0].values.to_numpy() for column in weights.columns
        )
        return cls(
            vectors.reshape(_BUCKETS, _DIMENSIONS),
            output.reshape(_DIMENSIONS, -1),
            bias,
        )

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability of label 1, computed from the full text alone and without a shuffle.

        A null or blank text gets the class prior of label 1 in the training examples.
        """
        # The output layer is linear, so it can be applied to each embedding before averaging.
        projected = broadcast(spark, (self.vectors @ self.output).T.copy())
        bias = self.bias

        def segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)

        def compute_word_logits(words: pa.Array) -> list[np.ndarray]:
            features, offsets = _hash_features(words)
            return [
                segment_means(scores[features], offsets) for scores in projected.value
            ]

        def predict_proba(texts: pa.Array) -> pa.Array:
            words = _tokenize(texts)
            chunks = slice_by_size(
                pc.binary_length(words.distinct).to_numpy(), _BYTES_PER_STEP
            )
            word_logits = np.hstack(
                [compute_word_logits(words.distinct[chunk]) for chunk in chunks]
            )
            logits = np.column_stack(
                [
                    segment_means(scores[words.codes], words.bounds)
                    for scores in word_logits
                ]
            )
            return pa.array(_softmax(logits + bias)[:, 1])

        return apply_text_udf(predict_proba, "double", F.make_valid_utf8(text))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    targets = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("target"))
    )
    doc_sizes = docs.select(
        "doc_id", *row_key(), F.octet_length(text_or_empty()).alias("size")
    ).distinct()
    sampled = (
        doc_sizes.filter(F.col("size") <= max_bytes)
        .join(targets, "doc_id")
        .orderBy("tag")
        .limit(max_examples)
    )
    capped = sampled.withColumn(
        "total", F.sum("size").over(Window.orderBy("tag"))
    ).filter(F.col("total") <= max_bytes)
    texts = docs.select(*row_key(), F.make_valid_utf8(text_or_empty()).alias("text"))
    examples = (
        texts.join(F.broadcast(capped), ROW_KEY)
        .select("tag", "text", "target")
        .distinct()
    )
    return examples.toArrow().sort_by("tag")


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    epochs: int = 4,
    learning_rate: float = 0.2,
) -> QualityModel:
    """Fit the model by stochastic gradient descent on the documents whose ``labels.quality`` is 0 or 1.

    Training uses at most ``max_examples`` untruncated texts and ``max_bytes`` in total. Texts are sampled by hash,
    so the model is independent of row order and partitioning. Null ids and labels are skipped, rows are
    deduplicated, and conflicting labels are averaged. Other columns are ignored. With no examples, every score
    is 0.5.
    """
    examples = _sample_examples(docs, labels, max_examples, max_bytes)
    soft_labels = examples["target"].to_numpy()
    bags = list(_bags_of_features(examples["text"].combine_chunks()))
    targets = np.column_stack([1 - soft_labels, soft_labels]).astype("f4")
    rng = np.random.default_rng(0)
    vectors = np.zeros((_BUCKETS, _DIMENSIONS), "f4")
    output = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, 2)).astype("f4")
    bias = np.log(targets.sum(axis=0) + 1)
    indices = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for rate, i in zip(
        np.linspace(learning_rate, 0, len(indices), endpoint=False).tolist(),
        indices,
        strict=True,
    ):
        buckets, weights = bags[i]
        embeddings = vectors.take(buckets, axis=0)
        hidden = weights @ embeddings
        error = _softmax(hidden @ output + bias) - targets[i]
        # Divide by the squared norm so that the update to the document vector is independent of document length.
        vectors[buckets] = embeddings - np.outer(
            weights / (weights @ weights), rate * output @ error
        )
        output -= rate * np.outer(hidden, error)
    return QualityModel(vectors, output, bias)
