"""Queries that run each operator on a full table in a corpus directory, reducing large outputs to digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm import (
    corpus,
    embedding_dedup,
    minhash,
    packing,
    pii,
    quality,
    repeats,
    token_counts,
    url_filter,
)
from stationlake.llm.bpe import Codec
from stationlake.llm.exact_dedup import DigestIndex
from stationlake.llm.pii_examples import generate_synthetic_examples
from stationlake.llm.pii_formats import KINDS
from stationlake.llm.url_filter import ALLOW, BLOCK, UrlRule

BPE_FILE = "word_bpe_49k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _is_held_out() -> Column:
    """Flag the 25% of document ids whose labels are held out from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = corpus.read(spark, data_dir, "labels").filter(~_is_held_out())
    return quality.train(corpus.read(spark, data_dir, "documents"), labels)


def boundary_records(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences and return each chunk with its token ids and their checksum."""
    chunks = packing.pack(
        docs, Codec(docs.sparkSession, corpus.tokenizer_file(BPE_FILE))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that occur earlier in the corpus and summarise the result per document."""
    return repeats.remove_repeats(
        corpus.read(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    docs = corpus.read(spark, data_dir, "documents")
    return (
        DigestIndex(spark)
        .add(docs)
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )


def packed_pieces_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in the packed 2048-token sequences."""
    return boundary_records(corpus.read(spark, data_dir, "documents")).drop("ids")


def near_copies_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a Jaccard similarity threshold of 0.8."""
    return minhash.near_duplicates(
        corpus.read(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def url_verdicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked."""
    return url_filter.classify_urls(corpus.read(spark, data_dir, "pages"), URL_RULES)


def bpe_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document, returning its token count and digests of the ids and decoded text."""
    docs = corpus.read(spark, data_dir, "documents")
    codec = Codec(spark, corpus.tokenizer_file(BPE_FILE))
    return docs.select("doc_id", codec.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def quality_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = corpus.read(spark, data_dir, "documents")
    model = train_quality_model(spark, data_dir)
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), model.score(spark).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and WordPiece tokens in each document."""
    vocabulary = token_counts.load_wordpiece_vocabulary(
        corpus.tokenizer_file(WORD_PIECE_FILE)
    )
    return token_counts.count_tokens(
        corpus.read(spark, data_dir, "documents"), vocabulary
    )


def personal_data_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the strict spans, plus a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_strict_spans(kind: str) -> Column:
        return (
            F.size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = corpus.read(spark, data_dir, "documents")
    strict_spans = F.filter("found", lambda span: span.strict)
    return docs.select(
        "doc_id", pii.train(generate_synthetic_examples(spark)).find().alias("found")
    ).select(
        "doc_id",
        *map(count_strict_spans, KINDS),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def near_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return embedding_dedup.near_duplicate_vectors(
        corpus.read(spark, data_dir, "embeddings"), threshold=0.95
    )
