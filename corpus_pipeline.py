"""Build packed training sequences from raw documents: quality filter, exact and near dedup, PII redaction, packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All stages except the last
preserve the columns of ``docs``. Empty input produces empty output.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from stationlake import session
from stationlake.llm import corpus, minhash, packing, pii, queries
from stationlake.llm.exact_dedup import DigestIndex
from stationlake.llm.pii_examples import generate_synthetic_examples


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, using a text-only classifier trained on the corpus labels.

    Null and blank texts are scored at the positive class prior, so they are kept when most examples are positive.
    """
    return docs.filter(
        queries.train_quality_model(spark, sf_dir).score(spark)
        >= queries.QUALITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id. Null text is treated as empty."""
    return DigestIndex(spark).drop_copies(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are never clustered."""
    return minhash.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    return pii.redact_documents(docs, pii.train(generate_synthetic_examples(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 2048-token sequences. Null or empty text yields only the end token."""
    return queries.boundary_records(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each result as Parquet for the next stage."""
    df = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = corpus.materialize(stage(spark, df, sf_dir), name)
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Write the training sequences of a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    packing.assemble_sequences(
        run(session.start("corpus_pipeline"), options.corpus)
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
