from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stationlake.llm import corpus, queries
from stationlake.llm.bpe import Codec


@pytest.fixture(scope="session")
def corpus_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(spark: SparkSession, corpus_dir: str) -> list[tuple[int, str]]:
    return sorted(
        map(
            tuple,
            corpus.read(spark, corpus_dir, "documents")
            .select("doc_id", "text")
            .collect(),
        )
    )


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(corpus.tokenizer_file(queries.BPE_FILE))


@pytest.fixture(scope="session")
def codec(spark: SparkSession) -> Codec:
    return Codec(spark, corpus.tokenizer_file(queries.BPE_FILE))
