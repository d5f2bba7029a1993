"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "id",
    "tag",
    "row",
    "rest",
    "node",
    "digest",
    "kept",
    "ids",
    "start",
    "score",
    "shared",
    "redacted",
    "a.b",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu ña öl".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: object) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    notes = F.create_map().cast("map<string, int>").alias("notes")
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS), notes
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame of IDs and texts, with extra columns that must not affect any operator."""
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)
    )


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as deterministically sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def reference_components(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum ID in each row's connected component. ``edges`` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
