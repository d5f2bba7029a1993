from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import corpus, quality, queries
from stationlake.llm.calibration import Calibration, fit_calibration, logistic
from stationlake.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tests.llm.made_up import (
    sort_rows,
    make_documents,
    generate_text,
    with_clashing_columns,
)


def make_pages(spark, rows):
    df = spark.createDataFrame(list(rows), "page_id long, url string")
    return with_clashing_columns(df).withColumn("host", F.lit(1))


def test_longest_matching_rule_takes_precedence(spark):
    # The URLs are synthetic.
    cases = {
        "http://A.Example.NET/en/x?y#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
        "://org/fr/a://b\n": ("org", "/fr/a://b\n", "org/fr/", ALLOW),
        "x://É.example.com/de/"
        + "a"
        * 100_000: ("É.example.com", "/de/" + "a" * 100_000, "example.com/de/", BLOCK),
        "http://a.net?/": ("a.net", "", None),
        "http://a.net:80/": ("a.net:80", "/", None),
        "http://planet/": ("planet", "/", None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    classified_rows = classify_urls(
        make_pages(spark, rows), queries.URL_RULES
    ).collect()
    assert Counter(row.page_id for row in classified_rows) == Counter(
        page_id for page_id, _ in rows
    )
    for row in classified_rows:
        expected = cases[dict(rows)[row.page_id]]
        assert row[1 : 1 + len(expected)] == expected and row.verdict in (ALLOW, BLOCK)


def test_url_scores_match_reference_witten_bell_model(spark, corpus_dir):
    classified_df = queries.url_verdicts_query(spark, corpus_dir)
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()
    rows = classified_df.join(
        corpus.read(spark, corpus_dir, "pages"), "page_id"
    ).collect()

    def extract_ngrams(url: str) -> list[tuple[list[str], str]]:
        padded = f"\x02\x02\x02\x02{url.lower()}\x03"
        return [
            ([padded[i - size : i] for size in range(5)], padded[i])
            for i in range(4, len(padded))
        ]

    counts = defaultdict(Counter)
    for row in rows:
        for contexts, character in (
            extract_ngrams(row.url)
            if row.rule and zlib.crc32(row.url.lower().encode()) % 5
            else ()
        ):
            for context in contexts:
                counts[row.verdict, context][character] += 1

    def log_probability(verdict: str, contexts: list[str], character: str) -> float:
        probability = 1 / 256
        for char_counts in filter(
            None, (counts[verdict, context] for context in contexts)
        ):
            probability = (char_counts[character] + len(char_counts) * probability) / (
                char_counts.total() + len(char_counts)
            )
        return math.log(probability)

    for row in rows:
        log_ratios = [
            log_probability(BLOCK, *ngram) - log_probability(ALLOW, *ngram)
            for ngram in extract_ngrams(row.url)
        ]
        assert row.score == pytest.approx(np.mean(log_ratios), abs=1e-5)


def test_unmatched_urls_are_classified_by_similarity_to_matched_urls(spark):
    rng = random.Random(0)
    words = {
        BLOCK: ["casino", "pills", "xx-win", "free-cash"],
        ALLOW: ["library", "history", "garden", "recipes"],
    }
    hosts = [("bad.test", BLOCK), ("good.test", ALLOW)] * 150 + [
        ("new.test", BLOCK),
        ("new.test", ALLOW),
    ] * 40
    urls = [
        f"http://{host}/{'/'.join(rng.choices(words[label], k=3))}/{rng.randrange(999)}"
        for host, label in hosts
    ]
    classified_df = classify_urls(
        make_pages(spark, enumerate(urls)),
        [UrlRule(BLOCK, "bad.test"), UrlRule(ALLOW, "good.test")],
    )
    assert dict(classified_df.select("page_id", "verdict").collect()) == dict(
        enumerate(label for _, label in hosts)
    )


def test_unmatched_urls_are_allowed_without_examples_of_both_classes(spark):
    rows = [(1, "http://a.net/"), (2, "http://a.ne/")]
    classified_df = classify_urls(make_pages(spark, rows), [UrlRule(BLOCK, "net")])
    assert sort_rows(classified_df.select("page_id", "verdict")) == [
        (1, BLOCK),
        (2, ALLOW),
    ]
    assert classify_urls(make_pages(spark, []), []).collect() == []


def test_calibration_recovers_known_curve():
    scores = np.linspace(-3, 3, 61)
    positive_rates = logistic(2 * scores - 1)
    assert fit_calibration(
        np.column_stack([scores, 1e5 * positive_rates, 1e5 * (1 - positive_rates)])
    ) == pytest.approx((2, -1), abs=1e-3)
    assert fit_calibration([(0.3, 5, 0)]) == fit_calibration([]) == Calibration()


def test_quality_model_recall_on_held_out_documents(spark, corpus_dir):
    labels = corpus.read(spark, corpus_dir, "labels")
    scored_rows = (
        queries.quality_scores_query(spark, corpus_dir).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored_rows
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, 1 - F.col("quality")
    ).otherwise(F.col("quality"))
    corpus.read(spark, corpus_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    corpus.read(spark, corpus_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_model, flipped_model = (
        queries.train_quality_model(spark, data_dir)
        for data_dir in (corpus_dir, str(tmp_path))
    )
    assert (original_model.vectors == flipped_model.vectors).all()


def test_quality_model_handles_edge_cases(spark):
    def generate_corrupted_text(seed: object, num_words: int) -> str:
        """Generate deliberately corrupted text."""
        return generate_text(seed, num_words).replace(" ", "$$$ ")

    rows = [
        (
            doc_id,
            (
                generate_corrupted_text(doc_id, 60)
                if doc_id % 4 == 0
                else generate_text(doc_id, 60)
            ),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(204)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (999, 1),
    ]
    docs = make_documents(
        spark, [*rows, rows[0], (200, None), (201, ""), (None, "no id")]
    )
    model = quality.train(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    texts = [
        None,
        " ",
        generate_text("new", 80),
        generate_corrupted_text("new", 80),
        generate_text("start", 2000) + " " + generate_corrupted_text("end", 300_000),
    ]
    scores = (
        make_documents(spark, enumerate(texts)).select(model.score(spark)).collect()
    )
    null_score, blank_score, good_score, bad_score, mostly_bad_score = (
        row[0] for row in scores
    )
    assert null_score == blank_score == pytest.approx(0.75, abs=0.02)
    assert good_score > 0.9 and bad_score < 0.1 and mostly_bad_score < 0.1


def test_quality_model_handles_empty_training_set(spark):
    empty_df = make_documents(spark, [])
    model = quality.train(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert empty_df.select(model.score(spark)).collect() == []
    assert (
        make_documents(spark, [(1, "any text")]).select(model.score(spark)).first()[0]
        == 0.5
    )
