"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm import pii, queries
from stationlake.llm.boosting import fit_boosted_trees
from stationlake.llm.pii_examples import generate_synthetic_examples
from stationlake.llm.pii_formats import KINDS
from tests.llm.made_up import sort_rows, make_documents, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_strict_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if kind == "card":
            checksum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            return 14 <= len(digits) <= 19 and checksum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


@pytest.fixture(scope="module")
def detector(spark) -> pii.Detector:
    return pii.train(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts) -> list[str]:
    return [
        row[0]
        for row in make_documents(spark, enumerate(texts))
        .select(detector.redact())
        .collect()
    ]


def test_strict_spans_match_reference_patterns(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"..@@+- ()a_é🙂\n0",
        "12",
        "255",
        "256",
        "007",
        "1.2.3",
        "a@b.c",
        "4111111111111111",
        "+1 555 010 9999",
    ]
    texts = [
        None,
        "",
        "a@b.c+d@e.f",
        *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
    ]
    for doc_id, spans in (
        make_documents(spark, enumerate(texts))
        .select("doc_id", detector.find())
        .collect()
    ):
        assert [span[:3] for span in spans if span.strict] == find_strict_spans(
            texts[doc_id]
        )


def test_model_detects_pii_missed_by_strict_patterns(spark, detector):
    cases = {
        "write to ana.ruiz [at] example [dot] org today": "write to [EMAIL] today",
        "🙂 josé.núñez@example.com": "🙂 [EMAIL]",
        "ring (555) 010-4477, or 555-010-9921.": "ring [PHONE], or [PHONE].",
        "Phone: 5550104477": "Phone: [PHONE]",
        "from 2001:db8:85a3::7334 and 192[.]0[.]2[.]44": "from [IP] and [IP]",
        "paid 4111.1111.1111.1111 and 4111 1111 1111 1111 2027": "paid [CARD] and [CARD] 2027",
        "at +1 (843) 555-0172 192.0.2.218 then": "at [PHONE] [IP] then",
    }
    assert redact_texts(spark, detector, cases) == list(cases.values())


def test_non_pii_numbers_are_not_redacted(spark, detector):
    texts = [
        "order 555-010-9921 of 2024-03-01T10:15:30, version 4.0.1, at 1700000000000",
        "ISBN 9780306406157; pi is 3.1415926535; std::vector; 1 234 567 890 stars; 999.300.200.100",
        'checksum "0401e44b4045d5b7fc925af2d5b1396433e9ee50" in 1998 1999 2001 2002',
        "see /item/5550104477 or npm i left@latest (at) noon",
        generate_text("clean", 500),
    ]
    assert redact_texts(spark, detector, texts) == texts


def test_accuracy_on_unseen_examples(spark, detector):
    unseen_df = generate_synthetic_examples(spark, 14_000).subtract(
        generate_synthetic_examples(spark)
    )
    detected_spans = F.transform(
        detector.find(), lambda span: span.dropFields("strict")
    )
    model_spans = F.filter(detector.find(), lambda span: ~span.strict)
    is_correct = F.when(
        F.size("spans") > 0, F.arrays_overlap("spans", detected_spans)
    ).otherwise(F.size(model_spans) == 0)
    assert all(
        row[1] > 0.97
        for row in unseen_df.groupBy(F.size("spans"))
        .agg(F.avg(is_correct.cast("int")))
        .collect()
    )


def test_handles_long_runs_and_many_spans(spark, detector):
    cases = {
        text: text
        for text in ("7" * 300_000, "a" * 300_000 + " @", "+" + "1 " * 100_000)
    }
    cases |= {
        "a@" + "b." * 100_000 + "c": "[EMAIL]",
        "🙂 a@b.co " * 50_000: "🙂 [EMAIL] " * 50_000,
    }
    cases["1." * 1000 + "300"] = "[IP]." * 250 + "300"
    assert redact_texts(spark, detector, cases) == list(cases.values())


def test_redact_documents_preserves_rows_and_schema(spark, detector):
    def make_df(rows):
        return make_documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("long")
        )

    rows = [
        (1, "to 4111111111111111@example.com."),
        (1, "to 4111111111111111@example.com."),
        (None, None),
        (2, ""),
    ]
    assert sort_rows(pii.redact_documents(make_df(rows), detector)) == sort_rows(
        make_df([(1, "to [EMAIL].")] * 2 + rows[2:])
    )
    assert pii.redact_documents(make_df([]), detector).dtypes == make_df([]).dtypes


def test_untrained_detector_finds_only_strict_spans(spark):
    untrained_detector = pii.train(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained_detector, ["a@b.co (555) 010-4477"]) == [
        "[EMAIL] (555) 010-4477"
    ]


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(8, size=(400, 3))
    labels = ((features[:, 0] > 2) ^ (features[:, 1] > 5)).astype(int)
    trees = fit_boosted_trees(features, labels, 1 - labels)
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "f array<int>"
    )
    assert ((trees.margins(features) > 0) == labels).all()
    assert [
        row[0] for row in features_df.select(trees.margin(F.col("f"))).collect()
    ] == pytest.approx(trees.margins(features))


def test_query_matches_reference_patterns_without_python_udfs_or_shuffles(
    spark, corpus_dir, corpus_texts
):
    result_df = queries.personal_data_query(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    for row, (doc_id, text) in zip(
        sorted(result_df.collect()), corpus_texts, strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in find_strict_spans(text)]
        counts = [
            sum(span.startswith(kind) for span in expected_spans) for kind in KINDS
        ]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert set(expected_spans) <= set(row.spans.split(","))
