"""Test that models make the same predictions after a save/load round trip."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from stationlake.llm import pii, quality
from stationlake.llm.pii_examples import generate_synthetic_examples
from tests.llm.made_up import make_documents, generate_text


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    # Every second text is deliberately corrupted.
    docs = make_documents(
        spark,
        [
            (
                doc_id,
                generate_text(doc_id, 60).replace(" ", " " if doc_id % 2 else "$$$ "),
            )
            for doc_id in range(40)
        ],
    )
    model = quality.train(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality"))
    path = str(tmp_path / "model")
    model.save(spark, path)
    scores = docs.select(
        model.score(spark), quality.QualityModel.load(spark, path).score(spark)
    ).collect()
    assert len(set(scores)) > 1 and all(before == after for before, after in scores)


def test_detector_round_trip_preserves_redaction_and_save_does_not_overwrite(
    spark, tmp_path
):
    detector = pii.train(generate_synthetic_examples(spark))
    path = str(tmp_path / "detector")
    detector.save(spark, path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        detector.save(spark, path)
    loaded_detector = pii.Detector.load(spark, path)
    assert loaded_detector == detector
    # The phone number is synthetic. It has no country code, so only the boosted trees detect it.
    assert (
        make_documents(spark, [(1, "call (202) 555-0147.")])
        .select(loaded_detector.redact())
        .first()[0]
        == "call [PHONE]."
    )
