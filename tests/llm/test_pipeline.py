from __future__ import annotations

import pytest

import corpus_pipeline
from stationlake.llm import corpus
from tests.llm.made_up import sort_rows, make_documents, replace_random_words


def test_each_stage_handles_edge_case_rows(spark, corpus_dir, corpus_texts, tokenizer):
    labels = dict(
        corpus.read(spark, corpus_dir, "labels").select("doc_id", "quality").collect()
    )
    clean_texts = [
        text
        for doc_id, text in corpus_texts
        if labels.get(doc_id) == 1 and not set(text) & set("0123456789")
    ]
    text_a, text_b, text_c = [text for text in clean_texts if len(text) > 3000][:3]
    # The corrupted text and the email address are synthetic.
    corrupted_text = text_a.upper().replace(" ", "!! ")
    pii_text = f"{text_c} jane.doe@example.com"
    rows = [
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (3, text_b),
        (4, replace_random_words(text_b, 1, 0)),
    ]
    rows += [(5, corrupted_text), (None, pii_text), (6, None), (7, "")]
    expected = {
        "quality": rows[:5] + rows[6:],
        "exact_dedup": [*rows[2:5], rows[6], rows[8]],
    }
    expected["near_dedup"] = [(2, text_a), (3, text_b), (7, ""), (None, pii_text)]
    expected["pii"] = [(2, text_a), (3, text_b), (7, ""), (None, f"{text_c} [EMAIL]")]

    docs = make_documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus.materialize(stage(spark, docs, corpus_dir), name)
        if name in expected:
            assert sort_rows(docs) == sort_rows(
                make_documents(spark, expected[name])
            ), name
    assert sort_rows(docs.groupBy("doc_id").sum("length")) == sort_rows(
        (doc_id, len(tokenizer.encode(text, add_special_tokens=False)) + 1)
        for doc_id, text in expected["pii"]
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_handles_empty_input(spark, corpus_dir, stage):
    assert (
        stage(
            spark, corpus.read(spark, corpus_dir, "documents").limit(0), corpus_dir
        ).collect()
        == []
    )


def test_full_pipeline_packs_distinct_texts_without_gaps(
    spark, corpus_dir, corpus_texts
):
    pieces = corpus_pipeline.run(spark, corpus_dir).drop("ids").collect()
    retained_ids = {piece.doc_id for piece in pieces}
    assert (
        len({text for doc_id, text in corpus_texts if doc_id in retained_ids})
        == len(retained_ids)
        > len(corpus_texts) / 2
    )
    assert max(
        2048 * piece.sequence_id + piece.offset + piece.length for piece in pieces
    ) == sum(piece.length for piece in pieces)
