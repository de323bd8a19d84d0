"""Tests for the quality classifier: held-out accuracy, training sample limits and edge cases."""

from pathlib import Path

import numpy as np
import pytest

from ductflow.llm import quality
from ductflow.llm.queries import quality_scores
from tests.llm.support import documents, make_prose, read_parquet_rows

FAST_SETTINGS = quality.QualitySettings(steps=400)


def make_repetitive_text(seed: int) -> str:
    """Generate synthetic low-quality text by repeating each word eight times."""
    return " ".join(word for word in make_prose(seed, 10).split() for _ in range(8))


@pytest.fixture(scope="module")
def model():
    texts = [make_prose(seed, 80) for seed in range(40)] + [
        make_repetitive_text(seed) for seed in range(20)
    ]
    return quality.fit_quality_model(texts, [1] * 40 + [0] * 20, FAST_SETTINGS)


def test_predicts_held_out_labels(spark, corpus_dir, corpus):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_parquet_rows(Path(corpus_dir, "labels.parquet"))
    }
    scored_rows = quality_scores(spark, corpus_dir).collect()
    assert len(scored_rows) == len(corpus)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.8)):
        class_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= min_recall


def test_score_matches_softmax_of_projected_mean_embedding(model):
    texts = [
        make_prose(99, 50),
        "",
        make_repetitive_text(99),
        "a",
        make_prose(98, 120_000),
        "é  é",
    ]
    for text, score in zip(texts, model.score(texts)):
        buckets, frequencies = quality.compute_feature_frequencies(
            text, FAST_SETTINGS.bucket_bits
        )
        exp_logits = np.exp(
            frequencies @ model.embeddings[buckets] @ model.output + model.bias
        )
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_detects_low_quality_in_unseen_words_and_at_end_of_long_text(model):
    texts = [make_prose(99, 80), "zyx " * 50, make_prose(1, 60_000) + " zyx" * 300_000]
    assert (model.score(texts) >= quality.MIN_SCORE).tolist() == [True, False, False]


def test_handles_edge_case_rows(spark, awkward):
    labels = [
        (1, 0),
        (2, None),
        (5, 1),
        (6, 1),
        (7, 1),
        (7, 1),
        (8, 0),
        (9, 7),
        (None, 1),
        (77, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    model = quality.train_quality_model(awkward, labels, FAST_SETTINGS)
    scored_rows = (
        quality.score_quality(awkward, model).select("doc_id", "score").collect()
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == awkward.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] == scores[3] and scores[8] < 0.3 < scores[5]
    assert quality.filter_high_quality(awkward, model).columns == awkward.columns


def test_scores_default_to_half_without_training_data(spark, awkward):
    labels_df = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    model = quality.train_quality_model(awkward.limit(0), labels_df)
    assert model.score(["", "text"]).tolist() == [0.5, 0.5]
    assert quality.score_quality(awkward.limit(0), model).count() == 0


@pytest.mark.parametrize("bound", [{"max_examples": 10}, {"max_bytes": 1000}])
def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(
        quality, "fit_quality_model", lambda texts, labels, settings: texts
    )
    docs_df = documents(spark, [(doc_id, f"{doc_id:100}") for doc_id in range(300)])
    labels_df = docs_df.selectExpr("doc_id", "1 AS quality")
    settings = quality.QualitySettings(**bound)
    sample = quality.train_quality_model(docs_df, labels_df, settings)
    assert len(sample) == 10
    assert sample == quality.train_quality_model(
        docs_df.repartition(5), labels_df, settings
    )
