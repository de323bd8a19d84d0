"""Tests for language identification: profile computation, held-out accuracy and edge cases."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from ductflow.llm import language
from ductflow.llm.queries import document_languages
from ductflow.llm.tables import read_table
from tests.llm.support import documents, get_executed_plan, make_prose


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return language.train_language_model(read_table(spark, corpus_dir, "documents"))


def test_profile_is_weighted_sum_of_trigram_vectors():
    def rotate_letter_vector(letter, shift):
        bits = np.unpackbits(language.letter_vector(letter, 64)).astype(int)
        return np.roll(1 - 2 * bits, 8 * shift)

    texts = ["The thé, the 3 Öfen!", "", make_prose(1, 900)]
    for text, profile in zip(texts, language.compute_text_profiles(texts, 64)):
        words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
        trigram_counts = Counter(
            word[i : i + 3] for word in words for i in range(len(word) - 2)
        )
        expected = np.zeros(64)
        for (a, b, c), count in trigram_counts.items():
            expected += (
                round(4 * math.sqrt(count))
                * rotate_letter_vector(a, 2)
                * rotate_letter_vector(b, 1)
                * rotate_letter_vector(c, 0)
            )
        assert profile.tolist() == expected.tolist()


def test_identifies_languages_of_held_out_documents(spark, corpus_dir, corpus):
    predictions = document_languages(spark, corpus_dir).collect()
    held_out_correct = [
        row.lang_pred == corpus[row.doc_id]["lang"]
        for row in predictions
        if row.held_out
    ]
    assert len(predictions) == len(corpus) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert len(held_out_correct) > len(corpus) / 4 and np.mean(held_out_correct) > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, corpus_dir, "documents")
    relabelled_docs = docs.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled_docs.repartition(7).write.parquet(str(tmp_path / "documents.parquet"))
    before, after = (
        document_languages(spark, data_dir) for data_dir in (corpus_dir, tmp_path)
    )
    assert sorted(before.collect()) == sorted(after.collect())


def test_handles_edge_case_rows(awkward, model):
    predictions = language.identify_languages(awkward, model).select(
        "doc_id", "lang_pred", "score"
    )
    predictions = predictions.collect()
    assert len(predictions) == awkward.count()
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {1, 2, 3, 4}
    assert {row.lang_pred for row in predictions if row.doc_id in (5, 6, 7, None)} == {
        "en"
    }
    assert language.train_language_model(awkward).languages == ("en",)


def test_long_text_is_not_truncated(model, corpus):
    german_text = " ".join(
        row["text"] for row in corpus.values() if row["lang"] == "de"
    )
    assert model.predict([make_prose(1, 100) + " " * 600_000 + german_text])[0] == [
        "de"
    ]


def test_breaks_ties_alphabetically(spark):
    identical_text_docs = documents(
        spark, [(1, "same words", "b"), (2, "same words", "a")]
    )
    assert language.train_language_model(identical_text_docs).predict(["same"])[0] == [
        "a"
    ]


def test_empty_model_predicts_undetermined_and_keeps_all_rows(awkward):
    model = language.train_language_model(awkward.limit(0))
    assert model.predict(["text"])[0] == ["und"]
    assert language.identify_languages(awkward.limit(0), model).count() == 0
    assert language.filter_known_languages(awkward, model).count() == awkward.count()


def test_filter_drops_unknown_scripts_with_single_udf_evaluation(spark, model):
    texts = [
        make_prose(1, 9),
        "Avec.",
        "Это совсем другой язык и другие буквы",
        "42",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    filtered_docs = language.filter_known_languages(docs, model)
    assert get_executed_plan(filtered_docs).count("ArrowEvalPython") == 1
    assert [row.doc_id for row in filtered_docs.collect()] == [0, 1]
    assert (
        language.filter_known_languages(docs.limit(1), model, languages=["fr"]).count()
        == 0
    )
