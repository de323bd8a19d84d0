"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. Each document
is represented by its mean feature embedding, which a softmax layer maps to a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from ductflow.llm.batches import as_text, iter_code_point_blocks, apply_batch_udf
from ductflow.llm.sampling import bounded_sample
from ductflow.operators.skew import with_shuffle_hint
from ductflow.sources.scratch import materialize_to_parquet

MIN_SCORE = 0.3

_MAX_NGRAM_LENGTH = 4
_NO_FEATURE = 0
_ERROR_TOLERANCE = 1e-3
# Odd multipliers that mix bits well: the 32-bit FNV prime, and 2 ** 32 over the golden ratio.
_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualitySettings:
    """Model size and training hyperparameters.

    Training uses at most ``max_examples`` untruncated labelled texts, up to ``max_bytes`` in total.
    """

    max_examples: int = 4000
    max_bytes: int = 16 << 20
    bucket_bits: int = 18
    dimensions: int = 8
    steps: int = 12_000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket and a softmax output layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        sums = np.zeros(len(texts))
        counts = np.zeros(len(texts))
        bucket_bits = len(self.embeddings).bit_length() - 1
        for code_points, starts, text_indices in iter_code_point_blocks(texts):
            features = _hash_features(code_points, bucket_bits)
            char_log_odds = self._log_odds.take(features).sum(axis=0)
            feature_counts = (features != _NO_FEATURE).sum(axis=0, dtype=np.uint8)
            np.add.at(
                sums, text_indices, np.add.reduceat(char_log_odds, starts, dtype=float)
            )
            np.add.at(
                counts,
                text_indices,
                np.add.reduceat(feature_counts, starts, dtype=float),
            )
        log_odds = sums / np.maximum(counts, 1) + self.bias[1] - self.bias[0]
        return ((1 + np.tanh(log_odds / 2)) / 2).round(9)

    @cached_property
    def _log_odds(self) -> np.ndarray:
        """Log odds per bucket, precomputed because averaging commutes with the output layer."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the classifier on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    Other labels, null ids and labels with no matching document are ignored. A document with several
    labels uses the lowest. With no training examples, the model scores every text 0.5.
    """
    texts = docs.select(col(id_col).alias("id"), as_text(text_col).alias("text"))
    valid_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(with_shuffle_hint(texts.select("id")), "id", "left_semi")
    )
    sampled_labels = broadcast(
        bounded_sample(valid_labels, "id", settings.max_examples)
    )
    sample = materialize_to_parquet(
        texts.join(sampled_labels, "id").withColumn("key", xxhash64("id", "text"))
    )
    sample = sample.filter(
        ~col("key").isin(_find_keys_over_budget(sample, settings.max_bytes))
    )
    examples = sample.dropDuplicates(["key"]).toArrow().sort_by("key")
    return fit_quality_model(
        examples["text"].to_pylist(), examples["label"].to_pylist(), settings
    )


def fit_quality_model(
    texts: Sequence[str],
    labels: Sequence[int],
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Minimise cross-entropy by stochastic gradient descent with linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((1 << settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, 2))
    output = output.astype(np.float32)
    bias = np.zeros(2, np.float32)
    features = [
        compute_feature_frequencies(text, settings.bucket_bits) for text in texts
    ]
    epochs = range(0, settings.steps, len(features)) if features else ()
    order = [index for _ in epochs for index in rng.permutation(len(features))]
    for step, index in enumerate(order):
        buckets, frequencies = features[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[index]] -= 1
        if abs(error[0]) < _ERROR_TOLERANCE:
            continue
        error *= settings.learning_rate * (1 - step / len(order))
        # Long texts dilute the gradient; rescale so the mean embedding's update ignores length.
        vectors -= np.outer(
            frequencies / (frequencies @ frequencies or 1), output @ error
        )
        embeddings[buckets] = vectors
        output -= np.outer(hidden, error) / (1 + hidden @ hidden)
        bias -= error
    return QualityModel(embeddings, output, bias)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed from each row's full text.

    Null, empty or blank text has no features, so its score depends only on the output bias.
    """
    return docs.withColumn("score", _predict_score(model, text_col))


def filter_high_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, with columns unchanged."""
    return docs.filter(_predict_score(model, text_col) >= min_score)


def compute_feature_frequencies(
    text: str, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of a text's features and their relative frequencies."""
    blocks = [
        _hash_features(chars, bucket_bits)
        for chars, _, _ in iter_code_point_blocks([text])
    ]
    features = np.concatenate([block[block != _NO_FEATURE] for block in blocks])
    buckets, counts = np.unique(features, return_counts=True)
    return buckets, (counts / max(len(features), 1)).astype(np.float32)


def _predict_score(model: QualityModel, text_col: str) -> Column:
    return apply_batch_udf(
        as_text(text_col), "score double", lambda texts: [model.score(texts)]
    )["score"]


def _find_keys_over_budget(sample: DataFrame, byte_budget: int) -> list[int]:
    """Fill ``byte_budget`` greedily in key order and return the keys that do not fit."""
    excluded_keys = []
    for key, size in sorted(
        sample.select("key", octet_length("text")).distinct().collect()
    ):
        if size <= byte_budget:
            byte_budget -= size
        else:
            excluded_keys.append(key)
    return excluded_keys


def _hash_features(code_points: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Return the hash bucket of the feature starting at each character, one row per feature type.

    The types are the word, its bigram with the previous word, and the n-grams of 3 or more
    characters within a word, including its two boundary characters.
    """
    in_word = code_points > ord(" ")
    code_points = np.maximum(code_points, ord(" "))
    hashes = np.zeros((_MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
    words = hashes[0]
    bigrams = hashes[1]
    ngrams = hashes[2:]

    rolling = code_points[:-1] * _STEP + code_points[1:]
    valid = np.ones(len(code_points) - 1, bool)
    for offset, row in enumerate(ngrams, start=2):
        rolling = rolling[:-1] * _STEP + code_points[offset:]
        valid = valid[:-1] & in_word[offset - 1 : -1]
        row[: len(rolling)] = _mix_hashes(rolling) * valid

    starts = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    if len(starts):
        words[starts] = word_hashes = _mix_hashes(
            np.add.reduceat(ngrams[0], starts, dtype=np.uint32)
        )
        # Hashing the difference maps all doubled words to one bucket, so repetition is learned once
        # rather than per word. Bigrams require exactly one space, so they never span two texts.
        bigrams[starts[1:]] = (
            _mix_hashes(np.diff(word_hashes) + _STEP) * in_word[starts[1:] - 1]
        )
    return hashes >> (32 - bucket_bits)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _SPREAD
    hashes ^= hashes >> 15
    hashes *= _SPREAD
    return hashes
