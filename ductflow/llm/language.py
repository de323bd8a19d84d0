"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its letters'
vectors, each rotated by its position, and a text's profile is the sum of its trigrams' vectors. A
language's prototype is the sum of its documents' profiles. Each text is assigned the language whose
prototype has the highest cosine similarity.
"""

import hashlib
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, percentile, posexplode

from ductflow.llm.batches import (
    as_text,
    iter_code_point_blocks,
    apply_batch_udf,
    iter_bounded_batches,
    with_struct_fields,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 1000
# Unrelated profiles have a cosine within about 1 / sqrt(DIMENSIONS) = 0.022 of zero. Languages that
# share a script are correlated, so distinguishing them also requires calibrated thresholds.
MIN_SIMILARITY = 0.08
# Shorter texts skip the similarity check: a few rare words in a known language can fail it.
SHORT_TEXT_CHARS = 32

_TRIGRAM_BATCH_SIZE = 512
# Weights are integer-valued, so sums are exact and do not depend on how rows are batched.
_COUNT_SCALE = 4
_UNIT_LENGTH = 4096
# The threshold is half the 10th percentile score of comparable texts, so unusual texts still pass.
_LOW_QUANTILE = 0.1
_THRESHOLD_RATIO = 0.5
# With fewer examples, scores are inflated by each text's own contribution to the prototype.
_MIN_EXAMPLES = 20
_LENGTH_CLASSES = 32
# Under 128 distinct trigrams, one address or licence line makes a known language score as unknown.
_MIN_CHECKED_LENGTH_CLASS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language names in alphabetical order, with a unit-norm prototype for each.

    After calibration, ``cut_offs`` holds the minimum accepted score per language and length class.
    """

    languages: tuple[str, ...]
    prototypes: np.ndarray
    cut_offs: dict[str, np.ndarray] = field(default_factory=dict)

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        return self.assess(texts)[:2]

    def assess(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the results of :meth:`predict` plus each text's length class.

        The class increases each time the number of distinct trigrams doubles, so repetition and
        padding, which do not raise a score, do not raise its threshold either.
        """
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts), int),
            )
        profiles, trigram_counts = _compute_profiles_and_sizes(
            texts, self.prototypes.shape[1]
        )
        norms = np.linalg.norm(profiles, axis=1)
        similarities = (
            profiles @ self.prototypes.T / np.maximum(norms, 1)[:, None]
        ).round(9)
        nearest = zip(similarities.argmax(axis=1), norms)
        labels = [
            self.languages[index] if norm else UNDETERMINED for index, norm in nearest
        ]
        return labels, similarities.max(axis=1).clip(0, 1), np.frexp(trigram_counts)[1]

    def judge(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray, list[float]]:
        """Return the results of :meth:`predict` plus each text's threshold (0 if there is none)."""
        labels, scores, length_classes = self.assess(texts)
        thresholds = self.cut_offs
        return (
            labels,
            scores,
            [
                thresholds[lang][c] if lang in thresholds else 0.0
                for lang, c in zip(labels, length_classes)
            ],
        )


def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    dimensions: int = DIMENSIONS,
) -> LanguageModel:
    """Train one prototype per language in a single pass over ``docs``.

    Rows with no language label or no letters are ignored; duplicate rows count each time. Each task
    shuffles one vector per language. Raises ``ValueError`` for over ``MAX_LANGUAGES`` languages.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in iter_bounded_batches(batches, "text"):
            for lang, vector in _bundle_by_language(
                batch["text"], batch["lang"], dimensions
            ):
                sums[lang] += vector
        for lang, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [lang], "vector": [vector]})

    labelled_df = docs.select(
        col(lang_col).alias("lang"), as_text(text_col).alias("text")
    )
    totals = (
        labelled_df.filter("lang IS NOT NULL")
        .mapInArrow(aggregate_partition, "lang string, vector array<long>")
        .select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .limit(MAX_LANGUAGES * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    if totals.num_rows > MAX_LANGUAGES * dimensions:
        raise ValueError(f"{lang_col} holds more than {MAX_LANGUAGES} languages")
    sums = totals["total"].to_numpy().reshape(-1, dimensions).astype(float)
    languages = tuple(totals["lang"].unique().to_pylist())
    return LanguageModel(languages, sums / np.linalg.norm(sums, axis=1, keepdims=True))


def calibrate_language_model(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Calibrate thresholds by language and length class from all correctly classified ``docs``.

    Scores grow at most with the square root of length, so each length class also gives a lower
    bound for the others, covering classes with few or no texts. A language with too few examples
    gets no thresholds.
    """
    schema = "lang string, score double, length_class int"
    prediction = apply_batch_udf(as_text(text_col), schema, model.assess)
    # Round scores to limit the cardinality of the exact percentile's input.
    score_quantile = percentile(F.round("score", 3), _LOW_QUANTILE)
    class_stats_df = (
        docs.filter(col(lang_col).isNotNull())
        .select(col(lang_col).alias("label"), prediction.alias("found"))
        .select("label", "found.*")
        .filter("lang = label AND score > 0")
        .groupBy("lang", "length_class")
        .agg(score_quantile, F.count("*"))
    )
    thresholds = defaultdict(float)
    example_counts = Counter()
    for lang, length_class, score, count in class_stats_df.collect():
        halvings = (length_class - np.arange(_LENGTH_CLASSES)).clip(min=0)
        thresholds[lang] = np.maximum(
            thresholds[lang], _THRESHOLD_RATIO * score / 2 ** (halvings / 2)
        )
        thresholds[lang][:_MIN_CHECKED_LENGTH_CLASS] = 0
        example_counts[lang] += count
    valid_thresholds = {
        lang: thresholds[lang]
        for lang in example_counts
        if example_counts[lang] >= _MIN_EXAMPLES
    }
    return replace(model, cut_offs=valid_thresholds)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the full text's cosine similarity to that prototype.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties are broken alphabetically by language. Each row is classified independently.
    """
    return with_struct_fields(
        docs, _predict_language(model, text_col), "lang_pred", "score"
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: Sequence[str] | None = None,
    min_similarity: float = MIN_SIMILARITY,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose text matches one of ``languages`` (by default, any trained language).

    Texts with no letters are dropped. Very short texts only need their nearest language to be
    allowed. An empty model keeps every row. Only a calibrated model drops unseen languages written
    in a known script, and only for texts of about 30 words or more. A language closely related to
    a trained one can still pass.
    """
    if not model.languages:
        return docs
    schema = "lang_pred string, score double, cut_off double"
    prediction = apply_batch_udf(as_text(text_col), schema, model.judge)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    is_short = length(text_col) < SHORT_TEXT_CHARS
    meets_threshold = prediction["score"] >= greatest(
        prediction["cut_off"], lit(min_similarity)
    )
    return docs.filter(is_allowed & (meets_threshold | is_short))


def compute_text_profiles(texts: Sequence[str], dimensions: int) -> np.ndarray:
    """Return one profile per text, weighting trigrams by sqrt(frequency) to dampen repetition."""
    return _compute_profiles_and_sizes(texts, dimensions)[0]


def _compute_profiles_and_sizes(
    texts: Sequence[str], dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's profile and its distinct trigram count, summed over its segments."""
    profiles = np.zeros((len(texts), dimensions))
    trigram_counts = np.zeros(len(texts), np.int64)
    for code_points, starts, text_indices in iter_code_point_blocks(texts):
        trigrams = _Trigrams(code_points, starts, dimensions)
        segment_profiles = trigrams.bundle(
            trigrams.segment, trigrams.weight.astype(np.float32), len(starts)
        )
        np.add.at(profiles, text_indices, segment_profiles.astype(float))
        trigram_counts += np.bincount(
            text_indices[trigrams.segment], minlength=len(texts)
        )
    return profiles, trigram_counts


def letter_vector(letter: str, dimensions: int) -> np.ndarray:
    """Return a letter's random vector as packed bits. A set bit encodes -1, so XOR multiplies."""
    return np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8), np.uint8
    )


def _predict_language(model: LanguageModel, text_col: str) -> Column:
    return apply_batch_udf(
        as_text(text_col), "lang_pred string, score double", model.predict
    )


def _bundle_by_language(
    texts: Sequence[str], languages: Sequence[str], dimensions: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield partial prototypes, scaling the profiles of short and long texts to the same norm."""
    labels, label_indices = np.unique(np.array(languages, object), return_inverse=True)
    for code_points, starts, text_indices in iter_code_point_blocks(texts):
        trigrams = _Trigrams(code_points, starts, dimensions)
        norms = np.sqrt(np.bincount(trigrams.segment, trigrams.weight**2))
        weights = np.rint(_UNIT_LENGTH * trigrams.weight / norms[trigrams.segment])
        partial_sums = trigrams.bundle(
            label_indices[text_indices][trigrams.segment], weights, len(labels)
        )
        yield from zip(labels, partial_sums.astype(np.int64))


class _Trigrams:
    """A block's letter-centred trigrams, with one entry per distinct (trigram, segment) pair."""

    def __init__(self, code_points: np.ndarray, starts: np.ndarray, dimensions: int):
        unique_points = np.flatnonzero(np.bincount(code_points))
        characters = [chr(code_point) for code_point in unique_points]
        alphabet, inverse = np.unique(
            [_fold_case(c) for c in characters], return_inverse=True
        )
        alphabet_index = np.zeros(unique_points[-1] + 1, np.int64)
        is_letter = np.zeros(unique_points[-1] + 1, bool)
        alphabet_index[unique_points], is_letter[unique_points] = inverse, [
            c.isalpha() for c in characters
        ]

        alphabet_size = len(alphabet)
        letters = alphabet_index.take(code_points)
        keys = (
            (letters[:-2] * alphabet_size + letters[1:-1]) * alphabet_size + letters[2:]
        ) * len(starts)
        keys += np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(code_points))
        )[1:-1]
        keys, counts = np.unique(
            keys[is_letter.take(code_points[1:-1])], return_counts=True
        )
        trigram_ids, self.segment = np.divmod(keys, len(starts))
        self.weight = np.rint(_COUNT_SCALE * np.sqrt(counts))

        is_new = np.diff(trigram_ids, prepend=-1) > 0
        self._trigram = np.cumsum(is_new) - 1
        self._letters = np.stack(
            np.unravel_index(
                trigram_ids[is_new], (alphabet_size, alphabet_size, alphabet_size)
            )
        )
        vectors = np.stack([letter_vector(letter, dimensions) for letter in alphabet])
        self._rotated = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]
        self._dimensions = dimensions

    def bundle(
        self, row_indices: np.ndarray, weights: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Return the weighted sum of the entries' trigram vectors, grouped by ``row_indices``."""
        negative_sums = np.zeros((n_rows, self._dimensions), weights.dtype)
        for start in range(0, self._letters.shape[1], _TRIGRAM_BATCH_SIZE):
            left, middle, right = self._letters[:, start : start + _TRIGRAM_BATCH_SIZE]
            vectors = (
                self._rotated[0][left]
                ^ self._rotated[1][middle]
                ^ self._rotated[2][right]
            )
            entries = slice(
                *np.searchsorted(self._trigram, [start, start + len(vectors)])
            )
            flat_indices = (
                row_indices[entries] * len(vectors) + self._trigram[entries] - start
            )
            weight_matrix = np.bincount(
                flat_indices, weights[entries], n_rows * len(vectors)
            ).reshape(n_rows, -1)
            bits = np.unpackbits(vectors, axis=1)
            negative_sums += weight_matrix.astype(weights.dtype) @ bits.astype(
                weights.dtype
            )
        return np.bincount(row_indices, weights, n_rows)[:, None] - 2 * negative_sums


def _fold_case(character: str) -> str:
    """Lowercase a letter or combining mark; map any other character to a space."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
