"""Detect credentials in text using only built-in Spark functions.

Three regex rules match known secret formats. Every other long token is scored under two
character-level Markov models, one for random strings and one for ordinary identifiers, and is
reported when the log-likelihood ratio favours the random model. The scan is a single per-row
expression and needs no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    initcap,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    zeroifnull,
    zip_with,
)

from ductflow.llm.arrays import array_literal, let, cumulative_sums
from ductflow.llm.batches import as_text
from ductflow.llm.sampling import bounded_sample
from ductflow.operators.skew import get_shuffle_partitions


class Rule(NamedTuple):
    """A regex rule whose capture ``group`` holds a secret of at least ``min_length`` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", "[0-9a-f]{16,}", 0, 16),
)
RANDOM_TOKEN_RULE = Rule("random", "[A-Za-z0-9+/_-]{16,}={0,2}", 0, 16)
KINDS = tuple(rule.kind for rule in (*RULES, RANDOM_TOKEN_RULE))

# Words that are common in source code identifiers, regardless of the corpus language.
CODE_WORDS = """
    abstract access account application array backup block buffer builder cache callback check
    class client column config connection context controller count create customer database default
    delete display document element encoding error exception factory field file format function get
    handler header http image index input item java json key layout length library list local
    manager mapping max message method module network number object offset option output package
    parser payment policy pool process profile provider proxy public query queue request response
    result retry schema service session settings size source status string sync system table thread
    timeout type update user utf8 utils v2 value version view window worker x86 zone 2024
""".split()

_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+=",
    "/",
    "_",
    "-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_CLASS_SMOOTHING_WEIGHT = 0.3


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (secret vs. non-secret) for each character transition."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return a ``RANDOM_TOKEN_RULE`` token's log-likelihood ratio; positive means random."""
        states = transform(
            split(token, ""), lambda ch: position(ch, lit(_ALPHABET)) - 1
        )
        initial = struct(lit(0.0).alias("total"), lit(-1).alias("state"))

        def sum_log_ratios(table: Column) -> Column:
            def add_transition(acc: Column, state: Column) -> Column:
                ratio = zeroifnull(get(table, acc["state"] * len(_ALPHABET) + state))
                return struct(
                    (acc["total"] + ratio).alias("total"), state.alias("state")
                )

            return aggregate(states, initial, add_transition)["total"]

        return let(array_literal(self.log_ratios, "double"), sum_log_ratios)


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train a model from the character transitions in ``sample``, labelled by ``is_secret``.

    Rows with nulls and characters outside the token alphabet are ignored. At most 2 * 67 * 67
    counts are collected to the driver. If either label has no samples, every token scores zero.
    """
    bigrams = regexp_extract_all("sample", lit(f"(?=([{_ALPHABET}]{{2}}))"), 1)
    transitions = samples.select("is_secret", explode(bigrams).alias("pair")).dropna()
    counts = {True: Counter(), False: Counter()}
    for is_secret, bigram, count in (
        transitions.groupBy("is_secret", "pair").count().collect()
    ):
        counts[is_secret][bigram] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * len(_ALPHABET) ** 2)
    probs = zip(
        _estimate_transition_probabilities(counts[True]),
        _estimate_transition_probabilities(counts[False]),
    )
    ratios = [
        round(math.log(p_secret / p_non_secret), 4) for p_secret, p_non_secret in probs
    ]
    # Separator lines and placeholders repeat one character, so repeats must not raise the score.
    for diagonal_index in range(0, len(ratios), len(_ALPHABET) + 1):
        ratios[diagonal_index] = min(ratios[diagonal_index], 0.0)
    return SecretModel(tuple(ratios))


def generate_labelled_samples(
    docs: DataFrame,
    *,
    max_documents: int = 300,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Generate synthetic training samples from at most ``max_documents`` whole documents.

    Use this when no labelled data is available. Negative samples combine document words with
    ``CODE_WORDS`` in common identifier and path styles. Positive samples are hashes of the same
    document words in common key encodings.
    """
    sampled_ids = broadcast(bounded_sample(docs.select(id_col), id_col, max_documents))
    words = regexp_extract_all(lower(as_text(text_col)), lit("[a-z]{2,}"), 0)
    vocabulary = (
        docs.join(sampled_ids, id_col, "left_semi")
        .select(explode(words).alias("word"))
        .distinct()
        .repartition(get_shuffle_partitions(docs.sparkSession), "word")
    )

    def pick(options: Column, salt: int) -> Column:
        return get(options, pmod(F.hash("word", lit(salt)), size(options)))

    code_words = split(lit(" ".join(CODE_WORDS)), " ")
    parts = [pick(code_words, 1), col("word"), pick(code_words, 2)]
    identifiers = array(
        *(concat_ws(separator, *parts) for separator in ("", "_", "-", "/")),
        upper(concat_ws("_", *parts)),
        concat(parts[0], *map(initcap, parts[1:])),
        concat(*map(initcap, parts)),
    )
    digest = sha2("word", 256)
    base64 = F.base64(unhex(digest))
    base62 = translate(base64, "+/=", "")
    url_safe = translate(base64, "+/=", "-_")
    keys = array(
        base64, url_safe, base62, upper(base62), lower(base62), digest.substr(1, 32)
    )
    samples = stack(lit(2), pick(identifiers, 3), lit(False), pick(keys, 4), lit(True))
    return vocabulary.select(samples.alias("sample", "is_secret"))


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    min_evidence: float = 8.0,
    min_evidence_per_char: float = 0.25,
    text_col: str = "text",
) -> DataFrame:
    """Add ``secret_spans``, an array of (``kind``, ``start``, ``end``) sorted by start, then kind.

    Offsets are in code points. Each rule reports its leftmost non-overlapping matches in full, so
    an assignment span starts at its keyword. A match whose secret is too short is dropped and not
    rescanned. A token that meets both the total and per-character score thresholds is reported as
    ``random`` unless a rule already captured it as a secret. Null or empty text has no spans, and
    rows are scanned independently.
    """

    def looks_random(token: Column) -> Column:
        threshold = greatest(lit(min_evidence), min_evidence_per_char * F.length(token))
        return model.evidence(token) >= threshold

    def deduplicate_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            prev = get(spans, index - 1)
            covered = (prev["secret_start"] == span["secret_start"]) & (
                prev["end"] >= span["end"]
            )
            return (span["kind"] != RANDOM_TOKEN_RULE.kind) | ~coalesce(
                covered, lit(False)
            )

        return F.filter(spans, should_keep)

    def scan(text: Column) -> Column:
        by_rule = [_find_rule_spans(text, rule, lambda _: lit(True)) for rule in RULES]
        return sort_array(
            concat(*by_rule, _find_rule_spans(text, RANDOM_TOKEN_RULE, looks_random))
        )

    def select_fields(spans: Column, *names: str) -> Column:
        return transform(spans, lambda span: struct(*(span[n].alias(n) for n in names)))

    spans = let(let(as_text(text_col), scan), deduplicate_spans)
    sorted_spans = sort_array(select_fields(spans, "start", "rank", "end", "kind"))
    return docs.withColumn(
        "secret_spans", select_fields(sorted_spans, "kind", "start", "end")
    )


def _find_rule_spans(
    text: Column, rule: Rule, is_secret: Callable[[Column], Column]
) -> Column:
    """Return the spans of ``rule`` matches whose secret is long enough and passes ``is_secret``.

    Spark does not return match offsets, so they are cumulative sums of match and gap lengths.
    """
    pattern = lit(rule.pattern)

    def get_secret_length(secret: Column) -> Column:
        return when(
            (F.length(secret) >= rule.min_length) & is_secret(secret), F.length(secret)
        )

    def build_span(length: Column, match: Column) -> Column:
        rank = lit(KINDS.index(rule.kind)).alias("rank")
        kind = lit(rule.kind).alias("kind")
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        span = struct(
            (match["end"] - length).alias("secret_start"), rank, end, kind, start
        )
        return when(length.isNotNull(), span)

    def to_offset_range(match: Column, end: Column) -> Column:
        return struct((end - F.length(match)).alias("start"), end.alias("end"))

    def compute_offsets(matches: Column) -> Column:
        gaps = split(text, pattern)
        strides = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return zip_with(matches, cumulative_sums(strides), to_offset_range)

    def build_spans(lengths: Column) -> Column:
        matches = let(regexp_extract_all(text, pattern, 0), compute_offsets)
        spans = array_compact(zip_with(lengths, matches, build_span))
        return when(array_max(lengths).isNotNull(), spans).otherwise(array())

    secrets = regexp_extract_all(text, pattern, rule.group)
    return let(transform(secrets, get_secret_length), build_spans)


def _estimate_transition_probabilities(counts: Counter) -> list[float]:
    """Estimate the probability of each character given the previous one.

    Estimates are smoothed with character-class transitions, such as lowercase to uppercase, so
    bigrams missing from the training data still get a reasonable probability.
    """
    char_to_class = {
        char: char_class for char_class in _CHAR_CLASSES for char in char_class
    }
    char_totals = Counter()
    class_pairs = Counter()
    class_totals = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_pairs[char_to_class[first], char_to_class[second]] += count
        class_totals[char_to_class[first]] += count

    def estimate_probability(first: str, second: str) -> float:
        src = char_to_class[first]
        dst = char_to_class[second]
        alpha = 1 + class_totals[src] / 200
        p_class = (class_pairs[src, dst] + alpha) / (
            class_totals[src] + alpha * len(_CHAR_CLASSES)
        )
        p_class /= len(dst)
        p_bigram = (counts[first + second] + p_class) / (char_totals[first] + 1)
        return (
            _CLASS_SMOOTHING_WEIGHT * p_class + (1 - _CLASS_SMOOTHING_WEIGHT) * p_bigram
        )

    return [
        estimate_probability(first, second)
        for first in _ALPHABET
        for second in _ALPHABET
    ]
