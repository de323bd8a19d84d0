"""Tests for secret scanning: known formats against regexes, and Markov models on unseen tokens.

All keys and passwords in this file are synthetic test data.
"""

import hashlib
import random
import re
import string

import pytest

from ductflow.llm import secret_scan
from ductflow.llm.queries import leaked_secrets
from ductflow.llm.tables import read_table
from tests.llm.support import documents, get_executed_plan

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
NON_SECRET_NAMES = (
    "getElementsByTagName AbstractSingletonProxyFactoryBean MAXIMUM_RETRY_ATTEMPTS "
    "internationalization src/main/resources/templates x86_64-unknown-linux-gnu "
    "parse_iso8601_timestamp XMLHttpRequestUpload Donaudampfschifffahrtsgesellschaft "
    "quickly_jumping_foxes background-attachment -------------------- 2025-03-10T08-15-00"
).split()


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    docs_df = read_table(spark, corpus_dir, "documents")
    return secret_scan.train_secret_model(
        secret_scan.generate_labelled_samples(docs_df)
    )


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, model, texts) -> list[list]:
    scanned_df = secret_scan.find_secrets(
        documents(spark, enumerate(texts)).repartition(4), model
    )
    return [
        spans
        for _, spans in sorted(scanned_df.select("doc_id", "secret_spans").collect())
    ]


def test_known_formats_match_reference_regexes(spark, model):
    fragments = [*"=: \"'😀é\n", "Token", "secret=", "API_KEY: ", "paſſword=", "AKIA"]
    fragments += ["0123abcd", "ABCD123"] * 5
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += ["token=secret: abcdefghijklmnop", "token=0123456789abcdef 😀 " * 20_000]
    for text, spans in zip(texts, scan_texts(spark, model, texts)):
        assert [
            span for span in spans if span.kind != "random"
        ] == find_reference_spans(text)


def test_reports_full_assignment_without_duplicate_random_span(spark, model):
    texts = [
        '😀 Token = "0123456789abcdef"',
        "api_key: Zx9Qw3Er7Ty1Ui5Op2AsLk8Jh4Gf6Dm0",
    ]
    assert scan_texts(spark, model, texts) == [
        [("assign", 2, 27), ("hex", 11, 27)],
        [("assign", 0, 41)],
    ]


def test_flags_random_tokens_but_not_identifiers(spark, model):
    rng = random.Random(1)
    base62 = string.ascii_letters + string.digits
    alphabets = [base62, base62 + "+/", base62 + "-_", base62[26:]]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(50)
    ]
    actual = scan_texts(
        spark, model, [f"é😀 {token}, then" for token in keys + NON_SECRET_NAMES]
    )
    assert actual[: len(keys)].count([("random", 3, 35)]) >= 0.97 * len(keys)
    assert [
        name for name, spans in zip(NON_SECRET_NAMES, actual[len(keys) :]) if spans
    ] == []


def test_training_labels_determine_which_tokens_are_flagged(spark):
    samples = [
        ("ab" * 50, True),
        ("cd" * 50, False),
        (None, True),
        ("é", False),
        ("cd", None),
    ]
    samples = spark.createDataFrame(samples, "sample string, is_secret boolean")
    model = secret_scan.train_secret_model(samples)
    assert scan_texts(
        spark, model, ["ab" * 7 + "_" + "ab" * 7, "cd" * 7 + "_" + "cd" * 7]
    ) == [
        [("random", 0, 29)],
        [],
    ]


def test_report_matches_reference_regexes_without_python_udfs(
    spark, corpus_dir, corpus
):
    def build_expected_row(doc_id, text):
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    report_df = leaked_secrets(spark, corpus_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(report_df))
    assert sorted(report_df.collect()) == [
        build_expected_row(n, corpus[n]["text"]) for n in sorted(corpus)
    ]


def test_handles_edge_case_rows(awkward, model):
    assert any(
        secret_scan.train_secret_model(
            secret_scan.generate_labelled_samples(awkward)
        ).log_ratios
    )
    actual = secret_scan.find_secrets(awkward, model).select("secret_spans").collect()
    assert actual == [([],)] * awkward.count()


def test_untrained_model_detects_only_known_formats(spark, awkward):
    model = secret_scan.train_secret_model(
        secret_scan.generate_labelled_samples(awkward.limit(0))
    )
    assert secret_scan.find_secrets(awkward.limit(0), model).collect() == []
    assert scan_texts(spark, model, ["Zx9Qw3Er7Ty1Ui5Op2As " + "f" * 16]) == [
        [("hex", 21, 37)]
    ]
