"""Tests for PII detection: plain spans against reference regexes, and obfuscated span offsets.

All addresses and numbers in this file are synthetic test data.
"""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ductflow.llm import pii
from ductflow.llm.queries import personal_data
from tests.llm.support import (
    documents,
    get_executed_plan,
    make_prose,
    with_conflicting_columns,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ (é😀7a​",
    "255.",
    "256.",
    "007.",
    "b.c",
    "4111 1111",
    "11111111",
    " dot ",
]
WORDS = [" one", " at ", "İ", "ſix", "O", "l", " double ", " trİple ", "com"]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS + WORDS), max_size=30)

OBFUSCATED_PII = [
    ("email", "jo.doe [at] mail [dot] example [dot] com"),
    ("email", "jo dot doe at example dot org"),
    ("email", "JO AT EXAMPLE DOT COM"),
    ("email", "jo.78 at mail3.example.com"),
    ("email", "jo(at)example(.)zz"),
    ("email", "j​о＠ехаmple．com"),
    ("email", "jo  at  example  dot  com"),
    ("email", "jo\nat example dot\nxyz"),
    ("email", "jo/at/example/dot/com"),
    ("email", "jo.doe @example.com"),
    ("email", "jo@ example.com"),
    ("email", "jo@example .com"),
    ("email", "jo (at) example. com"),
    ("ip", "l92.O.2.17"),
    ("card", "4111 llll 1111 11I1"),
    ("card", "4111.1111.1111.1111"),
    ("card", "4111 - 1111 - 1111 - 1111"),
    ("card", "3782  822463  10005"),
    ("phone", "+49 ЗО 555 O12З"),
    ("phone", "+1 415 triple five oh one double 2"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "١٩٢.٠.٢.١٧"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "４１１１\xa0１１１１\xa0𝟏𝟏𝟏𝟏\xa0１１１１"),
    ("phone", "plus vier neun drei null fünf fünf fünf null eins zwei drei"),
    ("phone", "+1 (five five five) 555–0123"),
    ("phone", "+trois trois un six six six zéro un deux trois"),
]
NON_PII_TEXTS = [
    "Look at the point where one or two lines meet at example.com today.",
    "We met at 10.30. Un 4111111111111112 uno, at noon. Com on.",
    "Это обычный текст, version 3.11 at 5.50 each",
    "Follow us @example.com, or look at\nexample.org at the dot product.",
    "Scores: +1 2345 678 lol, +12 345 o 678, and I 1.22.33. I double one of 1999/2000/2001/2002.",
]


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return {
            "email": True,
            "ip": kind == "ip"
            and all(int(octet) <= 255 for octet in candidate.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    matches = (
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(deadline=None, max_examples=1000)
@given(TRICKY_TEXTS.map("".join))
def test_plain_spans_match_reference_regexes(text):
    spans = pii.pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


def test_obfuscated_spans_use_original_text_offsets(spark):
    prefix = "😀 ﬁrst​ words: "
    texts = [
        f"{prefix}{obfuscated} and more" for _, obfuscated in OBFUSCATED_PII
    ] + NON_PII_TEXTS
    actual = (
        pii.find_pii(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    expected = [
        [(kind, len(prefix), len(prefix + text), True)] for kind, text in OBFUSCATED_PII
    ]
    assert [row.pii_spans for row in actual] == expected + [[]] * len(NON_PII_TEXTS)


def test_report_matches_reference_regexes_without_extra_spans(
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

    report_df = personal_data(spark, corpus_dir)
    assert get_executed_plan(report_df).count("compute_batches") == 1
    assert sorted(report_df.collect()) == [
        build_expected_row(n, corpus[n]["text"]) for n in sorted(corpus)
    ]


def test_redaction_merges_overlapping_spans_and_covers_long_text(spark):
    long_text = make_prose(1, 150_000)
    texts = [
        "Ask jo dot doe@example.com or +1 192.0.2.177.",
        f"{long_text} 4111-1111-1111-1111",
    ]
    redacted_df = pii.redact_pii(
        with_conflicting_columns(documents(spark, enumerate(texts)))
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        "Ask [EMAIL] or [PHONE].",
        f"{long_text} [CARD]",
    ]


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "0.",
        "1 ",
        "+1(",
        "a@",
        "@a.",
        " at a.",
        "one ",
        "a-at-",
        "1l ",
        "1234.",
    ],
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    assert all(
        span.end <= 100_000 * len(unit) for span in pii.pii_spans(unit * 100_000)
    )


def test_edge_case_rows_are_unchanged(awkward):
    assert pii.redact_pii(awkward).collect() == awkward.collect()
    assert [row.pii_spans for row in pii.find_pii(awkward).collect()] == [
        []
    ] * awkward.count()
    assert pii.find_pii(awkward.limit(0)).collect() == []


@pytest.mark.parametrize(
    "address",
    [
        "ann&#64;example.org",
        "&#97;nn&#x40;example.or&#103;",
        "ann&commat;example&period;org",
        "ann%40example%2Eorg",
        "a n n @ e x a m p l e . o r g",
        "ann  [at]  example  [dot]  org",
        "ann\n[at]\nexample.org",
        "ann AT example DOT se",
    ],
)
def test_escaped_and_spaced_emails_are_fully_redacted(spark, address):
    docs_df = documents(
        spark, [(1, f"Write to {address}, please."), (2, "50%40 &#0; a @ b AT home")]
    )
    texts = [row.text for row in pii.redact_pii(docs_df).orderBy("doc_id").collect()]
    assert texts == ["Write to [EMAIL], please.", "50%40 &#0; a @ b AT home"]
