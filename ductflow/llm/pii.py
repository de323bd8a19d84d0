"""Detection and redaction of e-mail addresses, IP addresses, card numbers and phone numbers.

The same detectors run on both the raw and the deobfuscated text. Matches found only after
deobfuscation are mapped back to the source, so every span refers to the original characters.
All scans are linear in the text length, and no shuffle is required.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ductflow.llm.batches import as_text, apply_batch_udf, with_struct_fields
from ductflow.llm.deobfuscation import DIGIT_OR_INNER_DOT, NormalisedText

KINDS = ("email", "ip", "card", "phone")
SPANS_SCHEMA = (
    "pii_spans array<struct<kind string, start int, end int, disguised boolean>>"
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_OCTET = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TLD_SUFFIX = re.compile(r"\.[A-Za-z]{2,}+\Z")
_SITE_MENTION = re.compile(r"[A-Za-z]+\s+(?:at\s+|@)[A-Za-z0-9.-]+")


class Span(NamedTuple):
    """A PII match: its kind and code point offsets from ``start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_pii(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Add ``pii_spans`` with every :class:`Span` in the text, sorted by kind and then position.

    Null or empty text has no spans. Spans of different kinds may overlap, as may an obfuscated
    span and the plain span it extends. Rows are processed independently.
    """
    result = apply_batch_udf(
        as_text(text_col), SPANS_SCHEMA, lambda texts: [_find_spans_batch(texts)]
    )
    return with_struct_fields(docs, result, "pii_spans")


def redact_pii(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """Replace each PII match with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Nulls and texts without PII are unchanged.
    """

    def redact_batch(texts: Sequence[str]) -> list[list[str | None]]:
        pairs = zip(texts, _find_spans_batch(texts))
        return [
            [_redact_spans(text, spans) if spans else None for text, spans in pairs]
        ]

    redacted = apply_batch_udf(as_text(text_col), "text string", redact_batch)["text"]
    return docs.withColumn(text_col, coalesce(redacted, text_col))


def pii_spans(text: str) -> list[Span]:
    """Return the plain and obfuscated PII spans in ``text``."""
    spans = set(find_plain_spans(text))
    normalised = NormalisedText(text)
    for kind, start, end, _ in (
        find_plain_spans(normalised.text) if normalised.text != text else ()
    ):
        span = Span(kind, *normalised.source_span(start, end))
        is_false_positive = kind == "email" and (
            not _TLD_SUFFIX.search(normalised.text, start, end)
            or _SITE_MENTION.fullmatch(text, span.start, span.end)
        )
        if span not in spans and not is_false_positive:
            spans.add(span._replace(disguised=True))
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span))


def find_plain_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII kind that pass validation."""
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        if all(map(_OCTET.fullmatch, match[0].split("."))):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 13 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_spans_batch(texts: Sequence[str]) -> list[list[Span]]:
    """Find spans per text, prefiltering by regex since every match has a digit or an inner dot."""
    mask = pc.match_substring_regex(pa.array(texts, pa.string()), DIGIT_OR_INNER_DOT)
    return [
        pii_spans(text) if matched else []
        for text, matched in zip(texts, mask.to_pylist())
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Yield e-mail spans, scanning back from each domain to avoid quadratic time on long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(number: str) -> str:
    return re.sub("[^0-9]", "", number)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
