"""Transducers that reverse common identifier obfuscations while tracking character offsets.

Each transducer reads a text and yields edits in offset order. Transducers run sequentially, and a
span of the normalised text can be mapped back through the edits to its source span.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from html import unescape
from typing import NamedTuple
from urllib.parse import unquote

# The names of the digits 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero|oh one two three four five six seven eight nine",
    "null eins zwei|zwo drei vier fünf|fuenf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
# Digit names that are usually ordinary words; converted only alongside unambiguous digit names.
AMBIGUOUS_DIGIT_NAMES = ("oh", "un", "uno")
REPEAT_NAMES = {"double": 2, "triple": 3}
DOT_NAMES = "dot|punkt|point|punto"
AT_NAMES = "at|arobase|arroba"
# Common top-level domains, excluding those that are also frequent words.
KNOWN_TLDS = (
    "com|org|net|edu|gov|mil|int|info|biz|io|co|dev|app|eu|uk|us|ca|au|de|fr|es|nl|ch|dk|ru|cn|jp"
    "|br|pl|pt|fi|cz|mx|nz|za|kr|tv|ai|xyz|example|test|invalid"
)
# Maps Cyrillic, Greek and punctuation homoglyphs to their ASCII equivalents.
HOMOGLYPH_MAP = str.maketrans(
    "авсԁеһіјкӏмнорԛѕтԝхуАВСЕНІЈКМОРЅТХУαειικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧıɡ‐‒–—−。·",
    "abcdehijklmhopqstwxyABCEHIJKMOPSTXYaeiikvoptuxABEZHIKMNOPTYXig-----..",
)
# Maps Latin and Cyrillic letters to the digits they resemble.
DIGIT_HOMOGLYPHS = dict(zip("OoIlЗзб", "0011336"))

_UNUSUAL_CHAR = r"[^\x00-\x7f\xc0-\xff]"
_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|commat|period|plus);|%(?:40|2[BEbe])"
)
_SPACED_OUT = re.compile(r"(?<!\S)\S(?: \S(?![\w@]))++")
_BRACKETED = r"\s{0,3}[\[({<] ?(?:%s) ?[\])}>]\s{0,3}"
_BARE = r"\s{1,3}(?:%s)\s{1,3}"
_KNOWN_TLD = rf"(?:{KNOWN_TLDS})(?![\w@-])"
_OBFUSCATED_DOT = re.compile(
    rf"(?<=[a-z0-9])(?:{_BRACKETED % f'{DOT_NAMES}|[.]'}|{_BARE % DOT_NAMES}| [.] "
    r"|([_*/-])dot\1)(?=[a-z0-9])",
    re.IGNORECASE,
)
_OBFUSCATED_AT = re.compile(
    rf"(?<=[a-z0-9])(?:{_BRACKETED % f'{AT_NAMES}|@'}| @ |(?-i:(?<=[a-z0-9]) AT (?=[a-z]))"
    rf"|(?:{_BARE % AT_NAMES}|([_*/-])at\1| @|@ )"
    rf"(?=(?:[a-z0-9-]{{1,63}}+\.){{1,8}}{_KNOWN_TLD}))",
    re.IGNORECASE,
)
_DETACHED_TLD = re.compile(rf"@[A-Za-z0-9-]++( \.|\. ){_KNOWN_TLD}")
_REPEATED_DIGIT = re.compile(
    rf"\b({'|'.join(REPEAT_NAMES)})[ -]({DIGIT_NAMES[0].replace(' ', '|')}|[0-9])\b",
    re.IGNORECASE | re.ASCII,
)
_DIGIT_LIKE = "".join(DIGIT_HOMOGLYPHS)
_LETTER_BY_DIGIT = re.compile(rf"[0-9](?:[ .-]?[{_DIGIT_LIKE}]|(?<=[{_DIGIT_LIKE}].))")
_DIGIT_GROUP = re.compile(rf"\b[0-9{_DIGIT_LIKE}]++\b")
_DIGIT_GROUPS = re.compile(rf"(?:{_DIGIT_GROUP.pattern}[ ().-]{{0,2}})++")
# Minimum count of actual digits in a number. Shorter letter groups may be words ("I", "lol").
_MIN_EVIDENCE_LENGTH = 4
_CARD_GROUPS = re.compile(
    r"[0-9](?<![0-9]{2})[0-9]{3}([ ._*/-]{1,3}+)(?:[0-9]{4,6}+\1){1,3}[0-9]"
)
_UNAMBIGUOUS_DIGIT_NAMES = "|".join(
    name
    for name in re.split("[ |]", " ".join(DIGIT_NAMES))
    if name not in AMBIGUOUS_DIGIT_NAMES
)
# Matches any text that could contain a digit, or a dot inside a word, after normalisation.
DIGIT_OR_INNER_DOT = (
    rf"[0-9]|{_UNUSUAL_CHAR}|&period;|\.\S|[ \[({{<]\.|\. (?:{KNOWN_TLDS})\b"
    rf"|(?i:(?:\b|_)(?:{_UNAMBIGUOUS_DIGIT_NAMES}|{DOT_NAMES})(?:\b|_))"
)


class Edit(NamedTuple):
    """A replacement for the character span ``[start, end)``."""

    start: int
    end: int
    replacement: str


class NormalisedText:
    """Deobfuscated text with an offset mapping back to its source."""

    def __init__(self, source: str):
        self.text = source
        self._steps = []
        for transducer in TRANSDUCERS:
            if edits := list(transducer(self.text)):
                self.text, output_offsets = _apply_edits(self.text, edits)
                self._steps.append((edits, output_offsets))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map the span ``[start, end)`` of the normalised text to its span in the source."""
        for edits, output_offsets in reversed(self._steps):
            start = _get_original_span(start, edits, output_offsets)[0]
            end = _get_original_span(end - 1, edits, output_offsets)[1]
        return start, end


def escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references and URL-encoded symbols, such as ``&#64;`` and ``%40``."""
    for match in _ESCAPE.finditer(text) if "&" in text or "%" in text else ():
        yield Edit(*match.span(), unquote(unescape(match[0])))


def homoglyphs(text: str) -> Iterator[Edit]:
    """Remove invisible characters, and convert homoglyphs and digits of any script to ASCII."""
    for match in re.finditer(_UNUSUAL_CHAR, text):
        if unicodedata.category(match[0]) == "Cf":
            replacement = ""
        elif match[0].isdigit():
            replacement = str(unicodedata.digit(match[0]))
        else:
            replacement = unicodedata.normalize("NFKC", match[0]).translate(
                HOMOGLYPH_MAP
            )
        if replacement.isascii():
            yield Edit(*match.span(), replacement)


def spaced_out_addresses(text: str) -> Iterator[Edit]:
    """Remove the spaces from email addresses such as ``a n n @ e x . o r g``."""
    for run in _SPACED_OUT.finditer(text) if " @ " in text else ():
        if " @ " in run[0]:
            yield from (
                Edit(pos, pos + 1, "") for pos in range(run.start() + 1, run.end(), 2)
            )


def disguised_dots(text: str) -> Iterator[Edit]:
    """Normalise ``example [dot] com`` and ``example dot com`` to ``example.com``."""
    return (Edit(*match.span(), ".") for match in _OBFUSCATED_DOT.finditer(text))


def disguised_at_signs(text: str) -> Iterator[Edit]:
    """Normalise ``(at)`` to ``@``, and also a bare ``at`` if uppercase or before a known domain."""
    return (Edit(*match.span(), "@") for match in _OBFUSCATED_AT.finditer(text))


def detached_endings(text: str) -> Iterator[Edit]:
    """Remove the space before the top-level domain in ``@example .com`` and ``@example. com``."""
    return (Edit(*match.span(1), ".") for match in _DETACHED_TLD.finditer(text))


def repeated_digits(text: str) -> Iterator[Edit]:
    """Expand repeated digits, e.g. ``double five`` to ``five five``."""
    lowered = text.lower()
    if any(name in lowered for name in REPEAT_NAMES):
        for match in _REPEATED_DIGIT.finditer(text):
            yield Edit(
                *match.span(), " ".join([match[2]] * REPEAT_NAMES[match[1].lower()])
            )


def letters_for_digits(text: str) -> Iterator[Edit]:
    """Normalise ``555-O1l3`` to ``555-0113``, leaving short words next to a number unchanged."""
    for run in _DIGIT_GROUPS.finditer(text) if _LETTER_BY_DIGIT.search(text) else ():
        if sum(map(str.isdigit, run[0])) < _MIN_EVIDENCE_LENGTH:
            continue
        groups = list(_DIGIT_GROUP.finditer(text, *run.span()))
        for index, group in enumerate(groups):
            could_be_word = group[0].isalpha() and len(group[0]) < _MIN_EVIDENCE_LENGTH
            is_joined = index > 0 and text[group.start() - 1] in ".-"
            is_enclosed = 0 < index < len(groups) - 1 and len(group[0]) > 1
            if is_joined or is_enclosed or not could_be_word:
                for position, character in enumerate(group[0], group.start()):
                    if character in DIGIT_HOMOGLYPHS:
                        yield Edit(position, position + 1, DIGIT_HOMOGLYPHS[character])


def card_separators(text: str) -> Iterator[Edit]:
    """``4111.1111.1111.1111`` gets spaces, if one and the same mark parts all of its groups."""
    for match in _CARD_GROUPS.finditer(text):
        if match[1] not in (" ", "-"):
            for separator in re.finditer("[^0-9]+", match[0]):
                yield Edit(
                    match.start() + separator.start(),
                    match.start() + separator.end(),
                    " ",
                )


def spelled_digits(names: str, text: str) -> Iterator[Edit]:
    """Convert one language's digit names, e.g. ``plus four nine, 30 one two`` to ``+49, 30 12``."""
    name_to_digit = {
        name: str(digit)
        for digit, forms in enumerate(names.split())
        for name in forms.split("|")
    }
    unambiguous_names = name_to_digit.keys() - AMBIGUOUS_DIGIT_NAMES
    lowered = text.lower()
    if not any(name in lowered for name in unambiguous_names):
        return
    name_to_symbol = name_to_digit | {"plus": "+"}
    token_regex = re.compile(
        rf"\b(?:{'|'.join(name_to_symbol)}|[0-9]++)\b|\+", re.IGNORECASE
    )
    for run in re.finditer(
        rf"(?:(?:{token_regex.pattern})[ ,.()-]{{0,3}})++", text, re.IGNORECASE
    ):
        tokens = list(token_regex.finditer(text, *run.span()))
        if unambiguous_names.isdisjoint(match[0].lower() for match in tokens):
            continue
        prev_symbol_end = None
        for match in tokens:
            symbol = name_to_symbol.get(match[0].lower(), match[0])
            if len(symbol) == 1:
                if prev_symbol_end and text[prev_symbol_end : match.start()] in (
                    " ",
                    "-",
                    ", ",
                ):
                    yield Edit(prev_symbol_end, match.start(), "")
                yield Edit(*match.span(), symbol)
            prev_symbol_end = match.end() if len(symbol) == 1 else None


TRANSDUCERS = (
    escapes,
    homoglyphs,
    spaced_out_addresses,
    disguised_dots,
    repeated_digits,
    *(partial(spelled_digits, names) for names in DIGIT_NAMES),
    letters_for_digits,
    card_separators,
    disguised_at_signs,
    detached_endings,
)


def _apply_edits(text: str, edits: Iterable[Edit]) -> tuple[str, list[int]]:
    """Return the edited text and the start offset of each replacement within it."""
    parts = []
    output_offsets = []
    cursor = 0
    shift = 0
    for start, end, replacement in edits:
        parts += text[cursor:start], replacement
        output_offsets.append(start + shift)
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join(parts) + text[cursor:], output_offsets


def _get_original_span(
    position: int, edits: list[Edit], output_offsets: list[int]
) -> tuple[int, int]:
    """Return the span that the character at ``position`` occupied before ``edits`` were applied."""
    edit_index = bisect_right(output_offsets, position) - 1
    if edit_index < 0:
        return position, position + 1
    start, end, replacement = edits[edit_index]
    offset_from_end = position - output_offsets[edit_index] - len(replacement)
    return (
        (start, end)
        if offset_from_end < 0
        else (end + offset_from_end, end + offset_from_end + 1)
    )
