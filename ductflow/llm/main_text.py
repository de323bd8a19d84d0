"""Main text extraction via maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Each word is scored by its probability of being content (positive), and each tag by its log
probability of being inside the content (negative). A single pass finds the maximum-sum span.
Probabilities are estimated from labelled pages, whose markup identifies the article. The label is
not used as a feature; when present, such markup adjusts the probabilities by a bounded factor.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ductflow.llm.batches import (
    as_text,
    apply_batch_udf,
    iter_bounded_batches,
    with_struct_fields,
)
from ductflow.llm.html_blocks import (
    ARTICLE,
    BLOCK_KINDS,
    MAIN,
    PAGE,
    Block,
    parse_blocks,
)

_LONG_BLOCK_WORDS = 20
_MAX_TAGS_PER_WORD = 10
# An article with less than this fraction of a page's running text is treated as a teaser.
_MIN_ARTICLE_FRACTION = 0.2
_PRIOR_TOKENS = 5
# Unlabelled pages differ from labelled ones, so the prior always retains some weight.
_PRIOR_PROBABILITY = 0.25
_MIN_PROBABILITY = 0.001
# Multiplies the odds of tokens inside a marked article and divides the probability of the rest.
_MARKUP_FACTOR = 100


class Feature(NamedTuple):
    """Lookup key for the learned probability of a word or tag. Has a few dozen distinct values."""

    is_word: bool
    furniture: bool
    kind: str
    shape: str = ""

    def prior(self) -> float:
        """Return the prior probability that a token with this feature is content."""
        if self.is_word and self.furniture:
            return _MIN_PROBABILITY
        if self.shape == "links":
            return 0.02 if self.is_word else 0.5
        if self.kind in ("paragraph", "heading", "inline") or self.shape == "long":
            return 0.95
        return 0.5


@dataclass(frozen=True)
class ContentModel:
    """Content and total token counts per feature, collected from labelled pages."""

    counts: dict[Feature, tuple[int, int]] = field(default_factory=dict)

    def weight(self, feature: Feature, position: str = "unmarked") -> float:
        """Return the score of one token: positive for a word, negative for a tag.

        ``position`` is ``inside`` or ``outside`` the article, or ``unmarked`` if the page has none.
        Markup does not boost link or boilerplate words, since they can appear in any element.
        """
        content_count, total_count = self.counts.get(feature, (0, 0))
        prior = feature.prior()
        prob = (content_count + _PRIOR_TOKENS * prior) / (total_count + _PRIOR_TOKENS)
        prob += _PRIOR_PROBABILITY * (prior - prob)
        if position == "outside":
            prob /= _MARKUP_FACTOR
        elif position == "inside" and feature.furniture:
            # Boilerplate is removed after the scan, so its tags must not split the article.
            prob = prob if feature.is_word else 1 - _MIN_PROBABILITY
        elif position == "inside" and not (
            feature.is_word and feature.shape == "links"
        ):
            prob /= prob + (1 - prob) / _MARKUP_FACTOR
        return prob if feature.is_word else math.log(max(prob, _MIN_PROBABILITY))

    def main_text(self, html: str) -> str:
        """Return the text of the page's highest-scoring region, with boilerplate removed.

        The region is extended to all prose in the marked article so link lists cannot truncate it.
        """
        blocks = parse_blocks(html)
        focus = _find_content_focus(blocks)
        get_weight = self._remembered_weight
        scores = (
            sum(
                count * get_weight(feature, position)
                for feature, position, count in tokens
            )
            for block in blocks
            for tokens in (
                _iter_tokens_before(block, focus),
                _iter_tokens_within(block, focus),
            )
        )
        start, end = (index // 2 for index in find_max_subarray(scores))
        if prose_indices := [
            i for i, block in enumerate(blocks) if _is_marked_prose(block, focus)
        ]:
            start, end = min(start, prose_indices[0]), max(end, prose_indices[-1] + 1)
        # A headline has too few words to offset the negative score of the tags that follow it.
        previous = blocks[start - 1].context if start else None
        if (
            previous
            and previous.kind == "heading"
            and previous.focus >= min(focus, MAIN)
        ):
            start -= 1
        return "\n\n".join(
            block.text for block in blocks[start:end] if not block.context.furniture
        )

    @cached_property
    def _weights(self) -> dict[tuple[Feature, str], float]:
        return {}

    def _remembered_weight(self, feature: Feature, position: str) -> float:
        if (weight := self._weights.get((feature, position))) is None:
            weight = self._weights[feature, position] = self.weight(feature, position)
        return weight


def train_content_model(pages: DataFrame, *, html_col: str = "html") -> ContentModel:
    """Train on word and tag counts from ``pages`` with article markup, ignoring other pages.

    Markup is used only to label tokens. Features are counted as if it were absent, so the same
    probabilities apply to pages with and without it. Falls back to priors if no page is labelled.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = Counter()
        for batch in iter_bounded_batches(batches, "html"):
            for html in batch["html"]:
                for feature, position, count in _iter_labelled_tokens(
                    parse_blocks(html)
                ):
                    token_counts[feature, position] += count
        if token_counts:
            rows = [
                feature._asdict() | {"place": position, "tokens": count}
                for (feature, position), count in token_counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    schema = (
        "is_word boolean, furniture boolean, kind string, shape string, place string"
    )
    feature_counts = (
        pages.select(as_text(html_col).alias("html"))
        .mapInArrow(count_partition, f"{schema}, tokens long")
        .groupBy(*Feature._fields, "place")
        .agg(F.sum("tokens"))
    )
    content, total = Counter(), Counter()
    for *fields, position, num_tokens in feature_counts.collect():
        feature = Feature(*fields)
        is_content = position == "inside" and not (
            feature.is_word and feature.furniture
        )
        base_feature = feature._replace(furniture=False)
        content[base_feature] += num_tokens * is_content
        total[base_feature] += num_tokens
    return ContentModel(
        {feature: (content[feature], total[feature]) for feature in total}
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, *, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, in order, separated by blank lines.

    Null, empty or boilerplate-only HTML yields an empty string. Ties between regions resolve to
    the first. Each page is processed in full and independently of other rows.
    """
    result = apply_batch_udf(
        as_text(html_col), "text string", lambda rows: [map(model.main_text, rows)]
    )
    return with_struct_fields(pages, result, "text")


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return ``(start, end)`` of the first maximum-sum subarray; empty if no score is positive."""
    best_span = (0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = (start, index + 1)
            best_sum = running_sum
    return best_span


def _find_content_focus(blocks: Sequence[Block]) -> int:
    """Return the narrowest container type that plausibly holds the page's main content."""
    text_blocks = [block for block in blocks if block.is_running_text]
    paragraph_words = sum(
        block.words for block in text_blocks if block.context.kind == "paragraph"
    )
    for focus in (ARTICLE, MAIN):
        inside = [block for block in text_blocks if block.context.focus >= focus]
        has_headline = any(
            tag.name == "h1" for block in inside for tag in block.tags_before
        )
        if (
            has_headline
            or sum(block.words for block in inside)
            > _MIN_ARTICLE_FRACTION * paragraph_words
        ):
            return focus
    return PAGE


def _is_marked_prose(block: Block, focus: int) -> bool:
    """Check for running text inside the marked article, excluding isolated words among tags."""
    if (
        not block.is_running_text
        or _classify_position(block.context.focus, focus) != "inside"
    ):
        return False
    num_tags = len(block.tags_before) + block.inline_tags
    return block.context.kind != "other" or num_tags <= _MAX_TAGS_PER_WORD * block.words


def _iter_labelled_tokens(
    blocks: Sequence[Block],
) -> Iterator[tuple[Feature, str, int]]:
    focus = _find_content_focus(blocks)
    for block in blocks if focus != PAGE else ():
        yield from _iter_tokens_before(block, focus)
        yield from _iter_tokens_within(block, focus)


def _iter_tokens_before(block: Block, focus: int) -> Iterator[tuple[Feature, str, int]]:
    for name, context, enclosing_focus in block.tags_before:
        kind = BLOCK_KINDS.get(name, "other")
        yield Feature(False, context.furniture, kind), _classify_position(
            enclosing_focus, focus
        ), 1


def _iter_tokens_within(block: Block, focus: int) -> Iterator[tuple[Feature, str, int]]:
    context = block.context
    link_shape = "links" if block.mostly_links else ""
    position = _classify_position(context.focus, focus)
    size = "long" if block.words > _LONG_BLOCK_WORDS else "short"
    yield Feature(
        True, context.furniture, context.kind, link_shape or size
    ), position, block.words
    if block.inline_tags:
        yield Feature(
            False, context.furniture, "inline", link_shape
        ), position, block.inline_tags


def _classify_position(token_focus: int, content_focus: int) -> str:
    if content_focus == PAGE:
        return "unmarked"
    return "inside" if token_focus >= content_focus else "outside"
