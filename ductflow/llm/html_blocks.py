"""Parse HTML, including malformed pages, into text blocks and the tags between them.

Parsing is linear in the page size. Each block is annotated from its markup with whether it belongs
to the page's article and whether it is boilerplate, such as a menu, an advert or a user comment.
"""

import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML elements grouped by layout and purpose.
INLINE_TAGS = set(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
CONTAINER_TAGS = set("article center div form section table tbody td tr".split())
BLOCK_KINDS = {
    **dict.fromkeys(("p", "pre", "blockquote"), "paragraph"),
    **dict.fromkeys(("h1", "h2", "h3", "h4", "h5", "h6"), "heading"),
    **dict.fromkeys(("li", "dt", "dd", "td", "th"), "item"),
}
# Keywords in class names, ids and roles that indicate boilerplate, an article, or the main region.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
ARTICLE_NAMES = set(
    "article article-body article-content articlebody entry-content post-body post-content story "
    "story-body".split()
)
MAIN_NAMES = {"main", "main-content"}
# Boilerplate keywords that also occur in article section titles, followed by page layout keywords.
AMBIGUOUS_NAMES = set(
    "complementary consent cookie cookies copyright foot menu navigation notice related share "
    "sharing social".split()
)
LAYOUT_NAMES = set(
    "area articles bar block bottom box buttons container content icons links list posts section "
    "stories tools top wrap wrapper".split()
)
# Content focus levels, from least to most specific: unmarked page, main region, article.
PAGE, MAIN, ARTICLE = range(3)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | [!?][^>]*+>?
      | (?P<raw>script|style|title|textarea|noscript|iframe(?![^>]*+(?<=/)>))(?=[\s>])
        .*?(?:</(?P=raw)\s*+>|\Z)
      | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|itemprop|style")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# A site's name and tagline have fewer words than this.
_MIN_WRAPPED_WORDS = 30


class Context(NamedTuple):
    """Properties that text inherits from its enclosing elements."""

    kind: str = "other"
    focus: int = PAGE
    furniture: bool = False
    linked: bool = False
    invisible: bool = False


class Tag(NamedTuple):
    """A tag with its element's inner context and its parent's focus level."""

    name: str
    context: Context
    focus: int


@dataclass
class Block:
    """A block of visible text, with its preceding block-level tags and its inline tag count."""

    tags_before: list[Tag]
    context: Context
    text: str
    words: int
    mostly_links: bool
    inline_tags: int

    @property
    def is_running_text(self) -> bool:
        return not self.context.furniture and not self.mostly_links

    @property
    def is_headline(self) -> bool:
        return self.context.kind == "heading" and any(
            tag.name == "h1" for tag in self.tags_before
        )


@dataclass
class _Region:
    """A boilerplate element and its content statistics, excluding nested boilerplate."""

    number: int
    depth: int
    outer: "_Region | None"
    may_wrap: bool
    words: int = 0
    has_headline: bool = False
    has_article: bool = False

    def looks_like_content(self) -> bool:
        has_enough_content = self.has_article or self.words >= _MIN_WRAPPED_WORDS
        return self.may_wrap and self.has_headline and has_enough_content


def parse_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, decoding character references and collapsing whitespace.

    Some pages are wrapped entirely in a form, or in an element with a class like ``sidebar-left``.
    If no article or headline would otherwise remain, such an element is not treated as boilerplate
    when it contains a headline and more body text than the rest of the page.
    """
    blocks = _BlockParser().read(html)
    body_blocks = [block for block in blocks if block.is_running_text]
    has_content = any(
        block.context.focus == ARTICLE or block.is_headline for block in body_blocks
    )
    if has_content or not any(block.is_headline for block in blocks):
        return blocks
    wrappers = _RegionParser().wrappers(html, sum(block.words for block in body_blocks))
    return _BlockParser(wrappers).read(html) if wrappers else blocks


class _BlockParser:
    """Stack-based HTML parser in which an end tag also closes any unclosed descendants.

    Start tags are numbered sequentially; boilerplate markers are ignored for those in ``wrappers``.
    """

    def __init__(self, wrappers: Container[int] = ()):
        self.blocks, self._known_tags = [], {}
        self._wrappers, self._number = wrappers, 0
        self._open = [Tag("", Context(), PAGE)]
        self._depth = defaultdict(int)
        self._tags = []
        self._runs = []
        self._inline_tags = 0
        self._after_break = False

    def read(self, html: str) -> list[Block]:
        position = 0
        for markup in _MARKUP.finditer(html):
            (start, end), (_, closing, name, attributes) = (
                markup.span(),
                markup.groups(),
            )
            if start > position:
                self.text(html[position:start])
            position = end
            if closing:
                self.close(name.lower())
            elif name:
                self.open(name.lower(), attributes)
        self.text(html[position:])
        self.end_block()
        return self.blocks

    def text(self, raw: str) -> None:
        context = self._open[-1].context
        if not context.invisible:
            # Truncate long numeric references to stay within Python's int parsing digit limit.
            decoded = (
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            self._runs.append((decoded, context))
            self._after_break &= decoded.isspace()

    def open(self, name: str, attributes: str) -> None:
        if name == "br":
            self._line_break()
            return
        if name not in INLINE_TAGS and name not in INVISIBLE_TAGS and self._depth["p"]:
            if not self._open[-1].context.invisible:
                self.close("p")
        if name == self._open[-1].name and BLOCK_KINDS.get(name) == "item":
            self.close(name)
        parent = self._open[-1].context
        self._number += 1
        if self._number in self._wrappers:
            tag = self._tag(name if name == "article" else "div", "", parent)._replace(
                name=name
            )
        else:
            tag = self._tag(name, attributes, parent)
        self._passed(tag)
        if name not in VOID_TAGS and not attributes.endswith("/"):
            self._open.append(tag)
            self._depth[name] += 1

    def close(self, name: str) -> None:
        target_depth = self._depth[name] - 1
        tag = self._tag(name, "", self._open[-1].context) if target_depth < 0 else None
        while self._depth[name] > target_depth >= 0:
            tag = self._open.pop()
            self._depth[tag.name] -= 1
        self._passed(tag)

    def end_block(self) -> None:
        if not self._runs:
            self._inline_tags = 0
            return
        runs, inline_tags = self._runs, self._inline_tags
        self._runs, self._inline_tags, self._after_break = [], 0, False
        contexts = [context for text, context in runs if text and not text.isspace()]
        if not contexts:
            return
        context = min(contexts, key=lambda context: context.furniture)
        runs = [run for run in runs if run[1].furniture == context.furniture]
        words = "".join(text for text, _ in runs).split()
        n_link_words = sum(
            len(text.split()) for text, context in runs if context.linked
        )
        text = " ".join(words)
        mostly_links = 2 * n_link_words > len(words)
        self.blocks.append(
            Block(self._tags, context, text, len(words), mostly_links, inline_tags)
        )
        self._tags = []

    def _tag(self, name: str, attributes: str, parent: Context) -> Tag:
        """Return the parsed tag, cached because pages repeat a small set of distinct tags."""
        key = name, attributes, parent
        if (tag := self._known_tags.get(key)) is None:
            tag = self._known_tags[key] = Tag(
                name, _get_inner_context(*key), parent.focus
            )
        return tag

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of the block."""
        if self._after_break:
            self.end_block()
        else:
            self.text(" ")
            self._after_break = True

    def _passed(self, tag: Tag) -> None:
        if tag.context.invisible:
            return
        if tag.name in INLINE_TAGS:
            self._inline_tags += 1
        else:
            self.end_block()
            self._tags.append(tag)


class _RegionParser(_BlockParser):
    """Block parser that also measures boilerplate regions to find one wrapping the main content."""

    def __init__(self):
        super().__init__()
        self._regions, self._region = [], None

    def wrappers(self, html: str, n_body_words: int) -> set[int]:
        """Return the sequence numbers of start tags wrapping over ``n_body_words`` of content."""
        self.read(html)
        candidates = [
            r
            for r in self._regions
            if r.looks_like_content() and r.words > n_body_words
        ]
        region, tag_numbers = (
            max(candidates, key=lambda region: region.words, default=None),
            set(),
        )
        while region:
            tag_numbers.add(region.number)
            region = region.outer
        return tag_numbers

    def open(self, name: str, attributes: str) -> None:
        super().open(name, attributes)
        if name in INLINE_TAGS or name in VOID_TAGS or attributes.endswith("/"):
            return
        parent = self._region
        if self._tag(name, attributes, Context(focus=self._focus())).context.furniture:
            may_wrap = name in CONTAINER_TAGS and (parent is None or parent.may_wrap)
            self._region = _Region(self._number, len(self._open), parent, may_wrap)
            self._regions.append(self._region)
        elif name == "h1" and parent:
            parent.has_headline = True
            parent.has_article |= self._focus() == ARTICLE

    def close(self, name: str) -> None:
        super().close(name)
        while self._region and self._region.depth > len(self._open):
            self._region = self._region.outer

    def end_block(self) -> None:
        n_blocks_before = len(self.blocks)
        super().end_block()
        if (
            self._region
            and len(self.blocks) > n_blocks_before
            and not self.blocks[-1].mostly_links
        ):
            self._region.words += self.blocks[-1].words

    def _focus(self) -> int:
        return ARTICLE if self._depth["article"] else PAGE


def _get_inner_context(name: str, attributes: str, parent: Context) -> Context:
    if name in ("html", "body"):
        return parent
    if name == "main":
        return Context(focus=max(parent.focus, MAIN), invisible=parent.invisible)
    is_article = name == "article"
    is_main = False
    is_header = name == "header"
    is_boilerplate = parent.furniture or name in BOILERPLATE_TAGS
    is_invisible = parent.invisible or name in INVISIBLE_TAGS
    attributes = attributes.lower()
    if _RELEVANT_ATTRIBUTE.search(attributes):
        values = {
            key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
        }
        if parent.focus == ARTICLE and _is_title_anchor(values.get("id", "")):
            del values["id"]
        tokens = " ".join(
            values.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        non_modifiers = " ".join(
            token for token in tokens if not token.startswith(_MODIFIER_PREFIXES)
        )
        words = set(re.findall("[a-z]+", non_modifiers))
        is_article |= not ARTICLE_NAMES.isdisjoint(tokens)
        is_main = not MAIN_NAMES.isdisjoint(tokens)
        is_header |= "header" in words
        is_boilerplate |= not BOILERPLATE_NAMES.isdisjoint(words)
        is_invisible |= "hidden" in values or bool(
            _HIDDEN_STYLE.search(values.get("style", ""))
        )
    # An article's header contains its headline; any other header is site boilerplate.
    is_boilerplate |= is_header and parent.focus == PAGE
    is_linked = (
        "href" in attributes if name == "a" else parent.linked and name in INLINE_TAGS
    )
    element_focus = ARTICLE if is_article else MAIN if is_main else PAGE
    focus = parent.focus if is_boilerplate else max(parent.focus, element_focus)
    return Context(
        BLOCK_KINDS.get(name, parent.kind),
        focus,
        is_boilerplate,
        is_linked,
        is_invisible,
    )


def _is_title_anchor(element_id: str) -> bool:
    """Return whether an id like ``related-work`` only incidentally matches boilerplate keywords."""
    words = set(re.findall("[a-z]+", element_id))
    matches = words & BOILERPLATE_NAMES
    return bool(
        matches and matches <= AMBIGUOUS_NAMES and words - matches - LAYOUT_NAMES
    )
