"""Parse a page's visible text into blocks annotated with markup metadata.

Parsing takes a single pass over the tags and runs in linear time, even on malformed HTML. As in a
browser, an unclosed element is closed with its parent, and a paragraph, list item or table cell is
implicitly closed by the next one of the same kind.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?> | .*?(?:--!?>|\Z))
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1(?=[\s/>])[^>]*>?|\Z)
        | (/?)([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?
        | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*+("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# References with more digits than any code point, which may exceed Python's int conversion limit.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
_STRIP_DIGITS_TABLE = str.maketrans("", "", "0123456789")

# HTML elements grouped by their effect on text flow. Containers are the layout elements.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    "address blockquote br caption dd details dialog dl dt fieldset figcaption figure".split(),
    "h1 h2 h3 h4 h5 h6 hgroup hr legend li menu ol p pre summary table tbody tfoot th".split(),
    "thead tr ul".split(),
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id keywords that identify an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sidebar social sponsor
    sponsored subscribe""".split()
)
# Class names with these words (e.g. "has-sidebar") describe contents or topic, not the element's role.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())


class TextBlock(NamedTuple):
    """The text between block-level tags, split at inline tags into ``runs``.

    ``container`` and ``article`` are the ids of the enclosing elements (``article`` is 0 if there
    is none). ``depth`` is the container nesting depth, and ``shared`` is the number of those levels
    shared with the previous block. Containers with equivalent markup have the same ``style`` id.
    ``linked`` is the number of characters inside links, and ``marked`` is true if the markup flags
    the block as boilerplate.
    """

    runs: list[str]
    tag: str
    container: int
    style: int
    depth: int
    shared: int
    article: int
    in_main: bool
    linked: int
    marked: bool

    @property
    def text(self) -> str:
        return " ".join("".join(self.runs).split())


@dataclass(slots=True)
class _Mark:
    """A boilerplate flag on an element. A heuristic ``guess`` is ignored if it wraps the content."""

    guess: bool
    outer: "_Mark | None"
    holds_title: bool = False
    holds_content: bool = False
    size: int = 0
    binding: bool = True


class _Container(NamedTuple):
    number: int = 0
    style: int = 0
    depth: int = 0


class _Element(NamedTuple):
    name: str = "body"
    # Index of the nearest block element (possibly this one) in the stack of open elements.
    block: int = 0
    container: _Container = _Container()
    article: int = 0
    in_main: bool = False
    in_link: bool = False
    mark: _Mark | None = None


def _meaning(name: str, attributes: str, in_content: bool) -> str:
    """Classify a start tag.

    Returns 'furniture' (boilerplate), 'guess' (likely boilerplate), 'article', 'main' or ''.
    """
    attrs = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    if is_hidden or name in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        return "furniture"
    if "main" in (name, role):
        return "main"
    labels = f"{attrs.get('class', '')} {attrs.get('id', '') * (name in _CONTAINER_TAGS)}".split()
    for label in labels:
        words = set(map(str.lower, _NAME_WORD_PATTERN.findall(label)))
        is_page_header = words - {"page", "site"} == {"header"} and not in_content
        if is_page_header or (
            words & _BOILERPLATE_KEYWORDS and not words & _QUALIFIER_WORDS
        ):
            return "guess"
    if "article" in (name, role) or attrs.get("itemprop") == "articleBody":
        return "article"
    if name == "header" and not in_content:
        return "furniture"
    return "guess" if name == "form" else ""


class HtmlBlockParser:
    """Parses pages sequentially, caching start tag classifications across pages."""

    def __init__(self) -> None:
        self._meaning = lru_cache(maxsize=1024)(_meaning)

    def blocks(self, html: str) -> list[TextBlock]:
        """Return the non-empty blocks in document order, with character references decoded."""
        self._open, self._places, self._count = [_Element()], defaultdict(list), 0
        self._styles, self._shared = {}, 0
        self._runs, self._pending, self._marks = [], [], []
        parts = _MARKUP_PATTERN.split(html.removeprefix("\ufeff"))
        for text, _, closing, name, attributes in zip(*[iter(parts + [None] * 4)] * 5):
            if text:
                decoded = (
                    unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                self._runs.append((decoded, self._open[-1]))
            if name and closing:
                self._end(name.lower())
            elif name:
                self._start(name.lower(), attributes)
        self._break()
        self._settle_marks()
        return [self._block(*pending) for pending in self._pending]

    def _start(self, name: str, attributes: str) -> None:
        if is_block := name in _BLOCK_TAGS:
            self._break()
            tags_to_close = (
                () if name == "br" else ("p", *_IMPLIED_END_TAGS.get(name, ()))
            )
            while self._open[self._open[-1].block].name in tags_to_close:
                self._close(self._open[-1].block)
        is_self_closing = not is_block and name != "a" and attributes.endswith("/")
        if is_self_closing or name in _VOID_TAGS or name in ("html", "head", "body"):
            return
        _, block_index, container, article, in_main, in_link, mark = self._open[-1]
        category = self._meaning(name, attributes, bool(article or in_main))
        index = len(self._open)
        self._count += 1
        if name in _CONTAINER_TAGS:
            # A <section> only subdivides the text, so it does not add a nesting level.
            depth = container.depth + (name != "section")
            style_key = name, depth, attributes.translate(_STRIP_DIGITS_TABLE)
            style = self._styles.setdefault(style_key, self._count)
            container = _Container(self._count, style, depth)
        # A nested <article> is treated as a comment on the outer one.
        if category in ("furniture", "guess") or (
            name == "article" and self._places[name]
        ):
            self._marks.append(mark := _Mark(category != "furniture", mark))
        if mark:
            mark.holds_title |= name == "h1"
            mark.holds_content |= category == "main" or (name == "h1" and article > 0)
        self._places[name].append(index)
        self._open.append(
            _Element(
                name,
                index if is_block else block_index,
                container,
                self._count if category == "article" and not article else article,
                in_main or category == "main",
                in_link or (name == "a" and "href" in attributes.lower()),
                mark,
            )
        )

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._break()
        open_indices = self._places[name]
        # A misnested inline end tag must not close a block element.
        can_close_blocks = name in _BLOCK_TAGS or name in _BOILERPLATE_TAGS
        if open_indices and (
            can_close_blocks or open_indices[-1] > self._open[-1].block
        ):
            self._close(open_indices[-1])

    def _close(self, index: int) -> None:
        while len(self._open) > index:
            self._places[self._open.pop().name].pop()
        self._shared = min(self._shared, self._open[-1].container.depth)

    def _break(self) -> None:
        if self._runs:
            if any(text.strip() for text, _ in self._runs):
                block = self._open[self._open[-1].block]
                self._pending.append((self._runs, block.name, self._shared))
                self._shared = block.container.depth
            self._runs = []

    def _settle_marks(self) -> None:
        """Disable heuristic boilerplate flags on elements that wrap the main content.

        These contain the main element, an article with a title, or a title and most of the text.
        """
        total_size = 0
        for text, element in (run for runs, *_ in self._pending for run in runs):
            size = 0 if element.in_link else len(text.strip())
            total_size += size
            if element.mark:
                element.mark.size += size
        for mark in reversed(self._marks):
            if parent := mark.outer:
                parent.holds_title |= mark.holds_title
                parent.holds_content |= mark.holds_content
                parent.size += mark.size
        for mark in self._marks:
            wraps_content = mark.holds_content or (
                mark.holds_title and 2 * mark.size > total_size
            )
            mark.binding = not (mark.guess and wraps_content) or bool(
                mark.outer and mark.outer.binding
            )

    @staticmethod
    def _block(
        runs: list[tuple[str, _Element]], tag: str, shared_depth: int
    ) -> TextBlock:
        """Build a block, dropping inline boilerplate (e.g. buttons) unless there is no other text."""
        content_runs = [
            run for run in runs if not (run[1].mark and run[1].mark.binding)
        ]
        is_boilerplate = len(content_runs) < len(runs) and not any(
            text.strip() for text, _ in content_runs
        )
        runs = runs if is_boilerplate else content_runs
        parent = runs[0][1]
        link_chars = sum(len(text.strip()) for text, element in runs if element.in_link)
        texts = [text for text, _ in runs]
        layout = (*parent.container, shared_depth)
        return TextBlock(
            texts,
            tag,
            *layout,
            parent.article,
            parent.in_main,
            link_chars,
            is_boilerplate,
        )
