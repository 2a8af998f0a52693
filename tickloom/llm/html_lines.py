"""Strip HTML markup from a page and extract its text blocks as lines. Malformed markup is tolerated."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from tickloom.llm.comment_threads import CommentThreadDetector

_HIDDEN_TAGS_PATTERN = "script|style|title|textarea|noscript|iframe|template"
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    | <(?P<hidden>{_HIDDEN_TAGS_PATTERN})(?=[\s>])(?![^<>]*["'\s]/>).*?(?:</(?P=hidden)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][a-z0-9:-]*)(?=[\s/>]|\Z)
      (?P<attributes>(?:[^>=]+|=\s*"[^"]*"(?=[\s/>])|=\s*'[^']*'(?=[\s/>])|=)*)(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A slash right after an unquoted value belongs to the value.
_SELF_CLOSING = re.compile(r"""(?:\A|["'\s])/\Z""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")

# HTML tags grouped by layout role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS.union(
    "p br hr pre blockquote ul ol li dl dt dd tr caption figcaption".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div center table td th figure details summary fieldset address "
    "nav aside header footer form menu dialog".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog button select label svg video audio canvas object".split()
)
_POST_TAGS = frozenset("article section div li".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th tr a option".split())

# Keywords in class names, ids and roles that identify boilerplate, the site header and the article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright foot footer gdpr menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_MASTHEAD_WORDS = frozenset("banner branding header logo masthead topbar".split())
_ARTICLE_NAMES = frozenset(
    "article articlebody article-body entry-content main post-content post-body".split()
)
_STATE_WORDS = frozenset("has with no without".split())
_TOPIC_WORDS = frozenset("category tag topic".split())


class Box(NamedTuple):
    """A container of lines. Containers with the same path of tags and classes from the root share a ``style``."""

    style: int
    is_named: bool
    depth: int
    parent: "Box | None"


class Line(NamedTuple):
    """A text block with its link character count and its location in the page structure."""

    text: str
    link_chars: int
    box: Box
    in_article: bool
    is_headline: bool
    in_thread: bool


@dataclass
class _Suspect:
    """A boilerplate candidate: a form, or a container with a boilerplate name. Cleared if it wraps the main content."""

    outer: "_Suspect | None"
    is_plain_form: bool
    is_cleared: bool = False


class _Element(NamedTuple):
    tag: str
    box: Box
    first_block: int = 0
    suspect: _Suspect | None = None
    article: Box | None = None
    heading: str | None = None
    is_furniture: bool = False
    is_link: bool = False
    is_marked: bool = False


class _Block(NamedTuple):
    text: str
    link_chars: int
    holder: _Element


def extract_text_lines(html: str) -> list[Line]:
    """Return the visible text blocks of ``html`` in document order, excluding those marked up as boilerplate."""
    parser, position = _TextBlockParser(), 0
    for markup in _MARKUP.finditer(html):
        parser.read_text(html[position : markup.start()])
        position = markup.end()
        if markup["tag"]:
            parser.read_tag(
                markup["tag"].lower(), markup["attributes"], bool(markup["closing"])
            )
    parser.read_text(html[position:])
    return parser.finish()


class _TextBlockParser:
    """Tracks the stack of open elements and accumulates the text between block boundaries."""

    def __init__(self):
        self._blocks: list[_Block] = []
        self._headline: int | None = None
        self._threads = CommentThreadDetector()
        self._open = [_Element("", Box(0, False, 0, None))]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._holder = self._open[0]

    def read_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.is_furniture:
            text = (
                unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            self._link_chars += len(text.strip()) if element.is_link else 0
            self._holder = element

    def read_tag(self, tag: str, attributes: str, is_closing: bool) -> None:
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self._end_block()
            if tag != "br":
                self._close("p")
        if is_closing or (tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag):
            self._close(tag)
        if (
            not is_closing
            and tag not in _VOID_TAGS
            and not _SELF_CLOSING.search(attributes[-2:])
        ):
            self._open.append(
                _create_child_element(
                    self._open[-1], tag, attributes, len(self._blocks)
                )
            )
            self._open_tags[tag] += 1

    def finish(self) -> list[Line]:
        """Close any open elements and return the page's lines.

        If an ``article`` element contains the headline and at least one other block, only its lines are ``in_article``.
        """
        self._end_block()
        while len(self._open) > 1:
            self._pop()
        main_article = (
            None
            if self._headline is None
            else self._blocks[self._headline].holder.article
        )
        has_main_article = (
            main_article
            and sum(block.holder.article is main_article for block in self._blocks) > 1
        )
        lines = []
        for (text, link_chars, element), (in_comment_section, in_thread) in zip(
            self._blocks, self._threads.flags()
        ):
            if not in_comment_section and (
                not element.suspect or element.suspect.is_cleared
            ):
                in_article = (
                    element.article is main_article
                    if has_main_article
                    else element.is_marked
                )
                lines.append(
                    Line(
                        text,
                        link_chars,
                        element.box,
                        in_article,
                        element.heading == "h1",
                        in_thread,
                    )
                )
        return lines

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            if self._holder.heading == "h1" and self._headline is None:
                self._headline = len(self._blocks)
                _clear_boilerplate_candidates(self._holder.suspect)
            self._blocks.append(_Block(text, self._link_chars, self._holder))
        self._parts, self._link_chars = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        target_count = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_count:
            self._pop()

    def _pop(self) -> None:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        blocks = range(element.first_block, len(self._blocks))
        if (
            element.tag in _POST_TAGS
            and blocks
            and self._headline is not None
            and self._headline < blocks.start
        ):
            first = self._blocks[blocks.start]
            self._threads.add(
                (element.tag, element.box.style),
                blocks,
                first.text,
                bool(first.holder.heading),
            )


def _create_child_element(
    parent: _Element, tag: str, attributes: str, first_block: int
) -> _Element:
    if parent.is_furniture:
        return _Element(tag, parent.box, first_block, is_furniture=True)
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        name
        for key in ("class", "id", "role", "itemprop")
        for name in attrs.get(key, "").split()
    ]
    is_article = tag in ("article", "main") or any(
        name.lower() in _ARTICLE_NAMES for name in names
    )
    words = (
        set()
        if tag in ("html", "body", "main")
        else {word for name in names for word in _split_element_name(name)}
    )
    has_boilerplate_name = "banner" in words or not _BOILERPLATE_WORDS.isdisjoint(words)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or (has_boilerplate_name and tag not in _CONTAINER_TAGS)
        or "hidden" in attrs
        or bool(_INVISIBLE.search(attrs.get("style", "")))
        or not (parent.is_marked or _MASTHEAD_WORDS.isdisjoint({tag, *words}))
    )
    box, candidate = parent.box, parent.suspect
    if tag in _CONTAINER_TAGS:
        name = attrs.get("class") or attrs.get("id")
        box = Box(hash((box.style, tag, name)), bool(name), box.depth + 1, box)
    # Teasers and comments also use article markup, so only the main element always clears its enclosing candidates.
    in_page_form = candidate and candidate.is_plain_form and not candidate.outer
    if "main" in (tag, attrs.get("role")) or (is_article and in_page_form):
        _clear_boilerplate_candidates(candidate)
    return _Element(
        tag,
        box,
        first_block,
        suspect=(
            _Suspect(candidate, not has_boilerplate_name)
            if has_boilerplate_name or tag == "form"
            else candidate
        ),
        article=box if tag == "article" else parent.article,
        heading=tag if tag in _HEADING_TAGS else parent.heading,
        is_furniture=is_boilerplate,
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        is_marked=parent.is_marked or is_article,
    )


def _clear_boilerplate_candidates(candidate: _Suspect | None) -> None:
    while candidate and not candidate.is_cleared:
        candidate.is_cleared, candidate = True, candidate.outer


def _split_element_name(name: str) -> list[str]:
    """Split a name like ``cookieNotice`` into words. Layout or topic names (``has-sidebar``, ``tag-ads``) yield none."""
    words = [word.lower() for word in _NAME_PART.findall(name)]
    return (
        words
        if _STATE_WORDS.isdisjoint(words) and _TOPIC_WORDS.isdisjoint(words[:1])
        else []
    )
