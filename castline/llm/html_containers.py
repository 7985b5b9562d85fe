"""Lenient, linear-time parser that converts an HTML page into a tree of containers and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

import xxhash

# HTML tags grouped by how the parser handles them.
_RAW_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset(
    "article main section div center form table td ul ol".split()
)
_BLOCK_TAGS = (_HEADINGS | _CONTAINER_TAGS).union(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr"
    " li menu nav p pre summary tbody tfoot th thead tr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer dialog menu button select label fieldset svg canvas object video audio template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "a": {"a"},
}
_IMPLICITLY_CLOSED_TAGS["tr"] = {"tr", "td", "th"}

# Keywords matched against class names and ids.
_COMMENT_WORDS = frozenset(
    "comment comments commentlist discussion disqus replies reply respond responses".split()
)
_BOILERPLATE_WORDS = frozenset(
    "nav navbar navigation topnav sidenav menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead"
    " footer foot copyright sidebar side aside rail widget"
    " ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promoted banner"
    " cookie cookies consent gdpr notice disclaimer popup modal newsletter subscribe signup login"
    " share sharing social related recommended trending".split()
)
_HEADER_WORDS = frozenset("header head".split())
_CONTENT_WORDS = frozenset(
    "article content entry main post story text body prose".split()
)
# Matches class names that describe a state or topic rather than the element's purpose.
_STATE_OR_TOPIC = re.compile(
    r"\b(?:has|with|no|is|open|closed|enabled)\b|^(?:tag|category)-"
)

_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:-->|\Z))
           | !\[CDATA\[.*?(?:\]\]>|\Z)
           | ({_RAW_TAGS})(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1[^>]*+>?|\Z))
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE = re.compile(
    r"class|\bid\b|role|hidden|style|itemprop", re.IGNORECASE
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+$|\d{4,}")
_GENERATED_PART = re.compile(r"\d[a-zA-Z]")
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Fraction of a container's base score that propagates to its parent outside an article.
_SCORE_PROPAGATION_FACTOR = 0.6


class ElementKind(IntEnum):
    """Element category inferred from its tag and attributes. `FURNITURE` means boilerplate."""

    PLAIN = 0
    CONTENT = 1
    MAIN = 2
    ARTICLE = 3
    # Likely boilerplate based on its name, although such names also appear on page-wide wrappers.
    SUSPECT = 4
    HEADER = 5
    FURNITURE = 6


_KIND_BONUS = {
    ElementKind.CONTENT: 1.5,
    ElementKind.MAIN: 2.0,
    ElementKind.ARTICLE: 4.0,
}


@dataclass(slots=True, eq=False)
class Container:
    """A container element. `step` is its normalized selector and `key` is a hash of the selector path from the body."""

    parent: "Container | None"
    step: str
    key: int
    part: ElementKind
    in_article: bool = False
    in_suspect: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    n_links: int = 0
    worth: float = 0.0

    @property
    def is_furniture(self) -> bool:
        is_menu = (
            self.n_links >= 3
            and self.link_chars > 0.8 * self.chars
            and self.part < ElementKind.MAIN
        )
        return is_menu or self.part == ElementKind.SUSPECT

    @property
    def score(self) -> float:
        score = (
            self.worth
            * _KIND_BONUS.get(self.part, 1.0)
            * (1.5 if self.has_title else 1.0)
        )
        if not self.in_suspect:
            return score
        is_likely_content = self.part in (ElementKind.MAIN, ElementKind.ARTICLE) or (
            self.has_title and self.worth >= 200
        )
        return 0.2 * score if is_likely_content else 0.0


class TextBlock(NamedTuple):
    container: Container
    text: str
    is_title: bool


class _OpenElement(NamedTuple):
    """An open element and the parser state that applies to its text. `muted` is PLAIN, HEADER or FURNITURE."""

    tag: str
    container: Container
    muted: ElementKind
    in_link: bool
    in_title: bool


class Page:
    """A parsed page: `containers` (parents first) and `blocks` (in document order), excluding definite boilerplate."""

    def __init__(self, markup: str) -> None:
        self.containers = [Container(None, "body", 0, ElementKind.PLAIN)]
        self.blocks: list[TextBlock] = []
        self._stack = [
            _OpenElement("body", self.containers[0], ElementKind.PLAIN, False, False)
        ]
        self._n_open = Counter()
        self._texts: list[str] = []

        tokens = iter(
            _MARKUP.split(markup.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
        )
        self._text(next(tokens))
        for _, slash, tag, attributes, text in zip(
            tokens, tokens, tokens, tokens, tokens
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end_block()
        self._add_up()

    def text_of(self, siblings: list[Container]) -> str:
        """Return the non-boilerplate text of sibling containers, prepending an adjacent title if needed."""
        included = set(siblings)
        for container in self.containers:
            if container.parent in included and not container.is_furniture:
                included.add(container)
        lines, title, parent = [], [], siblings[0].parent
        for container, text, is_title in self.blocks:
            if container in included:
                lines.append(text)
            elif (
                is_title
                and not lines
                and parent in (container, container.parent)
                and not container.in_suspect
            ):
                title = [text]
        return "\n".join(lines if not lines or siblings[0].has_title else title + lines)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if (
                tag != "br"
                and self._n_open["p"]
                and self._stack[-1].tag not in _BOILERPLATE_TAGS
            ):
                self._close("p")
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        while self._stack[-1].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._close(self._stack[-1].tag)
        selector, kind = _classify_element(
            tag, attributes if _RELEVANT_ATTRIBUTE.search(attributes) else ""
        )
        if attributes.endswith("/") and kind >= ElementKind.SUSPECT:
            return

        _, container, muted, in_link, in_title = self._stack[-1]
        if kind == ElementKind.HEADER and not container.in_article:
            kind = ElementKind.SUSPECT
        if kind == ElementKind.SUSPECT and tag not in _CONTAINER_TAGS:
            kind = ElementKind.FURNITURE
        if kind >= ElementKind.HEADER:
            muted = max(muted, kind)
        # Keep headings inside an article's own header.
        if muted == ElementKind.HEADER and tag in _HEADINGS:
            muted = ElementKind.PLAIN
        if tag in _CONTAINER_TAGS and not muted:
            container = self._add_container(container, selector, kind)
        container.n_links += tag == "a" and not muted
        self._stack.append(
            _OpenElement(
                tag, container, muted, in_link or tag == "a", in_title or tag == "h1"
            )
        )
        self._n_open[tag] += 1

    def _add_container(
        self, parent: Container, selector: str, kind: ElementKind
    ) -> Container:
        key = xxhash.xxh64_intdigest(selector.encode(), parent.key) >> 1
        in_article = parent.in_article or kind in (
            ElementKind.MAIN,
            ElementKind.ARTICLE,
        )
        in_suspect = parent.in_suspect or kind == ElementKind.SUSPECT
        self.containers.append(
            Container(parent, selector, key, kind, in_article, in_suspect)
        )
        return self.containers[-1]

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._n_open[tag]:
            self._close(tag)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any unclosed elements nested inside it."""
        while True:
            closed_tag = self._stack[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._stack.pop()
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _text(self, text: str) -> None:
        top = self._stack[-1]
        if not top.muted:
            if "&" in text:
                text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
            self._texts.append(text)
            if top.in_link:
                top.container.link_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._texts:
            text = " ".join("".join(self._texts).split())
            top = self._stack[-1]
            self._texts.clear()
            if text:
                self.blocks.append(TextBlock(top.container, text, top.in_title))
                top.container.chars += len(text)
                top.container.has_title |= top.in_title

    def _add_up(self) -> None:
        """Compute base scores bottom-up: a container's non-link text length plus its children's weighted scores."""
        for container in self.containers:
            container.worth = max(container.chars - container.link_chars, 0)
        for container in reversed(self.containers[1:]):
            if not container.is_furniture:
                parent = container.parent
                is_layout_only = parent.in_article or container.step in (
                    "ul",
                    "ol",
                    "section",
                )
                parent.worth += container.worth * (
                    1.0 if is_layout_only else _SCORE_PROPAGATION_FACTOR
                )
                parent.chars += container.chars
                parent.link_chars += container.link_chars
                parent.n_links += container.n_links
                parent.has_title |= container.has_title


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, ElementKind]:
    """Return an element's selector, normalized to remove page-specific parts, and its kind."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        f".{name}"
        for name in sorted(values.get("class", "").split())
        if not _STATE_OR_TOPIC.search(name)
    ]
    # Skip heading ids, which are generated from the heading text.
    if values.get("id") and tag not in _HEADINGS:
        names.append(f"#{values['id']}")
    selector = tag + "".join(_SERIAL_NUMBER.sub("*", name) for name in names)
    keywords = {
        word.lower()
        for name in names
        if not _GENERATED_PART.search(name)
        for word in _WORD.findall(name)
    }
    role = values.get("role")

    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or keywords & _COMMENT_WORDS
    ):
        return selector, ElementKind.FURNITURE
    if "main" in (tag, role):
        return selector, ElementKind.MAIN
    if tag == "form" or keywords & _BOILERPLATE_WORDS:
        return selector, ElementKind.SUSPECT
    if "article" in (tag, role) or values.get("itemprop") == "articleBody":
        return selector, ElementKind.ARTICLE
    if tag == "header" or keywords & _HEADER_WORDS and tag not in _HEADINGS:
        return selector, ElementKind.HEADER
    return selector, (
        ElementKind.CONTENT if keywords & _CONTENT_WORDS else ElementKind.PLAIN
    )
