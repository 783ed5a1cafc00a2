"""HTML-to-text conversion with one line per text block and blank lines at layout boundaries."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple, Self


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Elements whose content is neither parsed as markup nor rendered as page text.
RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
# Elements without content.
VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
# Block-level elements, split into text blocks and layout containers.
TEXT_BLOCK_TAGS = _name_set(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre
    summary td th tr ul"""
)
LAYOUT_BLOCK_TAGS = _name_set(
    """article aside body center details dialog div fieldset footer form header main menu nav
    section table"""
)
BLOCK_TAGS = TEXT_BLOCK_TAGS | LAYOUT_BLOCK_TAGS
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": _name_set("li"),
    "dt": _name_set("dt dd"),
    "dd": _name_set("dt dd"),
    "td": _name_set("td th tr"),
    "th": _name_set("td th tr"),
    "tr": _name_set("tr"),
    "a": _name_set("a"),
}
# Tags and class, id or role keywords that identify boilerplate.
BOILERPLATE_TAGS = _name_set(
    "aside button dialog footer form header menu nav object select svg template"
)
BOILERPLATE_KEYWORDS = _name_set(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget"""
)
# Boilerplate markers that site builders also use on elements wrapping the whole article.
WRAPPER_MARKERS = _name_set("form sidebar widget")

_MARKUP = re.compile(
    r"""<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<!--.*?(?:-->|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Skip labels like "has-sidebar" and "tag-social": they describe contents or topic, not role.
_LABEL_WORD = re.compile(r"\b(?:has|no|with)[-_]\S+|([a-z]+)")
_TOPIC_LABEL = re.compile(r"(?<!\S)(?:category|tag)-\S+")


class Line(NamedTuple):
    """A line of page text. ``depth`` is 2 in an article, 1 elsewhere in main, and 0 otherwise."""

    text: str = ""
    linked_chars: int = 0
    depth: int = 0


class _Element(NamedTuple):
    name: str = ""
    is_furniture: bool = False
    is_link: bool = False
    depth: int = 0


class _PageCounts(NamedTuple):
    """Snapshot of the parser's running counts, including boilerplate."""

    tags: int
    headlines: int
    chars: int


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield each tag's preceding text, name and attributes (None for an end tag)."""
    pos = 0
    while tag := _MARKUP.search(html, pos):
        name = (tag[2] or "").lower()
        text, pos = html[pos : tag.start()], tag.end()
        if name in RAW_TEXT_TAGS and not tag[1] and not tag[3].endswith("/"):
            end_tag = re.compile(rf"(?i)</{name}\b[^>]*>?").search(html, pos)
            name = ""
            pos = end_tag.end() if end_tag else len(html)
        yield text, name, None if tag[1] else tag[3]
    yield html[pos:], "", None


def _boilerplate_markers(
    name: str, attributes: dict[str, str], depth: int
) -> frozenset[str]:
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return _name_set("hidden")
    labels = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    labels = _TOPIC_LABEL.sub("", labels) if name == "article" else labels
    markers = BOILERPLATE_KEYWORDS.intersection(
        _LABEL_WORD.findall(labels)
    ) | BOILERPLATE_TAGS & {name}
    # Keep an article's header because it contains the headline.
    return markers - {"header"} if depth == 2 else markers


def _create_element(
    name: str, raw_attributes: str, parent: _Element, is_wrapper: bool
) -> _Element:
    attributes = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(raw_attributes.lower())
    }
    if name in ("html", "body"):
        return _Element(name)
    if "main" in (name, attributes.get("role")):
        return _Element(name, depth=max(parent.depth, 1))
    markers = _boilerplate_markers(name, attributes, parent.depth)
    is_boilerplate = parent.is_furniture or bool(
        markers - WRAPPER_MARKERS if is_wrapper else markers
    )
    depth = 2 if name == "article" else parent.depth
    return _Element(name, is_boilerplate, parent.is_link or name == "a", depth)


class _PageParser:
    """HTML parser that accumulates text lines and tracks a stack of open elements.

    Elements are identified by start tag index. ``wrapper_ids`` holds those that wrap the article.
    """

    def __init__(self, wrapper_ids: frozenset[int] = frozenset()):
        self.lines: list[Line] = []
        self._wrappers = wrapper_ids
        self._tags = self._headlines = self._chars = 0
        self._opened_at: list[_PageCounts] = []
        self._headed: dict[int, int] = {}
        self._lost_headline = False
        self._stack, self._open = [_Element()], Counter()
        self._pieces: list[str] = []
        self._linked_chars, self._after_break = 0, False

    def read(self, html: str) -> Self:
        for text, name, attributes in _tokenize_html(html):
            if text:
                self.add_text(text)
            if name and attributes is None:
                self.end(name)
            elif name:
                self.start(name, attributes)
        self.end_line()
        while self._opened_at:
            self._pop()
        return self

    def missed_wrappers(self) -> frozenset[int]:
        """Return the IDs of elements that contain a headline and most of the page's text.

        The result is empty unless a headline was stripped as boilerplate.
        """
        candidates = self._headed.items() if self._lost_headline else ()
        return frozenset(
            tag_id for tag_id, n_chars in candidates if 2 * n_chars > self._chars
        )

    def add_text(self, raw_text: str) -> None:
        self._chars += 0 if self._stack[-1].is_link else len(raw_text.strip())
        if not self._stack[-1].is_furniture:
            # Treat numeric character references too long to parse as out of range (U+FFFD).
            text = unescape(re.sub(r"&#[0-9]{1000,}+;?", "�", raw_text))
            self._pieces.append(text)
            self._linked_chars += len(text.strip()) if self._stack[-1].is_link else 0
            self._after_break &= text.isspace()

    def start(self, name: str, attributes: str) -> None:
        while name in IMPLICITLY_CLOSED_BY.get(self._stack[-1].name, ()):
            self._pop()
        if name == "br":
            self._line_break()
        self._tags += 1
        element = _create_element(
            name, attributes, self._stack[-1], self._tags in self._wrappers
        )
        self._boundary(name)
        is_empty = (
            name in VOID_TAGS
            or attributes.endswith("/")
            and name not in BLOCK_TAGS | {"a"}
        )
        # Skip inline elements that don't change parser state, so missing end tags are harmless.
        changes_state = element != self._stack[-1]._replace(name=name)
        if not is_empty and (name in BLOCK_TAGS or self._open[name] or changes_state):
            self._stack.append(element)
            self._open[name] += 1
            self._opened_at.append(
                _PageCounts(self._tags, self._headlines, self._chars)
            )
        if name == "h1":
            self._headlines += 1
            self._lost_headline |= element.is_furniture

    def end(self, name: str) -> None:
        if self._open[name]:
            while self._pop() != name:
                continue
        elif name == "p":
            self.end_line()

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, min(self._linked_chars, len(text)), self._stack[-1].depth)
            )
        self._pieces, self._linked_chars = [], 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_line()
        self._pieces.append(" ")
        self._after_break = True

    def _pop(self) -> str:
        name = self._stack[-1].name
        if name in BLOCK_TAGS:
            self.end_line()
        self._stack.pop()
        self._open[name] -= 1
        start_counts = self._opened_at.pop()
        if start_counts.headlines < self._headlines:
            self._headed[start_counts.tags] = self._chars - start_counts.chars
        self._boundary(name)
        return name

    def _boundary(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self.end_line()
        parent = self._stack[-1]
        if name in LAYOUT_BLOCK_TAGS and not parent.is_furniture and parent.depth < 2:
            self.lines.append(Line())


def extract_page_lines(html: str) -> list[Line]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed.

    Scripts, styles and boilerplate are removed along with their content. A form, sidebar or widget
    containing the headline and most of the text is kept as an article wrapper. Outside an article,
    each layout tag emits a blank line. Malformed HTML is parsed on a best-effort basis in linear
    time.
    """
    parser = _PageParser().read(html)
    if wrapper_ids := parser.missed_wrappers():
        parser = _PageParser(wrapper_ids).read(html)
    return parser.lines
