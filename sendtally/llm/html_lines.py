"""Extract text lines from a web page, dropping what its markup identifies as boilerplate.

Crawled HTML is often malformed, so parsing is lenient: an end tag closes any elements opened
inside it, unmatched end tags are ignored, and the end of the page closes all remaining elements.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements that begin and end a line.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Elements that are implicitly closed by a sibling with the same tag.
_SIBLING_CLOSED_TAGS = frozenset("li dd dt td th tr option".split())

# Tags, roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sharing sidebar
    social sponsor sponsored subscribe""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)

# Keep at most eight digits: that already exceeds the Unicode range, and Python rejects integer
# strings with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

_FURNITURE = 1
_ARTICLE = 2
_MAIN = 4
_LINK = 8
_HEADING_GROUP = 16


class PageLines(NamedTuple):
    """Candidate article lines, and whether the markup explicitly declares them as an article."""

    lines: list[str]
    declared: bool


def extract_page_lines(html: str) -> PageLines:
    """Extract the page's article lines, falling back to its main content, then the whole page.

    Character references are decoded and whitespace within a line is collapsed to a single space.
    Outside a declared article, link-only lines are dropped as navigation.
    """
    lines = _PageParser().read(html)
    content = [
        (text, zone) for text, zone in lines if not zone & (_FURNITURE | _HEADING_GROUP)
    ]
    if article_lines := [text for text, zone in content if zone & _ARTICLE]:
        return PageLines(article_lines, True)
    non_link_lines = [(text, zone) for text, zone in content if not zone & _LINK]
    main_lines = [text for text, zone in non_link_lines if zone & _MAIN]
    return PageLines(main_lines or [text for text, _ in non_link_lines], False)


class _PageParser:
    """Single-pass HTML parser that tracks a stack of open elements and their content zones."""

    def __init__(self) -> None:
        self._open = [("", 0)]
        self._depths: Counter[str] = Counter()
        self._parts: list[str] = []
        self._line_zone = -1
        self._lines: list[tuple[str, int]] = []

    def read(self, html: str) -> list[tuple[str, int]]:
        """Return each line with a bitmask of the zones that contain all of its text."""
        tokens = _MARKUP_PATTERN.split(html)
        self._text(tokens[0])
        for closing, tag, attributes, text in zip(*(tokens[i::5] for i in range(2, 6))):
            if tag:
                tag = tag.lower()
                if self._parts and tag in _BLOCK_TAGS:
                    self._end_line()
                if closing:
                    self._close(tag)
                elif tag not in _VOID_TAGS and not attributes.endswith(
                    (" /", '"/', "'/")
                ):
                    self._start(tag, attributes)
            if text:
                self._text(text)
        self._end_line()
        return self._lines

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1][0] == tag:
            self._close(tag)
        self._open.append((tag, _content_zone(tag, attributes, self._open[-1][1])))
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None if self._depths.get(tag) else tag
        while closed_tag != tag:
            closed_tag, _ = self._open.pop()
            self._depths[closed_tag] -= 1

    def _text(self, text: str) -> None:
        zone = self._open[-1][1]
        if not zone & _FURNITURE:
            text = unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
            self._parts.append(text)
            if text.strip(" \t\r\n\xa0|·»›/-"):
                self._line_zone &= zone

    def _end_line(self) -> None:
        if line := " ".join("".join(self._parts).split()):
            zone = self._open[-1][1] if self._line_zone < 0 else self._line_zone
            self._lines.append((line, zone))
        self._parts, self._line_zone = [], -1


def _content_zone(tag: str, attributes: str, parent_zone: int) -> int:
    if attributes and tag not in ("html", "body", "main"):
        tag = _infer_tag_from_attributes(attributes) or tag
    if tag == "main":
        # Elements that wrap the main content (e.g. a form) are layout, not boilerplate.
        return parent_zone & ~_FURNITURE | _MAIN
    if tag == "header" and parent_zone & (_ARTICLE | _MAIN):
        return parent_zone | _HEADING_GROUP
    if tag in _BOILERPLATE_TAGS:
        return parent_zone | _FURNITURE
    if tag in ("h1", "h2"):
        return parent_zone & ~_HEADING_GROUP
    return parent_zone | {"article": _ARTICLE, "a": _LINK}.get(tag, 0)


def _infer_tag_from_attributes(attributes: str) -> str | None:
    """Return the semantic tag implied by an element's attributes, if any."""
    values = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if values.get("role") == "main":
        return "main"
    labels = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    # Skip labels like "has-sidebar" and "tag-social", which describe the content, not the element.
    element_labels = (
        label
        for label in labels
        if not re.match("(has|with|no|tag|category)[-_]", label)
    )
    words = re.findall("[a-z]+", " ".join(element_labels))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if is_hidden or not _BOILERPLATE_KEYWORDS.isdisjoint(words):
        return "aside"
    if "header" in words:
        return "header"
    is_article = (
        values.get("role") == "article" or values.get("itemprop") == "articlebody"
    )
    return "article" if is_article else None
