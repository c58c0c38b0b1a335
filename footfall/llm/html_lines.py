"""Parse an HTML page into lines of text, one per block element, and align the lines of two pages."""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The zone of a line, inferred from the page's markup. FURNITURE marks boilerplate.
ARTICLE = "a"
MAIN = "m"
FURNITURE = "f"
UNMARKED = "u"

# Tags grouped by their role in HTML.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)

# Keywords in a class, id or role that indicate site boilerplate rather than article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)
_MODIFIER_WORDS = frozenset("and category has no tag with without".split())

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# No code point is this large, and Python raises an error when parsing an integer with thousands of digits.
_OVERLONG_REFERENCE = re.compile("&#[0-9]{100,};?")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Line(NamedTuple):
    zone: str
    text: str


def extract_lines(page: str) -> list[Line]:
    """Return each block's text with entities decoded and whitespace collapsed. Tolerates malformed HTML."""
    parser, offset = _LineParser(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > offset:
            parser.add_text(page[offset : match.start()])
        offset = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page[offset:])
    parser.end_line()
    return parser.lines


def lcs_indices(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence, using linear space (Hirschberg, 1975)."""
    common = set(left) & set(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common
    ]
    right_iter = iter(right)
    if all(value in right_iter for value in left):
        return indices
    mid = len(left) // 2
    totals = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(totals.argmax())
    before = lcs_indices(left[:mid], right[:split])
    after = lcs_indices(left[mid:], right[split:])
    return [indices[i] for i in before] + [indices[mid + i] for i in after]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of `left` and each prefix of `right`."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_array == value))
        )
    return lengths


class _LineParser:
    """Tracks the stack of open elements and collects the page's lines."""

    def __init__(self):
        self.lines: list[Line] = []
        self._open = [("", UNMARKED)]
        self._depth = Counter()
        self._line_zone = UNMARKED
        self._parts = []
        self._only_links = True

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._depth["p"]:
            self.close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._open[-1][0] == tag:
            self.close(tag)
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            self._open.append((tag, _zone(tag, attributes, self._open[-1][1])))
            self._depth[tag] += 1
        if tag in _BLOCK_TAGS:
            self.end_line()

    def close(self, tag: str) -> None:
        depth = self._depth[tag]
        while depth and self._depth[tag] == depth:
            self._depth[self._open.pop()[0]] -= 1
        if tag in _BLOCK_TAGS:
            self.end_line()

    def add_text(self, text: str) -> None:
        """Append text to the current line, skipping inline boilerplate such as buttons."""
        if self._open[-1][1] != FURNITURE or self._line_zone == FURNITURE:
            self._parts.append(html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)))
            self._only_links &= self._depth["a"] > 0 or not any(map(str.isalnum, text))

    def end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                is_menu = self._only_links and self._line_zone != ARTICLE
                self.lines.append(Line(FURNITURE if is_menu else self._line_zone, text))
            self._parts, self._only_links = [], True
        self._line_zone = self._open[-1][1]


def _zone(tag: str, attributes: str, parent_zone: str) -> str:
    if tag in ("html", "body"):
        return parent_zone
    keywords = _extract_attribute_keywords(attributes) if attributes else ()
    if tag == "main" and parent_zone != ARTICLE:
        return MAIN
    is_site_header = (
        tag == "header" or "header" in keywords
    ) and parent_zone == UNMARKED
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or is_site_header
        or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    ):
        return FURNITURE
    if "hidden" in keywords:
        return FURNITURE
    return ARTICLE if tag == "article" or "articlebody" in keywords else parent_zone


def _extract_attribute_keywords(attributes: str) -> set[str]:
    """Return the keywords in an element's class, id, role and itemprop, plus `hidden` if the element is hidden."""
    keywords = set()
    for attribute, value in _ATTRIBUTE.findall(attributes.lower()):
        if attribute in ("class", "id", "role", "itemprop"):
            keywords.update(*map(_tokenize_name, value.split()))
        elif attribute == "hidden" or (
            attribute == "style" and "display:none" in value.replace(" ", "")
        ):
            keywords.add("hidden")
    return keywords


@functools.lru_cache(maxsize=4096)
def _tokenize_name(name: str) -> frozenset[str]:
    """Split a name into keywords, ignoring false positives: `has-sidebar` is a wrapper, `overflow-hidden` is visible."""
    words = (
        frozenset(re.findall("[a-z]+", name))
        if not re.search("[0-9][a-z]", name)
        else frozenset()
    )
    return words - {"hidden"} if words.isdisjoint(_MODIFIER_WORDS) else frozenset()
