"""Parse possibly malformed HTML into well-nested block elements and text tokens."""

import html
import re
import zlib
from functools import cached_property
from itertools import takewhile
from typing import NamedTuple

# Label prefixes for elements whose markup identifies them as boilerplate or as a header.
FURNITURE, HEADER = "!", "^"
TEXT = "#text"

# HTML tags grouped by nesting behaviour and purpose.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote li dt dd figcaption caption address summary".split()
)
_CONTAINER_TAGS = frozenset("div section td center".split())
_BLOCK_TAGS = (PROSE_TAGS | _CONTAINER_TAGS).union(
    "article aside details dialog dl fieldset figure footer form header hgroup main menu nav ol"
    " table tbody tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset("body head html".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADING_TAGS,
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Keywords in class names, ids and roles that indicate non-article content.
_HEADER_WORDS = frozenset("banner header masthead".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer"
    " gdpr login menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies reply search share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <(?:[!?]|/(?![A-Za-z]))[^>]*>?
      | <(/?)([A-Za-z][^\s/>]*) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"(?<![^\W_])[^\W\d_]*+\d++[^\W_]++")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SERIAL_OR_SIGN = re.compile(r"\d{3,}|[^\w-]", re.ASCII)
_NAME_IN_LABEL = re.compile(r"\.[^:]*")
_LINE_BREAK = "\N{LINE SEPARATOR}"
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 100


class Element:
    """A block element or a ``TEXT`` token, where ``linked`` counts the characters inside links.

    The label identifies the element across pages that share a template. It consists of the marker,
    tag and first class, plus the first child's tag for generic containers.
    """

    def __init__(self, tag: str, name: str = "", marker: str = ""):
        self.tag, self.name, self.mark = tag, name, marker
        self.children: list[Element] = []
        self.parts: list[str] = []
        self.linked = 0
        self.open_text: Element | None = None

    @cached_property
    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    @property
    def digest(self) -> int:
        return zlib.crc32(self.text.encode())

    @cached_property
    def label(self) -> str:
        name = f".{self.name}" if self.name else ""
        suffix = (
            f":{self.children[0].tag}"
            if self.tag in _CONTAINER_TAGS and self.children
            else ""
        )
        return f"{self.mark}{self.tag}{name}{suffix}"


class _OpenTag(NamedTuple):
    """An open tag and the element that receives its content (the parent's, for inline markup)."""

    tag: str
    element: Element
    in_link: bool


def parse_page(page: str) -> Element:
    """Parse a page into a tree of blocks, stripping inline markup, comments, scripts and styles."""
    root = Element("body")
    stack, pos = [_OpenTag("", root, False)], 0
    while match := _MARKUP.search(page, pos):
        _add_text(stack[-1], page[pos : match.start()])
        pos, (slash, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if tag in ("br", "hr"):
            _add_line_break(stack[-1].element, ends_block=tag == "hr")
        elif not tag or tag in _VOID_TAGS or tag in _IGNORED_TAGS:
            continue
        elif slash:
            _close_tag(stack, tag)
        elif attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a":
            continue
        elif tag in _RAW_TEXT_TAGS:
            end_tag = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, pos)
            pos = end_tag.start() if end_tag else len(page)
        else:
            _open_tag(stack, tag, attributes)
    _add_text(stack[-1], page[pos:])
    return root


def to_wildcard_label(label: str) -> str:
    """Replace the name in a label with a wildcard. Labels without a name are unchanged."""
    return _NAME_IN_LABEL.sub(".*", label, count=1)


def _add_text(parent: _OpenTag, raw_text: str) -> None:
    if not raw_text:
        return
    text = html.unescape(raw_text)
    block = parent.element
    if block.open_text is None:
        if not text.strip():
            return
        block.open_text = Element(TEXT)
        block.children.append(block.open_text)
    block.open_text.parts.append(text)
    if parent.in_link:
        block.open_text.linked += len(" ".join(text.split()))


def _add_line_break(block: Element, ends_block: bool) -> None:
    """Add a line break. A single break becomes a space; two in a row end the text token."""
    if block.open_text is None:
        return
    trailing_whitespace = takewhile(str.isspace, reversed(block.open_text.parts))
    if ends_block or _LINE_BREAK in trailing_whitespace:
        block.open_text = None
    else:
        block.open_text.parts.append(_LINE_BREAK)


def _open_tag(stack: list[_OpenTag], tag: str, attributes: str) -> None:
    name, marker = _get_name_and_marker(tag, attributes)
    if tag in _BLOCK_TAGS:
        while (
            current_tag := stack[-1].element.tag
        ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
            _close_tag(stack, current_tag)
    del stack[_MAX_DEPTH:]
    _, element, in_link = stack[-1]
    if tag in _BLOCK_TAGS:
        element.open_text = None
    if tag in _BLOCK_TAGS or marker:
        element.children.append(Element(tag, name, marker))
        element = element.children[-1]
    stack.append(
        _OpenTag(tag, element, in_link or (tag == "a" and "href" in attributes.lower()))
    )


def _close_tag(stack: list[_OpenTag], tag: str) -> None:
    """Close the innermost matching tag and its descendants. Inline tags cannot close a block."""
    if tag in _BLOCK_TAGS:
        stack[-1].element.open_text = None
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag == tag:
            del stack[depth:]
            return
        if stack[depth].tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
            return


def _get_name_and_marker(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's first class or id, with serial numbers stripped, and its marker."""
    marker = (
        FURNITURE if tag in _BOILERPLATE_TAGS else HEADER if tag == "header" else ""
    )
    if not attributes:
        return "", marker
    values = {
        key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)
    }
    # Heading ids and syntax-highlighting classes describe content rather than layout.
    names = [
        values.get("class", ""),
        "" if tag in HEADING_TAGS else values.get("id", ""),
    ]
    cleaned_names = _GENERATED_NAME.sub("", " ".join([*names, values.get("role", "")]))
    words = {word.lower() for word in _NAME_WORD.findall(cleaned_names)}
    if tag not in _BLOCK_TAGS:
        words.discard("comment")
    if (
        words & _BOILERPLATE_WORDS
        or "hidden" in values
        or _INVISIBLE.search(values.get("style", ""))
    ):
        marker = FURNITURE
    elif words & _HEADER_WORDS and tag not in HEADING_TAGS:
        marker = marker or HEADER
    first_name = next(iter(" ".join(names).split()), "")
    return _SERIAL_OR_SIGN.sub("", first_name)[:40], marker
