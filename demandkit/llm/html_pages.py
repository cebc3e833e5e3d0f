"""Parse possibly malformed HTML into nested elements, text blocks and a token sequence."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Matches comments, raw-text elements, tags and declarations, any of which may be truncated.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]) .*? (?:</\1\b[^>]*>?|\Z)
           | (/?[a-z][^\s/>]*) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | [!?/][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))["']?)?""")
# Numeric references far outside the Unicode range, which may exceed Python's int parsing limit.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{1000,};?")
_SERIAL_NUMBER = re.compile(r"[0-9]{3,}")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML tags grouped by their effect on text structure.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote address ul ol li dl dt dd figure figcaption hgroup summary caption".split()
)
_BLOCK_TAGS = FLOW_TAGS | frozenset(
    "div section article main header footer nav aside menu form fieldset legend dialog details "
    "center table thead tbody tfoot tr td th".split()
)
_IGNORED_TAGS = frozenset(
    "html head body area base col embed img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "template svg select button object video audio canvas".split()
)
# Maps a start tag to the open tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts aside banner breadcrumb breadcrumbs comment
    commentlist comments consent cookie copyright disqus footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related respond share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Keywords that indicate boilerplate about as often as article content.
_AMBIGUOUS_WORDS = frozenset(
    """advertising cookies disclaimer discussion feedback foot recommended replies reply responses
    side trending""".split()
)
# Keywords that describe only an element's position or layout, not its purpose.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons container content entry form
    global inline inner item items js left link links list main page panel post posts reader right
    section site slot stories text thread top unit user wrap wrapper""".split()
)
# Class names that describe an element's state or topic rather than its type.
_STATE_OR_TOPIC_CLASS = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*"
)
_SEMANTIC_TAGS = (
    _BOILERPLATE_TAGS | _NON_TEXT_TAGS | {"main", "form", "header", "article"}
)


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element spanning `page.blocks[start:end]`.

    `token` is a hash of its path from the root. `role` is "furniture" (boilerplate by tag or ARIA
    role), "named" (a form, or boilerplate by a whole class name or id), "suspect" (only a keyword
    in a class name or id suggests boilerplate), "header", "article", "main" or empty.
    """

    tag: str
    name: str
    role: str
    token: int
    parent: "Element | None"
    start: int
    end: int = 0
    n_nameless: int = 0


@dataclass(slots=True, eq=False)
class Block:
    """A contiguous run of text. `token` is a hash of the text and its element's path."""

    text: str
    element: Element
    token: int
    n_links: int
    link_chars: int


@dataclass
class Page:
    """A parsed page: its elements (root first), text blocks and tokens, all in document order.

    A token's lowest two bits are 0 for a start tag, 1 for an end tag and 2 for text.
    """

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def is_text_token(token):
    """Return whether a token (an int or a Column) represents text rather than a tag."""
    return token % 4 == 2


def parse_page(html: str) -> Page:
    """Parse an HTML document, inferring missing end tags and ignoring unmatched ones."""
    parser, parts = _PageParser(), _MARKUP.split(html)
    parser.add_text(parts[0])
    for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
        if tag and tag[0] == "/":
            parser.end_tag(tag[1:].lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.close(0)
    return parser.page


@dataclass(slots=True)
class _OpenTag:
    """An open tag on the parser stack, with its nearest block-level element and that one's depth."""

    tag: str
    element: Element
    element_depth: int
    hidden: bool = False
    in_link: bool = False


class _PageParser:
    def __init__(self):
        root = Element("body", "", "", 0, None, 0)
        self.page = Page([root], [], [root.token])
        self.stack = [_OpenTag("", root, 0)]
        self.depths = defaultdict(list, {"": [0]})
        self.texts = []
        self.n_links = 0
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        if not self.stack[-1].hidden:
            if "&" in text:
                text = unescape(_OVERSIZED_CHAR_REF.sub("�", text))
            self.texts.append(text)
            if self.stack[-1].in_link:
                self.link_chars += len(" ".join(self.texts[-1].split()))

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.add_text(" ")
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag not in _IGNORED_TAGS and (tag == "a" or not attributes.endswith("/")):
            if tag == self.stack[-1].tag == "a":
                self.end_tag("a")
            self.n_links += tag == "a"
            top = self.stack[-1]
            _, role, hidden = _classify_element(
                tag, attributes if tag in ("span", "ins") else ""
            )
            # Inside <pre>, class names such as "comment" are syntax highlighting, not boilerplate.
            hidden |= role in ("furniture", "named") and top.element.tag != "pre"
            in_link = top.in_link or tag == "a" and "href" in attributes.lower()
            self._push(
                _OpenTag(
                    tag, top.element, top.element_depth, top.hidden or hidden, in_link
                )
            )

    def end_tag(self, tag: str) -> None:
        if self.depths[tag]:
            depth = self.depths[tag][-1]
            # Closing an inline formatting tag must not close a block that was opened inside it.
            is_structural = tag in _BLOCK_TAGS or tag == "a" or self.stack[depth].hidden
            if is_structural or depth > self.stack[-1].element_depth:
                self.close(depth)
        elif tag in ("p", "br"):
            self.add_text(" ")

    def close(self, depth: int) -> None:
        """Close all open tags at `depth` or deeper."""
        while len(self.stack) > depth:
            top = self.stack[-1]
            if top.element_depth == len(self.stack) - 1:
                self._end_block()
                top.element.end = len(self.page.blocks)
                self.page.tokens.append(top.element.token + 1)
            self.depths[self.stack.pop().tag].pop()

    def _start_block(self, tag: str, attributes: str) -> None:
        while (
            top := self.stack[-1]
        ).element.tag == "p" or top.element.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self.close(top.element_depth)
        self._end_block()
        name, role, hidden = _classify_element(tag, attributes)
        path_segment = f"{tag}.{name}"
        if not name and tag in ("div", "td"):
            # Containers without a class or id can only be distinguished by their sibling index.
            top.element.n_nameless += 1
            path_segment = f"{tag}:{top.element.n_nameless}"
        token = _hash_token(path_segment, top.element)
        element = Element(tag, name, role, token, top.element, len(self.page.blocks))
        self.page.elements.append(element)
        self.page.tokens.append(token)
        self._push(
            _OpenTag(tag, element, len(self.stack), top.hidden or hidden, top.in_link)
        )

    def _push(self, open_tag: _OpenTag) -> None:
        self.depths[open_tag.tag].append(len(self.stack))
        self.stack.append(open_tag)

    def _end_block(self) -> None:
        if self.texts and (text := " ".join("".join(self.texts).split())):
            element = self.stack[-1].element
            block = Block(
                text,
                element,
                _hash_token(text, element) + 2,
                self.n_links,
                self.link_chars,
            )
            self.page.blocks.append(block)
            self.page.tokens.append(block.token)
        self.texts, self.n_links, self.link_chars = [], 0, 0


def _hash_token(text: str, parent: Element) -> int:
    return xxh3_64_intdigest(text.encode(), parent.token) >> 3 << 2


def _words(names: str) -> set[str]:
    return {
        part.lower()
        for part in _NAME_PART.findall(_STATE_OR_TOPIC_CLASS.sub("", names))
    }


def _is_boilerplate_name(words: set[str]) -> bool:
    """Return whether a name indicates boilerplate, e.g. "share-buttons" but not "market-share"."""
    other_words = words - _BOILERPLATE_WORDS
    return other_words != words and not other_words - _AMBIGUOUS_WORDS - _LAYOUT_WORDS


def _classify_element(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's (name, role, hidden), with page-specific numbers removed from the name."""
    if not attributes and tag not in _SEMANTIC_TAGS:
        return "", "", False
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    words = _words(names)
    # The id of a section or heading is an anchor generated from its title, not from its purpose.
    is_anchor = tag == "section" and "comments" not in words or tag in HEADING_TAGS
    words_per_name = map(
        _words, (attrs.get("class", "") if is_anchor else names).split()
    )
    role = attrs.get("role")
    hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in attrs.get("style", "").replace(" ", "")
    )
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        role = "furniture"
    elif "main" in (tag, role):
        role = "main"
    elif tag == "form" or any(map(_is_boilerplate_name, words_per_name)):
        role = "named"
    elif words & _BOILERPLATE_WORDS or words & _AMBIGUOUS_WORDS:
        role = "suspect"
    elif tag == "header" or "header" in words:
        role = "header"
    else:
        role = "article" if "article" in (tag, role) else ""
    return _SERIAL_NUMBER.sub("", "".join(names.split()[:1])), role, hidden
