"""Lenient, linear-time HTML parser that builds a tree of block elements and their text blocks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("article center div form main section td".split())
LANDMARKS = frozenset("aside dialog footer header menu nav".split())
BLOCKS = HEADINGS | CONTAINERS | LANDMARKS
BLOCKS |= set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hgroup li ol p pre".split()
)
BLOCKS |= set("summary table tbody tfoot th thead tr ul".split())

_LINE_BREAK_TAGS = frozenset(["br", "hr"])
_NO_CONTENT_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object option select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

# Keywords in class names, ids and roles: strong boilerplate signals, weak boilerplate signals, and article signals.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alertdialog breadcrumb breadcrumbs comment commentlist comments
    complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu menubar modal nav navbar
    navigation newsletter pager pagination popup promo replies respond sidebar signup sponsored subscribe toolbar
    topbar widget""".split()
)
_SUSPECT_WORDS = frozenset(
    """advertising alert banner discussion foot notice paywall recommended related reply share sharing social
    sponsor""".split()
)
_ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:--!?>|\Z)
           | (iframe|noembed|noframes|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier names such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:and|category|has|no|tag|with|without)[-_]\S*", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(frozen=True, slots=True)
class BoilerplateHints:
    """Signals for an element classified as boilerplate solely by its names (classes, id, role, etc.).

    Attributes:
        certain: A strong keyword matched, or the match is in the `role` attribute.
        whole: At least one name consists entirely of boilerplate keywords.
        mixed: The tag or another name identifies the element as an article.
        topic: The tokens of the id if it is the only matching name, otherwise empty.
    """

    certain: bool
    whole: bool
    mixed: bool
    topic: frozenset[str]


@dataclass(eq=False, slots=True)
class Element:
    """A block element in the parsed tree.

    `role` is "furniture" (boilerplate), "header", "article", "hidden" or empty. The totals aggregate the visible text
    in the element's subtree.
    """

    tag: str
    parent: "Element | None"
    classes: str = ""
    role: str = ""
    naming: BoilerplateHints | None = None
    blocks: int = 0
    characters: int = 0
    linked: int = 0
    points: float = 0.0
    own_points: float = 0.0

    @property
    def link_density(self) -> float:
        return min(self.linked / self.characters, 1.0) if self.characters else 0.0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries. `linked` is the number of characters inside links."""

    element: Element
    text: str
    linked: int


def tokenize_name(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORD_PATTERN.findall(name)))


def _classify_element(
    tag: str, attributes: str
) -> tuple[str, str, BoilerplateHints | None]:
    """Return an element's classes, role and boilerplate hints."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes = attrs.get("class", "")
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if hidden or tag in _SKIPPED_TAGS:
        return classes, "hidden", None
    # Ignore heading ids: they are usually generated from the heading text and do not indicate a role.
    element_id = "" if tag in HEADINGS else attrs.get("id", "")
    names = [classes, element_id, attrs.get("role", ""), attrs.get("itemprop", "")]
    # A short aria-label names a region, whereas a longer one is a title.
    if tag in ("div", "section") and len(attrs.get("aria-label", "").split()) in (1, 2):
        names.append(attrs["aria-label"])
    if tag == "form" or tag in LANDMARKS - {"header"}:
        return classes, "furniture", None
    names = [
        tokenize_name(name)
        for name in _MODIFIER_PATTERN.sub("", " ".join(names)).split()
    ]
    tokens = frozenset().union(*names)
    if keywords := tokens & _BOILERPLATE_WORDS | tokens & _SUSPECT_WORDS:
        matched = [name for name in names if name & keywords]
        topic = tokenize_name(element_id)
        certain = bool(
            tokens & _BOILERPLATE_WORDS
            or tokenize_name(attrs.get("role", "")) & keywords
        )
        mixed = tag in ("article", "main") or any(
            name & _ARTICLE_WORDS for name in names if name not in matched
        )
        whole = any(name <= keywords for name in matched)
        return (
            classes,
            "furniture",
            BoilerplateHints(
                certain, whole, mixed, topic if matched == [topic] else frozenset()
            ),
        )
    if tag == "header" or ("header" in tokens and tag in CONTAINERS):
        return classes, "header", None
    return (
        classes,
        "article" if tag in ("article", "main") or tokens & _ARTICLE_WORDS else "",
        None,
    )


def _clean_text(text: str) -> str:
    if "&" in text:
        text = unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
    return text


class _TreeBuilder:
    """Builds the element tree using a stack of open tags.

    Each stack entry is (tag, nearest block element, whether to skip its text, whether its text is suspect). Text is
    suspect inside an inline tag whose name contains a boilerplate keyword, and is kept only if its block also has
    non-suspect text.
    """

    def __init__(self):
        self.elements = [Element("body", None)]
        self.blocks = []
        self._stack = [("body", self.elements[0], False, False)]
        self._depths = defaultdict(list)
        self._descriptions = {}
        self._texts = []
        self._linked = 0
        self._has_plain_text = False

    def add_text(self, text: str) -> None:
        if not self._stack[-1][2]:
            self._texts.append(text := _clean_text(text))
            self._has_plain_text |= not (self._stack[-1][3] or text.isspace())
            if self._depths["a"]:
                self._linked += len(text.strip())

    def end_block(self) -> None:
        if self._texts:
            if self._has_plain_text and (
                text := " ".join("".join(self._texts).split())
            ):
                self.blocks.append(Block(self._stack[-1][1], text, self._linked))
            self._texts, self._linked, self._has_plain_text = [], 0, False

    def close(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if depths := self._depths[tag]:
            depth = depths[-1]
            # An inline end tag cannot close block elements that were opened inside it.
            if (
                tag in BLOCKS
                or tag in _SKIPPED_TAGS
                or self._stack[depth][1] is self._stack[-1][1]
            ):
                while len(self._stack) > depth:
                    self._depths[self._stack.pop()[0]].pop()

    def open(self, tag: str, attributes: str) -> None:
        if (tag, attributes) not in self._descriptions:
            self._descriptions[tag, attributes] = _classify_element(tag, attributes)
        classes, role, hints = self._descriptions[tag, attributes]
        if tag in BLOCKS:
            self.end_block()
            for implied_end_tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                if self._stack[-1][1].tag == implied_end_tag:
                    self.close(implied_end_tag)
            _, parent, skip_text, is_suspect = self._stack[-1]
            self.elements.append(element := Element(tag, parent, classes, role, hints))
            skip_text = skip_text or role == "hidden"
        else:
            if tag == "a":
                self.close("a")
            if (tag == "a" and "href" not in attributes.lower()) or (
                tag != "a" and attributes.endswith("/")
            ):
                return
            _, element, skip_text, is_suspect = self._stack[-1]
            # Ignore hints inside code, where syntax highlighters use class names such as "comment".
            if hints and not (self._depths["pre"] or self._depths["code"]):
                skip_text = skip_text or hints.whole
                is_suspect = True
            skip_text = skip_text or role == "hidden"
        self._depths[tag].append(len(self._stack))
        self._stack.append((tag, element, skip_text, is_suspect))


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into block elements (parents first) and visible text blocks (in document order).

    Accepts any input, including malformed HTML.
    """
    builder, offset = _TreeBuilder(), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > offset:
            builder.add_text(html[offset : match.start()])
        offset = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _NO_CONTENT_TAGS:
            continue
        if tag in _LINE_BREAK_TAGS:
            builder.end_block()
        elif closing_slash:
            builder.close(tag)
        else:
            builder.open(tag, attributes)
    builder.add_text(html[offset:])
    builder.end_block()
    return builder.elements, builder.blocks
