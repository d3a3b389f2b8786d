"""Parse HTML into leaf text blocks in a single linear pass, tolerating malformed markup."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Element categories from the HTML standard. Any other element is a block boundary.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q "
    "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
    "option": {"option"},
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !--(?:-?>|.*?(?:-->|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![\w-])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-sidebar` or `tag-ads` don't describe the element's own role.
_MODIFIER = re.compile(r"(?<![\w-])(?:has|with|without|no|tag|category)[-_]\S*+")
_STEM_LENGTH = len(".advert")
_INVISIBLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_HUGE_REFERENCE = re.compile("&#0*+[0-9]{8,};?")
_LEADING_ZEROS = re.compile("&#0+(?=[0-9])")


@dataclass(slots=True)
class Element:
    """An HTML element with its tag, class/id/role tokens and position in the DOM tree.

    `box` is the index of the nearest block-level element, either this element or an ancestor.
    """

    tag: str
    names: tuple[str, ...] = ()
    parent: int = 0
    box: int = 0
    depth: int = 0
    unseen: bool = False
    in_link: bool = False


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags.

    `element` is the index of the innermost element containing the whole block. `junction` is the
    depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: int
    junction: int
    link_chars: int


@dataclass
class Page:
    """A parsed page, with elements in preorder (root first) and blocks in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("#root")])
    blocks: list[Block] = field(default_factory=list)


def parse_page(source: str) -> Page:
    """Parse HTML into visible text blocks, decoding entities and collapsing whitespace.

    Scripts, styles, comments, the title, form controls and hidden elements produce no blocks.
    """
    parser = _BlockParser()
    position = 0
    while match := _MARKUP.search(source, position):
        if match.start() > position:
            parser.text(source[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            if not attributes.endswith("/"):
                position = _RAW_TEXT_END[tag].search(source, position).start()
        elif tag:
            parser.start(tag, attributes)
    parser.text(source[position:])
    parser.end_block()
    return parser.page


class _BlockParser:
    """Tracks the stack of open elements and buffers text until the next block-level tag."""

    def __init__(self) -> None:
        self.page = Page()
        self._open = [0]
        self._open_tags: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._block: Block | None = None
        self._shallowest = 0

    def text(self, raw_text: str) -> None:
        parent = self.page.elements[self._open[-1]]
        if parent.unseen:
            return
        text = _decode_entities(raw_text) if "&" in raw_text else raw_text
        self._parts.append(text)
        if not (visible_chars := len(text.strip())):
            return
        if self._block is None:
            self._block = Block("", self._open[-1], self._shallowest, 0)
        elif self._shallowest < self.page.elements[self._block.element].depth:
            self._block.element = self._open[self._shallowest]
        self._block.link_chars += visible_chars * parent.in_link
        self._shallowest = parent.depth

    def start(self, tag: str, attributes: str) -> None:
        elements = self.page.elements
        if tag not in INLINE_TAGS and tag not in NON_PROSE_TAGS:
            to_close = IMPLIED_END_TAGS.get(tag, ())
            while tag != "br" and (
                (open_tag := self._box().tag) in to_close or open_tag in ("p", "head")
            ):
                self._close(open_tag)
            if not elements[self._open[-1]].unseen:
                self.end_block()
        if tag in VOID_TAGS or (
            attributes.endswith("/") and (tag == "svg" or self._open_tags["svg"])
        ):
            return
        tokens, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
        parent = elements[self._open[-1]]
        element = Element(
            tag,
            # Classes on <html> and <body> describe the overall layout, not a specific section.
            names=() if tag in ("html", "body") else tokens,
            parent=self._open[-1],
            box=parent.box if tag in INLINE_TAGS else len(elements),
            depth=len(self._open),
            unseen=parent.unseen or is_hidden or tag in NON_PROSE_TAGS,
            in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
        )
        self._open.append(len(elements))
        self._open_tags[tag].append(element.depth)
        elements.append(element)

    def end(self, tag: str) -> None:
        depths = self._open_tags[tag]
        if tag in INLINE_TAGS:
            # A misnested inline end tag must not close block-level elements opened inside it.
            if depths and depths[-1] > self._box().depth:
                self._close(tag)
            return
        if depths:
            self._close(tag)
        if not (
            tag in RAW_TEXT_TAGS
            or tag in NON_PROSE_TAGS
            or self.page.elements[self._open[-1]].unseen
        ):
            self.end_block()

    def end_block(self) -> None:
        if self._block is not None:
            self._block.text = " ".join("".join(self._parts).split())
            self.page.blocks.append(self._block)
        self._block, self._parts = None, []

    def _box(self) -> Element:
        return self.page.elements[self.page.elements[self._open[-1]].box]

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with its open descendants."""
        depth = self._open_tags[tag][-1]
        while len(self._open) > depth:
            self._open_tags[self.page.elements[self._open.pop()].tag].pop()
        self._shallowest = min(self._shallowest, depth - 1)


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's class, id, role and itemprop tokens, and whether it is hidden."""
    tokens, is_hidden = [], False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role", "itemprop"):
            words = [
                f".{word.lower()}"
                for word in _NAME_WORD.findall(_MODIFIER.sub("", value))
            ]
            # Add stems so that a model trained only on `comments` also recognises `commentlist`.
            tokens += words + [
                word[:_STEM_LENGTH] for word in words if len(word) > _STEM_LENGTH
            ]
        elif name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            is_hidden = True
    return tuple(tokens), is_hidden


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Sanitise numeric references first: Python rejects integers with thousands of digits.
        text = _LEADING_ZEROS.sub("&#", _HUGE_REFERENCE.sub("�", text))
    return html.unescape(text)
