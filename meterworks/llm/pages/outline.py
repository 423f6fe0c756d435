"""Parse a page into a token sequence of block element starts, block element ends and text blocks.

A token's key includes its DOM path, so the same tag or text produces different tokens in different
contexts. Template inference depends on this.
"""

from collections import Counter
from dataclasses import dataclass, field

from xxhash import xxh64_intdigest

from meterworks.llm.pages.markup import (
    CONTAINER_TAGS,
    IMPLIED_END_TAGS,
    BOILERPLATE_TAGS,
    PARAGRAPH_TAGS,
    VOID_TAGS,
    describe_element,
    tokenize_html,
)

# Token kinds: a text block, an element end, and one start kind per element type.
TEXT, END, HEADLINE, PARAGRAPH, ARTICLE, MAIN, NAMED_DIV, UNNAMED_DIV, BOX = range(9)
_KINDS = {"h1": HEADLINE, "article": ARTICLE, "main": MAIN, "div": NAMED_DIV}

# A container with multiple links is a menu if its fraction of non-link text is below this ratio.
_MENU_PROSE_RATIO = 0.2
# A container with a headline and this many non-link characters is content, regardless of its name.
_WRAPPER_PROSE = 300

OUTLINE_FIELDS = (
    "keys array<long>, kinds array<byte>, parents array<int>, furniture array<boolean>,"
    " prose array<int>, texts array<string>"
)


@dataclass
class Outline:
    """Parallel lists with one entry per token. The first token is the page root."""

    keys: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    parents: list[int] = field(
        default_factory=list
    )  # start index of the parent or closed element
    furniture: list[bool] = field(
        default_factory=list
    )  # whether it starts a boilerplate element
    prose: list[int] = field(default_factory=list)  # number of non-link characters
    texts: list[str] = field(default_factory=list)

    def add(
        self, key: int, kind: int, parent: int, text: str = "", prose_chars: int = 0
    ) -> int:
        """Append a token and return its index."""
        self.keys.append(key)
        self.kinds.append(kind)
        self.parents.append(parent)
        self.furniture.append(False)
        self.prose.append(prose_chars)
        self.texts.append(text)
        return len(self.keys) - 1


def outline(page: str) -> Outline:
    """Parse a page into tokens, inferring missing end tags and ignoring unmatched ones."""
    builder = _OutlineBuilder()
    for text, tag, is_end, attributes in tokenize_html(page):
        if text:
            builder.write(text)
        if is_end:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
    builder.end_block("")
    return builder.outline


@dataclass(slots=True)
class _Block:
    tag: str
    place: int
    marks: set[str]
    unnamed: int = 0
    prose: int = 0
    linked: int = 0
    links: int = 0
    has_headline: bool = False
    has_main: bool = False


class _OutlineBuilder:
    def __init__(self) -> None:
        self.outline = Outline()
        self._blocks = [_Block("", self.outline.add(0, BOX, -1), set())]
        self._open = Counter([""])
        self._pieces: list[str] = []
        self._linked, self._in_link = 0, False
        # The inline boilerplate element being skipped: (tag, nesting depth, enclosing block).
        self._muted: tuple[str, int, _Block] | None = None

    def write(self, text: str) -> None:
        if not self._muted:
            self._pieces.append(text)
            self._linked += self._in_link and len(" ".join(text.split())) + 1

    def start(self, tag: str, attributes: str) -> None:
        if tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS:
            self._start_block(tag, attributes)
        elif tag in ("br", "hr"):
            self._flush()
        elif (
            tag not in VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            self._start_inline(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._muted and self._muted[0] == tag:
            _, depth, block = self._muted
            self._muted = (tag, depth - 1, block) if depth > 1 else None
        elif self._open[tag]:
            self.end_block(tag)
        elif tag in ("p", "br"):
            self._flush()

    def end_block(self, tag: str) -> None:
        """Close the innermost block with this tag and all blocks nested in it."""
        self._flush()
        while self._pop().tag != tag:
            pass

    def _start_inline(self, tag: str, attributes: str) -> None:
        if self._muted:
            skipped_tag, depth, block = self._muted
            self._muted = skipped_tag, depth + (tag == skipped_tag), block
        elif tag == "a":
            self._in_link = True
            self._blocks[-1].links += 1
        # Ignore the "comment" marker on inline elements: syntax highlighters use it for code comments.
        elif tag in BOILERPLATE_TAGS or (
            attributes and describe_element(tag, attributes)[2] - {"comment"}
        ):
            self._muted = tag, 1, self._blocks[-1]

    def _start_block(self, tag: str, attributes: str) -> None:
        self._flush()
        while self._blocks[-1].tag == "p" or self._blocks[
            -1
        ].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        parent = self._blocks[-1]
        name, role, markers = (
            describe_element(tag, attributes) if attributes else ("", "", set())
        )
        kind = _KINDS.get(role) or _KINDS.get(
            tag, PARAGRAPH if tag in PARAGRAPH_TAGS else BOX
        )
        if tag in BOILERPLATE_TAGS or (tag == "article" and self._open[tag]):
            markers.add(tag)
        if tag in ("div", "td") and not name:
            # Unnamed containers can only be distinguished by their position among siblings.
            parent.unnamed += 1
            name = str(parent.unnamed)
            kind = UNNAMED_DIV if tag == "div" else kind
        start_idx = self.outline.add(
            self._key(parent, f"<{tag} {name}"), kind, parent.place
        )
        self._blocks.append(_Block(tag, start_idx, markers))
        self._open[tag] += 1

    def _pop(self) -> _Block:
        block = self._blocks.pop()
        self._open[block.tag] -= 1
        self._in_link = False
        if self._muted and self._muted[2] is block:
            self._muted = None
        self.outline.add(self._key(block, "</"), END, block.place)
        if self._blocks:
            parent = self._blocks[-1]
            kind = self.outline.kinds[block.place]
            block.has_main |= kind == MAIN or (kind == ARTICLE and block.has_headline)
            if self._is_furniture(block, kind):
                self.outline.furniture[block.place] = True
            else:
                parent.prose += block.prose
                parent.linked += block.linked
                parent.links += block.links
                parent.has_headline |= block.has_headline or kind == HEADLINE
                parent.has_main |= block.has_main
        return block

    def _is_furniture(self, block: _Block, kind: int) -> bool:
        """Check for boilerplate, ignoring markers on main content wrappers and article headers."""
        wraps_content = block.has_main or (
            block.has_headline and block.prose >= _WRAPPER_PROSE
        )
        if wraps_content and block.marks.isdisjoint(("aside", "article")):
            return False
        if kind in (HEADLINE, PARAGRAPH):
            return bool(block.marks - {"header"})
        if block.has_headline:
            in_content = self._open["article"] or self._open["main"]
            return bool(block.marks - ({"form", "header"} if in_content else {"form"}))
        is_menu = block.links > 1 and block.prose < _MENU_PROSE_RATIO * (
            block.prose + block.linked
        )
        return bool(block.marks) or (is_menu and kind != ARTICLE)

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = self._blocks[-1]
            link_chars = min(self._linked, len(text))
            self.outline.add(
                self._key(block, text), TEXT, block.place, text, len(text) - link_chars
            )
            block.prose += len(text) - link_chars
            block.linked += link_chars
        self._pieces, self._linked = [], 0

    def _key(self, block: _Block, value: str) -> int:
        return xxh64_intdigest(value.encode(), self.outline.keys[block.place]) >> 1
