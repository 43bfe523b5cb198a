"""Parse a web page into leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from scenebook.llm.html_hints import TAG, Hint, classify_element

# HTML element categories: inline (no text break), void (no end tag) and invisible (no visible text).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The open elements that each start tag implicitly closes. Any block-level tag also closes a paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}, "body": {"head"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)
# Elements that group blocks, and the ancestor tags tracked for each block.
CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)
TRACKED_TAGS = (
    CONTAINER_TAGS - {"body"}
    | INVISIBLE_TAGS
    | frozenset("a blockquote dl figure head ol pre table ul".split())
)

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Roles derived from an element's ancestors: a header inside the content, and an article inside another article.
TITLE, NESTED = "title", "nested"


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its inherited state: enclosing `tags`, and `marks`, the enclosing elements with a `hint`.

    `marks` keeps only the innermost element for each hint. `box` is the nearest container (an element that groups
    blocks, as opposed to a paragraph, list or similar), and `boxes` holds the child containers.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    hint: Hint | None = None
    is_content: bool = False
    in_content: bool = False
    tags: frozenset[str] = frozenset()
    marks: tuple["Element", ...] = ()
    unseen: bool = False
    block_tag: str = ""
    box: "Element | None" = None
    boxes: list["Element"] = field(default_factory=list)
    opened_at: int = 0
    closed_at: float = float("inf")

    def child(
        self, tag: str, attributes: dict[str, str | None], block_index: int
    ) -> "Element":
        """Create a child element that opens at `block_index`."""
        is_content, hint = classify_element(tag, attributes)
        if hint and hint.firm and hint.role == "header" and self.in_content:
            hint = Hint(TITLE, hint.basis)
        elif tag == "article" and tag in self.tags and not (hint and hint.firm):
            is_content, hint = False, Hint(NESTED, TAG)
        is_hidden = "hidden" in attributes or bool(
            attributes and HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        child = Element(
            tag,
            self,
            classes=attributes.get("class") or "",
            hint=hint,
            is_content=is_content,
            in_content=self.in_content or is_content,
            tags=self.tags | {tag} if tag in TRACKED_TAGS else self.tags,
            marks=self.marks,
            unseen=self.unseen or is_hidden or tag in INVISIBLE_TAGS,
            block_tag=(
                self.block_tag if tag in INLINE_TAGS or tag in INVISIBLE_TAGS else tag
            ),
            box=self.box,
            opened_at=block_index,
        )
        if hint:
            child.marks = (
                *(ancestor for ancestor in self.marks if ancestor.hint != hint),
                child,
            )
        if tag in CONTAINER_TAGS:
            child.box = child
            self.boxes.append(child)
        return child

    def holds(self, block_index: int) -> bool:
        """Return whether this element contains the block at `block_index`."""
        return self.opened_at <= block_index < self.closed_at


@dataclass(slots=True)
class Block:
    text: str
    element: Element
    link_share: float


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements, handling missing and unmatched end tags, and collects each block's text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = Element("")
        self._open.box = self._open
        self._open_tags = Counter()
        self._parts: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in INLINE_TAGS and tag not in INVISIBLE_TAGS
        if is_block and not self._open.unseen:
            self.end_block()
        if tag in VOID:
            return
        if tag == "a":
            self.handle_endtag("a")
        while (
            is_block
            and not INVISIBLE_TAGS & self._open.tags
            and self._open.block_tag in {"p", *IMPLIED_END_TAGS.get(tag, ())}
        ):
            self.handle_endtag(self._open.block_tag)

        self._open = self._open.child(
            tag,
            {name: value for name, value in attrs if name != "href"},
            len(self.blocks),
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            tag not in INLINE_TAGS
            and tag not in INVISIBLE_TAGS
            and not self._open.unseen
        ):
            self.end_block()
        if tag in HEADING_TAGS and self._open.block_tag in HEADING_TAGS:
            tag = self._open.block_tag
        target_depth = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_depth >= 0 and (
            tag not in INLINE_TAGS or self._open.tag in INLINE_TAGS
        ):
            self._open.closed_at = len(self.blocks)
            self._open_tags[self._open.tag] -= 1
            self._open = self._open.parent

    def handle_data(self, data: str) -> None:
        if not self._open.unseen:
            self._parts.append((data, self._open))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. Some versions of the base class fail on unknown sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text as a block, assigned to the element that contains its longest fragment."""
        parts, self._parts = self._parts, []
        if parts and (text := " ".join("".join(data for data, _ in parts).split())):
            lengths = [len(data.strip()) for data, _ in parts]
            link_chars = sum(
                length
                for length, (_, element) in zip(lengths, parts)
                if "a" in element.tags
            )
            self.blocks.append(
                Block(
                    text,
                    parts[lengths.index(max(lengths))][1],
                    link_chars / sum(lengths),
                )
            )


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks
