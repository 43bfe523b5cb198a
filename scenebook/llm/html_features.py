"""Extract features for a page's leaf blocks from their text, their ancestors' hints and their position in the page."""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import prod

from scenebook.llm.html_blocks import HEADING_TAGS, NESTED, TITLE, Block, Element
from scenebook.llm.html_hints import CONTENT_ROLE, TAG

SUBHEADING_TAGS = HEADING_TAGS - {"h1"}

# Phrases typical of notices and ads, and headings that introduce comments and teasers after an article.
BOILERPLATE_PATTERN = re.compile(
    r"©|rights reserved|cookies|privacy policy|subscribe|sign (in|up)|advertisement|read more"
)
CLOSING_HEADING_PATTERN = re.compile(
    r"(\d+ |no |(reader|user)s?'? )?(comments?|replies|kommentare|commentaires|comentarios)[\W\d]*|\d+ responses?"
    r"|leave a (comment|reply)|(related|more|popular) (articles|posts|stories)|you (may|might) also like",
    re.IGNORECASE,
)

# Scoring of article candidates: the weights of text under a strong hint, a weak hint and a headline, and the bonus,
# in characters, for a container that is marked up as an article.
STRONG_HINT_WEIGHT = 0.02
WEAK_HINT_WEIGHT = 0.5
HEADLINE_WEIGHT = 5
MARK_CHARS = 200


def _enclosing_containers(element: Element | None) -> Iterator[Element]:
    """Yield the element's containers from innermost to outermost."""
    while element:
        yield element.box
        element = element.box.parent


def _is_sentence(block: Block) -> bool:
    return block.text[-1] in '.!?…。"”'


def _is_boilerplate(block: Block) -> bool:
    return len(block.text) < 200 and bool(
        BOILERPLATE_PATTERN.search(block.text.lower())
    )


class _Page:
    """The blocks of a non-empty page, and the container most likely to hold its `article`."""

    def __init__(self, blocks: list[Block]):
        self.blocks = blocks
        self._groups = [
            next(filter(self._is_group, _enclosing_containers(block.element)))
            for block in blocks
        ]
        self._links_before = [0, *accumulate(block.link_share for block in blocks)]
        self.appended = list(self._under_closing_headings())
        self._core, self.article = self._find_article()
        self._places = self._span(self.article)
        self._headlines = [
            index
            for index, block in enumerate(blocks)
            if block.element.block_tag == "h1"
        ]
        self._is_headed = any(index in self._places for index in self._headlines)
        # Only a high-confidence article overrides the hints on its ancestors.
        is_titled_content = (
            self.article.is_content
            and blocks[self._places.start].element.block_tag in HEADING_TAGS
        )
        is_confident = (self._is_headed or is_titled_content) and len(self._places) > 1
        self.marks = [
            [
                ancestor
                for ancestor in block.element.marks
                if not self._is_wrapper(ancestor, is_confident)
            ]
            for block in blocks
        ]

    def _span(self, element: Element) -> range:
        return range(element.opened_at, min(element.closed_at, len(self.blocks)))

    def _is_group(self, container: Element) -> bool:
        """Return whether `container` is its own group. Titles and plain single-block wrappers join their parent's."""
        if container.hint and container.hint.role == TITLE:
            return False
        return (
            len(self._span(container)) > 1
            or not container.parent
            or container.is_content
            or bool(container.hint)
        )

    def _is_clutter(self, element: Element) -> bool:
        """Return whether a hinted element is boilerplate. A weak hint counts only if the element is mostly links."""
        span = self._span(element)
        is_link_list = self._links_before[span.stop] - self._links_before[
            span.start
        ] > max(0.6 * len(span), 1.5)
        return element.hint.role != TITLE and (element.hint.firm or is_link_list)

    def _holds_the_page(self, element: Element) -> bool:
        """Return whether `element` is a form wrapping most of the page, as some frameworks generate."""
        return element.tag == "form" and len(self._span(element)) > max(
            1, 0.75 * len(self.blocks)
        )

    def _is_wrapper(self, element: Element, is_confident: bool) -> bool:
        contains_article = element.holds(self._places.start) and element.holds(
            self._places.stop - 1
        )
        return contains_article and (
            is_confident or not element.hint.firm or self._holds_the_page(element)
        )

    def _under_closing_headings(self) -> Iterator[bool]:
        """Yield, for each block, whether it falls under a closing heading such as "Comments"."""
        container, level = None, ""
        for index, (block, group) in enumerate(
            zip(self.blocks, self._groups, strict=True)
        ):
            tag = block.element.block_tag
            if container and (
                not container.holds(index)
                or (group is container and tag in HEADING_TAGS and tag <= level)
            ):
                container = None
            if (
                not container
                and tag in SUBHEADING_TAGS
                and CLOSING_HEADING_PATTERN.fullmatch(block.text)
            ):
                container, level = group, tag
            yield bool(container)

    def _find_article(self) -> tuple[Element, Element]:
        """Return the container with the top content score, and the likeliest article among it and its ancestors."""

        def hint_weight(element: Element) -> float:
            ancestors = (
                ancestor
                for ancestor in element.marks
                if ancestor.hint.role != TITLE and not self._holds_the_page(ancestor)
            )
            return prod(
                STRONG_HINT_WEIGHT if ancestor.hint.firm else WEAK_HINT_WEIGHT
                for ancestor in ancestors
            )

        weighted_chars = Counter()
        with_headline = set()
        with_leading_heading = set()
        for index, (block, group) in enumerate(
            zip(self.blocks, self._groups, strict=True)
        ):
            weight = hint_weight(block.element) * (
                STRONG_HINT_WEIGHT if self.appended[index] else 1
            )
            weighted_chars[group] += len(block.text) * (1 - block.link_share) * weight
            if block.element.block_tag == "h1" and group.tag != "body":
                with_headline.add(group)
            if (
                block.element.block_tag in HEADING_TAGS
                and index == group.opened_at
                and weight >= hint_weight(group)
            ):
                with_leading_heading.add(group)

        def content_score(container: Element) -> float:
            has_article_markup = container.tag == "article" or (
                container.is_content and container in with_headline
            )
            chars = weighted_chars[
                container
            ] + MARK_CHARS * has_article_markup * hint_weight(container)
            return chars * (HEADLINE_WEIGHT if container in with_headline else 1)

        def article_signals(container: Element) -> tuple[bool, ...]:
            is_article = container.tag == "article" and (
                container in with_headline
                or not (container.hint and container.hint.role == NESTED)
            )
            is_content_root = container.is_content and not container.parent.in_content
            return (
                is_article,
                container in with_headline,
                container in with_leading_heading,
                is_content_root,
            )

        top_candidate = max(weighted_chars, key=content_score)
        return top_candidate, max(
            _enclosing_containers(top_candidate), key=article_signals
        )

    def _twins(self) -> dict[int, list[str]]:
        """Return container features by block index for siblings that share the top candidate's tag and class."""
        top_candidate, features_by_index = self._core, {}
        for sibling in (
            top_candidate.parent.boxes
            if top_candidate.tag in ("div", "section")
            else ()
        ):
            is_match = sibling is not top_candidate and (
                sibling.tag,
                sibling.classes,
            ) == (top_candidate.tag, top_candidate.classes)
            if is_match and (span := self._span(sibling)):
                adjacent_index = (
                    span.start - 1
                    if span.start > top_candidate.opened_at
                    else span.stop
                )
                roles = {ancestor.hint.role for ancestor in self.marks[adjacent_index]}
                separated_by_ad = not top_candidate.holds(adjacent_index) and (
                    "advert" in roles or _is_boilerplate(self.blocks[adjacent_index])
                )
                direct_blocks = [
                    block
                    for block in self.blocks[span.start : span.stop]
                    if block.element.box is sibling
                ]
                n_paragraphs = sum(
                    _is_sentence(block) and not _is_boilerplate(block)
                    for block in direct_blocks
                )
                first_tag = self.blocks[span.start].element.block_tag
                features = [
                    f"past_advert={separated_by_ad}",
                    f"paragraphs={min(n_paragraphs, 2)}",
                    f"lead={first_tag}",
                ]
                features_by_index |= dict.fromkeys(span, features)
        return features_by_index

    def features(self) -> list[list[str]]:
        sibling_features = self._twins()
        preceding_headlines = [
            index for index in self._headlines if index < self._places.start
        ]
        outer_headline = (
            preceding_headlines[-1]
            if preceding_headlines and not self._is_headed
            else None
        )

        def build_block_features(index: int, block: Block) -> list[str]:
            element = block.element
            hints = [ancestor.hint for ancestor in self.marks[index]]
            block_type = "h" if element.block_tag in HEADING_TAGS else element.block_tag
            position = (
                "within"
                if index in self._places
                else "before" if index < self._places.start else "after"
            )
            if self.appended[index] or any(map(self._is_clutter, self.marks[index])):
                context = "aside"
            elif hints:
                context = TITLE if hints[-1].role == TITLE else hints[-1].basis
            else:
                context = (
                    CONTENT_ROLE
                    if element.in_content
                    else "outside" if self.article.in_content else "unmarked"
                )
            next_ancestors = (
                self.marks[index + 1] if index + 1 < len(self.blocks) else ()
            )
            base_features = [
                f"words={min(block.text.count(' ') + 1, 128).bit_length()}",
                f"links={round(3 * block.link_share)}",
                f"sentence={_is_sentence(block)}",
                f"stock={_is_boilerplate(block)}",
                f"side={position}",
                f"kind={block_type}",
            ]
            indicators = {
                **{
                    f"twin&{feature}": context != "aside"
                    for feature in sibling_features.get(index, ())
                },
                f"{context}&outer_headline": index == outer_headline,
                "stock_alone": bool(
                    BOILERPLATE_PATTERN.fullmatch(block.text[:40].lower())
                ),
                "appended": self.appended[index],
                "heads_nested": element.block_tag in SUBHEADING_TAGS
                and any(ancestor.hint.role == NESTED for ancestor in next_ancestors),
            }
            return [
                f"setting={context}",
                f"side={position}",
                f"tag={element.block_tag}",
                *(f"in={tag}" for tag in element.tags - {"a", "form"}),
                *{
                    f"role={hint.role}" if hint.firm else f"doubt={hint.basis}"
                    for hint in hints
                },
                *(f"{context}&{feature}" for feature in base_features),
                *(name for name, is_active in indicators.items() if is_active),
            ]

        return [
            build_block_features(index, block)
            for index, block in enumerate(self.blocks)
        ]


def extract_block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the feature names for each block."""
    return _Page(blocks).features() if blocks else []


def find_semantic_blocks(blocks: list[Block]) -> list[Block]:
    """Return the article's blocks using only semantic tags: inside `article` or `main`, excluding `aside` and similar.

    Return no blocks if a name-based hint or a closing heading applies, so that labels never depend on a keyword list.
    """
    if not blocks:
        return []
    page = _Page(blocks)
    container = next(
        (
            container
            for container in _enclosing_containers(page.article)
            if container.tag in ("article", "main")
        ),
        None,
    )
    indices = [
        index for index in range(len(blocks)) if container and container.holds(index)
    ]
    if any(
        page.appended[index]
        or any(ancestor.hint.basis != TAG for ancestor in page.marks[index])
        for index in indices
    ):
        return []

    def is_article_block(index: int) -> bool:
        is_heading = blocks[index].element.block_tag in HEADING_TAGS
        return all(
            is_heading and ancestor.hint.role == TITLE for ancestor in page.marks[index]
        )

    return [blocks[index] for index in filter(is_article_block, indices)]
