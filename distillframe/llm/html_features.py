"""Markup, layout and text features for classifying a page's blocks."""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Literal, NamedTuple

from distillframe.llm.html_blocks import Block, Element

Markup = Literal["article", "furniture", "beside_article", "unmarked"]

_ANCESTOR_WEIGHTS = (1.0, 0.6, 0.3)
_MAX_TREE_DISTANCE = 6
_HEADING_CHARS = 40

# Common phrases in notices and footers, and headings of comment and related-link sections.
_is_notice = re.compile(
    r"©|all rights reserved|privacy policy|terms of (?:use|service)|\b(?:cookies|subscribe|sign (?:in|up)|log in)\b"
    r"|^(?:advertisement|sponsored|share|related|reply)\b",
    re.IGNORECASE,
).search
_is_boilerplate_heading = re.compile(
    r"(?:\d+ |reader )?(?:comments|responses|replies|leave a (?:comment|reply)|related \w+|most (?:read|popular))"
    r"[\W\d]*",
    re.IGNORECASE,
).fullmatch
_ends_sentence = re.compile(r"[.!?。…][\"'”’»)]?$").search


class Features(NamedTuple):
    """A block's feature vector, or the corresponding classifier weights. No feature duplicates the markup class."""

    constant: float
    under_4_words: float
    over_10_words: float
    over_30_words: float
    third_linked: float
    mostly_linked: float
    ends_sentence: float
    is_paragraph: float
    is_heading: float
    is_notice: float
    in_densest_container: float


def extract_block_features(
    elements: list[Element], blocks: list[Block]
) -> Iterator[tuple[Features, Markup]]:
    """Yield each block's features and markup class (the page region inferred from the markup)."""
    char_counts = Counter()
    headline_counts = Counter(
        element for element in elements if element.tag in ("h1", "main")
    )
    for block in blocks:
        char_counts[block.element] += len(block.text) - block.link_chars
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        headline_counts[element.parent] += headline_counts[element]

    first_children = {
        element
        for previous, element in pairwise(elements)
        if element.parent is previous
    }
    heading_candidates = (
        block
        for block in blocks
        if block.element in first_children and len(block.text) < _HEADING_CHARS
    )
    flagged_by_heading = {
        block.element.parent
        for block in heading_candidates
        if _is_boilerplate_heading(block.text)
    }

    def is_boilerplate(element: Element) -> bool:
        """Check for boilerplate, exempting page wrappers such as those holding the headline and most of the text."""
        max_text_ratio = (
            0.5 if headline_counts[element] else 0.9 if element.tag == "form" else 1
        )
        return (element.is_furniture or element in flagged_by_heading) and char_counts[
            element
        ] <= max_text_ratio * char_counts[elements[0]]

    boilerplate_elements = _collect_subtrees(elements, is_boilerplate)
    densest_root = _densest_container(
        [block for block in blocks if block.element not in boilerplate_elements],
        headline_counts,
    )
    densest_subtree = _collect_subtrees(
        elements, lambda element: element is densest_root
    )
    article_elements = (
        _collect_subtrees(elements, lambda element: element.is_article)
        - boilerplate_elements
    )
    has_article = any(
        block.element in article_elements and block.element in densest_subtree
        for block in blocks
    )
    default_markup = "beside_article" if has_article else "unmarked"
    for block in blocks:
        markup = (
            "furniture"
            if block.element in boilerplate_elements
            else "article" if block.element in article_elements else default_markup
        )
        yield _features(block, block.element in densest_subtree), markup


def compute_block_affinities(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield index pairs of blocks likely to share a label, each with an affinity of at most 1.

    Pairs are either adjacent blocks, whose affinity decays with DOM distance, or blocks of sibling
    elements separated by nested content.
    """
    last_index_by_parent: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, 0.5 ** max(
                0, _tree_distance(blocks[index - 1].element, block.element) - 2
            )
        if (
            sibling_index := last_index_by_parent.get(block.element.parent, index)
        ) < index - 1:
            yield sibling_index, index, 0.5
        last_index_by_parent[block.element.parent] = index


def _features(block: Block, in_densest_container: bool) -> Features:
    n_words = block.text.count(" ") + 1
    link_density = block.link_chars / len(block.text)
    tag = block.element.tag
    return Features(
        constant=True,
        under_4_words=n_words < 4,
        over_10_words=n_words > 10,
        over_30_words=n_words > 30,
        third_linked=link_density > 1 / 3,
        mostly_linked=link_density > 2 / 3,
        ends_sentence=bool(_ends_sentence(block.text[-2:])),
        is_paragraph=tag in ("p", "pre", "blockquote"),
        is_heading=tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
        is_notice=n_words <= 30 and bool(_is_notice(block.text)),
        in_densest_container=in_densest_container,
    )


def _collect_subtrees(
    elements: list[Element], is_root: Callable[[Element], bool]
) -> set[Element]:
    subtree_elements = set()
    for element in elements:
        if element.parent in subtree_elements or is_root(element):
            subtree_elements.add(element)
    return subtree_elements


def _densest_container(blocks: list[Block], headline_counts: Counter) -> Element | None:
    """Return the element with the most non-link text, weighted by proximity. Parents of an `h1` score double."""
    block_counts = Counter(block.element for block in blocks)
    scores = Counter()
    for block in blocks:
        container = (
            block.element.parent
            if block_counts[block.element] == 1 and block.element.parent
            else block.element
        )
        for weight in _ANCESTOR_WEIGHTS[: container.depth + 1]:
            scores[container] += weight * (len(block.text) - block.link_chars)
            container = container.parent
    headline_parents = {
        element.parent for element in headline_counts if element.tag == "h1"
    }
    return max(
        scores,
        key=lambda container: scores[container]
        * (2 if container in headline_parents else 1),
        default=None,
    )


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right and distance < _MAX_TREE_DISTANCE:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
        distance += 1
    return distance
