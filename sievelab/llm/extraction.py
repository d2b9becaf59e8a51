"""Extract the main text of web pages by scoring each page's DOM tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestor containers with a
weight that decays per level. A container's score is discounted by its link density. The top-scoring container is
kept, along with its headline and any siblings that continue it. Boilerplate (the "furniture" role) is removed first,
based on its tag, a comment thread structure, or a class or id that the container's own paragraphs do not outweigh.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from sievelab.llm.arrays import to_struct
from sievelab.llm.html_tree import (
    CONTAINERS,
    HEADINGS,
    LANDMARKS,
    Block,
    Element,
    tokenize_name,
    parse_page,
)
from sievelab.llm.tasks import sanitize_text, with_computed_columns

ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
MIN_PARAGRAPH_LENGTH = 25
MIN_BODY_LENGTH = 80
ARTICLE_BONUS = 2.0
HEADLINE_BONUS = 2.0
SIBLING_SCORE_RATIO = 0.2
MAX_SIBLING_LINK_DENSITY = 0.25
MAX_LINK_DENSITY = 0.5
SUSPECT_SCORE_RATIO = 0.25

_MAX_ANCESTORS = 32
_MAX_WRAPPERS = 3
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments?|replies|responses)(?: \(\d+\))?:?", re.I
)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _collect_with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the elements and all their ancestors, visiting each only once."""
    visited = set()
    for element in elements:
        visited.update(
            list(
                takewhile(
                    lambda ancestor: ancestor not in visited,
                    _iter_self_and_ancestors(element),
                )
            )
        )
    return visited


def _first(elements: list[Element], tag: str) -> Element | None:
    return next((element for element in elements if element.tag == tag), None)


def _unmark_article_wrappers(elements: list[Element], blocks: list[Block]) -> None:
    """Unmark boilerplate elements that wrap the article and most of the text, even forms or ones named as sidebars."""
    non_link_chars = Counter()
    for block in blocks:
        non_link_chars[block.element] += len(block.text) - block.linked
    for element in reversed(elements[1:]):
        non_link_chars[element.parent] += non_link_chars[element]
    content_markers = [_first(elements, tag) for tag in ("main", "article", "h1")]
    content_markers = [
        marker for marker in content_markers if marker and marker.role != "furniture"
    ]
    for marker in content_markers:
        for element in _iter_self_and_ancestors(marker.parent):
            is_landmark = element.tag in LANDMARKS and marker.tag != "main"
            may_wrap = element.role in ("furniture", "header") and not is_landmark
            if may_wrap and 2 * non_link_chars[element] > non_link_chars[elements[0]]:
                element.role = ""
    article_containers = _collect_with_ancestors(
        element for element in elements if element.role == "article"
    )
    for form in (
        element
        for element in elements
        if element.tag == "form" and element.role == "furniture"
    ):
        outside_chars = non_link_chars[elements[0]] - non_link_chars[form]
        dominates_page = not content_markers and SUSPECT_SCORE_RATIO * non_link_chars[
            form
        ] > max(outside_chars, MIN_BODY_LENGTH)
        if (
            form in article_containers and non_link_chars[form] > outside_chars
        ) or dominates_page:
            form.role = ""
    child_roles = {(element.parent, element.role) for element in elements}
    for element in elements:
        if (
            "sidebar" in element.classes
            and 2 * non_link_chars[element] > non_link_chars[elements[0]]
            and element.role == "furniture"
        ):
            if (
                element.tag not in LANDMARKS
                and {(element, "article"), (element, "furniture")} <= child_roles
            ):
                element.role = ""


def _unmark_misnamed_containers(elements: list[Element], blocks: list[Block]) -> None:
    """Unmark containers whose class or id suggests boilerplate but whose own paragraphs are article content.

    A container is an article section if its id just repeats its heading, or if it is a `section` whose name is only a
    weak boilerplate signal. It is the article body if it outscores all non-boilerplate text, with its score discounted
    when its name is a weak boilerplate signal.
    """
    containers = {None: None}
    boilerplate_ancestors = {None: None}
    blocks_by_container = defaultdict(list)
    for element in elements:
        containers[element] = (
            element
            if element.tag in CONTAINERS or element.naming
            else containers[element.parent]
        )
        boilerplate_ancestors[element] = (
            element
            if element.role in ("furniture", "header")
            else boilerplate_ancestors[element.parent]
        )
    for block in blocks:
        if (
            (container := containers[block.element])
            and container.naming
            and boilerplate_ancestors[block.element] is container
        ):
            blocks_by_container[container].append(block)

    def score_blocks(text_blocks: Iterable[Block]) -> float:
        paragraphs = (
            block for block in text_blocks if block.element.tag not in HEADINGS
        )
        return sum(
            score_paragraph(block.text) * max(1 - block.linked / len(block.text), 0)
            for block in paragraphs
        )

    get_content_score = cache(
        lambda: score_blocks(
            block for block in blocks if not boilerplate_ancestors[block.element]
        )
    )
    for container, own_blocks in blocks_by_container.items():
        naming = container.naming
        heading = own_blocks[0].text if own_blocks[0].element.tag in HEADINGS else ""
        body_chars = sum(len(block.text) for block in own_blocks) - len(heading)
        link_chars = sum(block.linked for block in own_blocks)
        is_prose = (
            body_chars >= MIN_PARAGRAPH_LENGTH
            and link_chars <= MAX_SIBLING_LINK_DENSITY * body_chars
        )
        if not is_prose or _COMMENTS_HEADING_PATTERN.fullmatch(heading):
            continue
        id_matches_heading = (
            naming.topic
            and naming.topic == tokenize_name(heading)
            and not (naming.certain and naming.whole)
        )
        is_article_section = id_matches_heading or (
            container.tag == "section"
            and not naming.certain
            and (naming.topic or not naming.whole)
        )
        weight = (
            1
            if naming.mixed
            else SUSPECT_SCORE_RATIO
            * (not naming.certain and body_chars >= MIN_BODY_LENGTH)
        )
        if is_article_section or (
            weight
            and weight * score_blocks(own_blocks) > max(get_content_score(), 1 - weight)
        ):
            container.role = "article" if naming.mixed else ""


def _mark_comment_sections(elements: list[Element], blocks: list[Block]) -> None:
    """Mark containers that start with a heading such as "Comments" as boilerplate.

    The heading must include a count, or the container must have no direct `p` children. This preserves article
    sections about comments, which have neither a count nor a separate container for each paragraph.
    """
    headings = [
        block
        for block in blocks
        if block.element.tag in HEADINGS
        and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
    ]
    if not headings:
        return
    first_blocks = {}
    for block in blocks:
        for element in takewhile(
            lambda element: element not in first_blocks,
            _iter_self_and_ancestors(block.element),
        ):
            first_blocks[element] = block
    paragraph_parents = {element.parent for element in elements if element.tag == "p"}
    headline_ancestors = _collect_with_ancestors(
        block.element for block in blocks if block.element.tag == "h1"
    )
    for heading in headings:
        thread = heading.element.parent
        has_count = any(map(str.isdigit, heading.text))
        if (
            first_blocks[thread] is heading
            and thread.parent
            and thread not in headline_ancestors
        ):
            if has_count or thread not in paragraph_parents:
                thread.role = "furniture"


def _mark_other_articles(elements: list[Element], blocks: list[Block]) -> None:
    """If one `article` has the headline and a body, mark non-sibling articles (comments or teasers) as boilerplate."""
    enclosing_articles = {None: None}
    for element in elements:
        enclosing_articles[element] = (
            element if element.tag == "article" else enclosing_articles[element.parent]
        )
    main_article = next(
        filter(
            None,
            (
                enclosing_articles[block.element]
                for block in blocks
                if block.element.tag == "h1"
            ),
        ),
        None,
    )
    body_texts = (
        block.text
        for block in blocks
        if enclosing_articles[block.element] is main_article
        and block.element.tag not in HEADINGS
    )
    if main_article and sum(map(len, body_texts)) >= MIN_BODY_LENGTH:
        main_and_ancestors = set(_iter_self_and_ancestors(main_article))
        other_articles = [
            element
            for element in elements
            if element.tag == "article" and element not in main_and_ancestors
        ]
        for element in other_articles:
            # A single article directly inside the main one is more likely its body than a comment.
            if element.parent is not main_article.parent and (
                len(other_articles) > 1 or element.parent is not main_article
            ):
                element.role = "furniture"


def _filter_boilerplate_blocks(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Drop boilerplate blocks. In an article's own header, keep only headings and text long enough to be its lead."""
    boilerplate, headers, articles = set(), set(), set()
    for element in elements:
        if element.role == "furniture" or element.parent in boilerplate:
            boilerplate.add(element)
        if element.role == "header" or element.parent in headers:
            headers.add(element)
        if element.tag == "article" or element.parent in articles:
            articles.add(element)

    def is_heading_or_lead(block: Block) -> bool:
        return (
            block.element.tag in HEADINGS
            or len(block.text) - block.linked >= MIN_BODY_LENGTH
        )

    boilerplate |= headers - articles
    content_blocks = (block for block in blocks if block.element not in boilerplate)
    return [
        block
        for block in content_blocks
        if block.element not in headers or is_heading_or_lead(block)
    ]


def score_paragraph(text: str) -> float:
    """Score a paragraph as 1, plus 1 per comma, plus 1 per 100 characters (up to 3), scaled down for short text."""
    commas = text.count(",") + text.count("，") + text.count("、") + text.count("،")
    return (1 + commas + min(len(text) / 100, 3)) * min(
        len(text) / MIN_PARAGRAPH_LENGTH, 1
    ) ** 2


def _find_headline(blocks: list[Block]) -> Element | None:
    return next((block.element for block in blocks if block.element.tag == "h1"), None)


def _find_headline_containers(headline: Element | None) -> set[Element]:
    """Return the wrappers of a headline and its byline, plus the first ancestor with more content, except the root."""
    parents = (
        element.parent
        for element in _iter_self_and_ancestors(headline)
        if element.blocks <= 2
    )
    return {parent for parent in parents if parent and parent.parent}


def _score_elements(elements: list[Element], blocks: list[Block]) -> None:
    for block in blocks:
        block.element.blocks += 1
        block.element.characters += len(block.text)
        block.element.linked += block.linked
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.characters += element.characters
        element.parent.linked += element.linked
    for block in blocks:
        score, level = score_paragraph(block.text), 0
        for element in islice(_iter_self_and_ancestors(block.element), _MAX_ANCESTORS):
            if level < len(ANCESTOR_SCORE_WEIGHTS) and (
                element.tag in CONTAINERS or not element.parent
            ):
                element.points += score * ANCESTOR_SCORE_WEIGHTS[level]
                element.own_points += 0 if level else score
                # A non-article container with a single paragraph is just a wrapper and does not count as a level.
                level += element.blocks > 1 or element.role == "article"
    headline_containers = _find_headline_containers(_find_headline(blocks))
    for element in elements:
        element.points *= 1 - element.link_density
        element.points *= ARTICLE_BONUS if element.role == "article" else 1
        element.points *= HEADLINE_BONUS if element in headline_containers else 1


def _is_article_continuation(sibling: Element, best: Element) -> bool:
    if sibling.link_density > MAX_SIBLING_LINK_DENSITY and sibling.tag != "p":
        return False
    # Score a sibling on its direct paragraphs only, because those in a comment thread are nested one level deeper.
    has_high_score = sibling.own_points >= SIBLING_SCORE_RATIO * max(
        best.own_points, best.points / ARTICLE_BONUS / HEADLINE_BONUS
    )
    has_same_markup = (sibling.tag, sibling.classes) == (best.tag, best.classes)
    if best.tag in ("article", "main"):
        return has_high_score and has_same_markup
    if sibling.tag not in CONTAINERS:
        return sibling.link_density <= MAX_LINK_DENSITY
    return (has_high_score and best.role in ("", sibling.role)) or (
        has_same_markup and bool(best.classes or best.tag == "section")
    )


def _find_wrapped_siblings(elements: list[Element], best: Element) -> Iterator[Element]:
    """Yield high-scoring containers that match `best` in tag and classes and are its siblings via matching wrappers."""

    def get_wrapper_signature(element: Element) -> tuple:
        path = [(element.tag, element.classes)]
        while (
            len(path) <= _MAX_WRAPPERS
            and element.parent
            and element.parent.blocks == element.blocks
        ):
            element = element.parent
            path.append((element.tag, element.classes))
        return element.parent, path

    if best.classes and best.tag not in ("article", "main"):
        best_signature = get_wrapper_signature(best)
        for element in elements:
            if (
                element.classes == best.classes
                and element.own_points >= SIBLING_SCORE_RATIO * best.own_points
            ):
                if (
                    element.link_density <= MAX_SIBLING_LINK_DENSITY
                    and get_wrapper_signature(element) == best_signature
                ):
                    yield element


def main_text(html: str) -> str:
    """Return a page's article text in document order, one block per line, entities decoded and whitespace collapsed."""
    elements, blocks = parse_page(html)
    _unmark_misnamed_containers(elements, blocks)
    _unmark_article_wrappers(elements, blocks)
    _mark_comment_sections(elements, blocks)
    _mark_other_articles(elements, _filter_boilerplate_blocks(elements, blocks))
    blocks = _filter_boilerplate_blocks(elements, blocks)
    _score_elements(elements, blocks)
    best = max(elements, key=lambda element: element.points)
    best = next(
        (
            element
            for element in _iter_self_and_ancestors(best)
            if element.tag == "article"
        ),
        best,
    )
    is_mostly_links = (
        best.link_density > MAX_LINK_DENSITY
        and best.characters - best.linked < MIN_BODY_LENGTH
    )
    if is_mostly_links and best.role != "article":
        return ""

    selected = {best} | {
        element
        for element in elements
        if element.parent is best.parent and _is_article_continuation(element, best)
    }
    selected.update(_find_wrapped_siblings(elements, best))
    for element in elements:
        is_group = element.tag in ("div", "ol", "section", "ul")
        if element.parent in selected and not (
            is_group and element.link_density > MAX_LINK_DENSITY
        ):
            selected.add(element)
    headline = _find_headline(blocks)
    if not _find_headline_containers(headline).isdisjoint(
        _iter_self_and_ancestors(best)
    ) and not any(element.tag == "h1" for element in selected):
        if headline.link_density <= MAX_LINK_DENSITY:
            selected.add(headline)
    return "\n".join(block.text for block in blocks if block.element in selected)


def extract_main_text(pages_df: DataFrame, html: str = "html") -> DataFrame:
    """Add a `text` column with each page's article, without menus, headers, footers, sidebars, ads, forms or comments.

    Markup may be malformed, truncated or arbitrarily nested. Null or empty pages, and pages with only boilerplate and
    links, produce an empty string. Score ties go to the first container. Rows are processed independently, without
    truncation or deduplication. Empty input returns an empty DataFrame, and an existing `text` column is overwritten.
    """

    def extract_batch(html_batch: pa.Array) -> pa.StructArray:
        return to_struct(
            text=pa.array(map(main_text, html_batch.to_pylist()), pa.string())
        )

    return with_computed_columns(
        pages_df, extract_batch, "text string", sanitize_text(html)
    )
