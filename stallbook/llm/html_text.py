"""Extract the main text of a web page using composite text density.

Implements Sun, Song and Liao, "DOM based content extraction via text density" (SIGIR 2011). Density alone cannot
distinguish an article from other prose, so elements labelled as comments, adverts or notices are down-weighted, and are
excluded unless they still contain the densest subtree.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit

from stallbook.llm.buffers import map_texts
from stallbook.llm.html_tree import BLOCKS, CONTAINERS, HEADINGS, Element, parse_html

# Tags that the HTML standard defines as non-main content, and class, id or role keywords that hint at boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer gdpr masthead menu modal nav navbar newsletter pagination popup promo
    replies reply respond sidebar signup sponsor sponsored subscribe toolbar widget""".split()
)
# Ambiguous keywords that may indicate either boilerplate or the topic of an article section.
_TOPIC_WORDS = frozenset(
    "advertising alert disclaimer discussion navigation notice related share sharing social".split()
)
# A class such as "has-sidebar" describes a layout or a topic, not the element.
_MODIFIER_WORDS = frozenset("category closed has no open tag with without".split())
_LANDMARKS = ("article", "main")
# Containers that can hold a whole article, unlike lists, quotations and table structure elements.
_CANDIDATE_TAGS = frozenset("article body center div form main section td".split())
# Block elements that hold article text, in addition to the containers above.
_TEXT_BLOCKS = HEADINGS | frozenset(
    "blockquote dl figure header hgroup ol p pre table ul".split()
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Weight applied to density sums inside an element with a boilerplate hint.
_BOILERPLATE_HINT_WEIGHT = 0.1
# Link density above which a container with at least two links is treated as a menu.
_MENU_LINK_DENSITY = 0.7


def extract_main_text(
    pages: DataFrame,
    *,
    html_col: str = "html",
    keep: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """Return one row per input row with the ``keep`` columns, the ``text`` extracted by ``main_text``, and n_chars.

    Null or empty HTML and pages without main content produce an empty string. Malformed markup is repaired where
    possible, and there is no limit on page length or depth. Empty input returns no rows. No shuffle is required.
    """
    html = coalesce(col(html_col).cast("string"), lit(""))
    extracted = map_texts(
        pages.select(*keep, html.alias("text")),
        lambda: _extract_text_batch,
        "text string",
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, whitespace-normalized and separated by blank lines.

    Ties between subtrees with equal density sums are broken by document order.
    """
    elements = parse_html(html)
    boilerplate, hinted = _find_boilerplate(elements)
    candidates = [element for element in elements if element not in boilerplate]
    path, dense = _find_densest_path(candidates, hinted)
    boilerplate |= _with_descendants(candidates, hinted.difference(path))
    content = _select_content(
        [element for element in candidates if element not in boilerplate],
        path,
        dense - boilerplate,
    )
    blocks = (
        " ".join(block.split())
        for block in _iter_text_blocks(elements[0], content, boilerplate)
    )
    return "\n\n".join(block for block in blocks if block)


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_share: float
) -> float:
    """Compute characters per tag, boosted for plain text and penalized for links. Zero denominators count as one."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = log(
        chars / max(chars - link_chars, 1) * link_chars + page_link_share * chars + e
    )
    return (
        chars
        / tags
        * log(chars / max(link_chars, 1) * tags / max(link_tags, 1))
        / log(base)
    )


def _extract_text_batch(pages: pa.Array) -> list[pa.Array]:
    return [pa.array([main_text(html) for html in pages.to_pylist()], pa.string())]


def _find_densest_path(
    elements: list[Element], hinted: set[Element]
) -> tuple[list[Element], set[Element]]:
    """Return the path from the top-scoring subtree to the body, and the elements that reach the path's minimum density.

    Subtrees are scored by weighted density sum. Content inside a ``hinted`` (suspected boilerplate) element never
    outranks prose under the page title.
    """
    density, density_sum = _compute_densities(elements, hinted)
    title_ancestors = set()
    for element in reversed(elements):
        if (
            element in title_ancestors
            or element.tag == "main"
            or (element.tag == "h1" and not element.link_chars)
        ):
            title_ancestors.update((element, element.parent))
    penalized = _with_descendants(elements, hinted - title_ancestors)
    has_article = any(
        _is_titled_prose(element) for element in density_sum if element not in penalized
    )

    def weighted_sum(element: Element) -> float:
        hint_weight = (
            0 if has_article or _is_inline_only(element) else _BOILERPLATE_HINT_WEIGHT
        )
        return (
            density_sum[element]
            * _layout_weight(element)
            * (hint_weight if element in penalized else 1)
        )

    path = list(_iter_path_to_root(max(density_sum, key=weighted_sum)))
    threshold = min(density[element] for element in path)
    return path, {element for element in elements if density[element] >= threshold}


def _select_content(
    elements: list[Element], path: list[Element], dense: set[Element]
) -> set[Element]:
    """Select the enclosing article, or else the densest subtree with its title, continuations and sibling blocks."""
    if article := next((element for element in path if element.tag == "article"), None):
        has_heading = any(
            element.tag in HEADINGS
            for element in _with_descendants(elements, {article})
        )
        return {article, *([] if has_heading else _opening(path, elements))}
    content, stack = {path[0], *_opening(path, elements)}, [elements[0]]
    for node, parent in pairwise(path):
        content.update(_expand_to_siblings(node, parent, dense))
        if parent.tag != "section" and _find_inner_container(parent) is not node:
            break
    while stack:
        children = [
            child
            for child in _children(stack.pop())
            if child in dense and child not in content
        ]
        content.update(
            child
            for child in children
            if _is_continuation_candidate(child, path[0]) and child not in path
        )
        stack += children
    return content


def _compute_densities(
    elements: list[Element], hinted: set[Element]
) -> tuple[dict[Element, float], dict[Element, float]]:
    """Compute composite densities and their sums over non-``hinted`` children. Direct text counts as one child."""
    # Without a floor, the base of the logarithm would approach 1 on pages with very few links.
    link_share = max(elements[0].link_chars / max(elements[0].chars, 1), 0.05)
    density, density_sum = {}, {}
    for element in elements:
        counts = element.chars, element.link_chars, element.tags, element.link_tags
        density[element] = composite_density(*counts, link_share)
        if element.tag in _CANDIDATE_TAGS:
            direct_chars = sum(
                len(child.strip())
                for child in element.children
                if isinstance(child, str)
            )
            density_sum[element] = composite_density(
                direct_chars, direct_chars * element.in_link, 0, 0, link_share
            )
        if element.parent in density_sum and element not in hinted:
            density_sum[element.parent] += density[element]
    return density, density_sum


def _layout_weight(element: Element) -> float:
    """Weight titled paragraphs as more likely to be the article than a list of containers, such as user comments."""
    if _is_inline_only(element) or not _is_mostly_paragraphs(element):
        return 0.5
    return 3 if _has_title(element) else 1


def _is_continuation_candidate(candidate: Element, best: Element) -> bool:
    css_class = best.attributes.get("class")
    is_similar = candidate.attributes.get("class") == css_class and (
        css_class is not None or candidate.parent is best.parent
    )
    return (
        is_similar
        and candidate.tag == best.tag
        and _is_inline_only(candidate) <= _is_inline_only(best)
        and _is_mostly_paragraphs(candidate)
    )


def _expand_to_siblings(
    node: Element, parent: Element, dense: set[Element]
) -> list[Element]:
    """Return the range of ``parent``'s children spanning ``node`` and its related siblings, if it has any.

    Related siblings are dense sections, and text blocks that are dense, inside a landmark or under a heading.
    """
    children = _children(parent)
    has_heading = parent.parent is not None and any(
        child.tag in HEADINGS for child in children
    )
    is_article_container = has_heading or parent.tag in ("main", "section")

    def is_related(child: Element) -> bool:
        if child.tag in _TEXT_BLOCKS:
            return is_article_container or child in dense
        return child is node or (child in dense and _is_sibling_section(child, node))

    indices = [index for index, child in enumerate(children) if is_related(child)]
    return children[indices[0] : indices[-1] + 1] if len(indices) > 1 else []


def _is_sibling_section(sibling: Element, node: Element) -> bool:
    """Check whether ``sibling`` is a section tag, or mostly paragraphs with a heading or the same class as ``node``."""
    if sibling.tag == "section":
        return True
    if sibling.tag not in _CANDIDATE_TAGS or _is_inline_only(sibling):
        return False
    containers = [sibling]
    while inner := _find_inner_container(containers[-1]):
        containers.append(inner)
    has_heading = any(
        child.tag in HEADINGS
        for container in containers
        for child in _children(container)
    )
    has_same_class = sibling.attributes.get("class") == node.attributes.get("class")
    return (has_heading or has_same_class) and _is_mostly_paragraphs(containers[-1])


def _find_inner_container(element: Element) -> Element | None:
    """Return the child container that holds all the text of the element's non-heading children, if there is one."""
    non_empty = [
        child
        for child in _children(element)
        if child.chars and child.tag not in HEADINGS
    ]
    return (
        non_empty[0]
        if len(non_empty) == 1 and non_empty[0].tag in _CANDIDATE_TAGS
        else None
    )


def _is_inline_only(element: Element) -> bool:
    """Check whether an element has no block or line break children, which is typical of notices and adverts."""
    return not any(
        child.tag in BLOCKS or child.tag == "br" for child in _children(element)
    )


def _opening(path: list[Element], elements: list[Element]) -> list[Element]:
    """Return the title preceding the densest subtree, plus the elements between them if they share a wrapper.

    Titles need separate handling because they are too short to reach the density threshold.
    """
    preceding = elements[: elements.index(path[0])]
    titles = [
        element
        for element in preceding
        if element.tag == "h1" and not element.link_chars
    ]
    if not titles or _has_title(path[0]):
        return []
    wrappers = set(path[1:-1])
    if wrappers.isdisjoint(_iter_path_to_root(titles[-1])):
        return titles[-1:]
    return [
        element
        for element in preceding[preceding.index(titles[-1]) :]
        if element not in wrappers
    ]


def _is_mostly_paragraphs(element: Element) -> bool:
    non_paragraph_chars = sum(
        child.chars
        for child in _children(element)
        if child.tag in _CANDIDATE_TAGS or child.tag in HEADINGS
    )
    return 2 * non_paragraph_chars <= element.chars


def _has_title(element: Element) -> bool:
    return any(child.tag in ("h1", "header") for child in _children(element))


def _is_titled_prose(element: Element) -> bool:
    return _has_title(element) and any(
        child.tag == "p" and child.chars for child in _children(element)
    )


def _find_boilerplate(elements: list[Element]) -> tuple[set[Element], set[Element]]:
    """Return the boilerplate elements with their descendants, and the elements that only have a boilerplate hint."""
    in_landmark = set()
    boilerplate = set()
    hinted = set()
    after_article = False
    for element in elements[1:]:
        if element.parent in in_landmark or element.tag in _LANDMARKS:
            in_landmark.add(element)
        if element.parent in boilerplate or _is_boilerplate(
            element, element in in_landmark
        ):
            boilerplate.add(element)
        elif _has_boilerplate_hint(element, element in in_landmark) or (
            after_article and _is_untitled_article(element)
        ):
            hinted.add(element)
        elif element.tag in _CANDIDATE_TAGS:
            after_article = after_article or _is_titled_prose(element)
    return boilerplate, hinted


def _is_boilerplate(element: Element, in_landmark: bool) -> bool:
    if element.tag in _BOILERPLATE_TAGS or (
        element.tag == "header" and not in_landmark
    ):
        return True
    is_menu = (
        element.link_tags > 1
        and element.link_chars > _MENU_LINK_DENSITY * element.chars
    )
    if is_menu and element.tag in CONTAINERS and not _has_plain_block(element):
        return True
    attributes = element.attributes
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return is_hidden or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))


def _has_boilerplate_hint(element: Element, in_landmark: bool) -> bool:
    if element.tag in HEADINGS or (
        element.tag not in BLOCKS and element.parent.tag not in CONTAINERS
    ):
        return False
    for name in " ".join(
        element.attributes.get(key) or "" for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _WORD.findall(name)}
        is_site_header = (
            "header" in words
            and not in_landmark
            and not words & {"article", "entry", "post"}
        )
        is_aside = words & _TOPIC_WORDS and not (
            name == element.attributes.get("id") and _is_headed_prose(element)
        )
        if (
            words & _BOILERPLATE_WORDS or is_site_header or is_aside
        ) and not words & _MODIFIER_WORDS:
            return True
    return element.tag == "form"


def _is_headed_prose(element: Element) -> bool:
    tags = {child.tag for child in _children(element)}
    return "p" in tags and bool(tags & HEADINGS) and _is_mostly_paragraphs(element)


def _is_untitled_article(element: Element) -> bool:
    """Check for an article tag with no heading, the standard HTML markup for a user comment after the main text."""
    return element.tag == "article" and not any(
        child.tag in HEADINGS for child in _children(element)
    )


def _with_descendants(elements: list[Element], roots: set[Element]) -> set[Element]:
    subtree_elements = set()
    for element in elements:
        if element in roots or element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _has_plain_block(element: Element) -> bool:
    """Check whether a child container is mostly non-link text, as in a wrapper around a menu and a short article."""
    blocks = (child for child in _children(element) if child.tag in CONTAINERS)
    return any(
        block.chars > 2 * block.link_chars or block.chars - block.link_chars > 80
        for block in blocks
    )


def _children(element: Element) -> list[Element]:
    return [child for child in element.children if isinstance(child, Element)]


def _iter_path_to_root(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _iter_text_blocks(
    body: Element, content: set[Element], boilerplate: set[Element]
) -> Iterator[str]:
    """Yield the text between block boundaries within the content elements. Two consecutive line breaks end a block."""
    fragments: list[str] = []
    after_line_break = False
    stack: list[tuple[Element | str | None, bool]] = [(body, False)]
    while stack:
        node, selected = stack.pop()
        if isinstance(node, str):
            if selected:
                fragments.append(node)
                after_line_break = after_line_break and node.isspace()
            continue
        if (
            node is None
            or node.tag in BLOCKS
            or (node.tag == "br" and after_line_break)
        ):
            yield "".join(fragments)
            fragments.clear()
        if node is None or node in boilerplate:
            continue
        if node.tag == "br":
            fragments.append(" ")
            after_line_break = True
        elif node.tag in BLOCKS:
            stack.append((None, False))
        selected = selected or node in content
        stack.extend([(child, selected) for child in reversed(node.children)])
