"""Extracts a page's main text by composite text density.

Scoring and content selection follow Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
"""

import math
import re
from dataclasses import dataclass
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import clean_text_col, with_struct_fields
from tallyhouse.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse
from tallyhouse.llm.workers import add_library_to_worker_path

MAX_LINK_DENSITY = 0.5
MIN_SHARE_OF_BEST = 0.6
TITLE_FACTOR = 4

# Tags, ARIA roles and class/id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer menu dialog search button select label template svg object audio video".split()
)
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu dialog alertdialog alert form".split()
)
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar toolbar footer foot copyright
    sidebar side aside rail widget related recommended share sharing social cookie cookies consent gdpr notice alert
    banner popup modal newsletter subscribe signup login ad ads advert adverts advertisement sponsor sponsored promo
    comment comments reply replies responses discussion""".split()
)
HEADER_WORDS = frozenset({"header", "head"})
# Words after a qualifier are ignored because they describe page state ("has-sidebar") or a topic ("tag-social").
QUALIFIERS = frozenset({"has", "with", "without", "no", "tag", "category"})

PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
PROSE_STRUCTURE_TAGS = PROSE_TAGS | frozenset(
    "ul ol li dl dt dd figure table thead tbody tr".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False, repr=False)
class _Node:
    """An element and the aggregated statistics of its subtree."""

    element: Element
    own_chars: int
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    paragraphs: int = 0
    has_title: bool = False
    has_main: bool = False
    has_blocks: bool = False
    density: float = 0.0
    density_sum: float = 0.0
    peak: int = -1


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    """Return characters per tag, boosted when links are rare and 0 for link-only content. Divisors are at least 1."""
    if not chars:
        return 0.0
    tags, links = max(tags, 1), max(link_chars, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * links + page_link_share * chars + math.e
    )
    return chars / tags * math.log(chars / links * tags / max(link_tags, 1), base)


def main_text(html: str) -> str:
    """Return a page's main text in document order, with character references decoded and whitespace collapsed."""
    elements = parse(html)
    all_nodes = _build_nodes(elements)
    link_share = max(all_nodes[0].link_chars, 1) / max(all_nodes[0].chars, 1)
    nodes = _build_nodes(_remove_boilerplate(all_nodes))
    _add_densities(nodes, link_share)
    return " ".join(_render_text(nodes, _select_main_content(nodes)).split())


def extract_main_text(pages: DataFrame, *, html_col: str = "html") -> DataFrame:
    """Add ``text`` (the :func:`main_text` of each full page) and ``n_chars`` in a single pass with no shuffle.

    Elements marked up as menus, headers, footers, sidebars, notices, ads, forms or comments are removed first. Each
    remaining node is scored by its composite density and the sum of its children's densities. The node with the
    highest sum is selected as the article, along with its nearest enclosing ``<article>``, if any. The minimum
    density on its path to the body is the threshold for including additional content.

    Null pages, empty pages and pages without an article produce an empty string. Ties go to the first node.
    Rows are processed independently, so nulls in other columns and duplicate rows do not affect the result.
    Existing columns with the output names are overwritten. Empty input produces empty output.
    """
    add_library_to_worker_path(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in batch], pa.string())

    text = extract(clean_text_col(html_col))
    return with_struct_fields(
        pages,
        F.struct(text.alias("text"), F.length(text).cast("long").alias("n_chars")),
    )


def _build_nodes(elements: list[Element]) -> dict[int, _Node]:
    """Compute subtree statistics, keyed by element index. Child elements missing from ``elements`` are ignored."""
    nodes = {
        el.number: _Node(el, sum(len(c.strip()) for c in el.children if type(c) is str))
        for el in elements
    }
    for element in reversed(elements):
        node = nodes[element.number]
        parent = nodes[element.parent]
        tag = element.tag
        node.chars += node.own_chars
        node.has_title |= tag == "h1"
        node.has_main |= tag == "main"
        if tag == "a":
            node.link_chars = node.chars
        if parent is not node:
            parent.chars += node.chars
            parent.tags += node.tags + 1
            parent.link_chars += node.link_chars
            parent.link_tags += node.link_tags + (tag == "a")
            parent.paragraphs += node.paragraphs + (tag == "p")
            parent.has_title |= node.has_title
            parent.has_main |= node.has_main
            parent.has_blocks |= node.has_blocks or tag in BLOCK_TAGS
    return nodes


def _remove_boilerplate(nodes: dict[int, _Node]) -> list[Element]:
    """Drop subtrees marked up as boilerplate, unless they wrap the article, and return the remaining elements."""
    in_article = {0: False}
    retained = [nodes[0].element]
    for node in list(nodes.values())[1:]:
        element = node.element
        if element.parent not in in_article:
            continue
        wraps_article = (
            node.has_main
            or node.has_title
            and node.paragraphs > 1
            and 2 * node.chars > nodes[0].chars
        )
        if wraps_article or not _is_boilerplate(element, in_article[element.parent]):
            in_article[element.number] = in_article[element.parent] or element.tag in (
                "article",
                "main",
            )
            retained.append(element)
    return retained


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    """Check for boilerplate or hidden markup. Headers inside an article are exempt because they contain its title."""
    if (
        element.tag in BOILERPLATE_TAGS
        or element.tag == "form"
        or element.tag == "header"
        and not in_article
    ):
        return True
    if not element.attribute_text:
        return False
    attributes = element.attributes()
    hidden_by_style = _INVISIBLE.search(attributes.get("style", ""))
    if (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    words = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words.update(
            takewhile(
                lambda word: word not in QUALIFIERS,
                map(str.lower, _NAME_WORD.findall(name)),
            )
        )
    keyword_match = words & BOILERPLATE_WORDS or not in_article and words & HEADER_WORDS
    return (
        bool(keyword_match)
        and element.tag not in HEADING_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
    )


def _add_densities(nodes: dict[int, _Node], link_share: float) -> None:
    """Set each node's ``density``, ``density_sum`` (over its children) and ``peak`` (best container in its subtree).

    A node's direct text counts as an additional child. Paragraphs, lists and tables are not treated as containers
    because they are only ever part of an article.
    """
    for index, node in reversed(nodes.items()):
        tag = node.element.tag
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, link_share
        )
        node.density_sum += (
            composite_density(node.own_chars, 1, 0, 0, link_share) if tag != "a" else 0
        )
        is_container = (
            not index
            or tag not in PROSE_STRUCTURE_TAGS
            and (node.has_blocks or tag in BLOCK_TAGS)
        )
        if is_container and (
            node.peak < 0 or node.density_sum > nodes[node.peak].density_sum
        ):
            node.peak = index
        if index:
            parent = nodes[node.element.parent]
            parent.density_sum += (
                node.density if is_container else max(node.density, node.density_sum)
            )
            if node.peak >= 0 and (
                parent.peak < 0
                or nodes[node.peak].density_sum >= nodes[parent.peak].density_sum
            ):
                parent.peak = node.peak


def _select_main_content(nodes: dict[int, _Node]) -> list[Element | str]:
    """Return the best container (or its enclosing ``<article>``) and any related content, in document order."""
    path = [_find_best_container(nodes)]
    while path[-1].element.number:
        path.append(nodes[path[-1].element.parent])
    best = path[0]
    threshold = min(node.density for node in path)
    if best is nodes[0]:
        return [
            " " if _is_low_density_block(nodes, child, threshold) else child
            for child in best.element.children
        ]

    start = next((node for node in path if node.element.tag == "article"), best)
    roots = [start.element.number]
    for current, node in pairwise(path[path.index(start) :]):
        for child in node.element.children:
            if (
                type(child) is str
                or child is current.element
                or (sibling := nodes.get(child.number)) is None
            ):
                continue
            same_parent = current is start
            is_dense = sibling.density >= threshold
            same_container = same_parent and node is not nodes[0]
            completes_prose = same_container and child.tag in PROSE_STRUCTURE_TAGS
            is_title = not current.has_title and (
                child.tag == "h1" or same_container and sibling.has_title
            )
            continues_article = (
                child.tag == current.element.tag == "article" and not sibling.has_title
            )
            if (
                completes_prose
                or is_title
                or (same_parent or is_dense)
                and _have_similar_markup(child, current.element)
            ):
                roots.append(child.number)
            elif (
                is_dense
                and sibling.peak >= 0
                and (continues_article or not start.has_title)
            ):
                if (
                    nodes[sibling.peak].density_sum
                    >= MIN_SHARE_OF_BEST * best.density_sum
                ):
                    roots.append(child.number if continues_article else sibling.peak)
    return [nodes[index].element for index in sorted(roots)]


def _is_low_density_block(
    nodes: dict[int, _Node], child: Element | str, threshold: float
) -> bool:
    """Check whether to drop a block for low density, the only signal when the article has no container of its own."""
    if (
        type(child) is str
        or child.number not in nodes
        or child.tag not in BLOCK_TAGS
        or child.tag in PROSE_STRUCTURE_TAGS
    ):
        return False
    node = nodes[child.number]
    return (
        node.density < threshold
        and not node.has_title
        and (node.has_blocks or nodes[0].paragraphs > 0)
    )


def _find_best_container(nodes: dict[int, _Node]) -> _Node:
    """Return the container with the highest density sum, boosting titled ones because comments can outscore them."""
    title_parents = (
        nodes[n.element.parent]
        for n in nodes.values()
        if n.element.tag == "h1" and n.element.parent
    )
    candidates = [*(n for n in title_parents if n.paragraphs > 1), nodes[nodes[0].peak]]
    return max(
        candidates,
        key=lambda n: n.density_sum
        * (TITLE_FACTOR if n.has_title and n.element.number else 1),
    )


def _have_similar_markup(left: Element, right: Element) -> bool:
    """Check whether two elements have the same tag and attributes. Only ``<section>`` matches without attributes."""
    is_distinctive = left.tag == "section" or left.attribute_text != ""
    return is_distinctive and (left.tag, left.attribute_text) == (
        right.tag,
        right.attribute_text,
    )


def _render_text(nodes: dict[int, _Node], subtrees: list[Element | str]) -> str:
    """Render subtrees as text, padding block elements with spaces and skipping link lists."""
    fragments, stack = [], subtrees[::-1]
    while stack:
        item = stack.pop()
        if type(item) is str:
            fragments.append(item)
            continue
        node = nodes.get(item.number)
        is_block = item.tag in BLOCK_TAGS
        if is_block or item.tag == "br":
            fragments.append(" ")
            stack.append(" ")
        if node and not (
            is_block and item.tag not in PROSE_TAGS and _is_link_list(node)
        ):
            stack.extend(reversed(item.children))
    return "".join(fragments)


def _is_link_list(node: _Node) -> bool:
    return (
        node.link_tags > 1
        and node.link_chars > MAX_LINK_DENSITY * node.chars
        and not node.has_title
    )
