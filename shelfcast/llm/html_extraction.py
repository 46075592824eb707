"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011)."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shelfcast.llm.dom import BLOCK_TAGS, HEADING_TAGS, Node, parse, tags

# Markup that indicates boilerplate: elements, ARIA roles, and words in class names and ids.
# Density alone cannot distinguish a long reader comment or notice from an article.
_BOILERPLATE_TAGS = tags(
    "aside audio button canvas datalist dialog footer form header menu nav object select svg "
    "template video"
)
_BOILERPLATE_ROLES = tags(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = tags(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies disqus footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
)
# Class names that describe the article's topic or layout, such as "tag-cookies" or "has-sidebar".
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:tag|category|has|no|with|without)[-_]\S*"
)
# Elements and words that indicate main content, and generic words that page builders use anywhere.
_MAIN_CONTENT_TAGS = tags("article main")
_CONTENT_WORDS = _MAIN_CONTENT_TAGS | tags("content entry page post story")
_AMBIGUOUS_WORDS = tags("widget")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Density weight for subtrees whose class name or id is an ambiguous boilerplate signal.
_AMBIGUITY_FACTOR = 0.5
# An additional region needs at least this fraction of the best region's density sum.
_REGION_SHARE = 0.3
# Within the article, a low-density block with multiple links is a menu if at least this fraction
# of its text is link text.
_MENU_LINK_SHARE = 0.7


def extract_main_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add each page's article text as the column ``output``, replacing any column of that name.

    Blocks keep their order and are joined with newlines; ``<br>`` also ends a block. Character
    references are decoded and whitespace within a block is collapsed to one space. Null, empty and
    boilerplate-only pages produce an empty string. Rows are processed independently with no
    shuffle, so duplicates are preserved and empty input gives empty output. Runtime is linear in
    page length.
    """

    @arrow_udf("string")
    def extract_text_udf(column: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(page.as_py() or "") for page in column), pa.string()
        )

    return pages.withColumn(output, extract_text_udf(col(html).cast("string")))


@dataclass
class NodeMetrics:
    """Text, tag and link counts for a subtree, excluding boilerplate, and the derived densities."""

    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def extract_article_text(html: str) -> str:
    nodes = parse(html)
    boilerplate, ambiguous = _find_boilerplate_candidates(nodes)
    metrics = compute_node_metrics(nodes, boilerplate)
    if confirmed := _confirm_boilerplate(nodes, metrics, ambiguous):
        metrics = compute_node_metrics(nodes, boilerplate | confirmed)
    return "\n".join(
        _extract_text_blocks(nodes, metrics, *_find_content_regions(nodes, metrics))
    )


def composite_density(node: NodeMetrics, body: NodeMetrics) -> float:
    """Return characters per tag, scaled up when links are a small fraction of the text and tags."""
    if not node.chars:
        return 0.0
    tag_count = max(node.tags, 1)
    link_penalty = node.chars * node.link_chars / max(node.chars - node.link_chars, 1)
    expected_link_chars = node.chars * max(body.link_chars, 1) / body.chars
    # Add 1 to the paper's formula; otherwise the base would approach 1 on pages without links.
    base = math.log(link_penalty + expected_link_chars + math.e + 1)
    inverse_link_ratio = (
        node.chars / max(node.link_chars, 1) * tag_count / max(node.links, 1)
    )
    return node.chars / tag_count * math.log(max(inverse_link_ratio, 1), base)


def compute_node_metrics(
    nodes: list[Node], boilerplate: Collection[int] = ()
) -> dict[int, NodeMetrics]:
    """Return metrics by node index, in document order, skipping the ``boilerplate`` subtrees."""
    metrics, index = {}, 0
    while index < len(nodes):
        if index in boilerplate:
            index = nodes[index].end
        else:
            metrics[index], index = NodeMetrics(), index + 1
    for index, node_metrics in reversed(metrics.items()):
        node = nodes[index]
        if not node.tag:
            node_metrics.chars = len(node.text.strip())
        elif node.tag == "a" and "href" in node.attributes:
            node_metrics.link_chars, node_metrics.links = (
                node_metrics.chars,
                node_metrics.links + 1,
            )
        if index:
            parent = metrics[node.parent]
            parent.chars += node_metrics.chars
            parent.tags += node_metrics.tags + bool(node.tag)
            parent.link_chars += node_metrics.link_chars
            parent.links += node_metrics.links

    inline_boxes = {}
    for index, node_metrics in metrics.items():
        node_metrics.density = composite_density(node_metrics, metrics[0])
        node = nodes[index]
        if node.tag not in BLOCK_TAGS:
            # Text and inline elements count as one child, like a browser's anonymous block box.
            box = inline_boxes.setdefault(node.parent, NodeMetrics())
            box.chars += node_metrics.chars
            box.tags += node_metrics.tags + bool(node.tag)
            box.link_chars += node_metrics.link_chars
            box.links += node_metrics.links
        elif index:
            metrics[node.parent].density_sum += node_metrics.density
    for index, box in inline_boxes.items():
        if nodes[index].tag in BLOCK_TAGS:
            metrics[index].density_sum += composite_density(box, metrics[0])
    return metrics


def find_densest_path(
    nodes: list[Node], metrics: dict[int, NodeMetrics]
) -> tuple[list[int], float]:
    """Return the path from the node with the top density sum to the body, and its lowest density."""
    path = _path_to_body(
        nodes, max(metrics, key=lambda index: metrics[index].density_sum)
    )
    return path, min(metrics[index].density for index in path)


def _path_to_body(nodes: list[Node], index: int) -> list[int]:
    path = [index]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _find_content_regions(
    nodes: list[Node], metrics: dict[int, NodeMetrics]
) -> tuple[list[int], float]:
    """Return the article's subtrees in document order, and the density threshold.

    The subtree with the largest density sum is content, and the lowest density on its path to the
    body is the threshold. Siblings along that path are content if they meet the threshold and the
    minimum density sum. Within an ``article`` element there is no minimum sum, and the threshold
    applies only to ``div`` elements.
    """
    path, threshold = find_densest_path(nodes, metrics)
    densest, ancestors = path[0], set(path[1:])
    article = next((index for index in path if nodes[index].tag == "article"), densest)
    min_density_sum = _REGION_SHARE * metrics[densest].density_sum
    regions = [densest]
    for index, node_metrics in metrics.items():
        node = nodes[index]
        is_dense = node_metrics.density >= threshold
        if node.parent not in ancestors or index in ancestors or index == densest:
            continue
        if node.parent >= article:
            regions += [index] if is_dense or node.tag != "div" else []
        elif is_dense and node_metrics.density_sum >= min_density_sum:
            regions.append(index)
    regions.sort()
    starts_in_article = nodes[article].tag == "article" and regions[0] >= article
    headline = _find_headline(nodes, metrics, regions[0])
    return [
        i for i in headline if i > article or not starts_in_article
    ] + regions, threshold


def _find_headline(
    nodes: list[Node], metrics: dict[int, NodeMetrics], region: int
) -> list[int]:
    """Return the heading that contains the last text before ``region``, if there is one."""
    text_indices = (
        i for i in range(region, 0, -1) if i in metrics and nodes[i].text.strip()
    )
    index = next(text_indices, 0)
    while nodes[index].tag not in BLOCK_TAGS:
        index = nodes[index].parent
    return (
        [index]
        if nodes[index].tag in HEADING_TAGS and nodes[index].end <= region
        else []
    )


def _extract_text_blocks(
    nodes: list[Node],
    metrics: dict[int, NodeMetrics],
    regions: list[int],
    threshold: float,
) -> Iterator[str]:
    blocks, block_ends, index = [[]], set(), 0
    for region in regions:
        if region != index:
            blocks.append([])
        index = region
        while index < nodes[region].end:
            node = nodes[index]
            node_metrics = metrics.get(index)
            if index in block_ends or node.tag in BLOCK_TAGS or node.tag == "br":
                blocks.append([])
            if node.tag in BLOCK_TAGS:
                block_ends.add(node.end)
            if node_metrics is None or (
                node.tag in BLOCK_TAGS and _is_menu(node_metrics, threshold)
            ):
                index = node.end
            else:
                blocks[-1].append(node.text)
                index += 1
    return filter(None, (" ".join("".join(fragments).split()) for fragments in blocks))


def _is_menu(block: NodeMetrics, threshold: float) -> bool:
    is_mostly_links = (
        block.links > 1 and block.link_chars >= _MENU_LINK_SHARE * block.chars
    )
    return is_mostly_links and block.density <= threshold


def _find_boilerplate_candidates(
    nodes: list[Node],
) -> tuple[set[int], dict[int, set[str]]]:
    """Return definite boilerplate subtrees, and ambiguous ones with the names that flagged them.

    Class names and ids are ignored on inline elements within a line of text. If the page has main
    content elements, only those elements and their ancestors and descendants can be ambiguous.
    ``article`` elements outside any flagged subtree take precedence.
    """
    wrappers = _find_content_wrappers(nodes)
    boilerplate = set()
    flagged_names = {}
    text_parents = {node.parent for node in nodes if node.text.strip()}
    content_roots = []
    unflagged_articles = []
    content_end = 0
    flagged_end = 0
    for index, node in enumerate(nodes):
        if node.tag and index not in wrappers:
            # A header inside the article contains the headline, so it counts as content.
            allowed = {"header"} if index < content_end else set()
            is_inline = node.tag not in BLOCK_TAGS and node.parent in text_parents
            if _is_boilerplate_element(node, allowed):
                boilerplate.add(index)
            elif not is_inline and (names := _find_boilerplate_names(node, allowed)):
                flagged_names[index] = names
        if index in boilerplate or index in flagged_names:
            flagged_end = max(flagged_end, node.end)
        if _is_main_content(node):
            content_roots.append(index)
            content_end = max(content_end, node.end)
            unflagged_articles += (
                [index] if node.tag == "article" and index >= flagged_end else []
            )

    related = (
        _find_ancestors_and_descendants(
            nodes, unflagged_articles or content_roots or [0]
        )
        if flagged_names
        else ()
    )
    ambiguous = {
        i: matched
        for i, matched in flagged_names.items()
        if i in related and _is_ambiguous(nodes[i], matched)
    }
    return boilerplate | flagged_names.keys() - ambiguous.keys(), ambiguous


def _confirm_boilerplate(
    nodes: list[Node], metrics: dict[int, NodeMetrics], ambiguous: dict[int, set[str]]
) -> set[int]:
    """Return the ambiguous blocks that text density confirms as boilerplate.

    A class name or id counts as content if it is on the densest region's path to the body, or if
    its blocks together contain most of that region's text.
    """
    weights, chars_by_name = {-1: 1.0}, Counter()
    for index in metrics:
        weights[index] = (
            _AMBIGUITY_FACTOR if index in ambiguous else weights[nodes[index].parent]
        )
    densest = max(
        metrics, key=lambda index: weights[index] * metrics[index].density_sum
    )
    for index in ambiguous.keys() & metrics.keys():
        if index < nodes[densest].end and densest < nodes[index].end:
            chars_by_name.update(dict.fromkeys(ambiguous[index], metrics[index].chars))
    content_names = {
        name
        for name, chars in chars_by_name.items()
        if 2 * chars > metrics[densest].chars
    }
    return {index for index, names in ambiguous.items() if not names & content_names}


def _find_ancestors_and_descendants(nodes: list[Node], roots: list[int]) -> set[int]:
    related = set()
    for index in roots:
        if index not in related:
            related.update(range(index, nodes[index].end))
            while (index := nodes[index].parent) >= 0 and index not in related:
                related.add(index)
    return related


def _find_content_wrappers(nodes: list[Node]) -> set[int]:
    """Find elements that wrap the article regardless of tag or name, such as a page-wide form.

    These are the elements enclosing ``main``, and those enclosing an ``h1`` and most of the text.
    """
    char_offsets = [0]
    for node in nodes:
        char_offsets.append(char_offsets[-1] + len(node.text.strip()))
    wrappers, seen = set(), set()
    for tag, min_fraction in (("main", 0.0), ("h1", 0.7)):
        for index in (index for index, node in enumerate(nodes) if node.tag == tag):
            while index >= 0 and index not in seen:
                seen.add(index)
                node = nodes[index]
                chars = char_offsets[node.end] - char_offsets[index]
                if chars >= min_fraction * char_offsets[-1] and node.tag != "header":
                    wrappers.add(index)
                index = node.parent
    return wrappers


def _is_main_content(node: Node) -> bool:
    return (
        node.tag in _MAIN_CONTENT_TAGS
        or node.attributes.get("role") in _MAIN_CONTENT_TAGS
    )


def _is_boilerplate_element(node: Node, allowed: set[str]) -> bool:
    if attrs := node.attributes:
        if "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        if attrs.get("role") in _BOILERPLATE_ROLES or _HIDDEN_STYLE_PATTERN.search(
            attrs.get("style", "")
        ):
            return True
    return node.tag in _BOILERPLATE_TAGS and node.tag not in allowed


def _tokenize_class_and_id(node: Node) -> dict[str, list[str]]:
    """Split class names and ids into words. Skip heading ids, which are just slugs of the text."""
    if not (attrs := node.attributes):
        return {}
    raw_names = f"{attrs.get('class', '')} {'' if node.tag in HEADING_TAGS else attrs.get('id', '')}"
    names = _DESCRIPTIVE_CLASS_PATTERN.sub("", raw_names).split()
    return {
        name: [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        for name in names
    }


def _find_boilerplate_names(node: Node, allowed: set[str]) -> set[str]:
    tokenized_names = _tokenize_class_and_id(node).items()
    return {
        name
        for name, words in tokenized_names
        if _BOILERPLATE_WORDS.intersection(words) - allowed
    }


def _is_ambiguous(node: Node, flagged_names: set[str]) -> bool:
    """Return whether the node is also marked as content, or its names are only a weak signal."""
    words_by_name = _tokenize_class_and_id(node)
    other_words = {
        word
        for name in words_by_name.keys() - flagged_names
        for word in words_by_name[name]
    }
    boundary_words = {
        word
        for name in flagged_names
        for word in (words_by_name[name][0], words_by_name[name][-1])
    }
    is_content = _is_main_content(node) or other_words & _CONTENT_WORDS
    return (
        bool(is_content) or not boundary_words & _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS
    )
