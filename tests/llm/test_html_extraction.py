"""Tests for HTML main-content extraction. All pages are synthetic."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.dom import parse
from shelfcast.llm.html_extraction import (
    find_densest_path,
    extract_main_text,
    extract_article_text,
    compute_node_metrics,
)
from shelfcast.llm.queries import page_main_text
from tests.llm.corpus import generate_words

FIRST, SECOND, THIRD, OTHER = (" ".join(generate_words(seed, 40)) for seed in range(4))
LINKS = "".join(f"<li><a href='/{word}'>{word}</a>" for word in generate_words(9, 8))


def test_text_density_identifies_article_without_semantic_markup():
    page = (
        f"<div><ul>{LINKS}</ul></div><div>Buy <a href=x>this</a> now</div>"
        f"<div><h2>Headline</h2><div><p>{FIRST}<p>Short.<p>{SECOND}</div></div>"
        "<div>All rights reserved. <a href=y>Imprint</a></div>"
    )
    assert extract_article_text(page) == f"Headline\n{FIRST}\nShort.\n{SECOND}"


def test_extracts_full_article_split_across_two_dense_blocks():
    page = f"<div><p>{FIRST}<p>{SECOND}</div><ul>{LINKS}</ul><div><p>{THIRD}<p>{OTHER}</div>"
    assert extract_article_text(page) == "\n".join([FIRST, SECOND, THIRD, OTHER])


def test_link_text_has_lower_density_than_plain_text_of_equal_length():
    nodes = parse(f"<div><b>{FIRST}</b></div><div><a href=x>{FIRST}</a></div>")
    plain, linked = (
        metrics
        for i, metrics in compute_node_metrics(nodes).items()
        if nodes[i].tag == "div"
    )
    assert plain.chars == linked.chars and plain.density > 10 * linked.density


@pytest.mark.parametrize(
    "furniture",
    [
        "<aside><p>{}</aside>",
        "<section id='comments'><article><p>{}</article></section>",
        "<div class='cookieNotice'>{}</div>",
        "<div class='ad-slot'>{}</div>",
        "<form><label>{}</label></form>",
        "<footer>{}</footer>",
        "<div role=navigation>{}</div>",
        "<div style='display: none'>{}</div>",
        "<script>var a = '</p>{}';</script>",
        "<!-- <p>{}</p> -->",
    ],
)
def test_removes_boilerplate_even_when_longer_than_article(furniture):
    boilerplate = furniture.format(OTHER * 5)
    page = f"{boilerplate}<article><header><h1>Title</h1></header><p>{FIRST}</p>{boilerplate}</article>{boilerplate}"
    assert extract_article_text(page) == f"Title\n{FIRST}"


def test_content_wrapper_is_not_classified_as_boilerplate():
    assert extract_article_text(
        f"<form><nav>Home</nav><div><h1>Title</h1><p>{FIRST}</div></form>"
    ) == (f"Title\n{FIRST}")
    assert (
        extract_article_text(f"<div class='has-sidebar tag-cookies'><p>{FIRST}</div>")
        == FIRST
    )


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post comments-open'><h2>Title</h2>{text}</article>"
        "<section id=comments><article><p>{other}<p>{other}</article></section>",
        "<div class=content-sidebar-wrap><article><h2>Title</h2>{text}</article>"
        "<div class=widget><p>{other}</div></div>",
        "<article><h2>Title</h2><div class=builder-widget-container>{text}</div></article>",
        "<div><h2>Title</h2><div class=builder-widget-container><p>{first}</div>"
        "<div class=builder-widget-container><p>{second}</div><div class=x-share-y>Post it</div>",
        "<main><header><h1>Title</h1></header>{text}</main>",
        "<main><div><h1>Title</h1>{text}</div><div><h3>More</h3><ul>{links}</ul></div>"
        "<div>Buy <a href=x>this</a> now</div></main>",
        "<article><h1>Title</h1><div>{text}</div><div>Buy <a href=x>this</a> now</div></article>",
        "<article><h1>Title</h1>{text}<div class=post-comments><p>{other}{other}</div></article>",
        "<main><article><h2>Title</h2>{text}</article><article class=comment><p>{other}{other}",
    ],
)
def test_text_density_overrides_misleading_class_names_and_tags(page):
    parts = {"first": FIRST, "second": SECOND, "other": OTHER * 3, "links": LINKS}
    page = page.format(text=f"<p>{FIRST}<p>{SECOND}</p>", **parts)
    assert extract_article_text(page) == f"Title\n{FIRST}\n{SECOND}"


def test_preserves_short_sections_and_inline_elements_with_boilerplate_classes():
    page = (
        "<h1>Site</h1><article>By <b>A</b>nn<section><p>"
        + "<p>".join([FIRST] * 6)
        + "</section>"
        "<section><h2>End</h2><p>See <a class=related href=x>this study</a> too.</section>"
    )
    assert extract_article_text(page) == "\n".join(
        ["By Ann", *[FIRST] * 6, "End", "See this study too."]
    )


@settings(deadline=None, database=None)
@given(
    st.recursive(
        st.tuples(st.integers(1, 99), st.integers(0, 40)), st.lists, max_leaves=20
    )
)
def test_density_metrics_and_threshold_match_recursive_reference(tree):
    def render_html(node):
        if isinstance(node, list):
            return f"<div>{''.join(map(render_html, node))}</div>"
        return f"<p>{'x' * node[0]}<a href=y>{'y' * node[1]}</a></p>"

    def compute_counts(node):
        if isinstance(node, tuple):
            return [sum(node), 1, node[1], 1]
        return [
            sum(values)
            for values in zip([0, len(node), 0, 0], *map(compute_counts, node))
        ]

    def compute_density(node):
        (chars, tags, link_chars, links), (total_chars, _, total_link_chars, _) = (
            compute_counts(node),
            compute_counts(tree),
        )
        if not chars:
            return 0
        base = (
            chars * link_chars / (chars - link_chars)
            + chars * max(total_link_chars, 1) / total_chars
        )
        text_to_link_ratio = chars / max(link_chars, 1) * tags / links
        return (
            chars
            / tags
            * math.log(text_to_link_ratio)
            / math.log(math.log(base + math.e + 1))
        )

    def walk(node, min_density):
        min_density = min(min_density, compute_density(node))
        children = node if isinstance(node, list) else []
        yield compute_density(node), sum(
            map(compute_density, children or [node])
        ), min_density
        for child in children:
            yield from walk(child, min_density)

    nodes = parse(render_html(tree))
    expected = list(walk([tree], math.inf))
    block_metrics = {
        i: metrics
        for i, metrics in compute_node_metrics(nodes).items()
        if nodes[i].tag not in ("", "a")
    }
    for metrics, (expected_density, expected_sum, _) in zip(
        block_metrics.values(), expected, strict=True
    ):
        assert (metrics.density, metrics.density_sum) == pytest.approx(
            (expected_density, expected_sum)
        )
    path, threshold = find_densest_path(nodes, compute_node_metrics(nodes))
    _, best_sum, min_density = expected[list(block_metrics).index(path[0])]
    assert (best_sum, threshold) == pytest.approx(
        (max(row[1] for row in expected), min_density)
    )


def test_splits_blocks_decodes_entities_and_normalizes_whitespace():
    page = (
        "<ARTICLE><p title='a > b'> Fish\n\t&amp; <b>chi</b>ps &#8364;3 &lt;p&gt; 1 < 2<br>next"
        "<ul><li>one<li>two <a href=x>link</a></ul><table><tr><td>a<td>b</table>tail"
    )
    assert (
        extract_article_text(page)
        == "Fish & chips €3 <p> 1 < 2\nnext\none\ntwo link\na\nb\ntail"
    )


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "</i>", "<![x]>", "<ul><li>"],
    ids=lambda tag: tag.strip("<>"),
)
def test_handles_deeply_nested_and_malformed_html_in_linear_time(opening):
    assert extract_article_text(opening * 30_000 + "text<a href='cut") == "text"


def test_replaces_out_of_range_character_reference():
    assert extract_article_text(f"<p>a&#{'9' * 5000};b") == "a�b"


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_words(5, 100_000))
    rows = [
        (1, None, "x"),
        (2, "", "x"),
        *[(None, "<p>a", None)] * 2,
        (3, long_text, "x"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert [row.text for row in extract_main_text(pages_df).collect()] == [
        "",
        "",
        "a",
        "a",
        long_text,
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_extracted_sample_text_matches_article_element(spark, large_sample_dir):
    actual = {
        row.page_id: row for row in page_main_text(spark, large_sample_dir).collect()
    }
    for page in pq.read_table(f"{large_sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", article)
        )
        expected = "\n".join(filter(None, blocks))
        assert actual[page["page_id"]][1:] == (page["url"], expected, len(expected))
