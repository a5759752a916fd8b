"""Tests for main-text extraction: exact inference, held-out layouts and hand-written synthetic pages."""

from itertools import product

import numpy as np
import pytest

from faultcast.llm.dom import Forest
from faultcast.llm.extraction import ContentModel, label_pages_from_markup
from faultcast.llm.layouts import generate_synthetic_pages, example_page
from faultcast.llm.tree_crf import TreeCrf, Trees
from faultcast.session import create_local_df
from tests.llm.samples import add_conflicting_columns, prose, records

FIRST, SECOND, OPINION = (prose(seed, 45) + "." for seed in range(3))
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
BODY_HTML = f"<h1>Rain &amp; shine</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"Rain & shine\n\n{FIRST}\n\nYes.\n\n{SECOND}"
PAGES = {
    "semantic": f"""<html><head><title>Site</title><style>p {{}}</style></head><body>
        <header><h1>The Daily</h1><p>All the news</p><nav>{MENU_HTML}</nav></header>
        <div class="cookie-banner"><p>{OPINION}</p><button>Accept</button></div>
        <main><article>{BODY_HTML}</article>
        <section id="comments"><h2>2 comments</h2><article><p>{OPINION * 4}</p></article></section></main>
        <aside><h3>Related</h3><p>{OPINION}</p></aside><footer><p>&copy; 2024 {OPINION}</p></footer>""",
    "named divs": f"""<div id="wrapper"><div id="topNav">{MENU_HTML}</div><div class="row"><div class="post">{BODY_HTML}</div>
        <div class="sidebar"><p>{OPINION}</p></div></div><div class="comment-list"><div class="comment">
        <p>{OPINION}</p><p>{OPINION}</p><p>{OPINION}</p></div></div><div class="site-footer">Imprint.</div></div>""",
    "bare divs": f"""<div>{MENU_HTML}</div><div><div>{BODY_HTML}</div><div><h3>More</h3>{MENU_HTML}</div></div>
        <div>&copy; 2024 The Daily. <a href="/terms">Terms</a></div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td>&copy; 1999 <a href=/>Home</a></table>",
    "clutter inside": f"""<nav>{MENU_HTML}</nav><article><h1>Rain &amp; shine</h1><p>{FIRST}</p>
        <div class="ad-slot"><p>{OPINION}</p></div><p>Yes.</p><aside>{OPINION}</aside><p>{SECOND}</p>
        <form><label>Get our letter</label><input></form><div class="comments"><p>{OPINION}</p></div></article>""",
    "article only": BODY_HTML,
}


def blocks(html: str) -> list[str]:
    return [node.text for node in Forest([html]).nodes if node.text]


def extract_texts(
    spark, model: ContentModel, html_pages: list[str | None]
) -> list[str]:
    pages_df = add_conflicting_columns(
        create_local_df(spark, enumerate(html_pages), "page_id long, html string"),
        "text",
        "confidence",
    )
    return [row["text"] for row in records(model.extract(pages_df))]


@pytest.fixture(scope="module")
def model(spark) -> ContentModel:
    return ContentModel.fit(generate_synthetic_pages(spark))


def test_marginals_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    forest = Forest(["<div><p>a</p>b</div>c"])
    trees = Trees(rng.normal(size=(6, 2)), forest.parents, forest.levels)
    crf = TreeCrf(rng.normal(size=(2, 3, 3)))

    def count_features(states: np.ndarray) -> np.ndarray:
        parent_states = np.append(states, 0)[trees.parents]
        return np.einsum(
            "nf,np,nc->fpc", trees.features, np.eye(3)[parent_states], np.eye(3)[states]
        )

    labellings = np.array(list(product(range(3), repeat=6)))
    feature_counts = np.array([count_features(states) for states in labellings])
    potentials = np.exp(np.tensordot(feature_counts, crf.weights, 3))
    probabilities = potentials / potentials.sum()
    np.testing.assert_allclose(
        crf.marginals(trees), np.tensordot(probabilities, np.eye(3)[labellings], 1)
    )
    expected = np.tensordot(probabilities, feature_counts, 1) - feature_counts[100]
    np.testing.assert_allclose(
        crf.gradient(trees, labellings[100]), expected, atol=1e-12
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<P>a\n <b>b</b>c<br>d&nbsp;&lt;i&gt; &amp;lt; &#x1F600;",
            ["a bc d <i> &lt; \U0001f600"],
        ),
        (
            "<p><b>one<br><p>two</b> three</p>four</p>five",
            ["one", "two three", "four", "five"],
        ),
        ('a<script>"</p>"</script>b<!-- <p>c -->d<style>p{}</STYLE >e', ["abde"]),
        ('<p title="a > b" class=x>1 < 2<hr>3', ["1 < 2", "3"]),
        (
            '<p>a<span hidden>b</span><span style="display: none">c<span>d</span>e</span>f',
            ["af"],
        ),
        (
            "<select><option>a</select><svg><text>b</text></svg><svg/>c<template><p>d</p></template>",
            ["c"],
        ),
        (
            "<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul></div></ul>",
            ["a", "b", "c", "d", "e"],
        ),
        ("<![bad[x]]>&#" + "9" * 5000 + ";<p <a href='x", ["�"]),
        ("a<script>never closed <p>b", ["a"]),
        (
            "Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> hold.",
            ["Let x=2 hold."],
        ),
        (
            "<p>Price <x-price>12 euros</x-price> per head.",
            ["Price 12 euros per head."],
        ),
    ],
)
def test_parses_html_into_text_blocks(source, expected):
    assert blocks(source) == expected


@pytest.mark.parametrize("style", PAGES)
def test_extracts_article_from_each_page_style(spark, model, style):
    assert extract_texts(spark, model, [PAGES[style]]) == [ARTICLE_TEXT]


def test_keeps_article_sections_with_boilerplate_like_ids(spark, model):
    sections = [
        f'<h2 id="{name}">More</h2><p>{OPINION}</p>'
        for name in ("side-effects", "comments-in-code")
    ]
    for name in (
        "discussion",
        "related-work",
        "side-effects",
        "cookies",
        "market-share",
    ):
        sections.append(f'<section id="{name}"><h2>More</h2><p>{OPINION}</p></section>')
    html_pages = [
        f"<nav>{MENU_HTML}</nav><article>{BODY_HTML}{section}</article><footer>© Us</footer>"
        for section in sections
    ]
    assert extract_texts(spark, model, html_pages) == [
        f"{ARTICLE_TEXT}\n\nMore\n\n{OPINION}"
    ] * len(html_pages)
    related_links_page = f'<article>{BODY_HTML}<div class="related"><h2>More</h2>{MENU_HTML}</div></article>'
    assert extract_texts(spark, model, [related_links_page]) == [ARTICLE_TEXT]


def test_precision_and_recall_on_held_out_layouts(spark, model):
    html_pages, expected_texts = zip(*map(example_page, range(5000, 5300)), strict=True)
    actual, expected = (
        {
            (page_id, block)
            for page_id, text in enumerate(texts)
            for block in text.split("\n\n")
        }
        for texts in (extract_texts(spark, model, html_pages), expected_texts)
    )
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_handles_edge_case_pages(spark, model):
    nested_page = f"<nav>{MENU_HTML}</nav>" + "<div>" * 3000 + f"<article>{BODY_HTML}"
    long_page = f"<nav>{MENU_HTML}</nav><article>" + f"<p>{FIRST}" * 10_000
    html_pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU_HTML}</nav><footer>© Us</footer>",
        FIRST,
        nested_page,
        nested_page,
        long_page,
    ]
    assert extract_texts(spark, model, html_pages) == [
        "",
        "",
        "",
        "",
        FIRST,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "\n\n".join([FIRST] * 10_000),
    ]
    assert extract_texts(spark, model, []) == []


def test_labels_only_pages_with_one_unambiguous_article(spark):
    html_pages = [
        PAGES["semantic"],
        PAGES["clutter inside"],
        PAGES["table"],
        "<article><h1>a</h1></article>" * 2,
        None,
    ]
    pages_df = create_local_df(
        spark, [(html,) for html in html_pages * 2], "html string"
    )
    assert dict(label_pages_from_markup(pages_df).collect()) == dict(
        zip(html_pages, [ARTICLE_TEXT] + [None] * 4, strict=True)
    )
    with pytest.raises(ValueError, match="no labelled page"):
        ContentModel.fit(label_pages_from_markup(pages_df.filter("html IS NULL")))
