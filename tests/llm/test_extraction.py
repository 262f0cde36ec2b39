"""Tests for main text extraction on hand-written pages and held-out layouts.

The pages and their comments are synthetic test data.
"""

from __future__ import annotations

import html
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from farelake.llm import extraction, queries
from farelake.llm.dom import KIND_IDS, Forest
from farelake.llm.dom_features import node_features
from farelake.llm.layouts import labelled_page
from farelake.operators.frames import literal_frame
from tests.llm.corpus import with_conflicting_columns

TITLE = "Ferries return to the northern route"
FIRST_PARAGRAPH = (
    "The first ferry of the season left on Monday, carrying forty people and a piano. "
    * 4
    + "It rained."
)
SECOND_PARAGRAPH = (
    "Timetables will change in May, when the second boat comes back from the yard. " * 3
    + "Fares stay."
)
UNRELATED_PARAGRAPH = (
    "I took this boat for years and never once saw it leave on time, whatever the timetable says. "
    * 2
)
NAV_LINKS = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "News", "Weather", "Contact us")
)
ARTICLE_HTML = f"""<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<h2>What next</h2><p>{SECOND_PARAGRAPH}</p>
    <ul><li>Bring a coat<li>Book early</ul><p>Yes.</p>"""
ARTICLE_TEXT = "\n\n".join(
    [
        TITLE,
        FIRST_PARAGRAPH,
        "What next",
        SECOND_PARAGRAPH,
        "Bring a coat",
        "Book early",
        "Yes.",
    ]
)

PAGES = {
    "semantic": f"""<header><h1>The Gazette</h1><nav><ul>{NAV_LINKS}</ul></nav></header>
        <main><article>{ARTICLE_HTML}</article><section id="comments"><h2>2 comments</h2>
        <article><p>{UNRELATED_PARAGRAPH * 4}</p></article><article><p>{UNRELATED_PARAGRAPH}</article></section></main>
        <aside><p>{UNRELATED_PARAGRAPH}</p></aside><footer>All rights reserved.</footer>""",
    "class_names": f"""<div id="cookieBanner">{UNRELATED_PARAGRAPH}<button>OK</button></div>
        <div class="top-nav"><ul>{NAV_LINKS}</ul></div><div class="wrap has-sidebar">
        <div class="post-content">{ARTICLE_HTML}</div><div class="sidebar"><h3>About</h3><p>{UNRELATED_PARAGRAPH}</p></div></div>
        <div class="comment-list"><div class="comment"><p>{UNRELATED_PARAGRAPH}</p></div></div>
        <div class="site-footer">Imprint</div>""",
    "nameless": f"""<div class="q1"><ul>{NAV_LINKS}</ul></div>
        <div class="q2"><div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS}</ul></div></div>
        <div class="q3">Copyright 2020 <a href="/terms">Terms</a></div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS}</ul><td>{ARTICLE_HTML}<tr><td>Made with care</table>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<h2>",
        f'<div class="advert">{UNRELATED_PARAGRAPH}</div><form><p>Get our letter</p><input></form><h2>',
    )
    + f'<ul class="share">{NAV_LINKS}</ul><div class="comments"><p>{UNRELATED_PARAGRAPH}</p></div></article>',
    "in_a_form": f"""<form id="all"><div class="menu"><ul>{NAV_LINKS}</ul></div>
        <div id="content">{ARTICLE_HTML}</div><input></form>""",
    "wrapped": f"<div><ul>{NAV_LINKS}</ul></div><div>"
    + ARTICLE_HTML.replace(
        f"<p>{FIRST_PARAGRAPH}", f"<div><div><p>{FIRST_PARAGRAPH}</div></div>"
    )
    + "</div><div>Made with care</div>",
    "unboxed": f"<ul>{NAV_LINKS}</ul><div>Welcome back</div>{ARTICLE_HTML}<ul>{NAV_LINKS}</ul><div>Made with care</div>",
    "bare": ARTICLE_HTML,
    "with_a_self_closed_icon": f"<article>{ARTICLE_HTML.replace('<h2>', '<svg width=9 /><h2>')}</article>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_only_article_text(layout):
    page = f"<!DOCTYPE html><html><head><title>x</title><style>p {{}}</style></head><body>{PAGES[layout]}"
    assert extraction.extract_main_texts([page], extraction.layout_model()) == [
        ARTICLE_TEXT
    ]


def test_high_precision_and_recall_on_unseen_layouts():
    forest = Forest.parse(map(labelled_page, range(10_000, 10_400)))
    is_selected = extraction.decode(
        forest.parent, extraction.layout_model().log_odds(node_features(forest))
    )
    is_text = forest.kind == KIND_IDS["text"]
    char_counts = np.array(list(map(len, forest.texts)))
    is_selected = is_selected[is_text]
    is_main = forest.label[is_text] == 1
    assert char_counts[is_selected & is_main].sum() >= 0.98 * max(
        char_counts[is_selected].sum(), char_counts[is_main].sum()
    )


@pytest.mark.parametrize("seed", range(10))
def test_decode_finds_optimal_selection_without_orphan_nodes(seed):
    rng = np.random.default_rng(seed)
    parent = np.array([0, *(rng.integers(node) for node in range(1, 9))])
    log_odds = rng.normal(size=9)
    masks = map(np.array, itertools.product([False, True], repeat=9))
    best_mask = max(
        (mask for mask in masks if (mask <= mask[parent]).all()),
        key=lambda mask: log_odds[mask].sum(),
    )
    assert (extraction.decode(parent, log_odds) == best_mask).all()


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>a <B>b</B>c<br>d\n\t e</P>f<br/> <br>g", ["a bc d e", "f", "g"]),
        (
            "1 < 2 &amp;amp; &#x1F642;&nbsp;&eacute; &bogus;",
            ["1 < 2 &amp; 🙂 é &bogus;"],
        ),
        ('<script>"</p><p>x"</script><!-- <p>y --><p title="a>b">z</div></p>', ["z"]),
        ("a<script>never closed", ["a"]),
        ("a<p class='", ["a"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
        ('<p>an <SVG><path d="M0"/><text>x</text></SVG> icon</p>', ["an icon"]),
        ("<svg>" * 20_000 + "never closed", ["never closed"]),
    ],
    ids=range(9),
)
def test_parses_html_like_a_browser(page, blocks):
    assert Forest.parse([page]).texts == blocks


def test_extract_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        f"<nav><ul>{NAV_LINKS}</ul></nav>": "",
        "Just words": "Just words",
        "<article>"
        + f"<p>{FIRST_PARAGRAPH}" * 5000: "\n\n".join([FIRST_PARAGRAPH] * 5000),
    }
    pages_df = literal_frame(
        spark, [(page, "old") for page in [*cases, *cases]], "html STRING, text STRING"
    )
    actual = extraction.extract(with_conflicting_columns(pages_df)).collect()
    assert len(actual) == 2 * len(cases) and all(
        row.text == cases[row.html] for row in actual
    )
    assert extraction.extract(pages_df.limit(0)).collect() == []


def test_fit_learns_custom_labels(spark):
    training_pages = [
        (
            f'<article><p>{FIRST_PARAGRAPH[:size]}</article><footer data-main="yes">Imprint</footer>',
        )
        for size in range(20, 120)
    ]
    model = extraction.fit(
        literal_frame(spark, training_pages, "html STRING"), max_pages=50
    )
    unseen_page = f"<article><p>{SECOND_PARAGRAPH}</article><footer>Contact</footer>"
    assert extraction.extract_main_texts([unseen_page], model) == ["Contact"]


def test_page_texts_query_returns_article_text(spark, test_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = pq.read_table(test_data / "sf0.01" / "pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert sorted(
        queries.page_texts(spark, str(test_data / "sf0.01")).collect()
    ) == sorted(expected)
