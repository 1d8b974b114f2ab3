"""Tests for HTML main-text extraction. The pages and reader comments are synthetic."""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
import pytest

from barloom.llm.decision_tree import classify, fit_tree
from barloom.llm.html_blocks import extract_blocks
from barloom.llm.html_extraction import default_extractor, train_extractor
from barloom.llm.html_layouts import generate_labelled_pages
from barloom.llm.plans import page_texts
from tests.builders import make_df
from tests.llm.corpus import write_corpus
from tests.support import collect_sorted_rows

LONG_PARAGRAPH = (
    "This sentence of the article goes on for long enough to be taken for prose by anyone. "
    * 3
)
ARTICLE = f"<h1>Fish &amp; chips</h1><p>{LONG_PARAGRAPH}<p>Short.</p><h2>More</h2><p>See <a href=/x>this</a>: {LONG_PARAGRAPH}</p>"
MAIN_TEXT = f"Fish & chips\n\n{LONG_PARAGRAPH.strip()}\n\nShort.\n\nMore\n\nSee this: {LONG_PARAGRAPH.strip()}"
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">World news</a></ul>'
READER_COMMENT = "I read all of this and have a rather long opinion about it that nobody asked for at all."

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{MENU}</nav>"
    f"<main><article>{ARTICLE}<aside>Buy now</aside></article>"
    f'<section id="comments"><article><p>{READER_COMMENT}</p></article></section></main><footer>All rights reserved</footer>',
    "classes": f'<body class="sidebar"><div id="cookieBar">{READER_COMMENT}</div><div class="wrap has-sidebar">'
    f'<div class="post-body">{ARTICLE}</div><div class="side_bar"><p>{READER_COMMENT}</p></div></div><form><p>{READER_COMMENT}</form>',
    "form around all": f"<form><div>{MENU}</div><article>{ARTICLE}</article></form>",
    "misleading wrapper": f'<div class="page sidebar-left"><div>{ARTICLE}</div><aside>{READER_COMMENT}</aside></div>',
    "no hints": f"<div>{MENU}</div><div>{ARTICLE}</div><div>{MENU}</div><div>&copy; 2024 Someone</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td><a href=/>Imprint</a></table>",
}


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> \n c<br>d<br> <br>e", ["ab c d", "e"]),
        (
            '<script>x="</p><p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<P>1 < 2 &lt;p&gt; &#x1F600; &amp;amp; &nosuch;</P></div></b>",
            ["1 < 2 <p> 😀 &amp; &nosuch;"],
        ),
        (
            '<p>a<span hidden>b</span><svg/><svg><text>c</text></svg><i style="display: none">d</i>e',
            ["ae"],
        ),
        ("<title>t</title><p>kept<script>never closed <p>", ["kept"]),
        pytest.param("&#" + "9" * 5000 + ";", ["�"], id="endless number"),
        pytest.param(
            "<div><b>" * 50_000 + "deep" + "<a <" * 50_000,
            ["deep"],
            id="deep and broken",
        ),
    ],
)
def test_extracts_visible_blocks_from_malformed_html(page, blocks):
    assert extract_blocks(page)[0] == blocks


def test_block_features_include_neighbour_word_count_and_link_density():
    _, features = extract_blocks(
        "<p><a href=/>ab</a> cd<p>one two three<p><a href=/>x</a>"
    )
    assert [row[:6] for row in features] == [
        (2, 0.5, 0, 0, 3, 0),
        (3, 0, 2, 0.5, 1, 1),
        (1, 1, 3, 0, 0, 0),
    ]


def test_extracts_main_text_across_layouts_and_edge_cases(spark, tmp_path):
    long_text = "\n\n".join(f"{n} {LONG_PARAGRAPH.strip()}" for n in range(8000))
    pages = [
        *LAYOUTS.values(),
        None,
        "",
        MENU,
        f"<article><p>{long_text.replace('\n\n', '<p>')}",
    ]
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    actual = collect_sorted_rows(
        page_texts(spark, write_corpus(tmp_path, pages=[rows[0], *rows])),
        "page_id",
        "text",
        "n_chars",
    )
    expected = [MAIN_TEXT] * (len(LAYOUTS) + 1) + ["", "", "", long_text]
    assert [row[1:] for row in actual] == [(text, len(text)) for text in expected]


def test_sample_page_text_matches_article_element(spark, sample_corpus):
    def extract_article_text(page):
        parts = re.split(
            r"</?(?:p|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = pd.read_parquet(f"{sample_corpus}/pages.parquet")
    expected = sorted(zip(pages["page_id"], pages["html"].map(extract_article_text)))
    assert (
        collect_sorted_rows(page_texts(spark, sample_corpus), "page_id", "text")
        == expected
    )


def test_default_tree_generalises_to_unseen_layouts():
    tree, is_correct = default_extractor().tree, []
    for page, main_text in generate_labelled_pages(seed=1):
        blocks, features = extract_blocks(page)
        is_correct += list(
            classify(tree, np.array(features))
            == np.isin(blocks, main_text.split("\n\n"))
        )
    assert np.mean(is_correct) >= 0.98


def test_extractor_learns_main_text_from_labelled_pages(spark):
    rows = [
        (f"<nav><a href=/>link {n}</a></nav><p>{LONG_PARAGRAPH}", f"link {n}")
        for n in range(20)
    ] + [(None, None)]
    labelled_df = make_df(spark, "html string, text string", rows)
    extracted_df = labelled_df.select(train_extractor(labelled_df).main_text("html"))
    assert collect_sorted_rows(extracted_df) == sorted(
        (text or "",) for _, text in rows
    )
    assert train_extractor(labelled_df.limit(0)).tree is False


def test_tree_requires_depth_two_to_fit_xor():
    features = np.random.default_rng(0).integers(0, 2, (200, 2)).astype(float)
    labels = features[:, 0] != features[:, 1]
    assert np.array_equal(classify(fit_tree(features, labels, 2, 1), features), labels)
    assert not np.array_equal(
        classify(fit_tree(features, labels, 1, 1), features), labels
    )
