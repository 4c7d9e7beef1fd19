import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import documents, generate_text, read_table_rows
from tests.support import assert_same_rows, collect_tuples
from tillroll.llm import queries, trees
from tillroll.llm.html_blocks import block_features, text_blocks
from tillroll.llm.html_examples import generate_example_pages, generate_labelled_blocks
from tillroll.llm.html_extraction import extract_main_text, fit_block_classifier

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
REMARK = generate_text(3, 40)
LINKS = "".join(f'<li><a href="/{number}">Section {number}</a>' for number in range(5))

# Synthetic pages, each paired with its expected article blocks.
PAGES = [
    (
        f"""<html><head><title>Tab</title><style>p {{}}</style><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><div id="cookieNotice"><p>{REMARK}</p></div><header><h1>Site</h1></header>
        <nav><ul>{LINKS}</ul></nav><main><article class="post tag-social"><header><h1>Fish &amp; chips</h1></header>
        <p>{FIRST}<div class="ad">Buy now</div><p>Yes.<h2>Caf&eacute;\n &#8364;5</h2><!-- <p>draft</p> -->
        <p><b>un</b>broken<br>line with <a href="/x">a link</a> in it</p><ul><li>one<li>two items</ul>
        <form><label>Your name</label><input><button>Send</button></form></article>
        <section id="comments"><article><p>{REMARK}</p></article></section></main>
        <aside><p>{REMARK}</p></aside><footer>{REMARK}</footer>""",
        [
            "Fish & chips",
            FIRST,
            "Yes.",
            "Café €5",
            "unbroken line with a link in it",
            "one",
            "two items",
        ],
    ),
    (
        f"""<div><ul>{LINKS}</ul></div><div>Great offers today only</div>
        <div><h1>No markup helps here</h1><p>{FIRST}</p><p>A short one.</p><p>{SECOND}</p></div>
        <div><ul>{LINKS}</ul></div><div>All rights reserved by the publisher</div>""",
        ["No markup helps here", FIRST, "A short one.", SECOND],
    ),
    (
        f"""<table><tr><td>Welcome to our pages</td></tr><tr><td><ul>{LINKS}</ul></td>
        <td><h1>A table layout</h1><p>{FIRST}<br>\n<br>{SECOND}</p></td></tr><tr><td>Last changed in May</table>""",
        ["A table layout", FIRST, SECOND],
    ),
    (
        f"""<div class="c1"><ul>{LINKS}</ul></div><div class="c2"><div>{FIRST}</div><div>{SECOND}</div></div>
        <div class="c3"><div><div><a href="/u">reader</a> wrote</div><p>{generate_text(4, 15)}</p></div></div>""",
        [FIRST, SECOND],
    ),
    (
        f"""<article><h1>In parts</h1><section><h2>Long</h2><p>{FIRST}</p><p>{SECOND}</p></section>
        <section><h2>Short</h2><p>The end.</p></section></article><div><p>{REMARK}</p><p>{generate_text(5, 300)}</p></div>""",
        ["In parts", "Long", FIRST, SECOND, "Short", "The end."],
    ),
    (
        f"<form><nav>{LINKS}</nav><article><p>{FIRST}<p hidden>unseen</article></form>",
        [FIRST],
    ),
    ("<article>" + f"<p><b>{SECOND}" * 5000, [SECOND] * 5000),
    (f"</div></p><![odd]><article><p>{FIRST}</span></b></article><a href='", [FIRST]),
    (FIRST, [FIRST]),
    (f"<nav><ul>{LINKS}</ul></nav>", []),
    ("", []),
    (None, []),
]


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_classifier(generate_labelled_blocks(spark))


def test_extracts_full_articles_without_boilerplate(spark, tree):
    page_ids = [None, 1, 1, *range(3, len(PAGES))]
    docs = documents(spark, zip(page_ids, (markup for markup, _ in PAGES)))
    pages_df = docs.withColumns(
        {"page_id": col("doc_id"), "url": lit(None).cast("string"), "html": col("text")}
    )
    expected = [
        (page_id, None, "\n\n".join(blocks))
        for page_id, (_, blocks) in zip(page_ids, PAGES)
    ]
    assert_same_rows(collect_tuples(extract_main_text(pages_df, tree)), expected)


def test_block_classifier_accuracy_on_unseen_pages(tree):
    pages = [text_blocks(page) for page in generate_example_pages(100, seed=1)]
    features = np.array(
        [row for blocks in pages for row in block_features(blocks)], float
    )
    labels = [block.text.startswith("story") for blocks in pages for block in blocks]
    assert np.mean(trees.predict(tree, features) == labels) > 0.96


def test_replaces_oversized_character_reference():
    assert [block.text for block in text_blocks(f"<p>a &#{'9' * 5000}; b")] == ["a � b"]


@pytest.mark.parametrize("opening", ["<a ", "<!--", "</", "<script>"])
def test_ignores_unclosed_markup_at_end_of_page(opening):
    assert [block.text for block in text_blocks("<p>text" + opening * 100_000)] == [
        "text"
    ]


@pytest.mark.background
def test_query_extracts_every_sample_article(spark, medium_tables):
    def extract_article(markup: str) -> str:
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table_rows(medium_tables, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_same_rows(collect_tuples(queries.page_texts(spark, medium_tables)), expected)
