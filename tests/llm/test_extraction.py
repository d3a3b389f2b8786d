"""Tests for main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re

import numpy as np
import pytest

from linewright.llm import bilstm, learning, queries, recipe
from linewright.llm.extraction import BlockLabeller, extract_main_text
from linewright.llm.html_blocks import parse_page
from linewright.llm.starter.pages import generate_labelled_pages, starter_labeller
from tests.llm.support import (
    assert_gradients_match_numerical,
    preserves_colliding_columns,
    with_colliding_columns,
)
from tests.support import collect_dicts, keyed, table

TITLE = "River bridge opens after long repairs"
LINES = [
    "The old bridge opened again on Monday, two years after the flood had washed out a pier.",
    "Traffic was light.",
    "Engineers say that the new deck should last for a century if it is looked after properly.",
]
BODY = "".join(f"<p>{line}</p>" for line in LINES)
LINKS = '<a href="/">Start</a> <a href="/a">Region</a> <a href="/b">Weather</a>'
USER_COMMENT = "I drove over it this morning and must say that it is a great deal smoother than before."
LAYOUTS = [
    f"""<header><h1>Valley Post</h1><nav>{LINKS}</nav></header><main><article><h1>{TITLE}</h1>{BODY}
    <section id="comments"><h2>2 comments</h2><p>{USER_COMMENT}</p><p>{USER_COMMENT}</p></section></article>
    <aside><p>{USER_COMMENT}</p></aside></main><footer>Made in the valley.</footer>""",
    f"""<div id="top">{LINKS}</div><div class="cookieNotice"><p>{USER_COMMENT}</p></div>
    <div class="wrap has-sidebar"><div class="post"><h1>{TITLE}</h1><div class="ad-box">Buy boats.
    </div>{BODY}</div><div class="sidebar"><p>{USER_COMMENT}</p></div></div>
    <div class="comment-list"><div class="comment"><p>{USER_COMMENT}</p></div></div>
    <div id="footer">Valley Post</div>""",
    f"""<div class="x1">{LINKS}</div><div class="x2"><div><h1>{TITLE}</h1>{BODY}</div></div>
    <div class="x3">&copy; 2020 Valley Post. All rights reserved.</div>""",
    f"""<table><tr><td>{LINKS}<td><h1>{TITLE}</h1>{"<br><br>".join(LINES)}</table>
    <form><p>Subscribe to our newsletter.<input><button>Go</button></form>""",
    f"""<p class="cookies">{USER_COMMENT}</p><article class="post tag-ads"><h1>{TITLE}</h1><p>{LINES[0]}
    <p class="advertising">{USER_COMMENT}<p>{LINES[1]}<p>{LINES[2]}<ol class="commentlist"><li>{USER_COMMENT}""",
]


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d&amp;e&#x21;&nbsp;</p>f<br>g", ["a bc d&e!", "f", "g"]),
        (
            "<title>t</title><script>x='</p><p>y'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            '<p title="a>b">1 < 2 &what; &amp;lt;<p hidden>no<p>yes',
            ["1 < 2 &what; &lt;", "yes"],
        ),
        ("a<svg><title>i</title><path/></svg>b<select><option>c</select>d", ["abd"]),
        ("<HEAD><meta><BODY></div></b>a<div style='display: none'>b</div>", ["a"]),
        ("a<![bad[ b>c<?x?>&#" + "9" * 5000 + "; <a href='", ["ac\ufffd"]),
        ("<!--" * 50_000 + "<a =" * 50_000, []),
    ],
    ids=range(7),
)
def test_parse_page_extracts_text_blocks(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


def test_unclosed_paragraphs_and_list_items_do_not_nest():
    page = parse_page("<div><p><b>a<br><p>b<ul><li><p>c<li>d</ul></div>")
    assert [page.elements[block.element].depth for block in page.blocks] == [3, 2, 4, 3]


def test_bilstm_gradients_match_numerical_and_sequences_are_independent():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(10, 4))
    labels = rng.integers(0, 2, 10)
    lengths = [3, 0, 6, 1]
    weights = bilstm.init_weights(rng, 4, 8, 3)
    assert_gradients_match_numerical(
        weights,
        lambda params: learning.log_loss(
            bilstm.compute_logits(params, features, lengths), labels
        ),
        lambda params: bilstm.compute_gradients(params, features, lengths, labels),
    )
    unbatched_logits = bilstm.compute_logits(weights, features[3:9], [6])
    assert np.allclose(
        bilstm.compute_logits(weights, features, lengths)[3:9], unbatched_logits
    )
    assert unbatched_logits[0] != bilstm.compute_logits(weights, features[3:8], [5])[0]
    assert (
        unbatched_logits[-1] != bilstm.compute_logits(weights, features[4:9], [5])[-1]
    )


@pytest.mark.parametrize(
    "source", LAYOUTS, ids=["semantic", "named", "nameless", "table", "mixed"]
)
def test_extracts_main_text_from_handwritten_layouts(source):
    assert starter_labeller().main_texts([source]) == ["\n".join([TITLE, *LINES])]


def test_extracts_only_article_text_from_sample_pages(spark, large_data):
    def extract_article(source: str) -> str:
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = keyed(recipe.read_table(spark, large_data, "pages"), "page_id", "html")
    actual = keyed(queries.main_texts(spark, large_data), "page_id", "text")
    assert [
        page_id
        for page_id, source in pages.items()
        if actual[page_id] != extract_article(source)
    ] == []


def test_handles_empty_long_and_deeply_nested_pages(spark):
    cases = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><script>a": "",
        LINES[0]: LINES[0],
        f"<nav>{LINKS}</nav><article>{BODY * 3000}": "\n".join(LINES * 3000),
        f"{'<div>' * 20_000}<article>{BODY}": "\n".join(LINES),
    }
    pages = with_colliding_columns(
        table(spark, "html string, text int", [(page, 0) for page in cases] * 2)
    )
    rows = collect_dicts(extract_main_text(pages, starter_labeller()))
    assert [row["text"] == cases[row["html"]] for row in rows] == [True] * 12
    assert preserves_colliding_columns(rows)


def test_block_labeller_trains_on_labelled_pages(spark):
    labelled_df = table(
        spark, "html string, text string", [*generate_labelled_pages(400), (None, None)]
    )
    labeller = BlockLabeller.fit(labelled_df, max_pages=300, steps=150)
    sources, expected_texts = zip(*generate_labelled_pages(100, seed=5), strict=True)
    extracted_texts = labeller.main_texts(sources)
    actual, expected = (
        set("\n".join(texts).split("\n")) for texts in (extracted_texts, expected_texts)
    )
    assert len(actual & expected) > 0.95 * len(actual | expected)
