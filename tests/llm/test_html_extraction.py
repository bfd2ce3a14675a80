"""Tests that HTML extraction keeps the full article text and removes boilerplate."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.html_extraction import (
    Counts,
    extract_main_text,
    extract_article_text,
)
from tests.comparing import assert_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    get_executed_plan,
    prose,
)

PARAGRAPHS = [prose(70, 1), "Short one.", prose(90, 2), prose(50, 3)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE = " ".join(["Title", *PARAGRAPHS])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{word}">{word}</a>' for word in prose(8, 4).split())
    + "</ul>"
)
NOTE, LONG_NOTE = prose(14, 5), prose(400, 6)
COMMENTS = "".join(
    f'<div><a href="/u">user</a><p>{prose(15, seed)}</p><a href="#r">Reply</a></div>'
    for seed in (7, 8)
)

LAYOUTS = {
    "declared": f"<header>{NOTE}</header><nav>{MENU}</nav><article><header><h1>Title</h1></header>{BODY}"
    f"<aside>{NOTE}</aside></article><footer>{LONG_NOTE}</footer>",
    "by class": f'<div class="page has-sidebar"><div id="cookieBanner">{LONG_NOTE}</div><div><h1>Title</h1>{BODY}'
    f'<div class="ad-slot">{NOTE}</div></div><div id="comments"><article><p>{LONG_NOTE}</p></article></div></div>',
    "by density alone": f"<div>{MENU}</div><div>{NOTE}</div><div><div><h1>Title</h1>{BODY}</div><div>{MENU}</div></div>"
    f'<div>{COMMENTS}</div><div>{NOTE} <a href="/legal">Legal</a></div>',
    "long unmarked comments": f"<div>{MENU}</div><div><h1>Title</h1>{BODY}</div><div>"
    + "".join(
        f"<div><h4>user</h4><p>{prose(80, seed)}</p></div>" for seed in range(10, 20)
    )
    + f'</div><div class="x7"><h3>About</h3><p>{prose(90, 9)}</p></div>',
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<tr><td>{NOTE}</table>",
    "line breaks": f"<div>{MENU}</div><div><b>Title</b><br>{'<br><br>'.join(PARAGRAPHS)}</div><div>{NOTE}</div>",
    "sections": f"{MENU}<div><h1>Title</h1><section><p>{PARAGRAPHS[0]}</section><section><p>{PARAGRAPHS[1]}</section>"
    f"<section><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</section></div><div>{NOTE}</div>",
    "links inside": f"<article><h1>Title</h1>{MENU}{BODY}</article>",
    "inside a form": f"<form><div>{MENU}</div><div><h1>Title</h1>{BODY}</div><button>Send</button></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = '<head><title>Site</title><style>p{}</style><script>var end = "</p>";</script></head>'
    assert (
        extract_article_text(
            f"<!DOCTYPE html><html>{head}<body><!-- <p>note -->{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a\n\t&amp;&nbsp;&#233;&#x1F600;&lt;b&gt; </p><p>un<b>bro</b>ken</p>",
            "a & é😀<b> unbroken",
        ),
        (
            '<p>see <a href="x" title="a>b">this</a>, 1 < 2<p hidden>no<p style="display: none">no',
            "see this, 1 < 2",
        ),
        ("<![if x]><p><b>open<br><p>next</i></div></p><![unknown[ y ]]>", "open next"),
        (f"<p>&#{'0' * 5000}65;&#{'9' * 5000};</p>", "A�"),
        ("no markup", "no markup"),
        (f"<nav>{MENU}</nav><article></article><footer>{NOTE}</footer>", ""),
        ("<article>first</article><article>other</article>", "first"),
    ],
    ids=[
        "references",
        "attributes",
        "broken",
        "huge references",
        "bare",
        "no article",
        "tie",
    ],
)
def test_converts_markup_to_text(html, text):
    assert extract_article_text(html) == text


def test_text_density_matches_formula():
    log_base = math.log(100 / 80 * 20 + 0.25 * 100 + math.e)
    assert Counts(100, 4, 20, 2).density(0.25) == pytest.approx(
        100 / 4 * math.log(100 / 20 * 4 / 2, log_base)
    )
    assert Counts(100, 4, 100, 4).density(0.25) == Counts().density(0.25) == 0


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href=x> </a> <li> <td> <h1> <main> <nav> <svg> <!-- <! < > & x".split()
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_article_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_text_from_edge_case_rows(spark):
    paragraphs = [prose(30, seed) for seed in range(3000)]
    nested_html = "<div>" * 20_000 + "deep"
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>a"),
        (3, "<p>a"),
        (None, nested_html),
        (4, "<p>".join(paragraphs)),
    ]
    pages_df = create_documents_df(
        spark, [(*row, "old") for row in rows], "page_id long, html string, text string"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [
        "page_id",
        *CONFLICTING_COLUMNS,
        "text",
    ] and "Exchange" not in get_executed_plan(extracted_df)
    expected = [
        (1, ""),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "deep"),
        (4, " ".join(paragraphs)),
    ]
    assert_rows(extracted_df.select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).isEmpty()
