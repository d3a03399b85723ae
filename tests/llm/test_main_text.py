"""Test main text extraction on HTML pages with known content."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import get_physical_plan, prose, with_conflicting_columns
from tests.support import collect_sorted_rows, make_df
from wardmill.llm.main_text import extract_main_text, extract_page_text

A, B, C = (prose(seed, 60) for seed in range(3))
LINKS = "<ul>" + "<li><a href='/x'>Somewhere else</a>" * 8 + "</ul>"
BODY = f"<p>{A}</p><h2>Part two</h2><p>{B}</p><ul><li>one<li>two</ul><p>Yes.</p>"
ARTICLE = ["Title", A, "Part two", B, "one", "two", "Yes."]
THREAD = "".join(
    f"<div class='k3'><div class='k4'>reader</div><p>{prose(seed, 70)}</p></div>"
    for seed in range(10, 30)
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><p>{C}</p></header><nav>{LINKS}</nav><main><article><h1>Title</h1>"
        f"{BODY}<footer>Tags</footer></article><aside><p>{C}</p></aside></main><footer>{C}</footer>"
    ),
    "named": (
        f"<div id='cookieNotice'>{C}</div><div class='page has-sidebar'><div class='post'>"
        f"<h1>Title</h1><div class='ad-slot'><p>{C}</p></div>{BODY}<form><p>{C}</p></form>"
        f"<div id='comments'>{THREAD}</div></div><div class='sidebar'><p>{C}</p></div></div>"
    ),
    "unnamed": (
        f"<div class='k0'>{LINKS}</div><div class='k1'><h1>Title</h1><div class='k9'>Buy it</div>"
        f"{BODY}{LINKS}</div><div class='k2'>{THREAD}</div><div class='k5'><p>{C}</p></div>"
    ),
    "bare": (
        f"<div><p>We use cookies, as all do.</p></div><div>{LINKS}</div><div><h1>Title</h1>{BODY}"
        f"</div><div><h3>About</h3><p>{prose(5, 25)}</p></div><div><p>Rights reserved.</p></div>"
    ),
    "teasers and replies as articles": (
        f"<main><article><h1>Title</h1>{BODY}</article><article><h2>Next</h2><p>{C}</p></article>"
        f"<section><article><p>{prose(6, 900)}</p></article></section></main>"
    ),
    "loose prose around": (
        f"<p>We use cookies, as all do.</p><div><h1>Title</h1>{BODY}<h3>See also</h3>{LINKS}</div>"
        f"<section><h3>Readers</h3><ol><li>{prose(7, 20)}<li>{prose(8, 30)}</ol></section><p>Bye."
    ),
    "lead above the body": (
        f"<div>{LINKS}</div><div><h1>Title</h1>{BODY.replace('<h2>', '<div><h2>')}</div></div>"
    ),
    "deeply wrapped": f"<article><h1>Title</h1><div><div><div>{BODY}</div></div></div></article>",
    "headline outside": f"<main><div><h1>Title</h1></div><article>{BODY}</article></main>",
    "table": (
        f"<table><tr><td class='l'>{LINKS}<p>About us.</p><td class='m'><h1>Title</h1>{BODY}"
        "<tr><td>All rights reserved.</table>"
    ),
    "in a form": f"<form><div>{LINKS}</div><div class='m'><h1>Title</h1>{BODY}</div></form>",
    "headline apart": (
        "<article><header><h1><a href='/'>Title</a></h1><div>By someone</div></header>"
        f"<div class='text'>{BODY}</div></article>"
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = "<head><title>Site</title><style>p{}</style><script>x = '</p><p>no'</script></head>"
    html = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(html).split("\n") == ARTICLE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;lt; &#233;&#x1F600; <b>bo</b>ld </p>",
            "a b &lt; é😀 bold",
        ),
        (
            "<p title='a > b'>1 < 2<!-- <p>no --></i></div><p><b>open<br>next",
            "1 < 2\nopen\nnext",
        ),
        ("<p>shown<span hidden>not</span><button>no</button><script>open", "shown"),
        (
            f"<p>{A}<table><tr><th>x<td>1</table><blockquote>Said</blockquote>",
            f"{A}\nx\n1\nSaid",
        ),
        ("<p>&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        (
            f"<div class='ads'><article><h1>Hi</h1>Bye</article></div><p>{A} {B}",
            "Hi\nBye",
        ),
        ("no markup", "no markup"),
        (f"<nav>{A}</nav>{LINKS}<article></article><footer>{B}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(9),
)
def test_parses_html_leniently(html, text):
    assert extract_page_text(html) == text


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ p div td h1 a nav href= ' \" <!-- &# 1 ; x. /".split())
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_edge_case_rows_without_shuffle(spark, capsys):
    rows = [(1, None), (2, ""), (3, "<p>😀"), (3, "<p>😀"), (None, f"<p>{A}" * 3000)]
    pages = with_conflicting_columns(make_df(spark, "page_id long, html string", rows))
    result = extract_main_text(pages.withColumn("text", pages["kept"]))
    long_text = "\n".join([A] * 3000)
    assert collect_sorted_rows(result, "page_id", "text", "n_chars", "kept") == [
        (None, long_text, len(long_text), "mine"),
        (1, "", 0, "mine"),
        (2, "", 0, "mine"),
        *[(3, "😀", 1, "mine")] * 2,
    ]
    plan = get_physical_plan(result, capsys)
    assert "Exchange" not in plan and plan.count("annotations(") == 1
    assert extract_main_text(pages.limit(0)).count() == 0
