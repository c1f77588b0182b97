import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.html_extraction import (
    block_lengths,
    extract_main_text,
    html_to_main_text,
    find_dense_regions,
)
from tests.llm.corpus import generate_text
from tests.support import make_df, values

# All pages are synthetic test data.
ONE = generate_text(1, 60)
TWO = generate_text(2, 40)
OTHER = generate_text(3, 25)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>Ok.</p><p>{TWO}</p><p>End.</p>"
ARTICLE = f"Title {ONE} Ok. {TWO} End."
MENU = "<ul>" + "<li><a href='/'>A section of the site</a></li>" * 30 + "</ul>"
PARAGRAPHS = BODY.removeprefix("<h1>Title</h1>")
REMARKS = f"<p>{OTHER}</p>" * 60
COMMENTS = f"<div><b>Reader</b><p>{generate_text(4, 120)}</p></div>" * 6

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section>{COMMENTS}</section></main><aside><p>{OTHER * 30}</p></aside><footer>{OTHER}",
    "classes": f"<body class='has-sidebar'><div class='cookieNotice'>{OTHER}</div>"
    f"<div class='post tag-ads'>{BODY}<div class=share-bar>{OTHER}</div></div>"
    f"<div id='comments'><p>{OTHER * 30}</p></div>",
    "unnamed": f"<div>{MENU}</div><div>{OTHER}</div><div><div>{BODY}</div><div>{COMMENTS}</div>"
    f"</div><div><p>{OTHER}</p></div>",
    "flat": f"<div>{OTHER}</div>{MENU}{BODY}{MENU}<div>{OTHER}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>{OTHER}<tr><td>{OTHER}</table>",
    "table with breaks": f"<table><tr><td>{OTHER}</td><td><b>Title</b><br>{ONE}<br><br>Ok.<br>"
    f"{TWO}<br>End.</td><td>{OTHER}</td></tr></table>",
    "paragraphs as divs": f"<div>{OTHER}</div><div><h1>Title</h1><div>{ONE}</div><h2>Ok.</h2>"
    f"<div>{TWO}</div><div>End.</div></div>",
    "wrapped paragraphs": f"{MENU}<div><div class=a><h2>Title</h2></div><div class=b><p>{ONE}</div>"
    f"<div><div><p>Ok.</div></div><div id=c>{TWO}</div><div>End.</div></div><div><p>{OTHER}</div>",
    "breaks": f"<div><h1>Title</h1></div><div id=a>{ONE}<br><br>Ok.<br/>{TWO}<hr>End.</div>"
    f"<div id=b>{OTHER}</div>",
    "interrupted": f"<div><h1>Title</h1><p>{ONE}<div><p>{OTHER}</div><p>Ok.<ul><li>{TWO}</ul>"
    f"<form><label>{OTHER}</label><input></form><p>End.</div>",
    "sections": f"<section><h1>Title</h1><p>{ONE}</section><div>{OTHER}</div>"
    f"<section><h2 id=comments>Ok.</h2><p>{TWO}<p>End.</section>",
    "article header": f"<article><header><h1><a href=x>Title</a></h1><p>By Someone</p></header>"
    f"<div><p>{ONE}</div><div class=ad>{OTHER}</div><p>Ok.<p hidden>{OTHER}<p>{TWO}<p>End."
    f"<article><p>{OTHER}</article></article>",
    "wrapped in a form": f"<form><div class=menu>{OTHER}</div><div>{BODY}</div></form>",
    "named like furniture": f"<div class=sidebar-layout><main>{BODY}</main><nav>{OTHER}</nav>",
    "teasers": f"<div>{BODY}</div><div><article><p>{OTHER}</article></div>",
    "long comments": f"<div class=a1>{BODY}</div><div class=b2>{REMARKS}</div>",
    "comments as articles": f"<div>{BODY}</div><div><article>{REMARKS}</article></div>",
    "comments under a heading": f"<div>{BODY}<h3>12 comments</h3>{REMARKS}<h3>Leave a reply</h3>",
    "comments in the article": f"<article>{BODY}<div><b>Reader comments</b>{COMMENTS}</div>",
    "further reading": f"<article>{BODY}<div><div><h3>Related articles</h3></div>{MENU}</div>",
    "inline adverts": f"<article>{BODY}<span class=ad>{OTHER}</span><ins class=adsbygoogle>x</ins>",
    "labelled adverts": f"<article><h1>Title</h1><div><small>Advertisement</small><p>{OTHER}</div>"
    f"<div><p>- Advertisement -</p>{PARAGRAPHS}</div><div aria-label=Sponsored>{OTHER}</div>",
    "boxes of links": f"<article>{BODY}<div><a href=x>{OTHER}</a></div><p aria-hidden=true>x",
    "numbered parts": f"<div><h1>Title</h1><div class=part1><p>{ONE}<p>Ok.</div>"
    f"<div class=x1><p>{OTHER}<p>{OTHER}</div><div class=part2><p>{TWO}<p>End.</div></div>",
    "lead and body": f"<div><h1>Title</h1><p>{ONE}</p><div class=story-body><p>Ok.<p>{TWO}<p>End.",
    "wrapped exhibits": f"<div><h1>Title</h1><p>{ONE}</p><div><table><tr><td>Ok.</table></div>"
    f"<div class=code><div><pre>{TWO}</pre></div></div><ul><li><div>End.</div></ul></div>",
    "nested sections": f"<section id=a><h1>Title</h1><p>{ONE}</p><section id=b><h2>Ok.</h2>"
    f"<p>{TWO}</p><section id=c><h3>End.</h3></section></section><section>{REMARKS}</section>",
    "nested divs": f"<div class=sect><h1>Title</h1><p>{ONE}</p><div class=sect><h2>Ok.</h2>"
    f"<p>{TWO}<p>End.</div><div class=x><h2>Other</h2><p>{OTHER}</div></div>",
    "sections below the title": f"<main><h1>Title</h1><section id=one><p>{ONE}<p>Ok.</section>"
    f"<section id=two><p>{TWO}<p>End.</section></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<!DOCTYPE html><html><head><title>T</title><script>a = '</p><p>';</script></head>"
    assert html_to_main_text(head + LAYOUTS[layout]) == ARTICLE
    assert html_to_main_text(LAYOUTS[layout].replace("><", ">\n\n\n\n<")) == ARTICLE


def test_prefers_short_article_matching_page_title_over_longer_notice():
    page = f"<title>Short news | Site</title><div><h1>Site</h1><p>{ONE}</div>{MENU}"
    assert (
        html_to_main_text(f"{page}<div><h2>Short news</h2><p>{TWO}</div>")
        == f"Short news {TWO}"
    )


def test_keeps_page_content_wrapped_in_header_class():
    assert (
        html_to_main_text(f"<div class=fixed-header><h1>T</h1><p>{ONE * 4}</div>")
        == f"T {ONE * 4}"
    )
    assert (
        html_to_main_text(f"<div class=fixed-header><h1>Site</h1><p>{OTHER}</div>")
        == ""
    )


def test_identifies_post_inside_widget_by_page_title():
    post = f"<div class='widget Blog'><h3>Long news</h3><p>{ONE}</div>"
    profile = f"<div class='widget Profile'><h3>About me</h3><p>{OTHER}</div>"
    assert (
        html_to_main_text(f"<title>Site: Long news</title>{post}{profile}")
        == f"Long news {ONE}"
    )


@pytest.mark.parametrize("header", ["header", "div class=entry-header"])
def test_extracts_title_from_post_header_but_not_site_header(header):
    heading = f"<{header}><h1>Long news</h1><p>By Someone</p></{header.split()[0]}>"
    title = "<title>Long news | Site</title>"
    post = f"<div><p>{ONE}<p>{TWO}</div>"
    assert (
        html_to_main_text(f"{title}<div>{heading}{post}</div>")
        == f"Long news {ONE} {TWO}"
    )
    assert html_to_main_text(f"{title}<body>{heading}{post}") == f"{ONE} {TWO}"


def test_section_about_comments_is_not_treated_as_trailing_boilerplate():
    page = (
        f"<div><h1>T</h1><p>{ONE}<h2>Comments</h2><p>{TWO}<h2>Names</h2><p>End.</div>"
    )
    assert html_to_main_text(page) == f"T {ONE} Comments {TWO} Names End."
    assert html_to_main_text(
        f"<div><h1>T</h1><h4>3 comments</h4><p>{ONE}</div>"
    ).endswith(ONE)


def test_handles_entities_whitespace_and_inline_markup():
    html = "<P title='a>b'>a&amp;lt;b \n\t<b>c</b>d&#233; 1 < 2<!-- <p>x --><button>y</button>!"
    assert html_to_main_text(html) == "a&lt;b cdé 1 < 2!"


def test_handles_single_word_and_empty_articles():
    page = f"<nav>{MENU}</nav><div class=ad>{ONE}</div><article>%s</article><footer>{TWO}</footer>"
    assert (
        html_to_main_text(page % "<p>Hi"),
        html_to_main_text(page % "<h1></h1>"),
    ) == ("Hi", "")


def test_dense_regions_span_from_rise_to_drop_in_block_length():
    lengths = block_lengths([0, 0, 0, 5, 0, 0, 90, 0, 0, 0, 7])
    assert lengths == [0, 5, 5, 5, 90, 90, 90, 0, 7, 7, 7]
    assert list(find_dense_regions(lengths)) == [slice(3, 7), slice(10, 11)]


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            ["x", " ", "&", "<", ">", "'", "<!--", "<div class=ad>", "<a href=x>"]
        )
        | st.sampled_from(
            ["<h2>Comments</h2>", "<p>Advertisement</p>", "<div class=body>"]
        )
        | st.sampled_from(["<title>x</title>", "<section>", "</section>", "<pre>"])
        | st.builds(
            "<{}{}>".format,
            st.sampled_from(["", "/"]),
            st.sampled_from(
                "html p h1 b td tr li div main article header br svg script".split()
            ),
        )
    )
)
def test_accepts_arbitrary_malformed_html(fragments):
    text = html_to_main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece", ["<a ", "<b>", "<div>x", "<a b='", "<i><p></i>", "<p>a</div>"]
)
def test_malformed_pages_take_linear_time(piece):
    start_time = time.process_time()
    html_to_main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    "piece", ["<p>a<h3>Comments<h3>b", "<div>a<h3>Comments", "<li><div>x"]
)
def test_many_labels_and_deeply_nested_lists_take_linear_time(piece):
    start_time = time.process_time()
    html_to_main_text(piece * 20_000)
    assert time.process_time() - start_time < 10


def test_replaces_invalid_utf8_bytes(spark):
    # A synthetic page encoded as Latin-1.
    pages_df = spark.sql("SELECT CAST(X'3C703E636166E9' AS string) AS html")
    assert values(extract_main_text(pages_df)) == [("caf\ufffd", 4)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_html = "<p>word" * 100_000
    rows = [
        (1, None, "old", 1),
        (2, "", "old", 1),
        (None, long_html),
        (3, "<p>é😀"),
        (3, "<p>é😀"),
    ]
    schema = "page_id bigint, html string, text string, n_chars int"
    assert values(extract_main_text(make_df(spark, schema, rows))) == [
        (None, " ".join(["word"] * 100_000), 499_999),
        (1, "", 0),
        (2, "", 0),
        (3, "é😀", 2),
        (3, "é😀", 2),
    ]
    assert extract_main_text(make_df(spark, schema, [])).isEmpty()
