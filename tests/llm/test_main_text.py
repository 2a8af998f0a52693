"""Tests for main text extraction. All pages defined here are synthetic."""

import re
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    generate_text,
    read_table_rows,
    to_sorted_tuples,
    add_conflicting_columns,
)
from tests.sessions import get_query_plan
from tickloom.llm.main_text import extract_main_text, main_text
from tickloom.llm.queries import page_texts

SCHEMA = pa.schema({"page_id": pa.int64(), "html": pa.string(), "text": pa.string()})
BLOCKS = [generate_text(1, 80), "Short.", generate_text(2, 60), "Yes."]
BODY = "".join(f"<p>{block}</p>\n" for block in BLOCKS)
ARTICLE = "\n".join(BLOCKS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 4)}</a>' for n in range(30))
    + "</ul>"
)
OTHER_TEXT = generate_text(3, 30)


def extract_article(html):
    return main_text(html, window_lines=3, surge_chars=120, min_share=0.6)


@pytest.mark.parametrize(
    "page",
    [
        f"<header>{OTHER_TEXT}</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{OTHER_TEXT}</aside><footer>{OTHER_TEXT}",
        f'<div class="cookieNotice">{OTHER_TEXT}</div><div class="has-sidebar">{BODY}</div><div id=comments>{generate_text(4, 900)}',
        f'<div class="x1">{OTHER_TEXT}</div><div class="x2">{LINKS}</div><div class="x3">{BODY}</div><div class=x4>{OTHER_TEXT}',
        f"<div>{OTHER_TEXT}</div><div>{LINKS}</div><div>{BODY}</div><div>{LINKS}</div><div>{OTHER_TEXT}</div>",
        f"<table><tr><td>{LINKS}<td class=text>{BODY}<td class=extra>{OTHER_TEXT}</table>",
        f"<article>{BODY}<form><p>{OTHER_TEXT}<button>Send</button></form></article><div>{generate_text(5, 400)}</div>",
        "<div>"
        + BODY.replace(
            "\n",
            f'<div class="ad-slot">{OTHER_TEXT}</div><script>p("</p><p>no")</script>',
        )
        + "</div>",
        f"<p class=notice>{OTHER_TEXT}<div>"
        + BODY.replace("</p>", ' <span class="share">Share</span></p>'),
        "".join(
            f'<div class="row"><div class="cell">{block}</div></div>'
            for block in BLOCKS
        ),
        f'<title>No</title><style>p>b{{}}</style><!-- <p>no --><p hidden>No</p>{BODY}<i style="display: none">No</i>',
    ],
)
def test_extracts_only_article_text(page):
    assert extract_article(page) == ARTICLE


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=a><h1>Title</h1></div><div class=b>{BODY}</div><div class=c>{generate_text(7, 200)}</div>",
        f'<form action="/"><div class=a>{LINKS}</div><div class=b><h1>Title</h1>{BODY}<p class=ad>Buy</div></form>',
        f"<div id=header><h1>Site</h1></div><div class=content-sidebar><h1>Title</h1>{BODY}<div class=sidebar>{OTHER_TEXT}",
    ],
)
def test_headline_locates_article_even_inside_boilerplate_wrappers(page):
    assert extract_article(page) == f"Title\n{ARTICLE}"


@pytest.mark.parametrize(
    "page",
    [
        f'<article class="post category-social tag-ads">{BODY}</article><div>Small print</div>',
        f"<div class=logo><h1>Site</h1></div><div class=content-sidebar><main>{BODY}</main><div class=sidebar>{OTHER_TEXT}",
        f"<form id=page><div>{LINKS}</div><div class=entry-content>{BODY}</div><div class=promo>{OTHER_TEXT}</div></form>",
        f'<script src="a.js"/><iframe src="b.html" /><article>{BODY}</article>',
        "<div>"
        + "".join(f"<p><a href=/{n}/>{generate_text(n, 9)}</a>" for n in range(30))
        + f"</div><div>{BODY}</div>",
        f'<article>{BODY}<video src="a.mp4">This browser plays no video.</video></article>',
    ],
    ids=[
        "topic classes",
        "wrapped main",
        "page form",
        "self-closed script",
        "slash in a value",
        "fallback text",
    ],
)
def test_misleading_markup_does_not_affect_extraction(page):
    assert extract_article(page) == ARTICLE


def render_comments(template):
    return "".join(
        template.format(name=f"reader{n}", text=generate_text(20 + n, 70))
        for n in range(20)
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=a><h1>Title</h1>{BODY}</div><div class=b>"
        + render_comments("<div class=c><b>{name}</b><p>{text}</div>"),
        f"<div class=a><h1>Title</h1>{BODY}</div><div class=b><ol>"
        + render_comments("<li><a href=/u>{name}</a><p>{text}</li>"),
        f"<article><h1>Title</h1>{BODY}<section><h3>20 Comments</h3>"
        + render_comments("<p>{text}")
        + "</section></article>",
        f"<main><article><h1>Title</h1>{BODY}</article><section>"
        + render_comments("<p>{text}")
        + "</section></main>",
        f"<article><h1>Title</h1>{BODY}"
        + render_comments("<article><p>{text}</article>")
        + "</article>",
    ],
    ids=[
        "bylines",
        "linked bylines",
        "announced",
        "beside the article",
        "nested articles",
    ],
)
def test_drops_long_comment_section_regardless_of_class_names(page):
    assert extract_article(page) == f"Title\n{ARTICLE}"


@pytest.mark.parametrize(
    "wrapper, part",
    [
        ("<article><h1>Title</h1>", "<div class=turn><b>{name}</b><p>{text}</div>"),
        ("<div class=a><h1>Title</h1>", "<div class=turn><b>{name}</b><p>{text}</div>"),
        (
            "<div class=a><h1>Title</h1></div><div class=b>",
            "<section><h2>{name}</h2><p>{text}</section>",
        ),
    ],
)
def test_interviews_and_repeated_sections_are_not_treated_as_comments(wrapper, part):
    page = f"{wrapper}{render_comments(part)}</div></article><div class=z>{OTHER_TEXT}</div>"
    assert extract_article(page) == "Title" + render_comments("\n{name}\n{text}")


def test_keeps_second_dense_region_of_similar_size():
    page = f"<div class=b>{BODY}</div><div class=c>Buy</div><div class=d>{BODY}</div>"
    assert extract_article(page) == f"{ARTICLE}\n{ARTICLE}"


@pytest.mark.parametrize("body_words", [50, 70, 155, 350])
def test_keeps_headline_lead_and_body_split_across_containers(body_words):
    lead = generate_text(8, 70)
    body = generate_text(9, body_words)
    page = f"<div class=intro><h1>Title</h1><p>{lead}</div><div class=text><p>{body}</div><div class=z>{OTHER_TEXT}</div>"
    assert extract_article(page) == f"Title\n{lead}\n{body}"


def test_keeps_second_dense_region_after_headline():
    page = f"<div class=b><h1>Title</h1>{BODY}</div><div class=c>Buy</div><div class=d>{BODY}</div>"
    assert extract_article(page) == f"Title\n{ARTICLE}\n{ARTICLE}"


@pytest.mark.parametrize(
    "page",
    [
        f"<article><h1>Title</h1>{BODY}</article><div>{generate_text(5, 3000)}</div>",
        f"<div class=a><h1>Title</h1>{BODY}</div><div class=b>"
        + f"<div><b>reader</b><p>{generate_text(5, 500)}</div>" * 6,
    ],
    ids=["outside the marked article", "long posts"],
)
def test_drops_long_text_outside_article(page):
    assert extract_article(page) == f"Title\n{ARTICLE}"


@pytest.mark.parametrize("wrapper", ["<article>{}</article>", "<div class=a>{}</div>"])
def test_keeps_linked_subheadings_and_sentences_but_drops_link_lists(wrapper):
    heading, sentence = (
        "<h2><a href=#two>Part two</a></h2>",
        "<p>See <a href=/r>the whole yearly report</a>.</p>",
    )
    article = wrapper.format(
        BODY + heading + BODY + LINKS + BODY + heading + sentence + BODY + sentence
    )
    page = f"<div><a href=/>Home</a></div>{article}<div>{LINKS}</div>"
    sentence_text = "See the whole yearly report."
    assert extract_article(page) == "\n".join(
        [
            ARTICLE,
            "Part two",
            ARTICLE,
            ARTICLE,
            "Part two",
            sentence_text,
            ARTICLE,
            sentence_text,
        ]
    )


def test_keeps_link_between_content_regions_only_inside_their_containers():
    second_region = (
        f"<h2><a href=#two>Part two</a></h2>{BODY}<a href=#top>Back to top</a>"
    )
    page = f"<div class=b>{BODY}</div><div class=c><a href=/shop>Buy now!</a></div><div class=d>{second_region}</div>"
    assert extract_article(page) == f"{ARTICLE}\nPart two\n{ARTICLE}"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_article(
            f"{LINKS}<div class=ad>{OTHER_TEXT}</div><form><p>{OTHER_TEXT}</form><article></article>"
        )
        == ""
    )


def test_html_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = '<p title="a > b"> x &lt;p&gt; &amp;lt; &#233;&nbsp;\n un<b>bro</b>ken 1 < 2<br>next <a href=/>link</a> here'
    assert extract_article(page) == "x <p> &lt; é unbroken 1 < 2\nnext link here"


@pytest.mark.parametrize(
    "unit",
    ["<div>", "<b>x", "</p>", "<a ", "<!--", "<script>", '<a b="', "&#9", "<div>x<p>"],
)
def test_parses_malformed_markup_in_linear_time(unit):
    assert extract_article("<p>Kept" + unit * 50_000 + "9" * 5000) is not None


@pytest.mark.parametrize(
    "unit",
    [
        "<form><main>",
        "<div>x<p>y</div>",
        "<div><h2>Comments</h2>",
        "<script ",
        "<li>x<p>",
    ],
)
def test_parses_nested_or_repeated_containers_after_headline_in_linear_time(unit):
    assert extract_article("<h1>Kept</h1>" + unit * 20_000).startswith("Kept")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"'& x",
                "div",
                "p",
                "a href",
                "article",
                "nav",
                "!--",
                "script",
                "&#",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_input(fragments):
    text = extract_article("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_edge_case_rows_are_preserved(spark):
    long_text = generate_text(6, 200_000)
    rows = [
        (1, None, "old"),
        (2, "", None),
        (3, BODY),
        (3, BODY),
        (None, f"<p>{long_text}"),
        (4, "<br><script>x"),
    ]
    pages = add_conflicting_columns(create_corpus_df(spark, rows, SCHEMA))
    result = extract_main_text(pages)
    expected = [
        (1, ""),
        (2, ""),
        (3, ARTICLE),
        (3, ARTICLE),
        (None, long_text),
        (4, ""),
    ]
    assert result.columns == pages.columns
    assert to_sorted_tuples(
        result.select("page_id", "text").collect()
    ) == to_sorted_tuples(expected)
    assert extract_main_text(create_corpus_df(spark, [], SCHEMA)).collect() == []


def test_query_extracts_article_elements_without_shuffle(spark, small_dir):
    expected = []
    for page in read_table_rows(small_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1|br|b)>",
            re.search("(?s)<article>(.*)</article>", page["html"])[1],
        )
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result = page_texts(spark, small_dir)
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)
    assert "Exchange" not in get_query_plan(result)
