"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sievelab.llm import jobs
from sievelab.llm.extraction import extract_main_text, main_text
from sievelab.runtime import create_small_table
from tests.llm.corpus import generate_text
from tests.support import to_pandas, rows, read_stored_table

A, B, C, D = TEXTS = [
    f"{generate_text(seed, 20)}, {generate_text(-seed, 20)}, and so on."
    for seed in range(1, 5)
]
BODY = "".join(f"<p>{text}</p>" for text in TEXTS)
LINKS = "".join(
    f'<li><a href="/{seed}">{generate_text(seed, 8)}</a>' for seed in range(10, 20)
)
COMMENT_THREAD = "".join(
    f"<div><b>Reader</b><p>{generate_text(seed, 40)}, well, yes, no.</p></div>"
    for seed in range(20, 32)
)
NOTE = f"<p>{generate_text(40, 15)}</p>"
ARTICLE_COMMENTS = COMMENT_THREAD.replace("div>", "article>")
BODY_HALVES = f"<p>{A}<p>{B}<p>{C}", f"<p>{D}"
FRAGMENTS = [
    *"<>/='\"&# x",
    "<p>",
    "</p>",
    "<td>",
    "<a href>",
    "</a>",
    "<div",
    "</div>",
    "<svg>",
]
FRAGMENTS += [
    "<h1>",
    "</h1>",
    "<h2>Comments</h2>",
    "<article>",
    "</article>",
    "<div class=sidebar>",
    "<div class=x>",
]

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{NOTE}</header><nav>{LINKS}</nav><article>{BODY}</article><aside>{COMMENT_THREAD}",
    "nameless": f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div><div><ul>{LINKS}</ul></div></div><div>{NOTE}</div>",
    "long comments": f'<div class="post">{BODY}</div><section id="userComments">{COMMENT_THREAD}</section>',
    "nameless comments": f"<article>{BODY}</article><div>{COMMENT_THREAD}</div>",
    "split": f'<div class="x"><p>{A}<p>{B}<p>{C}</div><div class="ad-slot">{NOTE}</div><div class="x"><p>{D}</div>',
    "furniture inside": f"<main><p>{A}<form>{NOTE}</form><p>{B}<ul>{LINKS}</ul><p>{C}<p hidden>no<p>{D}</main>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{'<br><br>'.join(TEXTS)}<tr><td>Small print</table>",
    "divs as paragraphs": f"<div>{''.join(f'<div><div>{text}</div></div>' for text in TEXTS)}</div><div>Print</div>",
    "wrapped": f'<form><div class="sidebar-layout"><article class="tag-social">{BODY}</article></div></form>',
    "wrapped with a sidebar": f'<div class="sidebar-left"><div id="content">{BODY}</div><aside>{NOTE}</aside></div>',
    "split and wrapped": "".join(
        f'<div class="row"><div class="text">{half}</div></div>' for half in BODY_HALVES
    ),
    "labelled regions": f'<main>{BODY}<section aria-label="Comments">{NOTE}</section><div aria-label=Advert>{NOTE}',
    "labelled by its title": f'<section aria-label="How to share a menu">{BODY}</section>',
    "counted comments": f"<div>{BODY}<div><h3>12 comments</h3>{NOTE * 12}</div></div>",
    "headed comments": f"<div>{BODY}<section><h2>Comments</h2>{COMMENT_THREAD}</section></div>",
    "section with a suspect id": f'<article><p>{A}<p>{B}<p>{C}<section id="discussion"><p>{D}</section></article>',
    "sections named by topic": f'<main><p>{A}<p>{B}<section id="related-work"><p>{C}</section>'
    f'<section class="social-history"><p>{D}</section></main>',
    "suspect boxes inside": f'<article>{BODY}<div class="related">{NOTE}</div><section class="notice">{NOTE}</section>'
    f'<section id="discussion">{COMMENT_THREAD}</section><section id="related"><ul>{LINKS}</ul></section></article>',
    "flat comments inside": f'<article>{BODY}<section id="comments">{NOTE * 40}</section></article>',
    "paywalled article": f'<div>{NOTE}</div><article class="paywall">{BODY}</article>',
    "form around the content": f'<form><ul>{LINKS}</ul><div id="content">{BODY}</div></form>',
    "form around everything": f"<form><ul>{LINKS}</ul><div>{BODY}</div></form>",
    "inline furniture": f'<article><p>{A}<span class="ad">Buy</span><p>{B}<p><span class="share-this">Tell</span>'
    f"<p>{C}<p>{D}</article>",
    "unclosed": f'<head><title>No</title><DIV title="a > b"><P><b>{A}<P>{B}</b><p><i>{C}<p>{D}<a href="cut',
    "scripts": f'<script>x="<p>{A}</p>"</script><!-- {NOTE} --><div>{BODY}<style>p{{}}</style></div><script>{NOTE}',
}
LAYOUTS_WITH_HEADINGS = {
    "beside a longer thread": f"<div><div><h1>Title</h1>{BODY}</div><div>{COMMENT_THREAD}</div></div>",
    "comments as articles": f"<main><article><h1>Title</h1>{BODY}</article><section>{ARTICLE_COMMENTS}</section></main>",
    "comments as inner articles": f"<article><h1>Title</h1>{BODY}<section>{ARTICLE_COMMENTS}</section></article>",
    "body as an inner article": f"<article><h1>Title</h1><p>{A}<article><p>{B}<p>{C}<p>{D}</article></article>",
    "above a wrapped body": f"<div><h1>Title</h1><div><div>{BODY}</div></div></div>",
    "above the article": f"<main><h1>Title</h1><div><div><article>{BODY}</article></div></div></main>",
    "paywalled body": f'<article><h1>Title</h1><div class="article-body paywall">{BODY}</div></article>',
    "body named only as paywalled": f'<div><h1>Title</h1><div class="paywall">{BODY}</div></div>',
    "lead in the header": f"<article><header><h1>Title</h1><p>By Ann<p>{A}</header><p>{B}<p>{C}<p>{D}</article>",
    "below the name of the site": f"<div><h1>Site</h1><div><div><article><h1>Title</h1>{BODY}</article></div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == TEXTS


def test_keeps_short_blocks_and_links_and_decodes_entities_in_article():
    page = f"""<article><header><h1>Head&shy;line</h1><p>By someone</p></header><p>{A}</p><h2 id="comments">Two</h2>
        <ul><li>one<li>t<b>w</b>o</ul><blockquote><p>1 &lt; 2 &amp;amp; 3 < 4&nbsp;\t&#233;&#xe9;</blockquote>
        <p><a href="/">A link</a><pre><span class="comment"># code</span></pre>
        <table><tr><td>x<td>y</table></article>"""
    expected = [
        "Head\xadline",
        A,
        "Two",
        "one",
        "two",
        "1 < 2 &amp; 3 < 4 éé",
        "A link",
        "# code",
        "x",
        "y",
    ]
    assert main_text(page).split("\n") == expected


@pytest.mark.parametrize("layout", LAYOUTS_WITH_HEADINGS)
def test_keeps_article_headline(layout):
    assert main_text(LAYOUTS_WITH_HEADINGS[layout]).split("\n") == ["Title", *TEXTS]


def test_keeps_article_section_titled_comments():
    page = f"<article><p>{A}<p>{B}<section><h2>Comments</h2><p>{C}<p>{D}</section></article>"
    assert main_text(page).split("\n") == [A, B, "Comments", C, D]


def test_keeps_inline_text_when_class_partially_matches_boilerplate():
    page = f'<article><p>{A}<p>It closed at <span class="share-price">12.50</span> today.</article>'
    assert main_text(page).split("\n") == [A, "It closed at 12.50 today."]


def test_keeps_section_whose_id_matches_heading_unless_clearly_boilerplate():
    sections = f'<div id="informed-consent"><h2>Informed consent</h2><p>{B}</div><div id="newsletter"><h2>Newsletter</h2>'
    assert main_text(f"<article><p>{A}{sections}{NOTE}</div></article>").split(
        "\n"
    ) == [A, "Informed consent", B]


@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(5, 60), st.integers(0, 4), st.booleans()), min_size=2
        ),
        min_size=1,
    )
)
def test_selects_container_with_highest_reference_score(containers):
    def make_paragraph(seed: int, num_words: int, num_commas: int) -> str:
        return f"This is the text of box {seed} {generate_text(seed, num_words)}{', and' * num_commas}"

    page, scores, texts = "", [], []
    for seed, paragraph_specs in enumerate(containers):
        paragraphs = [
            (make_paragraph(seed, num_words, num_commas), " read on" * has_link)
            for num_words, num_commas, has_link in paragraph_specs
        ]
        page += f"{'<div>' * 6}{''.join(f'<p>{text} <a href=/>{link}</a>' for text, link in paragraphs)}{'</div>' * 6}"
        texts.append([text + link for text, link in paragraphs])
        link_density = sum(len(link.strip()) for _, link in paragraphs) / sum(
            map(len, texts[-1])
        )
        scores.append(
            sum(1 + block.count(",") + min(len(block) / 100, 3) for block in texts[-1])
            * (1 - link_density)
        )
    assert scores[texts.index(main_text(page).split("\n"))] == pytest.approx(
        max(scores)
    )


def test_boilerplate_only_page_returns_empty_text():
    assert main_text(f'<div class="notice">{NOTE}</div><form>{NOTE}</form>') == ""
    assert main_text(f"<div><ul>{LINKS}</ul></div><footer>{NOTE}</footer>") == ""


@pytest.mark.parametrize(
    "unit",
    [
        "<div>x ",
        "<b>",
        "<a href=x>",
        "<",
        "<x a='",
        "<!--",
        "</p>",
        "<p><b>y",
        "&#1",
        "9",
        "<article><h1>2 replies",
    ]
    + [
        "<form><div id=content>x",
        "<section id=related>a text that is long enough, too",
    ],
)
def test_adversarial_markup_takes_linear_time(unit):
    assert main_text(f"<article><p>{A}</p></article><aside>&#{unit * 50_000}") == A


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = generate_text(0, 100_000)
    pages = create_small_table(
        spark,
        [(1, None), (2, ""), (3, "hi"), (3, "hi"), (None, f"<p>{long_text}")],
        "id long, html string",
    )
    pages = pages.withColumn("text", F.lit(0))
    assert rows(extract_main_text(pages).drop("html")) == [
        (None, long_text),
        (1, ""),
        (2, ""),
        (3, "hi"),
        (3, "hi"),
    ]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_job_extracts_article_text_from_stored_pages(spark, data):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    result = to_pandas(jobs.page_texts(spark, data), "page_id")
    assert (
        result.text.tolist()
        == read_stored_table(data, "pages")
        .sort_values("page_id")
        .html.fillna("")
        .map(extract_article_text)
        .tolist()
    )
    assert (result.n_chars == result.text.str.len()).all()
