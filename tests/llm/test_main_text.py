"""Tests for main text extraction. All pages defined here are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm.jobs import page_main_texts
from quarterbook.llm.main_text import extract_main_text, extract_page_text
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

FIRST_PARAGRAPH = (
    "The river rose overnight, and by morning the lower fields, the mill and the old road were under water. "
    * 3
)
SECOND_PARAGRAPH = (
    "Nobody was hurt. The council, which met at noon, promised repairs; farmers remain doubtful, as ever. "
    * 2
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>What now</h2><ul><li>Sandbags<li>Pumps</ul><p>{SECOND_PARAGRAPH}"
EXPECTED = "\n\n".join(
    [
        "Flood",
        FIRST_PARAGRAPH.strip(),
        "What now",
        "Sandbags",
        "Pumps",
        SECOND_PARAGRAPH.strip(),
    ]
)
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}, and more.</a>' for n in range(30))
    + "</ul>"
)
READER_COMMENT = (
    "I was there, and it was worse than this says. Why does nobody listen? " * 8
)

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Flood</h1></header>{BODY}"
        f"<aside>{READER_COMMENT}</aside><form><p>Sign up, please.</form></article>"
        f'<section id="comments"><article><p>{READER_COMMENT}<p>{READER_COMMENT}</article></section></main><footer>{READER_COMMENT}</footer>'
    ),
    "named": (
        f'<div class="cookieNotice"><p>{READER_COMMENT}</div><div class="page has-sidebar"><div class="post"><h1>Flood</h1>'
        f'<div class="entry">{BODY}<div class="ad-slot"><p>Buy now, pay later.</div></div></div>'
        f'<div id="sidebar"><p>{FIRST_PARAGRAPH}</div></div>'
    ),
    "anonymous": (
        f'<div class="a1">{MENU}</div><div class="b2">We use cookies. Accept them, please.</div>'
        f'<div class="c3"><div class="d4"><h1>Flood</h1>{BODY}<div class="e5">Buy now, pay later.</div></div>'
        + f'<div class="f6"><p>{READER_COMMENT[:140]}</div>' * 12
        + '</div><div class="g7"><p>All rights reserved.</div>'
    ),
    "table": f"<form><table><tr><td>{MENU}<td class=x><h1>Flood</h1>{BODY}<tr><td>Imprint. Contact.</table></form>",
    "nameless": (
        f"<div><div><p>Also today.<p>{READER_COMMENT[:70]}</div><div><h1>Flood</h1>{BODY}</div>"
        f"<div><p>{READER_COMMENT[:140]}<p>{READER_COMMENT[:70]}</div></div>"
    ),
    "sections": (
        f"<article><h1>Flood</h1><div class=one><p>{FIRST_PARAGRAPH}</div><div class=two><h2>What now</h2>"
        f"<div class=box><p>Sandbags<p>Pumps</div><div class=x9>Buy now.</div><p>{SECOND_PARAGRAPH}</div></article>"
    ),
    "line breaks": (
        f"<div class=all><div class=a>{EXPECTED.replace(chr(10), '<br>')}</div><div class=b><p>Also today.</div></div>"
    ),
    "bare": f"<title>Site</title><h1>Flood</h1>{BODY}<div hidden>{READER_COMMENT}</div><div><p>Imprint.</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}") == EXPECTED
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a &amp;amp; &lt;b&gt; &#233;&#xE9;&eacute;&nbsp;z", "a &amp; <b> ééé z"),
        ("<P> one\n\t<B>tw</B>o<br>three <br> <br>four", "one two three\n\nfour"),
        (
            '<script>x = "</p><p>no"</script><!-- <p>no --><p title="a > b">1 < 2<style>no',
            "1 < 2",
        ),
        ("<p>a<svg><text>no</text></svg> b<svg/> c<button>d", "a b cd"),
        ("plain text", "plain text"),
        (
            "<nav>Home.</nav><div class=ad>Buy.</div><article></article><footer>End.</footer>",
            "",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<div>" * 20_000 + "deep" + '<a href="' * 20_000, "deep"),
    ],
    ids=[
        "references",
        "white space",
        "hidden markup",
        "widgets",
        "no markup",
        "no article",
        "huge number",
        "hostile",
    ],
)
def test_handles_markup_edge_cases(page, expected):
    assert extract_page_text(page) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div </div> <h1> <a href=\" ' > < <!-- &# ; <li> <br> <script> a.".split()
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = extract_page_text(" ".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


@pytest.mark.parametrize(
    "pages",
    [
        {},
        {
            None: "",
            "": "",
            f"<p>{FIRST_PARAGRAPH}"
            * 3000: "\n\n".join([FIRST_PARAGRAPH.strip()] * 3000),
        },
    ],
)
def test_handles_null_long_and_duplicate_pages(spark, pages):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(table("pages", [{"html": page} for page in pages] * 2))
    )
    result = extract_main_text(pages_df.withColumnRenamed("url", "text"))
    assert_same_rows(result.select("html", "text"), [*pages.items()] * 2)


def test_extracts_article_element_from_sample_pages(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<br?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    texts = {
        (row["page_id"], row["url"]): extract_article(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    assert_same_rows(
        page_main_texts(spark, sample_dir),
        [(*key, text, len(text)) for key, text in texts.items()],
    )
