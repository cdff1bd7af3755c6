"""Tests for main-text extraction, using synthetic pages with layouts the decision tree was not trained on."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tonewatch.llm.html_extraction import (
    extract_main_text,
    labelled_blocks,
    train_block_tree,
)
from tonewatch.llm.kernels.blocks import FEATURES, block_features, split_blocks
from tonewatch.llm.queries import page_texts
from tonewatch.operators.frames import create_small_df

FIRST = prose(1, 60)
SECOND = prose(2, 45)
NOISE = prose(3, 50)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(4)) + "</ul>"
)
STORY = f"<h1>A title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"
STORY_TEXT = f"A title\n{FIRST}\nYes.\n{SECOND}"
LAYOUTS = [
    f"<header><h1>Site</h1>{MENU}</header><main><article>{STORY}</article><aside><p>{NOISE}</aside></main>",
    f'<div id="cookieNotice">{NOISE}</div><div class="post-body">{STORY}</div><div class="comments"><p>{NOISE}</div>',
    f'<article>{STORY}<section id="comments"><article><p>{NOISE}</article></section><form><p>{NOISE}</form></article>',
    f'<body class="sidebar"><form><div class="has-sidebar"><div id="content">{STORY}</div></div>{NOISE}</form>',
    f"<div>{MENU}</div><div class=c4ad1f>{STORY}</div><div>{MENU}</div><div>All rights reserved by us</div>",
    f"<table><tr><td>{MENU}<td>{STORY}<tr><td><a href=/a>About</a> | <a href=/b>Contact</a></table>",
    f"<article>{STORY.replace('<p>Yes', f'<div class=ad-slot>{NOISE}</div><p hidden>{NOISE}</p><p>Yes')}</article>",
    f'<title>No</title><script>"<p>{NOISE}</p>"</script><style>p{{}}</style><!-- {NOISE} --><ARTICLE>{STORY}',
    f'<div class="layout sidebar-right"><article>{STORY}</article><div class="sidebar"><p>{NOISE}</div></div>',
    f'<main><article class="post comments-open">{STORY}<div id="comments"><article><p>{NOISE}</article></div>',
    f'<div class="promo"><article><h1>Read this</h1><p>{NOISE}</article></div><article>{STORY}</article>',
]
EXTRACTION_CASES = {
    None: "",
    "": "",
    MENU: "",
    "<article><p> a&amp;b\n\t&#x41;&nbsp;&lt;p&gt; &amp;amp; un<b>bro</b>ken<br>line<br> <br>next": (
        "a&b A <p> &amp; unbroken line\nnext"
    ),
    "<article></b></p><![odd[x]]><p>still 😀 here<a href": "still 😀 here",
    "<article>"
    + "<div>" * 5_000
    + f"<p>{FIRST}</p>" * 3_000: "\n".join([FIRST] * 3_000),
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(labelled_blocks(spark))


def test_extracts_only_article_text(spark, tree):
    expected = [
        *dict.fromkeys(LAYOUTS, STORY_TEXT).items(),
        *EXTRACTION_CASES.items(),
        (None, ""),
    ]
    pages_df = create_small_df(
        spark, [(source, 1) for source, _ in expected], "html string, text int"
    )
    assert_same_rows(extract_main_text(pages_df, tree), expected)
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()


def test_training_labels_determine_extracted_blocks(spark):
    inverted_tree = train_block_tree(
        labelled_blocks(spark).selectExpr(
            "* EXCEPT (is_main)", "NOT is_main AS is_main"
        )
    )
    page_df = create_small_df(
        spark, [("<nav>menu</nav><article>story</article>",)], "html string"
    )
    assert extract_main_text(page_df, inverted_tree).first().text == "menu"
    assert (
        extract_main_text(page_df, train_block_tree(labelled_blocks(spark).limit(0)))
        .first()
        .text
        == ""
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/![]&#;=\"' -?x9", "p", "a", "script", "<p>", "</", "<![", "9" * 5_000]
        )
    )
)
def test_parser_handles_malformed_html(fragments):
    blocks = split_blocks("".join(fragments))
    assert block_features(blocks).shape == (len(blocks), len(FEATURES))


def test_query_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = []
    for page in brute_force.table(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", part)).split())
                    for part in blocks
                ),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_texts(spark, sample_dir), expected)
