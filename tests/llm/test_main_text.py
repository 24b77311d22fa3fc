"""Test main text extraction on synthetic pages with known article content."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.main_text import composite_density, extract_main_text, main_text
from tests.brute_force import table
from tests.llm.support import (
    assert_ignores_conflicting_columns,
    assert_single_python_step_no_shuffle,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

ONE, TWO, THREE, CHATTER = (
    generate_text(random.Random(seed), n_words)
    for seed, n_words in enumerate([70, 50, 60, 400])
)
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
ARTICLE_BLOCKS = ["Title", ONE, "Yes.", TWO]
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(8))
    + "</ul>"
)

LAYOUTS = {
    "bare": "\ufeff" + ARTICLE_HTML,
    "unnamed": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>More:{NAV_LINKS_HTML}</div></div><div>(c) <a href=/>Us</a></div>",
    "unnamed notice": f"<div>{NAV_LINKS_HTML}</div><div>We use cookies on this site.</div><div>{ARTICLE_HTML}</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Home</a> | <a href=/a>About</a></table>",
    "semantic": f"<header><h1>Site</h1></header><main><article>{ARTICLE_HTML}</article><aside>{CHATTER}</aside></main>",
    "long comments": f'<div>{ARTICLE_HTML}</div><div id="commentList"><p>{CHATTER}</p><p>{CHATTER}</p></div>',
    "comments as articles": f"<article>{ARTICLE_HTML}</article><section><article><p>{CHATTER}</p></article></section>",
    "misleading class": f'<article class="comments-open">{ARTICLE_HTML}</article><aside>{CHATTER}</aside>',
    "furniture inside": f'<article>{ARTICLE_HTML}<div class="ad">Buy</div><form>Mail <input></form>{NAV_LINKS_HTML}</article>',
    "page in a form": f'<form><div class="page has-sidebar"><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></div></form>',
    "title apart": f"<div>{NAV_LINKS_HTML}</div><div><h1>Title</h1><div><p>{ONE}<p>Yes.<p>{TWO}</div></div>",
    "article header": f"<article><header><h1>Title</h1></header><div><p>{ONE}<p>Yes.<p>{TWO}</div></article>",
    "no head end": f"<head><title>t</title><style>p{{}}</style><script>'</p>x'</script><!-- <p>y --><div>{ARTICLE_HTML}",
    "hidden": f'<div>{ARTICLE_HTML}<p hidden>a</p><p style="display: none">b</p><svg><text>c</text></svg></div>',
    "hidden by style": f'<div>{ARTICLE_HTML}<p style="DISPLAY:\nNone">a</p><p style="visibility: hidden">b</p></div>',
    "title wrapped": f"<div>{NAV_LINKS_HTML}</div><div><div><h1>Title</h1></div><div><p>{ONE}<p>Yes.<p>{TWO}</div></div>",
    "site name as a link": f"<div><h1><a href=/>Site</a></h1></div><p>Our motto</p><div>{ARTICLE_HTML}</div>",
    "page-wide wrapper": f"<div>{NAV_LINKS_HTML}<p>Welcome!<h1>Title</h1><div><p>{ONE}<p>Yes.<p>{TWO}</div><p>(c) Us</div>",
    "comment service": f'<div>{ARTICLE_HTML}</div><div id="disqus_thread"><p>{CHATTER}</p></div>',
    "comments in microdata": f'<div>{ARTICLE_HTML}<div itemprop="comment"><p>{CHATTER}</p></div></div>',
    "comments under a heading": f"<div>{ARTICLE_HTML}</div><div> <h3><b>2</b> Comments</h3><p>{CHATTER}<p>{CHATTER}</div>",
    "teasers under a heading": f"<main>{ARTICLE_HTML}<section><h2>Related articles:</h2><p>{THREE}</p></section></main>",
}

# Layouts where the densest subtree covers only part of the article.
SECTIONED_LAYOUTS = {
    "headed divs": f"<div><h1>Title</h1><p>Lead.<div><p>{ONE}<p>{TWO}</div><h2>End</h2><div><p>Over.</div></div>",
    "sections": f"<main><h1>Title</h1><p>Lead.<section><p>{ONE}<p>{TWO}</section><section><h2>End</h2>Over.</main>",
    "long quotation": f"<div><h1>Title</h1><p>Lead.<blockquote><p>{ONE}<p>{TWO}</blockquote><h2>End</h2><p>Over.</div>",
    "nested": f"<div><h1>Title</h1><div><p>Lead.<div><p>{ONE}<p>{TWO}</div></div><h2>End</h2><ul><li>Over.</ul></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize("layout", SECTIONED_LAYOUTS)
def test_preserves_short_article_sections(layout):
    page = f"<div>{NAV_LINKS_HTML}</div><p>We use cookies.</p>{SECTIONED_LAYOUTS[layout]}<p>(c) Us</p>"
    assert main_text(page).split("\n\n") == ["Title", "Lead.", ONE, TWO, "End", "Over."]


@pytest.mark.parametrize("n_paragraphs", [12, 60])
@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Title</h1><div>{long}</div>{ad}<div>{short}</div></div>",
        "<div><div><h1>Title</h1>{long}</div>{ad}<div>{short}</div></div>",
        "<div><div><h1>Title</h1>{short}</div>{ad}<div>{long}</div></div>",
        "<div><h1>Title</h1><div>{long}</div>{ad}<div><div>{short}</div><div>{short}</div></div></div>",
        "<div><div>{short}</div>{ad}<div><div>{long}</div></div>{ad}<div>{short}</div></div>",
        "<h1>Title</h1><div>{long}</div>{ad}<div>{short}</div>",
    ],
)
def test_extracts_full_article_split_across_unequal_divs(layout, n_paragraphs):
    paragraphs = [
        f"<p>{generate_text(random.Random(n), 70)}</p>" for n in range(n_paragraphs + 2)
    ]
    article = layout.format(
        long="".join(paragraphs[2:]),
        short="".join(paragraphs[:2]),
        ad='<div class="ad">Buy</div>',
    )
    assert main_text(f"<div>{NAV_LINKS_HTML * 4}</div>{article}").split(
        "\n\n"
    ) == re.findall("<(?:h1|p)>([^<]*)", article)


def test_drops_small_dense_block_outside_article():
    page = f"<div>{NAV_LINKS_HTML * 4}</div><div><h1>Title</h1><div>{f'<p>{ONE}' * 12}</div></div><div><p>{THREE}</div>"
    assert main_text(page).split("\n\n") == ["Title", *[ONE] * 12]


def test_drops_low_density_blocks_and_link_lists_inside_article():
    article = f"<h1>Title</h1><div>Buy now!</div><div><p>{ONE}<p>Yes.<p>{TWO}</div><h2>More</h2>{NAV_LINKS_HTML}"
    assert (
        main_text(f"<div>{NAV_LINKS_HTML}</div><div>{article}</div>").split("\n\n")
        == ARTICLE_BLOCKS
    )


def test_preserves_section_whose_heading_only_mentions_comments():
    page = f"<article>{ARTICLE_HTML}<section><h2>Comments on the method</h2><p>{THREE}</p></section></article>"
    assert main_text(page).split("\n\n") == [
        *ARTICLE_BLOCKS,
        "Comments on the method",
        THREE,
    ]


def test_includes_second_subtree_meeting_density_threshold():
    page = f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div><div><p>{THREE}</p></div>"
    assert main_text(page).split("\n\n") == [*ARTICLE_BLOCKS, THREE]


def test_links_and_tags_lower_the_density():
    baseline = composite_density(500, 5, 0, 0, 0.2)
    assert (
        baseline > composite_density(500, 25, 0, 0, 0.2)
        and baseline > composite_density(500, 5, 200, 3, 0.2) > 0
    )


def test_html_entities_whitespace_and_inline_markup():
    page = f"<p> 1 &lt;b&gt; 2 &amp;amp;\n\t<b>bo</b>ld&nbsp;<a href=/>link</a><br>&#{'0' * 5000}65; &bogus; <p> </p>"
    assert main_text(page) == "1 <b> 2 &amp; bold link A &bogus;"
    assert (
        main_text('<pre>x = 1 <span class="comment"># one</span></pre>')
        == "x = 1 # one"
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <!-- <? <p> </p> <a <div> </div> <svg> <li> ' \" = & &# x".split()
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert isinstance(main_text("".join(fragments)), str)


def test_very_long_and_deeply_nested_pages():
    assert main_text("<article>" + "<p>a line" * 30_000).count("a line") == 30_000
    assert main_text("<div><b>" * 20_000 + "deep") == "deep"


@pytest.mark.parametrize("unclosed", ["<a ", "<!--", '<p a="', "</", "<![", "<script>"])
def test_unclosed_markup_is_not_rescanned(unclosed):
    assert main_text("<p>story</p>" + unclosed * 200_000) == "story"


def test_edge_case_rows_empty_input_conflicting_columns_and_physical_plan(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<nav>menu</nav>"),
        (3, "u", "<p>é😀"),
        (3, "u", "<p>é😀"),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(2)
    expected = [
        (1, None, "", 0),
        (2, "u", "", 0),
        (None, "u", "", 0),
        (3, "u", "é😀", 2),
        (3, "u", "é😀", 2),
    ]
    assert_same_rows(collect_sorted_rows(extract_main_text(pages_df)), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []
    assert_ignores_conflicting_columns(extract_main_text, pages_df)
    assert_single_python_step_no_shuffle(extract_main_text(pages_df))


def test_query_extracts_article_from_each_page(spark, larger_dir):
    expected = []
    for page in table(larger_dir, "pages"):
        blocks = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text_blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, text_blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(
        collect_sorted_rows(queries.page_articles(spark, larger_dir)), expected
    )
