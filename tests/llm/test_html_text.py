"""Tests for main-text extraction on synthetic pages with known article text."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import frame
from tests.compare import assert_same_rows
from tests.llm.corpus import prose, with_conflicting_columns, words
from tillbook.llm import queries
from tillbook.llm.html_text import extract_main_text, extract_article

TITLE = "A title"
FIRST = prose(90, 1)
SHORT = "Yes."
LAST = prose(40, 2)
ARTICLE_TEXT = "\n".join([TITLE, FIRST, SHORT, LAST])
HEADING = f"<h1>{TITLE}</h1>"
PARAGRAPHS = f"<p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
ARTICLE_HTML = HEADING + PARAGRAPHS
LINK_ITEMS_HTML = "".join(f'<li><a href="/{word}">{word}</a>' for word in words(12, 3))
LINK_LIST_HTML = f"<ul>{LINK_ITEMS_HTML}</ul>"
COMMENTS_HTML = "".join(
    f"<article><b>someone</b><p>{prose(200, n)}</p></article>" for n in range(5)
)
ANONYMOUS_COMMENTS_HTML = "".join(
    f"<div><p>{prose(200, n)}</p></div>" for n in range(5)
)
H2_ARTICLE_HTML = f"<h2>{TITLE}</h2>{PARAGRAPHS}"
FRAGMENTS = [
    template.format(tag)
    for tag in "a article br button div form h1 header li main p script section table td ul".split()
    for template in ("<{}>", "</{}>", "<{} href=/>", "<{} class='sidebar'>")
]

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>The site</h1></header><nav>{LINK_LIST_HTML}</nav><main><article><header>{HEADING}"
        f"</header>{PARAGRAPHS}<footer>Tags</footer></article></main><aside>{prose(300, 4)}</aside>"
    ),
    "no hints at all": (
        f"<div>{LINK_LIST_HTML}</div><div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{LINK_LIST_HTML}</div></div>"
        '<div>Copyright, <a href="/">the site</a></div>'
    ),
    "an unmarked notice": f"<div><p>{prose(15, 5)}</p></div><div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div>",
    "the heading beside the body": f"{LINK_LIST_HTML}<div>{HEADING}<div>{PARAGRAPHS}</div></div>",
    "two regions": (
        f"<div><div>{HEADING}<p>{FIRST}</p></div>{LINK_LIST_HTML}<div><p>{SHORT}<p>{LAST}</div></div>{LINK_LIST_HTML}"
    ),
    "comments that outweigh it": f'<div>{ARTICLE_HTML}</div><section id="comments">{COMMENTS_HTML}</section>',
    "unmarked comments that outweigh it": f"<div>{ARTICLE_HTML}</div><div><h3>Five</h3>{COMMENTS_HTML}</div>",
    "comments nested in it": f"<article>{ARTICLE_HTML}<article><p>{prose(400, 6)}</article></article>",
    "a box of other prose": f'<div class="a">{ARTICLE_HTML}</div><div class="b"><p>{prose(80, 7)}</div>',
    "short sections": f"{LINK_LIST_HTML}<section>{HEADING}<p>{FIRST}</section><section><p>{SHORT}<p>{LAST}",
    "a dense list and a menu inside": f"<div>{HEADING}<ul><li>{FIRST}<li>{SHORT}</ul>{LINK_LIST_HTML}{LAST}",
    "named places": f'<div><a name=top><h1 id="related-ads">{TITLE}</h1>{PARAGRAPHS}</div>',
    "a table": f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td><a href=/>Contact</a></table>",
    "wrappers with misleading names": f'<form><div class="sidebar-layout">{ARTICLE_HTML}</div></form>',
    "furniture inside": (
        f"<article class='tag-social'>{HEADING}<div class='ad slot'>Buy</div><p>{FIRST}</p>"
        f"<form><input>Sign up</form><p hidden>No<p>{SHORT}<p style='display: none'>No<p>{LAST}"
    ),
    "a dense quotation": (
        f"<article>{HEADING}<blockquote><p>{FIRST}<p>{SHORT}</blockquote>{LAST}</article>"
    ),
    "unclosed tags": f"{LINK_LIST_HTML}<div>{HEADING}<p><b>{FIRST}<br><p>{SHORT}</i></span><P>{LAST}",
    "names in camel case": (
        f"<div>{HEADING}<div class='adSlot'>Buy</div>{PARAGRAPHS}<div id='cookieBanner'>Agree</div>"
        f"</div><div class='userComments'>{ANONYMOUS_COMMENTS_HTML}</div>"
    ),
    "comments marked as microdata": f"<div>{ARTICLE_HTML}</div><div itemprop='comment'>{ANONYMOUS_COMMENTS_HTML}</div>",
    "generated ids": (
        f"<div>{HEADING}<p id='4ad2'>{FIRST}<p id='ad2'>Buy<p id='ad3f'>{SHORT}<p>{LAST}</div>"
    ),
    "a form around the page": f"<form>{LINK_LIST_HTML}<div>{H2_ARTICLE_HTML}</div><footer>Us</footer></form>",
    "a class that tells a state": f"{LINK_LIST_HTML}<div class='post comments-open'>{H2_ARTICLE_HTML}</div>",
    "a wrapper without a main heading": (
        f"<div class='content-sidebar-wrap'><article>{H2_ARTICLE_HTML}</article><aside>Us</aside></div>"
    ),
    "a wrapper that comments outweigh": (
        f"<div class='sidebar-layout'><div>{ARTICLE_HTML}</div></div><div id='comments'>{ANONYMOUS_COMMENTS_HTML}</div>"
    ),
    "a long sidebar with a main heading": (
        f"<article>{ARTICLE_HTML}</article><aside><h1>About</h1><p>{prose(900, 8)}</p></aside>"
    ),
    "a long teaser": (
        f"<div>{H2_ARTICLE_HTML}</div><div class='sidebar'><article><p>{prose(900, 8)}</article></div>"
    ),
    "unmarked comments and no main heading": f"<div>{H2_ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>",
    "an unmarked box that outweighs it": (
        f"{LINK_LIST_HTML}<article>{ARTICLE_HTML}</article><div><p>{prose(300, 8)}<p>{prose(300, 9)}</div>"
    ),
    "the heading in a box of its own": (
        f"{LINK_LIST_HTML}<div><div class='entry-header'>{HEADING}</div><div>{PARAGRAPHS}</div></div>"
    ),
    "the site's name in a box before it": f"{LINK_LIST_HTML}<div><h1>The site</h1></div><div>{ARTICLE_HTML}</div>",
    "two headers": (
        f"<header>The site</header><div class='post'><header>{HEADING}</header>{PARAGRAPHS}</div>"
    ),
    "self-closed tags": f"<div>{HEADING}<svg><title/></svg><script src='a'/>{PARAGRAPHS}</div>",
    "a block left open in a button": f"<div>{HEADING}<button><div>Like</button>{PARAGRAPHS}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    head = '<!DOCTYPE html><html><head><title>Tab</title><script>x = "</p><p>"</script></head>'
    assert (
        extract_article(f"{head}<body class='sidebar'>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\t b<br>c&nbsp;d </p><p> </p><ul><li>e<li>f</ul>", "a b c d\ne\nf"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x4e2d; 1 < 2 &no;</p>",
            "<b> &amp; é中 1 < 2 &no;",
        ),
        (
            '<p>un<i>split</i> <a title="a > b">word</a><!-- <p>no --></p>',
            "unsplit word",
        ),
        (
            "<nav>Home</nav><div>A much longer notice.</div><article>Hi.</article>",
            "Hi.",
        ),
        ("<article><p>One.</p></article><article><p>Two.</p></article>", "One.\nTwo."),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\ufffd"),
        ("plain text<script>cut off", "plain text"),
        ("<div>a</br>b</p>c</div>", "a b\nc"),
    ],
    ids=["spaces", "references", "inline", "tiny", "tie", "numbers", "cut", "stray"],
)
def test_handles_parsing_edge_cases(html, text):
    assert extract_article(html) == text


@pytest.mark.parametrize(
    "html",
    [
        LINK_LIST_HTML,
        f"<form><p>{FIRST}<input></form>",
        f"<div class='sidebar'><p>{FIRST}</p>{LINK_LIST_HTML}</div>",
        f"<article></article><div class='sidebar'><article><p>{FIRST}</article></div>",
        f"<div id='comments'>{COMMENTS_HTML}</div>",
    ],
    ids=["links", "form", "sidebar", "teaser", "comments"],
)
def test_boilerplate_only_page_yields_empty_text(html):
    assert extract_article(html) == ""


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_malformed_html_yields_trimmed_blocks_in_document_order(fragments):
    text = extract_article(
        "".join(f"{tag} {position} " for position, tag in enumerate(fragments))
    )
    positions = list(map(int, text.split()))
    assert positions == sorted(set(positions))
    assert all(
        block and block == " ".join(block.split()) for block in text.splitlines()
    )


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 50_000 + ARTICLE_HTML
    long_html = f"<p>{FIRST}" * 10_000
    rows = [
        (1, None),
        (1, None),
        (None, ""),
        (2, nested_html),
        (3, long_html),
        (4, '<a b="' * 100_000),
    ]
    pages = frame(spark, "page_id long, html string", rows)
    expected = [
        (1, ""),
        (1, ""),
        (None, ""),
        (2, ARTICLE_TEXT),
        (3, "\n".join([FIRST] * 10_000)),
        (4, ""),
    ]
    assert_same_rows(
        extract_main_text(with_conflicting_columns(pages, "text")).drop("html"),
        expected,
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for page in queries.read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = (
            unescape(re.sub("<.*?>", "", block)).split()
            for block in article.split("<p>")
        )
        text = "\n".join(" ".join(block) for block in blocks if block)
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_dir), expected)


def test_text_density_alone_extracts_nearly_all_sample_articles(spark, sample_root):
    pages = queries.read_table(spark, str(sample_root / "sf0.01"), "pages").collect()
    hint_pattern = re.compile(r'<(/?)(?:article|footer|nav|div class="ad")>')
    matches = [
        extract_article(hint_pattern.sub(r"<\1div>", page.html))
        == extract_article(page.html)
        for page in pages
    ]
    assert sum(matches) >= 0.99 * len(pages)
