"""Tests for main text extraction and boilerplate removal. The HTML pages built here are synthetic."""

import html
import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dealsieve.llm import queries
from dealsieve.llm.dom import PLAIN, Node, _PageParser, parse_page
from dealsieve.llm.html_extraction import extract_main_text
from dealsieve.llm.wrapper import Slot, SiteTemplate, match_trees
from dealsieve.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import read_rows
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    sort_rows,
    random_text,
    collect_sorted_tuples,
)

MARKUP = [
    *(
        "<p>",
        "</p>",
        "<div>",
        "</div>",
        "<li>",
        "<td>",
        "<tr>",
        "<a href=x>",
        "</a>",
        "<article>",
        "<nav>",
        "</body>",
    ),
    *(
        "<script>",
        "<!--",
        "<![x",
        "<",
        "&#x110000;",
        "&",
        "<h1>",
        "<header>",
        "<span class=ad>",
        "<b hidden>",
        "word",
    ),
]
# Fragments for generating deliberately malformed HTML.
FRAGMENTS = [
    *(
        "<p>",
        "</p>",
        "<DIV",
        "<a",
        "</a>",
        "<li>",
        "<title>",
        "</title>",
        "</",
        "<",
        ">",
        "/>",
        " ",
        "\n",
        "\xa0",
        "w",
    ),
    *(
        " class",
        " ID",
        "=",
        '"ad"',
        "'x y'",
        '"',
        "'",
        " href=x",
        " hidden",
        " class=&#97;d",
        "&amp",
        "<?",
    ),
    *(
        "<script>",
        "</script>",
        "</SCRIPT >",
        "<style",
        "</style>",
        "<!--",
        "-->",
        "--",
        "-",
        "<!doctype",
    ),
]


def pages(spark, rows):
    return documents(spark, rows, "page_id bigint, url string, html string")


def main_texts(*sources):
    return SiteTemplate([parse_page(source) for source in sources]).main_texts()


def unmarked_page(seed):
    """Return an HTML page with no markup identifying its main content, and the expected article text."""
    title = random_text(f"title {seed}", 5)
    paragraphs = [random_text(f"{seed} {i}", 40) for i in range(1 + seed % 4)]
    ad_banner = "<section>Two for one today</section>" * (seed % 3 == 0)
    source = f"""<body>{ad_banner}<div>The Example Times</div><div><a href="/a">{random_text(seed, 2)}</a></div>
        <div><div><h1>{title}</h1>{"".join(f"<p>{text}" for text in paragraphs)}<p>Tell a friend about us.</p>
                  <ul><li><a href="/b">{random_text(f"next {seed}", 6)}</a></ul></div>
             <div><p>{random_text(f"teaser {seed}", 10)}</p></div></div>
        <div>{random_text("small print", 500)}</div>"""
    return source, " ".join([title, *paragraphs])


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for row in read_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.page_texts(spark, sample_dir), "*"
    ) == sort_rows(expected)


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_induces_template_per_cohort_for_large_host(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    urls = [f"https://big.example/{n}" for n in range(200)] + [
        "http://Small.example:80/a",
        "//me@small.example?b",
    ]
    rows = [(seed, url, unmarked_page(seed)[0]) for seed, url in enumerate(urls)]
    actual = collect_sorted_tuples(
        extract_main_text(pages(spark, rows), cohort_pages=25), "page_id", "text"
    )
    assert actual == sort_rows(
        (seed, unmarked_page(seed)[1]) for seed in range(len(urls))
    )


@pytest.mark.parametrize("cohort_pages", [8, 64, 1000])
def test_removes_boilerplate_from_rare_layout_for_any_cohort_size(spark, cohort_pages):
    def make_rare_page(seed):
        text = random_text(f"rare {seed}", 40)
        spacers = "<section></section>" * seed
        return (
            f"{spacers}<table><tr><td><p>{text}<p>Printed from our archive.</table>",
            text,
        )

    duplicate_page = (
        f"<center><p>{random_text('copied', 40)}</center>",
        random_text("copied", 40),
    )
    site_pages = [
        *map(unmarked_page, range(600)),
        *map(make_rare_page, range(6)),
        *[duplicate_page] * 6,
    ]
    rows = [
        (page_id, f"https://big.example/{page_id}", source)
        for page_id, (source, _) in enumerate(site_pages)
    ]
    actual = dict(
        collect_sorted_tuples(
            extract_main_text(pages(spark, rows), cohort_pages), "page_id", "text"
        )
    )
    assert [
        page_id
        for page_id, (_, text) in enumerate(site_pages)
        if actual[page_id] != text
    ] == []


def test_tree_matching_preserves_ancestry_and_order():
    def make_tree(tag, *children):
        return Slot(Node(0, tag, PLAIN, ""), list(children))

    left = make_tree(
        "a",
        make_tree("b", make_tree("x")),
        make_tree("c", make_tree("y"), make_tree("z")),
        make_tree("d"),
    )
    right = make_tree(
        "a",
        make_tree("c", make_tree("y"), make_tree("x"), make_tree("z")),
        make_tree("b", make_tree("x")),
        make_tree("e", make_tree("d")),
    )
    score, pairs = match_trees(left, right)
    assert (score, [slot.node.tag for slot, _ in pairs]) == (8, ["a", "c", "y", "z"])


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p>caf&eacute; &amp;amp;&nbsp;\n <b>bo</b>ld<br>line<p>&#x1F642; &lt;p&gt;",
            "café &amp; bold line 🙂 <p>",
        ),
        (
            "<title>t</title><style>p{}</style><p>a<script>'</p>x'</script>b<!-- c --><i hidden>d</i></p>",
            "ab",
        ),
        (
            "<header>h</header><nav>n</nav><p>text</p><aside>a</aside><form>f</form><footer>f",
            "text",
        ),
        (
            "<div id=cookieNotice>c</div><div class='top-ad'>a</div><p class=shadow>text</p>",
            "text",
        ),
        (
            "<article><header><h1>Title</h1><p>By us</p></header><p>text</p><div class=share>s</div>",
            "Title text",
        ),
        (
            "<article><p>text</p></article><div id=comments><article><p>a far longer comment</p></article>",
            "text",
        ),
        (
            "<form><div class=has-sidebar><h1>Title</h1><p>the text</p><div class=sidebar>s</div>",
            "Title the text",
        ),
        (
            "<article>a<ul><li>b<li>c</ul>d<table><tr><td>e<td>f<tr><td>g</table><p>a</p></article>",
            "a b c d e f g a",
        ),
        (
            "<article><p>some <a href=x>linked</a> text here<p><a href=y>more</a>",
            "some linked text here more",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<main>" + "<div>wide</div>" * 5000, " ".join(["wide"] * 5000)),
        ("no markup < at all", "no markup < at all"),
    ],
    ids=lambda text: text[:20],
)
def test_single_page_uses_markup_heuristics(source, expected):
    assert main_texts(source) == [expected]


def test_duplicate_articles_and_frequent_paragraphs_are_not_boilerplate():
    articles = [
        f"{random_text(seed, 9)}{'<p>A frequent line' * (seed % 2)}"
        for seed in range(10)
    ] + ["Copied text"] * 90
    sources = [
        f"<nav>{i}</nav><article><p>{article}</article>"
        for i, article in enumerate(articles)
    ]
    assert main_texts(*sources) == [article.replace("<p>", " ") for article in articles]


def test_preserves_paragraphs_shared_across_article_revisions():
    sources = [
        f"<article><h1>Title</h1><p>{random_text('body', 50)}<p>Update {revision}</article>"
        for revision in range(9)
    ]
    assert main_texts(*sources) == [
        f"Title {random_text('body', 50)} Update {revision}" for revision in range(9)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(sources):
    assert all(text == " ".join(text.split()) for text in main_texts(*sources))


def test_falls_back_to_stdlib_parser_from_first_malformed_tag(monkeypatch):
    feed_calls, original_feed = [], HTMLParser.feed
    monkeypatch.setattr(
        HTMLParser,
        "feed",
        lambda parser, data: (feed_calls.append(data), original_feed(parser, data)),
    )
    well_formed = """<!DOCTYPE html><html lang=en><title>t</title><script async>a<b && "</p>"</script><!-- a - b -->
        <DIV
          Class='top-ad' data-x="1>0">buy</DIV><p>caf&eacute;<br />with <a href=/x?a=1&amp;b>a link</a> in it</p>"""
    malformed = '<p id="a"hidden>unseen</p ><p>more'
    assert main_texts(well_formed + malformed) == ["café with a link in it more"]
    assert feed_calls == [malformed]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join))
def test_parse_page_matches_stdlib_parser(source):
    parser = _PageParser()
    parser.feed(source)
    parser.close()
    parser.end_block()
    assert parse_page(source) == (tuple(parser.nodes), tuple(parser.blocks))


def test_returns_one_row_per_edge_case_input(spark):
    shared_html = "<p>Same text</p>"
    rows = [
        (1, "https://a.example/1", None, ""),
        (2, "https://a.example/2", "", ""),
        (3, "https://a.example/3", f"<article><p>{LONG_TEXT}", LONG_TEXT),
        *[(4, "https://b.example/", shared_html, "Same text")] * 3,
        (None, None, shared_html + "<p>one 🙂", "Same text one 🙂"),
        (None, None, shared_html + "<p>two", "Same text two"),
        (5, "not a url", shared_html, "Same text"),
    ]
    result_df = extract_main_text(pages(spark, [row[:3] for row in rows]))
    assert collect_sorted_tuples(result_df, "*") == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages(spark, [])).isEmpty()
