"""Tests for main text extraction. All pages in this module are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortline.llm import queries
from cohortline.llm.alignment import lcs_indices
from cohortline.llm.article import extract_article_text
from cohortline.llm.markup import Page
from cohortline.llm.page_diff import extract_main_text
from tests.helpers import make_df, collect_sorted
from tests.llm import corpora
from tests.llm.corpora import PAGES_SCHEMA, collect_by_id, generate_text

# The {own} placeholder is page-specific text that is not part of the article.
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><main><article><header>{headline}</header>
        {body}<div class="share-bar">{own}</div><div>Was this helpful?</div><aside>{own}</aside></article>
        <section id=comments><article><p>{own}</article></section></main><form><label>{own}</label></form>""",
    "named": """<div class="page has-sidebar"><div id="cookieNotice">{own}</div><div class="post">
        <div class=post-header>{headline}</div>{body}</div>
        <div class=ad-slot>{own}</div><div class="comment"><p>{own}</div></div><div class=x>All rights kept</div>""",
    "unnamed": """<div class=a>Welcome<br>We use cookies</div><div class=b><div class=c>{headline}{body}
        <div class=d>Print this</div><p>Tell a friend</div><div class=e><p>{own}</p></div></div>
        <div class=f>Imprint</div>""",
    "flat": """<p>Welcome<p>Menu</p>{headline}{body}<ul><li><a href="/next">{own}</a></ul><p>Imprint""",
    "table": """<form><table><tr><td>Welcome<td>{headline}{body}<tr><td>Imprint</table></form>""",
}
TAG_SOUP_FRAGMENTS = '<p> </p> <div> </div> <li> <td> <b> </b> <h1> <nav> <article> <svg> x < " ='.split()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 5)))
def test_lcs_indices_returns_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_value in left:
        prev_lengths, lengths = lengths, [0]
        for i, right_value in enumerate(right):
            lengths.append(
                prev_lengths[i] + 1
                if left_value == right_value
                else max(prev_lengths[i + 1], lengths[-1])
            )
    indices = sorted(lcs_indices(left, right))
    right_iter = iter(right)
    assert len(indices) == lengths[-1] and all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize(
    ("source", "lines"),
    [
        (
            "<p> a\n <b>b</b>c&nbsp;&amp;lt; &#x1F600;<br>d<P><b>e<p>f",
            ["a bc &lt; 😀", "d", "e", "f"],
        ),
        (
            '<title>t</title><script>"</p>"</SCRIPT ><style>p{}</style><!-- <p>x -->a<svg><text>s</text></svg>',
            ["a"],
        ),
        (
            '<a title="1 > 0">a</a> < b </i></div><svg/>c<!-- never closed',
            ["a < b", "c"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><select><option>x</select><p",
            ["a", "b", "c", "d"],
        ),
        (f"&#{'9' * 5_000};", ["\ufffd"]),
    ],
    ids=["text", "invisible", "broken", "lists", "huge reference"],
)
def test_parses_html_into_text_lines(source, lines):
    assert [line.text for line in Page(source).lines] == lines


@settings(deadline=None)
@given(st.lists(st.sampled_from(TAG_SOUP_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_article_text(Page("".join(fragments)), {0, 1}, {0})
    assert text == "\n".join(line.strip() for line in text.split("\n") if line)


def test_extracts_exact_article_text_for_all_layouts(spark):
    rows, expected = [], {}
    for page_id, (name, layout) in enumerate(list(LAYOUTS.items()) * 4):
        lines = [
            generate_text(page_id, 4),
            generate_text(-page_id - 1, 40),
            generate_text(page_id + 100, 25),
        ]
        body = "".join(f"<p>{line}</p>" for line in lines[1:])
        source = layout.format(
            headline=f"<h1>{lines[0]}</h1>",
            body=body,
            own=generate_text(page_id + 200, 9),
        )
        rows.append(
            (
                page_id,
                f"https://{name}.example/{page_id}",
                f"<title>{lines[0]} | Site</title>{source}",
            )
        )
        expected[page_id] = "\n".join(lines)
    assert (
        dict(
            collect_sorted(
                extract_main_text(make_df(spark, PAGES_SCHEMA, rows).repartition(3)),
                "page_id",
                "text",
            )
        )
        == expected
    )


def test_pairs_pages_by_nearest_url_path_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (
            page_id,
            f"http://a.example/{page_id // 2:02}/{page_id % 2}",
            f"<p>menu {page_id // 2}<p>text {page_id}<p>end",
        )
        for page_id in range(60)
    ]
    actual = collect_sorted(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows)),
        "page_id",
        "text",
        "partner_id",
        "n_shared_lines",
    )
    assert actual == [
        (page_id, f"text {page_id}", page_id ^ 1, 2) for page_id in range(60)
    ]


def test_preserves_article_text_for_near_duplicates_and_shared_paragraphs(spark):
    shared_text = generate_text(0, 80)
    pages = {
        "a.example/1": ("<title>One</title><p>menu<p>other", "other"),
        "a.example/21": (f"<title>Two</title><p>menu<p>{shared_text}", shared_text),
        "a.example/22": (
            f"<title>Two</title><p>menu<p>{shared_text}<p>update",
            f"{shared_text}\nupdate",
        ),
        "a.example/3": ("<p>menu<p>last", "last"),
        "b.example/1": (
            f"<article><p>first<p>{shared_text}</article>",
            f"first\n{shared_text}",
        ),
        "b.example/2": (
            f"<article><p>second<p>{shared_text}</article>",
            f"second\n{shared_text}",
        ),
    }
    rows = [
        (page_id, url, source)
        for page_id, (url, (source, _)) in enumerate(pages.items())
    ]
    actual = collect_sorted(
        extract_main_text(make_df(spark, PAGES_SCHEMA, rows)), "url", "text"
    )
    assert actual == [(url, text) for url, (_, text) in pages.items()]


def test_handles_edge_case_rows(spark):
    lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (0, "a.example/0", None),
        (1, "a.example/1", ""),
        (2, None, "<nav>x</nav>no url"),
        (3, "", "no host"),
    ]
    rows += [(4, "a.example/4", "<p>menu<p>twice")] * 2 + [
        (None, "a.example/5", "<div>".join(["menu", *lines]))
    ]
    pages_df = corpora.with_conflicting_columns(make_df(spark, PAGES_SCHEMA, rows))
    expected = [
        (None, "\n".join(lines)),
        (0, ""),
        (1, ""),
        (2, "no url"),
        (3, "no host"),
        (4, "twice"),
        (4, "twice"),
    ]
    assert collect_sorted(extract_main_text(pages_df), "page_id", "text") == expected
    assert collect_sorted(extract_main_text(pages_df.limit(0))) == []


def test_main_text_query_extracts_article_from_each_sample_page(spark, sample):
    results = collect_by_id(queries.page_main_text(spark, sample))
    for page_id, url, source in corpora.read_sample_rows(sample, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert results[page_id][1:4] == (url, text, len(text))
