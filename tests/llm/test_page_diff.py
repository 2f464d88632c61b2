"""Tests that text extraction preserves articles and removes boilerplate. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sendtally.llm.html_lines import extract_page_lines
from sendtally.llm.page_diff import longest_common_subsequence, extract_main_text
from sendtally.schemas import LONG, STRING, record
from tests.llm.corpus import (
    LONG_TEXT,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_tuples

PAGES = record(page_id=LONG, url=STRING, html=STRING)


def run_extraction(spark, pages, **options):
    pages_df = make_dataframe(
        spark, PAGES, [dict(zip(PAGES.names, page)) for page in pages]
    )
    return collect_sorted_tuples(
        extract_main_text(with_conflicting_columns(pages_df), **options),
        "page_id",
        "text",
    )


def make_plain_page(*lines):
    """Wrap each line in a div, with no semantic markup to identify the article."""
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a &amp;lt;\n <b>b</b>c&nbsp;&#x1F642;<br>d<p>1 < 2",
            ["a &lt; bc 🙂", "d", "1 < 2"],
        ),
        (
            '<TITLE>t</TITLE><script>"</p>"</script><!-- <p>c --><p title="a>b">x<style>p',
            ["x"],
        ),
        (
            "<nav>n</nav>teaser<article><h1>T</h1><p><b>a<br></article><p>after",
            ["T", "a"],
        ),
        (
            "<article><header><h1>T</h1>by me</header>a<div class='top-ad'>x</div>b",
            ["T", "a", "b"],
        ),
        (
            "<article>a<section id=comments><article>x</article></section><form>y</form>",
            ["a"],
        ),
        (
            "<p>out<main class='has-sidebar'><p>in <a>link</a><p><a>menu</a> | <a>x</a>",
            ["in link"],
        ),
        ("<ul><li hidden>x<li>a</ul></div><p class=notice>y<p>b<aside>z", ["a", "b"]),
        (
            "<form><div id=header><h1>x</h1></div><main><p class=post-header>y<p>a",
            ["a"],
        ),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65; &#233;", ["\ufffd A é"]),
        ("<div>" * 50_000 + "deep" + "</i><a " * 50_000, ["deep"]),
    ],
    ids="text hidden article header comments main unclosed wrapped digits deep".split(),
)
def test_parses_html_leniently(html, lines):
    assert extract_page_lines(html).lines == lines


@settings(max_examples=300, derandomize=True, database=None)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_line in left:
        prev_lengths, lengths = lengths, [0]
        for i, right_line in enumerate(right):
            lengths.append(
                prev_lengths[i] + 1
                if left_line == right_line
                else max(prev_lengths[i + 1], lengths[i])
            )
    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert len(indices) == lengths[-1] and indices == sorted(set(indices))
    assert all(left[i] in right_iter for i in indices)


@pytest.mark.parametrize("tile_pages", [2, 500])
def test_removes_boilerplate_per_site_section(spark, tile_pages):
    pages, expected = [], []
    for page_id in range(40):
        section = ["news", "shop"][page_id % 2]
        # The motto also appears inside one article, where the alignment should preserve it.
        article = [
            generate_text(page_id, 9),
            *["Our motto"] * (page_id == 7),
            generate_text(-page_id - 1, 9),
        ]
        html = make_plain_page("Our motto", f"All about {section}", *article, "Imprint")
        pages.append(
            (page_id, f"https://Example.org:{page_id}/{section}/{page_id}#top", html)
        )
        expected.append((page_id, "\n".join(article)))
    pages.append(
        (40, "http://other.example/news/1", make_plain_page("Our motto", "Imprint"))
    )
    assert run_extraction(spark, pages, tile_pages=tile_pages) == [
        *expected,
        (40, "Our motto\nImprint"),
    ]


def test_removes_article_lines_only_if_shared_by_all_neighbours(spark):
    articles = [
        [generate_text(page_id), *["Often quoted"] * (page_id % 3 > 0)]
        for page_id in range(12)
    ]
    pages = [
        (
            page_id,
            f"example.org/{page_id:02}",
            f"<article>{make_plain_page(*lines, 'Follow us')}</article>",
        )
        for page_id, lines in enumerate(articles)
    ]
    assert run_extraction(spark, pages) == list(enumerate(map("\n".join, articles)))


def test_preserves_text_of_duplicates_revisions_and_edge_case_rows(spark):
    mirrored_html = make_plain_page("Menu", generate_text(1))
    cases = [
        *[
            (1, f"http://a.example/{n % 5}", mirrored_html, generate_text(1))
            for n in range(10)
        ],
        (1, "http://a.example/0", make_plain_page("Menu", LONG_TEXT), LONG_TEXT),
        *[
            (
                2,
                "http://b.example/",
                make_plain_page(generate_text(2), n),
                f"{generate_text(2)}\n{n}",
            )
            for n in range(2)
        ],
        (None, None, mirrored_html, f"Menu\n{generate_text(1)}"),
        (3, "", make_plain_page("Menu", "x"), "Menu\nx"),
        (4, "http://c.example/", None, ""),
        (5, "http://c.example/", "", ""),
    ]
    assert run_extraction(spark, cases) == sort_rows(
        (case[0], case[3]) for case in cases
    )
