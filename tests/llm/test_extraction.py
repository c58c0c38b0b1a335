import functools
import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.extraction import extract_main_text
from footfall.llm.html_lines import FURNITURE, lcs_indices, extract_lines
from tests.llm.support import (
    TABLE_SCHEMAS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def make_unstructured_page(section: str, *paragraphs: str) -> str:
    """Build a synthetic page whose markup does not distinguish boilerplate from content."""
    lines = [
        f"Welcome to {section}",
        "Sign in to see more",
        *paragraphs,
        f"More from {section}",
        "All rights reserved",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_query_extracts_article_text(spark, corpus_data):
    expected = []
    for page in read_table_rows(corpus_data, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(queries.main_text(spark, corpus_data)) == sorted(
        expected
    )


def test_page_diff_removes_boilerplate_per_section(spark):
    articles = {
        (section, n): [generate_text(seed + n, 30), generate_text(seed - n, 20)]
        for seed, section in [(100, "news"), (200, "shop")]
        for n in range(1, 30)
    }
    articles["news", 100] = articles["news", 10]
    pages = [
        (
            page_id,
            f"https://Site.example/{section}/{n}",
            make_unstructured_page(section, *paragraphs),
        )
        for page_id, ((section, n), paragraphs) in enumerate(articles.items())
    ]
    result_df = extract_main_text(create_df(spark, TABLE_SCHEMAS["pages"], pages))
    assert collect_sorted_rows(result_df, "page_id", "text") == list(
        enumerate(map("\n\n".join, articles.values()))
    )


def test_handles_edge_case_rows(spark):
    paragraphs = [f"paragraph {n}" for n in range(20_000)]
    pages = [
        (None, "http://a.example/1", make_unstructured_page("a", "one " * 9)),
        (1, "http://a.example/2#top", make_unstructured_page("a", *paragraphs)),
        (1, "http://a.example/2#top", make_unstructured_page("a", *paragraphs)),
        (2, "http://alone.example/", "<nav>menu</nav><p>All rights reserved"),
        (3, None, "<p>outside<main>no&nbsp;host 😀</main>"),
        (4, "not a url", ""),
        (5, "http://b.example/", None),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(
            create_df(spark, TABLE_SCHEMAS["pages"], pages), "text", "host", "n_chars"
        )
    )
    texts = [
        ("one " * 9).strip(),
        "\n\n".join(paragraphs),
        "\n\n".join(paragraphs),
        "All rights reserved",
        "no host 😀",
        "",
        "",
    ]
    expected = [(page[0], text, len(text), "mine") for page, text in zip(pages, texts)]
    assert (
        collect_sorted_rows(result_df, "page_id", "text", "n_chars", "host") == expected
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            '<title>t</title><script>x = "</p>"</script><STYLE>p {}</STYLE>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<p><b>un</b>closed<br>line<p>1 < 2 &amp;lt; &#x33; &copy</p>",
            ["unclosed line", "1 < 2 &lt; 3 ©"],
        ),
        ('<p title="a > b">quoted</p><p class=ad>buy<p>after', ["quoted", "after"]),
        (
            "<header>site</header><article><header><h1>Title</h1></header>body<footer>x</footer>",
            ["Title", "body"],
        ),
        (
            '<div class="has-sidebar">a <button>like</button>b<div id="Comments"><article>c</div>d',
            ["a b", "d"],
        ),
        (
            '<ul><li><a href="/">Home</a> | <li class="share">x<li>see <a href="/">this</a></ul>',
            ["see this"],
        ),
        (
            '<p hidden>a<p style="display: none">b<p class="overflow-hidden">c<form>d</form><script>e',
            ["c"],
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + "<a" * 50_000, ["deep"]),
        (f"a&#{'1' * 5000};b", ["a\ufffdb"]),
    ],
    ids=range(9),
)
def test_extract_lines(page, expected):
    assert [
        line.text for line in extract_lines(page) if line.zone != FURNITURE
    ] == expected


@given(
    st.lists(st.integers(0, 4), max_size=25), st.lists(st.integers(0, 4), max_size=25)
)
def test_lcs_indices_returns_longest_common_subsequence(left, right):
    @functools.cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    indices = lcs_indices(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


def test_empty_table(spark, empty_corpus):
    assert queries.main_text(spark, empty_corpus).collect() == []
