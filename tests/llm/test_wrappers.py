import html
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    assert_columns_preserved,
    generate_words,
    read_rows,
    count_rows,
    with_conflicting_columns,
)
from tests.made_up import create_df
from wakeline.llm import queries
from wakeline.llm.dom import parse_page
from wakeline.llm.layouts import Layout, align, build_layout
from wakeline.llm.wrappers import extract_main_text, induce_wrappers

# Synthetic site templates. `body` is the article, `other` is per-page non-article text, and `fixed` is static boilerplate.
SITE_TEMPLATES = {
    "semantic": """<header><h1>{fixed}</h1></header><nav>{fixed}</nav><main><article><header><h1>{title}</h1></header>
        {body}<div class="share-buttons">{fixed}</div><section id="comments"><p>{other}</p></section></article>
        <aside>{other}</aside></main><form><label>{fixed}</label></form><footer>{fixed}</footer>""",
    "named": """<div id="page"><div class="cookie-notice">{fixed}</div><div class="post"><h1>{title}</h1>
        <div class="entry">{body}<div class="advert">{other}</div></div></div>
        <div class="commentList"><p>{other}<p>{other}<p>{other}</div></div>""",
    "obscure": """<div class="xq"><p>{fixed}<p>{fixed} {fixed} {fixed}</div><div class="zk"><h1>{title}</h1>{body}
        <div class="vv">{fixed}</div></div><div class="pw"><a href="/a">{other}</a></div>""",
    "chatty": """<div class="aa"><h1>{title}</h1>{body}</div><div class="bb"><p>{fixed}</p>
        <div><p>{other} {other} {other} {other} {other}</p></div><div><p>{other} {other} {other} {other}</div></div>""",
    "bare": """<div><p>{fixed} {fixed} {fixed}</div><div><h2>{title}</h2>{body}</div><div><p>{fixed}</p></div>""",
    "table": """<table><tr><td colspan=2>{fixed}<tr><td><a href=/>{fixed}</a><td><h1>{title}</h1>{body}
        <tr><td>{fixed} {fixed}</table>""",
}


def create_pages_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "url string, html string"))


def run_extraction(spark, rows) -> dict[str, str]:
    pages = create_pages_df(spark, rows)
    return dict(
        extract_main_text(pages, induce_wrappers(pages)).select("url", "text").collect()
    )


def generate_site(name: str, n_pages: int) -> tuple[list[tuple], dict[str, str]]:
    """Return a synthetic site's (url, html) rows and the expected article text for each URL."""
    rng, pages, articles = random.Random(0), [], {}
    boilerplate = " ".join(generate_words(rng, 30))
    for page_id in range(n_pages):
        title, other, *paragraphs = (
            " ".join(generate_words(rng, n))
            for n in [4, 12] + [25] * rng.randrange(1, 6)
        )
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        url = f"http://{name}.example/{page_id}"
        pages.append(
            (
                url,
                SITE_TEMPLATES[name].format(
                    title=title, body=body, other=other, fixed=boilerplate
                ),
            )
        )
        articles[url] = "\n\n".join([title, *paragraphs])
    return pages, articles


def brute_force_max_matching(
    left: Layout, left_nodes: list[int], right: Layout, right_nodes: list[int]
) -> int:
    if not left_nodes or not right_nodes:
        return 0
    (a, *left_rest), (b, *right_rest) = left_nodes, right_nodes
    candidates = [
        brute_force_max_matching(left, left_rest, right, right_nodes),
        brute_force_max_matching(left, left_nodes, right, right_rest),
    ]
    if left.labels[a] == right.labels[b]:
        subtree_matches = brute_force_max_matching(
            left, left.children[a], right, right.children[b]
        )
        candidates.append(
            1
            + subtree_matches
            + brute_force_max_matching(left, left_rest, right, right_rest)
        )
    return max(candidates)


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t word<br>here<p>next", ["a bold word here", "next"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x4E2D; &copy 1 < 2",
            ["<p> &amp; é中 © 1 < 2"],
        ),
        (
            '<script>a="</p>";</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<div>before<p>in</p>after</div></span></div>tail",
            ["before", "in", "after", "tail"],
        ),
        ('<div hidden><p>no</div><p>a<span style="display: none">no</span>b', ["ab"]),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>",
            list("abcde"),
        ),
        ("<p>cut off<script>var a", ["cut off"]),
    ],
)
def test_parses_malformed_markup_into_blocks(markup, blocks):
    assert [block.text for block in parse_page(markup).blocks] == blocks


@settings(deadline=None)
@given(
    *[
        st.lists(
            st.sampled_from(
                ["<div>", "</div>", "<section>", "</section>", "<p>", "<li>"]
            ),
            max_size=12,
        )
    ]
    * 2
)
def test_tree_matching_is_maximum_and_preserves_ancestry_and_order(
    left_tags, right_tags
):
    left, right = (
        build_layout(parse_page("".join(tags)))[0] for tags in (left_tags, right_tags)
    )
    matched = align(left, right)
    assert len(matched) == brute_force_max_matching(left, [0], right, [0])
    assert [matched[node] for node in sorted(matched)] == sorted(set(matched.values()))
    for a, b in matched.items():
        assert (
            left.labels[a] == right.labels[b]
            and matched.get(left.parents[a], -1) == right.parents[b]
        )


@pytest.fixture(scope="module")
def all_sites(spark):
    return run_extraction(
        spark, [page for name in SITE_TEMPLATES for page in generate_site(name, 12)[0]]
    )


@pytest.mark.parametrize("name", SITE_TEMPLATES)
def test_extracts_article_from_each_site_template(all_sites, name):
    articles = generate_site(name, 12)[1]
    assert {url: all_sites[url] for url in articles} == articles


def test_extracts_article_from_single_or_duplicated_page(spark):
    (single_page, single_article), (duplicated_page, duplicated_article) = (
        generate_site("semantic", 1),
        generate_site("named", 1),
    )
    assert (
        run_extraction(spark, single_page + duplicated_page * 20)
        == single_article | duplicated_article
    )


def test_main_texts_query_returns_article_element_text(spark, large_dir):
    expected = Counter()
    for page_id, url, markup in read_rows(large_dir, "pages", "page_id", "url", "html"):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    result_df = queries.main_texts(spark, large_dir)
    assert result_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert count_rows(result_df) == expected


def test_extracts_text_from_edge_case_pages(spark, either_join):
    paragraphs = [f"paragraph {n}" for n in range(30_000)]
    expected = {
        None: "",
        "": "",
        "<nav>menu</nav>": "",
        "plain  text": "plain text",
        "<div>" * 5000 + "deep": "deep",
        "<article><p>" + "<p>".join(paragraphs): "\n\n".join(paragraphs),
    }
    rows = [
        (url, markup)
        for url in ("http://a.example/", "http://a.example/", "no host", None)
        for markup in expected
    ]
    pages = create_pages_df(spark, rows)
    result_df = extract_main_text(
        pages.withColumn("text", pages.url), induce_wrappers(pages)
    )
    assert count_rows(result_df, "url", "text") == Counter(
        (url, expected[markup]) for url, markup in rows
    )
    assert_columns_preserved(result_df, pages)
