from collections import Counter
from urllib.parse import urlsplit

from tests.llm.made_up import (
    assert_columns_preserved,
    edge_case_documents,
    read_rows,
    count_rows,
    with_conflicting_columns,
)
from tests.made_up import create_df
from wakeline.llm import queries
from wakeline.llm.boilerplate import find_boilerplate_lines, drop_boilerplate
from wakeline.llm.corpus import extract_host
from wakeline.llm.dom import parse_page


def create_pages_df(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "url string, text string"))


def reference_drop_boilerplate(
    rows: list[tuple], ratio: float = 0.1, min_pages: int = 5
) -> Counter:
    pages = [
        (urlsplit(url or "").hostname, (text or "").split("\n")) for url, text in rows
    ]
    page_counts = Counter(host for host, _ in pages)
    line_counts = Counter(
        (host, line)
        for host, lines in pages
        if host
        for line in set(map(str.strip, lines)) - {""}
    )
    boilerplate = {
        key
        for key, count in line_counts.items()
        if count >= min_pages and count / page_counts[key[0]] > ratio
    }
    cleaned_texts = (
        "\n".join(line for line in lines if (host, line.strip()) not in boilerplate)
        for host, lines in pages
    )
    return Counter(
        (url, text and cleaned) for (url, text), cleaned in zip(rows, cleaned_texts)
    )


def test_drops_lines_only_above_per_host_ratio(spark):
    large_host_rows = [
        (
            "http://large.example/",
            "menu\n" * (n < 6) + "half\nhalf\n" * (n < 5) + f"own {n}",
        )
        for n in range(10)
    ]
    small_host_rows = [
        ("http://small.example/", f" half\r\n\nown {n}") for n in range(2)
    ]
    pages_df = create_pages_df(
        spark, [*large_host_rows, *small_host_rows, ("http://single.example/", "menu")]
    )
    boilerplate_df = find_boilerplate_lines(pages_df, ratio=0.5, min_pages=2)
    assert count_rows(boilerplate_df, "host", "pages", "share") == {
        ("large.example", 6, 0.6): 1,
        ("small.example", 2, 1.0): 1,
    }
    cleaned = count_rows(
        drop_boilerplate(pages_df, boilerplate_df), "text", "n_lines", "n_dropped"
    )
    assert {
        ("half\nhalf\nown 0", 4, 1),
        ("own 5", 2, 1),
        ("\nown 1", 3, 1),
        ("menu", 1, 0),
    } <= cleaned.keys()


def test_extract_host_lowercases_and_strips_userinfo_and_port(spark):
    urls = [
        "HTTPS://Me:x@A.Example:80/p?q=//b",
        "//a.example#f",
        "http://[::1]:8/",
        "no host",
        "",
        None,
    ]
    hosts = (
        create_df(spark, [(url,) for url in urls], "url string")
        .select(extract_host("url"))
        .collect()
    )
    assert [row[0] for row in hosts] == [
        "a.example",
        "a.example",
        "[::1]",
        None,
        None,
        None,
    ]


def test_query_matches_reference_implementation(spark, large_dir):
    pages = read_rows(large_dir, "pages", "url", "html")
    rows = [
        (url, "\n".join(block.text for block in parse_page(html).blocks))
        for url, html in pages
    ]
    cleaned = count_rows(
        queries.pages_without_boilerplate(spark, large_dir), "url", "text"
    )
    assert cleaned == reference_drop_boilerplate(rows) != Counter(rows)

    # These hosts rotate dozens of menus and notices, so a lower ratio is needed to clean most of their pages.
    pages_df = create_pages_df(spark, rows)
    cleaned = count_rows(
        drop_boilerplate(
            pages_df, find_boilerplate_lines(pages_df, ratio=0.01, min_pages=2)
        ),
        "url",
        "text",
    )
    assert cleaned == reference_drop_boilerplate(rows, ratio=0.01, min_pages=2)


def test_handles_edge_case_rows_on_skewed_host(spark, either_join):
    texts = [text for _, text in edge_case_documents()] + [
        f"menü\npage {n}" for n in range(60)
    ]
    rows = [
        (url, text)
        for url in ("http://hot.example/", None, "no host")
        for text in texts
    ]
    pages_df = create_pages_df(spark, rows)
    cleaned_df = drop_boilerplate(pages_df, find_boilerplate_lines(pages_df))
    assert (
        count_rows(cleaned_df, "url", "text")
        == reference_drop_boilerplate(rows)
        != Counter(rows)
    )
    assert_columns_preserved(cleaned_df, pages_df)
