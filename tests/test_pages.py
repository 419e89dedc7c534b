"""Tests for scraping, using synthetic pages with deliberately unusual or malformed HTML."""

from __future__ import annotations

import re
import time
from html import unescape

import pytest

from candlemill.kernels import markup
from candlemill.plans import scraping
from candlemill.sources.tables import read_table
from tests.compare import assert_same_rows, read_csv_rows
from tests.made_up import REFERENCE_TIMESTAMP, append_rows

DECOY_HTML = (
    '<!-- <table class="cwl-symbols"><tr><td>OLD</td></tr></table> -->'
    """<script>let s = '<span id="productTitle">x</span><a class="a-link-normal s-no-outline" href="/x">'</script>"""
)


def write_web_pages(data_dir, *pages):
    return append_rows(
        data_dir,
        "web_pages",
        [
            (page_id, kind, url, REFERENCE_TIMESTAMP, html)
            for page_id, (kind, url, html) in enumerate(pages)
        ],
    )


def test_symbols_are_extracted_from_preferred_table(spark, tmp_path, workspace):
    watchlist_html = (
        f"{DECOY_HTML}<table class='W(100%)'><tr><td>NO</td></tr></table>"
        '<TABLE class="wide cwl-symbols"><tr><th>Symbol</th></tr>'
        "<tr><th>1</th><TD> <a>A&amp;B</a>\n</TD><td>x</td></tr>"
        "<tr><td></td></tr><tr><td>ABAB<td>unclosed<tr><td>ABAB</TABLE>"
    )
    cells = ["<span>Select XY</span><a>XY</a>", "ODD", "Select " + "ABCDEFGHIJ" * 2]
    screener_html = "<table class=W(100%)>" + "".join(
        f"<tr><td>{cell}</td></tr>" for cell in cells
    )
    data_dir = write_web_pages(
        tmp_path,
        ("watchlist", "https://q.example/lists/tech", watchlist_html),
        ("screener", "https://q.example/saved/top", screener_html),
        (
            "watchlist",
            "https://q.example/",
            '<table class="cwl-symbols-old"><tr><td>NO</td></tr></table>',
        ),
        ("watchlist", "https://q.example/", None),
        (
            "screener",
            "https://q.example/",
            "<![what <td>&#99999999999999999999; </table></b><",
        ),
    )
    expected = [
        *(
            (0, row_no, symbol, "tech")
            for row_no, symbol in enumerate(["A&B", None, "ABAB", "ABAB"], start=1)
        ),
        *(
            (1, row_no, symbol, "top")
            for row_no, symbol in enumerate(["XY", "ODD", "ABCDEFGHIJ" * 2], start=1)
        ),
    ]
    assert_same_rows(scraping.watchlist_scrape(spark, data_dir, workspace), expected)
    assert len(read_csv_rows(workspace.path("watch_lists"), ["Symbol", "Type"])) == len(
        expected
    )


def test_rows_are_assigned_to_innermost_table(spark, tmp_path, workspace):
    html = (
        f"{DECOY_HTML}<table><thead><tr><th>Pa&iacute;s</th><th> </th></tr></thead>"
        "<tr><td colspan=2>a&nbsp;\n b<script>1<2</script> <table><tr><td>&lt;0.1</td></tr></table></td></tr>"
        "<tr></tr></table><table></table><table><tr><th>x</th><td><b>1</b>,5<br>0</td></tr></table>"
    )
    expected = [
        (0, 0, 0, "gdp", True, ["País", ""]),
        (0, 0, 1, "gdp", False, ["a b <0.1"]),
        (0, 0, 2, "gdp", True, []),
        (0, 1, 0, "gdp", False, ["<0.1"]),
        (0, 3, 0, "gdp", False, ["x", "1,50"]),
    ]
    data_dir = write_web_pages(
        tmp_path,
        ("indicator", "https://e.example/by/gdp", html),
        ("indicator", "u", None),
    )
    assert_same_rows(scraping.html_tables_extract(spark, data_dir, workspace), expected)
    csv_rows = read_csv_rows(
        workspace.path("indicator_tables"),
        "page_id table_no row_no topic is_header cells".split(),
    )
    assert (
        len(csv_rows) == 5
        and ["0", "3", "0", "gdp", "false", '["x","1,50"]'] in csv_rows
    )


def test_product_fields_are_extracted_with_fallbacks(spark, tmp_path):
    complete_html = (
        f"{DECOY_HTML}<span id='productTitle'> A <b>&quot;B&quot;</b> </span><span class='x a-price-whole'>9.</span>"
        '<span class="a-price-whole">1,299<span>.</span></span><span class="a-icon-alt">3</span>'
        '<i class="a-icon a-icon-star a-star-4-5">4.5</i><span id="acrCustomerReviewText">7 votes</span>'
        '<div id="availability"><div></div><span> Ready </span></div>'
    )
    sparse_html = (
        "<p>filler" * 5000
        + '<span class="a-price-whole">2,000</span><span class="x a-icon-alt">3</span>'
        + '<div id="availability"></div><span>outside</span>'
    )
    data_dir = write_web_pages(
        tmp_path,
        ("product", "https://shop.example/jp", complete_html),
        ("product", "https://shop-jp.example/a b", sparse_html),
        ("product", "https://shop.example/", None),
    )
    expected = [
        ('A "B"', "$1,299", 1299, "4.5", "7 votes", "Ready"),
        ("", "2,000", 2000, "3", "", "Not Available"),
        ("", "", None, "", "", "Not Available"),
    ]
    assert_same_rows(
        scraping.product_page_fields(spark, data_dir).drop("page_id", "url"), expected
    )


def test_search_links_resolve_to_latest_product_page(spark, tmp_path, workspace):
    base_url = "https://shop.example"
    href_attrs = [
        'href="/never"',
        'href="/a?x=1&amp;y=2"',
        "",
        "href=/markup",
        "href=/gone",
        'href="/a?x=1&amp;y=2"',
    ]
    search_html = (
        DECOY_HTML
        + '<a class="a-link-normal" href="/a">'
        + "".join(
            f'<A {href_attr} class="a-link-normal s-no-outline"></A>'
            for href_attr in href_attrs
        )
    )
    titles = [
        ("/a?x=1&y=2", "old"),
        ("/a?x=1&y=2", "new"),
        ("/markup", "&lt;b"),
        ("/gone", "was here"),
        ("/gone", ""),
    ]
    data_dir = write_web_pages(
        tmp_path,
        ("search", f"{base_url}/s?k=a b", search_html),
        *(
            ("product", base_url + path, f'<span id="productTitle">{title}</span>')
            for path, title in titles
        ),
    )
    offers_df = scraping.product_offers_scrape(spark, data_dir, workspace)
    url = f"{base_url}/a?x=1&y=2"
    assert_same_rows(
        offers_df.select("link_no", "product_url", "title"),
        [(link_no, url, "new") for link_no in (2, 6)],
    )
    csv_rows = read_csv_rows(workspace.path("product_offers"), offers_df.columns)
    assert_same_rows(csv_rows, [map(str, offer) for offer in offers_df.collect()])


@pytest.mark.parametrize(
    "flaw",
    ["<![ if ]><![foo[ x ]]><!><?x></ ><!-->", f"<p>&#{'9' * 5000};</p>"],
    ids=["<!", "&"],
)
def test_scraping_recovers_from_malformed_html_and_reports_faulty_pages(
    spark, tmp_path, workspace, flaw
):
    table_html = f'<table class="cwl-symbols"><tr><td>A</td></tr>{flaw}<tr><td>B</td></tr></table>'
    data_dir = write_web_pages(
        tmp_path,
        ("watchlist", "u", table_html),
        ("indicator", "u", f"{table_html}<!-- cut off <table><tr>"),
        (
            "search",
            "https://shop.example/s",
            f'{flaw}<a title="1>0" class="a-link-normal s-no-outline" href="/p">',
        ),
        (
            "product",
            "https://shop.example/p",
            f'<script src="x"/>{flaw}<span id="productTitle">a > b</span>',
        ),
        ("indicator", "v", None),
    )
    assert_same_rows(
        scraping.watchlist_scrape(spark, data_dir).select("symbol"), ["A", "B"]
    )
    assert_same_rows(
        scraping.html_tables_extract(spark, data_dir, workspace).select("cells"),
        [(["A"],), (["B"],)],
    )
    assert scraping.product_page_fields(spark, data_dir).first().title == "a > b"
    assert scraping.product_offers_scrape(spark, data_dir).first().title == "a > b"
    faulty_pages = read_csv_rows(
        workspace.path("reports", "faulty_pages"),
        ["page_id", "page_kind", "url", "fault"],
    )
    assert sorted(faulty_pages) == [
        ["1", "indicator", "u", "breaks_off"],
        ["4", "indicator", "v", "no_html"],
    ]


@pytest.mark.parametrize(
    "piece",
    ["<p>x</b>", "x</b>", "<!--", "<a ", '<a b="', "<script>", "<", "<td>", "&"],
)
def test_large_pathological_page_parses_within_time_limit(piece):
    start_time = time.process_time()
    markup.tables(markup.parse_html(piece * (1_000_000 // len(piece)))[0])
    assert time.process_time() - start_time < 10


def extract_elements(tag: str, html: str | None, attribute: str = "") -> list[str]:
    """Return the inner HTML of matching elements. A regex is sufficient for the well-formed sample pages."""
    visible_html = re.sub(r"(?is)<!--.*?-->|<script.*?</script>", "", html or "")
    return re.findall(
        rf"(?is)<{tag}\b[^>]*?{attribute}[^>]*>(.*?)</{tag}>", visible_html
    )


def text_of(contents: list[str], default: str = "") -> str:
    return unescape(re.sub("<[^>]*>", "", contents[0])).strip() if contents else default


def test_scraped_sample_pages_match_regex_reference(spark, larger_sample_dir):
    products, rows, symbols = [], [], []
    for page_id, kind, _, _, html in read_table(
        spark, larger_sample_dir, "web_pages"
    ).collect():
        if kind == "product":
            availability = extract_elements(
                "span", "".join(extract_elements("div", html, "id=.availability"))
            )
            rating = extract_elements("i", html, "a-star-4-5") or extract_elements(
                "span", html, "a-icon-alt"
            )
            digits = re.sub(
                r"\D", "", text_of(extract_elements("span", html, "a-price-whole"))
            )
            title = text_of(extract_elements("span", html, "productTitle"))
            amount = int(digits) if digits else None
            products.append(
                (
                    page_id,
                    title,
                    amount,
                    text_of(rating),
                    text_of(availability, "Not Available"),
                )
            )
        elif kind == "indicator":
            for table_no, table in enumerate(extract_elements("table", html)):
                for row_no, row in enumerate(extract_elements("tr", table)):
                    cells = [
                        " ".join(text_of([cell]).split())
                        for cell in extract_elements("t[dh]", row)
                    ]
                    rows.append((page_id, table_no, row_no, cells))
        elif kind in ("watchlist", "screener"):
            tables = (
                extract_elements("table", html, "cwl-symbols(?!-)")
                or extract_elements("table", html, r"W\(100%\)")
                or [""]
            )
            cells = filter(
                None,
                (
                    extract_elements("td", row)
                    for row in extract_elements("tr", tables[0])
                ),
            )
            for row_no, text in enumerate(map(text_of, cells), start=1):
                if kind == "screener":
                    text = text.replace("Select ", "")
                    text = (
                        text[: len(text) // 2] if len(text) in range(2, 19, 2) else text
                    )
                symbols.append((page_id, row_no, text or None))

    assert products and rows and symbols
    assert_same_rows(
        scraping.product_page_fields(spark, larger_sample_dir).drop(
            "url", "price", "reviews"
        ),
        products,
    )
    assert_same_rows(
        scraping.html_tables_extract(spark, larger_sample_dir).drop(
            "topic", "is_header"
        ),
        rows,
    )
    assert_same_rows(
        scraping.watchlist_scrape(spark, larger_sample_dir).drop("list_type"), symbols
    )
