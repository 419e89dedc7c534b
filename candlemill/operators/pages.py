"""Extract symbols, indicator tables and product offers from downloaded web pages.

The ``find_`` functions parse each page in Python, once and in the task that read it, so no HTML is shuffled.
The other functions take the parsed elements and do all filtering, cleaning and joining natively in Spark.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from candlemill.functions.text import (
    parse_digits,
    halve_doubled,
    last_path_segment,
    text_after,
    url_host,
    url_origin,
)
from candlemill.kernels import markup
from candlemill.operators.bars import deduplicate_by_order
from candlemill.operators.joins import broadcast_or_salted_join
from candlemill.workspace import materialise

# CSS classes of the symbol table, and the URL substrings that precede a list name; both in priority order.
SYMBOL_TABLE_CLASSES = ("cwl-symbols", "W(100%)")
LIST_NAME_MARKERS = ("s/", "d/", "m/")
# A screener cell holds a checkbox labelled "Select ABC" and a link "ABC", for symbols of up to nine characters.
CHECKBOX_LABEL = "Select "
MAX_DOUBLED_SYMBOL_LENGTH = 18

# XPath selectors for the shop's product fields and search result links.
PRODUCT_XPATHS = {
    "title": ".//span[@id='productTitle']",
    "price": ".//span[@class='a-price-whole']",
    "stars": ".//i[@class='a-icon a-icon-star a-star-4-5']",
    "stars_label": ".//span[@class.a-icon-alt]",
    "reviews": ".//span[@id='acrCustomerReviewText']",
    "availability": ".//div[@id='availability']//span",
}
RESULT_LINKS_XPATH = ".//a[@class='a-link-normal s-no-outline']"
OFFER_FIELDS = ("title", "price", "rating", "reviews", "availability")

TABLES_TYPE = "array<struct<classes: array<string>, rows: array<array<struct<tag: string, text: string>>>>>"


def _parse_html(pages: DataFrame, reader: Callable, found_type: str) -> DataFrame:
    """Replace ``html`` with the parsed elements (``found``) and an error code (``fault``): no_html, breaks_off or null."""
    parse_batches = partial(
        markup.read_pages,
        reader=reader,
        found_type=to_arrow_type(DataType.fromDDL(found_type)),
    )
    return pages.mapInArrow(
        parse_batches,
        f"{pages.drop('html').schema.toDDL()}, found {found_type}, fault string",
    )


def find_tables(pages: DataFrame) -> DataFrame:
    """Parse pages for :func:`extract_symbols` or :func:`extract_table_rows`."""
    return _parse_html(pages, markup.tables, TABLES_TYPE)


def find_product_elements(pages: DataFrame) -> DataFrame:
    """Parse pages for :func:`extract_product_fields`."""
    found_type = f"struct<{', '.join(f'{name}: string' for name in PRODUCT_XPATHS)}>"
    return _parse_html(
        pages, partial(markup.first_texts, paths=PRODUCT_XPATHS), found_type
    )


def find_result_links(pages: DataFrame) -> DataFrame:
    """Parse pages for :func:`extract_result_links`."""
    return _parse_html(
        pages,
        partial(markup.attribute_values, path=RESULT_LINKS_XPATH, attribute="href"),
        "array<string>",
    )


def _data_cells(cells: Column) -> Column:
    return F.filter(cells, lambda cell: cell["tag"] == "td")


def extract_symbols(pages: DataFrame) -> DataFrame:
    """Extract symbols and their list names from watch-list and screener pages."""

    def find_table_by_class(css_class: str) -> Column:
        return F.get(
            F.filter(
                "found", lambda table: F.array_contains(table["classes"], css_class)
            ),
            0,
        )

    table = F.coalesce(*map(find_table_by_class, SYMBOL_TABLE_CLASSES))
    first_cells = F.array_compact(
        F.transform(table["rows"], lambda cells: F.get(_data_cells(cells), 0)["text"])
    )
    text = F.col("text")
    cleaned_text = halve_doubled(
        F.replace(text, F.lit(CHECKBOX_LABEL)), MAX_DOUBLED_SYMBOL_LENGTH
    )
    return (
        pages.withColumn("list_type", text_after(F.col("url"), *LIST_NAME_MARKERS))
        .select(
            "page_id",
            "page_kind",
            "list_type",
            F.posexplode(first_cells).alias("position", "text"),
        )
        .select(
            "page_id",
            (F.col("position") + 1).alias("row_no"),
            F.when(
                text != "",
                F.when(F.col("page_kind") == "screener", cleaned_text).otherwise(text),
            ).alias("symbol"),
            "list_type",
        )
    )


def extract_table_rows(pages: DataFrame) -> DataFrame:
    """Extract every row of every HTML table as an array of cell texts."""
    cell_texts = F.transform(
        "row", lambda cell: F.regexp_replace(cell["text"], r"(?U)\s+", " ")
    )
    return (
        pages.select(
            "page_id", "url", F.posexplode("found.rows").alias("table_no", "rows")
        )
        .select(
            "page_id", "url", "table_no", F.posexplode("rows").alias("row_no", "row")
        )
        .select(
            "page_id",
            "table_no",
            "row_no",
            last_path_segment(F.col("url")).alias("topic"),
            (F.array_size(_data_cells(F.col("row"))) == 0).alias("is_header"),
            cell_texts.alias("cells"),
        )
    )


def extract_product_fields(pages: DataFrame) -> DataFrame:
    """Extract the title, price, rating, reviews and availability from each product page.

    Missing text fields default to an empty string, except availability, which defaults to "Not Available".
    """
    elements, empty_string = F.col("found"), F.lit("")
    whole_price = elements["price"]
    # Outside Japan, the integer part of a price ends with a decimal separator.
    dollar_price = F.concat(F.lit("$"), F.left(whole_price, F.length(whole_price) - 1))
    price = F.coalesce(
        F.when(url_host(F.col("url")).contains("jp"), whole_price).otherwise(
            dollar_price
        ),
        empty_string,
    )
    return pages.select(
        "page_id",
        "url",
        F.coalesce(elements["title"], empty_string).alias("title"),
        price.alias("price"),
        parse_digits(price).alias("price_amount"),
        F.coalesce(elements["stars"], elements["stars_label"], empty_string).alias(
            "rating"
        ),
        F.coalesce(elements["reviews"], empty_string).alias("reviews"),
        F.coalesce(elements["availability"], F.lit("Not Available")).alias(
            "availability"
        ),
    )


def extract_result_links(search_pages: DataFrame) -> DataFrame:
    """Extract each search page's result links as absolute URLs, numbered from 1."""
    return search_pages.select(
        "page_id", "url", F.posexplode("found").alias("position", "target")
    ).select(
        "page_id",
        (F.col("position") + 1).alias("link_no"),
        F.col("url").alias("address"),
        F.concat(url_origin(F.col("url")), "target").alias("product_url"),
    )


def product_offers(links: DataFrame, products: DataFrame) -> DataFrame:
    """Join each link to its product's latest download, dropping rows with an empty title or leftover markup."""
    downloads = products.select(
        "page_id", F.col("url").alias("product_url"), *OFFER_FIELDS
    )
    latest = materialise(
        deduplicate_by_order(
            downloads, ["product_url"], [F.bitwise_not("page_id")]
        ).drop("page_id")
    )
    has_markup = reduce(
        or_, (F.col(name).contains("<") for name in ("address", *OFFER_FIELDS))
    )
    return (
        broadcast_or_salted_join(links, latest, ["product_url"], row_id="page_id")
        .where((F.col("title") != "") & ~has_markup)
        .select(*links.columns, *OFFER_FIELDS)
    )
