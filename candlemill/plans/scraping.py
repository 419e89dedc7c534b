"""Jobs that parse downloaded web pages into tables.

Malformed pages never fail a job. Pages with missing or truncated HTML are listed under ``reports/faulty_pages``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import pages
from candlemill.session import run_concurrently
from candlemill.sources.files import write_csv
from candlemill.sources.tables import read_table, repartition_small_scan
from candlemill.workspace import Workspace, materialise

# Maps each page group to its page kinds and parser.
PAGE_GROUPS = {
    "lists": (("watchlist", "screener"), pages.find_tables),
    "indicators": (("indicator",), pages.find_tables),
    "searches": (("search",), pages.find_result_links),
    "products": (("product",), pages.find_product_elements),
}


def _parse_page_group(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """Parse a group of pages and materialise the result, so that each page is parsed only once."""
    page_kinds, parse_pages = PAGE_GROUPS[group]
    raw_pages = read_table(spark, data_dir, "web_pages").filter(
        F.col("page_kind").isin(*page_kinds)
    )
    return materialise(
        parse_pages(repartition_small_scan(raw_pages.drop("fetched_at"), "page_id"))
    )


def _write_outputs(
    workspace: Workspace, parsed_groups: Mapping[str, DataFrame], **outputs: DataFrame
) -> None:
    """Overwrite the CSV directory for each output and the malformed page report for each parsed group."""
    for group, parsed_df in parsed_groups.items():
        outputs[f"reports/faulty_pages/{group}"] = parsed_df.dropna(
            subset="fault"
        ).drop("found")
    run_concurrently(
        workspace.spark,
        *(partial(write_csv, df, workspace.path(name)) for name, df in outputs.items()),
    )


def watchlist_scrape(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Extract the symbols from all watch-list and screener pages, each tagged with its list type."""
    list_pages = _parse_page_group(spark, data_dir, "lists")
    symbols = pages.extract_symbols(list_pages)
    entries = symbols.select("symbol", "list_type").toDF("Symbol", "Type")
    _write_outputs(
        workspace or Workspace.scratch(spark),
        {"lists": list_pages},
        watch_lists=entries,
    )
    return symbols


def html_tables_extract(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Extract every HTML table from the country indicator pages as rows of cells.

    The CSV is not partitioned by topic or table number because of high cardinality: there may be one topic per page.
    """
    indicator_pages = _parse_page_group(spark, data_dir, "indicators")
    table_rows = pages.extract_table_rows(indicator_pages)
    _write_outputs(
        workspace or Workspace.scratch(spark),
        {"indicators": indicator_pages},
        indicator_tables=table_rows,
    )
    return table_rows


def product_page_fields(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Extract the title, price, rating, review count and availability from every product page."""
    product_pages = _parse_page_group(spark, data_dir, "products")
    _write_outputs(workspace or Workspace.scratch(spark), {"products": product_pages})
    return pages.extract_product_fields(product_pages)


def product_offers_scrape(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Join search result links to the downloaded product pages, and return the valid offers."""
    parse = partial(_parse_page_group, spark, data_dir)
    search_pages, product_pages = run_concurrently(
        spark, partial(parse, "searches"), partial(parse, "products")
    )
    offers = pages.product_offers(
        pages.extract_result_links(search_pages),
        pages.extract_product_fields(product_pages),
    )
    _write_outputs(
        workspace or Workspace.scratch(spark),
        {"searches": search_pages, "products": product_pages},
        product_offers=offers,
    )
    return offers
