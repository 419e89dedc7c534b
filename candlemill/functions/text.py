"""Helpers for parsing paths and URLs and cleaning scraped text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_path_segment(path: Column) -> Column:
    """Return the segment after the last slash in a path or URL."""
    return F.substring_index(path, "/", -1)


def text_after(text: Column, *markers: str) -> Column:
    """Return the substring after the first occurrence of a marker.

    Tries the markers in order and returns the first non-empty result, or an empty string if there is none.
    """
    suffixes = (
        F.when(
            text.contains(marker), F.substr(text, F.instr(text, marker) + len(marker))
        )
        for marker in markers
    )
    return F.coalesce(*map(empty_to_null, suffixes), F.lit(""))


def url_origin(url: Column) -> Column:
    """Extract the scheme and host from a URL. Avoids ``parse_url``, which rejects the spaces in search URLs."""
    return F.regexp_extract(url, r"\A[^:/?#]+://[^/?#]*", 0)


def url_host(url: Column) -> Column:
    """Extract the host from a URL."""
    return last_path_segment(url_origin(url))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def split_on_commas(text: Column) -> Column:
    """Split a comma-separated string and trim the spaces around each item."""
    return F.transform(F.split(text, ","), lambda item: F.trim(item))


def halve_doubled(text: Column, max_length: int) -> Column:
    """Keep the left half of even-length strings up to ``max_length``, for cells with duplicated content."""
    length = F.length(text)
    return F.when(
        (length % 2 == 0) & (length <= max_length),
        F.left(text, F.shiftright(length, 1)),
    ).otherwise(text)


def parse_digits(text: Column) -> Column:
    """Strip non-digit characters and cast to bigint, returning null on overflow or if no digits remain."""
    return F.regexp_replace(text, "[^0-9]", "").try_cast("bigint")
