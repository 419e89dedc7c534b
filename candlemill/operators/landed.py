"""Parse landed CSV files using each file's own header, and validate them for loading.

Each file is read as one row, and large files are split into chunks. The task holding a chunk parses it into typed rows
with error flags, which feed all downstream steps. Validation-only jobs aggregate these rows in the same task; load
jobs materialise them. In both cases the raw text is parsed once and is never part of a join.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import parse_date, parse_instant
from candlemill.functions.numbers import parse_decimal, whole_part
from candlemill.functions.text import empty_to_null, last_path_segment
from candlemill.operators.joins import broadcast_or_salted_join
from candlemill.sources.landing import SKIPPED_FOLDERS_PATTERN
from candlemill.sources.tables import repartition_small_scan

# Mapping from the CSV header names of a bar file to bronze column names.
PRICE_FIELDS = {
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
}
OPTIONAL_FIELDS = {
    "Dividends": "dividends",
    "Stock Splits": "stock_splits",
    "Capital Gains": "capital_gains",
}
REQUIRED_COLUMNS = ["Date", "Open", "High", "Low", "Close", "Volume", "Ticker"]
NUMBER_COLUMNS = [*PRICE_FIELDS, "Volume"]
KNOWN_COLUMNS = [*REQUIRED_COLUMNS, *OPTIONAL_FIELDS]

# Name of the missing-value flag column for each price and the volume.
EMPTY_FLAGS = {name: f"lacks_{name.lower()}" for name in NUMBER_COLUMNS}

# Matches the name of the node that downloaded a file.
NODE_PATTERN = r"node-\d{2}"

MAX_UNSPLIT_BYTES = 2**19
LINES_PER_CHUNK = 5_000


def data_files(files: DataFrame) -> DataFrame:
    """Filter to CSV files outside report and backup folders, and derive ``ticker`` from the file name."""
    path = F.col("file_path")
    ticker = F.regexp_extract(path, r"(?:\A|/)([^/]*)\.csv\z", 1)
    return files.filter(
        path.endswith(".csv") & ~path.rlike(SKIPPED_FOLDERS_PATTERN)
    ).withColumn("ticker", ticker)


def _text_lines() -> Column:
    return F.array_remove(
        F.split(F.replace("csv_text", F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_files_into_chunks(
    files: DataFrame,
    longest_uncut: int = MAX_UNSPLIT_BYTES,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> DataFrame:
    """Return the data files, splitting large ones into chunks that can be parsed in parallel.

    Each chunk's ``csv_text`` starts with the file's header, and ``lines_before`` counts the preceding data lines.
    """

    def build_chunk(lines_before: Column, text: Column) -> Column:
        return F.struct(lines_before.alias("lines_before"), text.alias("csv_text"))

    def slice_chunk(offset: Column) -> Column:
        return build_chunk(
            offset,
            F.concat_ws(
                "\r\n", F.get("lines", 0), F.slice("lines", offset + 2, lines_per_piece)
            ),
        )

    line_count = F.array_size("lines") - 1
    chunks = F.when(
        line_count > 0,
        F.transform(
            F.sequence(F.lit(0), line_count - 1, F.lit(lines_per_piece)), slice_chunk
        ),
    )
    chunked_files = (
        data_files(files)
        .withColumn(
            "lines", F.when(F.octet_length("csv_text") > longest_uncut, _text_lines())
        )
        .select(
            "file_path",
            "ticker",
            F.inline(
                chunks.otherwise(F.array(build_chunk(F.lit(0), F.col("csv_text"))))
            ),
        )
    )
    return repartition_small_scan(chunked_files, "file_path", "lines_before")


def _split_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per data line, with ``fields``, ``position`` in the chunk and ``header_line``.

    Empty lines are skipped. A file without data lines produces one row with null position and fields.
    """
    indexes = F.transform(
        F.lit(KNOWN_COLUMNS),
        lambda name: F.array_position(F.split("header_line", ","), name) - 1,
    )
    return (
        chunks.withColumn("lines", _text_lines())
        .withColumn("header_line", F.get("lines", 0))
        .withColumn("indexes", indexes.cast("array<int>"))
        .select(
            "*",
            F.posexplode_outer(F.slice("lines", 2, F.array_size("lines"))).alias(
                "position", "line"
            ),
        )
        .withColumn("fields", F.split("line", ","))
        .drop("csv_text", "lines", "line")
    )


def _get_field(name: str) -> Column:
    """Return the raw value of a known column, or null if it is not in the header or the line is too short."""
    return F.expr(f"get(fields, indexes[{KNOWN_COLUMNS.index(name)}])")


def parse_lines(chunks: DataFrame) -> DataFrame:
    """Parse each data line into a typed row with error flags. Unparseable values become null.

    ``bar_time`` is the parsed timestamp, and ``local_day`` is the date as written, ignoring the UTC offset. A file
    without data lines produces one row with a null ``line_no``.
    """
    date_text = _get_field("Date")
    volume = F.col("volume_number")
    numeric_fields = {**PRICE_FIELDS, "Volume": "volume_number"}
    parsed = {
        column: parse_decimal(_get_field(name))
        for name, column in (numeric_fields | OPTIONAL_FIELDS).items()
    }
    bad_number_flags = (
        (_get_field(name) != "") & F.isnull(column)
        for name, column in numeric_fields.items()
    )
    return (
        _split_lines(chunks)
        .withColumns({"bar_time": parse_instant(date_text), **parsed})
        .select(
            "file_path",
            "ticker",
            "header_line",
            (F.col("lines_before") + F.col("position") + 1).alias("line_no"),
            F.array_size("fields").alias("field_count"),
            _get_field("Ticker").alias("line_ticker"),
            "bar_time",
            parse_date(F.substring_index(date_text, " ", 1)).alias("local_day"),
            *PRICE_FIELDS.values(),
            F.when(volume.isNotNull(), whole_part(_get_field("Volume"))).alias(
                "volume"
            ),
            *OPTIONAL_FIELDS.values(),
            ((date_text != "") & F.isnull("bar_time")).alias("has_bad_date"),
            reduce(or_, bad_number_flags).alias("has_bad_number"),
            (volume == 0).alias("has_zero_volume"),
            *(
                (F.isnotnull("position") & empty_to_null(_get_field(n)).isNull()).alias(
                    f
                )
                for n, f in EMPTY_FLAGS.items()
            ),
        )
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Split the landed data files into chunks and parse them with :func:`parse_lines`."""
    return parse_lines(split_files_into_chunks(files))


def profile_files(
    lines: DataFrame, metrics: Mapping[str, Column] | None = None
) -> DataFrame:
    """Aggregate parsed lines into one row per file, with ``header``, ``line_count`` and any additional metrics.

    ``is_readable`` is true if the file has a header and no line has more fields than the header.
    """
    header = F.split("header_line", ",")
    fits_header = F.coalesce(F.max("field_count"), F.lit(0)) <= F.array_size(header)
    return (
        lines.groupBy("file_path", "ticker", "header_line")
        .agg(
            header.alias("header"),
            F.coalesce(fits_header, F.lit(False)).alias("is_readable"),
            F.count("line_no").alias("line_count"),
            *(metric.alias(name) for name, metric in (metrics or {}).items()),
        )
        .drop("header_line")
    )


def lacking(columns: list[str]) -> Column:
    """Return the given columns that are missing from a profiled file's header, preserving their order."""
    return F.array_except(F.lit(columns), "header")


def load_metrics() -> dict[str, Column]:
    """Return the profile metrics required by :func:`build_load_report`."""
    return {flag: F.bool_or(flag) for flag in ("has_bad_date", "has_bad_number")}


def build_load_report(profile: DataFrame) -> DataFrame:
    """Report each file's load status, reject reason and loaded row count. One invalid line rejects the whole file."""
    missing = F.when(F.col("is_readable"), lacking(REQUIRED_COLUMNS)).otherwise(
        F.array()
    )
    reason = (
        F.when(~F.col("is_readable"), "unreadable")
        .when(F.array_size(missing) > 0, "missing_columns")
        .when(F.col("has_bad_date"), "bad_date")
        .when(F.col("has_bad_number"), "bad_number")
    )
    return profile.select(
        "file_path",
        F.regexp_substr("file_path", F.lit(NODE_PATTERN)).alias("source_node"),
        reason.isNull().alias("accepted"),
        reason.alias("reject_reason"),
        missing.alias("missing_columns"),
        F.when(reason.isNull(), F.col("line_count")).otherwise(0).alias("loaded_rows"),
    )


def assess_files(lines: DataFrame) -> DataFrame:
    """Profile parsed lines by file and return the result of :func:`build_load_report`."""
    return build_load_report(profile_files(lines, load_metrics()))


def get_rejected_files(report: DataFrame) -> DataFrame:
    """Return the rejected files in a load report, with their reject reasons."""
    return report.filter(~F.col("accepted")).select(
        "file_path", "reject_reason", "missing_columns"
    )


def build_bronze_rows(
    lines: DataFrame, rejected: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one bronze row per data line, with lineage, excluding files in the materialised ``rejected`` DataFrame."""
    data_lines = lines.filter(F.isnotnull("line_no"))
    rejected_paths = rejected.select("file_path")
    return broadcast_or_salted_join(
        data_lines, rejected_paths, ["file_path"], "left_anti", row_id="line_no"
    ).select(
        "file_path",
        "line_no",
        last_path_segment(F.col("file_path")).alias("source_file"),
        empty_to_null(F.col("line_ticker")).alias("ticker"),
        "bar_time",
        *PRICE_FIELDS.values(),
        "volume",
        *(
            F.coalesce(column, F.lit(0.0)).alias(column)
            for column in OPTIONAL_FIELDS.values()
        ),
        *extra_columns,
    )


def summarise_bronze(bronze: DataFrame) -> DataFrame:
    """Summarise bronze rows per ticker: file count, row count, time range and total volume."""
    return bronze.groupBy("ticker").agg(
        F.count_distinct("file_path").alias("file_count"),
        F.count("*").alias("row_count"),
        F.min("bar_time").alias("first_time"),
        F.max("bar_time").alias("last_time"),
        F.sum("volume").alias("total_volume"),
    )
