"""Readers for the landing directory, a tree of CSV files that should each contain one ticker's bars.

Spark's file sources skip empty files and names starting with ``.`` or ``_``, but ``.DJI`` is a valid ticker and empty
files must be reported. Tasks therefore list and read the tree through Arrow, which supports shared disks, HDFS, S3,
Google Cloud Storage and Azure. File paths are never collected to the driver.
"""

from __future__ import annotations

import math
import re
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.kernels import folders
from candlemill.sources.files import absolute_uri, path_exists
from candlemill.sources.tables import create_dataframe, read_table
from candlemill.workspace import materialise, materialize_parquet

# Matches report and backup directories.
SKIPPED_FOLDERS_PATTERN = r"(?:\A|/)(?:validation_results|_[^/]*)/"

LISTING_SCHEMA = "path string, size bigint, landed_at timestamp"
BYTES_PER_TASK = 64 * 2**20
# Estimated cost of opening a file, expressed as the bytes that could be read in the same time.
FILE_OPEN_COST_BYTES = 2**16


def read_landed_files(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Read landed files, one per row, from ``landing_dir`` if given, otherwise from the ``bar_files`` table."""
    return (
        read_folder(spark, landing_dir)
        if landing_dir
        else read_table(spark, data_dir, "bar_files")
    )


def read_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all data files under a directory into the ``bar_files`` schema."""
    return read_listed_files(list_folder(spark, landing_dir), landing_dir)


def list_folder(
    spark: SparkSession, landing_dir: str, scratch_dir: str | None = None
) -> DataFrame:
    """List all ``.csv`` files breadth-first, skipping report and backup directories, and materialize the listing.

    Callers that poll should pass a dedicated ``scratch_dir``, where each listing overwrites the previous one.
    """
    if not path_exists(spark, landing_dir):
        raise FileNotFoundError(f"There is no folder {landing_dir}.")
    list_folders = partial(
        folders.list_folders, root_uri=_arrow_uri(spark, landing_dir)
    )
    pending_dirs_df = create_dataframe(spark, [{"path": ""}], "path string")
    levels = []
    while num_dirs := pending_dirs_df.count():
        repartitioned_df = pending_dirs_df.repartition(
            min(num_dirs, spark.sparkContext.defaultParallelism), "path"
        )
        level_df = repartitioned_df.mapInArrow(
            list_folders,
            "path string, is_folder boolean, size bigint, landed_at timestamp",
        )
        levels.append(
            materialize_parquet(level_df, f"{scratch_dir}/level-{len(levels)}")
            if scratch_dir
            else materialise(level_df)
        )
        pending_dirs_df = levels[-1].filter(
            F.col("is_folder")
            & ~F.concat("path", F.lit("/")).rlike(SKIPPED_FOLDERS_PATTERN)
        )
    return (
        reduce(DataFrame.union, levels)
        .filter(~F.col("is_folder") & F.col("path").endswith(".csv"))
        .drop("is_folder")
    )


def estimate_num_splits(listing_df: DataFrame, bytes_per_split: int) -> int:
    """Estimate how many splits of about ``bytes_per_split`` the listed files need, or 0 if there are no files."""
    num_files, total_bytes = listing_df.agg(
        F.count("*"), F.sum(F.col("size") + FILE_OPEN_COST_BYTES)
    ).first()
    return min(num_files, math.ceil((total_bytes or 0) / bytes_per_split))


def read_listed_files(listing_df: DataFrame, landing_dir: str) -> DataFrame:
    """Read the listed files into the ``bar_files`` schema, with paths starting at the landing directory's name.

    Files are read whole because each has its own header, whereas Spark's CSV reader applies one schema to
    all files by position.
    """
    spark = listing_df.sparkSession
    root_uri = _arrow_uri(spark, landing_dir)

    def read_texts(paths: pa.Array) -> pa.Array:
        return folders.read_texts(paths, root_uri)

    # Never treat the root directory as a backup, even if its name matches the skip pattern.
    root_name = re.sub(
        SKIPPED_FOLDERS_PATTERN,
        "landing/",
        f"{landing_dir.rstrip('/').rpartition('/')[2]}/",
    ).rstrip("/")
    num_partitions = max(
        estimate_num_splits(listing_df, BYTES_PER_TASK),
        spark.sparkContext.defaultParallelism + 1,
    )
    return listing_df.repartition(num_partitions, "path").select(
        F.concat(F.lit(root_name), "path").alias("file_path"),
        "landed_at",
        # Mark the UDF nondeterministic so Spark doesn't duplicate it into a filter and read each file twice.
        F.arrow_udf(read_texts, "string")
        .asNondeterministic()("path")
        .alias("csv_text"),
    )


def _arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub(r"\As3[an]:", "s3:", absolute_uri(spark, path))
