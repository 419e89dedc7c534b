"""File readers and writers that round-trip DataFrames losslessly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

FILE_FORMATS = ("csv", "json", "parquet", "orc")

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Fields may contain line breaks, so CSV files are not splittable: each is read by a single task.
ROWS_PER_CSV_FILE = 200_000

# By default Spark trims strings, truncates timestamps to milliseconds and escapes quotes in a way other tools misread.
WRITE_OPTIONS = {
    "csv": {
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampFormat": TIMESTAMP_FORMAT,
        "maxRecordsPerFile": str(ROWS_PER_CSV_FILE),
        # Applies to gzip output: about 10% larger than the default level, at a fraction of the CPU cost.
        "zlib.compress.level": "BEST_SPEED",
    },
    "json": {"timestampFormat": TIMESTAMP_FORMAT},
}

# With an unused sentinel as nullValue, unquoted empty fields still read as null but quoted ones stay empty strings.
READ_OPTIONS = {
    "csv": {**WRITE_OPTIONS["csv"], "multiLine": "true", "nullValue": "\uffff"},
    "json": WRITE_OPTIONS["json"],
}


def write_files(
    frame: DataFrame,
    path: str,
    file_format: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    **options: str | bool,
) -> None:
    """Write a DataFrame as a directory of part files. For sorted input, file name order preserves the sort order."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {', '.join(FILE_FORMATS)}."
        )
    writer = frame.write.format(file_format).options(
        **{**WRITE_OPTIONS.get(file_format, {}), **options}
    )
    writer.mode(mode).option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).save(path)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str,
    **options: str | bool,
) -> DataFrame:
    """Read files written by :func:`write_files`. Values that don't match the schema become null."""
    reader = spark.read.format(file_format).options(
        **{**READ_OPTIONS.get(file_format, {}), **options}
    )
    return reader.schema(schema).load(path)


def write_csv(
    frame: DataFrame, path: str, *, header: bool = True, **options: str | Sequence[str]
) -> None:
    """Write CSV, serializing array columns as JSON. Accepts the same options as :func:`write_files`."""
    json_columns = {
        field.name: F.to_json(field.name)
        for field in frame.schema
        if isinstance(field.dataType, ArrayType)
    }
    write_files(frame.withColumns(json_columns), path, "csv", header=header, **options)


def write_csv_with_metrics(
    frame: DataFrame,
    path: str,
    metrics: Mapping[str, Column] | None = None,
    **options: str | bool,
) -> dict[str, Any]:
    """Write CSV and return the row count (``rows``) and any extra metrics, collected in the same pass."""
    observation = Observation()
    all_metrics = {"rows": F.count("*"), **(metrics or {})}
    write_csv(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in all_metrics.items())
        ),
        path,
        **options,
    )
    return observation.get


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, header: bool = True
) -> DataFrame:
    """Read files written by :func:`write_csv`."""
    return read_files(spark, path, "csv", schema, header=header)


def read_external_csv(
    spark: SparkSession, path: str, *, header: bool = True, delimiter: str = ","
) -> DataFrame:
    """Read CSV with schema inference, dropping malformed rows and converting column names to snake case."""
    # With column pruning, whether a row is malformed would depend on which columns the query selects.
    df = spark.read.option("columnPruning", False).csv(
        path,
        sep=delimiter,
        escape='"',
        header=header,
        inferSchema=True,
        mode="DROPMALFORMED",
    )
    return df.toDF(*("_".join(name.lower().split()) for name in df.columns))


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a single string, such as a query, in text format."""
    spark.range(1, numPartitions=1).select(F.lit(text)).write.mode("overwrite").text(
        path
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists on the path's file system."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve a path as readers and writers do. The catalog would resolve a relative path against its warehouse."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return (
        path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path).toString()
    )


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified, percent-encoded URI."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of immediate subdirectories (e.g. table versions), or ``[]`` if the path is missing."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def get_folder_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the count and total bytes of data files under a directory, excluding marker and checksum files."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return tuple(
        files_df.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    )


def get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` via the JVM, since PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
