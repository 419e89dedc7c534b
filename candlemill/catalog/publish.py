"""Crash-safe table replacement: an interruption at any point leaves either the old or the new version intact.

Follows the write-audit-publish pattern. New data is written to its own directory, read back and validated before the
catalog is updated. The superseded directory is kept for in-flight queries; see :mod:`candlemill.catalog.space`.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.operators.years import YEAR_PARTITION_COLUMN, partition_year
from candlemill.sources.files import READ_OPTIONS
from candlemill.workspace import new_run_id

STAGED_SUFFIX = "__staged"
RETIRED_SUFFIX = "__retired"
SUPERSEDED_SUFFIX = "__superseded"
# Spark makes every column of a file-based table nullable, so NOT NULL columns are tracked in this table property.
REQUIRED_COLUMNS_PROPERTY = "candlemill.required"

# A table uses the same options for reads and writes, so CSV tables need an explicit null marker.
TABLE_OPTIONS = {**READ_OPTIONS, "csv": {**READ_OPTIONS["csv"], "nullValue": r"\N"}}


class TableValidationError(RuntimeError):
    """Raised when staged data fails validation. The existing table is left unchanged."""


@dataclass(frozen=True)
class TableLayout:
    """A table's physical layout: file format, partitioning, bucketing, sort order and storage options."""

    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0
    sort_by: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def plain(cls, file_format: str) -> TableLayout:
        """Return a layout with no partitioning, bucketing or sorting, and options that round-trip every value."""
        return cls(file_format, options=TABLE_OPTIONS.get(file_format, {}))

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> TableLayout:
        """Read a table's layout from the catalog."""
        metadata = describe_table(spark, table)
        return cls(
            metadata["provider"].lower(),
            tuple(metadata.get("partition_columns", ())),
            tuple(metadata.get("bucket_columns", ())),
            metadata.get("num_buckets", 0),
            tuple(metadata.get("sort_columns", ())),
            {
                key: value
                for key, value in metadata.get("storage_properties", {}).items()
                if key != "path"
            },
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with this layout."""
        writer = df.write.format(self.file_format).options(**self.options)
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if self.bucket_by:
            writer = writer.bucketBy(self.buckets, *self.bucket_by)
            if self.sort_by:
                writer = writer.sortBy(*self.sort_by)
        return writer


@dataclass(frozen=True)
class TableVersion:
    """A directory containing a current or previous version of a table's data."""

    folder: str
    layout: TableLayout
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this version's data files."""
        return spark.read.load(
            self.folder, self.layout.file_format, self.schema, **self.layout.options
        )

    def claim(self) -> None:
        """Mark this version as written by the current run, which may then delete it once it is superseded."""
        WRITTEN_VERSIONS[self.folder.rpartition("/")[2]] = self


# Versions published by the current run, keyed by their unique directory name.
WRITTEN_VERSIONS: dict[str, TableVersion] = {}


def quoted(name: str) -> str:
    """Quote a column name with backticks so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return the catalog metadata for a table or view, including type, format, location, columns and statistics."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return a table's storage location."""
    return describe_table(spark, table)["location"]


def get_table_property(spark: SparkSession, table: str, name: str) -> str | None:
    """Return a table or view property, or None if it is not set."""
    return describe_table(spark, table).get("table_properties", {}).get(name)


def set_table_property(spark: SparkSession, table: str, name: str, value: str) -> None:
    """Set a table property in the catalog."""
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ({{name}} = {{value}})",
        name=name,
        value=value,
    )


def get_required_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the table's NOT NULL columns."""
    return json.loads(
        get_table_property(spark, table, REQUIRED_COLUMNS_PROPERTY) or "[]"
    )


def has_any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null. NaN and empty strings do not count as null."""
    return reduce(or_, (F.isnull(quoted(name)) for name in columns), F.lit(False))


def get_database_location(spark: SparkSession, database: str) -> str:
    """Return a database's storage location."""
    return unquote(
        dict(spark.sql(f"DESCRIBE DATABASE {database}").collect())["Location"]
    )


def generate_table_location(spark: SparkSession, table: str) -> str:
    """Generate a unique path under the database location for the table's next version."""
    database, _, name = table.rpartition(".")
    return f"{get_database_location(spark, database or spark.catalog.currentDatabase())}/{name}-{new_run_id()}"


def replace_table(
    df: DataFrame,
    table: str,
    layout: TableLayout | None = None,
    *,
    expected_rows: int | None = None,
    checks: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Create or replace a table with the contents of ``df``, which may read from the same table.

    The row count and any additional ``checks`` (exact aggregates, such as a date range) are observed during the write
    and recomputed from the staged files. The table is replaced only if the metrics match, the row count equals
    ``expected_rows`` (if given), and no NOT NULL column contains nulls. Returns the metrics, with the row count
    under ``rows``.
    """
    spark = df.sparkSession
    staged = table + STAGED_SUFFIX
    declared_not_null = (
        get_required_columns(spark, table) if recover_table(spark, table) else []
    )
    required_columns = [name for name in declared_not_null if name in df.columns]
    metrics = {"rows": F.count("*"), **(checks or {})}
    if required_columns:
        metrics["incomplete_rows"] = F.count_if(has_any_null(required_columns))
    metric_exprs = [expr.alias(name) for name, expr in metrics.items()]
    observation = Observation()
    version = TableVersion(
        generate_table_location(spark, table), layout or TableLayout(), df.schema
    )
    version.layout.writer(df.observe(observation, *metric_exprs)).option(
        "path", version.folder
    ).saveAsTable(staged)

    actual = spark.table(staged).agg(*metric_exprs).first().asDict()
    expected = (
        observation.get
        if expected_rows is None
        else {**observation.get, "rows": expected_rows}
    )
    if actual != expected:
        raise TableValidationError(
            f"{table} was not replaced: expected {expected}, but the new files hold {actual}."
        )
    if actual.pop("incomplete_rows", 0):
        raise TableValidationError(
            f"{table} was not replaced: there are nulls in one of {', '.join(required_columns)}."
        )
    if required_columns:
        set_table_property(
            spark, staged, REQUIRED_COLUMNS_PROPERTY, json.dumps(required_columns)
        )
    _switch(spark, staged, table)
    version.claim()
    return actual


def publish_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace an unpartitioned Parquet table from ``df`` and return the published table."""
    replace_table(df, table)
    return df.sparkSession.table(table)


def replace_table_partitioned_by_year(
    bars_df: DataFrame, table: str, checks: Mapping[str, Column] | None = None
) -> dict[str, Any]:
    """Run :func:`replace_table` with year partitions, sorting rows to enable data skipping on ticker filters."""
    with_year_df = bars_df.withColumn(
        YEAR_PARTITION_COLUMN, partition_year(F.col("trade_date"))
    )
    sorted_df = with_year_df.sortWithinPartitions(
        YEAR_PARTITION_COLUMN, "ticker", "trade_date"
    )
    return replace_table(
        sorted_df,
        table,
        TableLayout(partition_by=(YEAR_PARTITION_COLUMN,)),
        checks=checks,
    )


def recover_table(spark: SparkSession, table: str) -> bool:
    """Recover from any interrupted replacement and return whether the table exists."""
    exists = spark.catalog.tableExists(table)
    retired = table + RETIRED_SUFFIX
    staged = table + STAGED_SUFFIX
    if spark.catalog.tableExists(retired):
        if not exists:
            spark.sql(f"ALTER TABLE {retired} RENAME TO {table}")
        elif describe_table(spark, retired)["type"] == "MANAGED":
            # Dropping a managed table deletes its files, so rename it and leave it for its owner to drop.
            spark.sql(
                f"ALTER TABLE {retired} RENAME TO {table}_{new_run_id()}{SUPERSEDED_SUFFIX}"
            )
        else:
            spark.sql(f"DROP TABLE {retired}")
        exists = True
    if spark.catalog.tableExists(staged):
        spark.sql(f"DROP TABLE {staged}")
    return exists


def recover_and_read_table(spark: SparkSession, table: str) -> DataFrame:
    """Recover from any interrupted replacement, then read the table. Use this before modifying a table."""
    recover_table(spark, table)
    return spark.table(table)


def _switch(spark: SparkSession, staged: str, table: str) -> None:
    if not spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    elif _differ_only_in_location(spark, staged, table):
        spark.sql(
            f"ALTER TABLE {table} SET LOCATION {{folder}}",
            folder=get_table_location(spark, staged),
        )
        spark.sql(f"DROP TABLE {staged}")
    else:
        # A schema or layout change needs two renames. If interrupted between them, recover_table rolls back the first.
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}{RETIRED_SUFFIX}")
        try:
            spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
        finally:
            recover_table(spark, table)
    spark.catalog.refreshTable(table)


def _differ_only_in_location(spark: SparkSession, staged: str, table: str) -> bool:
    layout = TableLayout.of(spark, staged)
    same_schema = spark.table(staged).dtypes == spark.table(table).dtypes
    is_external = describe_table(spark, table)["type"] == "EXTERNAL"
    return (
        is_external
        and same_schema
        and not layout.partition_by
        and layout == TableLayout.of(spark, table)
    )
