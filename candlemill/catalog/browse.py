"""Catalog exploration: table and column listings, previews, row counts and ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlemill.catalog.publish import (
    RETIRED_SUFFIX,
    STAGED_SUFFIX,
    SUPERSEDED_SUFFIX,
    quoted,
    get_required_columns,
)
from candlemill.sources.tables import create_dataframe
from candlemill.workspace import checkpoint

MAX_RESULT_ROWS = 10_000
PREVIEW_COLUMNS = 20
# Inverse of the sampling fraction. Samples smaller than MIN_SAMPLE_ROWS are too noisy to extrapolate from.
SAMPLE_SCALE_FACTOR = 100
MIN_SAMPLE_ROWS = 100


def list_databases(spark: SparkSession) -> list[str]:
    """Return the sorted database names in the catalog."""
    return sorted(row.namespace for row in spark.sql("SHOW DATABASES").collect())


def list_objects(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted table and view names in a database. A table that is being replaced is listed once."""
    names = {
        row.tableName
        for row in spark.sql(f"SHOW TABLES IN {database}").collect()
        if not row.isTemporary
    }
    active_names = {
        name for name in names if not name.endswith((STAGED_SUFFIX, SUPERSEDED_SUFFIX))
    }
    return sorted({name.removesuffix(RETIRED_SUFFIX) for name in active_names})


def list_columns(spark: SparkSession, database: str) -> DataFrame:
    """List every column in a database with its ordinal position, data type and nullability."""
    schema = "table_name string, column_name string, column_no int, data_type string, is_nullable boolean"
    columns = []
    for table in list_objects(spark, database):
        required_columns = get_required_columns(spark, f"{database}.{table}")
        for position, (name, data_type) in enumerate(
            spark.table(f"{database}.{table}").dtypes, start=1
        ):
            column_info = {
                "table_name": table,
                "column_name": name.lower(),
                "column_no": position,
            }
            columns.append(
                {
                    **column_info,
                    "data_type": data_type,
                    "is_nullable": name not in required_columns,
                }
            )
    return create_dataframe(spark, columns, schema)


def mark_shared_columns(columns_df: DataFrame) -> DataFrame:
    """Flag candidate join keys by listing the other tables that have a column with the same name."""
    tables_with_column = F.collect_set("table_name").over(
        Window.partitionBy("column_name")
    )
    other_tables = F.array_sort(F.array_remove(tables_with_column, F.col("table_name")))
    return columns_df.withColumn("also_in", other_tables).withColumn(
        "is_common", F.array_size("also_in") > 0
    )


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` rows, limited to the first ``PREVIEW_COLUMNS`` columns."""
    return df.select(*map(quoted, df.columns[:PREVIEW_COLUMNS])).limit(num_rows)


def estimate_row_counts(
    spark: SparkSession, tables: Mapping[str, DataFrame], seed: int = 0
) -> DataFrame:
    """Estimate each table's row count from a 1% sample, falling back to an exact count if the sample is too small."""
    sample_counts = _count_rows(
        {name: df.sample(1 / SAMPLE_SCALE_FACTOR, seed) for name, df in tables.items()}
    )
    exact_counts = _count_rows(
        {
            name: df
            for name, df in tables.items()
            if sample_counts[name] < MIN_SAMPLE_ROWS
        }
    )
    estimates = [
        {
            "table_name": name,
            "sample_rows": sample_counts[name],
            "estimated_rows": exact_counts.get(
                name, sample_counts[name] * SAMPLE_SCALE_FACTOR
            ),
            "is_exact": name in exact_counts,
        }
        for name in tables
    ]
    return create_dataframe(
        spark,
        estimates,
        "table_name string, sample_rows bigint, estimated_rows bigint, is_exact boolean",
    )


def _count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    count_dfs = [df.agg(F.lit(name), F.count("*")) for name, df in tables.items()]
    return dict(reduce(DataFrame.union, count_dfs).collect()) if count_dfs else {}


def run_sql(
    spark: SparkSession,
    statement: str,
    database: str,
    args: Mapping[str, Any] | None = None,
    max_rows: int = MAX_RESULT_ROWS,
) -> DataFrame:
    """Run a user-supplied SQL statement in a database, binding ``args`` to its ``:name`` parameter markers.

    Returns at most ``max_rows`` rows, a single ``result`` row if the statement has no output, or a single ``error``
    row if it fails. The statement is executed eagerly and only once, so runtime errors are also caught.
    """
    previous_database = spark.catalog.currentDatabase()
    try:
        spark.catalog.setCurrentDatabase(database)
        result_df = spark.sql(statement, dict(args) if args else None)
        if not result_df.columns:
            return create_dataframe(
                spark, [{"result": "Statement executed"}], "result string"
            )
        return checkpoint(result_df.limit(max_rows))
    except PySparkException as error:
        return create_dataframe(spark, [{"error": str(error).strip()}], "error string")
    except Py4JJavaError as error:
        return create_dataframe(
            spark, [{"error": error.java_exception.getMessage()}], "error string"
        )
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
