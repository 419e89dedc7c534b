"""Common DDL and DML operations: create, insert, update, delete, alter and drop.

File-based tables do not support UPDATE, DELETE or DROP COLUMN, so these rewrite the table in its existing layout.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.catalog.publish import (
    REQUIRED_COLUMNS_PROPERTY,
    TableLayout,
    TableVersion,
    has_any_null,
    get_table_location,
    generate_table_location,
    recover_and_read_table,
    quoted,
    recover_table,
    replace_table,
    get_required_columns,
    set_table_property,
    get_table_property,
)
from candlemill.operators.years import reassign_partitions
from candlemill.session import run_concurrently
from candlemill.sources.files import FILE_FORMATS, absolute_path
from candlemill.sources.tables import table_path
from candlemill.workspace import Workspace

Edit = Callable[[DataFrame], DataFrame]

INPUT_PROPERTY = "candlemill.input"
REJECTED_SUFFIX = "_refused"


def register_inputs(workspace: Workspace, data_dir: str, *names: str) -> list[str]:
    """Register inputs as external tables in the workspace database and return their qualified names.

    No data is copied, and each call refreshes the tables from ``data_dir``. Tables are copy-on-write: the first
    insert, edit or rewrite creates a workspace copy that is no longer refreshed. Source files are never modified.
    """
    spark = workspace.spark

    def register_table(name: str) -> str:
        table = workspace.table(name)
        if recover_table(spark, table):
            if not is_input_table(spark, table):
                return table
            spark.sql(f"DROP TABLE {table}")
        location = absolute_path(spark, table_path(data_dir, name))
        properties = f"TBLPROPERTIES ('{INPUT_PROPERTY}' = {{name}})"
        spark.sql(
            f"CREATE TABLE {table} USING parquet LOCATION {{folder}} {properties}",
            folder=location,
            name=name,
        )
        return table

    return run_concurrently(spark, *(partial(register_table, name) for name in names))


def is_input_table(spark: SparkSession, table: str) -> bool:
    """Return whether a table was registered as an input and still points to the source files."""
    input_name = get_table_property(spark, table, INPUT_PROPERTY)
    return input_name is not None and get_table_location(spark, table).endswith(
        table_path("", input_name)
    )


def create_table(
    spark: SparkSession,
    table: str,
    columns: Mapping[str, str],
    file_format: str = "parquet",
    required: Collection[str] = (),
) -> None:
    """Create an empty table from a mapping of column names to SQL types.

    A column is NOT NULL if it is listed in ``required`` or declared so in its SQL type. All writes through this
    library enforce the constraint.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {', '.join(FILE_FORMATS)}."
        )
    if unknown_columns := set(required) - columns.keys():
        raise ValueError(
            f"The table has no column {', '.join(sorted(unknown_columns))}."
        )
    if recover_table(spark, table):
        raise ValueError(f"The table {table} exists already.")
    schema = StructType.fromDDL(
        ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())
    )
    version = TableVersion(
        generate_table_location(spark, table),
        TableLayout.plain(file_format),
        schema.toNullable(),
    )
    spark.catalog.createTable(
        table, version.folder, file_format, version.schema, **version.layout.options
    )
    version.claim()
    if not_null_columns := [
        field.name for field in schema if field.name in required or not field.nullable
    ]:
        set_table_property(
            spark, table, REQUIRED_COLUMNS_PROPERTY, json.dumps(not_null_columns)
        )


def get_create_statement(spark: SparkSession, table: str) -> str:
    """Return a table's CREATE TABLE statement."""
    return spark.sql(f"SHOW CREATE TABLE {table}").first()[0]


def conform_to_schema(
    df: DataFrame, schema: StructType, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast columns to match the target schema.

    ``mapping`` maps source column names to target names; by default, columns are matched by name. Unmapped source
    columns are dropped. Unmapped target columns and values that cannot be cast become null.
    """
    mapping = mapping or {name: name for name in df.columns}
    source_columns = {
        target: F.col(quoted(source)) for source, target in mapping.items()
    }
    if len(source_columns) < len(mapping):
        raise ValueError("Two source columns are mapped to the same target column.")
    if unknown_columns := source_columns.keys() - set(schema.names):
        raise ValueError(
            f"The table has no column {', '.join(sorted(unknown_columns))}."
        )
    return df.select(
        *(
            source_columns.get(f.name, F.lit(None)).try_cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def _conform_and_quarantine(
    df: DataFrame, table: str, mapping: Mapping[str, str] | None
) -> DataFrame:
    """Return valid rows conformed to the table schema, quarantining NOT NULL violations in ``<table>_refused``."""
    spark = df.sparkSession
    quarantine_table = table + REJECTED_SUFFIX
    conformed_df = reassign_partitions(
        conform_to_schema(df, recover_and_read_table(spark, table).schema, mapping)
    )
    if required_columns := get_required_columns(spark, table):
        mode = "append" if recover_table(spark, quarantine_table) else "create"
        for field in conformed_df.schema if mode == "append" else ():
            if field.name not in spark.table(quarantine_table).columns:
                add_column(
                    spark, quarantine_table, field.name, field.dataType.simpleString()
                )
        import_rows(
            conformed_df.filter(has_any_null(required_columns)),
            quarantine_table,
            mode=mode,
        )
    return conformed_df.filter(~has_any_null(required_columns))


def insert_rows(
    df: DataFrame, table: str, mapping: Mapping[str, str] | None = None
) -> None:
    """Append rows by column name, casting them with :func:`conform_to_schema` and quarantining rejected rows."""
    spark = df.sparkSession
    valid_df = _conform_and_quarantine(df, table, mapping)
    if is_input_table(spark, table):
        replace_table(spark.table(table).union(valid_df), table)
    else:
        valid_df.write.insertInto(table)


def import_rows(
    df: DataFrame,
    table: str,
    mapping: Mapping[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Load the mapped columns (all by default) into a table in ``append``, ``overwrite`` or ``create`` mode."""
    spark = df.sparkSession
    if mode == "append":
        insert_rows(df, table, mapping)
    elif mode == "overwrite":
        replace_table(
            _conform_and_quarantine(df, table, mapping),
            table,
            TableLayout.of(spark, table),
        )
    elif mode != "create":
        raise ValueError(
            f"Unknown mode {mode!r}; choose from append, overwrite, create."
        )
    elif recover_table(spark, table):
        raise ValueError(f"The table {table} exists already.")
    else:
        replace_table(
            df.select(*map(quoted, mapping)).toDF(*mapping.values()) if mapping else df,
            table,
        )


def update(assignments: Mapping[str, Column], condition: Column) -> Edit:
    """Return an edit that updates rows matching ``condition``. As in SQL, all expressions use pre-update values."""

    def apply_update(df: DataFrame) -> DataFrame:
        cast_exprs = {
            name: expr.cast(df.schema[name].dataType)
            for name, expr in assignments.items()
        }
        return df.withColumns(
            {
                name: F.when(condition, expr).otherwise(df[quoted(name)])
                for name, expr in cast_exprs.items()
            }
        )

    return apply_update


def delete(condition: Column) -> Edit:
    """Return an edit that deletes rows matching ``condition``. Rows where it evaluates to null are kept."""
    return lambda df: df.filter(~condition.eqNullSafe(True))


def edit_rows(spark: SparkSession, table: str, *edits: Edit) -> None:
    """Apply updates and deletes in order in a single rewrite, so either all take effect or none do."""
    edited_df = reduce(DataFrame.transform, edits, recover_and_read_table(spark, table))
    replace_table(reassign_partitions(edited_df), table, TableLayout.of(spark, table))


def add_column(spark: SparkSession, table: str, name: str, sql_type: str) -> None:
    """Add a column that is null for existing rows. This only changes metadata, but input tables are copied first."""
    if recover_table(spark, table) and is_input_table(spark, table):
        replace_table(spark.table(table), table)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({quoted(name)} {sql_type})")


def drop_column(spark: SparkSession, table: str, name: str) -> None:
    """Drop a column by rewriting the table."""
    df = recover_and_read_table(spark, table)
    layout = TableLayout.of(spark, table)
    if name not in df.columns:
        raise ValueError(f"The table {table} has no column {name}.")
    if len(df.columns) == 1:
        raise ValueError(
            f"{name} is the last column of {table}; drop the table instead."
        )
    if name in layout.partition_by + layout.bucket_by + layout.sort_by:
        raise ValueError(
            f"The files of {table} are arranged by {name}; give the table another layout first."
        )
    replace_table(df.drop(name), table, layout, expected_rows=df.count())


def truncate_table(spark: SparkSession, table: str) -> None:
    """Remove all rows and keep the table. Unlike TRUNCATE, this also works on external tables."""
    replace_table(
        recover_and_read_table(spark, table).limit(0),
        table,
        TableLayout.of(spark, table),
    )


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table or view if it exists. Tables created by this library are external, so their files are kept."""
    if recover_table(spark, table):
        object_type = (
            "VIEW" if spark.catalog.getTable(table).tableType == "VIEW" else "TABLE"
        )
        spark.sql(f"DROP {object_type} {table}")
