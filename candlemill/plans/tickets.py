"""Job that maintains daily snapshots of overdue ticket counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.catalog.publish import recover_table, replace_table
from candlemill.catalog.tables import create_table, insert_rows
from candlemill.operators.tickets import upsert_runs, count_overdue_per_run
from candlemill.sources.tables import create_dataframe, read_table
from candlemill.workspace import Workspace, materialise

HISTORY_COLUMNS = {
    "processing_date": "date",
    "platform": "string",
    "overdue_count": "bigint",
    "date_label": "string",
}
LOG_COLUMNS = {
    "processing_date": "date",
    "extracted_at": "timestamp",
    "status": "string",
    "message": "string",
    "logged_at": "timestamp",
}


def overdue_snapshot_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert overdue counts from the available extracts into ``overdue_history``, keyed by processing date.

    Dates with no new extract are unchanged, and reprocessing an extract is idempotent. The status of each extract
    is logged to ``overdue_runs``.
    """
    workspace = workspace or Workspace.scratch(spark)
    history_table = workspace.table("overdue_history")
    run_log_table = workspace.table("overdue_runs")
    for table, columns in {
        history_table: HISTORY_COLUMNS,
        run_log_table: LOG_COLUMNS,
    }.items():
        if not recover_table(spark, table):
            create_table(spark, table, columns)

    def log_runs(runs: DataFrame, status: str, message: str | None = None) -> None:
        status_columns = {
            "status": F.lit(status),
            "message": F.lit(message),
            "logged_at": F.current_timestamp(),
        }
        insert_rows(runs.withColumns(status_columns), run_log_table)

    # Start with one placeholder run (null date) so the error is still logged if the extracts cannot be read.
    runs = create_dataframe(spark, [{}], "processing_date date")
    try:
        overdue_counts = materialise(
            count_overdue_per_run(read_table(spark, data_dir, "work_tickets"))
        )
        runs = overdue_counts.select("processing_date", "extracted_at").distinct()
        successful_runs = spark.table(run_log_table).filter(
            F.col("status") == "success"
        )
        replace_table(
            upsert_runs(spark.table(history_table), overdue_counts, successful_runs),
            history_table,
        )
    except Exception as error:
        log_runs(runs, "error", str(error))
        raise
    log_runs(runs, "success")
    return spark.table(history_table)
