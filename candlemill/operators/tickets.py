"""Daily counts of overdue tickets, from full extracts of a deadline sheet. Each extract is one run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import utc_day

OVERDUE_STATUS = "Vencida"


def count_overdue_per_run(tickets: DataFrame) -> DataFrame:
    """Count overdue tickets per run and platform. Zero counts are kept so that every run appears in the output."""
    return (
        tickets.groupBy("extracted_at", "platform")
        .agg(
            F.count_if(F.col("deadline_status") == OVERDUE_STATUS).alias(
                "overdue_count"
            )
        )
        .withColumn("processing_date", utc_day(F.col("extracted_at")))
    )


def upsert_runs(
    history: DataFrame, counts: DataFrame, applied_runs: DataFrame
) -> DataFrame:
    """Upsert the runs in ``counts`` into ``history``, replacing each day's rows with that day's latest run.

    A run is ignored if ``applied_runs`` already contains a later run for the same day.
    """
    runs = counts.select("processing_date", "extracted_at").distinct()
    latest_runs = (
        runs.unionByName(applied_runs.select(*runs.columns))
        .groupBy("processing_date")
        .agg(F.max("extracted_at").alias("extracted_at"))
    )
    # At most one row per day, so this is small enough to broadcast.
    runs_to_apply = F.broadcast(latest_runs.join(runs, runs.columns, "left_semi"))
    new_rows = (
        counts.join(runs_to_apply, "extracted_at", "left_semi")
        .filter(F.col("platform").isNotNull() & (F.col("overdue_count") > 0))
        .withColumn("date_label", F.date_format("processing_date", "M/d/yyyy"))
    )
    return history.join(runs_to_apply, "processing_date", "left_anti").unionByName(
        new_rows.drop("extracted_at")
    )
