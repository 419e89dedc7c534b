"""Materialisation of pipeline steps that shuffle corpus-sized data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlemill.workspace import materialise

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise_step(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame and have Spark delete its shuffle files immediately, as they are no longer needed.

    Otherwise they would accumulate on executor disks with those of later steps until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_KEY)
    conf.set(SHUFFLE_CLEANUP_KEY, True)
    try:
        return materialise(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_KEY, previous_value)
