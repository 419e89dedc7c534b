"""Storage for job outputs, catalog tables, reports and intermediate results."""

from __future__ import annotations

import atexit
import json
import logging
import re
import shutil
import tempfile
import threading
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.files import (
    absolute_path,
    get_hadoop_fs_and_path,
    path_exists,
    write_text,
)

log = logging.getLogger(__name__)

RUN_ID_PATTERN = r"\d{8}_\d{6}_[0-9a-f]{8}"


def new_run_id() -> str:
    """Generate a unique, time-sortable run id that is valid in both paths and SQL identifiers."""
    return f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting. It gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write."
            )
        temp_dir = tempfile.mkdtemp(prefix="candlemill-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        shared_dir = temp_dir
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to ``path`` as Parquet and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory for reuse across multiple actions.

    The result survives executor loss, supports column pruning, and gives Spark size statistics for choosing
    between broadcast and shuffle joins. Each call writes to a new directory that is deleted when Spark exits.
    """
    path = f"{get_shared_dir(df.sparkSession)}/candlemill/stages/{new_run_id()}"
    df.write.parquet(path, mode="errorifexists")
    fs, hadoop_path = get_hadoop_fs_and_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Use instead of :func:`materialise` to preserve partitioning and row order."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """An output directory and catalog database shared by jobs that depend on each other."""

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(
                f"A database's name consists of letters, digits and underscores, unlike {database!r}."
            )
        self.spark = spark
        self.root = absolute_path(spark, root).rstrip("/")
        self.database = database
        self.reports: dict[str, dict[str, Any]] = {}
        self._creating = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace under the shared directory, for a run that needs no earlier results."""
        run_id = new_run_id()
        root = f"{get_shared_dir(spark)}/candlemill/runs/{run_id}"
        log.info("No workspace was given; any output goes to %s", root)
        return cls(spark, root, f"candlemill_{run_id}")

    def path(self, *parts: str) -> str:
        """Return an output path under the workspace root."""
        return "/".join((self.root, *parts))

    def table(self, name: str) -> str:
        """Return a table's qualified name, creating the workspace database on first use."""
        with self._creating:
            if not self.spark.catalog.databaseExists(self.database):
                self._create_database()
        return f"{self.database}.{name}"

    def _create_database(self) -> None:
        folder = self.path("tables")
        if path_exists(self.spark, folder):
            log.warning(
                "The catalog has forgotten the tables in %s, so they start anew. Use a lasting one.",
                folder,
            )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{folder}}",
            folder=folder,
        )

    def report(self, name: str, **metrics: Any) -> None:
        """Log a job's metrics and save them in :attr:`reports` and as JSON under ``reports/<name>``."""
        self.reports[name] = metrics
        report_json = json.dumps(metrics, default=str)
        log.info("%s: %s", name, report_json)
        write_text(self.spark, report_json, self.path("reports", name))
