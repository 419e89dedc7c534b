"""Job discovery and loading of the reference SQL that defines expected results independently of Spark."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from candlemill import plans, streaming

JOB_PACKAGES = (plans, streaming)


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return a module's jobs, keyed by name.

    A job is a public function defined in the module whose only required parameters are ``spark`` and ``data_dir``.
    """

    def is_job(function: object) -> bool:
        if not inspect.isfunction(function) or function.__module__ != module.__name__:
            return False
        parameters = inspect.signature(function).parameters.values()
        return [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "data_dir",
        ]

    return {
        name: job
        for name, job in vars(module).items()
        if not name.startswith("_") and is_job(job)
    }


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in ``JOB_PACKAGES``, keyed by name."""
    module_names = (
        info.name
        for pkg in JOB_PACKAGES
        for info in pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.")
    )
    return {
        name: job
        for module in module_names
        for name, job in get_module_jobs(importlib.import_module(module)).items()
    }


def load_expected_sql(name: str) -> str | None:
    """Load the DuckDB query for a job's expected result with default parameters, or None if it has no SQL equivalent.

    The query reads each input table from a view of the same name. In SQL files, ``{{other}}`` expands to the
    contents of ``other.sql`` as a subquery.
    """
    for package in JOB_PACKAGES:
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_expected_sql(match[1])})",
                sql_file.read_text("utf-8"),
            )
    return None
