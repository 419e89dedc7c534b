"""Reclaim storage used by superseded table versions.

Only directories written by the current run are ever deleted. Directories from earlier runs are reported with their
size and left for their owner or a storage retention policy to remove.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from candlemill.catalog.browse import list_objects
from candlemill.catalog.publish import (
    WRITTEN_VERSIONS,
    get_database_location,
    describe_table,
    recover_table,
)
from candlemill.session import run_concurrently
from candlemill.sources.files import (
    get_hadoop_fs_and_path,
    get_folder_stats,
    list_subfolders,
)
from candlemill.workspace import RUN_ID_PATTERN


@dataclass(frozen=True)
class SupersededVersion:
    """An old table version. ``row_count`` is set only for versions written by this run, whose format is known."""

    table_name: str
    folder: str
    data_files: int
    size_bytes: int
    row_count: int | None
    freed: bool


def superseded_folders(
    spark: SparkSession, database: str, *, free: bool = False
) -> list[SupersededVersion]:
    """List each table's superseded versions, oldest first. If ``free`` is set, delete those written by this run.

    A version is superseded only if its table exists at another location and no table in the database references it.
    Input files, live data and views are therefore never modified, and an interruption leaves every table intact.
    DataFrames that still reference a deleted version will fail, so only use ``free`` at the end of a run.
    """
    names = [
        name
        for name in list_objects(spark, database)
        if recover_table(spark, f"{database}.{name}")
    ]
    locations = {
        name: describe_table(spark, f"{database}.{name}").get("location")
        for name in names
    }
    active_dirs = {
        location.rpartition("/")[2] for location in locations.values() if location
    }
    database_dir = get_database_location(spark, database)

    def process_version(table_name: str, dir_name: str) -> SupersededVersion:
        owned_version = WRITTEN_VERSIONS.get(dir_name)
        stats = get_folder_stats(spark, f"{database_dir}/{dir_name}")
        row_count = owned_version.read(spark).count() if owned_version else None
        deleted = False
        if owned_version and free:
            file_system, path = get_hadoop_fs_and_path(spark, owned_version.folder)
            deleted = file_system.delete(path, True)
        return SupersededVersion(
            table_name, f"{database_dir}/{dir_name}", *stats, row_count, deleted
        )

    unreferenced_dirs = [
        name for name in list_subfolders(spark, database_dir) if name not in active_dirs
    ]
    matches = (
        re.fullmatch(f"(.+)-{RUN_ID_PATTERN}", name) for name in unreferenced_dirs
    )
    superseded = [
        (match[1].lower(), match[0])
        for match in matches
        if match and locations.get(match[1].lower())
    ]
    return run_concurrently(
        spark, *(partial(process_version, *version) for version in superseded)
    )
