"""Versions of a stored dataset under one fixed folder.

A new version is written beside the older ones and counts only once it is marked as
finished. Readers ask for the current version, which is the newest finished one, so they
see either all of a replacement or none of it, and nothing is deleted. ``publish_csv`` gives
readers that know only the catalog one fixed name for the newest version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starloom.sources.files import hadoop_path, is_finished, register_csv


def _versions(spark: SparkSession, root: str) -> list[str]:
    path, system = hadoop_path(spark, root)
    names = [s.getPath().getName() for s in system.listStatus(path)] if system.exists(path) else []
    return sorted(name for name in names if name.startswith("v-"))


def new_version(spark: SparkSession, root: str) -> str:
    """A new folder under ``root`` that comes after all versions there."""
    last = _versions(spark, root)[-1:]
    number = int(last[0].split("-")[1]) + 1 if last else 1
    return f"{root}/v-{number:09d}-{uuid.uuid4().hex[:8]}"


def finish_version(spark: SparkSession, version: str) -> None:
    """Mark a version as complete, which makes it the current one."""
    path, system = hadoop_path(spark, f"{version}/_SUCCESS")
    system.create(path).close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest finished version under ``root``, or None."""
    for name in reversed(_versions(spark, root)):
        if is_finished(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def publish_csv(spark: SparkSession, schema_name: str, view: str, path: str, schema: StructType) -> None:
    """Let the catalog view ``schema_name.view`` show the CSV dataset at ``path`` from now on.

    The dataset gets a table of its own, and the view moves to it in one step. Queries that
    have started still read the dataset before.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema_name}`")
    table = f"`{schema_name}`.`{view}_{uuid.uuid4().hex[:12]}`"
    register_csv(spark, table, path, schema)
    spark.sql(f"CREATE OR REPLACE VIEW `{schema_name}`.`{view}` AS SELECT * FROM {table}")
