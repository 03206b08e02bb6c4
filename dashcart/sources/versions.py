"""Versioned folders: every run writes a new version beside the earlier ones.

A version counts once its marker file exists, which is written last; the
newest such version is the current one. So readers of an earlier version are
never disturbed, and a run that stops part-way changes nothing. Versions other
than the current one may be deleted at any time; this module never does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKER = "_COMPLETE"


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.exists(where)


def _names(spark: SparkSession, pattern: str, depth: int) -> list[str]:
    fs, where = _file_system(spark, pattern)
    return sorted(f.getPath().toString().split("/")[-1 - depth] for f in fs.globStatus(where) or [])


def versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the complete versions in ``folder``, oldest first."""
    return [f"{folder}/{name}" for name in _names(spark, f"{folder}/v*/{MARKER}", 1)]


def current(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version, None if there is none."""
    return next(reversed(versions(spark, folder)), None)


def new_version(spark: SparkSession, folder: str) -> str:
    """A fresh path that sorts after all versions in ``folder``; nobody sees it as current before ``complete``."""
    used = _names(spark, f"{folder}/v*", 0)
    number = int(used[-1][1:9]) + 1 if used else 1
    return f"{folder}/v{number:08d}-{uuid.uuid4().hex[:8]}"


def complete(spark: SparkSession, version: str) -> None:
    """Make a version, with all that was written under it, the current one."""
    fs, marker = _file_system(spark, f"{version}/{MARKER}")
    fs.create(marker, True).close()
