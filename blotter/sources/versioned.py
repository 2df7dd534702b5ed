"""Versioned folders: replace a table by writing a new version, never by deleting.

A versioned table is a folder of ``version=000001``, ``version=000002``, ... sub-
folders; readers take the newest that was written to its end. Writers number past
every version there is, finished or not, and nothing already stored is removed. One
writer at a time: the number is not a lock.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def child_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that begin with ``prefix``, in order."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def list_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Version folder names of a table, oldest first."""
    return child_folders(spark, table_dir, VERSION_PREFIX)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest finished version of a table, or None when it has none.

    Spark marks a finished write with a ``_SUCCESS`` file; an interrupted one has none.
    """
    for version in reversed(list_versions(spark, table_dir)):
        path = f"{table_dir.rstrip('/')}/{version}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def next_version_path(spark: SparkSession, table_dir: str) -> str:
    """Path for the next version of a table (one past the newest)."""
    versions = list_versions(spark, table_dir)
    number = int(versions[-1][len(VERSION_PREFIX):]) + 1 if versions else 1
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{number:06d}"


def new_load_id() -> str:
    """An id for one load, increasing with time (UTC) and unique across writers."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
