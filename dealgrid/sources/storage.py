"""What lies in a storage folder: file stamps, and which written tables are complete.

Spark writes `_SUCCESS` into a table's folder last, so a folder without it is half-written.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def _open(spark: SparkSession, path: str):
    """The Hadoop file system of `path`, and `path` as that file system takes it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    store, at = _open(spark, path)
    return store.exists(at)


def folder_state(spark: SparkSession, files: Iterable[str]) -> str:
    """A digest of the names, lengths and times of all files beside `files`: it changes when any of them does.

    Each folder is asked once, however many files it holds.
    """
    state = hashlib.sha1()
    for folder in sorted({os.path.dirname(file) for file in files}):
        store, at = _open(spark, unquote(folder))
        listed = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(store.listStatus(at))
        state.update(re.sub(r"access_time=\d+", "", listed).encode())
    return state.hexdigest()


def complete_folders(spark: SparkSession, path: str, marker: str = SUCCESS) -> list[str]:
    """Names of the folders in `path` that hold `marker`, in text order; none if `path` is missing."""
    store, at = _open(spark, path)
    if not store.exists(at):
        return []
    names = [status.getPath().getName() for status in store.listStatus(at) if status.isDirectory()]
    return sorted(name for name in names if exists(spark, f"{path}/{name}/{marker}"))
