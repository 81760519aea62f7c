"""Run settings shared by the jobs: report date, output location and checkpoint location.

Settings come from the Spark session, so a cluster names them once in its configuration:

* `dealgrid.report.asOf` (or the environment variable `DEALGRID_AS_OF`): the report date, ISO
  format. Unset means each run uses the date it reads the data.
* `dealgrid.output.dir`: where jobs write their tables. Unset means a `dealgrid` folder under the
  session's warehouse directory, which all machines of a cluster must share.
* `spark.checkpoint.dir`: the shared folder for streaming checkpoints and lineage cuts. Unset means
  a `_checkpoints` folder under the output location.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time
import uuid
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dealgrid.sources.storage import SUCCESS, complete_folders

AS_OF_CONF = "dealgrid.report.asOf"
AS_OF_ENV = "DEALGRID_AS_OF"
OUTPUT_CONF = "dealgrid.output.dir"


def _conf(spark: SparkSession, name: str) -> str | None:
    value = spark.conf.get(name, None)
    return value if value else None


def report_as_of(spark: SparkSession) -> dt.date | None:
    """The configured report date, or None to use the date of each run."""
    value = _conf(spark, AS_OF_CONF) or os.environ.get(AS_OF_ENV) or None
    return dt.date.fromisoformat(value) if value else None


@cache
def _is_shared(spark: SparkSession, folder: str) -> bool:
    """Whether the files that all executors write to `folder` arrive where this process reads them."""
    path = f"{folder}/dealgrid/_shared/{uuid.uuid4().hex}"
    files = spark.sparkContext.defaultParallelism
    rows = spark.range(0, files, 1, files)
    rows.write.parquet(path)
    return len(spark.read.schema(rows.schema).parquet(path).inputFiles()) == files


def shared_warehouse(folder: str, master: str, is_shared: Callable[[str], bool] = lambda folder: False) -> str:
    """The warehouse folder, if every machine sees it.

    On a cluster, the default one may exist only where the job was started, so `is_shared` has to confirm it.
    """
    folder = folder.rstrip("/")
    default = os.path.join(os.getcwd(), "spark-warehouse")
    if master.split("[")[0] != "local" and folder.removeprefix("file:") == default and not is_shared(folder):
        raise ValueError(f"set {OUTPUT_CONF} or spark.sql.warehouse.dir to a folder that all machines share")
    return folder


def output_root(spark: SparkSession) -> str:
    configured = _conf(spark, OUTPUT_CONF)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return shared_warehouse(warehouse, spark.sparkContext.master, lambda folder: _is_shared(spark, folder)) + "/dealgrid"


def checkpoint_root(spark: SparkSession) -> str:
    configured = _conf(spark, "spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    return output_root(spark) + "/_checkpoints"


def source_tag(*paths: str) -> str:
    """A short stable tag of the input locations, so outputs of different inputs never mix."""
    digest = hashlib.sha1("\n".join(os.path.abspath(p) if "://" not in p else p for p in paths).encode())
    return digest.hexdigest()[:12]


def output_path(spark: SparkSession, job: str, data_dir: str, name: str | None = None) -> str:
    """Location of a job's table for the inputs in `data_dir`."""
    base = f"{output_root(spark)}/{job}/{source_tag(data_dir)}"
    return f"{base}/{name}" if name else base


def checkpoint_path(spark: SparkSession, job: str, data_dir: str, stream: str = "stream") -> str:
    """Progress of one stream of a job, kept inside the job's output folder.

    Stored beside the tables it describes, the progress can never outlive or be mistaken for
    another output: removing a job's output removes its progress with it, and the next run starts
    from the beginning. Readers of the tables skip the `_checkpoints` folder like any `_` path.
    """
    return f"{output_path(spark, job, data_dir)}/_checkpoints/{stream}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write to the shared checkpoint folder, keeping one already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark) + "/lineage"
    sc.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, job: str, data_dir: str, name: str | None = None) -> str:
    """A new, not yet existing version folder for one run of a job's table.

    Each run writes a new `version=<UTC time>-<id>` folder and reads it back, so publishing never
    deletes or rewrites an earlier version; readers of the table's folder take the greatest version.
    Old versions stay until an operator removes them.
    """
    now = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000_000)) + f"{now % 1_000_000_000:09d}"
    return f"{output_path(spark, job, data_dir, name)}/version={stamp}-{uuid.uuid4().hex[:8]}"


def published_path(spark: SparkSession, job: str, data_dir: str, name: str | None = None, marker: str = SUCCESS) -> str:
    """The folder of the newest complete version of a job's table; half-written versions don't count."""
    base = output_path(spark, job, data_dir, name)
    versions = complete_folders(spark, base, marker)
    if not versions:
        raise FileNotFoundError(f"{base} holds no complete version")
    return f"{base}/{versions[-1]}"


def read_published(spark: SparkSession, job: str, data_dir: str, name: str | None = None) -> DataFrame:
    """The newest complete version of a job's table."""
    return spark.read.parquet(published_path(spark, job, data_dir, name))
