"""Running a set of result sets as one job: each is written under its own name, then a manifest.

Result sets are independent, so they are submitted to Spark concurrently from a small thread pool
and share the cluster. If any one fails the run raises and no manifest is written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dealgrid.plans.context import published_path
from dealgrid.sources.storage import SUCCESS

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("result_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def run_result_sets(
    spark: SparkSession,
    results: dict[str, Callable[[], DataFrame] | None],
    out_dir: str,
    parallelism: int = 8,
) -> DataFrame:
    """Write every result set to `out_dir/<name>` and return the manifest, written last.

    `out_dir` is a new folder per run, so a run's result sets replace the previous run's for
    readers without rewriting them. Row counts are read back from the written tables, so the
    manifest describes what was published; if any result set fails, no manifest is written. A
    result set given as None is already in `out_dir`.
    """

    def publish(item: tuple[str, Callable[[], DataFrame] | None]) -> tuple[str, int]:
        name, build = item
        path = f"{out_dir}/{name}"
        if build:
            build().write.parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(publish, results.items()))
    manifest = spark.createDataFrame(counts, MANIFEST_SCHEMA)
    manifest_path = f"{out_dir}/_manifest"
    manifest.coalesce(1).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def read_result_set(spark: SparkSession, job: str, data_dir: str, name: str) -> DataFrame:
    """Result set `name` of the newest complete run of `job`; runs without a manifest don't count."""
    return spark.read.parquet(f"{published_path(spark, job, data_dir, marker=f'_manifest/{SUCCESS}')}/{name}")
