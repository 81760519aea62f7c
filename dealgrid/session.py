"""A Spark session with the settings the jobs are tuned for.

On a cluster, submit with the cluster's own settings and call `configure(spark)`; for a laptop or a
test, `local_session()` builds a local one. `scale_settings()` sizes the partitioning knobs from
the input volume and the cluster's cores.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less UTC time, adaptive execution with skew splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}

MB = 1024 * 1024


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Partitioning settings for reading `input_bytes` of Parquet on `cores` executor cores.

    Scan splits of 256 MB keep a task's input well inside an executor's memory. The jobs shuffle
    after map-side aggregation, so shuffles carry far less than the input: the initial shuffle
    partition count is one per GB of input, kept between two and four per core so the map x reduce
    block count stays manageable; adaptive execution then coalesces small partitions and splits
    skewed ones at run time. Broadcasts stay at 64 MB, the bound the dimension lookups check
    before hinting one.
    """
    partitions = min(max(2 * cores, math.ceil(input_bytes / (1024 * MB))), 4 * cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(256 * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * MB),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
    }


def configure(spark: SparkSession, input_bytes: int | None = None, cores: int | None = None) -> SparkSession:
    """Apply the session settings, and the partitioning settings when the input size is known."""
    settings = dict(SESSION_SETTINGS)
    if input_bytes is not None:
        settings.update(scale_settings(input_bytes, cores or spark.sparkContext.defaultParallelism))
    for k, v in settings.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("dealgrid")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
