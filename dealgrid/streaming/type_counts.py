"""Per-deal-type row counts of the incremental extract, kept current as its files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealgrid.functions.expressions import key
from dealgrid.plans.context import checkpoint_path, output_path
from dealgrid.streaming.common import keep_current, file_stream, use_rocksdb_state


def type_counts(updates: DataFrame) -> DataFrame:
    """Rows per non-NULL deal type (trailing spaces removed); rows delivered twice count twice."""
    return (
        updates.where(F.col("cv_deal_type").isNotNull())
        .groupBy(key("cv_deal_type").alias("cv_deal_type"))
        .agg(F.count(F.lit(1)).alias("deal_count"))
    )


def deal_type_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the update files; after each batch the changed counts go into a new version of the counts table."""
    use_rocksdb_state(spark)
    table = output_path(spark, "deal_type_counts_stream", data_dir)
    counts = type_counts(file_stream(spark, data_dir, "raw_deal_updates"))
    current = keep_current(
        counts, checkpoint_path(spark, "deal_type_counts_stream", data_dir), table, ["cv_deal_type"]
    )
    return current.orderBy(F.col("deal_count").desc(), "cv_deal_type")
