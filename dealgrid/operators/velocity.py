"""Pipeline velocity: how long closed deals took from creation to close, per pipeline and outcome.

Quantiles come from Spark's mergeable quantile sketch (`percentile_approx`), which aggregates
map-side like a sum, so a pipeline holding most of the deals never gathers its values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealgrid.functions.expressions import days_between, key
from dealgrid.functions.joins import lookup
from dealgrid.operators.deals import not_test_deal
from dealgrid.rules import DEFAULT_PIPELINE_RULES, PipelineRules

# Rank accuracy of the quantile sketch: relative rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def closed_outcome() -> F.Column:
    """'won', 'lost' or NULL (still open or flags missing) for a cleaned deal."""
    won = F.col("IsClosedWon")
    lost = F.col("IsClosedLost")
    return F.when(won == 1, F.lit("won")).when((lost == 1) & (won == 0), F.lit("lost"))


def pipeline_velocity(
    deals: DataFrame, pipelines: DataFrame, rules: PipelineRules = DEFAULT_PIPELINE_RULES
) -> DataFrame:
    """Closed non-test deals per pipeline and outcome: count, median, 90th percentile and mean days.

    Days count midnights from the UTC creation time to the close date; deals without a close date
    or a pipeline are left out. The pipeline label comes from the pipeline table (NULL if missing).
    """
    closed = deals.where(not_test_deal(rules) & F.col("CloseDate").isNotNull() & F.col("Pipeline").isNotNull()).select(
        key("Pipeline").alias("pipeline_id"),
        closed_outcome().alias("outcome"),
        days_between(F.col("CreatedAtUTC"), F.col("CloseDate")).alias("days_to_close"),
    ).where(F.col("outcome").isNotNull())
    stats = closed.groupBy("pipeline_id", "outcome").agg(
        F.count(F.lit(1)).alias("deal_count"),
        F.percentile_approx("days_to_close", 0.5, QUANTILE_ACCURACY).alias("median_days"),
        F.percentile_approx("days_to_close", 0.9, QUANTILE_ACCURACY).alias("p90_days"),
        F.avg("days_to_close").alias("mean_days"),
    )
    labels = pipelines.select(key("id").alias("_pipeline_key"), F.col("label").alias("pipeline_label"))
    named = lookup(stats, labels, ["pipeline_id"], ["_pipeline_key"], "left").drop("_pipeline_key")
    return named.select(
        "pipeline_id", "pipeline_label", "outcome", "deal_count", "median_days", "p90_days", "mean_days"
    ).orderBy("pipeline_id", "outcome")
