"""Jobs of the CRM profiling: what deal types, pipelines and stages exist, and whether they link up.

Each job reads the raw extracts (`raw_deals`, `raw_deal_updates`), the cleaned deals (`crm_deals`),
the stage export (`deal_stages`) or the property metadata (`property_catalog`) of one data folder
and returns one result set. Stage rows are read as stored: no trimming of leading spaces,
relabelling, lost-stage or test-deal filter; text compares with trailing spaces ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealgrid.operators import profiling as P
from dealgrid.plans.context import fresh_path
from dealgrid.plans.runs import run_result_sets
from dealgrid.rules import DEFAULT_PIPELINE_RULES as RULES
from dealgrid.sources.tables import Tables


def deal_type_counts_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which deal types the full raw extract holds: rows per non-NULL deal type, largest first."""
    return P.deal_type_counts(Tables(spark, data_dir)["raw_deals"], "cv_deal_type")


def deal_type_counts_incr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-NULL deal type of the incremental extract, largest first."""
    return P.deal_type_counts(Tables(spark, data_dir)["raw_deal_updates"], "cv_deal_type")


def deal_type_counts_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned deals per non-NULL deal type, largest first."""
    return P.deal_type_counts(Tables(spark, data_dir)["crm_deals"], "CVDealType")


def funnel_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct (pipeline id, pipeline label) pairs of the stage export, by label."""
    return P.funnel_catalog(Tables(spark, data_dir)["deal_stages"])


def funnel_usage_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deal rows per pipeline id, deals without a pipeline kept as their own row."""
    return P.funnel_usage(Tables(spark, data_dir)["raw_deals"], "pipeline")


def funnel_usage_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned deals per pipeline id, deals without a pipeline kept as their own row."""
    return P.funnel_usage(Tables(spark, data_dir)["crm_deals"], "Pipeline")


def sample_deals_full(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A stable sample of raw deals that have a pipeline, to see how stages are stored."""
    return P.sample_rows(Tables(spark, data_dir)["raw_deals"], ["dealstage", "pipeline", "dealname"], "pipeline", n)


def sample_deals_silver(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A stable sample of cleaned deals that have a pipeline."""
    return P.sample_rows(Tables(spark, data_dir)["crm_deals"], ["DealStage", "Pipeline", "DealName"], "Pipeline", n)


def stage_catalog(spark: SparkSession, data_dir: str, labels: Sequence[str] = RULES.long_pipeline_labels) -> DataFrame:
    """Stages of the advisory pipelines named by their long labels, by pipeline then order."""
    return P.stage_catalog(Tables(spark, data_dir)["deal_stages"], labels)


def stage_join_preview(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Raw deals with their stage's pipeline and stage labels (orphans kept), first by pipeline id."""
    t = Tables(spark, data_dir)
    return P.stage_join_preview(t["raw_deals"], t["deal_stages"], n)


def orphan_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of integrity counts: raw deal rows whose stage resolves, and those whose stage does not."""
    t = Tables(spark, data_dir)
    return P.orphan_stage_audit(t["raw_deals"], t["deal_stages"])


def orphan_stage_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw deal rows whose stage id resolves to no stage, for correction."""
    t = Tables(spark, data_dir)
    return P.orphan_stage_deals(t["raw_deals"], t["deal_stages"])


def closed_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stage labels and probabilities go with each closed-flag value."""
    return P.closed_flag_profile(Tables(spark, data_dir)["deal_stages"])


def closed_won_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deal rows per closed-won flag value, missing flags kept."""
    return P.closed_won_counts(Tables(spark, data_dir)["raw_deals"])


def stage_crosstab(spark: SparkSession, data_dir: str, labels: Sequence[str] = RULES.long_pipeline_labels) -> DataFrame:
    """The central cross-tab: distinct raw deals per long pipeline label and stage label."""
    t = Tables(spark, data_dir)
    return P.stage_crosstab(t["raw_deals"], t["deal_stages"], labels)


def funnel_totals(spark: SparkSession, data_dir: str, labels: Sequence[str] = RULES.long_pipeline_labels) -> DataFrame:
    """The cross-tab's row totals: distinct raw deals per long pipeline label."""
    t = Tables(spark, data_dir)
    return P.funnel_totals(t["raw_deals"], t["deal_stages"], labels)


def stage_crosstab_approx(spark: SparkSession, data_dir: str, labels: Sequence[str] = RULES.long_pipeline_labels) -> DataFrame:
    """The cross-tab with HyperLogLog distinct counts, for raw extracts too large to count exactly."""
    t = Tables(spark, data_dir)
    return P.stage_crosstab_approx(t["raw_deals"], t["deal_stages"], labels)


def funnel_totals_approx(spark: SparkSession, data_dir: str, labels: Sequence[str] = RULES.long_pipeline_labels) -> DataFrame:
    """The row totals with HyperLogLog distinct counts."""
    t = Tables(spark, data_dir)
    return P.funnel_totals_approx(t["raw_deals"], t["deal_stages"], labels)


def deal_type_funnel_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How raw deal types co-occur with their stage's pipeline label, orphaned stages included."""
    t = Tables(spark, data_dir)
    return P.deal_type_funnel_map(t["raw_deals"], t["deal_stages"])


def deal_type_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal type and pipeline label pairs that differ: can one stand in for the other?"""
    t = Tables(spark, data_dir)
    return P.deal_type_mismatches(t["raw_deals"], t["deal_stages"])


def deal_funnel_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned deals whose own pipeline id disagrees with their stage's pipeline."""
    t = Tables(spark, data_dir)
    return P.deal_funnel_consistency(t["crm_deals"], t["deal_stages"])


def field_option_lookup(spark: SparkSession, data_dir: str, prop: str = RULES.lookup_property) -> DataFrame:
    """The selectable options recorded for a property (the deal type by default), one row per option entry."""
    return P.field_option_lookup(Tables(spark, data_dir)["property_catalog"], prop)


def deal_property_lookup(spark: SparkSession, data_dir: str, prop: str = RULES.lookup_property) -> DataFrame:
    """A property (the deal type by default) in the portal's exported property list (empty when absent)."""
    return P.property_lookup(Tables(spark, data_dir)["property_catalog"], "portal", prop)


def api_property_lookup(spark: SparkSession, data_dir: str, prop: str = RULES.lookup_property) -> DataFrame:
    """A property (the deal type by default) in the API's property list (empty when absent)."""
    return P.property_lookup(Tables(spark, data_dir)["property_catalog"], "api", prop)


def crm_profiling_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all twenty profiling result sets of a new run and return the manifest of row counts.

    Every input is checked against its schema first, so a bad table fails the run before output. All
    counts of raw deals come from one summary of them, which is kept beside the result sets.
    """
    t = Tables(spark, data_dir)
    t.validate(["raw_deals", "raw_deal_updates", "crm_deals", "deal_stages", "property_catalog"])
    raw, stages = t["raw_deals"], t["deal_stages"]
    out = fresh_path(spark, "crm_profiling_run", data_dir)
    P.deal_summary(raw).write.partitionBy("by_deal").parquet(f"{out}/_deals")
    summary = spark.read.parquet(f"{out}/_deals")
    rows, deals = P.counted_rows(summary), P.staged_deals(summary)
    results = {
        "deal_type_counts_full": lambda: P.deal_type_counts(rows, "cv_deal_type"),
        "deal_type_counts_incr": lambda: deal_type_counts_incr(spark, data_dir),
        "deal_type_counts_silver": lambda: deal_type_counts_silver(spark, data_dir),
        "funnel_catalog": lambda: P.funnel_catalog(stages),
        "funnel_usage_full": lambda: P.funnel_usage(rows, "pipeline"),
        "funnel_usage_silver": lambda: funnel_usage_silver(spark, data_dir),
        "sample_deals_full": lambda: sample_deals_full(spark, data_dir),
        "sample_deals_silver": lambda: sample_deals_silver(spark, data_dir),
        "stage_catalog": lambda: P.stage_catalog(stages),
        "stage_join_preview": lambda: P.stage_join_preview(raw, stages),
        "orphan_stage_audit": lambda: P.orphan_stage_audit(rows, stages),
        "closed_flag_profile": lambda: P.closed_flag_profile(stages),
        "closed_won_counts": lambda: P.closed_won_counts(rows),
        "stage_crosstab": lambda: P.stage_crosstab(deals, stages),
        "funnel_totals": lambda: P.funnel_totals(deals, stages),
        "deal_type_funnel_map": lambda: P.deal_type_funnel_map(rows, stages),
        "deal_type_mismatches": lambda: P.deal_type_mismatches(rows, stages),
        "field_option_lookup": lambda: field_option_lookup(spark, data_dir),
        "deal_property_lookup": lambda: deal_property_lookup(spark, data_dir),
        "api_property_lookup": lambda: api_property_lookup(spark, data_dir),
    }
    return run_result_sets(spark, results, out)


def stage_crosstab_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profiling cross-tab laid out wide: a column per stage label of the listed pipelines.

    The columns are the distinct trimmed stage labels of those pipelines, read from the stage
    catalog (bounded by configuration, not by deal volume), in text order.
    """
    t = Tables(spark, data_dir)
    labels = RULES.long_pipeline_labels
    stages = t["deal_stages"]
    columns = [
        r.stage_label
        for r in stages.where(F.rtrim("pipeline_label").isin(list(labels)))
        .select(F.rtrim("stage_label").alias("stage_label"))
        .distinct()
        .orderBy("stage_label")
        .collect()
    ]
    return P.stage_crosstab_wide(t["raw_deals"], stages, columns, labels).orderBy(
        F.col("total_deals").desc(), "deal_type"
    )


def deal_option_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal property values that the CRM does or does not offer as options: each stray one splits off a report row."""
    t = Tables(spark, data_dir)
    return P.deal_option_audit(t["crm_deals"], t["property_catalog"])
