"""The stage map of the pipeline report: which stages are in scope and how each is labelled.

Each operator takes the stage export (`deal_stages`) and returns one row per in-scope stage row. They
compose in a fixed order: scoping must see the raw pipeline label, and grouping must see the
trimmed stage label before the legacy renames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealgrid.functions.expressions import key, recode
from dealgrid.rules import DEFAULT_PIPELINE_RULES, PipelineRules


def scope_stages(stages: DataFrame, rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> DataFrame:
    """Stages of the advisory pipelines, labels trimmed, without the lost and exit stages.

    The pipeline is chosen by its raw label, before any renaming; a NULL or excluded stage label
    drops the row. Repeated stage rows stay repeated.
    """
    trimmed = F.trim(F.col("stage_label"))
    return stages.where(
        key("pipeline_label").isin(rules.raw_pipeline_labels())
        & ~trimmed.isin(list(rules.excluded_stage_labels))
    ).select(
        "stage_id",
        "pipeline_id",
        "pipeline_label",
        trimmed.alias("stage_label"),
        "display_order",
        "probability",
        "is_closed",
    )


def display_label(rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> Column:
    """The pipeline's display name for its raw label; an unmapped label passes through."""
    mapped = recode(key("pipeline_label"), rules.raw_to_display())
    return F.when(mapped == key("pipeline_label"), F.col("pipeline_label")).otherwise(mapped)


def label_funnels(scoped: DataFrame, rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> DataFrame:
    """Replace each scoped stage's raw pipeline label by its display name."""
    return scoped.select("stage_id", "pipeline_id", display_label(rules).alias("pipeline_label"))


def stage_name(rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> Column:
    """Report stage name: the trimmed label with the legacy renames applied (exact match)."""
    return recode(F.col("stage_label"), rules.stage_renames)


def normalize_stage_names(scoped: DataFrame, rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> DataFrame:
    return scoped.select(
        "stage_id",
        stage_name(rules).alias("StageName"),
        F.col("display_order").alias("StageOrder"),
    )


def stage_group(rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> tuple[Column, Column]:
    """(group name, group order) of the trimmed label; an unknown label is its own group, order 99."""
    label = F.col("stage_label")
    name = None
    order = None
    for group in rules.stage_groups:
        hit = label.isin(list(group.labels))
        name = F.when(hit, F.lit(group.name)) if name is None else name.when(hit, F.lit(group.name))
        order = F.when(hit, F.lit(group.order)) if order is None else order.when(hit, F.lit(group.order))
    return name.otherwise(label), order.otherwise(F.lit(rules.unknown_group_order))


def group_stages(scoped: DataFrame, rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> DataFrame:
    name, order = stage_group(rules)
    return scoped.select("stage_id", name.alias("StageGroup"), order.alias("StageGroupOrder"))


def stage_map(stages: DataFrame, rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> DataFrame:
    """The full stage map: scoped stages with display label, report name, order and stage group."""
    scoped = scope_stages(stages, rules)
    name, order = stage_group(rules)
    return scoped.select(
        display_label(rules).alias("pipeline_label"),
        "pipeline_id",
        "stage_id",
        "is_closed",
        "probability",
        F.col("display_order").alias("StageOrder"),
        stage_name(rules).alias("StageName"),
        name.alias("StageGroup"),
        order.alias("StageGroupOrder"),
    )
