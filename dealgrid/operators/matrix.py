"""The pipeline × stage matrix: a 49-column deal fact for a report cross-tab, and its summaries.

The matrix is the bag union of three branches:

* funnel deals: real advisory deals placed at their mapped stage (`funnel_deals`);
* placeholders: one deal-less row per stage position, so every report column exists even when
  empty (`stage_placeholders`);
* cross-sell wins: won deals of the sales pipeline that carry an advisory deal type
  (`cross_sell_wins`).

The stage map is tiny and bounded by configuration, so it is broadcast into the deal join. The matrix
scans the deal table once: each deal is tagged with the branches it belongs to and meets the stages of
both in one join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealgrid.functions.expressions import key, key_equals, spread_cells
from dealgrid.functions.joins import DEFAULT_BROADCAST_BYTES, lookup, maybe_broadcast
from dealgrid.operators.deals import (
    DUE_SOON,
    AsOf,
    attach_parties,
    create_period_columns,
    membership_tier_column,
    not_test_deal,
    renewal_columns,
    stage_age_columns,
    weighted_value_columns,
)
from dealgrid.operators.stages import display_label, stage_map
from dealgrid.rules import DEFAULT_PIPELINE_RULES, PipelineRules

NO_COMPANY = -1  # the id that stands for no company

STAGE_COLUMNS: list[str] = [
    "SourcePipeline",
    "PipelineLabel",
    "StageName",
    "StageGroup",
    "StageGroupOrder",
    "StageOrder",
    "PipelineOrder",
    "IsClosed",
    "StageProbability",
    "PipelineID",
]

DEAL_COLUMNS: list[str] = [
    "DealID",
    "DealName",
    "Amount",
    "CloseDate",
    "ExpectedCloseDate",
    "CreateDate",
    "CreatedAtMST",
    "CreateMonth",
    "CreateYear",
    "HubspotOwnerID",
    "DealOwnerName",
    "SecondaryDealOwnerName",
    "TertiaryDealOwnerName",
    "IsClosedWon",
    "IsClosedLost",
    "BSDealType",
    "CompanyID",
    "ContactID",
    "DealSource",
    "Vertical",
    "SubVertical",
    "ClientName",
    "CompanyName",
    "BSDealSize",
    "TCV",
    "EstimatedValue",
    "DealStageProbability",
    "SuccessFee",
    "StageEntryDate",
    "DaysInCurrentStage",
    "ExpectedWeightedValue",
    "ProbabilityExpectedFeeRevenue",
    "BACMemberStatus",
    "BACMembershipTier",
    "BACMembershipStartDate",
    "BACRenewalDate",
    "DaysUntilRenewal",
    "RenewalStatus",
    "DaysAsMember",
]

MATRIX_COLUMNS: list[str] = STAGE_COLUMNS + DEAL_COLUMNS

# Types of the matrix columns; placeholders carry typed NULLs in the deal columns.
MATRIX_TYPES: dict[str, T.DataType] = {
    "SourcePipeline": T.StringType(),
    "PipelineLabel": T.StringType(),
    "StageName": T.StringType(),
    "StageGroup": T.StringType(),
    "StageGroupOrder": T.IntegerType(),
    "StageOrder": T.IntegerType(),
    "PipelineOrder": T.IntegerType(),
    "IsClosed": T.StringType(),
    "StageProbability": T.FloatType(),
    "PipelineID": T.StringType(),
    "DealID": T.LongType(),
    "DealName": T.StringType(),
    "Amount": T.DecimalType(18, 2),
    "CloseDate": T.TimestampNTZType(),
    "ExpectedCloseDate": T.TimestampNTZType(),
    "CreateDate": T.TimestampNTZType(),
    "CreatedAtMST": T.TimestampNTZType(),
    "CreateMonth": T.StringType(),
    "CreateYear": T.IntegerType(),
    "HubspotOwnerID": T.StringType(),
    "DealOwnerName": T.StringType(),
    "SecondaryDealOwnerName": T.StringType(),
    "TertiaryDealOwnerName": T.StringType(),
    "IsClosedWon": T.IntegerType(),
    "IsClosedLost": T.IntegerType(),
    "BSDealType": T.StringType(),
    "CompanyID": T.LongType(),
    "ContactID": T.LongType(),
    "DealSource": T.StringType(),
    "Vertical": T.StringType(),
    "SubVertical": T.StringType(),
    "ClientName": T.StringType(),
    "CompanyName": T.StringType(),
    "BSDealSize": T.StringType(),
    "TCV": T.DecimalType(18, 2),
    "EstimatedValue": T.DecimalType(18, 2),
    "DealStageProbability": T.DecimalType(5, 4),
    "SuccessFee": T.DecimalType(18, 2),
    "StageEntryDate": T.TimestampNTZType(),
    "DaysInCurrentStage": T.IntegerType(),
    "ExpectedWeightedValue": T.DecimalType(24, 6),
    "ProbabilityExpectedFeeRevenue": T.DecimalType(24, 6),
    "BACMemberStatus": T.StringType(),
    "BACMembershipTier": T.StringType(),
    "BACMembershipStartDate": T.DateType(),
    "BACRenewalDate": T.DateType(),
    "DaysUntilRenewal": T.IntegerType(),
    "RenewalStatus": T.StringType(),
    "DaysAsMember": T.IntegerType(),
}

# Deal columns copied unchanged from the cleaned deal table.
_COPIED = [
    "DealID",
    "DealName",
    "Amount",
    "CloseDate",
    "ExpectedCloseDate",
    "CreatedAtMST",
    "HubspotOwnerID",
    "DealOwnerName",
    "SecondaryDealOwnerName",
    "TertiaryDealOwnerName",
    "IsClosedWon",
    "IsClosedLost",
    "BSDealType",
    "CompanyID",
    "ContactID",
    "DealSource",
    "Vertical",
    "SubVertical",
    "ClientName",
    "CompanyName",
    "BSDealSize",
    "TCV",
    "EstimatedValue",
    "DealStageProbability",
    "SuccessFee",
    "BACMemberStatus",
    "BACMembershipStartDate",
    "BACRenewalDate",
]


def _deal_columns(as_of: AsOf, rules: PipelineRules, stage_name: Column | None) -> list[Column]:
    derived: dict[str, Column] = {
        **create_period_columns(),
        **stage_age_columns(as_of),
        **weighted_value_columns(),
        "BACMembershipTier": membership_tier_column(rules),
        **renewal_columns(as_of, rules, stage_name),
    }
    return [F.col(name) if name in _COPIED else derived[name].alias(name) for name in DEAL_COLUMNS]


def _placed_stages(stages: DataFrame, pipelines: DataFrame, rules: PipelineRules) -> DataFrame:
    """The stage map with each stage's pipeline display order (NULL when the pipeline is missing)."""
    order = pipelines.select(F.col("id").alias("_pipeline_key"), F.col("display_order").alias("PipelineOrder"))
    sm = stage_map(stages, rules)
    return sm.join(maybe_broadcast(order), key(sm["pipeline_id"]) == key(order["_pipeline_key"]), "left").drop(
        "_pipeline_key"
    )


def _funnel_stages(placed: DataFrame, rules: PipelineRules) -> DataFrame:
    """The matrix's stage columns for every row of the stage map, by the key of its stage."""
    return placed.select(
        F.lit(False).alias("_is_win"),
        key("stage_id").alias("_stage_key"),
        F.lit(rules.funnel_source_name).alias("SourcePipeline"),
        F.col("pipeline_label").alias("PipelineLabel"),
        "StageName",
        "StageGroup",
        "StageGroupOrder",
        "StageOrder",
        "PipelineOrder",
        F.col("is_closed").alias("IsClosed"),
        F.col("probability").alias("StageProbability"),
        F.col("pipeline_id").alias("PipelineID"),
    )


def _win_stage(spark: SparkSession, rules: PipelineRules) -> DataFrame:
    """The constant stage columns of cross-sell wins, whose pipeline label is their own deal type."""
    return spark.range(1).select(
        F.lit(True).alias("_is_win"),
        F.lit("").alias("_stage_key"),
        F.lit(rules.cross_sell_source_name).alias("SourcePipeline"),
        F.lit(None).cast("string").alias("PipelineLabel"),
        F.lit(rules.cross_sell_stage_name).alias("StageName"),
        F.lit(rules.cross_sell_group_name).alias("StageGroup"),
        F.lit(rules.cross_sell_group_order).alias("StageGroupOrder"),
        F.lit(rules.cross_sell_stage_order).alias("StageOrder"),
        F.lit(rules.cross_sell_pipeline_order).alias("PipelineOrder"),
        F.lit("true").alias("IsClosed"),
        F.lit(1.0).cast("float").alias("StageProbability"),
        F.lit(rules.sales_pipeline_id).alias("PipelineID"),
    )


def _is_win(rules: PipelineRules) -> Column:
    """A won deal of the sales pipeline that carries an advisory deal type."""
    return (
        key_equals("Pipeline", rules.sales_pipeline_id)
        & (F.col("IsClosedWon") == 1)
        & F.col("BSDealType").isNotNull()
        & (key("BSDealType") != rules.no_deal_type_value)
    )


def _at_stages(
    deals: DataFrame,
    stages: DataFrame,
    branches: Sequence[bool],
    contacts: DataFrame | None,
    companies: DataFrame | None,
    as_of: AsOf,
    rules: PipelineRules,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Each real deal with its stage columns and measures, in the funnel branch (False), as a cross-sell win (True) or both."""
    belongs = {False: F.col("DealStage").isNotNull(), True: _is_win(rules)}
    stage_key = {False: key("DealStage"), True: F.lit("")}
    real = deals.where(not_test_deal(rules) & reduce(lambda a, b: a | b, [belongs[branch] for branch in branches]))
    tags = [F.when(belongs[branch], F.struct(F.lit(branch).alias("is_win"), stage_key[branch].alias("stage_key"))) for branch in branches]
    tag = tags[0] if len(tags) == 1 else F.explode(F.array_compact(F.array(*tags)))
    tagged = real.select("*", tag.alias("_tag"))
    at = (tagged["_tag.is_win"] == stages["_is_win"]) & (tagged["_tag.stage_key"] == stages["_stage_key"])
    enriched = attach_parties(tagged.join(maybe_broadcast(stages), at), contacts, companies, max_bytes)
    return enriched.select(
        "SourcePipeline",
        F.when(F.col("_is_win"), F.col("BSDealType")).otherwise(F.col("PipelineLabel")).alias("PipelineLabel"),
        *STAGE_COLUMNS[2:],
        *_deal_columns(as_of, rules, F.col("StageName")),
    )


def funnel_deals(
    deals: DataFrame,
    stages: DataFrame,
    pipelines: DataFrame,
    contacts: DataFrame | None,
    companies: DataFrame | None,
    as_of: AsOf = None,
    rules: PipelineRules = DEFAULT_PIPELINE_RULES,
) -> DataFrame:
    """Branch one: each non-test deal at every stage-map row of its stage, with all measures."""
    funnel = _funnel_stages(_placed_stages(stages, pipelines, rules), rules)
    return _at_stages(deals, funnel, [False], contacts, companies, as_of, rules)


def cross_sell_wins(
    deals: DataFrame,
    contacts: DataFrame | None,
    companies: DataFrame | None,
    as_of: AsOf = None,
    rules: PipelineRules = DEFAULT_PIPELINE_RULES,
) -> DataFrame:
    """Branch three: won sales-pipeline deals with an advisory deal type, at a constant stage."""
    return _at_stages(deals, _win_stage(deals.sparkSession, rules), [True], contacts, companies, as_of, rules)


def stage_placeholders(
    stages: DataFrame,
    pipelines: DataFrame,
    rules: PipelineRules = DEFAULT_PIPELINE_RULES,
    placed: DataFrame | None = None,
) -> DataFrame:
    """Branch two: one row per stage position, with the greatest closed flag and probability."""
    if placed is None:
        placed = _placed_stages(stages, pipelines, rules)
    grouped = placed.groupBy(
        F.col("pipeline_label").alias("PipelineLabel"),
        F.col("pipeline_id").alias("PipelineID"),
        "StageName",
        "StageGroup",
        "StageGroupOrder",
        "StageOrder",
        "PipelineOrder",
    ).agg(F.max("is_closed").alias("IsClosed"), F.max("probability").alias("StageProbability"))
    return grouped.select(F.lit(rules.funnel_source_name).alias("SourcePipeline"), *STAGE_COLUMNS[1:])


def stage_matrix(
    deals: DataFrame,
    stages: DataFrame,
    pipelines: DataFrame,
    contacts: DataFrame | None,
    companies: DataFrame | None,
    as_of: AsOf = None,
    rules: PipelineRules = DEFAULT_PIPELINE_RULES,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """All three branches in the 49 matrix columns; a bag union, no de-duplication.

    Contacts and companies of up to `max_bytes` are broadcast. With 0 Spark chooses by their size at each read.
    """
    placed = _placed_stages(stages, pipelines, rules)
    both = _funnel_stages(placed, rules).unionByName(_win_stage(deals.sparkSession, rules))
    placed_deals = _at_stages(deals, both, [False, True], contacts, companies, as_of, rules, max_bytes)
    holders = stage_placeholders(stages, pipelines, rules, placed).select(
        *STAGE_COLUMNS, *[F.lit(None).cast(MATRIX_TYPES[c]).alias(c) for c in DEAL_COLUMNS]
    )
    # Both sides already carry the matrix types (the placeholders as typed NULLs), so the union
    # lines columns up by name without casts.
    return placed_deals.unionByName(holders).select(*MATRIX_COLUMNS)


def publish_matrix_view(spark: SparkSession, matrix: DataFrame, name: str = "stage_matrix_view") -> DataFrame:
    """Register `matrix` under `name`, replacing an earlier definition, and read it back by name.

    The view stores the plan, not rows: with an unset report date each read evaluates today's date, and
    a matrix built without broadcast bounds joins contacts and companies as their size at the time asks for.
    Other sessions of the application read it as `global_temp.<name>`. Files added to the inputs later
    show after `REFRESH TABLE` with that name.
    """
    matrix.createOrReplaceGlobalTempView(name)
    matrix.createOrReplaceTempView(name)
    return spark.table(name)


def matrix_report(matrix: DataFrame) -> DataFrame:
    """Distinct deals per (source, pipeline label, stage group): the cells of the report cross-tab.

    Labels that differ only in trailing spaces are one. A cell holding only placeholders counts 0. PipelineOrder is the smallest known order of the
    pipeline label across the whole matrix, so every cell of a report row sorts together.
    """
    cells = matrix.groupBy("SourcePipeline", key("PipelineLabel").alias("PipelineLabel"), "StageGroup").agg(
        F.countDistinct("DealID").alias("deal_count"),
        F.min("StageGroupOrder").alias("StageGroupOrder"),
        F.min("PipelineOrder").alias("_cell_order"),
    )
    row = Window.partitionBy("SourcePipeline", "PipelineLabel")
    return cells.select(
        "SourcePipeline",
        "PipelineLabel",
        "StageGroup",
        "StageGroupOrder",
        F.min("_cell_order").over(row).alias("PipelineOrder"),
        "deal_count",
    )


def matrix_report_wide(report: DataFrame, groups: list[str | None]) -> DataFrame:
    """The report laid out wide: one row per pipeline label, one column per stage group.

    `groups` fixes the columns and their order, so the output schema does not depend on the data.
    A NULL cell means the pipeline has no such stage; 0 means the stage is empty.
    """
    return spread_cells(report, ["SourcePipeline", "PipelineLabel", "PipelineOrder"], "StageGroup", "deal_count", groups)


def matrix_weighted_values(matrix: DataFrame) -> DataFrame:
    """Weighted value and expected fee revenue per cell, each distinct deal counted once."""
    per_deal = (
        matrix.where(F.col("DealID").isNotNull())
        .groupBy("SourcePipeline", "PipelineLabel", "StageGroup", "DealID")
        .agg(
            F.max("ExpectedWeightedValue").alias("_ewv"),
            F.max("ProbabilityExpectedFeeRevenue").alias("_fee"),
        )
    )
    return per_deal.groupBy("SourcePipeline", "PipelineLabel", "StageGroup").agg(
        F.count("DealID").alias("deal_count"),
        F.sum("_ewv").cast(T.DecimalType(34, 6)).alias("weighted_value"),
        F.sum("_fee").cast(T.DecimalType(34, 6)).alias("fee_revenue"),
    )


def renewals_due(matrix: DataFrame) -> DataFrame:
    """Deals of the matrix whose membership renews within the window, one row per deal."""
    due = matrix.where((F.col("RenewalStatus") == DUE_SOON) & F.col("DealID").isNotNull())
    return due.groupBy("DealID").agg(
        F.first("DealName").alias("DealName"),
        F.first("ClientName").alias("ClientName"),
        F.first("CompanyName").alias("CompanyName"),
        F.first("BACMembershipTier").alias("BACMembershipTier"),
        F.first("BACRenewalDate").alias("BACRenewalDate"),
        F.first("DaysUntilRenewal").alias("DaysUntilRenewal"),
    )


def sold_not_started(
    deals: DataFrame, stages: DataFrame, companies: DataFrame, rules: PipelineRules = DEFAULT_PIPELINE_RULES
) -> DataFrame:
    """Clients with fewer deals in a product's pipeline than they bought of the product through sales.

    Deals without a company match nothing: those bought form one row per product. Deals started at any
    stage of the pipeline count, lost and exit stages included.
    """
    company = F.when(F.col("CompanyID") != NO_COMPANY, F.col("CompanyID"))
    wins = cross_sell_wins(deals, None, None, None, rules).select("DealID", company.alias("CompanyID"), key("PipelineLabel").alias("product"), "Amount")
    bought = wins.groupBy("CompanyID", "product").agg(
        F.countDistinct("DealID").alias("bought_deals"), F.coalesce(F.sum("Amount"), F.lit(0)).cast("decimal(28,2)").alias("bought_amount")
    )
    advisory = stages.where(key("pipeline_label").isin(rules.raw_pipeline_labels()))
    products = advisory.select(key("stage_id").alias("_stage_key"), display_label(rules).alias("_product")).distinct()
    real = deals.where(not_test_deal(rules)).select("DealID", company.alias("_company"), key("DealStage").alias("_stage")).where("_company IS NOT NULL")
    started = real.join(maybe_broadcast(products), F.col("_stage") == F.col("_stage_key")).groupBy("_company", "_product").agg(
        F.countDistinct("DealID").alias("_started")
    )
    both = bought.join(started, (F.col("CompanyID") == F.col("_company")) & (F.col("product") == F.col("_product")), "left")
    behind = both.withColumn("started_deals", F.coalesce("_started", F.lit(0))).where("bought_deals > started_deals")
    firms = companies.select(F.col("CompanyID").alias("_company_id"), F.col("Name").alias("CompanyName"))
    return lookup(behind, firms, ["CompanyID"], ["_company_id"]).select(
        "CompanyID", "product", "CompanyName", "bought_deals", "started_deals", (F.col("bought_deals") - F.col("started_deals")).alias("missing_deals"), "bought_amount"
    )
