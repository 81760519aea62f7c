"""How deals moved through their stages, from the successive versions of the raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealgrid.functions.expressions import days_between, key, report_date
from dealgrid.functions.joins import maybe_broadcast
from dealgrid.operators.cleaning import amount_value
from dealgrid.operators.deals import AsOf, not_test_deal
from dealgrid.operators.upsert import versions
from dealgrid.rules import DEFAULT_PIPELINE_RULES, PipelineRules

VALUE = "decimal(28,2)"


def deal_stage_history(full: DataFrame, updates: DataFrame, as_of: AsOf = None) -> DataFrame:
    """One row per stay of a deal in a stage: when it entered and left, and the midnights between.

    Of versions with one modified time the same wins as in the merge of the extracts. An archived
    version ends a stay and starts none. All steps share one shuffle by deal.
    """
    ranked = F.struct("_source_rank", "extracted_at", "archived", key("dealstage").alias("dealstage"))
    by_deal = versions(full, updates).select("hs_object_id", "hs_lastmodifieddate", ranked.alias("version")).repartition("hs_object_id")
    counted = by_deal.groupBy("hs_object_id", "hs_lastmodifieddate").agg(F.max("version").alias("version"))
    order = Window.partitionBy("hs_object_id").orderBy("hs_lastmodifieddate")
    # The stage a version stands in: NULL if archived, so that it differs from a version without a stage.
    standing = F.when(~F.col("version.archived"), F.struct(F.col("version.dealstage").alias("dealstage")))
    placed = counted.select("hs_object_id", F.col("hs_lastmodifieddate"), standing.alias("standing"))
    moves = placed.withColumn("before", F.lag("standing").over(order)).where(~F.col("standing").eqNullSafe(F.col("before")))
    stays = moves.withColumn("left_at", F.lead("hs_lastmodifieddate").over(order)).where(F.col("standing").isNotNull())
    until = F.coalesce(F.to_date("left_at"), report_date(as_of))
    return stays.select(
        "hs_object_id",
        F.col("standing.dealstage").alias("dealstage"),
        F.col("hs_lastmodifieddate").alias("entered_at"),
        "left_at",
        days_between("hs_lastmodifieddate", until).alias("days_in_stage"),
    )


def stage_group_month_ends(history: DataFrame, stage_map: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Deals standing in each pipeline's stage groups at the end of every month before the report date.

    A deal stands in one stay at a time, so stays are counted by stage and months spanned before
    they are spread over the months: what is spread grows with stages and months, not with deals.
    """
    month = lambda day: F.trunc(day, "MM")
    left = F.least(month(report_date(as_of)), month(F.col("left_at")))
    spans = history.groupBy(
        F.col("dealstage"), month(F.col("entered_at")).alias("first"), F.add_months(left, -1).alias("last")
    ).agg(F.count(F.lit(1)).alias("deals"))
    months = F.when(F.col("first") <= F.col("last"), F.sequence("first", "last", F.expr("INTERVAL 1 MONTH")))
    standing = spans.select("dealstage", "deals", F.explode(months).alias("month"))
    places = stage_map.groupBy(key("stage_id").alias("stage_key"), F.col("pipeline_label").alias("PipelineLabel"), "StageGroup").agg(
        F.min("StageGroupOrder").alias("StageGroupOrder")
    )
    placed = standing.join(maybe_broadcast(places), F.col("dealstage") == F.col("stage_key"))
    return placed.groupBy(F.last_day("month").alias("month_end"), "PipelineLabel", "StageGroup").agg(
        F.min("StageGroupOrder").alias("StageGroupOrder"), F.sum("deals").alias("deal_count")
    )


def pipeline_value_bridge(full: DataFrame, updates: DataFrame, stage_map: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per month end and pipeline label: open value a month earlier, what changed it, and open value now.

    A deal's state at a month's end is its last version before the next month; of versions with one
    modified time the same wins as in the merge of the extracts. Only months with a new version are worked out
    per deal. The unchanged months between are summed by their span before they are spread.
    """
    month = lambda time: F.trunc(time, "MM")
    rank = F.struct(
        "hs_lastmodifieddate",
        "_source_rank",
        "extracted_at",
        "archived",
        key("dealstage").alias("dealstage"),
        F.coalesce(amount_value(), F.lit(0)).cast("decimal(18,2)").alias("value"),
        F.coalesce(key("hs_is_closed_won") == "true", F.lit(False)).alias("won"),
    )
    last = versions(full, updates).groupBy("hs_object_id", month(F.col("hs_lastmodifieddate")).alias("month")).agg(F.max(rank).alias("version"))
    places = stage_map.where(F.coalesce(F.col("is_closed") != "true", F.lit(True)))
    places = places.groupBy(key("stage_id").alias("stage_key")).agg(F.collect_set("pipeline_label").alias("labels"))
    placed = last.join(maybe_broadcast(places), F.col("version.dealstage") == F.col("stage_key"), "left")
    none = F.array().cast("array<string>")
    labels = F.when(~F.col("version.archived"), F.col("labels"))
    state = F.struct(F.coalesce(labels, none).alias("labels"), F.col("version.value").alias("value"), (F.col("version.won") & ~F.col("version.archived")).alias("won"))
    order = Window.partitionBy("hs_object_id").orderBy("month")
    states = placed.select("hs_object_id", "month", state.alias("now")).select(
        "*", F.lag("now").over(order).alias("before"), F.lead("month").over(order).alias("next_month")
    )

    value, earlier = F.col("now.value"), F.col("before.value")
    was_open, is_open = F.array_contains(F.coalesce("before.labels", none), F.col("label")), F.array_contains("now.labels", F.col("label"))
    changed = states.withColumn("label", F.explode(F.array_union("now.labels", F.coalesce("before.labels", none))))
    part = lambda cond, amount: F.sum(F.when(cond, amount).otherwise(0)).cast(VALUE)
    changes = changed.groupBy("month", "label").agg(
        part(was_open, earlier).alias("opening_value"),
        part(is_open & ~was_open, value).alias("entered_value"),
        part(was_open & ~is_open & F.col("now.won"), earlier).alias("won_value"),
        part(was_open & ~is_open & ~F.col("now.won"), earlier).alias("left_value"),
        part(was_open & is_open, value - earlier).alias("revalued"),
        part(is_open, value).alias("closing_value"),
    )

    past = F.add_months(month(report_date(as_of)), -1)  # the last month that ended before the report date
    until = F.coalesce(F.add_months("next_month", -1), past)
    spans = states.select(F.explode("now.labels").alias("label"), F.add_months("month", 1).alias("first"), F.least(until, past).alias("last"), value.alias("value"))
    spans = spans.where("first <= last").groupBy("label", "first", "last").agg(F.sum("value").cast(VALUE).alias("value"))
    months = spans.select("label", "value", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    zero = F.lit(0).cast(VALUE)
    same = months.select(
        "month", "label", F.col("value").alias("opening_value"), *[zero.alias(c) for c in ("entered_value", "won_value", "left_value", "revalued")], F.col("value").alias("closing_value")
    )
    amounts = [c for c in same.columns if c not in ("month", "label")]
    return changes.unionByName(same).where(F.col("month") <= past).groupBy(F.last_day("month").alias("month_end"), F.col("label").alias("PipelineLabel")).agg(
        *[F.sum(c).cast(VALUE).alias(c) for c in amounts]
    )


def stage_conversion(
    current: DataFrame, history: DataFrame, stages: DataFrame, stage_map: DataFrame, rules: PipelineRules = DEFAULT_PIPELINE_RULES
) -> DataFrame:
    """Per stage of the report: its set win probability and the share of decided deals won after reaching it.

    `current` holds the merged raw deals. A deal is lost if it stands in a lost or exit stage of any
    pipeline, and counts once for a stage however often it returned there.
    """
    lost = stages.where(F.trim("stage_label").isin(list(rules.excluded_stage_labels))).select(key("stage_id").alias("lost_key")).distinct()
    real = current.withColumn("DealName", F.col("dealname")).where(not_test_deal(rules)).select("hs_object_id", key("dealstage").alias("stands_in"), (key("hs_is_closed_won") == "true").alias("flag"))
    won = F.coalesce("flag", F.lit(False))
    judged = real.join(maybe_broadcast(lost), F.col("stands_in") == F.col("lost_key"), "left").select(
        F.col("hs_object_id").alias("id"), won.alias("won"), (~won & F.col("lost_key").isNotNull()).alias("lost")
    )
    reached = history.select("hs_object_id", F.col("dealstage").alias("reached")).distinct().join(judged, F.col("hs_object_id") == F.col("id"))
    counts = reached.groupBy("reached").agg(
        F.count(F.lit(1)).alias("reached_deals"), F.count_if("won").alias("won_deals"), F.count_if("lost").alias("lost_deals")
    )
    places = stage_map.groupBy(F.col("pipeline_label").alias("PipelineLabel"), key("stage_id").alias("stage_id"), "StageName").agg(
        F.max("probability").alias("StageProbability")
    )
    found = places.join(counts, F.col("stage_id") == F.col("reached"), "left").drop("reached").fillna(0, ["reached_deals", "won_deals", "lost_deals"])
    decided = F.col("won_deals") + F.col("lost_deals")
    return found.withColumn("won_share", F.when(decided > 0, F.col("won_deals") / decided))
