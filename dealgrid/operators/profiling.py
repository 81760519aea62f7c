"""CRM profiling: value counts, stage lookups, referential integrity, the cross-tab and metadata.

These queries read the stage export as stored: no trimming of leading spaces, relabelling, lost-stage
filter or test-deal filter. Text is compared with trailing spaces ignored, as the CRM's warehouse did.
Every aggregate runs as a partial aggregate before its shuffle, so a hot value never funnels its rows
through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealgrid.functions.expressions import WEIGHT, column_names, count_rows, key, narrow, top_n, weight
from dealgrid.functions.joins import maybe_broadcast
from dealgrid.rules import DEFAULT_PIPELINE_RULES


# What the value counts of raw deals group by.
COUNTED = ["cv_deal_type", "pipeline", "dealstage", "hs_is_closed_won"]


def deal_summary(raw: DataFrame) -> DataFrame:
    """Raw deals summarised for all counts in one scan, by two sets of columns.

    Rows with `by_deal` 0 hold the number of rows for each combination of the counted columns, the
    others each distinct pair of deal and stage. See `counted_rows` and `staged_deals`.
    """
    trimmed = raw.select("hs_object_id", *[key(c).alias(c) for c in COUNTED])
    columns = ["hs_object_id", *COUNTED]
    sets = trimmed.groupingSets([COUNTED, ["hs_object_id", "dealstage"]], *columns)
    return sets.agg((1 - F.grouping("hs_object_id")).alias("by_deal"), F.count(F.lit(1)).alias(WEIGHT))


def counted_rows(summary: DataFrame) -> DataFrame:
    """The summary as rows to count: one for each combination of values, with its number of raw rows."""
    return summary.where("by_deal = 0").select(*COUNTED, WEIGHT)


def staged_deals(summary: DataFrame) -> DataFrame:
    """The summary as deals to tell apart: each deal once for every stage it was seen in."""
    return summary.where("by_deal = 1").select("hs_object_id", "dealstage")


def value_counts(df: DataFrame, column: str, count_name: str = "deal_count", keep_null: bool = False) -> DataFrame:
    """Rows per value of `column` (trailing spaces ignored, value shown trimmed), largest first."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return (
        src.groupBy(key(column).alias(column))
        .agg(count_rows(df).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(column).asc_nulls_first())
    )


def deal_type_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-NULL deal type value, largest first (repeated rows count each time)."""
    return value_counts(df, column, "deal_count", keep_null=False)


def funnel_usage(df: DataFrame, column: str) -> DataFrame:
    """Rows per pipeline id, NULL kept as its own row, largest first."""
    return value_counts(df, column, "deal_count", keep_null=True)


def funnel_catalog(stages: DataFrame) -> DataFrame:
    """Distinct (pipeline_id, pipeline_label) pairs of the stage export without trailing spaces, by label."""
    return (
        stages.select(key("pipeline_id").alias("pipeline_id"), key("pipeline_label").alias("pipeline_label"))
        .distinct()
        .orderBy(F.col("pipeline_label").asc_nulls_first(), F.col("pipeline_id").asc_nulls_first())
    )


def sample_rows(df: DataFrame, columns: Sequence[str], where_not_null: str, n: int = 20) -> DataFrame:
    """Any `n` rows with a non-NULL `where_not_null`, projected to `columns`; stable across runs.

    A top-n over all projected columns fixes which rows are chosen without sorting the input.
    """
    eligible = df.where(F.col(where_not_null).isNotNull()).select(*columns)
    return top_n(eligible, n, [])


def stage_catalog(stages: DataFrame, labels: Sequence[str] = DEFAULT_PIPELINE_RULES.long_pipeline_labels) -> DataFrame:
    """Stages of the pipelines named by long label, as stored, by label then display order."""
    return (
        stages.where(key("pipeline_label").isin(list(labels)))
        .select("pipeline_label", "stage_label", "stage_id", "display_order", "probability", "is_closed")
        .orderBy(
            F.col("pipeline_label").asc_nulls_first(),
            F.col("display_order").asc_nulls_first(),
            F.col("stage_id").asc_nulls_first(),
        )
    )


def _stage_lookup(stages: DataFrame, *columns: str) -> DataFrame:
    return maybe_broadcast(stages.select(F.col("stage_id").alias("_stage_key"), *columns))


def _with_stage(deals: DataFrame, stages: DataFrame, how: str, *columns: str) -> DataFrame:
    lookup = _stage_lookup(stages, *columns)
    return deals.join(lookup, key(deals["dealstage"]) == key(lookup["_stage_key"]), how)


def stage_join_preview(raw: DataFrame, stages: DataFrame, n: int = 50) -> DataFrame:
    """Raw deals with a pipeline, left-joined to their stage labels; the first `n` by pipeline id."""
    joined = _with_stage(raw.where(F.col("pipeline").isNotNull()), stages, "left", "pipeline_label", "stage_label")
    out = joined.select("dealname", "pipeline", "dealstage", "pipeline_label", "stage_label")
    return top_n(out, n, [F.col("pipeline").asc_nulls_first()])


def orphan_stage_audit(raw: DataFrame, stages: DataFrame) -> DataFrame:
    """One row: joined rows, rows whose stage resolves to no stage row, and rows whose stage does.

    The left join repeats a deal for each stage row of a duplicated stage id, as the audit intends.
    The sums stay NULL on empty input, like SQL's SUM over no rows.
    """
    joined = _with_stage(narrow(raw, "dealstage"), stages, "left", F.lit(True).alias("_hit"))
    return joined.agg(
        count_rows(joined).alias("total_deals"),
        F.sum(F.when(F.col("_hit").isNull(), weight(joined)).otherwise(0)).alias("orphaned_stages"),
        F.sum(F.when(F.col("_hit").isNotNull(), weight(joined)).otherwise(0)).alias("matched_stages"),
    )


def orphan_stage_deals(raw: DataFrame, stages: DataFrame) -> DataFrame:
    """Raw deal rows whose stage id is NULL or matches no stage row, unchanged."""
    lookup = maybe_broadcast(stages.select(key("stage_id").alias("_stage_key")).distinct())
    return raw.join(lookup, key(raw["dealstage"]) == lookup["_stage_key"], "left_anti")


def closed_flag_profile(stages: DataFrame) -> DataFrame:
    """Distinct (is_closed, probability, stage_label) among stages with a closed flag."""
    return (
        stages.where(F.col("is_closed").isNotNull())
        .select("is_closed", "probability", key("stage_label").alias("stage_label"))
        .distinct()
        .orderBy(
            F.col("is_closed").asc_nulls_first(),
            F.col("probability").asc_nulls_first(),
            F.col("stage_label").asc_nulls_first(),
        )
    )


def closed_won_counts(raw: DataFrame) -> DataFrame:
    """Rows per closed-won flag value, NULL kept; unordered."""
    return raw.groupBy(key("hs_is_closed_won").alias("hs_is_closed_won")).agg(count_rows(raw).alias("cnt"))


def _in_listed_stages(raw: DataFrame, stages: DataFrame, labels: Sequence[str]) -> DataFrame:
    listed = stages.where(key("pipeline_label").isin(list(labels)))
    lookup = _stage_lookup(
        listed, key("pipeline_label").alias("deal_type"), key("stage_label").alias("stage_label")
    )
    deals = raw.select("hs_object_id", "dealstage").where(F.col("dealstage").isNotNull())
    return deals.join(lookup, key(deals["dealstage"]) == key(lookup["_stage_key"]), "inner")


def stage_crosstab(
    raw: DataFrame, stages: DataFrame, labels: Sequence[str] = DEFAULT_PIPELINE_RULES.long_pipeline_labels
) -> DataFrame:
    """Distinct raw deals per (long pipeline label, stage label), sorted by both."""
    return (
        _in_listed_stages(raw, stages, labels)
        .groupBy("deal_type", "stage_label")
        .agg(F.countDistinct("hs_object_id").alias("deal_count"))
        .orderBy(F.col("deal_type").asc_nulls_first(), F.col("stage_label").asc_nulls_first())
    )


def funnel_totals(
    raw: DataFrame, stages: DataFrame, labels: Sequence[str] = DEFAULT_PIPELINE_RULES.long_pipeline_labels
) -> DataFrame:
    """Distinct raw deals per long pipeline label over all its stages, largest first."""
    return (
        _in_listed_stages(raw, stages, labels)
        .groupBy("deal_type")
        .agg(F.countDistinct("hs_object_id").alias("total_deals"))
        .orderBy(F.col("total_deals").desc(), F.col("deal_type").asc_nulls_first())
    )


# Relative standard deviation of the approximate distinct counts: 1%, so the 5% bound is 5 sigma.
APPROX_RSD = 0.01


def stage_crosstab_approx(
    raw: DataFrame,
    stages: DataFrame,
    labels: Sequence[str] = DEFAULT_PIPELINE_RULES.long_pipeline_labels,
    rsd: float = APPROX_RSD,
) -> DataFrame:
    """The cross-tab with HyperLogLog++ distinct counts: one pass, no shuffle of distinct ids."""
    return (
        _in_listed_stages(raw, stages, labels)
        .groupBy("deal_type", "stage_label")
        .agg(F.approx_count_distinct("hs_object_id", rsd).alias("deal_count"))
        .orderBy(F.col("deal_type").asc_nulls_first(), F.col("stage_label").asc_nulls_first())
    )


def funnel_totals_approx(
    raw: DataFrame,
    stages: DataFrame,
    labels: Sequence[str] = DEFAULT_PIPELINE_RULES.long_pipeline_labels,
    rsd: float = APPROX_RSD,
) -> DataFrame:
    return (
        _in_listed_stages(raw, stages, labels)
        .groupBy("deal_type")
        .agg(F.approx_count_distinct("hs_object_id", rsd).alias("total_deals"))
        .orderBy(F.col("total_deals").desc(), F.col("deal_type").asc_nulls_first())
    )


def stage_crosstab_wide(
    raw: DataFrame,
    stages: DataFrame,
    columns: Sequence[str | None],
    labels: Sequence[str] = DEFAULT_PIPELINE_RULES.long_pipeline_labels,
) -> DataFrame:
    """The cross-tab laid out wide: one column per listed stage label (0 when empty) and the row total.

    Labels that differ only in case have numbered columns; a missing label has the column `(none)`.
    """
    deals = _in_listed_stages(raw, stages, labels)
    cells = deals.rollup("deal_type", "stage_label").agg(
        F.countDistinct("hs_object_id").alias("deal_count"), F.grouping_id().alias("summed")
    )
    # 0: a cell, 1: the total of a pipeline, 3: the total of all.
    count = lambda cond: F.max(F.when(cond, F.col("deal_count")))
    names = column_names(columns)
    picked = [
        F.coalesce(count((F.col("summed") == 0) & F.col("stage_label").eqNullSafe(F.lit(label))), F.lit(0)).alias(name)
        for label, name in zip(columns, names, strict=True)
    ]
    return cells.where("summed < 3").groupBy("deal_type").agg(*picked, count(F.col("summed") == 1).alias("total_deals"))


def _typed_deals_with_funnel(raw: DataFrame, stages: DataFrame) -> DataFrame:
    typed = narrow(raw.where(F.col("cv_deal_type").isNotNull()), "cv_deal_type", "dealstage")
    return _with_stage(typed, stages, "left", "pipeline_label")


def deal_type_funnel_map(raw: DataFrame, stages: DataFrame) -> DataFrame:
    """Joined rows per (deal type, stage's pipeline label), orphans kept with a NULL label."""
    joined = _typed_deals_with_funnel(raw, stages)
    return (
        joined.groupBy(key("cv_deal_type").alias("cv_deal_type"), key("pipeline_label").alias("pipeline_label"))
        .agg(count_rows(joined).alias("cnt"))
        .orderBy(F.col("cv_deal_type").asc_nulls_first(), F.col("pipeline_label").asc_nulls_first())
    )


def deal_type_mismatches(raw: DataFrame, stages: DataFrame) -> DataFrame:
    """Joined rows whose deal type differs from the stage's pipeline label; orphans drop out."""
    joined = _typed_deals_with_funnel(raw, stages).where(key("cv_deal_type") != key("pipeline_label"))
    return (
        joined.groupBy(key("cv_deal_type").alias("cv_deal_type"), key("pipeline_label").alias("pipeline_label"))
        .agg(count_rows(joined).alias("cnt"))
        .orderBy(
            F.col("cnt").desc(), F.col("cv_deal_type").asc_nulls_first(), F.col("pipeline_label").asc_nulls_first()
        )
    )


def deal_funnel_consistency(deals: DataFrame, stages: DataFrame) -> DataFrame:
    """Distinct cleaned deals per (own pipeline, stage's pipeline) where the two disagree."""
    lookup = _stage_lookup(stages, F.col("pipeline_id").alias("stage_pipeline_id"))
    staged = deals.select("DealID", "Pipeline", "DealStage").where(F.col("DealStage").isNotNull())
    joined = staged.join(lookup, key(staged["DealStage"]) == key(lookup["_stage_key"]), "inner")
    disagree = joined.where(
        F.col("Pipeline").isNull() | (key("Pipeline") != key("stage_pipeline_id"))
    )
    return disagree.groupBy(
        key("Pipeline").alias("deal_pipeline"), key("stage_pipeline_id").alias("stage_pipeline_id")
    ).agg(F.countDistinct("DealID").alias("deal_count"))


def field_option_lookup(catalog: DataFrame, prop: str = DEFAULT_PIPELINE_RULES.lookup_property) -> DataFrame:
    """One row per option entry of every catalog row for `prop`, whatever its origin."""
    rows = catalog.where(key("name") == prop)
    option = F.col("_option")
    return rows.select(F.col("name").alias("property_name"), "origin", F.explode("options").alias("_option")).select(
        "property_name",
        "origin",
        option["label"].alias("option_label"),
        option["value"].alias("option_value"),
        option["display_order"].alias("display_order"),
        option["hidden"].alias("hidden"),
    )


def property_lookup(catalog: DataFrame, origin: str, prop: str = DEFAULT_PIPELINE_RULES.lookup_property) -> DataFrame:
    """Catalog rows of one origin ('portal' or 'api') whose name is `prop`, unchanged."""
    return catalog.where((key("name") == prop) & (F.col("origin") == origin))


def deal_option_audit(deals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Values of enumerated deal properties, with the deals that hold them and whether the CRM offers them.

    `match` is 'exact' for the label or value of an option, 'case' if only the letter case differs, else
    'none'. All properties are counted in one scan of the deals.
    """
    plain = lambda name: name.replace("_", "").lower()
    columns = {plain(f.name): f.name for f in deals.schema.fields if f.dataType.simpleString() == "string"}
    names = catalog.where("type = 'enumeration'").select(key("name").alias("name")).distinct()
    listed = names.where(F.lower(F.replace("name", F.lit("_"), F.lit(""))).isin(list(columns))).orderBy("name").collect()  # a few for each column
    held = F.array(*[F.struct(F.lit(r["name"]).alias("property_name"), key(columns[plain(r["name"])]).alias("value")) for r in listed])
    empty = F.array().cast("array<struct<property_name:string,value:string>>")
    values = deals.select(F.inline(held if listed else empty)).where("value IS NOT NULL").groupBy("property_name", "value").agg(F.count(F.lit(1)).alias("deal_count"))
    option = F.explode("options").alias("option")
    offered = catalog.select(key("name").alias("_name"), option).select("_name", F.explode(F.array(key("option.label"), key("option.value"))).alias("_offered"))
    offered = offered.where("_offered IS NOT NULL").distinct()
    same_case = offered.groupBy("_name", F.lower("_offered").alias("_lower")).agg(F.collect_set("_offered").alias("_spellings"))
    found = values.join(maybe_broadcast(same_case), (F.col("property_name") == F.col("_name")) & (F.lower("value") == F.col("_lower")), "left")
    match = F.when(F.array_contains("_spellings", F.col("value")), "exact").when(F.col("_lower").isNotNull(), "case").otherwise("none")
    return found.select("property_name", "value", "deal_count", match.alias("match"))


def _comparable(field: T.StructField) -> Column:
    """A column as text that is equal where its values are."""
    column = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        return key(column)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        column = column + F.lit(0).cast(field.dataType)  # -0.0 equals 0.0
    return F.to_json(column) if isinstance(field.dataType, (T.ArrayType, T.StructType)) else column.cast("string")


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column of table `name`: rows, missing, blank and distinct values, the most frequent, least and greatest one.

    Text is compared without trailing spaces. Values are counted by column and value before a column's
    counts meet, so neither a frequent value nor a column with many values is gathered in one task.
    """
    fields = df.schema.fields
    none = F.lit(None).cast("string")

    def measures(field: T.StructField) -> Column:
        column, is_text = F.col(field.name), isinstance(field.dataType, T.StringType)
        ordered = None if isinstance(field.dataType, (T.ArrayType, T.StructType)) else key(column) if is_text else column
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(column.isNull()).alias("null_count"),
            (F.count_if(F.trim(column) == "") if is_text else F.lit(0)).cast("long").alias("blank_count"),
            (none if ordered is None else F.min(ordered).cast("string")).alias("min_value"),
            (none if ordered is None else F.max(ordered).cast("string")).alias("max_value"),
        )

    summary = df.agg(F.array(*map(measures, fields)).alias("columns")).select(F.inline("columns"))
    pairs = F.array(*[F.struct(F.lit(f.name).alias("_column"), _comparable(f).alias("value")) for f in fields])
    counts = df.select(F.inline(pairs)).where("value IS NOT NULL").groupBy("_column", "value").agg(F.count(F.lit(1)).alias("n"))
    values = counts.groupBy("_column").agg(
        F.count(F.lit(1)).alias("distinct_count"), F.max("n").alias("top_count"), F.max_by("value", F.struct("n", "value")).alias("top_value")
    )
    joined = summary.join(values, F.col("column_name") == F.col("_column"), "left").fillna(0, ["distinct_count", "top_count"])
    return joined.select(
        F.lit(name).alias("table_name"), "column_name", "row_count", "null_count", "blank_count", "distinct_count", "top_count", "top_value", "min_value", "max_value"
    )
