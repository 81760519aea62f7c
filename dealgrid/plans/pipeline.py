"""Jobs of the pipeline report: the stage map, deal derivations and the matrix with its summaries.

Each job takes the Spark session and the folder holding the input tables, and returns a DataFrame.
The report date comes from the session (see `dealgrid.plans.context`): unset, every run uses the
date it reads the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealgrid.functions.joins import DEFAULT_BROADCAST_BYTES
from dealgrid.operators import cleaning as C
from dealgrid.operators import deals as D
from dealgrid.operators import history as H
from dealgrid.operators import matrix as M
from dealgrid.operators import stages as S
from dealgrid.operators import upsert as U
from dealgrid.operators import velocity as V
from dealgrid.plans.context import fresh_path, read_published, report_as_of
from dealgrid.plans.maintenance import clean_deal_load, quarantined_deals
from dealgrid.plans.runs import read_result_set, run_result_sets
from dealgrid.rules import DEFAULT_PIPELINE_RULES
from dealgrid.sources.tables import Tables

MATRIX_INPUTS = ("crm_deals", "deal_stages", "deal_pipelines", "crm_contacts", "crm_companies")


def scope_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages of the eleven advisory pipelines, labels trimmed, lost and exit stages removed."""
    return S.scope_stages(Tables(spark, data_dir)["deal_stages"])


def label_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-scope stage with its pipeline's display name instead of the short raw label."""
    return S.label_funnels(S.scope_stages(Tables(spark, data_dir)["deal_stages"]))


def normalize_stage_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-scope stage's report name (two legacy labels fixed) and its order in the pipeline."""
    return S.normalize_stage_names(S.scope_stages(Tables(spark, data_dir)["deal_stages"]))


def group_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each in-scope stage's cross-pipeline stage group and group order (unknown labels: own group, 99)."""
    return S.group_stages(S.scope_stages(Tables(spark, data_dir)["deal_stages"]))


def stage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's full stage map: display label, report name, order and group of each stage."""
    return S.stage_map(Tables(spark, data_dir)["deal_stages"])


def drop_test_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned deals that have a name and no test marker in it."""
    return D.drop_test_deals(Tables(spark, data_dir)["crm_deals"]).select("DealID", "DealName")


def attach_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned deal's contact full name and company name."""
    t = Tables(spark, data_dir)
    deals = t["crm_deals"].select("DealID", "ContactID", "CompanyID")
    return D.attach_parties(deals, t["crm_contacts"], t["crm_companies"]).select("DealID", "ClientName", "CompanyName")


def create_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned deal's creation date, month label and year, from its UTC creation time."""
    return D.create_period(Tables(spark, data_dir)["crm_deals"])


def stage_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each cleaned deal has spent in its current stage as of the report date."""
    return D.stage_age(Tables(spark, data_dir)["crm_deals"], report_as_of(spark))


def weighted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned deal's value and success fee weighted by its own win probability."""
    return D.weighted_values(Tables(spark, data_dir)["crm_deals"])


def membership_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned deal's membership tier under its report name."""
    return D.membership_tier(Tables(spark, data_dir)["crm_deals"])


def renewal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to membership renewal, the renewal bucket and days as member, as of the report date."""
    return D.renewal_status(Tables(spark, data_dir)["crm_deals"], report_as_of(spark))


def funnel_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix branch one: each real advisory deal at its mapped stage, with every derived measure."""
    t = Tables(spark, data_dir)
    return M.funnel_deals(
        t["crm_deals"], t["deal_stages"], t["deal_pipelines"], t["crm_contacts"], t["crm_companies"], report_as_of(spark)
    )


def cross_sell_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix branch three: won sales-pipeline deals that carry an advisory deal type."""
    t = Tables(spark, data_dir)
    return M.cross_sell_wins(t["crm_deals"], t["crm_contacts"], t["crm_companies"], report_as_of(spark))


def stage_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix branch two: one deal-less row per stage position, so empty stages still show."""
    t = Tables(spark, data_dir)
    return M.stage_placeholders(t["deal_stages"], t["deal_pipelines"])


def build_matrix(spark: SparkSession, data_dir: str, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """The matrix as a lazy DataFrame, after every input passed its schema check."""
    t = Tables(spark, data_dir)
    t.validate(MATRIX_INPUTS)
    return M.stage_matrix(
        t["crm_deals"],
        t["deal_stages"],
        t["deal_pipelines"],
        t["crm_contacts"],
        t["crm_companies"],
        report_as_of(spark),
        max_bytes=max_bytes,
    )


def counted_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix without contact and company names, for reports that only count and sum deals."""
    t = Tables(spark, data_dir)
    return M.stage_matrix(t["crm_deals"], t["deal_stages"], t["deal_pipelines"], None, None, report_as_of(spark))


def stage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix, publish it as a new version of the matrix table, and read that version back.

    The new version replaces the previous one whole for readers; nothing earlier is rewritten.
    """
    build_matrix(spark, data_dir).write.parquet(fresh_path(spark, "stage_matrix", data_dir))
    return read_published(spark, "stage_matrix", data_dir)


def publish_matrix_view(spark: SparkSession, data_dir: str, name: str = "stage_matrix_view") -> DataFrame:
    """Register the matrix as a view for report tools (replacing any earlier one) and read it back."""
    return M.publish_matrix_view(spark, build_matrix(spark, data_dir, max_bytes=0), name)


def matrix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers of the report's cross-tab: distinct deals per pipeline label and stage group."""
    return M.matrix_report(counted_matrix(spark, data_dir))


def matrix_weighted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted pipeline value and expected fee revenue per pipeline label and stage group."""
    return M.matrix_weighted_values(counted_matrix(spark, data_dir))


def renewals_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix deals whose membership renews within ninety days, one row per deal."""
    return M.renewals_due(build_matrix(spark, data_dir))


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the matrix and its reports for one report date and publish them together as one version.

    The manifest is written last and makes the version the one that `read_result_set` finds, so all
    four tables change at once, for every session.
    """
    t = Tables(spark, data_dir)
    t.validate(MATRIX_INPUTS)
    as_of = report_as_of(spark) or spark.range(1).select(F.current_date()).first()[0]
    out = fresh_path(spark, "report_refresh", data_dir)
    built = M.stage_matrix(t["crm_deals"], t["deal_stages"], t["deal_pipelines"], t["crm_contacts"], t["crm_companies"], as_of)
    built.write.parquet(f"{out}/stage_matrix")
    matrix = spark.read.parquet(f"{out}/stage_matrix")
    results = {
        "stage_matrix": None,
        "matrix_report": lambda: M.matrix_report(matrix),
        "matrix_weighted_values": lambda: M.matrix_weighted_values(matrix),
        "renewals_due": lambda: M.renewals_due(matrix),
    }
    run_result_sets(spark, results, out)
    rows = [(name, read_result_set(spark, "report_refresh", data_dir, name).count(), as_of) for name in results]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, as_of date")


def deal_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each deal spent in each stage, from the successive versions in the raw extracts."""
    t = Tables(spark, data_dir)
    return H.deal_stage_history(t["raw_deals"], t["raw_deal_updates"], report_as_of(spark))


def stage_group_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals standing in each stage group at every past month end: how the report's cross-tab developed."""
    stages = S.stage_map(Tables(spark, data_dir)["deal_stages"])
    return H.stage_group_month_ends(deal_stage_history(spark, data_dir), stages, report_as_of(spark))


def pipeline_value_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each pipeline's open value rose or fell, month by month: deals entering, won, leaving and revalued."""
    t = Tables(spark, data_dir)
    return H.pipeline_value_bridge(t["raw_deals"], t["raw_deal_updates"], S.stage_map(t["deal_stages"]), report_as_of(spark))


def stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The win probability set for each report stage beside the share of deals really won after reaching it."""
    t = Tables(spark, data_dir)
    current = U.raw_deal_upsert(t["raw_deals"], t["raw_deal_updates"])
    return H.stage_conversion(current, deal_stage_history(spark, data_dir), t["deal_stages"], S.stage_map(t["deal_stages"]))


def report_from_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's cross-tab after bringing the cleaned deals up to date with the newest raw extracts.

    The run publishes the refreshed deals as a table of its own; deals that can't be read are in the
    quarantine that `clean_deal_load` writes.
    """
    t = Tables(spark, data_dir)
    t.validate((*MATRIX_INPUTS, "raw_deals", "raw_deal_updates"))
    clean = clean_deal_load(spark, data_dir)
    refreshed = C.refreshed_deals(t["crm_deals"], clean, quarantined_deals(spark, data_dir), t["raw_deals"], t["raw_deal_updates"])
    refreshed.write.parquet(fresh_path(spark, "report_from_extracts", data_dir))
    deals = read_published(spark, "report_from_extracts", data_dir)
    return M.matrix_report(M.stage_matrix(deals, t["deal_stages"], t["deal_pipelines"], None, None, report_as_of(spark)))


def stage_group_columns(spark: SparkSession, data_dir: str) -> list[str | None]:
    """The report's stage-group columns in order: by group order, then name for unknown groups.

    Read from the stage map, which is bounded by the stage catalog, never by the deal data.
    """
    groups = (
        S.stage_map(Tables(spark, data_dir)["deal_stages"])
        .select("StageGroup", "StageGroupOrder")
        .distinct()
        .orderBy("StageGroupOrder", "StageGroup")
        .collect()
    )
    names = list(dict.fromkeys(g.StageGroup for g in groups))
    if DEFAULT_PIPELINE_RULES.cross_sell_group_name not in names:
        names.append(DEFAULT_PIPELINE_RULES.cross_sell_group_name)
    return names


def matrix_report_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report cross-tab laid out wide: a row per pipeline label, a column per stage group."""
    report = M.matrix_report(counted_matrix(spark, data_dir))
    return M.matrix_report_wide(report, stage_group_columns(spark, data_dir)).orderBy(
        "PipelineOrder", "SourcePipeline", "PipelineLabel"
    )


def pipeline_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from creation to close of closed deals per pipeline and outcome: median, 90th percentile, mean."""
    t = Tables(spark, data_dir)
    return V.pipeline_velocity(t["crm_deals"], t["deal_pipelines"])


def renewal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memberships renewing in each of the next twelve months, per tier: deals and contract value."""
    return D.renewal_forecast(Tables(spark, data_dir)["crm_deals"], report_as_of(spark))
