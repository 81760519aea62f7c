"""Deal-level derivations of the pipeline report, each a narrow projection over cleaned deals.

The `*_columns` functions return column expressions so the matrix branches can fuse every
derivation into one projection; the operator functions wrap them for use on their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealgrid.functions.expressions import days_between, full_name, key, recode, report_date
from dealgrid.functions.joins import DEFAULT_BROADCAST_BYTES, lookup
from dealgrid.rules import DEFAULT_PIPELINE_RULES, PipelineRules

AsOf = dt.date | str | None

# Renewal status of a membership that renews within the renewal window.
DUE_SOON = "Within 90 Days"


def not_test_deal(rules: PipelineRules = DEFAULT_PIPELINE_RULES, ignore_case: bool = False) -> Column:
    """True for a named deal whose name holds none of the test markers."""
    name = F.lower("DealName") if ignore_case else F.col("DealName")
    cond = name.isNotNull()
    for marker in rules.test_deal_substrings:
        cond = cond & ~name.contains(marker.lower() if ignore_case else marker)
    return cond


def drop_test_deals(deals: DataFrame, rules: PipelineRules = DEFAULT_PIPELINE_RULES, ignore_case: bool = False) -> DataFrame:
    return deals.where(not_test_deal(rules, ignore_case))


def attach_parties(
    deals: DataFrame, contacts: DataFrame | None, companies: DataFrame | None, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Add ClientName (first, space, last; a missing part is empty) and CompanyName (left lookups).

    Reports that show neither name pass no tables and get the columns as NULLs. Tables of up to
    `max_bytes` are broadcast.
    """
    if contacts is None or companies is None:
        return deals.withColumns({name: F.lit(None).cast("string") for name in ("ClientName", "CompanyName")})
    people = contacts.select(F.col("ContactID").alias("_contact_id"), "FirstName", "LastName")
    firms = companies.select(F.col("CompanyID").alias("_company_id"), F.col("Name").alias("CompanyName"))
    with_people = lookup(deals, people, ["ContactID"], ["_contact_id"], "left", max_bytes)
    with_firms = lookup(with_people, firms, ["CompanyID"], ["_company_id"], "left", max_bytes)
    return with_firms.withColumn("ClientName", full_name("FirstName", "LastName")).drop(
        "_contact_id", "_company_id", "FirstName", "LastName"
    )


def _named(columns: dict[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def create_period_columns() -> dict[str, Column]:
    """CreateDate, CreateMonth ('yyyy-MM') and CreateYear, read from the zone-less UTC time as is."""
    created = F.col("CreatedAtUTC")
    return {
        "CreateDate": created,
        "CreateMonth": F.date_format(created, "yyyy-MM"),
        "CreateYear": F.year(created),
    }


def create_period(deals: DataFrame) -> DataFrame:
    return deals.select("DealID", *_named(create_period_columns()))


def stage_age_columns(as_of: AsOf = None) -> dict[str, Column]:
    """StageEntryDate (the stored instant) and the midnights crossed from it to the report date."""
    entry = F.col("TimeInCurrentStage")
    return {
        "StageEntryDate": entry,
        "DaysInCurrentStage": days_between(entry, report_date(as_of)),
    }


def stage_age(deals: DataFrame, as_of: AsOf = None) -> DataFrame:
    return deals.select("DealID", *_named(stage_age_columns(as_of)))


def weighted_value_columns() -> dict[str, Column]:
    """Value and fee weighted by the deal's own probability: exact decimal products, no rounding."""
    p = F.col("DealStageProbability")
    return {
        "ExpectedWeightedValue": F.col("EstimatedValue") * p,
        "ProbabilityExpectedFeeRevenue": F.col("SuccessFee") * p,
    }


def weighted_values(deals: DataFrame) -> DataFrame:
    return deals.select("DealID", *_named(weighted_value_columns()))


def membership_tier_column(rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> Column:
    """The tier's report name (exact match, trailing spaces ignored); other values pass through."""
    tier = F.col("BACMembershipTier")
    mapped = recode(key(tier), rules.tier_renames)
    return F.when(mapped == key(tier), tier).otherwise(mapped)


def membership_tier(deals: DataFrame, rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> DataFrame:
    return deals.select("DealID", membership_tier_column(rules).alias("BACMembershipTier"))


def renewal_columns(
    as_of: AsOf = None,
    rules: PipelineRules = DEFAULT_PIPELINE_RULES,
    stage_name: Column | None = None,
) -> dict[str, Column]:
    """DaysUntilRenewal, RenewalStatus and DaysAsMember as of the report date.

    With `stage_name`, a past-due renewal of a deal in the delivered stage gets its own status.
    """
    today = report_date(as_of)
    renewal = F.col("BACRenewalDate")
    days = days_between(today, renewal)
    status = F.when(renewal.isNull(), F.lit("No Renewal Date"))
    if stage_name is not None:
        status = status.when((days < 0) & (stage_name == rules.delivered_stage_name), F.lit("Past Due - Delivered"))
    status = (
        status.when(days < 0, F.lit("Past Due"))
        .when(days <= rules.renewal_window_days, F.lit(DUE_SOON))
        .otherwise(F.lit("Active"))
    )
    return {
        "DaysUntilRenewal": days,
        "RenewalStatus": status,
        "DaysAsMember": days_between(F.col("BACMembershipStartDate"), today),
    }


def renewal_status(deals: DataFrame, as_of: AsOf = None, rules: PipelineRules = DEFAULT_PIPELINE_RULES) -> DataFrame:
    return deals.select("DealID", *_named(renewal_columns(as_of, rules)))


def renewal_forecast(
    deals: DataFrame, as_of: AsOf = None, months: int = 12, rules: PipelineRules = DEFAULT_PIPELINE_RULES
) -> DataFrame:
    """Memberships renewing in each of the next `months` calendar months, per report tier.

    Non-test deals whose renewal date falls on or after the report date and before the same day
    `months` months later; per renewal month ('yyyy-MM') and recoded tier: deals and their total
    contract value. A plain aggregation, so a busy month combines map-side like any other.
    """
    today = report_date(as_of)
    renewal = F.col("BACRenewalDate")
    due = deals.where(
        not_test_deal(rules) & (renewal >= today) & (renewal < F.add_months(today, months))
    )
    return (
        due.groupBy(
            F.date_format(renewal, "yyyy-MM").alias("renewal_month"),
            membership_tier_column(rules).alias("BACMembershipTier"),
        )
        .agg(F.count(F.lit(1)).alias("deal_count"), F.sum("TCV").alias("total_tcv"))
        .orderBy("renewal_month", F.col("BACMembershipTier").asc_nulls_first())
    )
