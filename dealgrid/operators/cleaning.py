"""From raw deal text to typed deals, and what the two deal layers disagree on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealgrid.functions.expressions import key
from dealgrid.operators.deals import not_test_deal

# Digits in groups of three or without commas, and one or two decimals.
AMOUNT = r"^-?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]{1,2})?\z"

# Raw text column -> cleaned column.
_TEXTS = {
    "dealname": "DealName",
    "dealstage": "DealStage",
    "pipeline": "Pipeline",
    "cv_deal_type": "CVDealType",
    "hubspot_owner_id": "HubspotOwnerID",
}
CLEAN_COLUMNS = [
    "DealID", "DealName", "DealStage", "Pipeline", "CVDealType", "Amount", "IsClosedWon", "HubspotOwnerID", "CreatedAtUTC",
]


def amount_value() -> Column:
    """The raw amount as a number; NULL if it is missing or can't be read."""
    amount = F.lower(F.trim("amount"))
    return F.when(amount.rlike(AMOUNT), F.replace(amount, F.lit(","), F.lit("")).try_cast("decimal(18,2)"))


def judge_deals(raw: DataFrame) -> DataFrame:
    """Raw deals with the cleaned columns beside their own, and `reason`: why a deal can't be read, else NULL.

    A missing, empty or 'N/A' amount is no amount; any other text must be a number that fits the column.
    """
    amount = F.lower(F.trim("amount"))
    absent = F.col("amount").isNull() | amount.isin("", "n/a")
    number = amount_value()
    flag = F.lower(F.trim("hs_is_closed_won"))
    reasons = F.concat_ws(
        ", ",
        F.when(~absent & number.isNull(), F.lit("unreadable amount")),
        F.when(~flag.isin("true", "false"), F.lit("unreadable closed-won flag")),
    )
    return raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in raw.columns],
        F.col("hs_object_id").alias("DealID"),
        *[key(old).alias(new) for old, new in _TEXTS.items()],
        number.alias("Amount"),
        F.when(flag == "true", 1).when(flag == "false", 0).alias("IsClosedWon"),
        F.col("createdate").alias("CreatedAtUTC"),
        F.when(reasons != "", reasons).alias("reason"),
    )


def clean_deals(judged: DataFrame) -> DataFrame:
    return judged.where("reason IS NULL").select(*CLEAN_COLUMNS)


def quarantined_deals(judged: DataFrame) -> DataFrame:
    """The deals that can't be read, with their raw values as delivered and the reason."""
    raw = [c for c in judged.columns if c.startswith("raw_")]
    return judged.where("reason IS NOT NULL").select(*[F.col(c).alias(c.removeprefix("raw_")) for c in raw], "reason")


def deal_layer_reconciliation(judged: DataFrame, deals: DataFrame) -> DataFrame:
    """One row per deal and field in which the cleaned table differs from the current raw deals.

    A deal on one side only gives one row for its id. Deals that can't be read are left out on both sides.
    """
    fields = CLEAN_COLUMNS[1:]
    ours = judged.select(F.col("DealID").alias("raw_id"), "reason", *[F.col(c).alias(f"raw_{c}") for c in fields])
    theirs = deals.select(F.col("DealID").alias("clean_id"), *[F.col(c).alias(f"clean_{c}") for c in fields])
    both = ours.join(theirs, F.col("raw_id") == F.col("clean_id"), "full").where("reason IS NULL")

    def entry(field: str, raw: str, clean: str) -> Column:
        return F.struct(F.lit(field).alias("field"), F.col(raw).cast("string").alias("raw_value"), F.col(clean).cast("string").alias("clean_value"))

    def same(field: str) -> Column:
        raw, clean = F.col(f"raw_{field}"), F.col(f"clean_{field}")
        return key(raw).eqNullSafe(key(clean)) if field in _TEXTS.values() else raw.eqNullSafe(clean)

    differing = F.array_compact(F.array(*[F.when(~same(f), entry(f, f"raw_{f}", f"clean_{f}")) for f in fields]))
    one_sided = F.col("raw_id").isNull() | F.col("clean_id").isNull()
    found = F.when(one_sided, F.array(entry("DealID", "raw_id", "clean_id"))).otherwise(differing)
    return both.select(F.coalesce("raw_id", "clean_id").alias("DealID"), F.inline(found))


def test_name_review(deals: DataFrame) -> DataFrame:
    """Deals whose names hold a test marker in any letter case, and whether the report drops them."""
    resembling = deals.where(F.col("DealName").isNotNull() & ~not_test_deal(ignore_case=True))
    return resembling.select("DealID", "DealName", (~not_test_deal()).alias("dropped"))


def refreshed_deals(deals: DataFrame, clean: DataFrame, quarantined: DataFrame, full: DataFrame, updates: DataFrame) -> DataFrame:
    """The cleaned deal table brought up to date with the newest extracts, in its own columns.

    A deal of both takes the values that the extracts carry. A new deal is added, unless the full extract
    knows it already: then it was since deleted from the cleaned table. A deal that the extracts lack, or
    carry unreadably, stays as it is; one that they removed as archived goes.
    """
    ids = full.select("hs_object_id", F.lit(True).alias("in_full")).union(updates.select("hs_object_id", F.lit(False)))
    extracted = ids.groupBy(F.col("hs_object_id").alias("extracted_id")).agg(F.max("in_full").alias("in_full"))
    unreadable = quarantined.select(F.col("hs_object_id").alias("unreadable_id"))
    newer = clean.select(*[F.col(c).alias(f"new_{c}") for c in CLEAN_COLUMNS])
    both = deals.join(newer, F.col("DealID") == F.col("new_DealID"), "full")
    known = both.join(extracted, F.coalesce("DealID", "new_DealID") == F.col("extracted_id"), "left")
    judged = known.join(unreadable, F.col("DealID") == F.col("unreadable_id"), "left")
    is_old, is_clean = F.col("DealID").isNotNull(), F.col("new_DealID").isNotNull()
    added = ~is_old & ~F.col("in_full")
    untouched = ~is_clean & (F.col("unreadable_id").isNotNull() | F.col("extracted_id").isNull())
    kept = judged.where(is_old & is_clean | added | untouched)
    return kept.select(*[F.when(is_clean, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) if c in CLEAN_COLUMNS else F.col(c) for c in deals.columns])
