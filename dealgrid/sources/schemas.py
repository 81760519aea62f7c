"""Declared schemas of the CRM and ledger input tables.

Every loader checks a table against its declaration before any query runs, so a missing or
mistyped column fails the job up front instead of producing a wrong report.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
F4 = T.FloatType()
B = T.BooleanType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
FRACTION = T.DecimalType(5, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OPTION = T.StructType(
    [
        T.StructField("label", S, True),
        T.StructField("value", S, True),
        T.StructField("display_order", I, True),
        T.StructField("hidden", B, True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "deal_stages": _schema(
        ("stage_id", S),
        ("pipeline_id", S),
        ("pipeline_label", S),
        ("stage_label", S),
        ("display_order", I),
        ("probability", F4),
        ("is_closed", S),
    ),
    "deal_pipelines": _schema(("id", S), ("label", S), ("display_order", I)),
    "crm_deals": _schema(
        ("DealID", L),
        ("DealName", S),
        ("DealStage", S),
        ("Pipeline", S),
        ("Amount", MONEY),
        ("CloseDate", TS),
        ("ExpectedCloseDate", TS),
        ("CreatedAtUTC", TS),
        ("CreatedAtMST", TS),
        ("HubspotOwnerID", S),
        ("DealOwnerName", S),
        ("SecondaryDealOwnerName", S),
        ("TertiaryDealOwnerName", S),
        ("IsClosedWon", I),
        ("IsClosedLost", I),
        ("BSDealType", S),
        ("CVDealType", S),
        ("CompanyID", L),
        ("ContactID", L),
        ("DealSource", S),
        ("Vertical", S),
        ("SubVertical", S),
        ("BSDealSize", S),
        ("TCV", MONEY),
        ("EstimatedValue", MONEY),
        ("DealStageProbability", FRACTION),
        ("SuccessFee", MONEY),
        ("TimeInCurrentStage", TS),
        ("BACMemberStatus", S),
        ("BACMembershipTier", S),
        ("BACMembershipStartDate", D),
        ("BACRenewalDate", D),
    ),
    "crm_contacts": _schema(("ContactID", L), ("FirstName", S), ("LastName", S), ("CreatedAtUTC", TS)),
    "crm_companies": _schema(("CompanyID", L), ("Name", S), ("CreatedAtUTC", TS)),
    "raw_deals": _schema(
        ("hs_object_id", L),
        ("dealname", S),
        ("dealstage", S),
        ("pipeline", S),
        ("cv_deal_type", S),
        ("hs_is_closed_won", S),
        ("amount", S),
        ("hubspot_owner_id", S),
        ("createdate", TS),
        ("hs_lastmodifieddate", TS),
    ),
    "property_catalog": _schema(
        ("name", S),
        ("origin", S),
        ("label", S),
        ("type", S),
        ("field_type", S),
        ("group_name", S),
        ("options", T.ArrayType(OPTION, True)),
    ),
    "gl_lines": _schema(
        ("GLLineID", L),
        ("GLDate", D),
        ("GLDescription", S),
        ("GLLineDescription", S),
        ("Amount", MONEY),
        ("CustomerID", S),
        ("CVCustomerID", L),
        ("ProductID", S),
        ("CVProductID", L),
        ("SubsidiaryID", I),
        ("TransactionTypeID", I),
        ("SourceTransactionTypeID", S),
        ("GLStatus", S),
        ("IsGLPosting", I),
        ("LoadedAt", TS),
    ),
    "gl_products": _schema(
        ("CVProductID", L),
        ("ProductCode", S),
        ("ProductName", S),
        ("ShortName", S),
        ("DepartmentName", S),
        ("ProductSubCategoryName", S),
        ("ProductClassName", S),
        ("SubsidiaryName", S),
        ("JourneyTypeName", S),
        ("IsActive", I),
    ),
    "gl_customers": _schema(("CustomerCode", S), ("CVCustomerID", L), ("CustomerName", S), ("NetSuiteID", S)),
    "subsidiaries": _schema(
        ("SubsidiaryID", I), ("SubsidiaryName", S), ("Currency", S), ("IsElimination", I)
    ),
}

SCHEMAS["raw_deal_updates"] = T.StructType(
    list(SCHEMAS["raw_deals"].fields)
    + [T.StructField("archived", B, True), T.StructField("extracted_at", TS, True)]
)

RAW_DEAL_COLUMNS: list[str] = SCHEMAS["raw_deals"].fieldNames()
GL_LINE_COLUMNS: list[str] = SCHEMAS["gl_lines"].fieldNames()

# Flag columns that may arrive either as 0/1 integers or as booleans; they are read as 0/1.
INT_FLAGS: dict[str, tuple[str, ...]] = {
    "crm_deals": ("IsClosedWon", "IsClosedLost"),
    "gl_lines": ("IsGLPosting",),
    "gl_products": ("IsActive",),
    "subsidiaries": ("IsElimination",),
}
# Flag columns that may arrive either as 'true'/'false' text or as booleans; they are read as text.
TEXT_FLAGS: dict[str, tuple[str, ...]] = {
    "deal_stages": ("is_closed",),
    "raw_deals": ("hs_is_closed_won",),
    "raw_deal_updates": ("hs_is_closed_won",),
}
# Timestamp columns may also arrive as zone-aware timestamps; they are read as zone-less.
