"""Business rules of the pipeline report and the ledger analysis, as frozen config.

Operators read their literals from these objects instead of hard-coding them, so a new stage,
pipeline or product pattern is one edit here. The values below are the rule tables of the report;
they must stay exactly as written for the report to give the right numbers.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class StageGroup:
    order: int
    name: str
    labels: tuple[str, ...]


@dataclass(frozen=True)
class PipelineRules:
    """Rules of the pipeline × stage matrix and of the CRM profiling queries."""

    # Raw pipeline labels in the stage export are this prefix followed by a short code.
    raw_label_prefix: str = "ADVBS | "

    # Short pipeline code -> report display name, for the eleven advisory pipelines, in report order.
    pipeline_display_names: tuple[tuple[str, str], ...] = (
        ("Buy Side DE", "Buy Side Direct Engagement"),
        ("Sell Side DE", "Sell Side Direct Engagement"),
        ("PBA", "Partnership Buyout Advisory"),
        ("CSA", "Capital Structure Advisory"),
        ("ARR", "Acquisition Readiness Review"),
        ("ERR", "Exit Readiness Review"),
        ("VA", "Valuation Analysis"),
        ("BAC", "BAC Members — Club"),
        ("AH", "Advisory Hours"),
        ("BAS", "Business Acquisition Summit"),
        ("BAW", "Business Acquisition Workshop"),
    )

    # Long pipeline labels used by the profiling queries: the display names, with the two
    # readiness reviews carrying their code in parentheses.
    long_pipeline_labels: tuple[str, ...] = (
        "Buy Side Direct Engagement",
        "Sell Side Direct Engagement",
        "Partnership Buyout Advisory",
        "Capital Structure Advisory",
        "Acquisition Readiness Review (ARR)",
        "Exit Readiness Review (ERR)",
        "Valuation Analysis",
        "BAC Members — Club",
        "Advisory Hours",
        "Business Acquisition Summit",
        "Business Acquisition Workshop",
    )

    # Stage labels (trimmed) that are removed from the report.
    excluded_stage_labels: tuple[str, ...] = (
        "Closed Lost",
        "Closed Lost (Non-Renewed)",
        "Exit Engagement",
    )

    # Legacy stage label -> report stage name.
    stage_renames: tuple[tuple[str, str], ...] = (
        ("Wokelo AI", "AI Process"),
        ("5 Due Diligence / Integration Plan", "Due Diligence / Integration Plan"),
    )

    # Cross-pipeline stage groups: order, group name, trimmed stage labels (before renaming).
    stage_groups: tuple[StageGroup, ...] = (
        StageGroup(1, "Sourcing", ("Sourcing",)),
        StageGroup(2, "Initial Review / On-board", ("Initial Review", "On-Board + Kick Off")),
        StageGroup(3, "AI Process", ("AI Process", "Wokelo AI")),
        StageGroup(4, "Active Search", ("Active Search",)),
        StageGroup(5, "Marketing", ("Marketing",)),
        StageGroup(6, "Negotiation", ("Negotiation",)),
        StageGroup(7, "Capital Structuring", ("Capital Structuring",)),
        StageGroup(8, "Valuation Methodologies", ("Valuation Methodologies",)),
        StageGroup(9, "LOI / Term Sheet", ("LOI / Term Sheet", "Route to Workflow", "Renewal")),
        StageGroup(
            10,
            "Due Diligence + Pre-Delivery",
            ("Due Diligence / Integration Plan", "5 Due Diligence / Integration Plan", "Pre-Delivery"),
        ),
        StageGroup(11, "Closing", ("Closing",)),
        StageGroup(12, "Event Engagement", ("Event / Attendee Conversion", "Event / Client Engagement")),
        StageGroup(
            13,
            "Close / Member",
            ("Closed Won", "Closed Won (Renewed)", "Member", "Delivered", "Active"),
        ),
        StageGroup(14, "On Hold", ("On Hold",)),
    )
    # Order given to a stage label that no group lists; it becomes its own group.
    unknown_group_order: int = 99

    # Membership tier -> report name.
    tier_renames: tuple[tuple[str, str], ...] = (
        ("Standard", "Full Member"),
        ("Premium", "Renewal - No Hours"),
        ("VIP", "Renewal + Advisory Hours"),
    )

    # Case-sensitive substrings of a deal name that mark a test deal.
    test_deal_substrings: tuple[str, ...] = ("TEST", "Big Daddy", "Bizops Testing")

    # The sales pipeline whose won deals join the matrix as cross-sell wins.
    sales_pipeline_id: str = "1495708"
    # Deal type values that mean "no advisory deal type" for cross-sell wins.
    no_deal_type_value: str = "None"

    # Renewal ageing: days ahead that count as due soon.
    renewal_window_days: int = 90
    delivered_stage_name: str = "Delivered"

    # Constant columns of the matrix branches.
    funnel_source_name: str = "Buy/Sell Pipeline"
    cross_sell_source_name: str = "CV Sales Pipeline"
    cross_sell_stage_name: str = "Closed Won"
    cross_sell_group_name: str = "Close / Member"
    cross_sell_group_order: int = 13
    cross_sell_stage_order: int = 99
    cross_sell_pipeline_order: int = 99

    # Property looked up in the CRM property metadata.
    lookup_property: str = "bs_deal_type"

    def raw_pipeline_labels(self) -> list[str]:
        return [self.raw_label_prefix + code for code, _ in self.pipeline_display_names]

    def raw_to_display(self) -> list[tuple[str, str]]:
        return [(self.raw_label_prefix + code, name) for code, name in self.pipeline_display_names]


@dataclass(frozen=True)
class LedgerRules:
    """Rules of the general-ledger analysis."""

    # Case-sensitive LIKE patterns on subsidiary names that mark the advisory business.
    subsidiary_patterns: tuple[str, ...] = ("%Buy%Sell%", "%B/S%", "%BS%")
    # Case-sensitive substrings of product names and short names that suggest the advisory business.
    product_name_substrings: tuple[str, ...] = (
        "Buy",
        "Sell",
        "BAC",
        "Acquisition",
        "Advisory",
        "Readiness",
        "Valuation",
        "Capital Structure",
        "Partnership Buyout",
    )
    short_name_substrings: tuple[str, ...] = ("BS", "Buy", "Sell")
    # The summit product, booked outside the advisory subsidiaries: name or code substrings.
    exception_name_substrings: tuple[str, ...] = ("Acquisition Summit", "BAS")
    exception_code_substrings: tuple[str, ...] = ("BAS",)
    summit_name_substring: str = "Acquisition Summit"
    # Source transaction types that are sales.
    sales_transaction_types: tuple[str, ...] = ("SalesOrd", "CashSale")
    # Product sub-category of the advisory business.
    target_subcategory: str = "ADV Buy Sell"
    # Customer code placeholder that stands for "no customer".
    unknown_code: str = "UNKNOWN"
    # Days after the midnight starting GLDate within which a line counts as loaded on time.
    late_load_days: int = 7


@dataclass(frozen=True)
class ModelRules:
    """Settings of the deal win model."""

    holdout_modulus: int = 5
    max_iter: int = 60
    reg_param: float = 0.01


DEFAULT_PIPELINE_RULES = PipelineRules()
DEFAULT_LEDGER_RULES = LedgerRules()
DEFAULT_MODEL_RULES = ModelRules()

