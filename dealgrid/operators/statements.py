"""Plain-SQL statements of what many queries compute, kept beside the operators as `sql/<query>.sql`.

They are written for DuckDB over the input tables registered under their own names, with the report
date fixed to 2026-07-01, and serve as an independent second reading of each query: the tests run
both and compare. A statement may include another by writing its file name in braces, e.g.
`{stage_map}`, and takes the business rule values (label lists, patterns, recodings) from
`dealgrid.rules` through the same brace syntax, so those values are stated in one place only.
"""

from __future__ import annotations

import re
from pathlib import Path

from dealgrid.rules import DEFAULT_LEDGER_RULES, DEFAULT_PIPELINE_RULES, LedgerRules, PipelineRules

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{(\w+)\}")

# Report date the statements are pinned to.
STATEMENT_AS_OF = "2026-07-01"


def _text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _list(values) -> str:
    return "(" + ", ".join(_text(v) for v in values) + ")"


def rule_fragments(pipeline: PipelineRules = DEFAULT_PIPELINE_RULES, ledger: LedgerRules = DEFAULT_LEDGER_RULES) -> dict[str, str]:
    """SQL text of the rule values, by the name statements use for them."""
    display = " ".join(f"WHEN {_text(raw)} THEN {_text(name)}" for raw, name in pipeline.raw_to_display())
    renames = " ".join(f"WHEN {_text(old)} THEN {_text(new)}" for old, new in pipeline.stage_renames)
    group_names = " ".join(f"WHEN stage_label IN {_list(g.labels)} THEN {_text(g.name)}" for g in pipeline.stage_groups)
    group_orders = " ".join(f"WHEN stage_label IN {_list(g.labels)} THEN {g.order}" for g in pipeline.stage_groups)

    def tiers(col: str) -> str:
        pairs = " ".join(f"WHEN {_text(old)} THEN {_text(new)}" for old, new in pipeline.tier_renames)
        return f"CASE rtrim({col}) {pairs} ELSE {col} END"

    def not_test(col: str) -> str:
        return " AND ".join(f"{col} NOT LIKE {_text('%' + marker + '%')}" for marker in pipeline.test_deal_substrings)

    return {
        "advisory_raw_labels": _list(pipeline.raw_pipeline_labels()),
        "long_labels": _list(pipeline.long_pipeline_labels),
        "excluded_stages": _list(pipeline.excluded_stage_labels),
        "display_label": f"CASE rtrim(pipeline_label) {display} ELSE pipeline_label END",
        "stage_name": f"CASE stage_label {renames} ELSE stage_label END",
        "group_name": f"CASE {group_names} ELSE stage_label END",
        "group_order": f"CAST(CASE {group_orders} ELSE {pipeline.unknown_group_order} END AS INTEGER)",
        "tier_name": tiers("BACMembershipTier"),
        "tier_name_d": tiers("d.BACMembershipTier"),
        "not_test_deal": not_test("DealName"),
        "not_test_deal_d": not_test("d.DealName"),
        "sales_pipeline": _text(pipeline.sales_pipeline_id),
        "no_deal_type": _text(pipeline.no_deal_type_value),
        "lookup_property": _text(pipeline.lookup_property),
        "subsidiary_scope": " OR ".join(f"SubsidiaryName LIKE {_text(p)}" for p in ledger.subsidiary_patterns),
        "sales_types": _list(ledger.sales_transaction_types),
        "target_subcategory": _text(ledger.target_subcategory),
        "summit_name": _text("%" + ledger.summit_name_substring + "%"),
        "renewal_window": str(pipeline.renewal_window_days),
        "late_days": str(ledger.late_load_days),
    }


def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def statement_sql(name: str) -> str:
    """The statement of query `name` with its includes and rule values expanded."""
    fragments = rule_fragments()

    def expand(match: re.Match) -> str:
        key = match.group(1)
        return fragments[key] if key in fragments else _INCLUDE.sub(expand, _read(key))

    text = _read(name)
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(expand, text)
    return text


def statement_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
