"""Physical plans: no Python in the hot path, no cross products, pushed filters, bounded top-n."""

import contextlib
import io

import pytest
from conftest import data_dir
from jobs import JOBS

BATCH = [
    "stage_matrix_plan",
    "stage_crosstab",
    "funnel_totals",
    "deal_type_funnel_map",
    "orphan_stage_audit",
    "posted_by_product",
    "posted_by_txn_type",
    "category_sales_by_product",
    "posting_breakdown",
    "ledger_orphan_audit",
    "dimension_key_audit",
    "matrix_report",
    "recent_ledger_lines",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def build(spark, name):
    if name == "stage_matrix_plan":
        from dealgrid.plans.pipeline import build_matrix

        return build_matrix(spark, data_dir("sf0.01"))
    return JOBS[name](spark, data_dir("sf0.01"))


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_cross_product(spark, name):
    plan = plan_of(build(spark, name))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


@pytest.mark.parametrize("name", ["recent_ledger_lines", "posted_customer_links", "exception_product_lines",
                                  "category_sales_customers", "stage_join_preview", "sample_deals_full"])
def test_top_n_is_bounded_not_a_global_sort(spark, name):
    plan = plan_of(build(spark, name))
    assert "TakeOrderedAndProject" in plan, name


def test_ledger_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(build(spark, "posted_by_txn_type"))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line and "IsGLPosting" in line]
    assert scan, plan
    schema = [line for line in plan.splitlines() if "ReadSchema" in line and "TransactionTypeID" in line][0]
    assert "GLDescription" not in schema and "CustomerID" not in schema


def test_stage_lookups_are_broadcast(spark):
    plan = plan_of(build(spark, "stage_crosstab"))
    assert "BroadcastHashJoin" in plan


def test_ledger_pipeline_runs_inside_generated_code(spark):
    """After execution, scan, filter, both lookups and the partial aggregate share generated code."""
    df = build(spark, "posted_by_product")
    df.collect()
    plan = plan_of(df)
    assert "isFinalPlan=true" in plan
    for step in ("* HashAggregate", "* BroadcastHashJoin LeftSemi", "* BroadcastHashJoin LeftOuter", "* Filter"):
        assert step in plan, step


@pytest.mark.parametrize("name, needed, unused", [
    ("recent_ledger_lines", "GLLineDescription", "LoadedAt"),
    ("posted_by_product", "ProductID", "GLDescription"),
    ("stage_crosstab", "hs_object_id", "dealname"),
])
def test_scans_read_only_the_columns_they_use(spark, name, needed, unused):
    plan = plan_of(build(spark, name))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema") and needed in line]
    assert schemas and all(unused not in line for line in schemas), schemas
