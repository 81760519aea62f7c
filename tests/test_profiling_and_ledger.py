"""Hand-computed cases and laws of the CRM profiling and the ledger analysis.

The hand-built deals, subsidiaries, products and ledger lines are made up for the tests.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from builders import table
from comparison import duck, spark_rows
from conftest import data_dir
from jobs import JOBS

from pyspark.sql import functions as F

from dealgrid.functions.expressions import column_names
from dealgrid.operators import ledger as L
from dealgrid.operators import profiling as P
from dealgrid.plans.pipeline import stage_group_columns


def raw(hs_id, stage, pipeline="p", cv=None, won=None):
    return {"hs_object_id": hs_id, "dealname": f"d{hs_id}", "dealstage": stage, "pipeline": pipeline,
            "cv_deal_type": cv, "hs_is_closed_won": won, "createdate": dt.datetime(2024, 1, 1),
            "hs_lastmodifieddate": dt.datetime(2024, 1, 2)}


def st(stage_id, pipeline_label, stage_label):
    return {"stage_id": stage_id, "pipeline_id": "x", "pipeline_label": pipeline_label, "stage_label": stage_label,
            "display_order": 0, "probability": 0.5, "is_closed": "false"}


def test_orphan_audit_on_empty_input_gives_null_sums(spark):
    audit = P.orphan_stage_audit(table(spark, "raw_deals", []), table(spark, "deal_stages", [])).collect()
    assert [tuple(r) for r in audit] == [(0, None, None)]


def test_orphan_audit_counts_joined_rows(spark):
    deals = table(spark, "raw_deals", [raw(1, "a"), raw(1, "a"), raw(2, None), raw(3, "zz"), raw(4, "b")])
    stages = table(spark, "deal_stages", [st("a", "L", "x"), st("a", "L", "y"), st("b", "L", "z")])
    assert tuple(P.orphan_stage_audit(deals, stages).first()) == (7, 2, 5)
    assert P.orphan_stage_deals(deals, stages).count() == 2


def test_mismatches_are_case_sensitive_and_drop_orphans(spark):
    deals = table(spark, "raw_deals", [raw(1, "a", cv="Valuation Analysis "), raw(2, "b", cv="valuation analysis"),
                                       raw(3, "zz", cv="Valuation Analysis"), raw(4, "a", cv=None)])
    stages = table(spark, "deal_stages", [st("a", "Valuation Analysis", "x"), st("b", "Valuation Analysis", "y")])
    fmap = {(r.cv_deal_type, r.pipeline_label): r.cnt for r in P.deal_type_funnel_map(deals, stages).collect()}
    assert fmap == {("Valuation Analysis", "Valuation Analysis"): 1, ("valuation analysis", "Valuation Analysis"): 1,
                    ("Valuation Analysis", None): 1}
    mism = [tuple(r) for r in P.deal_type_mismatches(deals, stages).collect()]
    assert mism == [("valuation analysis", "Valuation Analysis", 1)]


def test_crosstab_counts_distinct_deals_per_cell(spark):
    deals = table(spark, "raw_deals", [raw(1, "a"), raw(1, "a"), raw(1, "b"), raw(2, "b")])
    stages = table(spark, "deal_stages", [st("a", "Advisory Hours", "One"), st("b", "Advisory Hours ", "Two "),
                                          st("c", "ADVBS | AH", "One")])
    cells = [tuple(r) for r in P.stage_crosstab(deals, stages).collect()]
    assert cells == [("Advisory Hours", "One", 1), ("Advisory Hours", "Two", 2)]
    assert [tuple(r) for r in P.funnel_totals(deals, stages).collect()] == [("Advisory Hours", 2)]
    wide = P.stage_crosstab_wide(deals, stages, ["One", "Two", "Three"]).collect()
    assert [tuple(r) for r in wide] == [("Advisory Hours", 1, 2, 0, 2)]


def test_wide_crosstab_separates_case_and_missing_labels(spark):
    deals = table(spark, "raw_deals", [raw(1, "a"), raw(2, "b"), raw(3, "b"), raw(4, "c")])
    stages = table(spark, "deal_stages", [st("a", "Advisory Hours", "Talk"), st("b", "Advisory Hours", "talk"),
                                          st("c", "Advisory Hours", None)])
    wide = P.stage_crosstab_wide(deals, stages, ["Talk", "talk", None])
    assert wide.columns == ["deal_type", "Talk", "talk (2)", "(none)", "total_deals"]
    assert [tuple(r) for r in wide.collect()] == [("Advisory Hours", 1, 2, 1, 4)]


def sub(sid, name):
    return {"SubsidiaryID": sid, "SubsidiaryName": name, "Currency": "USD", "IsElimination": 0}


def test_subsidiary_patterns_are_case_sensitive(spark):
    subs = table(spark, "subsidiaries", [sub(1, "Buy and Sell Advisors"), sub(2, "B/S Holdings"), sub(3, "JOBS Ltd"),
                                         sub(4, "Sell then Buy Co"), sub(5, "buy sell partners"), sub(6, None)])
    assert sorted(r.SubsidiaryID for r in L.in_scope_subsidiaries(subs).collect()) == [1, 2, 3]


def line(line_id, sub_id, product, amount, posted=1, date=dt.date(2025, 1, 1)):
    return {"GLLineID": line_id, "GLDate": date, "Amount": Decimal(amount), "ProductID": product,
            "SubsidiaryID": sub_id, "TransactionTypeID": 1, "IsGLPosting": posted, "LoadedAt": dt.datetime(2025, 1, 2)}


def product(pid, code, name):
    return {"CVProductID": pid, "ProductCode": code, "ProductName": name, "DepartmentName": "d",
            "ProductClassName": "c", "SubsidiaryName": "s", "IsActive": 1}


def test_posted_by_product_doubles_shared_codes_and_groups_unmatched(spark):
    subs = table(spark, "subsidiaries", [sub(1, "B/S Holdings"), sub(2, "Other"), sub(3, "BS again")])
    gl = table(spark, "gl_lines", [line(1, 1, "P-1 ", "10.00"), line(2, 1, "P-2", "5.00"), line(3, 1, "NOPE", "1.00"),
                                   line(4, 2, "P-1", "100.00"), line(5, 1, "P-1", "7.00", posted=None),
                                   line(6, 3, None, "2.00")])
    products = table(spark, "gl_products", [product(1, "P-1", "Alpha"), product(2, "P-2", "Beta"),
                                            product(3, "P-2", "Beta v2")])
    got = {r.ProductName: (r.line_count, r.total_amount) for r in L.posted_by_product(gl, subs, products).collect()}
    assert got == {"Alpha": (1, Decimal("10.00")), "Beta": (1, Decimal("5.00")), "Beta v2": (1, Decimal("5.00")),
                   None: (2, Decimal("3.00"))}


def test_category_and_exception_summaries_on_hand_made_lines(spark):
    rules = L.DEFAULT_LEDGER_RULES
    sale = rules.sales_transaction_types[0]
    inside = {"ProductSubCategoryName": rules.target_subcategory}
    products = table(spark, "gl_products", [
        product(1, "P-1", "Alpha") | inside, product(2, "P-2", f"The {rules.summit_name_substring} 2025"), product(3, "P-3", "Gamma")])
    sold = lambda i, pid, amount, kind=sale, posted=1, day=1: line(i, 1, "x", amount, posted, dt.date(2025, 1, day)) | {
        "CVProductID": pid, "SourceTransactionTypeID": kind}
    gl = table(spark, "gl_lines", [sold(1, 1, "10.00", day=3), sold(2, 1, "-4.00", day=9), sold(3, 1, "7.00", "Journal"),
                                   sold(4, 2, "100.00"), sold(5, 3, "1.00"), sold(6, 1, "2.00", posted=0, day=1)])
    by_product = [r.asDict() for r in L.category_sales_by_product(gl, products).collect()]
    assert [(r["ProductName"], r["line_count"], r["total_amount"]) for r in by_product] == [("Alpha", 3, Decimal("8.00"))]
    summit = [r.asDict() for r in L.exception_sales_summary(gl, products).collect()]
    assert [(r["line_count"], r["total_amount"]) for r in summit] == [(1, Decimal("100.00"))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_n_reports_keep_the_latest_dates(spark, folder):
    """Only the multiset of ordering values is fixed at a tie; every row must be an eligible row."""
    con = duck(data_dir(folder))
    scope = ("SubsidiaryID IN (SELECT SubsidiaryID FROM subsidiaries WHERE SubsidiaryName LIKE '%Buy%Sell%' "
             "OR SubsidiaryName LIKE '%B/S%' OR SubsidiaryName LIKE '%BS%')")
    cases = {
        "recent_ledger_lines": (100, f"SELECT GLDate FROM gl_lines WHERE {scope}", "GLDate"),
        "posted_customer_links": (20, f"SELECT GLDate FROM gl_lines WHERE {scope} AND IsGLPosting = 1", "GLDate"),
    }
    for name, (n, sql, col) in cases.items():
        expected = sorted(r[0] for r in con.execute(f"{sql} ORDER BY 1 DESC LIMIT {n}").fetchall())
        got = sorted(r[col] for r in JOBS[name](spark, data_dir(folder)).collect())
        assert got == expected, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_samples_are_stable_sub_multisets(spark, folder):
    con = duck(data_dir(folder))
    for name, sql in {
        "sample_deals_full": "SELECT dealstage, pipeline, dealname FROM raw_deals WHERE pipeline IS NOT NULL",
        "sample_deals_silver": "SELECT DealStage, Pipeline, DealName FROM crm_deals WHERE Pipeline IS NOT NULL",
        "stage_join_preview": "SELECT d.dealname, d.pipeline, d.dealstage, s.pipeline_label, s.stage_label FROM raw_deals d "
        "LEFT JOIN deal_stages s ON d.dealstage = s.stage_id WHERE d.pipeline IS NOT NULL",
    }.items():
        eligible = Counter(tuple(r) for r in con.execute(sql).fetchall())
        first = spark_rows(JOBS[name](spark, data_dir(folder)))
        second = spark_rows(JOBS[name](spark, data_dir(folder)))
        assert Counter(first) == Counter(second)
        assert not Counter(first) - eligible
        assert len(first) == min(50 if name == "stage_join_preview" else 20, sum(eligible.values()))


def test_exception_lines_and_probe_laws(spark):
    rows = JOBS["customer_id_probe"](spark, data_dir("sf0.01")).collect()
    assert len(rows) == 5 and all(r.dim_CVCustomerID in (None, r.CVCustomerID) for r in rows)
    lines = JOBS["exception_product_lines"](spark, data_dir("sf0.01")).collect()
    assert len(lines) == 50
    assert all(("Acquisition Summit" in (r.ProductName or "")) or ("BAS" in (r.ProductName or "")) or
               ("BAS" in (r.ProductID or "")) for r in lines)


def test_wide_layouts_agree_with_the_long_cells(spark):
    folder = data_dir("sf0.01")
    cells = {(r.deal_type, r.stage_label): r.deal_count for r in JOBS["stage_crosstab"](spark, folder).collect()}
    wide = JOBS["stage_crosstab_wide"](spark, folder).collect()
    for row in wide:
        values = row.asDict()
        for (deal_type, label), count in cells.items():
            if deal_type == row.deal_type:
                assert values[label] == count
        assert max(v for k, v in values.items() if k not in ("deal_type", "total_deals")) <= row.total_deals
    report = {(r.SourcePipeline, r.PipelineLabel, r.StageGroup): r.deal_count
              for r in JOBS["matrix_report"](spark, folder).collect()}
    groups = stage_group_columns(spark, folder)
    named = dict(zip(groups, column_names(groups)))
    for row in JOBS["matrix_report_wide"](spark, folder).collect():
        values = row.asDict()
        for (source, label, group), count in report.items():
            if (source, label) == (row.SourcePipeline, row.PipelineLabel):
                assert values[named[group]] == count


def test_lookups_give_the_same_rows_broadcast_or_shuffled(spark):
    """A dimension too large to broadcast takes the shuffle path, with NULL keys spread out."""
    from dealgrid.functions import joins

    folder = data_dir("odd")
    gl = spark.read.parquet(f"{folder}/gl_lines.parquet").select("GLLineID", "CustomerID", "Amount")
    dim = spark.read.parquet(f"{folder}/gl_customers.parquet").select(
        F.col("CustomerCode").alias("_code"), "CustomerName")
    broadcast = joins.lookup(gl, dim, ["CustomerID"], ["_code"], "left")
    shuffled = joins.lookup(gl, dim, ["CustomerID"], ["_code"], "left", max_bytes=0)
    # The lines are read once, however large the dimension.
    assert shuffled._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 2
    assert Counter(spark_rows(broadcast)) == Counter(spark_rows(shuffled))
    assert shuffled.count() >= gl.count()
