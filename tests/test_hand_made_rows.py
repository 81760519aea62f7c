"""Reports on a few hand-made rows, with the expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from builders import deal, table

from dealgrid.operators import deals as D
from dealgrid.operators import ledger as L
from dealgrid.operators import matrix as M
from dealgrid.operators import profiling as P

DAY = dt.date(2026, 3, 5)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_create_period_reads_the_utc_time_as_it_is(spark):
    deals = table(spark, "crm_deals", [deal(1, CreatedAtUTC=dt.datetime(2023, 12, 31, 23, 59)), deal(2, CreatedAtUTC=dt.datetime(2024, 1, 1))])
    assert rows(D.create_period(deals)) == [
        (1, dt.datetime(2023, 12, 31, 23, 59), "2023-12", 2023), (2, dt.datetime(2024, 1, 1), "2024-01", 2024)]


STAGES = [
    {"stage_id": "1", "pipeline_id": "p", "pipeline_label": "Sales", "stage_label": "Open ", "is_closed": "false", "probability": 0.5},
    {"stage_id": "2", "pipeline_id": "p", "pipeline_label": "Sales  ", "stage_label": "Open", "is_closed": "false", "probability": 0.5},
    {"stage_id": "3", "pipeline_id": "q", "pipeline_label": None, "stage_label": "Won", "is_closed": "true", "probability": 1.0},
    {"stage_id": "4", "pipeline_id": "q", "pipeline_label": "Advice", "stage_label": "?", "is_closed": None, "probability": None},
]


def test_stage_lists(spark):
    stages = table(spark, "deal_stages", STAGES)
    assert rows(P.funnel_catalog(stages)) == [("q", None), ("q", "Advice"), ("p", "Sales")]
    assert rows(P.closed_flag_profile(stages)) == [("false", 0.5, "Open"), ("true", 1.0, "Won")]


def test_deals_whose_pipeline_is_not_their_stages(spark):
    stages = table(spark, "deal_stages", STAGES)
    deals = table(spark, "crm_deals", [
        deal(1, DealStage="1", Pipeline="p"), deal(2, DealStage="1", Pipeline="q"), deal(3, DealStage="2 ", Pipeline="q "),
        deal(4, DealStage="3", Pipeline=None), deal(5, DealStage="9", Pipeline="q"), deal(6, DealStage=None, Pipeline="q")])
    assert sorted(rows(P.deal_funnel_consistency(deals, stages)), key=str) == [("q", "p", 2), (None, "q", 1)]


def test_property_lookups(spark):
    options = [("Yes", "y", 1, False), ("No", "n", None, True)]
    catalog = table(spark, "property_catalog", [
        {"name": "size", "origin": "portal", "type": "enumeration", "options": options}, {"name": "size", "origin": "api", "options": None},
        {"name": "Size", "origin": "portal", "options": options[:1]}])
    assert rows(P.field_option_lookup(catalog, "size")) == [("size", "portal", "Yes", "y", 1, False), ("size", "portal", "No", "n", None, True)]
    assert [r[:2] for r in rows(P.property_lookup(catalog, "api", "size"))] == [("size", "api")]
    assert rows(P.property_lookup(catalog, "api", "colour")) == []


PRODUCTS = [
    {"CVProductID": 1, "ProductCode": "A", "ProductName": "Advisory call", "ShortName": "AC", "ProductSubCategoryName": "ADV Buy Sell"},
    {"CVProductID": 2, "ProductCode": "B", "ProductName": "Coaching", "ShortName": "Sell it", "ProductSubCategoryName": "Other"},
    {"CVProductID": 3, "ProductCode": "C", "ProductName": None, "ShortName": "x", "ProductSubCategoryName": "ADV Buy Sell"},
    {"CVProductID": 4, "ProductCode": "D", "ProductName": "advisory", "ShortName": None},
    {"CVProductID": 5, "ProductCode": "E", "ProductName": "Buyer guide", "ShortName": None, "ProductSubCategoryName": "adv buy sell"},
]
SUBSIDIARIES = [{"SubsidiaryID": 1, "SubsidiaryName": "B/S North"}, {"SubsidiaryID": 2, "SubsidiaryName": None}, {"SubsidiaryID": 3, "SubsidiaryName": "Academy"}]


def line(i, **columns):
    return {"GLLineID": i, "GLDate": DAY, "Amount": Decimal(i), "SubsidiaryID": 1, "IsGLPosting": 1, "LoadedAt": dt.datetime(2026, 3, 6), **columns}


def test_subsidiaries_and_products_by_name(spark):
    assert [r[0] for r in rows(L.subsidiary_list(table(spark, "subsidiaries", SUBSIDIARIES)))] == [2, 3, 1]
    assert [r[0] for r in rows(L.product_search(table(spark, "gl_products", PRODUCTS)))] == ["A", "E", "B"]


def test_posted_lines_by_type(spark):
    lines = [line(1, TransactionTypeID=7), line(2, TransactionTypeID=7), line(4, TransactionTypeID=None), line(8, TransactionTypeID=7, IsGLPosting=0),
             line(16, TransactionTypeID=7, IsGLPosting=None), line(32, TransactionTypeID=7, SubsidiaryID=3), line(64, TransactionTypeID=7, SubsidiaryID=None)]
    got = rows(L.posted_by_txn_type(table(spark, "gl_lines", lines), table(spark, "subsidiaries", SUBSIDIARIES)))
    assert got == [(None, 1, Decimal(4)), (7, 2, Decimal(3))]


def test_sales_of_the_category_with_and_without_customers(spark):
    sale = {"SourceTransactionTypeID": "SalesOrd", "CVProductID": 1}
    lines = table(spark, "gl_lines", [
        line(1, **sale, CustomerID="c1 "), line(2, **{**sale, "CVProductID": 3}, CustomerID="c9", GLDate=dt.date(2026, 3, 9)), line(3, **{**sale, "CVProductID": 2}),
        line(4, **{**sale, "SourceTransactionTypeID": "Journal"}), line(5, **{**sale, "CVProductID": None}), line(6, **sale, GLDate=dt.date(2020, 1, 1))])
    products = table(spark, "gl_products", PRODUCTS)
    customers = table(spark, "gl_customers", [{"CustomerCode": "c1", "CustomerName": "One"}, {"CustomerCode": "c1", "CustomerName": "One (old)"}])
    full = L.category_sales_lines(lines, products)
    assert sorted((r.GLLineID, r.dim_CVProductID, r.ProductCode) for r in full.collect()) == [(1, 1, "A"), (2, 3, "C"), (6, 1, "A")]
    assert full.columns == [*lines.columns, "dim_CVProductID", *products.columns[1:]]
    latest = rows(L.category_sales_customers(lines, products, customers, 3))
    assert latest == [
        (dt.date(2026, 3, 9), Decimal(2), "c9", None, None, "SalesOrd"),
        (DAY, Decimal(1), "c1 ", "One", "Advisory call", "SalesOrd"), (DAY, Decimal(1), "c1 ", "One (old)", "Advisory call", "SalesOrd")]


def test_late_lines_load_more_than_a_week_after_their_day_begins(spark):
    times = [dt.datetime(2026, 3, 12), dt.datetime(2026, 3, 12, 0, 0, 1), dt.datetime(2026, 4, 4, 12), dt.datetime(2026, 3, 1)]
    lines = [line(i, LoadedAt=time) for i, time in enumerate(times)]
    got = L.late_ledger_lines(table(spark, "gl_lines", [*lines, lines[2]]))
    assert sorted((r.GLLineID, r.days_late) for r in got.collect()) == [(1, 7), (2, 30)]


def test_renewals_due_within_ninety_days_once_for_each_deal(spark):
    as_of = dt.date(2026, 7, 1)
    stages = table(spark, "deal_stages", [
        {"stage_id": "1", "pipeline_id": "p", "pipeline_label": "ADVBS | AH", "stage_label": label, "display_order": i} for i, label in enumerate(["Active", "Renewal"])])
    due = {1: 0, 2: 90, 3: 91, 4: -1}
    deals = table(spark, "crm_deals", [deal(i, DealStage="1", BACRenewalDate=as_of + dt.timedelta(days=n), BACMembershipTier="VIP", CompanyID=5) for i, n in due.items()]
                  + [deal(7, DealStage="8", BACRenewalDate=as_of), deal(8, DealStage="1")])
    companies = table(spark, "crm_companies", [{"CompanyID": 5, "Name": "Firm"}])
    contacts, pipelines = table(spark, "crm_contacts", []), table(spark, "deal_pipelines", [])
    matrix = M.stage_matrix(deals, stages, pipelines, contacts, companies, as_of)
    assert sorted(rows(M.renewals_due(matrix))) == [
        (i, f"Deal {i}", " ", "Firm", "Renewal + Advisory Hours", as_of + dt.timedelta(days=due[i]), due[i]) for i in (1, 2)]
