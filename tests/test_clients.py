"""Clients matched by name and the revenue of the whole advisory business, on made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import deal, table
from conftest import data_dir

from dealgrid.operators import clients, ledger
from dealgrid.plans import clients as client_jobs
from dealgrid.plans import ledger as ledger_jobs


def line(line_id, day="2026-01-05", amount="10.00", **kw):
    base = {"GLLineID": line_id, "GLDate": dt.date.fromisoformat(day), "Amount": Decimal(amount), "IsGLPosting": 1}
    return base | kw


@pytest.fixture
def lines(spark):
    subs = table(spark, "subsidiaries", [{"SubsidiaryID": 1, "SubsidiaryName": "Buy and Sell"}, {"SubsidiaryID": 2, "SubsidiaryName": "Other"}])
    products = table(spark, "gl_products", [
        {"CVProductID": 1, "ProductCode": "BAS-1 ", "ProductName": None},
        {"CVProductID": 2, "ProductCode": "BAS-1", "ProductName": "BAS"},
        {"CVProductID": 3, "ProductCode": "X", "ProductName": "Plain"},
    ])
    rows = [
        line(1, SubsidiaryID=1, ProductID="BAS-1", CustomerID="c1 "), line(1, SubsidiaryID=1, ProductID="BAS-1", CustomerID="c1 "),
        line(2, SubsidiaryID=2, ProductID="BAS-1", CustomerID="c2", amount="5.00"), line(3, ProductID="BAS-1 ", day="2026-03-01", amount="-1.00"),
        line(4, SubsidiaryID=2, ProductID="X"), line(5, SubsidiaryID=1, IsGLPosting=None), line(6, SubsidiaryID=1, day="2025-12-31", CustomerID="none"),
    ]
    return ledger.advisory_lines(table(spark, "gl_lines", rows), subs, products)


def test_revenue_counts_each_line_once_and_restarts_each_year(lines):
    got = sorted(tuple(r) for r in ledger.advisory_revenue_by_month(lines).collect())
    money = lambda *values: tuple(map(Decimal, values))
    assert got == [
        ("2025-12", 1, *money("10", "0", "10", "10")),
        ("2026-01", 2, *money("10", "5", "15", "15")),
        ("2026-03", 1, *money("0", "-1", "-1", "14")),
    ]


CUSTOMERS = [
    {"CustomerCode": "c1", "CustomerName": "ACME, Inc."}, {"CustomerCode": "c1 ", "CustomerName": "Zeta (old)"},
    {"CustomerCode": "c2", "CustomerName": "Müller"}, {"CustomerCode": "c3", "CustomerName": "Muller"},
    {"CustomerCode": "c4", "CustomerName": "--"}, {"CustomerCode": "c5", "CustomerName": "Twin"},
]
COMPANIES = [
    {"CompanyID": 1, "Name": " acme inc"}, {"CompanyID": 2, "Name": "MÜLLER"}, {"CompanyID": 3, "Name": "twin"},
    {"CompanyID": 4, "Name": "Twin!"}, {"CompanyID": 5, "Name": "..."}, {"CompanyID": 6, "Name": None},
]


def test_names_match_without_case_punctuation_or_form(spark):
    got = clients.customer_company_links(table(spark, "gl_customers", CUSTOMERS), table(spark, "crm_companies", COMPANIES))
    assert sorted(map(tuple, got.collect())) == [("c1", 1, 1), ("c2", 1, 2), ("c3", 0, None), ("c4", 0, None), ("c5", 2, None)]


def test_booked_and_posted_meet_under_one_name(spark, lines):
    won = [deal(1, CompanyID=1), deal(1, CompanyID=1), deal(2, CompanyID=None), deal(3, CompanyID=3), deal(4, CompanyID=4)]
    won = [d | {"IsClosedWon": 1, "Amount": Decimal("7.00") if d["DealID"] != 3 else None} for d in won] + [deal(9, CompanyID=1)]
    got = clients.client_booked_vs_posted(
        table(spark, "crm_deals", won), table(spark, "crm_companies", COMPANIES), lines, table(spark, "gl_customers", CUSTOMERS)
    )
    assert {r.client: tuple(r)[1:] for r in got.collect()} == {
        "acme inc": (1, Decimal("7"), 1, 1, Decimal("10"), 1),
        "müller": (0, Decimal("0"), 0, 1, Decimal("5"), 1),
        "twin": (2, Decimal("7"), 2, 0, Decimal("0"), 0),
        None: (1, Decimal("7"), 0, 2, Decimal("9"), 1),
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_posted_amounts_add_up_to_the_monthly_revenue(spark, folder):
    data = data_dir(folder)
    total = lambda df, column: sum((r[0] for r in df.select(column).collect()), Decimal(0))
    posted = total(client_jobs.client_booked_vs_posted(spark, data), "posted_amount")
    assert posted == total(ledger_jobs.advisory_revenue_by_month(spark, data), "total_amount") != 0
