"""Jobs of the general-ledger analysis: which ledger lines belong to the advisory business, and what
they add up to.

Each job reads the ledger fact (`gl_lines`) and its dimensions (`gl_products`, `gl_customers`,
`subsidiaries`) of one data folder. Lines are scoped either by subsidiary (names matching the
advisory patterns) or by product sub-category; products match by code or by CRM product id, as each
job states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealgrid.operators import forecast as R
from dealgrid.operators import ledger as L
from dealgrid.plans.context import fresh_path, published_path, report_as_of
from dealgrid.plans.runs import run_result_sets
from dealgrid.sources.storage import SUCCESS
from dealgrid.sources.tables import Tables


def subsidiary_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """All subsidiaries by name, to find the advisory ones and the parent."""
    return L.subsidiary_list(Tables(spark, data_dir)["subsidiaries"])


def in_scope_subsidiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subsidiaries whose names mark them as the advisory business."""
    return L.in_scope_subsidiaries(Tables(spark, data_dir)["subsidiaries"])


def product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose name or short name suggests the advisory business, by name."""
    return L.product_search(Tables(spark, data_dir)["gl_products"])


def recent_ledger_lines(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The latest ledger lines of the advisory subsidiaries, posted or not."""
    t = Tables(spark, data_dir)
    return L.recent_ledger_lines(t["gl_lines"], t["subsidiaries"], n)


def posted_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted revenue of the advisory subsidiaries per product (by code): lines, total, first and last date."""
    t = Tables(spark, data_dir)
    return L.posted_by_product(t["gl_lines"], t["subsidiaries"], t["gl_products"])


def exception_product_lines(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Latest posted lines of the summit product in any subsidiary: the known exception to scoping."""
    t = Tables(spark, data_dir)
    return L.exception_product_lines(t["gl_lines"], t["gl_products"], t["subsidiaries"], n)


def posted_by_txn_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posted lines and amount of the advisory subsidiaries per transaction type."""
    t = Tables(spark, data_dir)
    return L.posted_by_txn_type(t["gl_lines"], t["subsidiaries"])


def posted_customer_links(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Latest posted advisory lines with their customer record: how ledger customers link to the CRM."""
    t = Tables(spark, data_dir)
    return L.posted_customer_links(t["gl_lines"], t["subsidiaries"], t["gl_customers"], n)


def category_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales line of an advisory sub-category product, with all line and product columns."""
    t = Tables(spark, data_dir)
    return L.category_sales_lines(t["gl_lines"], t["gl_products"])


def category_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisory sub-category sales per product: lines, total, first and last date."""
    t = Tables(spark, data_dir)
    return L.category_sales_by_product(t["gl_lines"], t["gl_products"])


def exception_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of the summit product in any sub-category, per product."""
    t = Tables(spark, data_dir)
    return L.exception_sales_summary(t["gl_lines"], t["gl_products"])


def category_sales_customers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Latest advisory sub-category sales lines with customer and product names."""
    t = Tables(spark, data_dir)
    return L.category_sales_customers(t["gl_lines"], t["gl_products"], t["gl_customers"], n)


def posting_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisory sub-category lines and amount per product, transaction type and posting flag."""
    t = Tables(spark, data_dir)
    return L.posting_breakdown(t["gl_lines"], t["gl_products"])


def customer_id_probe(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A few advisory lines with the customer row of their CRM customer id, to see whether it resolves."""
    t = Tables(spark, data_dir)
    return L.customer_id_probe(t["gl_lines"], t["gl_products"], t["gl_customers"], n)


def advisory_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly posted revenue of the advisory subsidiaries and of the summit product booked elsewhere."""
    t = Tables(spark, data_dir)
    return L.advisory_revenue_by_month(L.advisory_lines(t["gl_lines"], t["subsidiaries"], t["gl_products"]))


def revenue_definition_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the advisory revenue totals disagree: the lines that each definition counts, per product."""
    t = Tables(spark, data_dir)
    return L.revenue_definition_gaps(t["gl_lines"], t["subsidiaries"], t["gl_products"])


def product_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected posted revenue per product in each of the next twelve months, for planning.

    The run publishes the forecast with its errors for the last twelve months, forecast from earlier ones only.
    """
    t = Tables(spark, data_dir)
    as_of = report_as_of(spark) or spark.range(1).select(F.current_date()).first()[0]
    out = fresh_path(spark, "product_revenue_forecast", data_dir)
    R.monthly_revenue(L.advisory_lines(t["gl_lines"], t["subsidiaries"], t["gl_products"])).write.parquet(f"{out}/_monthly")
    monthly = spark.read.parquet(f"{out}/_monthly")
    R.held_out_errors(monthly, as_of.replace(day=1)).write.parquet(f"{out}/errors")
    R.forecast_revenue(monthly, as_of.replace(day=1)).write.parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


def product_revenue_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the newest forecast's method was off in the twelve months before it, per product."""
    return spark.read.parquet(published_path(spark, "product_revenue_forecast", data_dir, marker=f"forecast/{SUCCESS}") + "/errors")


def late_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines loaded more than a week after their date, once each, for correction work."""
    return L.late_ledger_lines(Tables(spark, data_dir)["gl_lines"])


def ledger_profiling_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all thirteen ledger result sets of a new run and return the manifest of row counts.

    Every input is checked against its schema first, so a bad table fails the run before output. The
    ledger is read twice: once into a daily summary, from which all totals come, and once for the
    lines that the other reports show. Both are kept beside the result sets.
    """
    t = Tables(spark, data_dir)
    t.validate(["gl_lines", "gl_products", "gl_customers", "subsidiaries"])
    products, customers, subs = t["gl_products"], t["gl_customers"], t["subsidiaries"]
    out = fresh_path(spark, "ledger_profiling_run", data_dir)
    L.daily_summary(t["gl_lines"]).write.parquet(f"{out}/_days")
    days = spark.read.parquet(f"{out}/_days")
    L.detail_lines(t["gl_lines"], subs, products, days).write.parquet(f"{out}/_lines")
    lines = spark.read.parquet(f"{out}/_lines")
    results = {
        "subsidiary_list": lambda: L.subsidiary_list(subs),
        "product_search": lambda: L.product_search(products),
        "recent_ledger_lines": lambda: L.recent_ledger_lines(lines, subs, days=days),
        "posted_by_product": lambda: L.posted_by_product(days, subs, products),
        "exception_product_lines": lambda: L.exception_product_lines(lines, products, subs, days=days),
        "posted_by_txn_type": lambda: L.posted_by_txn_type(days, subs),
        "posted_customer_links": lambda: L.posted_customer_links(lines, subs, customers, days=days),
        "category_sales_lines": lambda: L.category_sales_lines(lines, products),
        "category_sales_by_product": lambda: L.category_sales_by_product(days, products),
        "exception_sales_summary": lambda: L.exception_sales_summary(days, products),
        "category_sales_customers": lambda: L.category_sales_customers(lines, products, customers, days=days),
        "posting_breakdown": lambda: L.posting_breakdown(days, products),
        "customer_id_probe": lambda: L.customer_id_probe(lines, products, customers),
    }
    return run_result_sets(spark, results, out)
