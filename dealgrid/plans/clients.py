"""Jobs that bring CRM companies and ledger customers together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealgrid.operators import clients as C
from dealgrid.operators import ledger as L
from dealgrid.operators import matrix as M
from dealgrid.plans.maintenance import customer_identity_groups
from dealgrid.plans.pipeline import counted_matrix
from dealgrid.sources.tables import Tables


def customer_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger customers matched to CRM companies by name, and which of the links are unique."""
    t = Tables(spark, data_dir)
    return C.customer_company_links(t["gl_customers"], t["crm_companies"])


def client_booked_vs_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's won advisory deals against the advisory revenue posted for that client."""
    t = Tables(spark, data_dir)
    lines = L.advisory_lines(t["gl_lines"], t["subsidiaries"], t["gl_products"])
    return C.client_booked_vs_posted(counted_matrix(spark, data_dir), t["crm_companies"], lines, t["gl_customers"])


def sold_not_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that bought an advisory product through sales but have fewer deals in its pipeline than purchases."""
    t = Tables(spark, data_dir)
    return M.sold_not_started(t["crm_deals"], t["deal_stages"], t["crm_companies"])


def client_revenue_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long advisory clients keep buying: revenue and active clients by months since each client's first line."""
    t = Tables(spark, data_dir)
    lines = L.advisory_lines(t["gl_lines"], t["subsidiaries"], t["gl_products"])
    return L.client_revenue_cohorts(lines, customer_identity_groups(spark, data_dir))
