"""General-ledger analysis: subsidiary scoping, product search and revenue summaries.

Shared terms:

* in-scope: the line's subsidiary is one whose name matches an advisory pattern (a semi join, so a
  line counts once however many subsidiaries match);
* posted: IsGLPosting = 1 (NULL is not posted);
* sales: SourceTransactionTypeID is a sales type;
* in-category: the line's product (by CVProductID) is in the advisory sub-category;
* by code: ProductID = ProductCode or CustomerID = CustomerCode, trailing spaces ignored.

The ledger fact is by far the largest table. It is never shuffled for a dimension lookup when the
dimension's size is proven small (products, subsidiaries); aggregates combine map-side before their
shuffle, so the house-account customer or a popular product cannot overload one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealgrid.functions.expressions import WEIGHT, contains_any, count_rows, key, like_any, narrow, top_n
from dealgrid.functions.joins import lookup, maybe_broadcast
from dealgrid.rules import DEFAULT_LEDGER_RULES, LedgerRules


def subsidiary_list(subs: DataFrame) -> DataFrame:
    return subs.orderBy(F.col("SubsidiaryName").asc_nulls_first(), F.col("SubsidiaryID").asc_nulls_first())


def in_scope_subsidiaries(subs: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Subsidiaries whose name matches any advisory pattern (case-sensitive; NULL never matches)."""
    return subs.where(like_any("SubsidiaryName", rules.subsidiary_patterns)).select("SubsidiaryID", "SubsidiaryName")


def in_scope_lines(gl: DataFrame, subs: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Ledger lines of the advisory subsidiaries (left semi join: never duplicates a line)."""
    scope = maybe_broadcast(in_scope_subsidiaries(subs, rules).select(F.col("SubsidiaryID").alias("_sub_key")))
    return gl.join(scope, gl["SubsidiaryID"] == scope["_sub_key"], "left_semi")


def posted(gl: DataFrame) -> DataFrame:
    return gl.where(F.col("IsGLPosting") == 1)


def product_search(products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Products whose name or short name holds an advisory substring, by name (NULL first)."""
    hit = contains_any("ProductName", rules.product_name_substrings) | contains_any(
        "ShortName", rules.short_name_substrings
    )
    cols = [
        "ProductCode",
        "ProductName",
        "ShortName",
        "DepartmentName",
        "ProductSubCategoryName",
        "ProductClassName",
        "SubsidiaryName",
        "JourneyTypeName",
        "IsActive",
    ]
    return products.where(hit).select(*cols).orderBy(
        F.col("ProductName").asc_nulls_first(), F.col("ProductCode").asc_nulls_first()
    )


RECENT_LINE_COLUMNS = [
    "GLDate",
    "GLDescription",
    "GLLineDescription",
    "Amount",
    "CustomerID",
    "ProductID",
    "SubsidiaryID",
    "TransactionTypeID",
    "GLStatus",
    "IsGLPosting",
]


Scope = Callable[[DataFrame], DataFrame]


def _cut_off(dated: DataFrame, n: int) -> dt.date | None:
    """The date since which `dated` holds `n` rows; None if it holds fewer. At most `n` dates are looked at."""
    per_date = dated.where(F.col("GLDate").isNotNull()).groupBy("GLDate").agg(count_rows(dated).alias("n"))
    gathered = 0
    for row in per_date.orderBy(F.col("GLDate").desc()).limit(n).collect():
        gathered += row["n"]
        if gathered >= n:
            return row["GLDate"]
    return None


def _since(lines: DataFrame, dates: DataFrame, scope: Scope, n: int) -> DataFrame:
    """`lines` without those too old to be among the `n` latest in `scope`, by a count of `dates` that reads few columns."""
    since = _cut_off(scope(dates), n)
    return lines if since is None else lines.where(F.col("GLDate") >= F.lit(since))


def latest_lines(gl: DataFrame, columns: Sequence[str], n: int, scope: Scope, days: DataFrame | None = None) -> DataFrame:
    """The `n` latest lines that `scope` keeps: a distributed top-n, which reads `columns` of recent lines only.

    `days`, the daily summary of the ledger, saves the count by date if there is one. A left lookup after
    this step only adds rows to a line, so the lookup sees `n` lines instead of the whole ledger.
    """
    recent = _since(gl, gl if days is None else days, scope, n)
    return top_n(scope(recent.select(*columns)), n, [F.col("GLDate").desc_nulls_last()])


def recent_ledger_lines(
    gl: DataFrame, subs: DataFrame, n: int = 100, rules: LedgerRules = DEFAULT_LEDGER_RULES, days: DataFrame | None = None
) -> DataFrame:
    """The `n` latest in-scope lines, posted or not."""
    return latest_lines(gl, RECENT_LINE_COLUMNS, n, lambda lines: in_scope_lines(lines, subs, rules), days)


def _products_by_code(products: DataFrame, *columns: str | Column) -> DataFrame:
    return products.select(key("ProductCode").alias("_product_key"), *columns)


def _join_products_by_code(gl: DataFrame, products: DataFrame, how: str, *columns: str | Column) -> DataFrame:
    dim = _products_by_code(products, *columns)
    keyed = gl.withColumn("_line_product_key", key("ProductID"))
    return lookup(keyed, dim, ["_line_product_key"], ["_product_key"], how).drop("_line_product_key", "_product_key")


# The ledger's columns that its summaries group by or filter on.
SUMMARY_KEYS = ["GLDate", "SubsidiaryID", "CVProductID", "TransactionTypeID", "SourceTransactionTypeID", "IsGLPosting"]
TOTAL = "decimal(28,2)"


def daily_summary(gl: DataFrame) -> DataFrame:
    """The ledger by day, subsidiary, product, transaction type and posting flag: one scan that all summaries can share.

    Its rows are like lines, with the sum of their amounts and their number, and every summary takes either.
    """
    groups = gl.groupBy(*SUMMARY_KEYS, key("ProductID").alias("ProductID"))
    return groups.agg(F.sum("Amount").cast(TOTAL).alias("Amount"), F.count(F.lit(1)).alias(WEIGHT))


def summarize(df: DataFrame, keys: list[str | Column], date_col: str = "GLDate", first: str | None = None, last: str | None = None) -> DataFrame:
    """line_count, total_amount and (optionally) the first and last date per group; NULLs group together."""
    aggs = [count_rows(df).alias("line_count"), F.sum("Amount").cast(TOTAL).alias("total_amount")]
    if first:
        aggs.append(F.min(date_col).alias(first))
    if last:
        aggs.append(F.max(date_col).alias(last))
    return df.groupBy(*keys).agg(*aggs)


def posted_by_product_summary(
    gl: DataFrame, subs: DataFrame, products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES
) -> DataFrame:
    """Posted in-scope revenue per product matched by code; unmatched lines form one NULL group.

    Works on a batch or a streaming ledger; the dimensions are static.
    """
    lines = posted(in_scope_lines(narrow(gl, "SubsidiaryID", "IsGLPosting", "ProductID", "Amount", "GLDate"), subs, rules))
    joined = _join_products_by_code(lines, products, "left", "ProductName", "ProductCode", "ShortName")
    return summarize(joined, ["ProductName", "ProductCode", "ShortName"], first="earliest_date", last="latest_date")


def posted_by_product(gl: DataFrame, subs: DataFrame, products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """`posted_by_product_summary`, largest total first."""
    return posted_by_product_summary(gl, subs, products, rules).orderBy(
        F.col("total_amount").desc_nulls_last(),
        F.col("ProductName").asc_nulls_first(),
        F.col("ProductCode").asc_nulls_first(),
        F.col("ShortName").asc_nulls_first(),
    )


def summit_products(products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """The products by whose name or code the summit is booked, in whatever subsidiary."""
    return products.where(
        contains_any("ProductName", rules.exception_name_substrings)
        | contains_any("ProductCode", rules.exception_code_substrings)
    )


def advisory_lines(gl: DataFrame, subs: DataFrame, products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Posted lines of the whole advisory business, each once; `by_subsidiary` is false for the summit booked elsewhere."""
    lines = posted(gl.select("GLLineID", "GLDate", "Amount", "CustomerID", "SubsidiaryID", "IsGLPosting", key("ProductID").alias("_line_product")))
    scope = in_scope_subsidiaries(subs, rules).select(F.col("SubsidiaryID").alias("_sub_key")).distinct()
    summit = summit_products(products, rules).select(key("ProductCode").alias("_product_key")).distinct()
    marked = lookup(lookup(lines, scope, ["SubsidiaryID"], ["_sub_key"]), summit, ["_line_product"], ["_product_key"])
    ours = marked.where(F.col("_sub_key").isNotNull() | F.col("_product_key").isNotNull())
    return ours.select(
        "GLLineID", "GLDate", "Amount", "CustomerID", F.col("_line_product").alias("ProductID"), F.col("_sub_key").isNotNull().alias("by_subsidiary")
    ).dropDuplicates(["GLLineID"])


def advisory_revenue_by_month(lines: DataFrame) -> DataFrame:
    """Monthly amounts of `advisory_lines`: by subsidiary, by product only, both, and the year so far."""
    money = "decimal(28,2)"
    part = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("Amount"))), F.lit(0)).cast(money)
    months = lines.groupBy(F.date_format("GLDate", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        part(F.col("by_subsidiary")).alias("subsidiary_amount"),
        part(~F.col("by_subsidiary")).alias("summit_amount"),
    )
    total = (F.col("subsidiary_amount") + F.col("summit_amount")).cast(money)
    year = Window.partitionBy(F.substring("month", 1, 4)).orderBy("month")
    return months.withColumn("total_amount", total).withColumn("year_to_date", F.sum("total_amount").over(year).cast(money))


def _summit_lines(products: DataFrame, rules: LedgerRules) -> Scope:
    """Posted lines of the summit product, with its name."""
    return lambda lines: _join_products_by_code(posted(lines), summit_products(products, rules), "inner", "ProductName")


def exception_product_lines(
    gl: DataFrame,
    products: DataFrame,
    subs: DataFrame,
    n: int = 50,
    rules: LedgerRules = DEFAULT_LEDGER_RULES,
    days: DataFrame | None = None,
) -> DataFrame:
    """The `n` latest posted lines of the summit product in any subsidiary."""
    columns = ["GLDate", "GLDescription", "GLLineDescription", "Amount", "ProductID", "SubsidiaryID", "IsGLPosting"]
    latest = latest_lines(gl, columns, n, _summit_lines(products, rules), days)
    names = subs.select(F.col("SubsidiaryID").alias("_sub_key"), "SubsidiaryName")
    with_sub = lookup(latest, names, ["SubsidiaryID"], ["_sub_key"], "left").drop("_sub_key")
    out = with_sub.select(
        "GLDate", "GLDescription", "GLLineDescription", "Amount", "ProductID", "ProductName", "SubsidiaryID", "SubsidiaryName"
    )
    return top_n(out, n, [F.col("GLDate").desc_nulls_last()])


def posted_by_txn_type(gl: DataFrame, subs: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    lines = posted(in_scope_lines(narrow(gl, "SubsidiaryID", "IsGLPosting", "TransactionTypeID", "Amount"), subs, rules))
    return summarize(lines, ["TransactionTypeID"]).orderBy(
        F.col("total_amount").desc_nulls_last(), F.col("TransactionTypeID").asc_nulls_first()
    )


def _customers_by_code(customers: DataFrame, *columns: str | Column) -> DataFrame:
    return customers.select(key("CustomerCode").alias("_customer_key"), *columns)


def _join_customers_by_code(gl: DataFrame, customers: DataFrame, *columns: str | Column) -> DataFrame:
    dim = _customers_by_code(customers, *columns)
    keyed = gl.withColumn("_line_customer_key", key("CustomerID"))
    return lookup(keyed, dim, ["_line_customer_key"], ["_customer_key"], "left").drop(
        "_line_customer_key", "_customer_key"
    )


def posted_customer_links(
    gl: DataFrame,
    subs: DataFrame,
    customers: DataFrame,
    n: int = 20,
    rules: LedgerRules = DEFAULT_LEDGER_RULES,
    days: DataFrame | None = None,
) -> DataFrame:
    """The `n` latest posted in-scope lines with their customer record (left lookup by code)."""
    columns = ["SubsidiaryID", "IsGLPosting", "CustomerID", "Amount", "GLDate"]
    lines = latest_lines(gl, columns, n, lambda lines: posted(in_scope_lines(lines, subs, rules)), days)
    dim = customers.select("CustomerCode", F.col("CVCustomerID").alias("_cv"), "CustomerName", "NetSuiteID")
    joined = _join_customers_by_code(lines, dim, "CustomerName", F.col("_cv").alias("CVCustomerID"), "NetSuiteID")
    out = joined.select("CustomerID", "CustomerName", "CVCustomerID", "NetSuiteID", "Amount", "GLDate")
    return top_n(out, n, [F.col("GLDate").desc_nulls_last()])


def category_products(products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    return products.where(F.col("ProductSubCategoryName") == rules.target_subcategory)


def sales(gl: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    return gl.where(F.col("SourceTransactionTypeID").isin(list(rules.sales_transaction_types)))


def _join_products_by_id(gl: DataFrame, products: DataFrame, *columns: str | Column) -> DataFrame:
    dim = products.select(F.col("CVProductID").alias("_product_id"), *columns)
    return lookup(gl, dim, ["CVProductID"], ["_product_id"], "inner")


def category_sales_lines(gl: DataFrame, products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Every sales line of an in-category product with all line and product columns."""
    product_cols = [c for c in products.columns if c != "CVProductID"]
    joined = _join_products_by_id(sales(gl, rules), category_products(products, rules), *product_cols)
    return joined.withColumnRenamed("_product_id", "dim_CVProductID").select(
        *gl.columns, "dim_CVProductID", *product_cols
    )


def category_sales_by_product(gl: DataFrame, products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    keys = ["ProductName", "ProductCode", "ProductSubCategoryName", "ProductClassName"]
    lines = sales(narrow(gl, "CVProductID", "SourceTransactionTypeID", "Amount", "GLDate"), rules)
    joined = _join_products_by_id(lines, category_products(products, rules), *keys)
    return summarize(joined, keys, first="earliest", last="latest").orderBy(
        F.col("total_amount").desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]
    )


def exception_sales_summary(gl: DataFrame, products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    keys = ["ProductName", "ProductSubCategoryName", "ProductClassName"]
    lines = sales(narrow(gl, "CVProductID", "SourceTransactionTypeID", "Amount"), rules)
    summit = products.where(F.col("ProductName").contains(rules.summit_name_substring))
    return summarize(_join_products_by_id(lines, summit, *keys), keys)


def category_sales_customers(
    gl: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    n: int = 20,
    rules: LedgerRules = DEFAULT_LEDGER_RULES,
    days: DataFrame | None = None,
) -> DataFrame:
    """The `n` latest sales lines of in-category products with their customer and product names."""
    columns = ["CVProductID", "SourceTransactionTypeID", "Amount", "GLDate", "CustomerID"]
    scope = lambda lines: _join_products_by_id(sales(lines, rules), category_products(products, rules), "ProductName")
    joined = latest_lines(gl, columns, n, scope, days)
    named = _join_customers_by_code(joined, customers, "CustomerName")
    out = named.select("GLDate", "Amount", "CustomerID", "CustomerName", "ProductName", "SourceTransactionTypeID")
    return top_n(out, n, [F.col("GLDate").desc_nulls_last()])


def posting_breakdown(gl: DataFrame, products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    keys = ["ProductName", "SourceTransactionTypeID", "IsGLPosting"]
    lines = narrow(gl, "CVProductID", "SourceTransactionTypeID", "IsGLPosting", "Amount")
    joined = _join_products_by_id(lines, category_products(products, rules), "ProductName")
    return summarize(joined, keys).orderBy(
        F.col("ProductName").asc_nulls_first(),
        F.col("IsGLPosting").desc_nulls_last(),
        F.col("SourceTransactionTypeID").asc_nulls_first(),
    )


def customer_id_probe(
    gl: DataFrame, products: DataFrame, customers: DataFrame, n: int = 5, rules: LedgerRules = DEFAULT_LEDGER_RULES
) -> DataFrame:
    """Any few in-category lines with a customer id, with the customer row of that id (left lookup)."""
    lines = gl.select("CVProductID", "CVCustomerID").where(F.col("CVCustomerID").isNotNull())
    joined = _join_products_by_id(lines, category_products(products, rules)).limit(n)
    dim = customers.select(F.col("CVCustomerID").alias("dim_CVCustomerID"), "CustomerName")
    named = lookup(joined, dim, ["CVCustomerID"], ["dim_CVCustomerID"], "left")
    return named.select("CVCustomerID", "dim_CVCustomerID", "CustomerName").limit(n)


def late_ledger_lines(gl: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Lines loaded more than the allowed days after the midnight starting their date, once each.

    Copies of a line share its id and are identical, so de-duplicating by id keeps one of each; the
    shuffle is by line id, so no date or customer concentrates the work.
    """
    deadline = F.to_timestamp_ntz(F.date_add(F.col("GLDate"), rules.late_load_days))
    late = gl.where(F.col("LoadedAt") > deadline)
    return late.dropDuplicates(["GLLineID"]).withColumn("days_late", F.datediff(F.to_date("LoadedAt"), F.col("GLDate")))


def _marked(gl: DataFrame, subs: DataFrame, products: DataFrame, rules: LedgerRules) -> DataFrame:
    """Lines with a key for each scope they are in: `_sub_key`, `_product_key` (the summit) and `_category_key`, else NULL."""
    scope = in_scope_subsidiaries(subs, rules).select(F.col("SubsidiaryID").alias("_sub_key")).distinct()
    summit = summit_products(products, rules).select(key("ProductCode").alias("_product_key")).distinct()
    category = category_products(products, rules).select(F.col("CVProductID").alias("_category_key")).distinct()
    keyed = gl.withColumn("_line_product", key("ProductID"))
    marked = lookup(lookup(keyed, scope, ["SubsidiaryID"], ["_sub_key"]), summit, ["_line_product"], ["_product_key"])
    return lookup(marked, category, ["CVProductID"], ["_category_key"])


def detail_lines(gl: DataFrame, subs: DataFrame, products: DataFrame, days: DataFrame, n: int = 100, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """The lines from which the reports that show single lines can all be made, with up to `n` latest lines each.

    These are the lines of in-category products, and recent ones of the advisory subsidiaries and the summit product.
    """
    in_scope = lambda lines: in_scope_lines(lines, subs, rules)
    cut_offs = [_cut_off(scope(days), n) for scope in (lambda lines: posted(in_scope(lines)), _summit_lines(products, rules))]
    recent = [F.lit(True) if since is None else F.col("GLDate") >= F.lit(since) for since in cut_offs]
    marked = _marked(gl, subs, products, rules)
    wanted = F.col("_category_key").isNotNull() | F.col("_sub_key").isNotNull() & recent[0] | F.col("_product_key").isNotNull() & recent[1]
    return marked.where(wanted).select(*gl.columns)


def revenue_definition_gaps(gl: DataFrame, subs: DataFrame, products: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Lines and amounts per product and per combination of the definitions of advisory revenue that count them.

    The definitions are: posted in an advisory subsidiary, posted for the summit product, and sales of the
    advisory sub-category, posted or not. Copies of a line count once; lines that no definition counts are left out.
    """
    columns = ["GLLineID", "ProductID", "CVProductID", "SubsidiaryID", "SourceTransactionTypeID", "IsGLPosting", "Amount"]
    true = lambda cond: F.coalesce(cond, F.lit(False))
    is_posted = true(F.col("IsGLPosting") == 1)
    is_sale = true(F.col("SourceTransactionTypeID").isin(list(rules.sales_transaction_types)))
    flags = {
        "posted": is_posted,
        "in_subsidiary": is_posted & F.col("_sub_key").isNotNull(),
        "in_summit": is_posted & F.col("_product_key").isNotNull(),
        "in_category": is_sale & F.col("_category_key").isNotNull(),
    }
    judged = _marked(gl.select(*columns), subs, products, rules).select(
        "GLLineID", F.col("_line_product").alias("ProductID"), "Amount", *[cond.alias(name) for name, cond in flags.items()]
    )
    counted = judged.where("in_subsidiary OR in_summit OR in_category").dropDuplicates(["GLLineID"])
    return summarize(counted, ["ProductID", *flags])


def client_revenue_cohorts(lines: DataFrame, identities: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Clients by the month of their first line, and how many of them buy, and for how much, in each month since.

    `lines` holds each line once, `identities` the group of every customer code. Months without a line are
    included up to the latest month of all. Lines are summed per code and month before codes become clients.
    """
    code = key("CustomerID")
    known = lines.where(code.isNotNull() & (code != rules.unknown_code))
    per_code = known.groupBy(code.alias("code"), F.trunc("GLDate", "MM").alias("month")).agg(F.sum("Amount").alias("amount"))
    clients = lookup(per_code, identities.select(F.col("CustomerCode").alias("_code"), "group_id"), ["code"], ["_code"], "inner")
    active = clients.groupBy("group_id", "month").agg(F.sum("amount").alias("amount"))
    since = active.withColumn("cohort", F.min("month").over(Window.partitionBy("group_id")))
    months = F.months_between("month", "cohort").cast("int")
    cells = since.groupBy("cohort", months.alias("months_since")).agg(F.count(F.lit(1)).alias("active_clients"), F.sum("amount").alias("amount"))
    latest = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    cohorts = cells.where("months_since = 0").select("cohort", F.col("active_clients").alias("cohort_clients"))
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), F.months_between(latest, F.col("cohort")).cast("int"))).alias("months_since"))
    return grid.join(cells, ["cohort", "months_since"], "left").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"),
        "months_since",
        "cohort_clients",
        F.coalesce("active_clients", F.lit(0)).alias("active_clients"),
        F.coalesce("amount", F.lit(0)).cast(TOTAL).alias("amount"),
    )
