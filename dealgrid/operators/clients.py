"""Clients across the CRM and the ledger, which share no key: they are matched by name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealgrid.functions.expressions import key
from dealgrid.functions.joins import lookup


@F.pandas_udf(T.StringType())
def _composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form, which Spark has no function for."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def compared_name(name: str) -> Column:
    """A name without case, punctuation and spacing; NULL if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(_composed(F.col(name))), r"[^\p{L}\p{M}\p{Nd}]+", " "))
    return F.when(plain != "", plain)


def customer_company_links(customers: DataFrame, companies: DataFrame) -> DataFrame:
    """Each customer code with the number of companies of its names, and the company if there is just one.

    Companies are counted per name before they meet the codes, so a common name makes no pairs.
    """
    named = companies.select("CompanyID", compared_name("Name").alias("company_name")).where("company_name IS NOT NULL")
    per_name = named.groupBy("company_name").agg(F.countDistinct("CompanyID").alias("n"), F.min("CompanyID").alias("company"))
    codes = customers.select(key("CustomerCode").alias("CustomerCode"), compared_name("CustomerName").alias("customer_name")).distinct()
    matched = lookup(codes, per_name, ["customer_name"], ["company_name"])
    counted = matched.groupBy("CustomerCode").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("company_count"), F.min("company").alias("company"))
    return counted.select("CustomerCode", "company_count", F.when(F.col("company_count") == 1, F.col("company")).alias("CompanyID"))


def client_booked_vs_posted(matrix: DataFrame, companies: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Won deals of the matrix and posted ledger lines side by side, one row per client name.

    `lines` holds each posted line once. Both sides are summed per company or customer code before
    names are looked up, so a large client is one row by then.
    """
    won = matrix.where("IsClosedWon = 1 AND DealID IS NOT NULL").select("DealID", "CompanyID", "Amount").dropDuplicates(["DealID"])
    per_company = won.groupBy("CompanyID").agg(F.count(F.lit(1)).alias("deals"), F.sum("Amount").alias("amount"))
    firms = companies.select(F.col("CompanyID").alias("company_key"), compared_name("Name").alias("client"))
    booked = lookup(per_company, firms, ["CompanyID"], ["company_key"])

    per_code = lines.groupBy(key("CustomerID").alias("code")).agg(F.count(F.lit(1)).alias("lines"), F.sum("Amount").alias("amount"))
    coded = customers.select(key("CustomerCode").alias("code_key"), compared_name("CustomerName").alias("client"))
    names = coded.groupBy("code_key").agg(F.min("client").alias("client"))
    posted = lookup(per_code, names, ["code"], ["code_key"])

    none = F.lit(None)
    sides = booked.select(
        "client", F.col("deals").alias("won_deals"), F.col("amount").alias("won_amount"), F.col("CompanyID").isNotNull().cast("int").alias("companies"),
        none.cast("long").alias("posted_lines"), none.cast("decimal(28,2)").alias("posted_amount"), none.cast("int").alias("customer_codes"),
    ).unionByName(
        posted.select("client", F.col("lines").alias("posted_lines"), F.col("amount").alias("posted_amount"), F.col("code").isNotNull().cast("int").alias("customer_codes")),
        allowMissingColumns=True,
    )
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return sides.groupBy("client").agg(
        total("won_deals", "long"), total("won_amount", "decimal(28,2)"), total("companies", "long"),
        total("posted_lines", "long"), total("posted_amount", "decimal(28,2)"), total("customer_codes", "long"),
    )
