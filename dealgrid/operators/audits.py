"""Referential-integrity and key audits of the ledger and CRM tables.

A repeated dimension key silently multiplies facts in every join, and an orphaned reference
silently drops or nulls them; these audits count both. Fact references are pre-aggregated to one
row per distinct value before they meet a dimension, so the audit shuffles distinct values, not
ledger lines, and a hot value (the house-account customer) is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealgrid.functions.expressions import key
from dealgrid.functions.joins import lookup

AUDIT_SCHEMA_NAMES = ["table_name", "key_column", "row_count", "null_keys", "distinct_keys", "repeated_keys"]


def _key_expr(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    return key(column) if isinstance(dtype, T.StringType) else F.col(column)


def key_profile(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: rows, NULL keys, distinct keys and keys found on two or more rows."""
    per_key = df.groupBy(_key_expr(df, column).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count("_k").alias("distinct_keys"),
        F.count(F.when(F.col("_k").isNotNull() & (F.col("_n") >= 2), F.lit(1))).alias("repeated_keys"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("key_column"), *AUDIT_SCHEMA_NAMES[2:])


def dimension_key_audit(tables: dict[str, DataFrame], keys: list[tuple[str, str]]) -> DataFrame:
    """`key_profile` of every (table, key column) pair, one row each."""
    parts = [key_profile(tables[t], t, c) for t, c in keys]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ledger_orphan_audit(gl: DataFrame, products: DataFrame, customers: DataFrame, subs: DataFrame) -> DataFrame:
    """One row for each link from ledger lines to a dimension: all lines, NULL, orphaned and matched references.

    One scan turns each line into its references, which are counted per link and value before they
    meet the dimensions. A line counts once however many dimension rows share its value.
    """
    links = [
        ("ProductID->ProductCode", "ProductID", products, "ProductCode"),
        ("CVProductID->CVProductID", "CVProductID", products, "CVProductID"),
        ("CustomerID->CustomerCode", "CustomerID", customers, "CustomerCode"),
        ("CVCustomerID->CVCustomerID", "CVCustomerID", customers, "CVCustomerID"),
        ("SubsidiaryID->SubsidiaryID", "SubsidiaryID", subs, "SubsidiaryID"),
    ]
    value = lambda df, column: _key_expr(df, column).cast("string")
    references = F.array(*[F.struct(F.lit(link).alias("link"), value(gl, column).alias("ref")) for link, column, _, _ in links])
    counted = gl.select(F.inline(references)).groupBy("link", "ref").agg(F.count(F.lit(1)).alias("n"))
    known = None
    for link, _, dim, column in links:
        values = dim.select(F.lit(link).alias("_link"), value(dim, column).alias("_known")).where("_known is not null").distinct()
        known = values if known is None else known.unionByName(values)
    flagged = lookup(counted, known, ["link", "ref"], ["_link", "_known"], "left")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    found = flagged.groupBy("link").agg(
        total(F.lit(True)).alias("total_lines"),
        total(F.col("ref").isNull()).alias("null_refs"),
        total(F.col("ref").isNotNull() & F.col("_known").isNull()).alias("orphan_refs"),
        total(F.col("_known").isNotNull()).alias("matched_refs"),
    )
    names = gl.sparkSession.createDataFrame([(link,) for link, *_ in links], "link string")
    return names.join(found, "link", "left").fillna(0)
