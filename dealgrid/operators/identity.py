"""Customer identities: customer codes linked through shared CRM customer ids, through chains.

The links form a bipartite graph of codes and CRM ids; an identity is a connected component. The
components are found by merging whole groups: each pass joins every group to its smallest neighbour
and follows chains of such joins to their end, so the passes grow with the logarithm of a chain's
length. Every pass is a few joins and partial aggregates over the distinct links, and its result is
checkpointed, so plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealgrid.rules import DEFAULT_LEDGER_RULES, LedgerRules


def _codes(col: str, rules: LedgerRules) -> F.Column:
    code = F.rtrim(F.col(col))
    return F.when(code.isNotNull() & (code != rules.unknown_code), code)


def identity_links(gl: DataFrame, customers: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> tuple[DataFrame, DataFrame]:
    """(distinct codes, distinct code-id links) from the customer dimension and the ledger lines.

    Links are de-duplicated per partition before any shuffle, so a code on millions of lines is one row.
    """
    sources = [
        customers.select(_codes("CustomerCode", rules).alias("code"), F.col("CVCustomerID").alias("cv")),
        gl.select(_codes("CustomerID", rules).alias("code"), F.col("CVCustomerID").alias("cv")),
    ]
    pairs = sources[0].unionByName(sources[1]).where(F.col("code").isNotNull()).distinct()
    codes = pairs.select("code").distinct()
    links = pairs.where(F.col("cv").isNotNull())
    return codes, links


def _chain_ends(hooks: DataFrame) -> DataFrame:
    """`hooks` (label, target) with each target followed to the end of its chain, doubling the stride each time."""
    while True:
        onward = hooks.select(F.col("label").alias("target"), F.col("target").alias("next"))
        moved = hooks.join(onward, "target", "left").select("label", F.coalesce("next", "target").alias("target"), "next").checkpoint()
        hooks = moved.select("label", "target")
        if moved.where(F.col("next").isNotNull()).isEmpty():
            return hooks


def connected_codes(codes: DataFrame, links: DataFrame) -> DataFrame:
    """(code, label) where label is the smallest code of the code's component, in text order.

    In each pass every group joins the smallest group it shares an id with, whole groups at a time,
    until no group has a smaller neighbour. Chains of groups collapse within one pass.
    """
    labels = codes.select("code", F.col("code").alias("label")).checkpoint()
    links = links.checkpoint()
    while True:
        labelled = links.join(labels, "code").select("cv", "label").distinct()
        smallest = labelled.groupBy("cv").agg(F.min("label").alias("target"))
        hooks = labelled.join(smallest, "cv").groupBy("label").agg(F.min("target").alias("target")).where("target < label").checkpoint()
        if hooks.isEmpty():
            return labels
        labels = labels.join(_chain_ends(hooks), "label", "left").select("code", F.coalesce("target", "label").alias("label")).checkpoint()


def customer_identity_groups(gl: DataFrame, customers: DataFrame, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """One row per customer code: its group, the group's distinct codes and distinct CRM ids."""
    codes, links = identity_links(gl, customers, rules)
    labels = connected_codes(codes, links)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    ids = links.join(labels, "code").groupBy("label").agg(F.countDistinct("cv").alias("cv_ids"))
    return (
        labels.join(sizes, "label")
        .join(ids, "label", "left")
        .select(
            F.col("code").alias("CustomerCode"),
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce(F.col("cv_ids"), F.lit(0)).cast("bigint").alias("cv_ids"),
        )
    )
