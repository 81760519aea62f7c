"""Current state of raw deals: the full extract merged with incremental versions.

Among all versions of a deal the winner has the latest modified time; at equal times an update
beats a full-extract row and a later extraction beats an earlier one. A winning version flagged
archived removes the deal. Because the winner is a maximum, merging is idempotent and independent
of the order and batching of the updates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealgrid.sources.schemas import RAW_DEAL_COLUMNS

_EPOCH = "0001-01-01 00:00:00"


def versions(full: DataFrame | None, updates: DataFrame | None) -> DataFrame:
    """Every deal version with its precedence fields: source rank, extraction time, archived flag."""
    parts = []
    if full is not None:
        parts.append(
            full.select(
                *RAW_DEAL_COLUMNS,
                F.lit(0).alias("_source_rank"),
                F.lit(None).cast("timestamp_ntz").alias("extracted_at"),
                F.lit(False).alias("archived"),
            )
        )
    if updates is not None:
        parts.append(
            updates.select(
                *RAW_DEAL_COLUMNS,
                F.lit(1).alias("_source_rank"),
                "extracted_at",
                F.coalesce(F.col("archived"), F.lit(False)).alias("archived"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def precedence() -> Column:
    """The ordering of versions: greatest wins. Payload columns break any remaining tie stably."""
    return F.struct(
        F.col("hs_lastmodifieddate").alias("m"),
        F.col("_source_rank").alias("r"),
        F.coalesce(F.col("extracted_at"), F.to_timestamp_ntz(F.lit(_EPOCH))).alias("x"),
        F.col("archived").alias("a"),
        *[F.col(c).alias(f"p_{i}") for i, c in enumerate(RAW_DEAL_COLUMNS) if c != "hs_object_id"],
    )


def winners(all_versions: DataFrame) -> DataFrame:
    """One row per deal id: its winning version, including the archived flag."""
    best = all_versions.groupBy("hs_object_id").agg(F.max(precedence()).alias("_w"))
    payload = [c for c in RAW_DEAL_COLUMNS if c != "hs_object_id"]
    return best.select(
        "hs_object_id",
        *[F.col("_w")[f"p_{i + 1}"].alias(c) for i, c in enumerate(payload)],
        F.col("_w")["a"].alias("archived"),
    )


def current_deals(all_versions: DataFrame) -> DataFrame:
    """Winning versions of the deals that are not archived, in the ten raw deal columns."""
    return winners(all_versions).where(~F.col("archived")).select(*RAW_DEAL_COLUMNS)


def raw_deal_upsert(full: DataFrame, updates: DataFrame) -> DataFrame:
    return current_deals(versions(full, updates))
