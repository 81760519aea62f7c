"""Exact deduplication in two passes over text digests, with a Bloom filter between them.

The first pass marks, in a filter of bounded size, the cells that at least two documents hit. In the
second, only documents whose cells are all marked may have a copy: they alone are shuffled and
grouped, and all others pass straight through. A filter that grows too full sends more documents to
the grouping but never changes the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealgrid.llm.common import BLOCK_BITS, ascii_lower, attach, cut, is_marked

BITS_PER_DOCUMENT = 24
CELLS_PER_DOCUMENT = 3
MAX_BLOCKS = 8_192  # 32 MB, broadcast to every task


def digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8 with A-Z in lower case; a null text counts as an empty one."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def _cell(block_digest: Column, k: int) -> Column:
    return F.pmod(F.xxhash64(block_digest, F.lit(k)), F.lit(BLOCK_BITS)).cast("int")


def possibly_repeated(digests: DataFrame, column: str) -> DataFrame:
    """`digests` (checkpointed) with `suspect`: false only where no other row has the same digest."""
    blocks = min(MAX_BLOCKS, max(1, math.ceil(digests.count() * BITS_PER_DOCUMENT / BLOCK_BITS)))
    placed = digests.withColumn("block", F.pmod(F.xxhash64(column), F.lit(blocks)))
    cells = placed.select("block", F.explode(F.array(*[_cell(F.col(column), k) for k in range(CELLS_PER_DOCUMENT)])).alias("cell"))
    marked = cells.groupBy("block", "cell").count().where("count > 1")
    bitmaps = marked.groupBy("block").agg(F.bitmap_construct_agg(F.col("cell")).alias("bits"))
    all_marked = F.lit(True)
    for k in range(CELLS_PER_DOCUMENT):
        all_marked = all_marked & is_marked(F.col("bits"), _cell(F.col(column), k))
    found = attach(placed, cut(bitmaps), "block")
    return found.withColumn("suspect", F.coalesce(all_marked, F.lit(False))).drop("block", "bits")


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Of equal texts the row with the largest id stays. Texts are equal when identical after
    lower-casing A-Z; null and empty texts are equal. Rows that repeat one id and text are one
    document and get the same answer. A row without an id gives way to any copy that has one.
    Other columns of `docs` are ignored.
    """
    digests = cut(docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("sha")))
    checked = cut(possibly_repeated(digests, "sha"))
    suspects = checked.where("suspect").drop("suspect")
    groups = suspects.groupBy("sha").agg(F.max("id").alias("keep"), F.count(F.lit(1)).alias("size")).where("size > 1")
    grouped = attach(suspects, cut(groups), "sha")
    single = checked.where("not suspect").select("sha", "id", F.lit(None).alias("keep"), F.lit(None).alias("size"))
    keep = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return grouped.unionByName(single).select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without copies: one row of each group of equal texts, with its own columns.

    Rows without an id can't be told apart, so they all stay.
    """
    copies = cut(group_copies(docs, id_col, text_col).where(F.col("group_size") > 1).select(id_col, "kept"))
    dropped = cut(copies.where("not kept").select(id_col).distinct())
    repeated = cut(copies.where("kept").groupBy(id_col).count().where("count > 1").select(id_col))
    rest = attach(docs, dropped, id_col, "left_anti")
    if repeated.isEmpty():
        return rest
    return attach(rest, repeated, id_col, "left_anti").unionByName(
        attach(rest, repeated, id_col, "left_semi").dropDuplicates([id_col, text_col])
    )
