"""Connected components of a link table by alternating large-star and small-star steps.

Both steps only regroup the links: no component is ever gathered in one place, and each pass at least
halves the depth of the trees, so chains of any length end after a logarithmic number of passes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealgrid.llm import common
from dealgrid.llm.common import cut, stored

# Grouping joins dozens of lookups one after another. The driver builds every broadcast and may still
# hold the earlier ones, so each has to be small: at most 3 MB.
LOOKUP_ROWS = 30_000
attach = partial(common.attach, broadcast_rows=LOOKUP_ROWS)


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("root"))
    return attach(both.where("b > a"), cut(smallest), "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = cut(links.groupBy("a").agg(F.min("b").alias("root")))
    moved = attach(links, smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(smallest).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it reaches, for every linked node but the roots themselves.

    `links` holds two columns of nodes of one type; order, repeats and self-links don't matter.
    """
    left, right = links.columns
    edges = links.where(F.col(left) != F.col(right)).select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    edges = stored(edges.distinct())
    before = None
    while before != (now := _state(edges)):
        before = now
        edges = stored(_small_star(_large_star(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
