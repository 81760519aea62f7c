"""Mixing sources to target word counts by entropy balancing.

Every document gets a rate, the copies of it that the mix takes on average: 2 / (1 + exp(-tilt * x)),
where x is its size over the mean size of its source. Of all rates between 0 and 2 that give a source
its target these have the largest entropy, and a tilt of 0 takes each document once. The tilt of each
source solves the convex dual by Newton steps over distributed sums. Rates are then rounded to whole
copies so that each source comes as near its target as its documents allow.

Only per-source figures are joined to the documents, so no step depends on how documents are spread
over sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealgrid.llm.common import attach, cut, words

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_COPIES = 2
TOLERANCE = 1e-6  # of a source's target, for the sum of its rates
KEY_BITS, STEP_BITS = 30, 10
TOP_UPS = 3


def _source_key(source: Column) -> Column:
    """A join key that also matches the missing source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("missing"))


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    size = F.size(words(F.coalesce(F.col(text_col), F.lit("")))).cast("long")
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), _source_key(F.col(source_col)).alias("key"), size.alias("size"))


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """`key`, `source_size`, `documents` and `target` of each source.

    Sources in code point order, the missing one last, weigh `weights` in turn and share `budget`
    times all words. No target exceeds `MOST_COPIES` times its source; the excess goes to the others
    by weight. With the sources in order of cap over weight, those at their cap come first.
    """
    sources = sized.groupBy("key").agg(
        F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")
    )
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MOST_COPIES))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * budget
    capped_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (total - capped_before) / weight_left)
    free_level = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "key", "level")))
    shared = levels.withColumn("level", free_level.over(everything)["level"])
    target = F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))
    return shared.select("key", "source_size", "documents", target.alias("target"))


def _balanced(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """`targets` with the `mean` size and the `tilt` of each source; a null tilt takes every document in full."""
    sizes = cut(sized.where("size > 0").groupBy("key", "size").agg(F.count(F.lit(1)).alias("n")))
    free = F.col("target") < MOST_COPIES * F.col("source_size")
    state = cut(
        targets.withColumn("mean", F.col("source_size") / F.col("documents"))
        .withColumn("tilt", F.when(free, F.lit(0.0)))
        .withColumn("low", F.lit(-1e4))
        .withColumn("high", F.lit(1e4))
    )
    while True:
        x = F.col("size") / F.col("mean")
        share = 1 / (1 + F.exp(-F.col("tilt") * x))
        tokens = MOST_COPIES * F.col("n") * F.col("size") * share
        sums = attach(sizes, state.where("tilt is not null"), "key", "inner").groupBy("key").agg(
            F.sum(tokens).alias("taken"), F.sum(tokens * (1 - share) * x).alias("slope")
        )
        moved = cut(state.join(sums, "key", "left").withColumn("off", F.coalesce(F.col("taken") - F.col("target"), F.lit(0.0))))
        if moved.where(F.abs("off") > TOLERANCE * F.col("target")).isEmpty():
            return moved.drop("low", "high", "taken", "slope", "off")
        low = F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.col("off") / F.when(F.col("slope") > 0, F.col("slope"))
        inside = (newton > low) & (newton < high)
        tilt = F.when(F.col("tilt").isNotNull(), F.when(inside, newton).otherwise((low + high) / 2))
        state = cut(moved.select("key", "source_size", "documents", "target", "mean", tilt.alias("tilt"), low.alias("low"), high.alias("high")))


def _slots(copy: int) -> Column:
    """When the mix takes the `copy`-th copy of a document: at 0 its rate is rounded up or down at random."""
    rate = F.coalesce(MOST_COPIES / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean"))), F.lit(float(MOST_COPIES)))
    chance = F.pmod(F.xxhash64("id", F.lit("mix")), F.lit(1 << KEY_BITS)) / float(1 << KEY_BITS)
    turn = (copy - rate - chance + MOST_COPIES) / (2 * MOST_COPIES)
    return F.least(F.floor(turn * (1 << KEY_BITS)), F.lit((1 << KEY_BITS) - 1)).cast("long")


def _thresholds(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """`sources` with `upto`, the last slot that stays within the target, found ten bits at a time."""
    state = sources.withColumn("prefix", F.lit(0).cast("long")).withColumn("below", F.lit(0).cast("long"))
    for shift in range(KEY_BITS - STEP_BITS, -1, -STEP_BITS):
        state = cut(state)
        slots = attach(sized.where("size > 0"), state, "key", "inner").withColumn(
            "slot", F.explode(F.array(*[_slots(k + 1) for k in range(MOST_COPIES)]))
        )
        inside = slots.where(F.shiftright("slot", shift + STEP_BITS) == F.col("prefix"))
        summed = inside.groupBy("key", F.shiftright("slot", shift).alias("part")).agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("key").orderBy("part"))
        reached = attach(summed.withColumn("upto", upto), state.select("key", "target", "below"), "key", "inner")
        crossing = reached.where(F.col("below") + F.col("upto") > F.col("target")).groupBy("key").agg(
            F.min(F.struct("part", (F.col("below") + F.col("upto") - F.col("words")).alias("below"))).alias("at")
        )
        last = F.shiftleft(F.col("prefix") + 1, STEP_BITS) - 1
        state = state.join(crossing, "key", "left").select(
            *sources.columns, F.coalesce("at.part", last).alias("prefix"), F.coalesce("at.below", "below").alias("below")
        )
    return cut(state.withColumn("upto", F.col("prefix") - 1).drop("prefix", "below"))


def _copies(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """`rows` (`id`, `key`, `size`, ...) with the figures of their sources and `copies`."""
    taken = [(_slots(k + 1) <= F.col("upto")).cast("int") for k in range(MOST_COPIES)]
    return attach(rows, sources, "key", "inner").withColumn("copies", sum(taken[1:], taken[0]))


class Mix:
    """Copies of each document that bring every source to its target.

    `documents` has one row per row of the input: `id`, `size`, `source_size`, `target` and `copies`.
    The choice depends on ids, texts and sources alone, so reruns agree. A document without words
    or id takes part like any other; rows that repeat an id are decided alike.
    """

    def __init__(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
    ):
        self._columns = (id_col, text_col, source_col)
        self._docs = docs
        sized = cut(_sized(docs, *self._columns))
        self._sources = _thresholds(sized, _balanced(sized, cut(source_targets(sized, weights, budget))))
        placed = _copies(sized, self._sources)
        self._extra = self._top_ups(placed)
        self.documents = self._topped(placed).select("id", "size", "source_size", "target", "copies")

    def _topped(self, placed: DataFrame) -> DataFrame:
        return attach(placed, self._extra, "id").withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0))).drop("more")

    def _top_ups(self, placed: DataFrame) -> DataFrame:
        """Ids to take once more: per source, the largest document that still fits below its target, a few times."""
        placed = cut(placed.where("id is not null").groupBy("key", "id").agg(
            *[F.first(c).alias(c) for c in ("target", "copies")], F.sum("size").alias("size")
        ))
        sums = placed.groupBy("key").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
        room = cut(sums.select("key", (F.col("target") - F.col("taken")).alias("room")))
        extra = placed.select("id", F.lit(1).alias("more")).limit(0)
        for _ in range(TOP_UPS):
            open_rows = attach(placed.where(F.col("copies") < MOST_COPIES), cut(extra), "id", "left_anti")
            fitting = attach(open_rows, room, "key", "inner").where("size > 0 and size <= room")
            best = cut(fitting.groupBy("key").agg(F.max(F.struct("size", "id")).alias("best")))
            extra = extra.union(best.select("best.id", F.lit(1)))
            room = cut(room.join(best, "key", "left").select("key", (F.col("room") - F.coalesce("best.size", F.lit(0))).alias("room")))
        return cut(extra)

    def repeated(self) -> DataFrame:
        """The documents of the mix, each as often as it is taken, in their own columns."""
        id_col, text_col, source_col = self._columns
        whole = self._docs.select(F.struct("*").alias("row"), id_col, text_col, source_col)
        sized = whole.select(
            "row", F.col(id_col).alias("id"), _source_key(F.col(source_col)).alias("key"),
            F.size(words(F.coalesce(F.col(text_col), F.lit("")))).cast("long").alias("size"),
        )
        taken = self._topped(_copies(sized, self._sources)).where("copies > 0")
        return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
