"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import math
import string
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealgrid.plans.context import ensure_checkpoint_dir
from dealgrid.sources.tables import table_path

# A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

# Rows of the largest lookup table that is broadcast. The lookups hold ids, digests and counts of
# at most 100 bytes a row, so a broadcast stays under 30 MB.
BROADCAST_ROWS = 300_000

BLOCK_BITS = 32_768  # the size of Spark's bitmap functions: 4 KB
BITS_PER_KEY = 32
MAX_BLOCKS = 2_048  # 8 MB, broadcast to every task


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder with the columns as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z in lower case; letters outside ASCII keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is computed once however often `body` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def cut(df: DataFrame) -> DataFrame:
    """`df` written to the shared checkpoint folder: later stages and lost executors read it from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """`df` written as Parquet to the shared checkpoint folder and read from there, with its true size.

    A checkpoint keeps the size that Spark had estimated, and a join multiplies the estimates of its sides.
    In a loop of joins over checkpoints, the digits of this number double with every pass until they fill
    the driver's memory; a loop over stored tables starts each pass from the real size.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_marked(bits: Column, cell: Column) -> Column:
    """Whether the bit number `cell` is set in a bitmap."""
    byte = F.substring(bits, F.floor(cell / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), cell % 8) == 1


def likely_in(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """All `rows` whose key is in the checkpointed `lookup`, and few others.

    A broadcast bitmap of hashed keys rules the others out where they are read, so they are never
    moved. A lookup of many millions of rows fills it up; then more of the others get through.
    """
    blocks = min(MAX_BLOCKS, max(1, math.ceil(lookup.count() * BITS_PER_KEY / BLOCK_BITS)))
    place = F.pmod(F.xxhash64(on), F.lit(blocks * BLOCK_BITS))
    block, cell = F.floor(place / BLOCK_BITS).cast("int").alias("block"), (place % BLOCK_BITS).cast("int")
    bitmaps = cut(lookup.select(block, cell.alias("cell")).groupBy("block").agg(F.bitmap_construct_agg("cell").alias("bits")))
    return rows.select("*", block).join(F.broadcast(bitmaps), "block").where(is_marked(F.col("bits"), cell)).select(rows.columns)


def attach(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left", broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Join `rows` to a checkpointed `lookup` with one row per key.

    A lookup of at most `broadcast_rows` rows is broadcast, so a key that holds a large share of
    `rows` moves nothing. A larger one is joined by shuffle, where adaptive execution splits the
    partition of such a key, since `lookup` has only one row to repeat beside each part.
    """
    return rows.join(F.broadcast(lookup) if lookup.count() <= broadcast_rows else lookup, on, how)


def map_texts(rows: DataFrame, function: Callable[[Iterator], Iterator], columns: str) -> DataFrame:
    """`rows.mapInPandas(function)`, whose result has the column `id` and `columns`.

    Ids go through as text: pandas turns numbers beside a missing one into floats, which rounds large ids.
    """
    kind = rows.schema["id"].dataType
    mapped = rows.withColumn("id", F.col("id").cast("string")).mapInPandas(function, f"id string, {columns}")
    return mapped.withColumn("id", F.col("id").cast(kind))
