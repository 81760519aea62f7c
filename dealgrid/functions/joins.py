"""Dimension lookups that broadcast only a side whose size is checked, and shuffle otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealgrid.sources.storage import folder_state

# Largest dimension, in estimated bytes after its projection, that a lookup broadcasts to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Results of size checks, by the plan's semantic hash and the state of the folders it reads: a
# dimension read twice over unchanged files is measured once, a rewritten one again.
_MEASURED: dict[tuple, int] = {}
_MEASURED_LIMIT = 1024


def _field_bytes(dtype: T.DataType) -> int:
    if isinstance(dtype, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(dtype, (T.ShortType,)):
        return 2
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dtype, T.DecimalType):
        return 16
    if isinstance(dtype, T.StringType):
        return 8
    if isinstance(dtype, T.StructType):
        return sum(_field_bytes(f.dataType) for f in dtype.fields)
    return 256


def row_bytes(schema: T.StructType) -> int:
    """A conservative size of a row in a broadcast hash table, without the characters of its texts."""
    return 16 + sum(_field_bytes(f.dataType) for f in schema.fields)


def _key(df: DataFrame) -> tuple | None:
    try:
        files = df.inputFiles()
        return (df.semanticHash(), folder_state(df.sparkSession, files)) if files else None
    except Exception:
        return None


def held_bytes(df: DataFrame) -> int:
    """Estimated size of `df` as a broadcast hash table: its rows at their width, texts at their real length.

    A plain distributed aggregate: every task measures its own split, so no task receives the rows.
    """
    key = _key(df)
    if key is not None and key in _MEASURED:
        return _MEASURED[key]
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    rows, *lengths = df.agg(F.count(F.lit(1)), *[F.sum(F.octet_length(F.col(c))) for c in texts]).first()
    size = rows * row_bytes(df.schema) + sum(n or 0 for n in lengths)
    if key is not None:
        if len(_MEASURED) >= _MEASURED_LIMIT:
            _MEASURED.clear()
        _MEASURED[key] = size
    return size


def is_bounded(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when `df` is proven to take at most `max_bytes` in every task."""
    return max_bytes > 0 and held_bytes(df) <= max_bytes


def maybe_broadcast(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """`df` with a broadcast hint when its size is proven below `max_bytes`; else unchanged.

    Without the hint Spark plans a shuffle join, and adaptive execution still converts it to a
    broadcast at run time if the shuffled side turns out small, or splits skewed partitions if not.
    """
    return F.broadcast(df) if is_bounded(df, max_bytes) else df


# A key is hot when it has more rows than half of what a shuffle partition gets on average. Hot keys
# are split into pieces this many times smaller than a partition, so that chance spreads them evenly.
PIECES_A_PARTITION = 32


def _hot_keys(fact: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """The hot keys of `fact`, at most two for each shuffle partition, and the number of `_pieces` to split each into."""
    partitions = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    average = fact.count() / partitions
    counts = fact.groupBy(*[F.col(k).alias(f"_hot_{i}") for i, k in enumerate(keys)]).count()
    for i in range(len(keys)):
        counts = counts.where(F.col(f"_hot_{i}").isNotNull())
    pieces = F.ceil(F.col("count") * PIECES_A_PARTITION / average).cast("int") if average else F.lit(1)
    hot = counts.where(F.col("count") > average / 2).withColumn("_pieces", pieces).drop("count")
    found = hot.collect()
    return fact.sparkSession.createDataFrame(found, hot.schema) if found else None


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_keys: Sequence[str],
    dim_keys: Sequence[str],
    how: str = "left",
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join `fact` to `dim` on equal keys, keeping plain join semantics (a repeated key repeats rows).

    `dim`'s column names must differ from `fact`'s. The dimension is broadcast when its size is
    proven small. Otherwise the join shuffles: rows of a key that holds a large share of `fact` are dealt
    out in pieces, each with its own copy of the key's dimension rows, and rows without a key, which can
    never match, are spread over all tasks.
    """
    match = lambda left, right: [left[fk] == right[dk] for fk, dk in zip(fact_keys, dim_keys, strict=True)]
    if is_bounded(dim, max_bytes):
        return fact.join(F.broadcast(dim), match(fact, dim), how)
    hot = None if fact.isStreaming else _hot_keys(fact, fact_keys)
    missing = F.lit(False)
    for fk in fact_keys:
        missing = missing | F.col(fk).isNull()
    piece = F.lit(1)
    dealt, copies = fact, dim.withColumn("_piece", F.lit(0))
    if hot is not None:
        same = lambda df, keys: [df[k] == hot[f"_hot_{i}"] for i, k in enumerate(keys)]
        dealt = fact.join(F.broadcast(hot), same(fact, fact_keys), "left").select(fact["*"], hot["_pieces"])
        piece = F.coalesce("_pieces", F.lit(1))
        numbers = F.sequence(F.lit(0), piece - 1)
        copies = dim.join(F.broadcast(hot), same(dim, dim_keys), "left").select(dim["*"], F.explode(numbers).alias("_piece"))
    place = F.hash(*[c for c in fact.columns])
    dealt = dealt.withColumn("_part", F.when(missing, F.pmod(place, F.lit(1_000_000)) + 1).otherwise(F.pmod(place, piece)))
    return dealt.join(copies, [*match(dealt, copies), dealt["_part"] == copies["_piece"]], how).drop("_part", "_piece", "_pieces")
