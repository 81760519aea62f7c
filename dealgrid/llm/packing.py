"""Packing documents into token sequences of fixed capacity by minimum bin slack.

Only documents longer than a sequence are cut. The packing itself needs no more than the number of
pieces of each length: for one sequence at a time, a subset sum over the lengths still in stock finds
the fullest combination with the largest piece, which is then repeated while its lengths last. The
plan therefore stays small at any corpus size; Spark numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealgrid.llm.common import attach, cut, map_texts

CAPACITY = 1024
END_ID = 2
RANKS = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50_256}
# How the vocabulary's byte-level BPE splits a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
# Pieces of one length that one task numbers at a time.
NUMBERED_ROWS = 1_000


_encoders: dict[str, tiktoken.Encoding] = {}


def encoder(folder: str) -> tiktoken.Encoding:
    """The vocabulary in `folder`, read once per process."""
    if folder not in _encoders:
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _encoders[folder] = tiktoken.Encoding(RANKS, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return _encoders[folder]


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The ids of a text and the end id, as 32-bit little-endian integers."""
    ids = encoder(folder).encode_to_numpy(text or "", allowed_special="all", disallowed_special=())
    return np.append(ids, END_ID).astype("<u4")


def cuts(length: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Start and end of each piece: all are full but the first, which takes what is left over."""
    first = (length - 1) % capacity + 1
    ends = range(first, length + 1, capacity)
    return [(max(0, end - capacity), end) if end > first else (0, first) for end in ends]


def _pieces(docs: DataFrame, capacity: int, folder: str | None) -> DataFrame:
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at = folder or os.environ["TOKENIZER_DIR"]
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = token_ids(text, at)
                for piece, (start, end) in enumerate(cuts(len(ids), capacity)):
                    rows.append((row, piece, start, end - start, zlib.crc32(ids[start:end])))
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32"])
            out.insert(0, "id", batch["id"].array[out.pop("row")])
            yield out

    return map_texts(docs, split, "piece int, start long, length long, ids_crc32 long")


class Run(NamedTuple):
    """`bins` sequences that each hold a piece of `length` at `offset`: pieces number `first_rank` onwards."""

    length: int
    first_rank: int
    bins: int
    first_bin: int
    offset: int


def fullest(stock: Counter[int], capacity: int) -> list[int]:
    """The lengths, the largest in stock among them, that fill one sequence best."""
    largest = max(stock)
    room = capacity - largest
    mask = (1 << (room + 1)) - 1
    sums, added = 1, []
    for length in sorted((n for n in stock if n <= room), reverse=True):
        for _ in range(min(stock[length] - (length == largest), room // length)):
            wider = (sums | sums << length) & mask
            if wider == sums or sums >> room:
                break
            added.append((length, sums))
            sums = wider
    best = sums.bit_length() - 1
    chosen = [largest]
    for length, before in reversed(added):
        if not before >> best & 1:
            chosen.append(length)
            best -= length
    return chosen


def plan(stock: dict[int, int], capacity: int = CAPACITY) -> list[Run]:
    """Places for `stock[length]` pieces of each length."""
    left, used, runs, bins = Counter(stock), Counter(), [], 0
    while left := +left:
        chosen = fullest(left, capacity)
        times = min(left[length] // n for length, n in Counter(chosen).items())
        offset = 0
        for length in chosen:
            runs.append(Run(length, used[length], times, bins, offset))
            used[length] += times
            left[length] -= times
            offset += length
        bins += times
    return runs


def _numbered(pieces: DataFrame) -> DataFrame:
    """`pieces` with `rank`, from 0 within their length; common lengths are numbered in parts."""
    most = pieces.groupBy("length").count().agg(F.max("count")).first()[0] or 0
    parts = F.lit(most // NUMBERED_ROWS + 1)
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), parts))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    sizes = cut(parted.groupBy("length", "part").count().select("length", "part", before.alias("before")))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")) - 1
    return attach(parted.withColumn("number", number), sizes, ["length", "part"]).withColumn("rank", F.col("before") + F.col("number"))


def pack_documents(
    docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: id, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset`.

    `start` and `length` are the piece's span in the token ids of its document, `offset` its place in
    the sequence, and `ids_crc32` a checksum of its ids. A null text is an empty one: its only token
    is the end id. Repeated rows are packed as often as they occur. The vocabulary is read on the
    executors from `tokenizer_dir`, or else from the folder that TOKENIZER_DIR names there.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = cut(_pieces(texts, capacity, tokenizer_dir))
    stock = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    schema = "length long, first_rank long, bins long, first_bin long, first_offset long"
    runs = docs.sparkSession.createDataFrame(plan(stock, capacity), schema).withColumnRenamed("length", "run_length")
    numbered = _numbered(pieces)
    placed = numbered.join(
        F.broadcast(runs),
        (F.col("length") == F.col("run_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("bins")),
    )
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        (F.col("first_bin") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("first_offset").alias("offset"),
    )
