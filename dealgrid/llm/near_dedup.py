"""Near-duplicate groups by MinHash.

1. Every document becomes a set of word shingles, its fingerprint, and the band keys of its MinHash
   signature: the minima of many universal hash functions over the set.
2. Documents with equal sets are one class, which one document represents from here on.
3. Representatives that share a band key are linked to the smallest of them. The clusters of these
   links hold every similar pair; most other pairs never meet.
4. Within a cluster, signatures rule out dissimilar pairs and full shingle sets confirm the rest.
   Clusters are compared in blocks of bounded size. Each block meets the cluster's root, which as a
   rule joins the blocks of a group of copies; only documents that are left apart meet all blocks.
5. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealgrid.llm.common import cut, likely_in
from dealgrid.llm.components import LOOKUP_ROWS, attach, components

HASHES = 120
# Chance, at most, that a pair right at the similarity threshold shares no band.
MISS = 1e-6
# A pair is compared in full unless its signatures agree on fewer hashes than the threshold less this:
# about five standard deviations of the estimate.
SIGNATURE_MARGIN = 0.17
# Shingles and documents in one block of a cluster, on average.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 500

_U = np.uint64
_random = np.random.default_rng(20_240_501)
_BYTE_VALUES = _random.integers(1, 2**64, 256, dtype=_U)
_MULTIPLIERS = _random.integers(0, 2**63, HASHES, dtype=_U) * _U(2) + _U(1)
_OFFSETS = _random.integers(0, 2**64, HASHES, dtype=_U)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


class Similarity(NamedTuple):
    """When two documents are near duplicates: words in a shingle, and the least shared percentage."""

    words: int = 5
    percent: int = 80

    def rows(self) -> int:
        """Hashes in a band: as many as keep the chance of missing a pair under `MISS`."""
        share = self.percent / 100
        return max(r for r in range(1, HASHES + 1) if r == 1 or (1 - share**r) ** (HASHES // r) <= MISS)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as the longest text needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, _U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << n.bit_length()
            self.up, self.down = (
                np.cumprod(np.r_[_U(1), np.full(size - 1, base, _U)], dtype=_U) for base in (_BASE, pow(_BASE, -1, 2**64))
            )
        return self.up, self.down


_powers = _Powers()


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case; words are split at ASCII white space."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[raw].astype(np.int8), prepend=1, append=1))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, _U)
    np.cumsum(_BYTE_VALUES[raw] * up[: len(raw)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `size` words; a shorter text is one run, an empty one none."""
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, _U)
    for k in range(size):
        runs = runs * _U(0xC2B2AE3D27D4EB4F) + hashes[k : k + len(runs)]
    runs = np.sort(_mixed(runs))
    return runs[np.r_[True, runs[1:] != runs[:-1]]]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each hash function over a set with members."""
    least = np.full(HASHES, 2**32 - 1, _U)
    for i in range(0, len(shingles), 1024):
        hashed = (shingles[i : i + 1024, None] * _MULTIPLIERS + _OFFSETS) >> _U(32)
        np.minimum(least, hashed.min(axis=0), out=least)
    return least.astype(np.uint32)


def band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    bands = HASHES // rows
    keys = np.arange(1, bands + 1, dtype=_U)
    for k in range(rows):
        keys = _mixed(keys + minima[k : bands * rows : rows].astype(_U))
    return keys.view(np.int64)


def _describe(docs: DataFrame, similar: Similarity) -> DataFrame:
    """Of each row: id, `n_shingles`, `fingerprint` of the set and its band keys `bands`."""
    rows = similar.rows()

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                found = shingle_set(text, similar.words)
                keys = band_keys(signature(found), rows) if len(found) else ()
                out.append((len(found), xxhash.xxh3_128_digest(found.tobytes()), keys))
            described = pd.DataFrame(out, columns=["n_shingles", "fingerprint", "bands"])
            yield pd.concat([batch[["id"]].reset_index(drop=True), described], axis=1)

    schema = T.StructType(
        [
            docs.schema["id"],
            T.StructField("n_shingles", T.LongType()),
            T.StructField("fingerprint", T.BinaryType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    return docs.mapInPandas(describe, schema)


def similar_within(sets: list[np.ndarray], signatures: np.ndarray, percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first set it is linked with, directly or through others of the list.

    Links join sets whose intersection is at least `percent` of their union. Shared shingles are
    counted through an index of the block, so sets with nothing in common cost nothing. `known` is
    such a list of links found before; sets that it joins are not compared again.
    """
    n = len(sets)
    sizes = np.fromiter(map(len, sets), np.int64, n)
    at = np.r_[0, np.cumsum(sizes)]
    order = np.argsort(np.concatenate(sets), kind="stable")
    members = np.concatenate(sets)[order]
    first = np.flatnonzero(np.r_[True, members[1:] != members[:-1]])
    counts = np.diff(np.r_[first, len(members)])
    owners = np.repeat(np.arange(n), sizes)[order]
    posting = np.empty(len(members), np.int64)
    posting[order] = np.repeat(np.arange(len(first)), counts)
    root = np.arange(n) if known is None else known.copy()
    for i in range(n):
        likely = (signatures == signatures[i]).mean(axis=1) >= percent / 100 - SIGNATURE_MARGIN
        if not (root[likely] != root[i]).any():
            continue
        mine = posting[at[i] : at[i + 1]]
        each = counts[mine]
        ends = np.cumsum(each)
        found = owners[np.repeat(first[mine] - (ends - each), each) + np.arange(ends[-1])]
        shared = np.bincount(found, minlength=n)
        linked = likely & (100 * shared >= percent * (sizes[i] + sizes - shared))
        roots = np.unique(root[linked])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return root


def _matched(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """`rows` beside the row of the checkpointed `lookup` with their key; rows without one are left out unmoved."""
    return attach(rows if lookup.count() <= LOOKUP_ROWS else likely_in(rows, lookup, on), lookup, on, "inner")


def _links(docs: DataFrame, members: DataFrame, places: Column, similar: Similarity) -> DataFrame:
    """Links (`node`, `other`) that full shingle sets confirm between documents that share a place.

    `members` holds `id`, `known`, equal for documents already linked, and what `places` is computed
    from: an array of hashes. Places with equal hashes are compared as one, which adds no link.
    """
    id_field = docs.schema["id"]
    names = members.columns

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(text, similar.words) for text in batch["text"]]
            yield batch[names].assign(shingles=[s.tobytes() for s in found], minima=[signature(s).tobytes() for s in found])

    schema = T.StructType([*members.schema, T.StructField("shingles", T.BinaryType()), T.StructField("minima", T.BinaryType())])
    described = _matched(docs, members, "id").mapInPandas(sets, schema)
    placed = described.select("id", "known", "shingles", "minima", F.explode(places).alias("place"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id").reset_index(drop=True)
        _, first, part = np.unique(pd.factorize(group["known"])[0], return_index=True, return_inverse=True)
        known = first[part]
        root = similar_within(
            [np.frombuffer(s, _U) for s in group["shingles"]],
            np.frombuffer(b"".join(group["minima"]), np.uint32).reshape(len(group), HASHES),
            similar.percent,
            known,
        )
        linked = root != known
        return pd.DataFrame({"node": group["id"][linked].array, "other": group["id"].array[root[linked]]})

    ids = T.StructType([T.StructField("node", id_field.dataType), T.StructField("other", id_field.dataType)])
    return placed.groupBy("place").applyInPandas(link, ids)


def _blocks(shingles: Column, documents: Column) -> Column:
    return F.ceil(F.greatest(shingles / BLOCK_SHINGLES, documents / BLOCK_DOCUMENTS)).cast("long")


def _confirmed(docs: DataFrame, clusters: DataFrame, similar: Similarity) -> DataFrame:
    """`node` and `root` of the groups within `clusters`: `id`, `n_shingles`, `cluster` and its number of `blocks`.

    First every block is compared within itself and with the cluster's root. Then the documents of a
    cluster outside its largest group, if there are any, are compared with all of its blocks.
    """
    block = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    blocks = F.when(F.col("id") == F.col("cluster"), every("blocks")).otherwise(F.array(block("blocks")))
    members = clusters.select("id", F.col("id").alias("known"), "cluster", "blocks")
    links = cut(_links(docs, members, F.transform(blocks, lambda b: F.xxhash64("cluster", b)), similar))
    groups = components(links)

    wide = attach(clusters.where("blocks > 1"), groups.withColumnRenamed("node", "id"), "id").withColumn("known", F.coalesce("root", "id"))
    parts = wide.groupBy("cluster", "known").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    split = parts.groupBy("cluster").agg(
        F.max(F.struct("n", "known", "shingles")).alias("main"), F.sum("n").alias("n"), F.sum("shingles").alias("shingles")
    ).where("n > main.n")
    rest_blocks = _blocks(F.col("shingles") - F.col("main.shingles"), F.col("n") - F.col("main.n"))
    split = cut(split.select("cluster", F.col("main.known").alias("main"), rest_blocks.alias("rest_blocks")))
    if split.isEmpty():
        return groups
    apart = (F.col("known") != F.col("main")).alias("apart")
    members = cut(attach(wide, split, "cluster", "inner").select("id", "known", "cluster", "blocks", "rest_blocks", apart))
    met = F.transform(every("rest_blocks"), lambda r: F.xxhash64("cluster", r, block("blocks")))
    meeting = F.transform(every("blocks"), lambda b: F.xxhash64("cluster", block("rest_blocks"), b))
    places = F.when(F.col("apart"), F.array_union(met, meeting)).otherwise(met)
    return components(links.union(_links(docs, members, places, similar)))


def group_similar(
    docs: DataFrame, similar: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of `docs`: id, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id that links reach, `kept` marks the row that has it. A text
    without words is linked with nothing. Rows that repeat an id are one document. A row without an
    id has no component and is kept. Other columns of `docs` are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = texts.where(F.col("id").isNotNull())
    described = cut(_describe(named, similar))
    worded = described.where("n_shingles > 0")

    classes = worded.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    classed = attach(described, cut(classes.drop("n")), "fingerprint")
    represented = F.when(F.col("n_shingles") > 0, F.coalesce("first_id", "id")).otherwise(F.col("id"))
    classed = classed.select("id", "n_shingles", "bands", represented.alias("representative"))

    banded = classed.where("id = representative").select("id", "n_shingles", F.explode("bands").alias("band"))
    meetings = banded.groupBy("band").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    met = _matched(banded, cut(meetings.where("first_id < last_id").drop("last_id")), "band")
    near = components(met.select("id", "first_id"))

    roots = near.select(F.col("root").alias("node"), "root").distinct()
    sizes = worded.groupBy(F.col("id").alias("node")).agg(F.max("n_shingles").alias("n_shingles"))
    clustered = near.union(roots).join(sizes, "node")
    widths = cut(clustered.groupBy("root").agg(_blocks(F.sum("n_shingles"), F.count(F.lit(1))).alias("blocks")))
    clusters = cut(
        attach(clustered, widths, "root").select(F.col("node").alias("id"), F.col("root").alias("cluster"), "n_shingles", "blocks")
    )
    groups = _confirmed(named, clusters, similar)

    placed = attach(classed, groups.withColumnRenamed("node", "representative"), "representative")
    component = F.coalesce("root", "representative")
    unnamed = texts.where(F.col("id").isNull()).select("id", F.lit(None).cast("long"), "id", F.lit(True))
    return (
        placed.select("id", "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))
        .union(unnamed)
        .withColumnRenamed("id", id_col)
    )


def drop_similar(
    docs: DataFrame, similar: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """`docs` with one document of each group of near duplicates, in its own columns."""
    dropped = group_similar(docs, similar, id_col, text_col).where("not kept").select(id_col).distinct()
    return attach(docs, cut(dropped), id_col, "left_anti")
