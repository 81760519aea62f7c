"""Quality scores by nearest-neighbour voting in a latent semantic space.

Texts are bags of character trigrams, hashed into a fixed number of terms, plus one term for repeated
wording. A truncated singular value decomposition of the labelled texts' term weights gives a small
latent space. The labelled vectors are broadcast; every document is compared with all of them by
exact cosines, a block of documents at a time, and its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealgrid.llm.common import attach, cut, map_texts

TERMS = 2_048
DIMENSIONS = 48
NEIGHBOURS = 15
# Labelled texts that are learned from, at most; half of them, as far as there are, of each label.
LABELLED = 4_096
BLOCK = 512


def term_shares(text: str | None) -> np.ndarray:
    """Square roots of the shares of a text's terms: a vector of length 1, or of zeros for an empty text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    out = np.zeros(TERMS, np.float32)
    if len(raw) < 3:
        return out
    codes = raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]
    out[:-1] = np.bincount(codes * np.uint32(2_654_435_761) >> np.uint32(16), minlength=65_536).reshape(-1, 32).sum(1)[: TERMS - 1]
    out[-1] = _repeated(raw)
    return np.sqrt(out / out.sum())


def _repeated(raw: np.ndarray) -> int:
    """Places whose next twelve bytes occur earlier in the text."""
    if len(raw) < 13:
        return 0
    wide = raw.astype(np.uint64)
    runs = np.zeros(len(raw) - 11, np.uint64)
    for k in range(12):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + wide[k : k + len(runs)] + np.uint64(1)
    runs.sort()
    return int((runs[1:] == runs[:-1]).sum())


class Voters(NamedTuple):
    """The latent space and the labelled vectors in it."""

    weights: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled x dimensions, of length 1
    labels: np.ndarray

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """For each row of term shares, the similarity-weighted share of label 1 among its neighbours."""
        near = _unit(shares @ self.weights) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(near, -k, axis=1)[:, -k:]
        votes = np.maximum(np.take_along_axis(near, best, 1), 0) ** 4
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[best]).sum(1) / np.maximum(total, 1e-12), self.labels.mean())


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"label": batch["label"], "shares": [term_shares(t).astype(np.float16).tobytes() for t in batch["text"]]})


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Voters | None:
    """Fit the space and its voters on at most `LABELLED` of the labelled documents, chosen by a hash of their id.

    An id with conflicting labels counts as label 0, one with several texts is learned from once; rows
    without an id or label are ignored. Without any labelled document there is nothing to learn and the
    result is None.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"))
    order = [F.xxhash64("id"), F.col("id")]
    halves = [known.where(F.col("label") == label).orderBy(*order).limit(LABELLED // 2) for label in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = attach(texts, cut(halves[0].union(halves[1])), "id", "inner")
    sample = sample.groupBy("id").agg(F.first("label").alias("label"), F.min("text").alias("text"))
    rows = sample.mapInPandas(_shares, "label int, shares binary").collect()  # bounded by LABELLED, 4 KB each
    if not rows:
        return None
    rows.sort()
    shares = np.frombuffer(b"".join(r["shares"] for r in rows), np.float16).reshape(len(rows), TERMS).astype(np.float32)
    rarity = np.log((1 + len(rows)) / (1 + (shares > 0).sum(0))) + 1
    weighted = shares * rarity
    _, axes = np.linalg.eigh(weighted.T @ weighted)
    weights = (rarity[:, None] * axes[:, -DIMENSIONS:]).astype(np.float32)
    return Voters(weights, _unit(shares @ weights), np.array([r["label"] for r in rows], np.float32))


def score_documents(docs: DataFrame, voters: Voters | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and `score`, from 0 to 1, higher where label 1 is likelier.

    Null and empty texts are near nothing and get the mean of all labels; without voters every score
    is 0.5. Other columns of `docs` are ignored.
    """
    if voters is None:
        return docs.select(id_col, F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                block = batch.iloc[at : at + BLOCK]
                scores = shared.value.scores(np.stack([term_shares(t) for t in block["text"]]))
                yield pd.DataFrame({"id": block["id"].array, "score": scores.astype(float)})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_texts(texts, score, "score double").withColumnRenamed("id", id_col)
