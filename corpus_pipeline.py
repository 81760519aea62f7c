"""From raw documents to packed training sequences, one stage after another.

Every stage takes what the stage before it kept. Between stages the documents are written as Parquet,
so a failed run loses no finished stage's work within it and no plan grows across stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealgrid.llm.common import read
from dealgrid.llm.exact_dedup import drop_copies
from dealgrid.llm.mixing import Mix
from dealgrid.llm.near_dedup import drop_similar
from dealgrid.llm.packing import pack_documents
from dealgrid.llm.quality_rules import keep_good
from dealgrid.plans.context import fresh_path


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents within the quality thresholds."""
    return keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source reaches its target."""
    return Mix(docs).repeated()


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("mix", mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; returns what the last one made."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus_pipeline", sf_dir, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
