"""The corpus operators applied to the tables of a data folder.

Each job takes the Spark session and the folder, reads the whole table it is meant for and returns one
row per document, page or piece.
"""

from __future__ import annotations

import re
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealgrid.llm import (
    exact_dedup,
    filter_audit,
    licenses,
    mixing,
    near_dedup,
    packing,
    page_text,
    quality_rules,
    quality_vote,
    source_terms,
    surrogates,
    warc,
)
from dealgrid.llm.common import read
from dealgrid.plans.context import checkpoint_root


def _held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_vote_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by the vote of its nearest labelled neighbours."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    labels = read(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))
    scores = quality_vote.score_documents(docs, quality_vote.learn(docs, labels))
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether they are within the quality thresholds."""
    return quality_rules.score_documents(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in full training sequences."""
    return packing.pack_documents(read(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(read(spark, data_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_dedup.group_copies(read(spark, data_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data and secrets.

    Set `dealgrid.surrogates.key` to a secret of your own to get the same surrogates in every run: whoever
    knows the key can recompute them. Without it, each run draws a key that nobody knows.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_entities(docs, spark.conf.get(surrogates.KEY_CONF, None) or secrets.token_hex(32))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every web page in a new folder beside the checkpoints, then read the archives back."""
    root = re.sub(r"^file:/+", "file:///", checkpoint_root(spark))
    archives = warc.write_archives(read(spark, data_dir, "pages"), f"{root}/archives/{uuid.uuid4().hex}")
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles with another of the group."""
    return near_dedup.group_similar(read(spark, data_dir, "documents"), near_dedup.Similarity(words=3, percent=85))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    mix = mixing.Mix(read(spark, data_dir, "documents")).documents
    taken = (F.col("copies") * F.col("size")).cast("long").alias("taken")
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or contains."""
    return licenses.scan_documents(read(spark, data_dir, "documents"))


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each apart."""
    return source_terms.compare_sources(read(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each text filter removes alone, after others and in every order, per language."""
    return filter_audit.audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
