"""Ledger summaries kept current as ledger line files arrive.

* `posted_by_product_stream`: posted revenue per product of the advisory subsidiaries, as a
  streaming aggregation over a stream-static join with the (static) subsidiary and product tables;
  after each batch the products whose totals changed take their place in a new version of the result.
* `daily_posted_amount_stream`: posted totals per ledger date, counting each line once however
  often it is delivered. One de-duplicating stream writes the late lines to a side table through the
  file sink's exactly-once commit log, another adds the on-time posted lines to running totals and
  puts the dates that changed into a new version of the result, so a run reads new lines only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealgrid.operators import ledger as L
from dealgrid.plans.context import checkpoint_path, output_path
from dealgrid.rules import DEFAULT_LEDGER_RULES, LedgerRules
from dealgrid.sources.schemas import GL_LINE_COLUMNS, SCHEMAS
from dealgrid.sources.tables import Tables
from dealgrid.streaming.common import (
    append_until_drained,
    keep_current,
    file_stream,
    read_or_empty,
    use_rocksdb_state,
)

PRODUCT_KEYS = ["ProductName", "ProductCode", "ShortName"]


def posted_by_product_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the ledger line files into the per-product summary, updated after each batch."""
    use_rocksdb_state(spark)
    t = Tables(spark, data_dir)
    lines = file_stream(spark, data_dir, "gl_lines")
    summary = L.posted_by_product_summary(lines, t["subsidiaries"], t["gl_products"])
    table = output_path(spark, "posted_by_product_stream", data_dir)
    current = keep_current(
        summary, checkpoint_path(spark, "posted_by_product_stream", data_dir), table, PRODUCT_KEYS
    )
    return current.orderBy(F.col("total_amount").desc_nulls_last())


def late_flag(rules: LedgerRules = DEFAULT_LEDGER_RULES) -> F.Column:
    """True when a line loaded more than the allowed days after the midnight starting its date."""
    deadline = F.to_timestamp_ntz(F.date_add(F.col("GLDate"), rules.late_load_days))
    return F.col("LoadedAt") > deadline


def _late_path(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "daily_posted_amount_stream", data_dir, "late_lines")


def daily_posted_amount_stream(spark: SparkSession, data_dir: str, rules: LedgerRules = DEFAULT_LEDGER_RULES) -> DataFrame:
    """Drain the ledger line files and return the daily totals of on-time posted lines, each once.

    Lines with one id are identical, so each stream filters first and then de-duplicates by line id
    within its own subset; the two de-duplication states together hold each line id once.
    """
    use_rocksdb_state(spark)
    lines = file_stream(spark, data_dir, "gl_lines").select(*GL_LINE_COLUMNS)
    late = lines.where(late_flag(rules)).dropDuplicates(["GLLineID"])
    on_time = (
        lines.where(~late_flag(rules) & (F.col("IsGLPosting") == 1))
        .select("GLLineID", "GLDate", "Amount")
        .dropDuplicates(["GLLineID"])
    )
    append_until_drained(late, checkpoint_path(spark, "daily_posted_amount_stream", data_dir, "late"), _late_path(spark, data_dir))
    totals = on_time.groupBy("GLDate").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("Amount").cast(T.DecimalType(28, 2)).alias("total_amount"),
    )
    table = output_path(spark, "daily_posted_amount_stream", data_dir, "totals")
    return keep_current(totals, checkpoint_path(spark, "daily_posted_amount_stream", data_dir, "totals"), table, ["GLDate"])


def late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side table of lines loaded late, once each, as written by `daily_posted_amount_stream`."""
    return read_or_empty(spark, _late_path(spark, data_dir), SCHEMAS["gl_lines"])
