"""Streaming jobs: results equal their batch statements after files arrive in several runs."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from comparison import diff, duck, spark_rows
from conftest import data_dir

from dealgrid.operators.statements import statement_sql
from dealgrid.plans import ledger, maintenance
from dealgrid.streaming import deal_updates, ledger_streams, type_counts

STATIC = ["subsidiaries", "gl_products", "raw_deals"]


def _landing(source: str) -> str:
    """A data folder whose static tables are single files and whose streamed tables are folders."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in STATIC:
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), os.path.join(root, f"{name}.parquet"))
    return root


def _deliver(root: str, table: str, source: str, parts: list[tuple[str, int, int]]) -> None:
    """Write files into the table's folder: each part keeps rows whose key % mod == rem."""
    folder = os.path.join(root, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    data = pq.read_table(os.path.join(source, f"{table}.parquet"))
    key = "GLLineID" if table == "gl_lines" else "hs_object_id"
    for name, mod, rem in parts:
        chosen = data.filter(pc.equal(pc.bit_wise_and(data[key], mod - 1), rem)) if mod > 1 else data
        pq.write_table(chosen, os.path.join(folder, f"{name}.parquet"))


def _rows(df) -> list:
    return sorted(spark_rows(df), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_streams_resume_without_double_counting(spark, folder):
    source = data_dir(folder)
    root = _landing(source)
    _deliver(root, "gl_lines", source, [("p2", 4, 2), ("p0", 4, 0)])
    ledger_streams.daily_posted_amount_stream(spark, root).collect()
    ledger_streams.posted_by_product_stream(spark, root).collect()
    # Later deliveries: the other lines, and a repeat of an earlier file.
    _deliver(root, "gl_lines", source, [("p1", 4, 1), ("p3", 4, 3), ("p0_again", 4, 0)])
    daily = ledger_streams.daily_posted_amount_stream(spark, root)
    by_product = ledger_streams.posted_by_product_stream(spark, root)
    con = duck(root)
    assert diff(daily, con, statement_sql("daily_posted_amount_stream")) is None
    assert _rows(by_product) == _rows(ledger.posted_by_product(spark, root))
    late = ledger_streams.late_lines(spark, root)
    assert late.count() == late.select("GLLineID").distinct().count() > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_deal_streams_resume_and_match_the_batch_merge(spark, folder):
    source = data_dir(folder)
    root = _landing(source)
    _deliver(root, "raw_deal_updates", source, [("u1", 2, 1)])
    deal_updates.deal_update_stream(spark, root).collect()
    type_counts.deal_type_counts_stream(spark, root).collect()
    _deliver(root, "raw_deal_updates", source, [("u0", 2, 0), ("u1_again", 2, 1)])
    current = deal_updates.deal_update_stream(spark, root)
    assert sorted(spark_rows(current)) == sorted(spark_rows(maintenance.raw_deal_upsert(spark, root)))
    con = duck(root)
    assert diff(current, con, statement_sql("deal_update_stream")) is None
    assert diff(type_counts.deal_type_counts_stream(spark, root), con, statement_sql("deal_type_counts_stream")) is None


def test_backlog_is_split_into_small_batches(spark):
    """With one file per micro-batch, every key's latest row still carries the final totals."""
    from dealgrid.streaming.common import MAX_FILES_CONF

    source = data_dir("odd")
    root = _landing(source)
    _deliver(root, "gl_lines", source, [("p0", 4, 0), ("p1", 4, 1), ("p2", 4, 2), ("p3", 4, 3), ("p1_again", 4, 1)])
    _deliver(root, "raw_deal_updates", source, [("u0", 2, 0), ("u1", 2, 1), ("u0_again", 2, 0)])
    spark.conf.set(MAX_FILES_CONF, "1")
    try:
        by_product = ledger_streams.posted_by_product_stream(spark, root)
        daily = ledger_streams.daily_posted_amount_stream(spark, root)
        counts = type_counts.deal_type_counts_stream(spark, root)
        current = deal_updates.deal_update_stream(spark, root)
    finally:
        spark.conf.unset(MAX_FILES_CONF)
    con = duck(root)
    assert _rows(by_product) == _rows(ledger.posted_by_product(spark, root))
    assert diff(daily, con, statement_sql("daily_posted_amount_stream")) is None
    assert diff(counts, con, statement_sql("deal_type_counts_stream")) is None
    assert diff(current, con, statement_sql("deal_update_stream")) is None


def test_half_written_versions_are_ignored_and_replayed_batches_apply_once(spark):
    """Every batch writes a whole version; one that broke off, or was written twice, changes nothing for readers."""
    import glob
    import shutil

    from dealgrid.plans.context import output_path
    from dealgrid.streaming.common import version_writer

    source = data_dir("sf0.001")
    root = _landing(source)
    _deliver(root, "raw_deal_updates", source, [("u0", 2, 0)])
    full = _rows(deal_updates.deal_update_stream(spark, root))
    table = output_path(spark, "deal_update_stream", root)
    base = table.removeprefix("file:")
    versions = sorted(glob.glob(f"{base}/version=*"))
    half = f"{base}/version={10**6:012d}-half"
    shutil.copytree(versions[0], half)
    os.rename(f"{half}/_SUCCESS", f"{half}/_unfinished")
    assert _rows(deal_updates.deal_update_stream(spark, root)) == full

    counts = f"{table}/counts"
    for batch_id, rows in [(0, [("a", 1), (None, 2)]), (1, [("a", 5), ("b", 1)]), (1, [("a", 5), ("b", 1)]), (2, [(None, 3)])]:
        version_writer(counts, ["kind"])(spark.createDataFrame(rows, "kind string, n int"), batch_id)
    newest = sorted(glob.glob(f"{counts.removeprefix('file:')}/version=*"))[-1]
    assert {tuple(r) for r in spark.read.parquet(newest).collect()} == {("a", 5), ("b", 1), (None, 3)}


def test_streams_before_the_first_delivery_return_empty_tables(spark):
    """An empty landing folder gives empty results, and the first delivery is then picked up."""
    source = data_dir("sf0.001")
    root = _landing(source)
    os.makedirs(os.path.join(root, "gl_lines.parquet"))
    os.makedirs(os.path.join(root, "raw_deal_updates.parquet"))
    assert ledger_streams.daily_posted_amount_stream(spark, root).count() == 0
    assert ledger_streams.posted_by_product_stream(spark, root).count() == 0
    assert type_counts.deal_type_counts_stream(spark, root).count() == 0
    _deliver(root, "gl_lines", source, [("all", 1, 0)])
    _deliver(root, "raw_deal_updates", source, [("all", 1, 0)])
    con = duck(root)
    assert diff(ledger_streams.daily_posted_amount_stream(spark, root), con,
                statement_sql("daily_posted_amount_stream")) is None
    assert diff(type_counts.deal_type_counts_stream(spark, root), con, statement_sql("deal_type_counts_stream")) is None
