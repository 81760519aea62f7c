"""Reports made together share their scans, and still hold what each report holds alone."""

import contextlib
import io

import pytest
from comparison import spark_rows
from conftest import data_dir
from jobs import JOBS
from pyspark.sql import functions as F

from dealgrid.functions import joins
from dealgrid.operators import ledger as L
from dealgrid.operators import matrix as M
from dealgrid.plans import crm, ledger, pipeline
from dealgrid.plans.runs import read_result_set
from dealgrid.sources.tables import Tables

RUNS = {"ledger_profiling_run": (ledger, "gl_lines", 13, 0), "crm_profiling_run": (crm, "raw_deals", 20, 2)}


@pytest.mark.parametrize("run", RUNS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_result_sets_of_a_run_equal_the_single_reports(spark, run, folder):
    _, _, sets, _ = RUNS[run]
    manifest = JOBS[run](spark, data_dir(folder)).collect()
    assert len(manifest) == sets
    for name, count in manifest:
        alone = sorted(spark_rows(JOBS[name](spark, data_dir(folder))), key=repr)
        together = sorted(spark_rows(read_result_set(spark, run, data_dir(folder), name)), key=repr)
        assert len(together) == count, name
        if name != "customer_id_probe":  # shows any few lines
            assert together == alone, name


@pytest.mark.parametrize("run", RUNS)
def test_few_result_sets_read_the_facts_themselves(spark, run, monkeypatch):
    module, fact, sets, allowed = RUNS[run]
    reading = []

    def note_inputs(session, results, out_dir):
        assert len(results) == sets
        reading.extend(name for name, build in results.items() if any(f"/{fact}.parquet" in f for f in build().inputFiles()))
        return session.range(0)

    monkeypatch.setattr(module, "run_result_sets", note_inputs)
    JOBS[run](spark, data_dir("sf0.001"))
    assert len(reading) == allowed, reading


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _scans(df, column: str) -> int:
    return sum(line.startswith("ReadSchema") and column in line for line in _plan(df).splitlines())


def test_matrix_and_wide_crosstab_scan_their_deals_once(spark):
    assert _scans(pipeline.build_matrix(spark, data_dir("sf0.01")), "DealName") == 1
    assert _scans(crm.stage_crosstab_wide(spark, data_dir("sf0.01")), "hs_object_id") == 1


@pytest.mark.parametrize("name", ["recent_ledger_lines", "exception_product_lines", "posted_customer_links", "category_sales_customers"])
def test_latest_lines_read_recent_dates_only(spark, name):
    plan = _plan(JOBS[name](spark, data_dir("sf0.01")))
    assert [line for line in plan.splitlines() if line.startswith("PushedFilters") and "GreaterThanOrEqual(GLDate," in line], plan


@pytest.mark.parametrize("n", [1, 3, 4, 9])
def test_latest_lines_keep_ties_and_undated_lines_when_there_are_few(spark, n):
    days = ["2026-01-03", "2026-01-03", "2026-01-02", "2026-01-01", None]
    lines = spark.createDataFrame([(i, day) for i, day in enumerate(days)], "id int, day string").select("id", F.to_date("day").alias("GLDate"))
    got = L.latest_lines(lines, ["id", "GLDate"], n, lambda df: df).collect()
    assert [r.id for r in got] == list(range(min(n, 5)))


def test_hot_keys_of_large_lookups_are_split_evenly(spark):
    """Half of the deals belong to one company, one in eight to none."""
    company = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 8 == 1, None).otherwise(F.col("id"))
    deals = spark.range(200_000).select("id", company.alias("company"))
    companies = spark.range(200_000).select(F.col("id").alias("key"), F.concat(F.lit("Firm "), "id").alias("name")).union(
        spark.createDataFrame([(7, "Firm 7 again")], "key long, name string"))
    joined = joins.lookup(deals, companies, ["company"], ["key"], "left", max_bytes=0)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for k, v in zip(before, ("false", "-1")):
            spark.conf.set(k, v)
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
        rows = joined.agg(F.count("*"), F.count("name"), F.count_if(F.col("name") == "Firm 7 again")).first()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tuple(rows) == (200_000 + 100_001, 175_000 + 100_001, 100_001)
    assert len(sizes) == 8 and sizes[-1] < 2 * sizes[4]


def test_a_published_view_chooses_its_joins_when_it_is_read(spark):
    t = Tables(spark, data_dir("sf0.01"))
    tables = [t[name] for name in pipeline.MATRIX_INPUTS]
    view = M.stage_matrix(*tables, "2026-07-01", max_bytes=0)
    assert sorted(spark_rows(view), key=repr) == sorted(spark_rows(M.stage_matrix(*tables, "2026-07-01")), key=repr)
    pipeline.publish_matrix_view(spark, data_dir("sf0.01"), "joins_at_read")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100b")
        grown = _plan(spark.table("joins_at_read"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert grown.count("SortMergeJoin LeftOuter") > _plan(spark.table("joins_at_read")).count("SortMergeJoin LeftOuter")
