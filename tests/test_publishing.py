"""Publishing jobs: schema checks before output, flags in either stored form, all-or-nothing runs."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from comparison import spark_rows
from conftest import data_dir

from dealgrid.plans import pipeline
from dealgrid.plans.context import output_path, read_published
from dealgrid.plans.runs import run_result_sets
from dealgrid.sources.tables import SchemaMismatch

TABLES = ["crm_deals", "deal_stages", "deal_pipelines", "crm_contacts", "crm_companies"]


def _copy(source: str, change=None) -> str:
    """A new data folder with the matrix inputs of `source`, one table optionally changed."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        t = pq.read_table(os.path.join(source, f"{name}.parquet"))
        if change and change[0] == name:
            t = change[1](t)
        pq.write_table(t, os.path.join(root, f"{name}.parquet"))
    return root


def _as_bool(t: pa.Table, column: str, truthy) -> pa.Table:
    values = [None if v is None else truthy(v) for v in t[column].to_pylist()]
    return t.set_column(t.schema.get_field_index(column), column, pa.array(values, pa.bool_()))


def test_matrix_accepts_flags_in_either_stored_form(spark):
    source = data_dir("sf0.01")
    expected = sorted(spark_rows(pipeline.build_matrix(spark, source)), key=repr)
    stages_bool = _copy(source, ("deal_stages", lambda t: _as_bool(t, "is_closed", lambda v: v == "true")))
    deals_bool = _copy(source, ("crm_deals", lambda t: _as_bool(t, "IsClosedWon", lambda v: v == 1)))
    for folder in (stages_bool, deals_bool):
        assert sorted(spark_rows(pipeline.build_matrix(spark, folder)), key=repr) == expected


def test_matrix_fails_before_output_on_a_mistyped_input(spark):
    source = data_dir("sf0.001")
    bad = _copy(source, ("crm_companies", lambda t: t.set_column(
        t.schema.get_field_index("CompanyID"), "CompanyID", pa.array([str(v) for v in t["CompanyID"].to_pylist()]))))
    with pytest.raises(SchemaMismatch, match="CompanyID"):
        pipeline.stage_matrix(spark, bad)
    assert not os.path.exists(output_path(spark, "stage_matrix", bad).removeprefix("file:"))


def test_a_failing_result_set_publishes_no_manifest(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "run")
    good = spark.range(3).toDF("x")

    def broken():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError):
        run_result_sets(spark, {"good": lambda: good, "broken": broken}, out)
    assert not os.path.exists(os.path.join(out, "_manifest"))
    manifest = run_result_sets(spark, {"good": lambda: good}, out + "_ok")
    assert [tuple(r) for r in manifest.collect()] == [("good", 3)]


def test_each_publication_is_a_new_version_and_earlier_ones_stay(spark):
    import glob

    source = _copy(data_dir("sf0.001"))
    first = pipeline.stage_matrix(spark, source)
    second = pipeline.stage_matrix(spark, source)
    base = output_path(spark, "stage_matrix", source).removeprefix("file:")
    versions = sorted(glob.glob(f"{base}/version=*"))
    assert len(versions) == 2
    assert first.inputFiles() != second.inputFiles()
    assert sorted(spark_rows(first), key=repr) == sorted(spark_rows(second), key=repr)
    # The table folder read as a whole exposes the versions as a column, newest last in order.
    assert spark.read.parquet(base).select("version").distinct().count() == 2
    assert read_published(spark, "stage_matrix", source).count() == first.count()


def test_readers_skip_a_version_that_broke_off(spark):
    source = _copy(data_dir("sf0.001"))
    rows = pipeline.stage_matrix(spark, source).count()
    base = output_path(spark, "stage_matrix", source).removeprefix("file:")
    broken = f"{base}/version=99990101T000000000000000-broken"
    spark.range(3).write.parquet(broken)
    os.rename(f"{broken}/_SUCCESS", f"{broken}/_unfinished")
    assert read_published(spark, "stage_matrix", source).count() == rows


def test_other_sessions_read_the_matrix_view_and_see_new_files_after_a_refresh(spark):
    root = _copy(data_dir("sf0.001"))
    deals = pq.read_table(os.path.join(root, "crm_deals.parquet"))
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "tables")
    os.makedirs(os.path.join(folder, "crm_deals.parquet"))
    for name in TABLES[1:]:
        pq.write_table(pq.read_table(os.path.join(root, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    pq.write_table(deals.slice(0, 100), os.path.join(folder, "crm_deals.parquet", "part-0.parquet"))
    before = pipeline.publish_matrix_view(spark, folder, "shared_matrix").count()

    other = spark.newSession()
    assert other.table("global_temp.shared_matrix").count() == before
    pq.write_table(deals.slice(100), os.path.join(folder, "crm_deals.parquet", "part-1.parquet"))
    other.sql("REFRESH TABLE global_temp.shared_matrix")
    assert other.table("global_temp.shared_matrix").count() == pipeline.build_matrix(spark, root).count() > before


@pytest.mark.parametrize("lacking_file", ["part-a", "part-z"])
def test_every_file_must_hold_the_declared_columns(spark, lacking_file):
    from dealgrid.plans import maintenance

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = pq.read_table(os.path.join(data_dir("sf0.001"), "gl_lines.parquet"))
    folder = os.path.join(root, "gl_lines.parquet")
    os.makedirs(folder)
    pq.write_table(lines, os.path.join(folder, "part-m.parquet"))
    pq.write_table(lines.drop_columns(["CustomerID"]), os.path.join(folder, f"{lacking_file}.parquet"))
    with pytest.raises(SchemaMismatch, match="CustomerID"):
        maintenance.ledger_line_ingest(spark, root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wide_layouts_can_be_written(spark, folder, tmp_path):
    from dealgrid.plans import crm

    for name, job in (("report", pipeline.matrix_report_wide), ("crosstab", crm.stage_crosstab_wide)):
        job(spark, data_dir(folder)).write.parquet(str(tmp_path / name))
        assert spark.read.parquet(str(tmp_path / name)).count() > 0
