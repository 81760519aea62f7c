"""Loading under a declared schema: accepted variants and rejected ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dealgrid.sources.schemas import SCHEMAS
from dealgrid.sources.tables import SchemaMismatch, conform


def _subsidiaries(spark, **overrides):
    cols = {
        "SubsidiaryID": "CAST(1 AS INT)",
        "SubsidiaryName": "'B/S Holdings'",
        "Currency": "'USD'",
        "IsElimination": "CAST(0 AS INT)",
    }
    cols.update(overrides)
    return spark.range(1).selectExpr(*[f"{expr} AS {name}" for name, expr in cols.items() if expr is not None])


def test_conform_keeps_declared_columns_in_order_and_drops_extras(spark):
    df = _subsidiaries(spark).withColumn("extra", F.lit(1)).select("extra", "IsElimination", "Currency", "SubsidiaryName", "SubsidiaryID")
    out = conform(df, "subsidiaries")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in SCHEMAS["subsidiaries"]]


def test_conform_reads_flags_stored_as_booleans_or_wide_integers(spark):
    out = conform(_subsidiaries(spark, IsElimination="true"), "subsidiaries").first()
    assert out.IsElimination == 1
    out = conform(_subsidiaries(spark, IsElimination="CAST(1 AS BIGINT)"), "subsidiaries").first()
    assert out.IsElimination == 1


def test_conform_reads_zone_aware_timestamps_as_wall_clock(spark):
    df = spark.range(1).selectExpr(
        "CAST(7 AS BIGINT) AS CompanyID", "'Firm' AS Name", "TIMESTAMP '2024-08-03 01:02:03' AS CreatedAtUTC")
    out = conform(df, "crm_companies").first()
    assert out.CreatedAtUTC == dt.datetime(2024, 8, 3, 1, 2, 3)


def test_conform_lists_every_problem(spark):
    df = _subsidiaries(spark, SubsidiaryID="'1'", Currency=None)
    with pytest.raises(SchemaMismatch) as err:
        conform(df, "subsidiaries")
    assert "SubsidiaryID" in str(err.value) and "missing column Currency" in str(err.value)


def test_an_empty_table_folder_reads_as_an_empty_table_and_a_missing_one_fails(spark):
    import os
    import tempfile

    from dealgrid.plans import ledger
    from dealgrid.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "gl_lines.parquet"))
    spark.createDataFrame([(2, "B/S Holdings", "USD", 0)], SCHEMAS["subsidiaries"]).write.parquet(
        os.path.join(root, "subsidiaries.parquet"))
    assert read_table(spark, root, "gl_lines").count() == 0
    assert ledger.posted_by_txn_type(spark, root).count() == 0
    with pytest.raises(Exception):
        read_table(spark, root, "gl_products").count()


def _folder(parts):
    """A new table folder with one file, or one partition folder, for each DataFrame."""
    import os
    import tempfile

    root = tempfile.mkdtemp(prefix="run mixed-", dir="/tmp")
    for name, part in parts.items():
        part.coalesce(1).write.parquet(os.path.join(root, "gl_lines.parquet", name))
    return root


def _lines(spark, line_id, **columns):
    row = spark.createDataFrame([(line_id, dt.date(2026, 1, line_id), 1)], "GLLineID long, GLDate date, IsGLPosting int")
    declared = [columns.get(f.name, F.col(f.name) if f.name in row.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in SCHEMAS["gl_lines"]]
    return row.select(*declared)


def test_files_that_store_a_flag_or_time_differently_load_together(spark):
    from dealgrid.sources.tables import read_table

    root = _folder({
        "batch=1": _lines(spark, 1),
        "batch=2": _lines(spark, 2, IsGLPosting=F.lit(True), LoadedAt=F.lit("2026-01-02 03:04:05").cast("timestamp")),
        "batch=3": _lines(spark, 3, IsGLPosting=F.lit(None).cast("boolean")),
    })
    rows = read_table(spark, root, "gl_lines").orderBy("GLLineID").collect()
    assert [(r.GLLineID, r.IsGLPosting) for r in rows] == [(1, 1), (2, 1), (3, None)]
    assert rows[1].LoadedAt == dt.datetime(2026, 1, 2, 3, 4, 5)
    assert read_table(spark, root, "gl_lines").schema == SCHEMAS["gl_lines"]


@pytest.mark.parametrize("wrong", [1, 2])
def test_a_mistyped_column_in_any_file_fails_before_reading(spark, wrong):
    from dealgrid.sources.tables import read_table

    amounts = {i: {"Amount": F.lit(1.5)} if i == wrong else {} for i in (1, 2)}
    root = _folder({f"batch={i}": _lines(spark, i, **amounts[i]) for i in (1, 2)})
    with pytest.raises(SchemaMismatch, match=f"Amount is double.*batch={wrong}"):
        read_table(spark, root, "gl_lines")


def test_footers_are_read_once_for_a_set_of_files(spark, monkeypatch):
    from dealgrid.sources import tables

    root = _folder({f"batch={i}": _lines(spark, i) for i in (1, 2)})
    asked = []
    layouts = tables.file_layouts
    monkeypatch.setattr(tables, "file_layouts", lambda *args: asked.append(args) or layouts(*args))
    for _ in range(3):
        assert tables.read_table(spark, root, "gl_lines").count() == 2
    assert len(asked) == 1
    _lines(spark, 3, IsGLPosting=F.lit(True)).write.parquet(f"{root}/gl_lines.parquet/batch=3")
    assert tables.read_table(spark, root, "gl_lines").count() == 3
    assert len(asked) == 2


def test_a_column_kept_in_folder_names_is_read_like_any_other(spark):
    from dealgrid.sources.tables import read_table

    lines = _lines(spark, 1, SubsidiaryID=F.lit(4)).union(_lines(spark, 2, SubsidiaryID=F.lit(5)))
    import os
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines.write.partitionBy("SubsidiaryID").parquet(os.path.join(root, "gl_lines.parquet"))
    assert {(r.GLLineID, r.SubsidiaryID) for r in read_table(spark, root, "gl_lines").collect()} == {(1, 4), (2, 5)}
