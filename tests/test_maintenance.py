"""Ingest validation, identity groups against a brute-force union-find, and the win model's quality."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from comparison import duck, spark_rows
from conftest import data_dir

from dealgrid.operators import model as ML
from dealgrid.plans import maintenance
from dealgrid.sources.ingest import ingest
from dealgrid.sources.tables import SchemaMismatch


def _union_find_groups(con):
    links = con.execute(
        """
        SELECT rtrim(CustomerCode) AS code, CVCustomerID FROM gl_customers
        UNION ALL SELECT rtrim(CustomerID), CVCustomerID FROM gl_lines
        """
    ).fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    codes = set()
    for code, cv in links:
        if code is None or code == "UNKNOWN":
            continue
        codes.add(code)
        parent.setdefault(("c", code), ("c", code))
        if cv is not None:
            parent.setdefault(("v", cv), ("v", cv))
            union(("c", code), ("v", cv))
    members = {}
    for code in codes:
        members.setdefault(find(("c", code)), []).append(code)
    cvs = {}
    for node in list(parent):
        if node[0] == "v":
            cvs.setdefault(find(node), set()).add(node[1])
    out = {}
    for root, group in members.items():
        for code in group:
            out[code] = (min(group), len(group), len(cvs.get(root, ())))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, folder):
    expected = _union_find_groups(duck(data_dir(folder)))
    got = {r.CustomerCode: (r.group_id, r.group_size, r.cv_ids)
           for r in maintenance.customer_identity_groups(spark, data_dir(folder)).collect()}
    assert got == expected


def test_identity_groups_follow_long_chains(spark):
    # Made-up codes and ids forming one chain of 40 links: code i shares id i with code i+1.
    rows = [(f"C{i:03d}", i) for i in range(40)] + [(f"C{i + 1:03d}", i) for i in range(40)] + [("LONE", None)]
    customers = spark.createDataFrame(rows, "CustomerCode string, CVCustomerID bigint").selectExpr(
        "CustomerCode", "CVCustomerID", "CustomerCode AS CustomerName", "CustomerCode AS NetSuiteID")
    lines = spark.createDataFrame([], "CustomerID string, CVCustomerID bigint")
    from dealgrid.operators.identity import customer_identity_groups

    got = {r.CustomerCode: tuple(r)[1:] for r in customer_identity_groups(lines, customers).collect()}
    assert got["C040"] == ("C000", 41, 40) and got["C017"] == ("C000", 41, 40)
    assert got["LONE"] == ("LONE", 1, 0)


def test_identity_groups_when_the_smallest_code_ends_a_long_chain(spark):
    from dealgrid.operators.identity import connected_codes

    # Made-up chain of 1,000 codes in random order, its smallest code at the very end.
    import random

    order = list(range(1, 1000))
    random.Random(5).shuffle(order)
    names = [f"C{i:04d}" for i in [*order, 0]]
    links = [(name, i + side) for i, name in enumerate(names) for side in (0, 1)]
    codes = spark.createDataFrame([(name,) for name in names], "code string")
    got = connected_codes(codes, spark.createDataFrame(links, "code string, cv bigint"))
    assert got.count() == 1000 and [r.label for r in got.select("label").distinct().collect()] == ["C0000"]


def test_win_model_quality_on_holdout(spark):
    deals = spark.read.parquet(os.path.join(data_dir("sf0.1"), "crm_deals.parquet"))
    fitted = ML.fit_win_model(deals)
    assert fitted.holdout_deals >= 500
    assert abs(fitted.holdout_mean_probability - fitted.holdout_win_rate) <= 0.05
    assert fitted.holdout_auc >= 0.65
    scores = ML.score_open_deals(deals, fitted)
    open_count = deals.where("IsClosedWon = 0 AND IsClosedLost = 0").count()
    assert scores.count() == open_count
    assert scores.where("win_probability < 0 OR win_probability > 1 OR win_probability IS NULL").count() == 0
    again = ML.score_open_deals(deals, ML.fit_win_model(deals))
    a = {r.DealID: r.win_probability for r in scores.collect()}
    b = {r.DealID: r.win_probability for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_ingest_rejects_missing_and_mistyped_columns(spark, scratch):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = pq.read_table(os.path.join(data_dir("sf0.001"), "gl_lines.parquet"))
    pq.write_table(good.drop(["LoadedAt"]), os.path.join(folder, "missing.parquet"))
    pq.write_table(good.set_column(good.schema.get_field_index("Amount"), "Amount",
                                   pa.array([str(x) for x in good["Amount"].to_pylist()])),
                   os.path.join(folder, "mistyped.parquet"))
    for name in ("missing", "mistyped"):
        with pytest.raises(SchemaMismatch):
            ingest(spark, os.path.join(folder, f"{name}.parquet"), "gl_lines", os.path.join(folder, f"out_{name}"))
    assert not os.path.exists(os.path.join(folder, "out_missing"))


def test_ingest_reads_boolean_flags_and_is_repeatable(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = pq.read_table(os.path.join(data_dir("sf0.001"), "raw_deals.parquet"))
    flags = pa.array([None if v is None else v == "true" for v in good["hs_is_closed_won"].to_pylist()], pa.bool_())
    pq.write_table(good.set_column(good.schema.get_field_index("hs_is_closed_won"), "hs_is_closed_won", flags),
                   os.path.join(folder, "bool.parquet"))
    first = spark_rows(ingest(spark, os.path.join(folder, "bool.parquet"), "raw_deals", os.path.join(folder, "out")))
    second = spark_rows(ingest(spark, os.path.join(folder, "bool.parquet"), "raw_deals", os.path.join(folder, "out2")))
    assert sorted(first, key=repr) == sorted(second, key=repr) and len(first) == good.num_rows
    assert {r[5] for r in first} <= {"true", "false", None}


def test_model_is_saved_with_its_scores(spark):
    scores = maintenance.deal_win_model(spark, data_dir("sf0.01"))
    assert scores.columns == ["DealID", "win_probability"]
    # The scores sit beside the saved model and its summary in the run's version folder.
    base = scores.inputFiles()[0].rsplit("/scores/", 1)[0]
    info = spark.read.json(f"{base}/model_info").first()
    assert info.trained_on == dt.date.today().isoformat() and info.holdout_deals > 0
    from pyspark.ml import PipelineModel

    assert len(PipelineModel.load(f"{base}/model").stages) == 4
