"""Jobs that write tables, on a small cluster whose warehouse is Spark's default folder."""

import importlib.util
import json
import os
import subprocess
import sys
from pathlib import Path

import pytest
from conftest import ROOT, data_dir

WRITING_JOBS = [
    "clean_deal_load",
    "crm_profiling_run",
    "deal_type_counts_stream",
    "daily_posted_amount_stream",
    "deal_update_stream",
    "ledger_line_ingest",
    "deal_win_model",
    "ledger_profiling_run",
    "posted_by_product_stream",
    "product_revenue_forecast",
    "raw_deal_ingest",
    "raw_deal_upsert",
    "stage_matrix",
    "report_refresh",
    "report_from_extracts",
]

RUN = """
import json, sys
from pyspark.sql import SparkSession
from jobs import JOBS

settings = {"spark.ui.enabled": "false", "spark.driver.host": "127.0.0.1", "spark.sql.shuffle.partitions": "2"}
spark = SparkSession.builder.master("local-cluster[2,2,1024]").config(map=settings).getOrCreate()
rows = {name: JOBS[name](spark, sys.argv[1]).count() for name in sys.argv[2:]}
print("\\n" + json.dumps(rows))
spark.stop()
"""


@pytest.fixture(scope="module")
def row_counts(tmp_path_factory):
    started_in = tmp_path_factory.mktemp("cluster")
    # The workers log to Spark's home, so they get one of their own.
    home = started_in / "home"
    (home / "work").mkdir(parents=True)
    for part in Path(importlib.util.find_spec("pyspark").origin).parent.iterdir():
        if part.name != "work":
            (home / part.name).symlink_to(part)
    settings = {
        "SPARK_HOME": str(home),
        "SPARK_SCALA_VERSION": "2.13",
        "SPARK_LOCAL_IP": "127.0.0.1",
        "PYSPARK_PYTHON": sys.executable,
        "PYTHONPATH": os.pathsep.join([ROOT, os.path.join(ROOT, "tests")]),
        "DEALGRID_AS_OF": "2026-07-01",
    }
    command = [sys.executable, "-c", RUN, data_dir("sf0.001"), *WRITING_JOBS]
    done = subprocess.run(command, cwd=started_in, env=os.environ | settings, capture_output=True, text=True, timeout=1800)
    assert done.returncode == 0, done.stderr[-3000:]
    return json.loads(done.stdout.strip().splitlines()[-1])


@pytest.mark.parametrize("job", WRITING_JOBS)
def test_job_writes_its_tables_to_the_default_warehouse(row_counts, job):
    assert row_counts[job] > 0
