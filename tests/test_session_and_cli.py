"""Session sizing and the command line."""

from dealgrid.__main__ import jobs, main, parameters
from dealgrid.plans.context import shared_warehouse
from dealgrid.session import scale_settings


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * 1024**3, 64)
    large = scale_settings(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 32000
    assert large["spark.sql.autoBroadcastJoinThreshold"] == str(64 * 1024**2)


def test_cli_lists_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    listed = [line.split()[0] for line in lines]
    assert set(listed) == set(jobs()) and "stage_matrix" in listed and "daily_posted_amount_stream" in listed
    # Every job says what it does.
    assert all(len(line.split()) > 1 for line in lines)


def test_cli_runs_a_job_and_writes_a_new_folder(spark, scratch):
    import os

    from conftest import data_dir

    out = os.path.join(scratch, "cli_posted_by_txn_type")
    assert main(["run", "posted_by_txn_type", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_passes_parameters_of_the_job(capsys):
    import pytest
    from conftest import data_dir

    registry = jobs()
    assert parameters(registry["recent_ledger_lines"], ["n=7"]) == {"n": 7}
    assert parameters(registry["stage_crosstab"], ["labels=a=b", "labels=c"]) == {"labels": ["a=b", "c"]}
    assert parameters(registry["field_option_lookup"], ["prop=dealstage"]) == {"prop": "dealstage"}
    for wrong in ("m=7", "n=x", "n"):
        with pytest.raises(SystemExit):
            main(["run", "recent_ledger_lines", data_dir("sf0.001"), "--set", wrong])
    assert main(["run", "recent_ledger_lines", data_dir("sf0.001"), "--set", "n=3", "--show", "50"]) == 0
    assert sum(line.startswith("|20") for line in capsys.readouterr().out.splitlines()) == 3


def test_jobs_write_to_shared_folders_on_a_cluster():
    import os

    import pytest

    default = f"file:{os.getcwd()}/spark-warehouse"
    assert shared_warehouse(default, "local[8]") == default
    assert shared_warehouse("file:/mnt/shared/", "yarn") == "file:/mnt/shared"
    with pytest.raises(ValueError, match="dealgrid.output.dir"):
        shared_warehouse(default, "spark://host:7077")


def test_jobs_take_the_default_warehouse_where_all_machines_share_it():
    import os

    default = f"file:{os.getcwd()}/spark-warehouse"
    assert shared_warehouse(default, "spark://host:7077", lambda folder: folder == default) == default
