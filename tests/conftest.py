import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])

from dealgrid.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
REPORT_DATE = "2026-07-01"


def data_dir(name: str) -> str:
    """A folder of input tables: sf0.001, sf0.01, sf0.1 or the odd-rows copy next to them."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    extra = {"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"), "dealgrid.report.asOf": REPORT_DATE}
    session = local_session(cores=8, shuffle_partitions=8, extra=extra)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
