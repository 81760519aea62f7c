"""Small hand-built input tables in the declared schemas, for edge-case tests.

Every deal, contact, company, stage and ledger row built here is made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from dealgrid.sources.schemas import SCHEMAS


def table(spark, name, rows):
    """Rows given as dicts (missing columns NULL) in the declared schema of table `name`."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def deal(deal_id, **kw):
    base = {
        "DealID": deal_id,
        "DealName": f"Deal {deal_id}",
        "CreatedAtUTC": dt.datetime(2024, 8, 3, 1, 0),
        "CreatedAtMST": dt.datetime(2024, 8, 2, 18, 0),
        "IsClosedWon": 0,
        "IsClosedLost": 0,
        "EstimatedValue": Decimal("1000.00"),
        "SuccessFee": Decimal("50.00"),
        "DealStageProbability": Decimal("0.2500"),
    }
    base.update(kw)
    return base
