"""Every job of the library by query name, gathered from the job modules for the tests."""

from dealgrid.plans import clients, crm, ledger, maintenance, pipeline
from dealgrid.streaming import deal_updates, ledger_streams, type_counts

JOBS = {}
for _module in (pipeline, crm, ledger, maintenance, clients):
    for _name, _obj in vars(_module).items():
        if callable(_obj) and getattr(_obj, "__module__", "") == _module.__name__ and not _name.startswith("_"):
            JOBS[_name] = _obj
JOBS["deal_type_counts_stream"] = type_counts.deal_type_counts_stream
JOBS["posted_by_product_stream"] = ledger_streams.posted_by_product_stream
JOBS["daily_posted_amount_stream"] = ledger_streams.daily_posted_amount_stream
JOBS["deal_update_stream"] = deal_updates.deal_update_stream
