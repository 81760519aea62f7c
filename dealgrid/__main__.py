"""Command line: run one job on a data folder and print its rows or write them.

    python -m dealgrid list
    python -m dealgrid run stage_matrix /data/crm [--as-of 2026-07-01] [--show 20]
    python -m dealgrid run posted_by_product /data/ledger --out /data/reports/posted_by_product
    python -m dealgrid run recent_ledger_lines /data/ledger --set n=500
    python -m dealgrid run stage_crosstab /data/crm --set labels="Advisory Hours" --set labels="Valuation Analysis"

With `spark-submit`, the cluster's own settings apply; the job reads `<data_dir>/<table>.parquet`.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from dealgrid.plans import clients, crm, ledger, maintenance, pipeline
from dealgrid.streaming import deal_updates, ledger_streams, type_counts


def jobs() -> dict:
    """Every job by name: the public functions of the job modules that take (spark, data_dir)."""
    found = {}
    for module in (pipeline, crm, ledger, maintenance, clients):
        for name, obj in vars(module).items():
            if callable(obj) and getattr(obj, "__module__", "") == module.__name__ and not name.startswith("_"):
                if name not in ("build_matrix", "counted_matrix", "stage_group_columns"):
                    found[name] = obj
    found["deal_type_counts_stream"] = type_counts.deal_type_counts_stream
    found["deal_update_stream"] = deal_updates.deal_update_stream
    found["posted_by_product_stream"] = ledger_streams.posted_by_product_stream
    found["daily_posted_amount_stream"] = ledger_streams.daily_posted_amount_stream
    return found


def parameters(job: Callable, settings: list[str]) -> dict:
    """Values for a job's own parameters from `name=value` texts; a name given several times makes a list."""
    known = list(inspect.signature(job).parameters.values())[2:]
    out: dict = {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        match = next((p for p in known if p.name == name), None)
        if match is None or not equals:
            raise ValueError(f"{setting!r} sets no parameter of the job; it has {[p.name for p in known] or 'none'}")
        if isinstance(match.default, (list, tuple)):
            out.setdefault(name, []).append(value)
        else:
            out[name] = type(match.default)(value)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dealgrid")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--as-of", help="report date (ISO); default: the date of the run")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job; repeat it for a list")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            summary = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {summary[0] if summary else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see `python -m dealgrid list`")

    try:
        settings = parameters(registry[args.job], args.set)
    except ValueError as wrong:
        parser.error(str(wrong))

    from pyspark.sql import SparkSession

    from dealgrid.plans.context import AS_OF_CONF
    from dealgrid.session import configure

    spark = configure(SparkSession.builder.appName(f"dealgrid-{args.job}").getOrCreate())
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    result = registry[args.job](spark, args.data_dir, **settings)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
