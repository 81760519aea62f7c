"""dealgrid: sales-pipeline and general-ledger analytics on Spark DataFrames.

* `dealgrid.rules` — the business rules (labels, groups, patterns) as frozen config.
* `dealgrid.sources` — declared input schemas, validated loading, bronze ingest.
* `dealgrid.functions` — column helpers and size-checked dimension lookups.
* `dealgrid.operators` — `DataFrame -> DataFrame` operators of the report, profiling and ledger work.
* `dealgrid.plans` — jobs of `(spark, data_dir)` that read a folder's tables and return a result.
* `dealgrid.streaming` — Structured Streaming jobs that keep results current as files arrive.
* `python -m dealgrid` — list and run the jobs from the command line.
"""
