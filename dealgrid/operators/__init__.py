"""DataFrame -> DataFrame operators of the pipeline report, CRM profiling and ledger analysis."""
