"""Structured Streaming jobs that keep results current as extract files arrive."""
