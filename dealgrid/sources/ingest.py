"""Loading raw extract files into bronze tables under a declared schema.

Bronze keeps every arriving row (repeats included) and only normalises representation: trailing
spaces are removed from text, flags are read in either stored form. A rerun on the same files
replaces the table whole with identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealgrid.sources.tables import read_conformed


def trim_text(df: DataFrame) -> DataFrame:
    """Remove trailing spaces from every text column; leading spaces, case and Unicode stay."""
    return df.select(
        *[
            F.rtrim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def ingest(spark: SparkSession, files: str, table: str, out_path: str) -> DataFrame:
    """Read the files of `table` at `files`, enforce its schema, normalise text and write `out_path`.

    A missing or mistyped column raises before anything is written. `out_path` must be new: each
    load is published as a fresh version that replaces the previous load whole for its readers.
    """
    loaded = trim_text(read_conformed(spark, files, table))
    loaded.write.parquet(out_path)
    return spark.read.parquet(out_path)
