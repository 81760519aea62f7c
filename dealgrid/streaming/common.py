"""Shared pieces of the streaming jobs: file sources, tables kept current batch by batch, draining a stream.

Results that change over time (counts, summaries, current deal state) are tables of the library like
any other: each micro-batch merges its changed rows with the newest complete version and writes the
next one, which readers find once it is complete. A batch that is replayed after a restart starts from
the version before it, so its changes never apply twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dealgrid.sources.storage import complete_folders
from dealgrid.sources.schemas import SCHEMAS
from dealgrid.sources.tables import SchemaMismatch, conform, read_layouts, table_path

# State store for deduplication and aggregation state: RocksDB keeps state on local disk and
# snapshots it to the checkpoint, so state far larger than executor memory is fine.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MAX_FILES_CONF = "dealgrid.stream.maxFilesPerTrigger"
DEFAULT_MAX_FILES = 1000


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already names one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def _as_glob(path: str) -> str:
    """A glob that matches exactly `path`, so the file source accepts a single file or a folder."""
    return path[:-1] + "[" + path[-1] + "]"


def file_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of `table` under `data_dir`, conformed to the table's declared schema.

    The schema is taken from the files present at start and then checked; files added later must
    have the same layout. A backlog is split into micro-batches of at most `max_files_per_trigger`
    files (default: the session's `dealgrid.stream.maxFilesPerTrigger`, else 1000), so catching up
    after an outage never builds one oversized batch.
    """
    path = table_path(data_dir, table)
    try:
        first, *others = read_layouts(spark, path, table)
        if others:
            raise SchemaMismatch(f"table {table}: the files of a stream must store every column alike")
        schema = first.schema
    except AnalysisException:
        # Nothing delivered yet: stream under the declared schema until the first files arrive.
        schema = SCHEMAS[table]
    if max_files_per_trigger is None:
        max_files_per_trigger = int(spark.conf.get(MAX_FILES_CONF, None) or DEFAULT_MAX_FILES)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(_as_glob(path)), table)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at `path`, or an empty one of `schema` when nothing has written it yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _newest(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """The folder of the newest complete version of `table`, or of the newest one that an earlier batch wrote."""
    versions = complete_folders(spark, table)
    if before is not None:
        versions = [name for name in versions if name < f"version={before:012d}"]
    return f"{table}/{versions[-1]}" if versions else None


def version_writer(table: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A micro-batch writer that puts the batch's rows in place of those with equal keys and writes a new version."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, values = batch.sparkSession, [c for c in batch.columns if c not in keys]
        rows = batch.withColumn("_batch", F.lit(1))
        if current := _newest(spark, table, before=batch_id):
            rows = rows.unionByName(spark.read.schema(batch.schema).parquet(current).withColumn("_batch", F.lit(0)))
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_row"))
        merged = latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])
        merged.write.parquet(f"{table}/version={batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return write


def run_until_drained(
    df: DataFrame,
    checkpoint: str,
    batch_writer: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, batch by batch, then stop; progress is kept in `checkpoint`.

    A rerun resumes from the checkpoint: batches already committed are not applied again.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def append_until_drained(df: DataFrame, checkpoint: str, path: str) -> StreamingQuery:
    """Drain `df` into the Parquet table at `path` with the file sink's exactly-once commit log."""
    query = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def keep_current(df: DataFrame, checkpoint: str, table: str, keys: Sequence[str]) -> DataFrame:
    """Drain an aggregating stream into its table and return the newest version, or no rows if nothing has arrived yet."""
    spark = df.sparkSession
    run_until_drained(df, checkpoint, version_writer(table, keys), "update")
    current = _newest(spark, table)
    return spark.read.schema(df.schema).parquet(current) if current else spark.createDataFrame([], df.schema)
