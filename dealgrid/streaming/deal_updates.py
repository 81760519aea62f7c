"""The current-state raw deal table, kept current as incremental extract files stream in.

Both extracts are read as file streams: the full extract seeds the state and the incremental files
update it. Spark's state store keeps, per deal id, the winning version so far (the maximum of the
version precedence, see `dealgrid.operators.upsert`), so a late or repeated version can never
overwrite a newer one, and the checkpoint makes a restart resume without losing or re-applying a
batch. After each batch the deals whose winner changed take their place in a new version of the table;
the current-state table is the latest winner per deal, without the archived ones (an archived
winner stays in the table, so an older version arriving later cannot bring the deal back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealgrid.operators.upsert import versions, winners
from dealgrid.plans.context import checkpoint_path, output_path
from dealgrid.sources.schemas import RAW_DEAL_COLUMNS
from dealgrid.streaming.common import keep_current, file_stream, use_rocksdb_state


def deal_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental extract into the current-state deal table and return that table."""
    use_rocksdb_state(spark)
    seed = file_stream(spark, data_dir, "raw_deals")
    updates = file_stream(spark, data_dir, "raw_deal_updates")
    state = winners(versions(seed, updates))
    table = output_path(spark, "deal_update_stream", data_dir)
    current = keep_current(
        state, checkpoint_path(spark, "deal_update_stream", data_dir), table, ["hs_object_id"]
    )
    return current.where(~F.col("archived")).select(*RAW_DEAL_COLUMNS)
