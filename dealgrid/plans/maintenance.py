"""Jobs that load, merge, audit and model the tables rather than report on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dealgrid.operators import audits as A
from dealgrid.operators import cleaning as C
from dealgrid.operators import identity as I
from dealgrid.operators import model as ML
from dealgrid.operators import profiling as P
from dealgrid.operators import upsert as U
from dealgrid.plans.context import ensure_checkpoint_dir, fresh_path, published_path, read_published
from dealgrid.sources.ingest import ingest
from dealgrid.sources.schemas import SCHEMAS
from dealgrid.sources.storage import SUCCESS
from dealgrid.sources.tables import Tables, table_path


def raw_deal_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw full deal extract into the bronze deal table."""
    out = fresh_path(spark, "bronze", data_dir, "raw_deals")
    return ingest(spark, table_path(data_dir, "raw_deals"), "raw_deals", out)


def ledger_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger line files into the ledger fact table."""
    out = fresh_path(spark, "bronze", data_dir, "gl_lines")
    return ingest(spark, table_path(data_dir, "gl_lines"), "gl_lines", out)


def raw_deal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incremental extract into the full extract and publish the current-state deal table.

    The merge is a pure function of the two extracts, so a rerun on the same inputs publishes the
    same rows.
    """
    t = Tables(spark, data_dir)
    merged = U.raw_deal_upsert(t["raw_deals"], t["raw_deal_updates"])
    merged.write.parquet(fresh_path(spark, "raw_deal_upsert", data_dir))
    return read_published(spark, "raw_deal_upsert", data_dir)


def clean_deal_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged raw deals as typed rows, and those that can't be read with their reason.

    Both tables share a version folder, in which the cleaned deals are written last.
    """
    judged = C.judge_deals(raw_deal_upsert(spark, data_dir))
    out = fresh_path(spark, "clean_deal_load", data_dir)
    C.quarantined_deals(judged).write.parquet(f"{out}/quarantined")
    C.clean_deals(judged).write.parquet(f"{out}/deals")
    return spark.read.parquet(published_path(spark, "clean_deal_load", data_dir, marker=f"deals/{SUCCESS}") + "/deals")


def quarantined_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deals that the newest complete load of cleaned deals could not read."""
    return spark.read.parquet(published_path(spark, "clean_deal_load", data_dir, marker=f"deals/{SUCCESS}") + "/quarantined")


def deal_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the cleaned deal table disagrees with the current raw deals, field by field."""
    t = Tables(spark, data_dir)
    judged = C.judge_deals(U.raw_deal_upsert(t["raw_deals"], t["raw_deal_updates"]))
    return C.deal_layer_reconciliation(judged, t["crm_deals"])


def test_name_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals whose names resemble test names in any letter case, and whether the report drops them."""
    return C.test_name_review(Tables(spark, data_dir)["crm_deals"])


# Key columns audited for missing and repeated values, as (table, column).
AUDITED_KEYS = [
    ("gl_products", "ProductCode"),
    ("gl_products", "CVProductID"),
    ("gl_customers", "CustomerCode"),
    ("gl_customers", "CVCustomerID"),
    ("crm_deals", "DealID"),
    ("crm_contacts", "ContactID"),
    ("crm_companies", "CompanyID"),
    ("deal_stages", "stage_id"),
    ("deal_pipelines", "id"),
    ("subsidiaries", "SubsidiaryID"),
]


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and repeated keys of every dimension key column: a repeated key multiplies facts."""
    t = Tables(spark, data_dir)
    return A.dimension_key_audit({name: t[name] for name, _ in AUDITED_KEYS}, AUDITED_KEYS)


def ledger_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity counts of each link from ledger lines to a dimension: NULL, orphaned, matched."""
    t = Tables(spark, data_dir)
    return A.ledger_orphan_audit(t["gl_lines"], t["gl_products"], t["gl_customers"], t["subsidiaries"])


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every column of the CRM and ledger tables is filled, to see which attributes can be reported on."""
    t = Tables(spark, data_dir)
    return reduce(DataFrame.union, [P.table_profile(t[name], name) for name in SCHEMAS])


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer codes grouped into identities through shared CRM customer ids, chains included."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    return I.customer_identity_groups(t["gl_lines"], t["gl_customers"])


MODEL_INFO_SCHEMA = T.StructType(
    [
        T.StructField("trained_on", T.DateType()),
        T.StructField("holdout_deals", T.LongType()),
        T.StructField("holdout_auc", T.DoubleType()),
        T.StructField("holdout_mean_probability", T.DoubleType()),
        T.StructField("holdout_win_rate", T.DoubleType()),
    ]
)


def deal_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the win model, save it with its training date and holdout scores, score open deals."""
    deals = Tables(spark, data_dir)["crm_deals"]
    fitted = ML.fit_win_model(deals)
    base = fresh_path(spark, "deal_win_model", data_dir)
    fitted.model.write().save(f"{base}/model")
    info = spark.createDataFrame(
        [
            (
                fitted.trained_on,
                fitted.holdout_deals,
                fitted.holdout_auc,
                fitted.holdout_mean_probability,
                fitted.holdout_win_rate,
            )
        ],
        MODEL_INFO_SCHEMA,
    )
    info.coalesce(1).write.json(f"{base}/model_info")
    scores = ML.score_open_deals(deals, fitted)
    scores.write.parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")
