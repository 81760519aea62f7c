"""Deal win model: learn from closed deals the chance of winning, and score the open ones.

A logistic regression over attributes known before a deal closes (source, size band, pipeline,
deal types, vertical, membership attributes, owner, amounts and creation period), trained with
Spark ML so fitting and scoring run on the executors. Deals whose id is divisible by the holdout
modulus never train the model; they measure it (ranking AUC and calibration of the mean).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealgrid.rules import DEFAULT_MODEL_RULES, ModelRules

# Attributes known before closing; the stage, the outcome flags, the close date and the stage
# probability are left out because they encode the outcome.
CATEGORICAL = [
    "DealSource",
    "BSDealSize",
    "Pipeline",
    "BSDealType",
    "CVDealType",
    "Vertical",
    "SubVertical",
    "BACMemberStatus",
    "BACMembershipTier",
    "HubspotOwnerID",
]
AMOUNTS = ["Amount", "TCV", "EstimatedValue", "SuccessFee"]


def _label() -> Column:
    won = F.col("IsClosedWon")
    lost = F.col("IsClosedLost")
    return F.when(won == 1, F.lit(1.0)).when((lost == 1) & (won == 0), F.lit(0.0))


def features(deals: DataFrame) -> DataFrame:
    """Model inputs: categorical text as is (NULL as its own level), amounts on a log scale."""
    cols = [F.coalesce(F.col(c), F.lit("<null>")).alias(f"c_{c}") for c in CATEGORICAL]
    for c in AMOUNTS:
        v = F.col(c).cast("double")
        cols.append(F.log1p(F.greatest(F.coalesce(v, F.lit(0.0)), F.lit(0.0))).alias(f"n_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"m_{c}"))
    cols.append(F.year("CreatedAtUTC").cast("string").alias("c_CreateYear"))
    cols.append(F.month("CreatedAtUTC").cast("string").alias("c_CreateMonth"))
    return deals.select("DealID", "IsClosedWon", "IsClosedLost", _label().alias("label"), *cols)


def _pipeline(rules: ModelRules) -> Pipeline:
    cats = [f"c_{c}" for c in CATEGORICAL] + ["c_CreateYear", "c_CreateMonth"]
    nums = [f"n_{c}" for c in AMOUNTS] + [f"m_{c}" for c in AMOUNTS]
    indexer = StringIndexer(
        inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep", stringOrderType="alphabetAsc"
    )
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + nums, outputCol="features")
    lr = LogisticRegression(maxIter=rules.max_iter, regParam=rules.reg_param, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


@dataclass(frozen=True)
class WinModel:
    model: PipelineModel
    trained_on: dt.date
    holdout_deals: int
    holdout_auc: float | None
    holdout_mean_probability: float | None
    holdout_win_rate: float | None


def fit_win_model(deals: DataFrame, rules: ModelRules = DEFAULT_MODEL_RULES) -> WinModel:
    """Fit on closed deals outside the holdout; evaluate on the holdout's closed deals."""
    data = features(deals).where(F.col("label").isNotNull())
    holdout_flag = (F.col("DealID") % rules.holdout_modulus) == 0
    train = data.where(~holdout_flag)
    model = _pipeline(rules).fit(train)
    scored = model.transform(data.where(holdout_flag))
    scored = scored.withColumn("p", vector_to_array("probability")[1])
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"), F.avg("label").alias("rate")).first()
    auc = None
    if stats["n"] and stats["n"] > 0:
        auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)
    return WinModel(
        model=model,
        trained_on=dt.date.today(),
        holdout_deals=int(stats["n"] or 0),
        holdout_auc=auc,
        holdout_mean_probability=stats["mean_p"],
        holdout_win_rate=stats["rate"],
    )


def score_open_deals(deals: DataFrame, fitted: WinModel) -> DataFrame:
    """win_probability of every open deal (both outcome flags 0, neither NULL)."""
    open_deals = deals.where((F.col("IsClosedWon") == 0) & (F.col("IsClosedLost") == 0))
    scored = fitted.model.transform(features(open_deals))
    return scored.select("DealID", vector_to_array("probability")[1].alias("win_probability"))
