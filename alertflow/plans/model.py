"""Fraud-outcome scoring: learn from decided alerts, score the undecided ones.

Each entity is described by its channel and portfolio (one-hot encoded) and by counts from its
mutation history (status updates, operational changes, distinct alert ids and reasons given).  Only
what came before its first final decision ('fraud' or 'not_fraud') counts, so the outcome and what
followed from it can't leak into the features.  Entities that were decided within the feed train a
logistic regression (MLlib, distributed); those without a decision are scored with the probability of
'fraud'.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from alertflow.config import DEFAULT_CONFIG, JobConfig
from alertflow.operators import fold
from alertflow.plans.common import keyed_mutations, tables
from alertflow.schemas import KEY, MUTATION_ID_COLUMNS, PORTFOLIO
from alertflow.session import materialize

DECIDED = ("fraud", "not_fraud")
CATEGORICAL = ["alert_type", *PORTFOLIO]
COUNTS = ["status_updates", "operational_updates", "alert_ids", "reasons"]


def features_before_decision(muts: DataFrame) -> DataFrame:
    """Per entity, what was known before its first final decision, and whether there was one (``decided``).

    The channel and portfolio are those of the last message up to the decision, its own included.
    """
    place = F.struct("created_at", *MUTATION_ID_COLUMNS)
    final = (F.col("kind") == "fraud") & F.col("alert_fraud_state").isin(*DECIDED)
    muts = muts.where(F.col(KEY).isNotNull()).withColumn("place", place)
    decisions = muts.groupBy(KEY).agg(F.min(F.when(final, F.col("place"))).alias("decision"))
    known = muts.join(decisions, KEY).where(F.col("decision").isNull() | (F.col("place") <= F.col("decision")))
    before = F.col("decision").isNull() | (F.col("place") < F.col("decision"))
    return known.groupBy(KEY).agg(
        F.max(F.col("decision").isNotNull()).alias("decided"),
        F.max_by(F.struct(*CATEGORICAL), "place").alias("latest"),
        F.count(F.when(before & (F.col("kind") != "arrival"), 1)).cast("double").alias("status_updates"),
        F.count(F.when(before & (F.col("kind") == "operational"), 1)).cast("double").alias("operational_updates"),
        F.countDistinct(F.when(before, F.col("alert_id"))).cast("double").alias("alert_ids"),
        F.count(F.when(before, F.col("alert_state_reason"))).cast("double").alias("reasons"),
    )


def entity_features(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """The features of every entity in the current state, with ``label`` for decided ones.

    ``trains`` tells whether the decision lies within the feed.  What preceded older ones isn't known.
    """
    t = tables(spark, base_dir)
    muts = keyed_mutations(t, cfg)  # parsed once for the features and the state
    known = features_before_decision(muts)
    state = fold.current_state(t.state, muts)
    label = F.when(F.col("alert_fraud_state") == "fraud", 1.0).when(F.col("alert_fraud_state").isin(*DECIDED), 0.0)
    stored = F.struct(*(state[c] for c in CATEGORICAL))
    return (
        state.join(known, KEY, "left")
        .withColumn("described", F.coalesce("latest", stored))
        .select(
            KEY,
            "alert_fraud_state",
            *[F.coalesce(F.col(f"described.{c}"), F.lit("<null>")).alias(c) for c in CATEGORICAL],
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in COUNTS],
            label.cast(DoubleType()).alias("label"),
            F.coalesce(F.col("decided") & label.isNotNull(), F.lit(False)).alias("trains"),
        )
    )


REGULARIZATION = [0.001, 0.01, 0.1, 1.0, 10.0]


def outcome_pipeline() -> Pipeline:
    indexed = [c + "_idx" for c in CATEGORICAL]
    encoded = [c + "_vec" for c in CATEGORICAL]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*encoded, *COUNTS], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50),
        ]
    )


def fit_outcome_model(decided: DataFrame, seed: int = 11) -> PipelineModel:
    """Fit the pipeline, choosing the regularization strength on a held-out quarter of ``decided``.

    Strong regularization pulls scores toward the base rate when the features
    carry little signal, so the model does not do worse than guessing the
    majority outcome.
    """
    pipeline = outcome_pipeline()
    lr = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, REGULARIZATION).build()
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC"),
        trainRatio=0.75,
        seed=seed,
    )
    return search.fit(decided).bestModel


def fraud_outcome_model(spark: SparkSession, base_dir: str, cfg: JobConfig = DEFAULT_CONFIG) -> DataFrame:
    """Undecided entities with their estimated probability of being confirmed fraud."""
    feats = materialize(entity_features(spark, base_dir, cfg))  # every step of the fit reads them
    model = fit_outcome_model(feats.where("trains"))
    scored = model.transform(feats.where(F.col("label").isNull()))
    return scored.select(
        KEY,
        "alert_fraud_state",
        vector_to_array("probability")[1].alias("fraud_probability"),
    )
