"""Logistic regression training, persistence and scoring."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphtally.runtime.folders import create_file
from graphtally.runtime.scratch import save
from graphtally.sources.commits import SNAPSHOT, CommitFolder

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class ScoringResult:
    """Scored rows and the holdout ROC AUC, which is ``None`` unless the holdout set contains both classes."""

    rows: DataFrame
    auc: float | None
    held_out_positives: int
    held_out_negatives: int


def is_held_out(key: str) -> Column:
    """Return whether a row is in the holdout set. Holdout rows are excluded from training but still scored."""
    return F.col(key) % HOLDOUT_MODULUS == 0


def train(examples: DataFrame, features: Sequence[str], model_path: str) -> None:
    """Fit a model that predicts ``label`` and save it to ``model_path``, replacing the previous one.

    Iteratively reweighted least squares converges in a few passes, and the regularized optimum is unique, so the
    model does not depend on a seed or on partitioning.
    """
    training = examples.select(
        *(F.col(name).cast("double") for name in [*features, "label"])
    )
    # One all-zero example per class acts as a prior and keeps the fit well defined when a class is missing.
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        *(F.lit(0.0) for _ in features), F.col("id").cast("double")
    )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-7, predictionCol="probability"
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            regression,
        ]
    ).fit(training.union(prior))
    CommitFolder(examples.sparkSession, model_path).commit(SNAPSHOT, model.save)


def load_model(spark: SparkSession, model_path: str) -> PipelineModel:
    """Load the latest model from ``model_path``. It adds ``probability`` to rows that have its feature columns."""
    return PipelineModel.load(CommitFolder(spark, model_path).base().files)


def train_and_score(
    examples: DataFrame, features: Sequence[str], model_path: str
) -> ScoringResult:
    """Train on the ``examples`` that have a ``label`` and are not ``held_out``, then score all with the saved model.

    Holdout metrics are logged and written alongside the model as ``quality.json``.
    """
    spark = examples.sparkSession
    dataset = save(
        examples,
        positives="count_if(held_out AND label)",
        negatives="count_if(held_out AND NOT label)",
    )
    train(
        dataset.rows.filter("label IS NOT NULL AND NOT held_out"), features, model_path
    )
    predictions = load_model(spark, model_path).transform(dataset.rows)

    n_positives = dataset["positives"]
    n_negatives = dataset["negatives"]
    auc = None
    if n_positives and n_negatives:
        holdout = predictions.filter("held_out AND label IS NOT NULL").selectExpr(
            "probability", "double(label) AS label"
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            holdout
        )
    log.info(
        "%s: ROC AUC %s on %d positive and %d negative held-out rows",
        model_path,
        auc,
        n_positives,
        n_negatives,
    )
    metrics = {
        "roc_auc": auc,
        "held_out_positives": n_positives,
        "held_out_negatives": n_negatives,
    }
    create_file(
        spark,
        f"{CommitFolder(spark, model_path).base().path}/quality.json",
        json.dumps(metrics),
    )
    return ScoringResult(predictions, auc, n_positives, n_negatives)
