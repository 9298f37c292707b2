"""Classify abusive clients using labels from the abuse list.

The model is a logistic regression on volume, timing, statuses and paths. It needs few passes over
the clients, produces calibrated probabilities, and does not depend on row order.
"""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    when,
)

from trafficlens.execution import materialize, materialize_with_metrics
from trafficlens.models.features import build_client_profiles
from trafficlens.operators.reputation import ABUSE_SCORE_THRESHOLD, with_list_score
from trafficlens.sinks.reports import draft, publish_table

logger = logging.getLogger(__name__)

MODEL = "model"
METRICS_TABLE = "quality"

_COUNT_FEATURES = ("hits", "peak_per_min", "active_minutes", "paths")
_RATIO_FEATURES = ("cnt_3xx", "cnt_4xx", "cnt_5xx", "cnt_missing", "cnt_refused")


def classify_clients(
    requests: DataFrame, abuse_list: DataFrame, output_folder: str
) -> DataFrame:
    """Train and save a model, then use the saved model to predict each client's abuse ``probability``.

    IP addresses ending in 0 or 5 form the holdout set, whose metrics are logged and written to
    ``quality``. If the training set has only one label, that label is every client's probability.
    """
    label = coalesce(col("list_score") >= ABUSE_SCORE_THRESHOLD, lit(False)).cast("int")
    labelled = with_list_score(build_client_profiles(requests), abuse_list).withColumns(
        {"label": label, "held_out": col("ip").rlike(r"[05]\z")}
    )
    is_training = ~col("held_out")
    clients, training_stats = materialize_with_metrics(
        labelled, share=avg(when(is_training, col("label")))
    )
    positive_rate = training_stats["share"] or 0.0
    if 0 < positive_rate < 1:
        scored = score_clients(
            clients, train_model(clients.where(is_training), output_folder)
        )
    else:
        scored = clients.withColumn("probability", lit(positive_rate))
    scored = materialize(scored.select("ip", "label", "held_out", "probability"))

    metrics = publish_table(
        _evaluate_predictions(scored.where("held_out"), positive_rate),
        output_folder,
        METRICS_TABLE,
    )
    logger.info("held-out quality: %s", metrics.first().asDict())
    return scored


def train_model(training_data: DataFrame, output_folder: str) -> str:
    """Fit the model to client profiles with a ``label``, publish it, and return its path."""
    # With so few features, reweighted least squares needs far fewer passes than a gradient method.
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-2, predictionCol="probability"
    )
    model = estimator.fit(_with_features(training_data))
    with draft(training_data.sparkSession, output_folder) as staging:
        model.save((staging.folder / MODEL).path)
        return staging.publish(MODEL).path


def score_clients(profiles: DataFrame, model_path: str) -> DataFrame:
    """Add the abuse ``probability`` predicted by a saved model to client profiles."""
    model = GeneralizedLinearRegressionModel.load(model_path)
    return model.transform(_with_features(profiles)).drop("features")


def _with_features(profiles: DataFrame) -> DataFrame:
    features = [log(name) for name in _COUNT_FEATURES] + [
        col(name) / col("hits") for name in _RATIO_FEATURES
    ]
    return profiles.withColumn("features", array_to_vector(array(*features)))


def _evaluate_predictions(
    predictions: DataFrame, training_positive_rate: float
) -> DataFrame:
    label = col("label")
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        predictions
    )
    return predictions.agg(
        count("*").alias("clients"),
        count_if(label == 1).alias("abusive"),
        when(F.min(label) < F.max(label), auc).alias("area_under_roc"),
        avg((col("probability") - label) ** 2).alias("mean_squared_error"),
        avg((training_positive_rate - label) ** 2).alias("baseline_squared_error"),
    )
