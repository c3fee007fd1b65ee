"""Shared training utilities: feature hashing, model persistence and metrics reporting."""

import logging
from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default train/test split: contracts issued before this day are used for training and the rest are scored.
SPLIT_DAY = "2024-02-01"

log = logging.getLogger(__name__)


def build_log_features(*column_names: str) -> dict[str, Column]:
    """Return each column's logarithm and a flag for whether it is defined, so zeros and nulls need no imputation."""
    features = {}
    for name in column_names:
        features[f"log_{name}"] = F.log(name)
        features[f"has_{name}"] = F.log(name).isNotNull()
    return features


def with_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(
        {f"feature_{name}": value for name, value in features.items()}
    )


def is_training_set_empty(train_df: DataFrame) -> bool:
    if is_empty := train_df.isEmpty():
        log.warning(
            "No contracts before the split day: no model is trained, and every prediction is the same."
        )
    return is_empty


def fit_and_save(
    train_df: DataFrame, estimator: Estimator, num_features: int, model_dir: str
) -> PipelineModel:
    """Train on the columns added by ``with_features``, save the model, and return the saved copy.

    Features are hashed into a fixed-size vector, so there is no vocabulary to collect, and nulls
    and unseen categories need no special handling.
    """
    feature_cols = [name for name in train_df.columns if name.startswith("feature_")]
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=num_features
    )
    Pipeline(stages=[hasher, estimator]).fit(train_df).write().overwrite().save(
        f"{model_dir}/model"
    )
    return PipelineModel.load(f"{model_dir}/model")


def compute_roc_auc(predictions: DataFrame, score_col: str) -> float:
    """Return the area under the ROC curve for ``score_col`` against a ``label`` of 0 or 1."""
    return BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
        predictions
    )


def report_metrics(metrics: DataFrame, model_dir: str) -> None:
    """Write a single-row metrics table to the model directory and log it."""
    metrics.write.mode("overwrite").json(f"{model_dir}/quality")
    saved_metrics = (
        metrics.sparkSession.read.schema(metrics.schema)
        .json(f"{model_dir}/quality")
        .first()
    )
    log.info("Quality of the model in %s: %s", model_dir, saved_metrics.asDict())
