"""Predict the probability that a newly issued contract is accepted."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.clock import seconds_between, start_of_day
from tradeloom.functions.nulls import all_not_null
from tradeloom.models.training import (
    SPLIT_DAY,
    compute_roc_auc,
    fit_and_save,
    build_log_features,
    is_training_set_empty,
    report_metrics,
    with_features,
)
from tradeloom.schemas import CONTRACTS
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import generate_temp_path

SETTLED_BY = "2024-03-20"


def acceptance_chances(
    contracts: DataFrame,
    model_dir: str,
    split_day: str = SPLIT_DAY,
    settled_by: str = SETTLED_BY,
) -> DataFrame:
    """Train on contracts issued before ``split_day`` and return predictions and actual outcomes for later ones.

    Only contracts that expired before ``settled_by`` are included, since the others may still be accepted.
    The model is a logistic regression that uses only features known at issue time.
    """
    settled = contracts.where(
        all_not_null("date_issued") & (F.col("date_expired") < start_of_day(settled_by))
    ).withColumns(
        {
            "accepted": all_not_null("date_accepted"),
            "open_days": seconds_between("date_issued", "date_expired") / 86_400,
        }
    )
    examples = with_features(
        settled,
        {
            **{
                name: F.col(name)
                for name in ("type", "availability", "for_corporation")
            },
            "is_assigned": F.col("assignee_id") != 0,
            **build_log_features(
                "open_days", "price", "reward", "collateral", "volume"
            ),
        },
    )
    is_train = F.col("date_issued") < start_of_day(split_day)
    train_df = examples.where(is_train).withColumn(
        "label", F.col("accepted").cast("double")
    )
    if is_training_set_empty(train_df):
        return examples.select(
            "contract_id", "accepted", F.lit(0.5).alias("probability")
        )
    estimator = LogisticRegression(
        family="binomial",
        regParam=0.003,
        maxIter=30,
        tol=1e-5,
        probabilityCol="chances",
    )
    model = fit_and_save(train_df, estimator, 1024, model_dir)

    probability = vector_to_array("chances")[1].alias("probability")
    predictions = model.transform(examples.where(~is_train)).select(
        "contract_id", "accepted", probability
    )
    report_metrics(evaluate_predictions(predictions), model_dir)
    return predictions


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return the contract count, ROC AUC (ranking quality) and Brier score of the predictions."""
    labelled = predictions.withColumn("label", F.col("accepted").cast("double"))
    auc = compute_roc_auc(labelled, "probability")
    squared_error = (F.col("probability") - F.col("label")) ** 2
    return labelled.agg(
        F.count("*").alias("contracts"),
        F.lit(auc).alias("auc"),
        F.avg(squared_error).alias("brier_score"),
    )


def predict_contract_acceptance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_day: str = SPLIT_DAY,
    settled_by: str = SETTLED_BY,
) -> DataFrame:
    """Train, save and evaluate the acceptance model on a dataset's stored contracts."""
    model_dir = out_dir or generate_temp_path(spark, "acceptance-model")
    return acceptance_chances(
        read_table(spark, data_dir, CONTRACTS), model_dir, split_day, settled_by
    )
