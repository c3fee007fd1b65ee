"""Train a classifier on manual reviews to detect contracts that are scams or disguised transfers."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.clock import seconds_between, start_of_day
from tradeloom.models.suspicion import signs, with_suspicion_score
from tradeloom.models.training import (
    SPLIT_DAY,
    compute_roc_auc,
    fit_and_save,
    is_training_set_empty,
    report_metrics,
    with_features,
)
from tradeloom.schemas import CONTRACT_REVIEWS, CONTRACTS, ITEMS, TRANSACTIONS
from tradeloom.sources.dataset import read_table
from tradeloom.workspace import checkpoint, generate_temp_path

_FRAUD_VERDICTS = ("scam", "transfer")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each contract's latest verdict as the fraud flag ``foul``, ignoring undecided and null verdicts."""
    decided_reviews = reviews.where(F.col("verdict").isin("fair", *_FRAUD_VERDICTS))
    is_fraud = F.col("verdict").isin(*_FRAUD_VERDICTS)
    return decided_reviews.groupBy("contract_id").agg(
        F.max_by(is_fraud, "review_id").alias("foul")
    )


def predict_fraud_probabilities(
    scored_contracts: DataFrame,
    reviews: DataFrame,
    model_dir: str,
    split_day: str = SPLIT_DAY,
) -> DataFrame:
    """Predict the ``probability`` of a fraud verdict for each contract returned by ``with_suspicion_score``.

    A logistic regression is trained on all reviewed contracts issued before ``split_day``. Later or undated
    contracts are ``held_out``, and their reviews are used only to compare the model with the rule-based
    ``score``. ``foul`` is null without a decided review. Suspicious contracts are reviewed more often
    (selection bias), so the probability ranks unreviewed contracts well but overestimates their fraud rate.
    """
    is_held_out = F.coalesce(
        F.col("date_issued") >= start_of_day(split_day), F.lit(True)
    )
    with_verdicts = scored_contracts.join(
        get_latest_verdicts(reviews), "contract_id", "left"
    )
    labelled = with_verdicts.withColumns(
        {"held_out": is_held_out, "label": F.col("foul").cast("double")}
    )
    examples = checkpoint(with_features(labelled, _build_features()))
    train_df = examples.where("NOT held_out AND foul IS NOT NULL")
    columns = ("contract_id", "held_out", "foul", "signs", "score")
    if is_training_set_empty(train_df):
        return examples.select(*columns, F.lit(0.5).alias("probability"))
    estimator = LogisticRegression(
        family="binomial", regParam=0.002, maxIter=30, tol=1e-5, standardization=False
    )
    model = fit_and_save(train_df, estimator, 4096, model_dir)
    predictions = model.transform(examples).withColumn(
        "probability", vector_to_array("probability")[1]
    )

    test_predictions = predictions.where("held_out AND foul IS NOT NULL")
    auc_columns = (
        F.lit(compute_roc_auc(test_predictions, name)).alias(f"auc_of_{name}")
        for name in ("probability", "score")
    )
    report_metrics(
        test_predictions.agg(F.count("*").alias("contracts"), *auc_columns), model_dir
    )
    return predictions.select(*columns, "probability")


def _build_features() -> dict[str, Column]:
    """Build features from the fraud signals, plus terms and log-bucketed amounts crossed with the contract type."""
    amounts = {
        **{name: F.col(name) for name in ("price", "price_ratio", "deals_between")},
        "cover": F.try_divide("collateral", "reward"),
        "seconds_open": seconds_between("date_issued", "date_accepted"),
    }
    categorical_features = {
        **{name: F.col(name) for name in ("status", "availability")},
        "is_assigned": F.col("assignee_id") != 0,
        **{name: F.round(F.log(3.0, amount)) for name, amount in amounts.items()},
    }
    crossed_features = {
        name: F.concat_ws(":", F.lower("type"), F.lower(feature.cast("string")))
        for name, feature in categorical_features.items()
    }
    return crossed_features | {
        name: condition.cast("double") for name, (_, condition) in signs().items()
    }


def predict_review_verdicts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_day: str = SPLIT_DAY,
) -> DataFrame:
    """Train and save a model on a dataset's reviews, and predict how likely each contract is a scam or a transfer."""
    scored_contracts = with_suspicion_score(
        *(
            read_table(spark, data_dir, table)
            for table in (CONTRACTS, ITEMS, TRANSACTIONS)
        )
    )
    model_dir = out_dir or generate_temp_path(spark, "review-model")
    return predict_fraud_probabilities(
        scored_contracts,
        read_table(spark, data_dir, CONTRACT_REVIEWS),
        model_dir,
        split_day,
    )
