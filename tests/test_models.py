"""Test the models on held-out data and on rows with missing features."""

import json
import os
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.compare import assert_same_rows, to_sorted_rows
from tradeloom.functions.clock import start_of_day
from tradeloom.models.acceptance import acceptance_chances
from tradeloom.models.forecast import compute_price_forecasts
from tradeloom.models.reviews import predict_fraud_probabilities, get_latest_verdicts
from tradeloom.models.rewards import suggested_rewards
from tradeloom.models.segments import SEGMENT_PROFILES, segment_traders, cluster_traders
from tradeloom.models.suspicion import compute_suspicion_scores, with_suspicion_score
from tradeloom.schemas import CONTRACT_REVIEWS, CONTRACTS, ITEMS, TRANSACTIONS
from tradeloom.sources.dataset import read_table


def read_quality_metrics(model_dir):
    return json.loads(
        "".join(path.read_text() for path in (model_dir / "quality").glob("*.json"))
    )


def mean_abs_log_error(predicted, actual):
    return np.abs(np.log(predicted / actual)).mean()


def test_acceptance_model_meets_auc_threshold_without_label_leakage(
    spark, data_dir, tmp_path
):
    contracts = read_table(spark, data_dir, CONTRACTS)
    scored = acceptance_chances(contracts, str(tmp_path))
    predictions = scored.toPandas()
    pairwise_diffs = np.subtract.outer(
        *(
            predictions.probability[predictions.accepted == label].to_numpy()
            for label in (True, False)
        )
    )
    auc = (np.sign(pairwise_diffs).mean() + 1) / 2
    assert auc >= 0.68
    assert read_quality_metrics(tmp_path)["auc"] == pytest.approx(auc, abs=0.002)

    is_train = F.col("date_issued") < start_of_day("2024-02-01")
    masked = contracts.withColumn(
        "date_accepted", F.when(is_train, F.col("date_accepted"))
    )
    assert_same_rows(
        acceptance_chances(masked, str(tmp_path)).drop("accepted"),
        scored.drop("accepted"),
    )


def test_reward_model_beats_geometric_mean_without_label_leakage(
    spark, data_dir, tmp_path
):
    contracts = read_table(spark, data_dir, CONTRACTS)
    scored = suggested_rewards(contracts, str(tmp_path))
    rewards = scored.toPandas()
    metrics = read_quality_metrics(tmp_path)
    assert metrics["mean_log_error"] == pytest.approx(
        mean_abs_log_error(rewards.predicted_reward, rewards.reward)
    )
    assert metrics["mean_log_error"] <= 0.8 * metrics["baseline_mean_log_error"]

    factor = F.when(F.col("date_issued") >= start_of_day("2024-02-01"), 1000).otherwise(
        1
    )
    rescored = suggested_rewards(
        contracts.withColumn("reward", F.col("reward") * factor), str(tmp_path)
    )
    assert_same_rows(rescored.drop("reward"), scored.drop("reward"))


def test_models_learn_synthetic_patterns_despite_invalid_values(spark, tmp_path):
    rows = [
        {
            "contract_id": key,
            "type": "courier",
            "date_issued": datetime(2024, 1, 1) + timedelta(key % 41),
            "date_expired": datetime(2024, 3, 1),
            "availability": "personal" if key % 2 else "public",
            "date_accepted": datetime(2024, 2, 20) if key % 2 else None,
            "volume": float(key + 1),
            "reward": 100 * (key + 1) ** 0.5,
            "collateral": [None, 0.0, -1.0][key % 3],
            "start_location_id": key,
        }
        for key in range(200)
    ]
    contracts = make_df(spark, CONTRACTS.schema, [*rows, {"contract_id": -1}])
    predictions = to_sorted_rows(acceptance_chances(contracts, str(tmp_path)))
    assert len(predictions) == 45 and all(
        (probability > 0.5) == accepted for _, accepted, probability in predictions
    )
    rewards = to_sorted_rows(suggested_rewards(contracts, str(tmp_path)))
    assert [row[2] for row in rewards] == pytest.approx(
        [row[1] for row in rewards], rel=0.02
    )


def test_reward_model_learns_premium_for_least_frequent_location(spark, tmp_path):
    location_ids = [
        location_id
        for location_id in range(200)
        for _ in range(40 if location_id == 0 else 50)
    ]
    samples = [(location_id, datetime(2024, 1, 1)) for location_id in location_ids] + [
        (location_id, datetime(2024, 3, 1)) for location_id in (0, 1)
    ]
    rows = [
        {
            "contract_id": key,
            "type": "courier",
            "start_location_id": location_id,
            "date_issued": day,
        }
        | {"reward": 300.0 if location_id == 0 else 100.0}
        for key, (location_id, day) in enumerate(samples)
    ]
    premium_row, standard_row = to_sorted_rows(
        suggested_rewards(make_df(spark, CONTRACTS.schema, rows), str(tmp_path))
    )
    assert premium_row[2] > 230 and standard_row[2] == pytest.approx(100, rel=0.01)


@pytest.mark.parametrize("history", [0, 1], ids=["no history", "one example"])
def test_scores_contracts_with_missing_features(spark, tmp_path, history):
    base_row = {"type": "courier", "reward": 5.0, "date_expired": datetime(2024, 2, 1)}
    rows = [
        {**base_row, "contract_id": 1, "date_issued": datetime(2024, 2, 1)},
        {
            **base_row,
            "contract_id": 2,
            "date_issued": datetime(2024, 2, 9),
            "volume": 0.0,
            "collateral": 1e300,
        },
        *[{**base_row, "contract_id": 3, "date_issued": datetime(2024, 1, 1)}]
        * history,
    ]
    contracts = make_df(spark, CONTRACTS.schema, rows)
    assert [
        0 <= row[2] <= 1
        for row in to_sorted_rows(acceptance_chances(contracts, str(tmp_path)))
    ] == [True, True]
    assert [
        0 < row[2] < 10
        for row in to_sorted_rows(suggested_rewards(contracts, str(tmp_path)))
    ] == [True, True]


def test_saves_model_when_holdout_is_empty(spark, tmp_path):
    train_row = {
        "type": "courier",
        "reward": 5.0,
        "date_issued": datetime(2024, 1, 1),
        "date_expired": datetime(2024, 1, 9),
    }
    contracts = make_df(spark, CONTRACTS.schema, [{**train_row, "contract_id": 1}])
    for predict in (acceptance_chances, suggested_rewards):
        assert predict(contracts, str(tmp_path)).isEmpty()
        assert read_quality_metrics(tmp_path)["contracts"] == 0


def test_forecasts_beat_median_baseline_without_lookahead(spark, data_dir):
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    forecasts = compute_price_forecasts(transactions)
    labeled = forecasts.dropna().toPandas()
    baseline_error = mean_abs_log_error(labeled.baseline_price, labeled.actual_price)
    assert (
        mean_abs_log_error(labeled.forecast_price, labeled.actual_price)
        <= 0.9 * baseline_error
    )

    without_holdout = compute_price_forecasts(
        transactions.where(F.col("date") < start_of_day("2024-03-13"))
    )
    assert_same_rows(
        without_holdout.drop("actual_price"), forecasts.drop("actual_price")
    )


def test_forecast_is_robust_to_outliers_and_stale_history(spark):
    trades = [
        (1, datetime(2024, 3, 12) - timedelta(day), 10.0 if day else 1000.0)
        for day in range(30)
    ]
    trades += [(2, datetime(1970, 1, 1), 3.0)] * 30 + [
        (3, datetime(2024, 3, 1), 3.0)
    ] * 29
    rows = [(key, *trade) for key, trade in enumerate(trades)]
    transactions = make_df(
        spark,
        "transaction_id bigint, type_id bigint, date timestamp_ntz, unit_price double",
        rows,
    )
    forecasts = compute_price_forecasts(transactions).select(
        "type_id", "forecast_price"
    )
    assert dict(to_sorted_rows(forecasts)) == pytest.approx({1: 10, 2: 3})


def test_segmentation_has_low_within_cluster_variance_and_writes_profiles(
    spark, data_dir, warehouse
):
    traders = segment_traders(spark, data_dir, warehouse.root).toPandas()
    features = np.log1p(traders[["trades", "turnover", "types"]]).assign(
        buy_share=traders.buy_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    segments = features.groupby(traders.segment)
    assert ((features - segments.transform("mean")) ** 2).to_numpy().sum() <= 0.4 * (
        features**2
    ).to_numpy().sum()

    profiles = warehouse.read(SEGMENT_PROFILES).orderBy("segment").toPandas()
    assert list(profiles.segment) == [0, 1, 2, 3, 4]
    assert list(profiles.characters) == list(segments.size())
    assert profiles[features.columns].to_numpy() == pytest.approx(
        segments.mean().to_numpy()
    )


def test_clustering_recovers_five_synthetic_trader_groups(spark):
    profiles = [
        (1, 1.0, True),
        (1, 1e9, True),
        (1, 1.0, None),
        (40, 1.0, False),
        (40, 1e9, True),
    ]
    rows = [
        {
            "character_id": 10 * group_id + n,
            "type_id": type_id,
            "unit_price": price,
            "quantity": n,
            "is_buy_order": is_buy,
        }
        for group_id, (trade_count, price, is_buy) in enumerate(profiles)
        for n in range(5)
        for type_id in range(trade_count)
    ]
    traders = cluster_traders(
        make_df(spark, TRANSACTIONS.schema, [*rows, {"unit_price": 1.0, "quantity": 1}])
    )
    segment_counts = to_sorted_rows(
        traders.groupBy("segment", F.floor(F.col("character_id") / 10)).count()
    )
    assert [(segment, count) for segment, _, count in segment_counts] == [
        (segment, 4) for segment in range(5)
    ]


def test_identical_traders_share_a_segment(spark):
    rows = [
        {"transaction_id": key, "character_id": key, "unit_price": 0.1, "quantity": 3}
        for key in range(7)
    ]
    segments = cluster_traders(make_df(spark, TRANSACTIONS.schema, rows), restarts=1)
    assert to_sorted_rows(segments.groupBy("segment").count()) == [(0, 7)]


def test_latest_verdicts_ignore_undecided_reviews(spark):
    verdicts = [
        (1, "scam"),
        (1, "fair"),
        (2, "fair"),
        (2, "transfer"),
        (2, "unsure"),
        (2, None),
        (3, "unsure"),
    ]
    rows = [
        (review_id, contract_id, None, verdict)
        for review_id, (contract_id, verdict) in enumerate(verdicts)
    ]
    assert to_sorted_rows(
        get_latest_verdicts(make_df(spark, CONTRACT_REVIEWS.schema, rows))
    ) == [(1, False), (2, True)]


def test_fraud_model_beats_rule_based_score_on_auc(spark, data_dir, tmp_path):
    # The default dataset has under 200 held-out reviews, too few to compare the two rankings.
    large_data_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    scored = with_suspicion_score(
        *(
            read_table(spark, large_data_dir, table)
            for table in (CONTRACTS, ITEMS, TRANSACTIONS)
        )
    )
    reviews = read_table(spark, large_data_dir, CONTRACT_REVIEWS)
    train_df = scored.where(F.col("date_issued") < start_of_day("2024-02-01"))
    predictions = predict_fraud_probabilities(
        scored, reviews.join(train_df, "contract_id", "left_semi"), str(tmp_path)
    )
    assert predictions.count() == scored.count()

    holdout = (
        predictions.where("held_out")
        .drop("foul")
        .join(get_latest_verdicts(reviews), "contract_id")
        .toPandas()
    )
    model_auc, rule_based_auc = (
        (
            np.sign(
                np.subtract.outer(
                    scores[holdout.foul].to_numpy(), scores[~holdout.foul].to_numpy()
                )
            ).mean()
            + 1
        )
        / 2
        for scores in (holdout.probability, holdout.score)
    )
    assert model_auc > max(rule_based_auc, 0.7)


def test_flags_synthetic_scams_but_not_legitimate_contracts(spark):
    issued_at = datetime(2024, 3, 1)
    sale, courier = (
        {"type": contract_type, "date_issued": issued_at}
        for contract_type in ("item_exchange", "courier")
    )
    counterparties = {"issuer_id": 1, "acceptor_id": 2}
    contracts = [
        {**sale, "price": 100.0, "title": "Cheap ore"},
        {**sale, "price": 10_000.0},
        {
            **sale,
            **counterparties,
            "price": 1.0,
            "date_accepted": issued_at + timedelta(seconds=5),
        },
        {**courier, "reward": 1.0, "collateral": 1000.0, "status": "failed"},
        {},
        *[
            {
                **courier,
                "issuer_id": 2,
                "acceptor_id": 1,
                "reward": 5.0,
                "collateral": 100.0,
            }
        ]
        * 4,
    ]
    item = {"type_id": 7, "quantity": 10, "is_included": True}
    scores = compute_suspicion_scores(
        make_df(
            spark,
            CONTRACTS.schema,
            [{**row, "contract_id": key} for key, row in enumerate(contracts)],
        ),
        make_df(
            spark,
            ITEMS.schema,
            [{**item, "record_id": key, "contract_id": key} for key in range(3)],
        ),
        make_df(
            spark,
            TRANSACTIONS.schema,
            [
                {
                    "transaction_id": 1,
                    "type_id": 7,
                    "date": issued_at,
                    "unit_price": 10.0,
                }
            ],
        ),
    )
    assert to_sorted_rows(scores.select("contract_id", "flagged", "signs"))[:6] == [
        (0, False, "luring_title"),
        (1, True, "overpriced"),
        (2, True, "given_away,taken_at_once,repeated_partners"),
        (3, True, "collateral_trap,collateral_lost"),
        (4, False, ""),
        (5, False, "repeated_partners"),
    ]
