"""Rule-based detection of contracts that may be scams or disguised money transfers.

The score needs no labels. It combines named fraud signals with manually chosen weights to rank contracts
for review, and is not a probability. Once reviews are available, ``models.reviews`` estimates one.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.analytics.contracts import appraise_contracts
from tradeloom.functions.aggregates import coalesce_zero
from tradeloom.functions.clock import seconds_between
from tradeloom.functions.trades import has_two_parties
from tradeloom.operators.joins import lookup_join
from tradeloom.schemas import CONTRACTS, ITEMS, TRANSACTIONS
from tradeloom.sources.dataset import read_table

SUSPICION_THRESHOLD = 0.5

# Title words that pressure or lure a buyer, and characters that hide or reorder text.
_BAIT_WORDS_PATTERN = r"(?i)\b(bargain|cheap|discount|free|hurry|quick|rush|urgent)\b"
_HIDDEN_CHARACTERS_PATTERN = r"[\p{Cc}\p{Cf}]"


def signs() -> dict[str, tuple[float, Column]]:
    """Map each fraud signal's name to its weight (between 0 and 1) and condition."""
    is_courier = F.col("type") == "courier"
    ratio = F.col("price_ratio")
    reward = coalesce_zero("reward")
    collateral = coalesce_zero("collateral")
    total_paid = coalesce_zero("price") + F.col("asked_value")
    return {
        "overpriced": (0.6, ratio > 10),
        "dear": (0.2, (ratio > 2) & (ratio <= 10)),
        "given_away": (0.5, total_paid < 0.1 * F.col("offered_value")),
        "nothing_offered": (
            0.6,
            (F.col("unpriced_rows") == 0)
            & (F.col("offered_value") == 0)
            & (reward == 0),
        ),
        "collateral_trap": (0.5, is_courier & (collateral > 50 * reward)),
        "collateral_lost": (
            0.05,
            is_courier & (F.col("status") == "failed") & (collateral > 0),
        ),
        "overpaid_courier": (
            0.5,
            is_courier & (collateral > 0) & (reward > collateral),
        ),
        "unsecured_courier": (0.3, is_courier & (collateral == 0) & (reward > 0)),
        "taken_at_once": (0.2, seconds_between("date_issued", "date_accepted") < 60),
        "repeated_partners": (0.05, F.col("deals_between") >= 5),
        "luring_title": (0.1, F.col("title").rlike(_BAIT_WORDS_PATTERN)),
        "hidden_characters": (0.05, F.col("title").rlike(_HIDDEN_CHARACTERS_PATTERN)),
    }


def with_suspicion_score(
    contracts: DataFrame, items: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Add each contract's appraisal, its ``score`` from 0 to 1, and the triggered signals in ``signs``.

    Signals are combined as independent evidence (noisy-OR): ``score = 1 - product(1 - weight)``. One
    strong signal is enough to flag a contract, while weak signals only do so in combination with others.
    """
    partners = F.when(
        has_two_parties(), F.sort_array(F.array("issuer_id", "acceptor_id"))
    )
    with_partners = contracts.withColumn("partners", partners)
    deal_counts = (
        with_partners.where(has_two_parties())
        .groupBy("partners")
        .agg(F.count("*").alias("deals_between"))
    )
    appraisals = appraise_contracts(contracts, items, transactions).drop("price")

    score_complement = reduce(
        operator.mul,
        (
            F.when(condition, 1 - weight).otherwise(1.0)
            for weight, condition in signs().values()
        ),
    )
    triggered_signals = F.concat_ws(
        ",", *(F.when(condition, name) for name, (_, condition) in signs().items())
    )
    return (
        lookup_join(with_partners, deal_counts, ["partners"], "left")
        .join(appraisals, "contract_id", "left")
        .withColumns(
            {
                "deals_between": coalesce_zero("deals_between"),
                "signs": triggered_signals,
                "score": 1 - score_complement,
            }
        )
    )


def compute_suspicion_scores(
    contracts: DataFrame, items: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each contract's ``score``, its triggered signals in ``signs``, and whether it is ``flagged``."""
    return (
        with_suspicion_score(contracts, items, transactions)
        .select(
            "contract_id",
            "issuer_id",
            "acceptor_id",
            "type",
            "price_ratio",
            "deals_between",
            "signs",
            "score",
        )
        .withColumn("flagged", F.col("score") >= SUSPICION_THRESHOLD)
    )


def flag_suspicious_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a dataset's contracts by their terms, titles, items, market prices and partners."""
    return compute_suspicion_scores(
        *(
            read_table(spark, data_dir, table)
            for table in (CONTRACTS, ITEMS, TRANSACTIONS)
        )
    )
