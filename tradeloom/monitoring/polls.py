"""Poll outcomes and failure streaks, showing whether each account's feeds were read completely."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeloom.feeds import scans
from tradeloom.feeds.delivery import FeedBatch
from tradeloom.feeds.responses import Responses
from tradeloom.functions.aggregates import coalesce_zero
from tradeloom.operators.joins import lookup_join
from tradeloom.schemas import POLL_KEY
from tradeloom.session import run_concurrently
from tradeloom.sources.dataset import read_responses
from tradeloom.workspace import checkpoint


def compute_poll_outcomes(responses: Responses) -> DataFrame:
    """Return the outcome per account and cycle, with the failed page or the page and record counts."""
    transaction_pages, contract_pages = run_concurrently(
        responses.spark,
        lambda: checkpoint(
            scans.classify_transaction_pages(responses.transaction_pages)
        ),
        lambda: checkpoint(scans.classify_contract_pages(responses.contract_pages)),
    )
    transaction_scans = scans.transaction_scans(transaction_pages, responses.accounts)
    contract_scans = scans.contract_scans(contract_pages, transaction_scans)

    transaction_scan = F.col("transaction_scan")
    contract_scan = F.col("contract_scan")
    outcome = (
        F.when(transaction_scan.isNull(), "not_polled")
        .when(
            transaction_scan["verdict"] != scans.COMPLETE,
            F.concat(F.lit("transactions_"), transaction_scan["verdict"]),
        )
        .when(contract_scan["verdict"] != scans.COMPLETE, "contracts_failed")
        .otherwise("ok")
    )
    return (
        _build_expected_polls(responses)
        .join(
            _summarise_scans(transaction_scans, transaction_pages, "transaction_scan"),
            list(POLL_KEY),
            "left",
        )
        .join(
            _summarise_scans(contract_scans, contract_pages, "contract_scan"),
            list(POLL_KEY),
            "left",
        )
        .select(
            *POLL_KEY,
            "character_id",
            outcome.alias("outcome"),
            F.coalesce(
                transaction_scan["failed_page"], contract_scan["failed_page"]
            ).alias("failed_page"),
            coalesce_zero(transaction_scan["pages"]).alias("transaction_page_count"),
            coalesce_zero(transaction_scan["records"]).alias("transactions"),
            coalesce_zero(contract_scan["pages"]).alias("contract_page_count"),
            coalesce_zero(contract_scan["records"]).alias("contracts"),
        )
    )


def poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a dataset's poll outcomes by account and cycle, to locate missing data and failed pages."""
    return compute_poll_outcomes(read_responses(spark, data_dir))


def find_failure_streaks(responses: Responses) -> DataFrame:
    """Find each account's consecutive cycles without a fully successful poll. Missing polls count as failures."""
    successful_polls = FeedBatch(responses).contract_scans.where(scans.is_complete())
    # Gaps and islands: a cycle's index minus its rank among the account's failures is constant within a streak.
    streak_id = F.col("turn") - F.row_number().over(
        Window.partitionBy("account_ord").orderBy("turn")
    )
    return (
        _build_expected_polls(responses)
        .join(successful_polls, list(POLL_KEY), "left_anti")
        .withColumn("run", streak_id)
        .groupBy("account_ord", "character_id", "run")
        .agg(
            F.min("cycle").alias("first_cycle"),
            F.max("cycle").alias("last_cycle"),
            F.count("*").cast("int").alias("cycles"),
            F.bool_or("is_latest").alias("ongoing"),
        )
        .drop("run")
    )


def account_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a dataset's failure streaks. An account with a long, ongoing streak needs to reauthenticate."""
    return find_failure_streaks(read_responses(spark, data_dir))


def _build_expected_polls(responses: Responses) -> DataFrame:
    """Build one row per account and cycle, with the cycle's index (``turn``) and an ``is_latest`` flag."""
    cycles = responses.cycles()
    exploded_cycles = F.posexplode(F.lit(cycles).cast("array<int>")).alias(
        "turn", "cycle"
    )
    return responses.accounts.select("*", exploded_cycles).withColumn(
        "is_latest", F.col("turn") == len(cycles) - 1
    )


def _summarise_scans(
    feed_scans: DataFrame, pages: DataFrame, output_col: str
) -> DataFrame:
    """Summarise each scan as a struct with its verdict and either the failed page or page and record counts."""
    scan_counts = (
        lookup_join(
            pages.select(*POLL_KEY, "page_no", "records"),
            feed_scans.where(scans.is_complete()),
            POLL_KEY,
        )
        .where(F.col("page_no") <= F.col("last_page"))
        .groupBy(*POLL_KEY)
        .agg(F.count("*").alias("pages"), F.sum("records").alias("records"))
    )
    failed_page = F.when(~scans.is_complete(), F.col("last_page")).alias("failed_page")
    scan_summary = F.struct("verdict", failed_page, "pages", "records").alias(
        output_col
    )
    return feed_scans.join(scan_counts, list(POLL_KEY), "left").select(
        *POLL_KEY, scan_summary
    )
