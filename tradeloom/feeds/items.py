"""Detect new contracts and match their item requests to responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.feeds.records import is_valid
from tradeloom.feeds.responses import get_final_responses
from tradeloom.feeds.scans import COMPLETE, FAILED
from tradeloom.functions.bodies import record_count
from tradeloom.functions.trades import is_item_contract
from tradeloom.operators.joins import union_by_name
from tradeloom.schemas import ARRIVAL_ORDER, FORBIDDEN, NOT_FOUND, POLL_KEY


def listings(contracts: DataFrame) -> DataFrame:
    """Select only the columns needed to detect new contracts, for jobs that materialise them."""
    return contracts.select(
        *ARRIVAL_ORDER, "character_id", "contract_id", "type", "fault"
    )


def summarise_contract_listings(
    contracts: DataFrame, stored_contracts: DataFrame
) -> DataFrame:
    """Aggregate valid and invalid contract records to one row per cycle and contract.

    ``listings`` is the record count and ``has_valid`` is true if any record is valid. A contract is
    ``known`` if it is in ``stored_contracts`` (the table before these cycles) or had a valid record
    in an earlier cycle. ``offer`` describes the cycle's first record with an item contract type.
    """
    offer = F.struct(
        "account_ord",
        "page_no",
        "pos",
        "character_id",
        "type",
        is_valid().alias("is_valid"),
    )
    summaries = (
        contracts.dropna(subset="contract_id")
        .groupBy("contract_id", "cycle")
        .agg(
            F.count("*").alias("listings"),
            F.bool_or(is_valid()).alias("has_valid"),
            F.min(F.when(is_item_contract(), offer)).alias("offer"),
        )
    )
    # Each window partition has at most one row per cycle.
    first_valid_cycle = F.min(F.when(F.col("has_valid"), F.col("cycle"))).over(
        Window.partitionBy("contract_id")
    )
    is_known = F.coalesce("known", first_valid_cycle < F.col("cycle"), F.lit(False))
    stored_ids = stored_contracts.select("contract_id", F.lit(True).alias("known"))
    return summaries.join(stored_ids, "contract_id", "left").withColumn(
        "known", is_known
    )


def build_item_requests(
    contracts: DataFrame, stored_contracts: DataFrame, retries: DataFrame | None = None
) -> DataFrame:
    """Build one request per cycle and new item contract, assigned to the poll that listed it first.

    ``contract_page`` and ``contract_pos`` locate that listing and define the poll's request order. A
    ``contract_id`` listed in ``retries`` is treated as new for that ``cycle``, even if it is already stored.
    """
    summaries = summarise_contract_listings(contracts, stored_contracts)
    needs_request = ~F.col("known")
    if retries is not None:
        summaries = summaries.join(
            retries.withColumn("is_retry", F.lit(True)),
            ["contract_id", "cycle"],
            "left",
        )
        needs_request |= F.col("is_retry")
    return (
        summaries.where(needs_request & F.col("offer").isNotNull())
        .select("cycle", "contract_id", "offer.*")
        .withColumnsRenamed({"page_no": "contract_page", "pos": "contract_pos"})
    )


def find_pending_item_requests(
    item_responses: DataFrame, retries: DataFrame | None
) -> DataFrame:
    """Return each ``contract_id`` requested or due for a retry that received neither its items nor a 403 or 404."""
    is_resolved = record_count().isNotNull() | F.col("status").isin(
        FORBIDDEN, NOT_FOUND
    )
    candidate_ids = union_by_name(
        df.select("contract_id") for df in (item_responses, retries) if df is not None
    )
    return candidate_ids.subtract(
        item_responses.where(is_resolved).select("contract_id")
    )


def get_final_item_responses(item_responses: DataFrame) -> DataFrame:
    """Return the final response to each recorded item request."""
    return get_final_responses(
        item_responses.select(
            *POLL_KEY, "contract_id", "response_id", "status", "body"
        ),
        "contract_id",
    )


def with_item_responses(requests: DataFrame, item_responses: DataFrame) -> DataFrame:
    """Left join each request to its final response and add a ``verdict``.

    A request without a valid response fails, except on a 404, which only means that there are no items.
    """
    item_requests = requests.select(
        *POLL_KEY, "contract_id", "character_id", "contract_page", "contract_pos"
    )
    succeeded = record_count().isNotNull() | (F.col("status") == NOT_FOUND)
    joined = item_requests.join(
        get_final_item_responses(item_responses), [*POLL_KEY, "contract_id"], "left"
    )
    return joined.withColumn("verdict", F.when(succeeded, COMPLETE).otherwise(FAILED))
