"""Item name dimension and coverage metrics derived from name lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.delivery import FeedBatch
from tradeloom.feeds.names import parse_name_entries, with_poll_names
from tradeloom.feeds.records import is_valid
from tradeloom.feeds.responses import Responses, without_copies
from tradeloom.functions.aggregates import total
from tradeloom.schemas import NAME_RESPONSES, POLL_KEY, TRANSACTION_RECORD
from tradeloom.sources.dataset import read_responses, read_table


def get_latest_names(name_responses: DataFrame) -> DataFrame:
    """Return each item type's latest name across all lookups. ``distinct_names`` above 1 indicates a rename."""
    name_stats = (
        parse_name_entries(without_copies(name_responses))
        .groupBy("type_id", "type_name")
        .agg(
            F.max(F.struct(*POLL_KEY, "response_id", "pos")).alias("latest"),
            F.count("*").alias("entries"),
            F.min("cycle").alias("first_cycle"),
        )
    )
    return name_stats.groupBy("type_id").agg(
        F.max_by("type_name", "latest").alias("type_name"),
        F.sum("entries").alias("entries"),
        F.count("type_name").alias("distinct_names"),
        F.min("first_cycle").alias("first_cycle"),
        F.max("latest.cycle").alias("last_cycle"),
    )


def name_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item name dimension from a dataset's recorded lookups."""
    return get_latest_names(read_table(spark, data_dir, NAME_RESPONSES))


def compute_name_coverage(responses: Responses) -> DataFrame:
    """Count the resolved item types and the unnamed records in each poll's transactions."""
    type_counts = (
        FeedBatch(responses)
        .transactions.groupBy(*POLL_KEY, "type_id")
        .agg(F.count_if(is_valid()).alias("records"))
    )
    requested = F.count("type_id")
    resolved = F.count_if("resolved")
    return (
        with_poll_names(type_counts, responses.name_responses, TRANSACTION_RECORD.feed)
        .groupBy(*POLL_KEY)
        .agg(
            requested.alias("requested"),
            resolved.alias("resolved"),
            F.try_divide(resolved, requested).alias("coverage"),
            total("records", where=~F.col("resolved")).alias("unnamed_records"),
        )
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the name coverage of each poll in a dataset."""
    return compute_name_coverage(read_responses(spark, data_dir))
