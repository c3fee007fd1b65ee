"""Classification and profiling of raw responses, whether or not a scan used them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.responses import Responses, without_copies
from tradeloom.functions.aggregates import coalesce_zero
from tradeloom.functions.bodies import parse_raw_records, record_count, wait_seconds
from tradeloom.operators.joins import lookup_join
from tradeloom.schemas import NOT_FOUND, OK, RATE_LIMITED
from tradeloom.sources.dataset import read_responses
from tradeloom.workspace import checkpoint


def assign_response_actions(responses: Responses) -> DataFrame:
    """Determine the poller's action for each response.

    Names are optional, so a failed lookup is skipped. A rejected item request only affects that
    contract's items. Any other response that is neither data nor a rate limit is a failure.
    """
    feed = F.col("feed")
    status = F.col("status")
    records = F.col("records")
    action = (
        F.when(records > 0, "data")
        .when(records == 0, "empty")
        .when(feed == "names", "skip")
        .when(status == RATE_LIMITED, "retry")
        .when((feed == "items") & (status == NOT_FOUND), "empty")
        .when((feed == "items") & (status != OK), "empty_with_warning")
        .otherwise("fail")
    )
    delay = F.when(feed == "names", 0).otherwise(wait_seconds())
    return (
        responses.stacked()
        .select(
            "feed",
            "response_id",
            "status",
            record_count().alias("records"),
            delay.alias("wait_seconds"),
        )
        .distinct()
        .select(
            "feed",
            "response_id",
            "status",
            action.alias("action"),
            "records",
            "wait_seconds",
        )
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each response in a dataset with its required action, to audit the service and the poller."""
    return assign_response_actions(read_responses(spark, data_dir))


def profile_fields(responses: Responses) -> DataFrame:
    """Count absent, null and non-null values per feed and cycle, for every field ever seen in that feed."""
    # Add a null-key sentinel entry to each record, so one pass counts both records and fields.
    record_sentinel = F.struct(
        F.lit(None).cast("string").alias("key"),
        F.lit(None).cast("string").alias("value"),
    )
    counts = checkpoint(
        without_copies(responses.stacked(), ["response_id", "feed"])
        .select("feed", "cycle", F.explode(parse_raw_records()).alias("raw"))
        .select(
            "feed",
            "cycle",
            F.inline(F.concat(F.map_entries("raw"), F.array(record_sentinel))),
        )
        .groupBy("feed", "cycle", F.col("key").alias("field"))
        .agg(F.count("*").alias("present"), F.count("value").alias("set_count"))
    )
    cycle_totals = (
        counts.where(F.col("field").isNull())
        .groupBy("feed")
        .agg(
            F.collect_list(F.struct("cycle", F.col("present").alias("records"))).alias(
                "cycles"
            )
        )
    )
    fields = counts.dropna(subset="field").select("feed", "field").distinct()
    present_count = coalesce_zero("present")
    set_count = coalesce_zero("set_count")
    return (
        lookup_join(fields, cycle_totals, ["feed"])
        .select("feed", "field", F.inline("cycles"))
        .join(counts, ["feed", "cycle", "field"], "left")
        .select(
            "feed",
            "cycle",
            "field",
            "records",
            (F.col("records") - present_count).alias("absent_count"),
            (present_count - set_count).alias("null_count"),
            set_count.alias("set_count"),
        )
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a dataset's record fields to detect schema drift: added, dropped or renamed fields."""
    return profile_fields(read_responses(spark, data_dir))
