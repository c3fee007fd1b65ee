"""Monitor API access problems: failed or expired sign-ins, and rate limits that pause all traffic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.responses import Responses, without_copies
from tradeloom.feeds.sign_ins import sign_ins
from tradeloom.functions.aggregates import total
from tradeloom.functions.bodies import wait_seconds
from tradeloom.operators.joins import lookup_join, union_by_name
from tradeloom.operators.ordered import with_running_total
from tradeloom.schemas import (
    BAD_REQUEST,
    POLL_KEY,
    RATE_LIMITED,
    SERVER_ERROR,
    SIGN_IN_RESPONSES,
    TOO_MANY_REQUESTS,
)
from tradeloom.sources.dataset import read_responses
from tradeloom.workspace import checkpoint


def build_sign_in_report(responses: Responses) -> DataFrame:
    """Report the sign-in outcome and the counts of repeat sign-ins and post-expiry responses per account and cycle."""
    attempts = responses.table(SIGN_IN_RESPONSES)
    status = F.col("status")
    outcome = (
        F.when(status.isNull(), "network_error")
        .when(status.isin(RATE_LIMITED, TOO_MANY_REQUESTS), "rate_limited")
        .when(status >= SERVER_ERROR, "outage")
        .when(status >= BAD_REQUEST, "refused")
        .when(F.col("has_token"), "granted")
        .otherwise("no_token")
    )
    expires_at = F.when(
        outcome == "granted", _received_at_plus_seconds(F.col("expires_in"))
    )
    first_sign_ins = sign_ins(attempts).select(
        *POLL_KEY,
        outcome.alias("outcome"),
        status,
        "error",
        expires_at.alias("expires_at")
    )
    repeat_counts = attempts.groupBy(*POLL_KEY).agg(
        (F.count_distinct("response_id") - 1).alias("extra_sign_ins")
    )
    post_expiry_counts = (
        lookup_join(
            _get_response_metadata(responses).where(F.col("feed") != "names"),
            first_sign_ins.select(*POLL_KEY, "expires_at"),
            POLL_KEY,
        )
        .where(F.col("received_at") >= F.col("expires_at"))
        .groupBy(*POLL_KEY)
        .agg(F.count("*").alias("responses_after_expiry"))
    )
    # There is roughly one cycle per day, so the list is small enough to collect to the driver.
    cycles = F.lit(
        [cycle for (cycle,) in attempts.select("cycle").distinct().collect()]
    ).cast("array<int>")
    report = responses.accounts.withColumn("cycle", F.explode(cycles))
    for details in (first_sign_ins, repeat_counts, post_expiry_counts):
        report = report.join(details, list(POLL_KEY), "left")
    return report.fillna(
        {"outcome": "no_response", "extra_sign_ins": 0, "responses_after_expiry": 0}
    ).select(
        *POLL_KEY,
        "character_id",
        "outcome",
        "status",
        "error",
        "extra_sign_ins",
        "expires_at",
        "responses_after_expiry"
    )


def sign_in_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a dataset's sign-ins per account and cycle, distinguishing revoked access from outages."""
    return build_sign_in_report(read_responses(spark, data_dir))


def merge_rate_limit_intervals(responses: Responses) -> DataFrame:
    """Merge overlapping or adjacent rate-limit wait intervals and count the responses received during each.

    A sweep-line algorithm counts the active waits, which avoids range joins between waits or against
    responses. Rate-limited name requests are not retried and do not start a pause.
    """
    is_wait = (F.col("feed") != "names") & (wait_seconds() > 0)
    traffic = checkpoint(
        _get_response_metadata(responses).withColumn(
            "until", F.when(is_wait, _received_at_plus_seconds(wait_seconds()))
        )
    )
    waits = traffic.where(F.col("until").isNotNull())
    events = [
        traffic.selectExpr(
            "received_at AS time", "int(until IS NOT NULL) AS change", "1 AS responses"
        ),
        waits.selectExpr("until AS time", "-1 AS change"),
    ]
    events_by_time = (
        union_by_name(events)
        .groupBy("time")
        .agg(*(total(name).alias(name) for name in ("change", "responses")))
    )
    was_paused = F.col("open") > F.col("change")
    is_paused = F.col("open") > 0
    pause_events = with_running_total(
        checkpoint(events_by_time), [], ["time"], "change", "open"
    ).where(was_paused | is_paused)
    with_start_flags = checkpoint(
        pause_events.withColumn("opens", (~was_paused).cast("int"))
    )
    with_pause_ids = checkpoint(
        with_running_total(with_start_flags, [], ["time"], "opens", "pause")
    )

    intervals = with_pause_ids.groupBy("pause").agg(
        F.min("time").alias("pause_start"),
        F.max("time").alias("pause_end"),
        total("responses", where=was_paused & is_paused).alias("responses_during"),
    )
    wait_counts = (
        lookup_join(
            waits.selectExpr("received_at AS time", "account_ord"),
            with_pause_ids.select("time", "pause"),
            ["time"],
        )
        .groupBy("pause")
        .agg(
            F.count("*").alias("waits"),
            F.count_distinct("account_ord").alias("limited_accounts"),
        )
    )
    report = intervals.join(wait_counts, "pause")
    return report.select(
        "pause_start", "pause_end", "waits", "limited_accounts", "responses_during"
    )


def rate_limit_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the global pauses required by a dataset's rate limits and count the responses received during them."""
    return merge_rate_limit_intervals(read_responses(spark, data_dir))


def _get_response_metadata(responses: Responses) -> DataFrame:
    """Return deduplicated responses without their bodies."""
    metadata = responses.stacked().select(
        "feed", "response_id", *POLL_KEY, "received_at", "status", "reset_seconds"
    )
    return without_copies(metadata, ["response_id", "feed"])


def _received_at_plus_seconds(seconds: Column) -> Column:
    return F.col("received_at") + F.make_dt_interval(secs=seconds)
