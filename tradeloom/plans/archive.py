"""A lossless JSON Lines archive of the raw responses, from which any cycle can be replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.feeds.responses import Responses, without_copies
from tradeloom.functions.aggregates import total
from tradeloom.functions.bodies import record_count
from tradeloom.monitoring.growth import compute_control_totals
from tradeloom.plans.sync import seeded_warehouse, sync
from tradeloom.schemas import ACCOUNTS, RESPONSE_TABLES, SYNCED_TABLES
from tradeloom.sinks.folders import read_folder, build_partition_overwrite_writer
from tradeloom.sources.dataset import read_responses
from tradeloom.workspace import generate_temp_path

ARCHIVE_SCHEMA = (
    "feed string, cycle int, response_id bigint, account_ord bigint, received_at timestamp_ntz, status int, "
    "reset_seconds int, page_no int, from_id bigint, total_pages int, contract_id bigint, lookup_feed string, "
    "body string"
)

# By default, the JSON writer truncates timestamps to milliseconds and the reader rejects very long strings.
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxStringLen": str(2**31 - 1),
}

# Response bodies repeat their keys in every record, so even the fastest compression level saves most of the space.
_COMPRESSION_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_archive(responses: Responses, path: str) -> None:
    """Write deduplicated responses as gzipped JSON, overwriting only the affected feed and cycle partitions."""
    key_columns = ["feed", "cycle", "response_id"]
    # Repartition first so bodies are sorted once, in adaptively sized partitions, with no extra sort per input file.
    deduplicated_df = without_copies(
        responses.stacked().repartition(*key_columns), key_columns
    )
    build_partition_overwrite_writer(deduplicated_df, "feed", "cycle").options(
        **_LOSSLESS_JSON_OPTIONS, **_COMPRESSION_OPTIONS
    ).json(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read all archived responses, failing fast so that a corrupt line is not mistaken for a failed request."""
    return read_folder(
        spark,
        path,
        ARCHIVE_SCHEMA,
        spark.read.format("json").options(mode="FAILFAST", **_LOSSLESS_JSON_OPTIONS),
    )


def restore_responses(accounts_df: DataFrame, path: str) -> Responses:
    """Restore the four response tables from the archive for use by any job."""
    archive_df = read_archive(accounts_df.sparkSession, path)
    table_dfs = {
        table: archive_df.where(F.col("feed") == feed)
        .withColumn("feed", F.col("lookup_feed"))
        .select(*table.columns)
        for feed, table in RESPONSE_TABLES.items()
    }
    return Responses(accounts_df.sparkSession, {ACCOUNTS: accounts_df, **table_dfs}.get)


def archive_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive a dataset's responses, then read the archive back and summarise it by feed and cycle."""
    archive_path = out_dir or generate_temp_path(spark, "archive")
    write_archive(read_responses(spark, data_dir), archive_path)
    return (
        read_archive(spark, archive_path)
        .select(
            "feed",
            "cycle",
            "received_at",
            F.length("body").alias("chars"),
            record_count().alias("records"),
        )
        .groupBy("feed", "cycle")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("chars").isNull()).alias("null_bodies"),
            F.count_if(F.col("chars") == 0).alias("empty_bodies"),
            total("chars").alias("body_chars"),
            total("records").alias("records"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def sync_from_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test a restore: archive a dataset's responses, sync from the archive, and return the control totals."""
    warehouse = seeded_warehouse(spark, data_dir, out_dir, SYNCED_TABLES)
    responses = read_responses(spark, data_dir)
    archive_path = f"{warehouse.root}/archive"
    write_archive(responses, archive_path)
    sync(restore_responses(responses.accounts, archive_path), warehouse, at_once=True)
    return compute_control_totals(warehouse)
