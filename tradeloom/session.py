"""Starting a Spark session and keeping it busy."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON compresses well in a shuffle and is costly to parse, so even a small partition is worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Every cycle runs the same plans, so their generated classes are kept and shared between streams.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM never compiles a method above this size, so Spark should not generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    name: str = "tradeloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """A session with the settings the jobs are tuned for. Results do not depend on any of them."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def build_stateful_session(spark: SparkSession) -> SparkSession:
    """A sibling session for a stream with large state, which leaves the caller's settings alone.

    The state is kept on disk by RocksDB, in one store per core: every store is saved in every batch.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB_PROVIDER)
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )
    return session


def limit_parquet_batch_size(spark: SparkSession, rows: int = 256) -> None:
    """Lower the session's Parquet batch size. With values of half a megabyte, the default would not fit a task."""
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    spark.conf.set(setting, min(int(spark.conf.get(setting)), rows))


def limit_arrow_batch_bytes(spark: SparkSession, size: int = 4 * 2**20) -> None:
    """Lower the bytes of the session's Arrow batches, so that a run of long values cannot swell a Python worker."""
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > size:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Submit independent actions at once, so that one's last tasks overlap with another's first.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [action.result() for action in running]


def computed_once(compute: Callable) -> property:
    """A cached property for actions that run together: the first to ask computes it, and all share the outcome."""

    def get(owner: object) -> object:
        own = Future()
        outcome = vars(owner).setdefault(f"_outcome_of_{compute.__name__}", own)
        if outcome is own:
            try:
                own.set_result(compute(owner))
            except BaseException as error:
                own.set_exception(error)
        return outcome.result()

    return property(get, doc=compute.__doc__)
