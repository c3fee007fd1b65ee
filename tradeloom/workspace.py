"""Temporary storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeloom import files


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tradeloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def generate_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output with no explicit location."""
    return f"{get_shared_folder(spark)}/tradeloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class Scratch:
    """Context manager that materializes intermediate results as Parquet and deletes them on exit.

    Unlike a checkpoint, Parquet supports column and partition pruning and gives the optimizer size
    statistics. Files go in a new subdirectory of the shared directory, or in a new hidden
    subdirectory of ``within`` if given.
    """

    def __init__(self, spark: SparkSession, within: str | None = None):
        self._spark = spark
        self._folder = (
            f"{within}/_scratch-{uuid.uuid4().hex}"
            if within
            else generate_temp_path(spark, "scratch")
        )
        self._cached: list[DataFrame] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        for df in self._cached:
            df.unpersist()
        fs, scratch_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(scratch_path, True)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Persist a DataFrame on the executors, preserving its partitioning. Lost partitions are recomputed."""
        self._cached.append(rows.persist())
        return rows

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write the rows to temporary Parquet files and return a DataFrame that reads them."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def write_parts(
        self, rows: DataFrame, sort_columns: Sequence[str] = ()
    ) -> dict[int, str]:
        """Write sorted files partitioned by ``part`` in one pass and return the path for each partition value.

        ``part`` must be a low-cardinality integer column.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.hint("rebalance", "part").sortWithinPartitions(
            "part", *sort_columns
        ).write.partitionBy("part").parquet(path)
        return {
            int(name.removeprefix("part=")): f"{path}/{name}"
            for name in files.visible_names(self._spark, path)
        }
