"""Hive-style partitioned directories that any engine can read."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom import files


def build_partition_overwrite_writer(
    df: DataFrame, *partition_by: str
) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``df``."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(
            *(
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in struct_type
            )
        )
        .limit(0)
    )


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    reader: DataFrameReader | None = None,
) -> DataFrame:
    """Read a directory in schema column order, as Parquet by default. Return an empty DataFrame if it is missing."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not files.exists(spark, path):
        return create_empty_df(spark, struct_type)
    return (
        (reader or spark.read.format("parquet"))
        .schema(struct_type)
        .load(path)
        .select(*struct_type.names)
    )


def truncate_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Overwrite a partition with zero rows, which a dynamic partition overwrite of ``df`` cannot do."""
    df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_cycle_partitions(
    df: DataFrame, path: str, get_cycles: Callable[[], Collection[int]]
) -> None:
    """Write one partition per cycle, overwriting earlier output for the cycles returned by ``get_cycles``.

    Any of those cycles with no rows in this run is truncated. Other partitions are left unchanged.
    """
    list_dir = partial(files.visible_names, df.sparkSession)
    previous_files_by_cycle = (
        {cycle: list_dir(f"{path}/cycle={cycle}") for cycle in get_cycles()}
        if list_dir(path)
        else {}
    )
    build_partition_overwrite_writer(df, "cycle").parquet(path)
    for cycle, file_names in previous_files_by_cycle.items():
        if file_names and file_names == list_dir(f"{path}/cycle={cycle}"):
            truncate_partition(df, path, "cycle", cycle)


def write_and_reload_cycles(
    df: DataFrame, path: str, get_cycles: Callable[[], Collection[int]]
) -> DataFrame:
    """Write ``df`` with ``write_cycle_partitions``, then read back all partitions under ``path``."""
    write_cycle_partitions(df, path, get_cycles)
    return read_folder(df.sparkSession, path, df.schema)
