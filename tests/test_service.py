import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.sources.service import map_partitions


def test_worker_memory_is_bounded_for_large_response_bodies(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "64m"})

    def add_allocated_bytes(rows):
        for row in rows:
            yield {**row, "held": pa.total_allocated_bytes()}

    pages = spark.range(200, numPartitions=1).selectExpr(
        "id", "rpad(string(id), 500000, 'x') AS body"
    )
    result = map_partitions(
        pages,
        add_allocated_bytes,
        StructType.fromDDL("id bigint, body string, held bigint"),
    )

    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [batch.nbytes]})

    assert (
        pages.mapInArrow(measure_batch_sizes, "size bigint")
        .agg(F.max("size"))
        .first()[0]
        < 6_000_000
    )
    id_count, total_length, peak_bytes = result.agg(
        F.count_distinct("id"), F.sum(F.length("body")), F.max("held")
    ).first()
    assert (id_count, total_length) == (200, 100_000_000)
    assert peak_bytes < 16_000_000


def test_preserves_row_order_across_batches(spark):
    result = map_partitions(
        spark.range(12_345, numPartitions=1),
        lambda rows: rows,
        StructType.fromDDL("id bigint"),
    )
    assert [row.id for row in result.collect()] == list(range(12_345))
