"""Helpers for order-insensitive result comparison and query plan inspection."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over a dataset's tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in deterministic order, with floating-point columns last in the sort key."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    key_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema[index].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[index] is None, row[index]) for index in key_order]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, allowing for floating-point error from summation order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _is_close(actual_row: tuple, expected_row: tuple) -> bool:
    tolerance = 1e-13 * max(
        (abs(value) for value in expected_row if isinstance(value, float)), default=0
    )
    return all(
        (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
            if isinstance(left, float) and isinstance(right, float)
            else left == right
        )
        for left, right in zip(actual_row, expected_row)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its physical plan (the final plan under adaptive query execution)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()


def count_shuffles_after(df: DataFrame, marker: str) -> int:
    """Count the shuffles downstream of the first plan node that contains ``marker``."""
    path = []
    for line in get_executed_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [
            (node_depth, node) for node_depth, node in path if node_depth < depth
        ] + [(depth, line)]
        if marker in line:
            return sum(" Exchange " in node for _, node in path)
    raise AssertionError(f"no plan node mentions {marker}")


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_name == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
