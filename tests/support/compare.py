"""Helpers for comparing results as normalized tuples and against reference SQL run in DuckDB."""

from collections import Counter
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.tables import TABLE_SCHEMAS


def to_normalized_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, in order, with UTC timestamps, lists as tuples and floats to nine significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicate counts, ignoring order."""
    actual_counts = Counter(to_normalized_tuples(actual))
    expected_counts = Counter(
        expected if isinstance(expected, list) else to_normalized_tuples(expected)
    )
    extra = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"


def run_sql(data_dir: str, sql: str, **tables: DataFrame) -> pa.Table:
    """Run SQL in DuckDB over the input tables and any DataFrames passed as keyword arguments."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)


def max_task_row_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of task skew."""
    partition_sizes = [
        size
        for _, size in to_normalized_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Collect the DataFrame and return the total uncompressed bytes shuffled by its physical plan."""

    def sum_shuffle_bytes(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_bytes(node.executedPlan())
        if node_type == "InMemoryTableScanExec":
            return sum_shuffle_bytes(node.relation().cachedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def get_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative bytes read from files by a local Spark session."""
    file_system_stats = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(stats.getBytesRead() for stats in file_system_stats)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple((key, _normalize_value(field)) for key, field in value.items())
    return value
