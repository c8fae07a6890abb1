"""Test helpers for comparing results and running SQL against a directory of input tables."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tests.made_up import SCHEMAS
from ticketloom.plans import sql

# The suite runs thousands of tiny jobs, so task, file and compilation overhead dominates runtime.
SMALL_DATA_SPARK_CONF = {
    "spark.default.parallelism": "2",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a complete DuckDB statement against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(statement))


def query(data_dir: str, sql_text: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs, such as `tickets`, and return its rows."""
    result = run_sql(data_dir, sql.with_shared_ctes(sql_text))
    return [tuple(row.values()) for row in result.to_pylist()]


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    actual_rows, expected_rows = (
        sorted(t.to_pylist(), key=_sort_key) for t in (actual.toArrow(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""

    def iter_records_written(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_records_written(node.plan())
        for i in range(node.children().size()):
            yield from iter_records_written(node.children().apply(i))

    df.collect()
    return list(
        iter_records_written(df._jdf.queryExecution().executedPlan().executedPlan())
    )


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.items())
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(a, b) -> bool:
    if isinstance(a, dict) and isinstance(b, dict):
        return _is_close(list(a.items()), list(b.items()))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
