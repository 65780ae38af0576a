"""Test helpers for inspecting query plans and comparing results."""

import re
import threading
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillbook.skew.slices import TASK_ROWS_CONF

# Forces large-scale code paths on small tables: no broadcast joins, small slices, many batches.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    TASK_ROWS_CONF: "8",
}

_LOCK = threading.Lock()


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Run a query and count the rows output by the given table's Parquet scans."""
    no_aqe_conf = {"spark.sql.adaptive.enabled": "false"}
    with _LOCK, session_settings(df.sparkSession, no_aqe_conf):
        query = df.select("*")
        query.collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if scan.nodeName().startswith("Scan parquet")
        and f"/{table_name}" in scan.relation().location().rootPaths().toString()
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        written = metric.get().value() if metric.isDefined() else 0
        return written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    no_aqe_conf = {"spark.sql.adaptive.enabled": "false"}
    with _LOCK, session_settings(df.sparkSession, no_aqe_conf):
        query = df.select("*")
        query.collect()
    return sum_shuffle_records(query._jdf.queryExecution().executedPlan())


def assert_scalable_plan(df: DataFrame) -> DataFrame:
    """Assert the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(df)
    )
    return df


@contextmanager
def scalable_writes() -> Iterator[None]:
    """Check every Parquet write inside the block with ``assert_scalable_plan``."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer: DataFrameWriter, path: str) -> None:
        assert_scalable_plan(writer._df)
        original_write(writer, path)

    with patch.object(DataFrameWriter, "parquet", checked_write):
        yield


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the directory's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def index_by(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping a unique key to one column's value, or to a tuple of several."""
    rows = to_tuples(df.select(key, *columns))
    assert len({row[0] for row in rows}) == len(rows), f"{key} repeats"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows and their counts match, ignoring order. Floats are rounded first."""
    actual_counts, expected_counts = (
        Counter(map(_round_floats, rows)) for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} unexpected, such as {sorted(extra, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match DuckDB's result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_tuples(actual), to_tuples(expected))
    return actual.num_rows


def _round_floats(row: tuple) -> tuple:
    return tuple(
        round(value, 7) if isinstance(value, float) else value for value in row
    )
