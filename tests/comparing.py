"""Compare Spark results with DuckDB's."""

from collections import Counter
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from termlake import queries
from termlake.schema import INCOMING_TABLES, STORED_TABLES

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}

# Columns with implementation-defined values that the reference SQL cannot reproduce.
_NONDETERMINISTIC_COLUMNS = {"id", "execution_id", "error_message"}


def load_reference_sql() -> dict[str, str]:
    modules = (f"{queries.__name__}.{topic}_sql" for topic in queries.TOPICS)
    return {
        name.removesuffix("_SQL").lower(): sql
        for module in filter(find_spec, modules)
        for name, sql in vars(import_module(module)).items()
        if name.endswith("_SQL")
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and register the tables in ``data_dir`` as views."""
    connection = duckdb.connect()
    for table in (*STORED_TABLES, *INCOMING_TABLES):
        connection.read_parquet(
            str(Path(data_dir, f"{table.name}.parquet"))
        ).create_view(table.name)
    return connection


def _comparable(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    return tuple(map(_comparable, value)) if isinstance(value, list | tuple) else value


def bag(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset for order-independent comparison."""
    return Counter(
        map(_comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            (name, _DUCKDB_TO_SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = bag(relation.fetchall())
    actual_df = result_df.drop(*_NONDETERMINISTIC_COLUMNS - dict(expected_types).keys())
    assert (
        actual_df.dtypes == expected_types
    ), f"{actual_df.dtypes} instead of {expected_types}"
    actual = bag(actual_df)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
