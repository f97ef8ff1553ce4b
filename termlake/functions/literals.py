"""Helpers for building literal columns and small literal DataFrames."""

import json
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching how the catalogue stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would convert it from Python's time zone to the session's."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def to_sql_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal, for clauses that do not accept parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_literal_df(spark: SparkSession, rows: Sequence[dict], ddl: str) -> DataFrame:
    """Create a small DataFrame of literal rows. Unlike ``createDataFrame``, evaluating it starts no Python workers."""
    rows_json = json.dumps(rows, default=datetime.isoformat)
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{ddl}>>"))
    )
