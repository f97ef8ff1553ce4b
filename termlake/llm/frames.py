"""DataFrame helpers shared by the operators."""

import pickle
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.session import rebind_to_session, new_session_with_settings
from termlake.workspace import (
    MAX_BROADCAST_ROWS,
    MaterializedResult,
    ScratchStorage,
    save_scratch,
)

# Matches any run of ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\t-\r][ \t-\r]*| [ \t-\r]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def alias_passthrough_columns(rows: DataFrame, *input_cols: str) -> DataFrame:
    """Give all columns except ``input_cols`` positional aliases to avoid collisions with intermediate columns."""
    names = (name.lower() for name in rows.columns)
    return rows.toDF(
        *(
            name if name in input_cols else f"carried_{index}"
            for index, name in enumerate(names)
        )
    )


def restored(rows: DataFrame, original: DataFrame, *output_cols: str) -> DataFrame:
    """Undo ``alias_passthrough_columns``: select the remaining ``original`` columns, followed by ``output_cols``."""
    restored_cols = []
    for index, name in enumerate(original.columns):
        internal_name = (
            f"carried_{index}" if f"carried_{index}" in rows.columns else name.lower()
        )
        if internal_name in rows.columns and name.lower() not in output_cols:
            restored_cols.append(F.col(internal_name).alias(name))
    return rows.select(*restored_cols, *output_cols)


def document_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. Identical rows share a key."""
    return F.expr(
        "struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash) AS identity"
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce("text", F.lit("")).cast("binary")


def normalize_whitespace() -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space, treating null as an empty string."""
    return F.regexp_replace(
        F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a size is already configured.

    Text data fills Spark's default 64 MB batches, and the JVM and Python then each retain several buffers that large.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def with_isolated_session(rows: DataFrame) -> DataFrame:
    """Rebind the DataFrame to a new session that operators can safely reconfigure, defaulting to small Arrow batches."""
    isolated_session = new_session_with_settings(rows.sparkSession, {})
    limit_arrow_batch_size(isolated_session)
    return rebind_to_session(isolated_session, rows)


def settle(rows: DataFrame, **figures: str) -> ScratchStorage:
    """Materialize with ``save_scratch`` and have Spark clean up the shuffle files, which will not be read again."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return save_scratch(rows, **figures)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_if_small(
    materialized: MaterializedResult, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the DataFrame, with a broadcast join hint if it has at most ``max_rows`` rows. Assumes narrow rows."""
    return (
        F.broadcast(materialized.rows)
        if materialized.count <= max_rows
        else materialized.rows
    )


@dataclass
class _CloudpickleWrapper:
    value: Any

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size object and its class definitions using cloudpickle. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
