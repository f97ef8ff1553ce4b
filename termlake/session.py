"""SparkSession helpers and recommended settings for this library."""

import logging
from collections.abc import Mapping
from contextlib import suppress
from functools import lru_cache
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Required for AQE to split skewed joins. Without the last setting, Spark averages the block sizes
# of shuffles with over 2,000 partitions and cannot detect the skewed partition.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

STATE_SETTINGS = {
    # Streaming state is too large for executor memory, and only the RocksDB state store supports timers.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each micro-batch's state changes instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    **SKEW_SETTINGS,
    **STATE_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the call site of every column expression dominates the runtime of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or a micro-batch generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources are configured through ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("termlake")
        .config(map=merged_settings)
        .getOrCreate()
    )


def new_session_with_settings(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session on the same SparkContext with config overrides, leaving the caller's session unchanged."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        # getOrCreate() on a running session leaves static configs in it, which have no effect and cannot be set.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    # An isolated session would compile its own code and start its own Python workers.
    for key, value in {
        "spark.sql.artifact.isolation.enabled": "false",
        **overrides,
    }.items():
        new_session.conf.set(key, value)
    return new_session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame to ``spark`` so that it runs with that session's settings."""
    view_name = f"termlake_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@lru_cache(maxsize=1)
def warn_if_skew_goes_unnoticed(spark: SparkSession) -> None:
    """Warn once if a cluster session was started without the skew join settings."""
    if spark.sparkContext.master.startswith("local"):
        return
    adaptive_key, skew_join_key, block_factor_key = SKEW_SETTINGS
    skew_join_enabled = (
        spark.conf.get(adaptive_key).lower()
        == spark.conf.get(skew_join_key).lower()
        == "true"
    )
    if not skew_join_enabled or float(spark.conf.get(block_factor_key, "-1")) <= 0:
        log.warning(
            "joins on frequent keys may end up in a single task; start Spark with %s",
            SKEW_SETTINGS,
        )
