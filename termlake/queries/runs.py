"""Monitoring queries over the run log and the request log."""

from pyspark.sql import DataFrame, SparkSession

from termlake.operators import estimates, runs
from termlake.schema import RUNS
from termlake.sources.outputs import JobOutputs
from termlake.sources.tables import TableReader
from termlake.workspace import run_concurrently


def run_log_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply open and close events to the run log and write the result. Rejected events are written separately."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "run_log_merge", out_dir)
    merged, _ = run_concurrently(
        spark,
        lambda: outputs.write(
            f"{RUNS.name}.parquet", runs.apply_events(reader.runs, reader.run_events)
        ),
        lambda: outputs.write("refused_events", runs.refused_events(reader.run_events)),
    )
    return merged.rows


def last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest successful completion time for each load mode."""
    return runs.last_success(TableReader(spark, data_dir).runs)


def run_history_top(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most recently started runs."""
    return runs.latest_runs(TableReader(spark, data_dir).runs, count)


def runs_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the run log by status and mode."""
    return runs.summarize_runs(TableReader(spark, data_dir).runs)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started before an earlier run ended. Overlaps repeat work and mean the schedule is too tight."""
    return runs.find_overlapping_runs(TableReader(spark, data_dir).runs)


def approx_fetch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles of page and parent requests, for tuning delays and timeouts."""
    reader = TableReader(spark, data_dir)
    return estimates.compute_hourly_latency(
        estimates.build_request_log(reader.feed_pages, reader.parent_docs)
    )
