"""Apply open and close events to the run log, and report on run history."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from termlake.functions.literals import create_literal_df
from termlake.operators.skew import assign_range_slices
from termlake.schema import COUNTER_COLUMNS, MODES, RUNS

_IS_VALID_EVENT = f"(if(kind = 'open', execution_mode IN {MODES}, status IN ('success', 'failed')) IS TRUE)"

# The columns that a close event overwrites, with their SQL defaults while the run is open.
_OPEN_RUN_DEFAULTS = {
    "completed_at": "NULL",
    "status": "'running'",
    **dict.fromkeys(COUNTER_COLUMNS, "0"),
    "error_message": "NULL",
}


def refused_events(events: DataFrame) -> DataFrame:
    """Return distinct invalid events with a ``reason``: opens with an unknown mode, closes without a final status."""
    reason = "if(kind = 'open', 'unknown execution_mode', 'status is neither success nor failed')"
    return (
        events.filter(f"NOT {_IS_VALID_EVENT}")
        .distinct()
        .withColumn("reason", F.expr(reason))
    )


def apply_events(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Merge valid events into the run log. The earliest open event creates a run and the latest close event ends it."""
    counters = (F.coalesce(name, F.lit(0)).alias(name) for name in COUNTER_COLUMNS)
    open_event = F.struct(
        F.col("event_at").alias("started_at"), "event_id", "execution_mode"
    )
    close_event = F.struct(
        F.col("event_at").alias("completed_at"),
        "event_id",
        "status",
        *counters,
        "error_message",
    )
    is_open = F.col("kind") == "open"
    events_by_run = (
        events.filter(_IS_VALID_EVENT)
        .groupBy("execution_id")
        .agg(
            F.min(F.when(is_open, open_event)).alias("opened"),
            F.max(F.when(~is_open, close_event)).alias("closed"),
        )
    )
    immutable_columns = {
        name: F.coalesce(name, f"opened.{name}")
        for name in ("started_at", "execution_mode")
    }
    mutable_columns = {
        name: F.expr(
            f"CASE WHEN closed IS NOT NULL THEN closed.{name} WHEN logged THEN {name} ELSE {default} END"
        )
        for name, default in _OPEN_RUN_DEFAULTS.items()
    }
    return (
        runs.withColumn("logged", F.lit(True))
        .join(events_by_run, "execution_id", "full")
        .filter("logged OR opened IS NOT NULL")
        .withColumns({**immutable_columns, **mutable_columns})
        .select(*RUNS.columns)
    )


def last_success(runs: DataFrame) -> DataFrame:
    """Return the completion time of the latest successful run for each execution mode, or null if there is none."""
    all_modes = create_literal_df(
        runs.sparkSession, [{"execution_mode": mode} for mode in MODES], RUNS.ddl
    )
    successes = runs.filter("status = 'success'").unionByName(all_modes)
    return successes.groupBy("execution_mode").agg(
        F.max("completed_at").alias("last_completed_at")
    )


def latest_runs(runs: DataFrame, count: int = 5) -> DataFrame:
    """Return the most recently started runs, newest first."""
    latest = runs.orderBy(F.desc("started_at"), F.desc("execution_id")).limit(count)
    return latest.select(
        "execution_id",
        "started_at",
        "completed_at",
        "status",
        "execution_mode",
        *COUNTER_COLUMNS[:3],
    )


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Aggregate the run count, counter totals and mean duration by status and execution mode."""
    return runs.groupBy("status", "execution_mode").agg(
        F.expr("count(*) AS run_count"),
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNTER_COLUMNS),
        F.expr("max(started_at) AS last_started_at"),
        F.expr(
            "avg(double(CAST(completed_at - started_at AS DECIMAL(24, 6)))) AS mean_seconds"
        ),
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that started while an earlier run was active, each with the earlier run that completed last.

    An open run may still be active or may have crashed, so it is reported only if no completed run overlaps.
    In that case the latest earlier open run is reported, with a null completion time and ``other_is_open`` set.
    Running maxima are computed per range slice, and only each slice's latest completed run and latest open run
    are propagated to later slices.
    """
    order_by = ("started_at", "execution_id")
    closed_run = F.expr(
        "if(completed_at IS NULL, NULL, (completed_at, execution_id)) AS ending"
    )
    open_run = F.expr(
        "if(completed_at IS NULL AND status = 'running', (started_at, execution_id), NULL) AS opening"
    )
    sliced = assign_range_slices(runs.select(*order_by, closed_run, open_run), order_by)
    columns = ("ending", "opening")

    def preceding_max(column: str, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    prior_slice_maxima = (
        sliced.groupBy("slice_no")
        .agg(*(F.max(col).alias(col) for col in columns))
        .select(
            "slice_no",
            *(
                preceding_max(col, Window.orderBy("slice_no")).alias(f"last_{col}")
                for col in columns
            ),
        )
    )
    slice_window = Window.partitionBy("slice_no").orderBy(*order_by)
    return (
        sliced.join(prior_slice_maxima, "slice_no")
        .withColumns(
            {
                f"last_{col}": F.greatest(
                    f"last_{col}", preceding_max(col, slice_window)
                )
                for col in columns
            }
        )
        .withColumn(
            "closed",
            F.expr("if(last_ending.completed_at > started_at, last_ending, NULL)"),
        )
        .filter("closed IS NOT NULL OR last_opening IS NOT NULL")
        .selectExpr(
            "execution_id",
            "started_at",
            "coalesce(closed.execution_id, last_opening.execution_id) AS other_execution_id",
            "closed.completed_at AS other_completed_at",
            "closed IS NULL AS other_is_open",
        )
    )
