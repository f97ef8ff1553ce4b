"""Streaming jobs that monitor crawls and runs in progress.

These jobs set no watermark, because late rows must still be counted and late duplicates must not. Their
state is therefore retained for the lifetime of the store: use a separate store for each crawl or period.
``build_session`` configures RocksDB as the state store for streaming aggregations.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.operators.estimates import build_request_log
from termlake.operators.feed import BLOCK_PAGES, PAGE, summarize_requests
from termlake.schema import Table
from termlake.sources.store import Draft
from termlake.streaming.job import StreamJob
from termlake.workspace import MaterializedResult, run_concurrently

_STATUS_CLASSES = {
    "ok": "status = 200",
    "rate_limited": "status = 429",
    "server_errors": "status >= 500",
    "no_response": "status IS NULL",
    "other_errors": "status NOT IN (200, 429) AND status < 500",
}

FETCH_HEALTH = Table(
    "fetch_health",
    {
        "request_kind": "string",
        "window_start": "timestamp_ntz",
        **dict.fromkeys(("requests", *_STATUS_CLASSES), "bigint"),
        "mean_elapsed_ms": "double",
    },
    key=("request_kind", "window_start"),
)

# One row per page range of a feed. Leading pages are those contiguous from the start of the range.
PAGE_BLOCKS = Table(
    "page_blocks",
    {
        "vocabulary": "string",
        "first_page": "bigint",
        "answers": "array<struct<page_no:bigint,attempt:int,term_count:bigint>>",
        "last_fetched_at": "timestamp_ntz",
        **dict.fromkeys(
            ("answered_pages", "leading_pages", "leading_entries"), "bigint"
        ),
    },
    key=("vocabulary", "first_page"),
)

FEED_PROGRESS = Table(
    "feed_progress",
    {
        "vocabulary": "string",
        **dict.fromkeys(("next_page", "entries_ready", "pages_waiting"), "bigint"),
        "last_fetched_at": "timestamp_ntz",
    },
    key=("vocabulary",),
)

_RUN_TIMES = {
    "execution_id": "bigint",
    "opened_at": "timestamp_ntz",
    "closed_at": "timestamp_ntz",
}

# Runs that closed late or are still open, including those whose deadline has not passed yet.
UNCLOSED_RUNS = Table("unclosed_runs", _RUN_TIMES, key=("execution_id",))
OVERDUE_RUNS = Table(
    "overdue_runs", {**_RUN_TIMES, "run_state": "string"}, key=("execution_id",)
)


def fetch_health(
    feed_pages: DataFrame, parent_docs: DataFrame, window: str = "10 minutes"
) -> StreamJob:
    """Build the job that computes request counts by outcome and mean latency per tumbling window."""
    window_metrics = (
        build_request_log(feed_pages, parent_docs)
        .groupBy("request_kind", F.window("fetched_at", window))
        .agg(
            F.expr("count(*) AS requests"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _STATUS_CLASSES.items()
            ),
            F.expr("avg(elapsed_ms) AS mean_elapsed_ms"),
        )
        .withColumn("window_start", F.col("window.start"))
        .select(*FETCH_HEALTH.columns)
    )
    return StreamJob(
        "fetch_health",
        window_metrics,
        lambda draft, changed: draft.upsert(FETCH_HEALTH, changed.rows),
        "update",
    )


def feed_progress(requests: DataFrame) -> StreamJob:
    """Build the job that tracks how many contiguous pages have landed from the start of each feed.

    A batch rewrites only the page blocks it affects, and feed progress is derived from
    one summary row per block, so pages from earlier batches are not sorted and aggregated again.
    """
    request_summaries = summarize_requests(requests).select(
        *PAGE, "answer_attempt", "term_count", "fetched_at"
    )
    return StreamJob("feed_progress", request_summaries, _update_progress)


def _update_progress(draft: Draft, outlines: MaterializedResult) -> None:
    updated_blocks = draft.upsert(
        PAGE_BLOCKS, _compute_updated_blocks(outlines.rows, draft.read(PAGE_BLOCKS))
    )
    cumulative_pages = F.sum("leading_pages").over(
        Window.partitionBy("vocabulary").orderBy("first_page")
    )
    progress = (
        draft.read(PAGE_BLOCKS)
        .join(updated_blocks.rows, "vocabulary", "left_semi")
        .withColumn(
            "reached", cumulative_pages == F.col("first_page") + F.col("leading_pages")
        )
        .groupBy("vocabulary")
        .agg(
            F.expr("sum(if(reached, leading_pages, 0)) AS next_page"),
            F.expr("sum(if(reached, leading_entries, 0)) AS entries_ready"),
            F.expr(
                "sum(answered_pages - if(reached, leading_pages, 0)) AS pages_waiting"
            ),
            F.expr("max(last_fetched_at) AS last_fetched_at"),
        )
    )
    draft.upsert(FEED_PROGRESS, progress)


def _compute_updated_blocks(outlines: DataFrame, stored: DataFrame) -> DataFrame:
    """Recompute the blocks affected by a batch, keeping the lowest successful attempt so far for each page."""
    join_keys = list(PAGE_BLOCKS.key)
    first_response_sql = "min((page_no, answer_attempt AS attempt, term_count)) FILTER (WHERE answer_attempt IS NOT NULL)"
    first_page = F.expr(f"page_no - page_no % {BLOCK_PAGES} AS first_page")
    # With the batch on the right of the semi join, Spark broadcasts it if it is small and only scans the blocks.
    affected_blocks = stored.join(
        outlines.select("vocabulary", first_page).distinct(), join_keys, "left_semi"
    )
    return (
        outlines.groupBy(*PAGE)
        .agg(
            F.expr(f"{first_response_sql} AS answer"),
            F.expr("max(fetched_at) AS fetched_at"),
        )
        .groupBy("vocabulary", first_page)
        .agg(
            F.expr("collect_list(answer) AS fresh"),
            F.expr("max(fetched_at) AS fetched_at"),
        )
        .join(affected_blocks, join_keys, "left")
        .withColumn(
            "offered", F.expr("sort_array(concat(fresh, coalesce(answers, array())))")
        )
        .withColumn(
            "answers",
            F.expr(
                "filter(offered, (page, n) -> NOT page.page_no <=> get(offered, n - 1).page_no)"
            ),
        )
        .withColumn(
            "gapless",
            F.expr("filter(answers, (page, n) -> page.page_no = first_page + n)"),
        )
        .selectExpr(
            *join_keys,
            "answers",
            "greatest(last_fetched_at, fetched_at) AS last_fetched_at",
            "bigint(size(answers)) AS answered_pages",
            "bigint(size(gapless)) AS leading_pages",
            "aggregate(gapless, 0L, (entries, page) -> entries + page.term_count) AS leading_entries",
        )
    )


def overdue_runs(events: DataFrame, allowed_minutes: int = 60) -> StreamJob:
    """Build the job that flags runs not closed by their deadline, as of the latest event time seen."""
    runs = events.groupBy("execution_id").agg(
        F.expr("min(if(kind = 'open', event_at, NULL)) AS opened_at"),
        F.expr("min(if(kind = 'close', event_at, NULL)) AS closed_at"),
        F.expr("max(event_at) AS last_event_at"),
    )
    deadline = F.expr(f"opened_at + INTERVAL {allowed_minutes:d} MINUTES")
    return StreamJob(
        "overdue_runs", runs, partial(_update_overdue_runs, deadline), "update"
    )


def _update_overdue_runs(
    deadline: Column, draft: Draft, changed: MaterializedResult
) -> None:
    def get_max_event_time() -> Column:
        return F.lit(draft.notes.get("overdue_runs.clock")).cast("timestamp_ntz")

    opened_runs = changed.rows.filter("opened_at IS NOT NULL").select(*_RUN_TIMES)
    unclosed_runs = opened_runs.filter(
        F.col("closed_at").isNull() | (F.col("closed_at") > deadline)
    )
    unchanged_runs = draft.read(UNCLOSED_RUNS).join(
        changed.rows, "execution_id", "left_anti"
    )
    tracked_runs, max_event_time = run_concurrently(
        draft.spark,
        lambda: draft.replace(UNCLOSED_RUNS, unchanged_runs.union(unclosed_runs)),
        lambda: changed.rows.select(
            F.greatest(F.max("last_event_at"), get_max_event_time()).cast("string")
        ).first()[0],
    )
    draft.notes["overdue_runs.clock"] = max_event_time
    run_state = F.expr("if(closed_at IS NULL, 'never_closed', 'closed_late')")
    draft.replace(
        OVERDUE_RUNS,
        tracked_runs.rows.filter(deadline < get_max_event_time()).withColumn(
            "run_state", run_state
        ),
    )
