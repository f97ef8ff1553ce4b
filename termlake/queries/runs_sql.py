"""DuckDB SQL equivalents of ``termlake.queries.runs``."""

RUN_LOG_MERGE_SQL = """
WITH opens AS (
    SELECT * FROM run_events WHERE kind = 'open' AND execution_mode IN ('full', 'incremental', 'test')
    QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY event_at, event_id) = 1),
closes AS (
    SELECT * FROM run_events WHERE kind = 'close' AND status IN ('success', 'failed')
    QUALIFY row_number() OVER (PARTITION BY execution_id ORDER BY event_at DESC, event_id DESC) = 1),
runs AS (
    SELECT * FROM load_runs
    UNION ALL SELECT execution_id, event_at, NULL, execution_mode, 'running', 0, 0, 0, 0, NULL
    FROM opens ANTI JOIN load_runs USING (execution_id))
SELECT * FROM runs ANTI JOIN closes USING (execution_id)
UNION ALL
SELECT execution_id, r.started_at, c.event_at, r.execution_mode, c.status, coalesce(c.terms_fetched, 0),
    coalesce(c.terms_inserted, 0), coalesce(c.terms_updated, 0), coalesce(c.terms_skipped, 0), c.error_message
FROM runs r JOIN closes c USING (execution_id)
"""

LAST_SUCCESS_SQL = """
SELECT execution_mode, max(completed_at) FILTER (status = 'success') AS last_completed_at
FROM unnest(['full', 'incremental', 'test']) modes(execution_mode) LEFT JOIN load_runs USING (execution_mode) GROUP BY 1
"""

RUN_HISTORY_TOP_SQL = """
SELECT execution_id, started_at, completed_at, status, execution_mode, terms_fetched, terms_inserted, terms_updated
FROM load_runs ORDER BY started_at DESC, execution_id DESC LIMIT 5
"""

RUNS_BY_STATUS_SQL = """
SELECT status, execution_mode, count(*) AS run_count,
    coalesce(sum(terms_fetched), 0)::BIGINT AS terms_fetched,
        coalesce(sum(terms_inserted), 0)::BIGINT AS terms_inserted,
    coalesce(sum(terms_updated), 0)::BIGINT AS terms_updated, coalesce(sum(terms_skipped), 0)::BIGINT AS terms_skipped,
    max(started_at) AS last_started_at, avg(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS mean_seconds
FROM load_runs GROUP BY 1, 2
"""

OVERLAPPING_RUNS_SQL = """
SELECT r.execution_id, r.started_at, o.execution_id AS other_execution_id, o.completed_at AS other_completed_at,
    o.completed_at IS NULL AS other_is_open
FROM load_runs r JOIN load_runs o
    ON o.started_at <= r.started_at AND coalesce(r.started_at < o.completed_at, o.status = 'running')
WHERE o.started_at < r.started_at OR o.execution_id < r.execution_id
QUALIFY row_number() OVER (
    PARTITION BY r.execution_id
    ORDER BY o.completed_at IS NULL, coalesce(o.completed_at, o.started_at) DESC, o.execution_id DESC) = 1
"""
