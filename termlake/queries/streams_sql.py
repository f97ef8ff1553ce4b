"""DuckDB SQL equivalents of ``termlake.queries.streams``, computing the final results in a single batch."""

from termlake.queries.feeds_sql import WITH_FEEDS, raw_terms_sql
from termlake.queries.loads_sql import CHILD_COUNTS_SQL, CHILD_LISTS_SQL, with_load
from termlake.queries.records_sql import WITH_RECORDS, clean_terms_sql

STREAM_PAGE_INGEST_SQL = f"""{WITH_FEEDS},
every_entry AS ({raw_terms_sql("requests")}),
remaining AS (SELECT * FROM ({clean_terms_sql("every_entry")}) ANTI JOIN terms USING (term_id, content_hash) WHERE valid),
final_terms AS (
    SELECT term_id, iri, label, description, content_hash FROM remaining
    QUALIFY row_number() OVER (PARTITION BY term_id ORDER BY vocabulary DESC, page_no DESC, attempt DESC, pos DESC) = 1
    UNION ALL SELECT term_id, iri, label, description, content_hash FROM terms ANTI JOIN remaining USING (term_id)),
final_synonyms AS (
    SELECT t.term_id, synonym FROM term_synonyms s JOIN terms t ON t.id = s.term_id
    UNION SELECT term_id, unnest(synonyms) FROM remaining),
final_xrefs AS (
    SELECT t.term_id, mesh_id FROM term_xrefs x JOIN terms t ON t.id = x.term_id
    UNION SELECT term_id, unnest(mesh_ids) FROM remaining),
final_edges AS (
    SELECT c.term_id, p.term_id AS parent, if(p.id IS NULL, parent_id, NULL) AS missing_parent
    FROM term_edges JOIN terms c ON c.id = child_id LEFT JOIN terms p ON p.id = parent_id
    UNION SELECT r.term_id, p.term_id, NULL FROM remaining r JOIN listed_parents USING (url)
        JOIN (SELECT term_id, iri FROM terms UNION SELECT term_id, iri FROM remaining) p ON p.iri = parent_iri)
SELECT *, {CHILD_COUNTS_SQL} FROM final_terms t
"""

STREAM_FEED_LOAD_SQL = f"""{with_load("incremental", into_stored=True, may_fail=False)}
SELECT t.* EXCLUDE (created_at, updated_at), {CHILD_LISTS_SQL}, vocabulary, page_no, pos
FROM final_terms t LEFT JOIN fed ON fed.term_id = t.term_id
"""

STREAM_TERMS_UPSERT_SQL = f"""{WITH_RECORDS},
applied AS (
    SELECT l.*, t.created_at FROM latest l LEFT JOIN terms t USING (term_id)
        WHERE t.id IS NULL OR t.updated_at <= fetched_at)
SELECT term_id, iri, label, description, content_hash,
    coalesce(a.created_at, (SELECT min(fetched_at) FROM records r WHERE r.term_id = a.term_id)) AS created_at,
    fetched_at AS updated_at, record_id
FROM applied a
UNION ALL SELECT * EXCLUDE (id), NULL FROM terms ANTI JOIN applied USING (term_id)
"""

STREAM_PENDING_EDGES_SQL = f"""{WITH_RECORDS}
SELECT DISTINCT n.term_id, parent_iri,
    CASE WHEN t.id IS NOT NULL THEN 'stored' WHEN d.iri IS NOT NULL THEN 'delivered' ELSE 'pending' END AS edge_state,
    coalesce(t.term_id, d.term_id) AS parent_term_id
FROM named_parents n LEFT JOIN terms t ON t.iri = parent_iri
    LEFT JOIN (SELECT iri, min(term_id) AS term_id FROM records GROUP BY 1) d ON d.iri = parent_iri
"""

STREAM_FEED_PROGRESS_SQL = f"""{WITH_FEEDS},
marked AS (
    SELECT *, doc IS NOT NULL AND page_no + 1 = count(doc) OVER (PARTITION BY vocabulary ORDER BY page_no) AS ready
    FROM states)
SELECT vocabulary, count(*) FILTER (ready) AS next_page, sum(if(ready, term_count, 0))::BIGINT AS entries_ready,
    count(doc) FILTER (NOT ready) AS pages_waiting,
    (SELECT max(fetched_at) FROM feed_pages f WHERE f.vocabulary = m.vocabulary) AS last_fetched_at
FROM marked m GROUP BY vocabulary
"""

STREAM_FETCH_HEALTH_SQL = """
SELECT request_kind, time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS requests,
    count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS rate_limited,
    count(*) FILTER (status >= 500) AS server_errors, count(*) - count(status) AS no_response,
    requests - ok - rate_limited - server_errors - no_response AS other_errors, avg(elapsed_ms) AS mean_elapsed_ms
FROM (SELECT DISTINCT 'page' AS request_kind, * FROM feed_pages
      UNION ALL BY NAME SELECT DISTINCT 'parent' AS request_kind, * FROM parent_docs)
GROUP BY 1, 2
"""

STREAM_OVERDUE_RUNS_SQL = """
SELECT *, if(closed_at IS NULL, 'never_closed', 'closed_late') AS run_state
FROM (SELECT execution_id, min(event_at) FILTER (kind = 'open') AS opened_at,
    min(event_at) FILTER (kind = 'close') AS closed_at
      FROM run_events GROUP BY 1)
WHERE opened_at + INTERVAL 1 HOUR < (SELECT max(event_at) FROM run_events)
    AND (closed_at IS NULL OR closed_at > opened_at + INTERVAL 1 HOUR)
"""
