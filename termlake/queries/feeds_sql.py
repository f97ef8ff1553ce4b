"""DuckDB SQL equivalents of the queries in ``termlake.queries.feeds``."""

from termlake.queries.records_sql import clean_terms_sql, decode_href_sql

# The response body parsed as JSON if the request succeeded, otherwise null.
RESPONSE_JSON_SQL = "CASE WHEN status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN TRY_CAST(body AS JSON) END"


def items(responses: str) -> str:
    """Build a SELECT that explodes each response's terms array into one row per ``item``."""
    return f"""SELECT * EXCLUDE (doc, listed), unnest(listed) AS item, (generate_subscripts(listed, 1) - 1)::INT AS pos
        FROM (SELECT *, json_extract(doc, '$._embedded.terms[*]') AS listed FROM {responses})"""


def raw_terms_sql(responses: str) -> str:
    """Build a SELECT that parses each response entry into the raw term columns and the ``url`` of its parents."""
    return f"""
    SELECT * EXCLUDE (item), item ->> 'obo_id' AS obo_id, item ->> 'iri' AS iri, item ->> 'label' AS label,
        [CASE json_type(item, '$.description') WHEN 'ARRAY' THEN item ->> '$.description[0]'
              WHEN 'VARCHAR' THEN nullif(item ->> 'description', '') END] AS description,
        item ->> '$.synonyms[*]' AS synonyms,
        from_json(item -> 'obo_xref', '[{{"database": "VARCHAR", "id": "VARCHAR"}}]') AS obo_xref,
        from_json(item -> 'annotation', '{{"database_cross_reference": ["VARCHAR"]}}') AS annotation,
        nullif(CASE json_type(item, '$._links.parents')
            WHEN 'OBJECT' THEN item ->> '$._links.parents.href'
            WHEN 'VARCHAR' THEN item ->> '$._links.parents'
            WHEN 'ARRAY' THEN [x FOR x IN json_extract_string(item, '$._links.parents[*].href') IF x <> ''][1]
        END, '') AS url
    FROM ({items(responses)})"""


WITH_FEEDS = f"""
WITH requests AS (SELECT * EXCLUDE (body), {RESPONSE_JSON_SQL} AS doc FROM (SELECT DISTINCT * FROM feed_pages)),
pages AS (
    SELECT vocabulary, page_no, count(*) AS attempts, last(status ORDER BY attempt) AS last_status,
        min(attempt) FILTER (doc IS NOT NULL) AS used_attempt,
            first(doc ORDER BY attempt) FILTER (doc IS NOT NULL) AS doc
    FROM requests GROUP BY ALL),
states AS (
    SELECT *, coalesce(json_array_length(doc, '$._embedded.terms'), 0)::BIGINT AS term_count,
        CASE WHEN doc IS NULL THEN 'failed' WHEN term_count = 0 THEN 'empty' ELSE 'ok' END AS page_state,
        if(doc IS NULL, NULL, coalesce((doc ->> '$.page.number')::BIGINT, 0)) AS page_number,
        if(doc IS NULL, NULL, coalesce((doc ->> '$.page.totalPages')::BIGINT, 0)) AS total_pages,
        page_state = 'ok' AND total_pages > 0 AND page_number >= total_pages - 1 AS says_last
    FROM pages),
placed AS (
    SELECT *, page_state = 'ok' AND page_no = count(*) FILTER (page_state = 'ok' AND NOT says_last) OVER (
        PARTITION BY vocabulary ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_read
    FROM states),
raw_entries AS (
    SELECT *, row_number() OVER (PARTITION BY vocabulary ORDER BY page_no, pos) AS entry_no
    FROM ({raw_terms_sql("(SELECT vocabulary, page_no, doc FROM placed WHERE is_read)")})),
entries AS ({clean_terms_sql("raw_entries")}),
feeds AS (
    SELECT vocabulary, sum(attempts)::BIGINT AS requests, count(*) FILTER (page_state = 'ok') AS ok_pages,
        count(*) FILTER (page_state = 'empty') AS empty_pages, count(*) FILTER (page_state = 'failed') AS failed_pages,
        count(*) FILTER (is_read) AS pages_read, sum(if(is_read, term_count, 0))::BIGINT AS entries_read,
        sum(if(is_read, 0, term_count))::BIGINT AS entries_unread, bool_or(is_read AND says_last) AS reached_last,
        coalesce(max(total_pages), 0) AS most_pages
    FROM placed GROUP BY ALL),
audit AS (
    SELECT f.* EXCLUDE (reached_last, most_pages),
        if(reached_last, 'last_page', coalesce(s.page_state, 'absent')) AS end_reason, most_pages AS total_pages,
        end_reason IN ('last_page', 'empty') AND entries_unread = 0 AND pages_read > 0
            AND pages_read >= most_pages AS complete
    FROM feeds f LEFT JOIN states s ON s.vocabulary = f.vocabulary AND s.page_no = f.pages_read),
documents AS (
    SELECT url, first(doc ORDER BY attempt) FILTER (doc IS NOT NULL) AS doc, bool_or(status = 404) AS not_found
    FROM (SELECT *, {RESPONSE_JSON_SQL} AS doc FROM parent_docs) GROUP BY url),
listed_parents AS (
    SELECT url, pos, parent_ref, {decode_href_sql("parent_ref")} AS parent_iri
    FROM (SELECT url, pos, item ->> 'iri' AS parent_ref FROM ({items("documents")})) WHERE parent_ref <> '')
"""

ORDER_BY_LAST_ENTRY = "ORDER BY vocabulary DESC, page_no DESC, pos DESC"

_WITH_LINKS = f"""{WITH_FEEDS},
links AS (
    SELECT iri AS child_iri, vocabulary, url FROM entries WHERE valid AND url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iri {ORDER_BY_LAST_ENTRY}) = 1)
"""

FEED_PAGE_STATES_SQL = f"""{WITH_FEEDS}
SELECT vocabulary, page_no, attempts, used_attempt, page_state, term_count, page_number, total_pages FROM states
"""

FEED_ENTRIES_SQL = f"""{WITH_FEEDS}
SELECT vocabulary, page_no, pos, entry_no, obo_id, iri, label, description[1] AS description FROM raw_entries
"""

FEED_AUDIT_SQL = f"{WITH_FEEDS} SELECT * FROM audit"

FEED_REFETCH_LIST_SQL = f"""{WITH_FEEDS},
extents AS (
    SELECT vocabulary, max(page_no) AS highest, coalesce(max(total_pages), 0) AS total,
        arg_max(page_state, page_no) AS highest_state, max(page_no) FILTER (page_state = 'ok') AS highest_ok
    FROM states GROUP BY ALL),
wanted AS (
    SELECT *,
        unnest(generate_series(0, greatest(highest, total - 1) + (total = 0 AND highest_state = 'ok')::INT)) AS page_no
    FROM extents)
SELECT vocabulary, page_no, coalesce(page_state, 'absent') AS problem, coalesce(attempts, 0) AS attempts, last_status
FROM wanted LEFT JOIN states USING (vocabulary, page_no)
WHERE problem IN ('absent', 'failed') OR problem = 'empty' AND (page_no < total OR page_no < highest_ok)
"""

FEED_FIELD_SHAPES_SQL = f"""{WITH_FEEDS}
SELECT vocabulary, field_path,
    CASE coalesce(json_type(item, '$.' || field_path), '') WHEN '' THEN 'missing' WHEN 'NULL' THEN 'null'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type,
    count(*) AS entry_count
FROM ({items("pages")}), unnest(['obo_id', 'iri', 'label', 'description', 'synonyms', 'obo_xref', '_links.parents',
                                 'annotation.database_cross_reference']) f(field_path)
GROUP BY 1, 2, 3
"""

FEED_REPEATED_TERMS_SQL = f"""{WITH_FEEDS}
SELECT term_id, count(*) OVER term AS entry_count, count(DISTINCT vocabulary) OVER term AS vocabulary_count,
    count(DISTINCT content_hash) OVER term AS version_count, vocabulary, page_no, pos
FROM entries WHERE valid WINDOW term AS (PARTITION BY term_id)
QUALIFY entry_count > 1 AND row_number() OVER (PARTITION BY term_id {ORDER_BY_LAST_ENTRY}) = 1
"""

VANISHED_TERMS_SQL = f"""{WITH_FEEDS}
SELECT term_id, vocabulary, label, updated_at, (SELECT count(*) FROM term_edges WHERE parent_id = t.id) AS child_count
FROM terms t JOIN audit ON vocabulary = lower(split_part(term_id, ':', 1)) ANTI JOIN entries USING (term_id)
WHERE complete
"""

PARENT_DOCS_READ_SQL = f"{WITH_FEEDS} SELECT url, pos, parent_ref FROM listed_parents"

PARENT_LINKS_RESOLVE_SQL = f"""{_WITH_LINKS}
SELECT DISTINCT child_iri, parent_ref, url, parent_iri FROM links JOIN listed_parents USING (url)
"""

PARENT_FETCH_AUDIT_SQL = f"""{_WITH_LINKS}
SELECT vocabulary, count(*) AS links, count(p.url) AS with_parents, count(d.doc) - count(p.url) AS without_parents,
    count(*) FILTER (d.doc IS NULL AND d.not_found) AS not_found,
    count(d.url) FILTER (d.doc IS NULL AND d.not_found IS NOT TRUE) AS failed,
    count(*) - count(d.url) AS never_requested, count(d.doc) / count(*) AS success_rate
FROM links l LEFT JOIN documents d ON d.url = l.url
    LEFT JOIN (SELECT DISTINCT url FROM listed_parents) p ON p.url = l.url
GROUP BY vocabulary
"""
