"""DuckDB SQL equivalents of the queries in ``termlake.queries.loads``, excluding load-generated ids and messages."""

from termlake.queries.feeds_sql import ORDER_BY_LAST_ENTRY, WITH_FEEDS
from termlake.queries.records_sql import WITH_RECORDS
from termlake.schema import COUNTER_COLUMNS, STORED_TABLES


def with_load(mode: str, into_stored: bool, may_fail: bool = True) -> str:
    """Build CTEs that compute the catalog after one load, keyed by public ids."""
    return f"""{WITH_FEEDS},
    stored AS (SELECT * FROM terms WHERE {into_stored}),
    old_synonyms AS (SELECT t.term_id, synonym AS item FROM term_synonyms s JOIN stored t ON t.id = s.term_id),
    old_xrefs AS (SELECT t.term_id, mesh_id AS item FROM term_xrefs x JOIN stored t ON t.id = x.term_id),
    old_edges AS (
        SELECT c.term_id, p.term_id AS item
        FROM term_edges JOIN stored c ON c.id = child_id LEFT JOIN stored p ON p.id = parent_id),
    taken AS (SELECT * FROM entries WHERE '{mode}' <> 'test' OR entry_no <= 100),
    remaining AS (
        SELECT * FROM taken
        ANTI JOIN (SELECT * FROM stored WHERE '{mode}' = 'incremental') USING (term_id, content_hash)
        WHERE valid),
    fed AS (SELECT * FROM remaining QUALIFY row_number() OVER (PARTITION BY term_id {ORDER_BY_LAST_ENTRY}) = 1),
    merged AS (
        SELECT term_id, f.iri, f.label, f.description, f.content_hash,
            coalesce(s.created_at, TIMESTAMP '2025-02-01') AS created_at, TIMESTAMP '2025-02-01' AS updated_at,
            if(s.id IS NULL, 'inserted', 'updated') AS outcome
        FROM fed f LEFT JOIN stored s USING (term_id)
        UNION ALL SELECT * EXCLUDE (id), 'kept' FROM stored ANTI JOIN fed USING (term_id)),
    new_synonyms AS (SELECT term_id, unnest(synonyms) AS item FROM remaining EXCEPT SELECT * FROM old_synonyms),
    new_xrefs AS (
        SELECT term_id, unnest(mesh_ids) AS item FROM (
            SELECT * FROM remaining WHERE len([x FOR x IN structured_ids || string_ids IF x <> '']) > 0
            QUALIFY row_number() OVER (PARTITION BY term_id {ORDER_BY_LAST_ENTRY}) = 1)
        EXCEPT SELECT * FROM old_xrefs),
    new_edges AS (
        SELECT c.term_id, p.term_id AS item FROM (
            SELECT iri, url FROM remaining WHERE url IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY iri {ORDER_BY_LAST_ENTRY}) = 1) l
        JOIN listed_parents USING (url) JOIN merged c ON c.iri = l.iri JOIN merged p ON p.iri = parent_iri
        EXCEPT SELECT * FROM old_edges),
    verdict AS (
        SELECT count(*) = count(DISTINCT iri) AND count(*) FILTER (outcome = 'inserted' AND length(term_id) > 50) = 0
            AND NOT EXISTS (FROM new_xrefs WHERE length(item) > 50) OR NOT {may_fail} AS passed
        FROM merged),
    final_terms AS (
        SELECT merged.* FROM merged, verdict WHERE passed
        UNION ALL SELECT stored.* EXCLUDE (id), 'kept' FROM stored, verdict WHERE NOT passed),
    final_synonyms AS (FROM old_synonyms UNION ALL SELECT term_id, item FROM new_synonyms, verdict WHERE passed),
    final_edges AS (FROM old_edges UNION ALL SELECT term_id, item FROM new_edges, verdict WHERE passed),
    final_xrefs AS (FROM old_xrefs UNION ALL SELECT term_id, item FROM new_xrefs, verdict WHERE passed)
    """


def _per_term_aggregates_sql(aggregate: str, *aliases: str) -> str:
    tables = ("final_synonyms", "final_edges", "final_xrefs")
    return ", ".join(
        f"(SELECT {aggregate} FROM {table} c WHERE c.term_id = t.term_id) AS {alias}"
        for table, alias in zip(tables, aliases)
    )


CHILD_LISTS_SQL = _per_term_aggregates_sql(
    "coalesce(list(item ORDER BY item) FILTER (item IS NOT NULL), [])",
    "synonyms",
    "parents",
    "mesh_ids",
)
CHILD_COUNTS_SQL = _per_term_aggregates_sql(
    "count(*)", "synonym_count", "parent_count", "mesh_count"
)
_NEW_CATALOG_SQL = f"SELECT term_id, iri, label, description, content_hash, {CHILD_LISTS_SQL} FROM final_terms t"

LOAD_FULL_INITIAL_SQL = with_load("full", into_stored=False) + _NEW_CATALOG_SQL

LOAD_TEST_MODE_SQL = with_load("test", into_stored=False) + _NEW_CATALOG_SQL

LOAD_FULL_REFRESH_SQL = (
    with_load("full", into_stored=True)
    + f"SELECT *, {CHILD_LISTS_SQL} FROM final_terms t"
)

LOAD_INCREMENTAL_SQL = (
    with_load("incremental", into_stored=True)
    + f"SELECT *, {CHILD_LISTS_SQL} FROM final_terms t"
)

LOAD_RESTART_AFTER_STOP_SQL = f"""{with_load("incremental", into_stored=True)}
SELECT term_id, iri, label, content_hash, {CHILD_COUNTS_SQL} FROM final_terms t
"""

LOAD_RELEASE_NOTES_SQL = f"""{with_load("incremental", into_stored=True)},
old_texts AS (SELECT term_id, kind, item FROM stored UNPIVOT (item FOR kind IN (iri, label, description))),
new_texts AS (SELECT term_id, kind, item FROM final_terms UNPIVOT (item FOR kind IN (iri, label, description)))
SELECT *, 'removed' AS change FROM (FROM old_texts EXCEPT FROM new_texts)
UNION ALL SELECT *, 'added' FROM (FROM new_texts EXCEPT FROM old_texts)
UNION ALL SELECT term_id, 'synonym', item, 'added' FROM new_synonyms, verdict WHERE passed
UNION ALL SELECT term_id, 'parent', item, 'added' FROM new_edges, verdict WHERE passed
UNION ALL SELECT term_id, 'mesh', item, 'added' FROM new_xrefs, verdict WHERE passed
"""

LOAD_RECRAWL_SQL = f"""{with_load("incremental", into_stored=True)},
first_answers AS (
    SELECT vocabulary, page_no, min(attempt) AS used_attempt FROM requests WHERE status = 200 GROUP BY ALL),
unchanged_pages AS (
    SELECT vocabulary, page_no, count(*) AS entry_count
    FROM entries LEFT JOIN (SELECT DISTINCT term_id, content_hash, true AS held FROM final_terms)
        USING (term_id, content_hash)
    GROUP BY ALL HAVING bool_and(valid AND held IS NOT NULL)),
skipped AS (
    SELECT vocabulary, count(*) AS page_count, sum(entry_count)::BIGINT AS entry_count
    FROM unchanged_pages JOIN pages USING (vocabulary, page_no)
    JOIN first_answers USING (vocabulary, page_no, used_attempt) GROUP BY ALL)
SELECT vocabulary, pages_read, entries_read, coalesce(page_count, 0) AS pages_skipped,
    coalesce(entry_count, 0) AS entries_skipped
FROM feeds LEFT JOIN skipped USING (vocabulary)
"""

LOAD_ENTRY_POINT_SQL = " UNION ALL ".join(f"""({with_load(mode, into_stored=True)},
    counts AS (
        SELECT (SELECT count(*) FROM taken) AS fetched, (SELECT count(*) FROM remaining) AS loaded,
            (SELECT count(*) FROM merged WHERE outcome = 'inserted') AS inserted)
    SELECT '{mode}' AS execution_mode, if(passed, 'success', 'failed') AS status, fetched AS terms_fetched,
        inserted AS terms_inserted, loaded - inserted AS terms_updated, fetched - loaded AS terms_skipped
    FROM verdict, counts)""" for mode in ("full", "incremental", "test"))

LOAD_TWICE_SQL = f"""{with_load("full", into_stored=True)},
growth(table_name, rows_before, added, written) AS (
    SELECT 'terms', (SELECT count(*) FROM terms), count(*) FILTER (outcome = 'inserted'),
        count(*) FILTER (outcome <> 'kept')
    FROM merged
    UNION ALL SELECT 'term_synonyms', (SELECT count(*) FROM term_synonyms), count(*), 0 FROM new_synonyms
    UNION ALL SELECT 'term_edges', (SELECT count(*) FROM term_edges), count(*), 0 FROM new_edges
    UNION ALL SELECT 'term_xrefs', (SELECT count(*) FROM term_xrefs), count(*), 0 FROM new_xrefs)
SELECT table_name, rows_before, rows_before + if(passed, added, 0) AS rows_after_first,
    rows_after_first AS rows_after_second, if(passed, written, 0) AS rows_changed
FROM growth, verdict
UNION ALL SELECT 'load_runs', count(*), count(*) + 1, count(*) + 2, 0 FROM load_runs
"""

LOAD_POSTGRES_UPSERT_SQL = f"""{with_load("full", into_stored=True)},
added AS (
    SELECT 'term_synonyms', * FROM new_synonyms UNION ALL SELECT 'term_edges', * FROM new_edges
    UNION ALL SELECT 'term_xrefs', * FROM new_xrefs)
SELECT 'terms' AS table_name, term_id, iri AS item, label, description, content_hash, outcome
FROM final_terms WHERE outcome <> 'kept'
UNION ALL SELECT added.*, NULL, NULL, NULL, 'inserted' FROM added, verdict WHERE passed
"""

_CHILD_ROWS_TEMPLATE = """SELECT 'term_synonyms' AS table_name, * FROM {0}_synonyms
    UNION SELECT 'term_edges', * FROM {0}_edges WHERE item IS NOT NULL UNION SELECT 'term_xrefs', * FROM {0}_xrefs"""

CATALOG_SYNC_SQL = f"""{with_load("full", into_stored=True)},
gone AS (
    SELECT term_id, iri FROM terms JOIN audit ON vocabulary = lower(split_part(term_id, ':', 1))
    ANTI JOIN entries USING (term_id) WHERE complete),
mirrored AS (FROM merged ANTI JOIN gone USING (term_id)),
fed_links AS (
    SELECT fed.term_id, l.url FROM fed JOIN (
        SELECT iri, url FROM remaining WHERE url IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY iri {ORDER_BY_LAST_ENTRY}) = 1) l USING (iri)),
fed_synonyms AS (SELECT term_id, unnest(synonyms) AS item FROM remaining),
fed_xrefs AS (
    SELECT term_id, unnest(mesh_ids) AS item FROM (
        SELECT * FROM remaining WHERE len([x FOR x IN structured_ids || string_ids IF x <> '']) > 0
        QUALIFY row_number() OVER (PARTITION BY term_id {ORDER_BY_LAST_ENTRY}) = 1)),
fed_edges AS (
    SELECT l.term_id, p.term_id AS item FROM fed_links l JOIN listed_parents USING (url)
    JOIN mirrored p ON p.iri = parent_iri
    UNION SELECT term_id, item FROM old_edges JOIN fed_links USING (term_id)
    ANTI JOIN (FROM documents WHERE doc IS NOT NULL) USING (url)),
before AS ({_CHILD_ROWS_TEMPLATE.format("old")}),
after AS (
    FROM ({_CHILD_ROWS_TEMPLATE.format("fed")} UNION FROM before ANTI JOIN fed USING (term_id)) SEMI JOIN mirrored USING (term_id)
    WHERE table_name <> 'term_edges' OR item IN (SELECT term_id FROM mirrored)),
changes AS (
    SELECT *, 'inserted' AS action FROM (FROM after EXCEPT FROM before)
    UNION ALL SELECT *, 'deleted' FROM (FROM before EXCEPT FROM after)
    UNION ALL SELECT 'terms', *, 'deleted' FROM gone
    UNION ALL SELECT 'terms', term_id, iri, outcome FROM (
        SELECT term_id, iri, label, description, content_hash, outcome FROM mirrored WHERE outcome <> 'kept'
        EXCEPT SELECT term_id, iri, label, description, content_hash, 'updated' FROM terms))
FROM changes WHERE (SELECT count(*) = count(DISTINCT iri) FROM mirrored) AND NOT EXISTS (
    FROM changes WHERE action = 'inserted'
        AND length(CASE table_name WHEN 'terms' THEN term_id WHEN 'term_xrefs' THEN item END) > 50)
"""

_CHANGED_FIELDS_SQL = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in (
        "iri",
        "label",
        "description",
        "content_hash",
        "synonyms",
        "parents",
        "mesh_ids",
    )
)

CATALOG_COMPARE_SQL = f"""
SELECT term_id,
    CASE WHEN b.iri IS NULL THEN 'only_first' WHEN a.iri IS NULL THEN 'only_second' ELSE 'differs' END AS verdict,
    [name FOR name IN [{_CHANGED_FIELDS_SQL}] IF name IS NOT NULL AND a.iri IS NOT NULL AND b.iri IS NOT NULL] AS differing_fields
FROM ({LOAD_INCREMENTAL_SQL}) a FULL JOIN ({LOAD_FULL_INITIAL_SQL}) b USING (term_id)
WHERE verdict <> 'differs' OR len(differing_fields) > 0
"""

CATALOG_SQL_TABLES_SQL = f"""{WITH_RECORDS},
new_terms AS (FROM latest ANTI JOIN terms USING (term_id)),
new_edges AS (
    SELECT c.id, p.id FROM named_parents JOIN terms c ON c.iri = child_iri JOIN terms p ON p.iri = parent_iri
    EXCEPT SELECT child_id, parent_id FROM term_edges),
new_xrefs AS (
    SELECT id, unnest(mesh_ids) FROM records JOIN terms USING (term_id) EXCEPT SELECT term_id, mesh_id FROM term_xrefs),
new_runs AS (
    SELECT execution_id FROM run_events WHERE kind = 'open' AND execution_mode IN ('full', 'incremental', 'test')
    EXCEPT SELECT execution_id FROM load_runs)
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) + (SELECT count(*) FROM {new_rows_cte}) AS row_count,
        count(*) - count({column}) AS null_count,
        count(*) FILTER ({column} = {default}) + (SELECT count(*) FROM {new_rows_cte}) AS default_count
    FROM {table}"""
    for table, columns, default, new_rows_cte in [
        ("terms", ("created_at", "updated_at"), "NULL", "new_terms"),
        ("term_edges", ("relationship_type",), "'is_a'", "new_edges"),
        ("term_xrefs", ("source_db",), "'MSH'", "new_xrefs"),
        ("load_runs", COUNTER_COLUMNS, "0", "new_runs"),
    ]
    for column in columns
)

_ORDER_BY_LATEST = "ORDER BY fetched_at DESC, record_id DESC"

LOAD_BACKFILL_SQL = f"""{WITH_RECORDS.replace("WITH", "WITH RECURSIVE", 1)},
turns AS MATERIALIZED (SELECT *, dense_rank() OVER (PARTITION BY term_id ORDER BY execution_id) AS turn FROM records),
found AS (
    SELECT DISTINCT term_id, 1 AS turn, t.content_hash AS stored_hash FROM records LEFT JOIN terms t USING (term_id)
    UNION ALL
    SELECT term_id, found.turn + 1,
        coalesce(first(content_hash {_ORDER_BY_LATEST}) FILTER (content_hash IS DISTINCT FROM stored_hash), stored_hash)
    FROM found JOIN turns USING (term_id, turn) GROUP BY term_id, found.turn, stored_hash),
loaded AS (SELECT * FROM turns JOIN found USING (term_id, turn) WHERE content_hash IS DISTINCT FROM stored_hash),
versions AS (
    SELECT term_id, iri, label, description, content_hash, execution_id FROM loaded
    QUALIFY row_number() OVER (PARTITION BY term_id, execution_id {_ORDER_BY_LATEST}) = 1
    UNION ALL SELECT term_id, iri, label, description, content_hash, NULL FROM terms),
periods AS (
    SELECT *, lead(execution_id) OVER (PARTITION BY term_id ORDER BY execution_id NULLS FIRST) AS next_id,
        count(execution_id) OVER (PARTITION BY term_id) AS write_count
    FROM versions),
links AS (
    SELECT record_id, execution_id AS load_id FROM loaded WHERE len(parent_refs) > 0
    QUALIFY row_number() OVER (PARTITION BY iri, execution_id {_ORDER_BY_LATEST}) = 1),
final_edges AS (
    SELECT c.term_id, p.term_id AS item, NULL::BIGINT AS missing_id FROM links JOIN named_parents USING (record_id)
    JOIN periods c ON c.iri = child_iri AND coalesce(c.execution_id <= load_id AND load_id < c.next_id, true)
    JOIN periods p ON p.iri = parent_iri AND coalesce(p.execution_id <= load_id AND load_id < p.next_id, true)
    UNION SELECT c.term_id, p.term_id, if(p.id IS NULL, parent_id, NULL)
    FROM term_edges JOIN terms c ON c.id = child_id LEFT JOIN terms p ON p.id = parent_id),
final_synonyms AS (
    SELECT term_id, unnest(synonyms) FROM loaded
    UNION SELECT t.term_id, synonym FROM term_synonyms s JOIN terms t ON t.id = s.term_id),
final_xrefs AS (
    SELECT term_id, unnest(mesh_ids) FROM (
        SELECT * FROM loaded WHERE len([x FOR x IN structured_ids || string_ids IF x <> '']) > 0
        QUALIFY row_number() OVER (PARTITION BY term_id, execution_id {_ORDER_BY_LATEST}) = 1)
    UNION SELECT t.term_id, mesh_id FROM term_xrefs x JOIN terms t ON t.id = x.term_id)
SELECT term_id, iri, label, description, content_hash, write_count, execution_id AS last_execution_id, {CHILD_COUNTS_SQL}
FROM periods t WHERE next_id IS NULL
"""

CATALOG_BACKUP_RESTORE_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
        {f"coalesce(sum(length({name})), 0)" if data_type == "string" else "NULL"}::BIGINT AS total_chars
    FROM {table.name}"""
    for table in STORED_TABLES
    for name, data_type in table.columns.items()
)


def _copy_field_sql(name: str) -> str:
    escaped_sql = rf"replace({name}::VARCHAR, '\', '\\')"
    for char_code, letter in enumerate("btnvfr", start=8):
        escaped_sql = rf"replace({escaped_sql}, chr({char_code}), '\{letter}')"
    return rf"coalesce({escaped_sql}, '\N')"


CATALOG_POSTGRES_EXPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, concat_ws(chr(9), {", ".join(map(_copy_field_sql, table.columns))}) AS line
    FROM {table.name}"""
    for table in STORED_TABLES
)

# The catalog before and after an incremental load and the deletion of retired terms, both excluding orphan rows.
WITH_RETIRED_DELETED = f"""{with_load("incremental", into_stored=True)},
live_terms AS (FROM final_terms WHERE NOT starts_with(label, 'obsolete_')),
old_links(table_name, term_id, item) AS (
    SELECT 'term_synonyms', * FROM old_synonyms UNION ALL SELECT 'term_xrefs', * FROM old_xrefs
    UNION ALL SELECT 'term_edges', * FROM old_edges WHERE item IS NOT NULL),
live_links(table_name, term_id, item) AS (
    FROM (SELECT 'term_synonyms', * FROM final_synonyms UNION ALL SELECT 'term_xrefs', * FROM final_xrefs
          UNION ALL SELECT 'term_edges', * FROM final_edges WHERE item IN (SELECT term_id FROM live_terms))
    SEMI JOIN live_terms USING (term_id))
"""

CATALOG_POSTGRES_SYNC_SQL = f"""{WITH_RETIRED_DELETED}
SELECT table_name, 'written' AS action, term_id, item FROM (FROM live_links EXCEPT FROM old_links)
UNION ALL SELECT table_name, 'removed', term_id, item FROM (FROM old_links EXCEPT FROM live_links)
UNION ALL SELECT 'terms', 'written', term_id, NULL FROM live_terms WHERE outcome <> 'kept'
UNION ALL SELECT 'terms', 'removed', term_id, NULL FROM stored ANTI JOIN live_terms USING (term_id)
"""

CATALOG_COMPARE_REFRESH_SQL = f"""{WITH_RETIRED_DELETED},
unequal_links AS (
    SELECT term_id, list(table_name) AS changed
    FROM ((FROM old_links EXCEPT FROM live_links) UNION ALL (FROM live_links EXCEPT FROM old_links)) GROUP BY 1),
compared AS (
    SELECT term_id, [field FOR field IN [
        if(a.iri <> b.iri, 'iri', NULL), if(a.label <> b.label, 'label', NULL),
        if(a.description IS DISTINCT FROM b.description, 'description', NULL),
        if(a.content_hash IS DISTINCT FROM b.content_hash, 'content_hash', NULL),
        if(list_contains(changed, 'term_synonyms'), 'synonyms', NULL),
        if(list_contains(changed, 'term_edges'), 'parents', NULL),
        if(list_contains(changed, 'term_xrefs'), 'mesh_ids', NULL)] IF field IS NOT NULL] AS differing_fields
    FROM stored a JOIN live_terms b USING (term_id) LEFT JOIN unequal_links USING (term_id))
SELECT term_id, 'differs' AS verdict, differing_fields FROM compared WHERE len(differing_fields) > 0
UNION ALL SELECT term_id, 'only_first', [] FROM stored ANTI JOIN live_terms USING (term_id)
UNION ALL SELECT term_id, 'only_second', [] FROM live_terms ANTI JOIN stored USING (term_id)
"""
