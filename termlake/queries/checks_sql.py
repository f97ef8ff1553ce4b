"""DuckDB reference queries for ``termlake.queries.checks``. Constraints are redefined here to also test the schema."""

from termlake.queries.records_sql import WITH_RECORDS

_UNIQUE_KEYS = {
    "terms": "id term_id iri",
    "term_synonyms": "id term_id,synonym",
    "term_edges": "id child_id,parent_id",
    "term_xrefs": "id term_id,mesh_id",
    "load_runs": "execution_id",
    "term_records": "record_id obo_id iri",
    "run_events": "execution_id,kind",
}

_REQUIRED_COLUMNS = (
    ("terms", "id term_id iri label created_at updated_at", "true"),
    ("term_synonyms", "id term_id synonym", "true"),
    ("term_edges", "id child_id parent_id", "true"),
    ("term_xrefs", "id term_id mesh_id", "true"),
    ("load_runs", "execution_id started_at execution_mode status", "true"),
    ("term_records", "obo_id iri label", "true"),
    ("run_events", "execution_mode", "kind = 'open'"),
    ("run_events", "status", "kind = 'close'"),
)

ORPHAN_SYNONYMS_SQL = "SELECT id, term_id, synonym FROM term_synonyms WHERE term_id NOT IN (SELECT id FROM terms)"

ORPHAN_XREFS_SQL = "SELECT id, term_id, mesh_id, source_db FROM term_xrefs WHERE term_id NOT IN (SELECT id FROM terms)"

ORPHAN_EDGES_SQL = """
SELECT e.id, child_id, parent_id,
    CASE WHEN c.id IS NULL AND p.id IS NULL THEN 'both' WHEN c.id IS NULL THEN 'child' ELSE 'parent' END AS missing_side
FROM term_edges e LEFT JOIN terms c ON c.id = child_id LEFT JOIN terms p ON p.id = parent_id
WHERE c.id IS NULL OR p.id IS NULL
"""

ORPHANS_PURGE_SQL = f"""
SELECT 'term_synonyms' AS table_name, id FROM ({ORPHAN_SYNONYMS_SQL})
UNION ALL SELECT 'term_edges', id FROM ({ORPHAN_EDGES_SQL})
UNION ALL SELECT 'term_xrefs', id FROM ({ORPHAN_XREFS_SQL})
"""

VERIFY_CATALOG_SQL = f"""
SELECT *, orphaned_synonyms + orphaned_relationships + orphaned_mesh_refs = 0 AS passed
FROM (SELECT count(*) AS total_terms FROM terms),
    (SELECT count(*) AS total_synonyms FROM term_synonyms),
    (SELECT count(*) AS total_relationships FROM term_edges),
    (SELECT count(*) AS total_mesh_refs FROM term_xrefs),
    (SELECT count(*) AS orphaned_synonyms FROM ({ORPHAN_SYNONYMS_SQL})),
    (SELECT count(*) AS orphaned_relationships FROM ({ORPHAN_EDGES_SQL})),
    (SELECT count(*) AS orphaned_mesh_refs FROM ({ORPHAN_XREFS_SQL}))
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in ("term_edges", "term_synonyms", "term_xrefs", "terms")
)

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS key_columns, coalesce(sum(n), 0)::BIGINT AS rows_checked,
        count(*) FILTER (n > 1) AS repeated_keys, rows_checked - count(*) AS surplus_rows
    FROM (SELECT count(*) AS n FROM (SELECT {key} FROM {table}) WHERE COLUMNS(*) IS NOT NULL GROUP BY {key})"""
    for table, keys in _UNIQUE_KEYS.items()
    for key in keys.split()
)

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows_checked,
        count(*) - count({column}) AS null_count FROM {table} WHERE {predicate}"""
    for table, columns, predicate in _REQUIRED_COLUMNS
    for column in columns.split()
)

_RUN_VALUES_SQL = """
    SELECT table_name, row_id, unnest(['execution_mode', 'status']) AS column_name,
        unnest([execution_mode, status]) AS bad_value
    FROM (SELECT 'load_runs' AS table_name, execution_id AS row_id, execution_mode, status FROM load_runs
          UNION SELECT 'run_events', event_id, execution_mode, status FROM run_events)
"""

CHECK_ENUM_SQL = f"""
SELECT * FROM ({_RUN_VALUES_SQL})
WHERE NOT list_contains(if(column_name = 'status', ['running', 'success', 'failed'], ['full', 'incremental', 'test']),
    bad_value)
"""

CHECK_LENGTH_SQL = f"""{WITH_RECORDS},
limited AS (
    SELECT *, 20 AS max_chars FROM ({_RUN_VALUES_SQL})
    UNION SELECT 'terms', id, 'term_id', term_id, 50 FROM terms
    UNION SELECT 'terms', id, 'content_hash', content_hash, 64 FROM terms
    UNION SELECT 'term_synonyms', id, 'synonym_type', synonym_type, 50 FROM term_synonyms
    UNION SELECT 'term_edges', id, 'relationship_type', relationship_type, 50 FROM term_edges
    UNION SELECT 'term_xrefs', id, 'mesh_id', mesh_id, 50 FROM term_xrefs
    UNION SELECT 'term_xrefs', id, 'source_db', source_db, 20 FROM term_xrefs
    UNION SELECT 'term_records', record_id, 'term_id', term_id, 50 FROM records
    UNION SELECT 'term_records', record_id, 'mesh_id', unnest(mesh_ids), 50 FROM records)
SELECT table_name, row_id, column_name, bad_value, length(bad_value)::INT AS char_count, max_chars
FROM limited WHERE char_count > max_chars
"""

IRI_CONFLICTS_SQL = f"""{WITH_RECORDS}
SELECT iri, term_id, count(*) OVER (PARTITION BY iri) AS term_count, bool_or(stored) AS is_stored,
    count(*) FILTER (NOT stored) AS record_count
FROM (SELECT iri, term_id, true AS stored FROM terms UNION ALL SELECT iri, term_id, false FROM records)
GROUP BY iri, term_id QUALIFY term_count > 1
"""

_NORMALIZED_ID_SQL = r"lower(regexp_replace(term_id, '\p{Cf}', '', 'g')) AS look"

LOOKALIKE_TERM_IDS_SQL = f"""{WITH_RECORDS},
looks AS (SELECT {_NORMALIZED_ID_SQL}, min(term_id) AS stored_term_id, min_by(iri, term_id) AS stored_iri FROM terms GROUP BY 1)
SELECT term_id, stored_term_id, bool_or(iri = stored_iri) AS same_iri, count(*) AS record_count
FROM (SELECT *, {_NORMALIZED_ID_SQL} FROM records ANTI JOIN terms USING (term_id)) JOIN looks USING (look)
GROUP BY 1, 2
"""
