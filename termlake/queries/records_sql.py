"""DuckDB SQL equivalents of ``termlake.queries.records``, plus cleaning rules shared with other SQL modules.

The ``id`` column is omitted wherever a query may assign arbitrary new ids.
"""

_WHITESPACE_PATTERN = r"[\p{Z}\x09-\x0d\x1c-\x1f\x85]+"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def decode_href_sql(href: str) -> str:
    return f"""CASE WHEN contains({href}, '?iri=') THEN split_part(split_part({href}, '?iri=', 2), '&', 1)
        WHEN contains({href}, '/terms/') THEN replace(replace(split_part({href}, '/terms/', 2), '%3A', ':'), '%2F', '/')
        ELSE {href} END"""


def _sorted_concat_sql(list_expr: str) -> str:
    return f"coalesce(array_to_string(list_sort([x FOR x IN {list_expr} IF x <> '']), ','), '')"


def clean_terms_sql(raw_table: str) -> str:
    """Build a SELECT that normalizes every term in ``raw_table`` to the stored schema and adds a ``valid`` flag."""
    return f"""
    SELECT *, coalesce(term_id <> '' AND iri <> '' AND label <> '', false) AS valid,
        label || '|' || coalesce(description, '') || '|' || {_sorted_concat_sql("raw_synonyms")} || '|' AS content,
        sha256(content) AS content_hash,
        [x FOR x IN [{trim_sql("y")} FOR y IN raw_synonyms] IF x <> ''] AS synonyms,
        [x FOR x IN [{trim_sql("y")} FOR y IN structured_ids || string_ids] IF x <> ''] AS mesh_ids
    FROM (
        SELECT r.* EXCLUDE (iri, label, description, synonyms),
            {trim_sql("r.obo_id")} AS term_id, {trim_sql("r.iri")} AS iri, {trim_sql("r.label")} AS label,
            if(r.description[1] = '', '', nullif({trim_sql("r.description[1]")}, '')) AS description,
            coalesce(r.synonyms, []) AS raw_synonyms,
            coalesce([x.id FOR x IN obo_xref IF regexp_matches(upper(x.database), 'ME?SH')], []) AS structured_ids,
            coalesce([x[5:] FOR x IN annotation.database_cross_reference IF x[:4] = 'MSH:'], []) AS string_ids
        FROM {raw_table} r)"""


WITH_RECORDS = f"""
WITH once AS (SELECT DISTINCT * FROM term_records),
all_records AS ({clean_terms_sql("once")}),
records AS (SELECT * FROM all_records WHERE valid),
latest AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY term_id ORDER BY fetched_at DESC, record_id DESC) = 1),
named_parents AS (
    SELECT DISTINCT record_id, fetched_at, term_id, iri AS child_iri, {decode_href_sql("href")} AS parent_iri
    FROM (SELECT *, unnest(parent_refs) AS href FROM records) WHERE href <> ''),
verdicts AS (
    SELECT r.record_id, r.execution_id, r.term_id, r.content_hash, t.content_hash AS stored_hash,
        CASE WHEN NOT valid THEN 'rejected' WHEN t.id IS NULL THEN 'new'
             WHEN t.content_hash = r.content_hash THEN 'unchanged' ELSE 'changed' END AS verdict
    FROM all_records r LEFT JOIN terms t USING (term_id))
"""

TERMS_NORMALIZE_SQL = (
    f"{WITH_RECORDS} SELECT record_id, term_id, iri, label, description FROM records"
)

TERMS_REJECTS_SQL = f"""
SELECT DISTINCT record_id, execution_id, obo_id, iri, label,
    concat_ws(',', if({trim_sql("obo_id")} <> '', NULL, 'obo_id'), if({trim_sql("iri")} <> '', NULL, 'iri'),
              if({trim_sql("label")} <> '', NULL, 'label')) AS missing_fields
FROM term_records WHERE missing_fields <> ''
"""

SYNONYMS_NORMALIZE_SQL = f"""{WITH_RECORDS}
SELECT term_id, synonym, count(DISTINCT record_id) AS record_count
FROM (SELECT term_id, record_id, unnest(synonyms) AS synonym FROM records) GROUP BY ALL
"""

XREFS_EXTRACT_SQL = f"""{WITH_RECORDS}
SELECT term_id, {trim_sql("raw_id")} AS mesh_id, 'MSH' AS source_db,
    if(count(DISTINCT form) = 2, 'both', min(form)) AS found_in
FROM (SELECT term_id, unnest(structured_ids) AS raw_id, 'structured' AS form FROM records
      UNION ALL SELECT term_id, unnest(string_ids), 'string' FROM records)
WHERE mesh_id <> '' GROUP BY 1, 2
"""

CHILD_ROWS_REJECTED_SQL = f"""{WITH_RECORDS},
items AS (
    SELECT kind, CASE WHEN coalesce(term_id, '') = '' THEN 'blank_term_id'
                      WHEN coalesce({trim_sql("item")}, '') = '' THEN 'blank_value'
                      WHEN term_id NOT IN (SELECT term_id FROM terms) THEN 'unknown_term'
                      ELSE 'accepted' END AS verdict
    FROM (SELECT 'synonym' AS kind, term_id, unnest(raw_synonyms) AS item FROM all_records
          UNION ALL SELECT 'xref', term_id, unnest(structured_ids || string_ids) FROM all_records))
SELECT kind, verdict, (SELECT count(*) FROM items i WHERE i.kind = k.kind AND i.verdict = v.verdict) AS item_count
FROM unnest(['synonym', 'xref']) k(kind),
    unnest(['blank_term_id', 'blank_value', 'unknown_term', 'accepted']) v(verdict)
"""

HREF_TO_IRI_SQL = f"""
SELECT DISTINCT href,
    CASE WHEN contains(href, '?iri=') THEN 'query' WHEN contains(href, '/terms/') THEN 'path'
        ELSE 'plain' END AS href_form,
    {decode_href_sql("href")} AS iri
FROM (SELECT unnest(parent_refs) AS href FROM term_records) WHERE href <> ''
"""

TERM_HASHES_SQL = f"""{WITH_RECORDS}
SELECT record_id, term_id, content_hash, sha256(content || {_sorted_concat_sql("parent_refs")}) AS hash_with_parents FROM records
"""

LAST_WINS_DEDUPE_SQL = f"""{WITH_RECORDS}
SELECT term_id, record_id, fetched_at, iri, label, description,
    (SELECT count(*) FROM records r WHERE r.term_id = l.term_id) AS record_count
FROM latest l
"""

TERM_VERSION_HISTORY_SQL = f"""{WITH_RECORDS},
marked AS (
    SELECT *, content_hash IS DISTINCT FROM
        lag(content_hash) OVER (PARTITION BY term_id ORDER BY fetched_at, record_id) AS opens
    FROM records),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY term_id ORDER BY fetched_at, record_id) AS version_no
    FROM marked)
SELECT term_id, version_no, content_hash, min(label) FILTER (opens) AS label, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY term_id ORDER BY version_no) AS valid_to, count(*) AS record_count
FROM numbered GROUP BY term_id, version_no, content_hash
"""

INCREMENTAL_DIFF_SQL = f"""{WITH_RECORDS}
SELECT record_id, term_id, content_hash, stored_hash, verdict FROM verdicts WHERE verdict <> 'rejected'
"""

RUN_COUNTERS_SQL = f"""{WITH_RECORDS}
SELECT execution_id, count(*) AS terms_fetched,
    count(DISTINCT term_id) FILTER (verdict = 'new') AS terms_inserted,
    count(*) FILTER (verdict IN ('new', 'changed')) - terms_inserted AS terms_updated,
    count(*) FILTER (verdict IN ('rejected', 'unchanged')) AS terms_skipped,
    count(*) FILTER (verdict = 'rejected') AS terms_rejected,
    count(*) FILTER (verdict = 'unchanged') AS terms_unchanged
FROM verdicts GROUP BY execution_id
"""

EDGES_UNRESOLVED_SQL = f"""{WITH_RECORDS}
SELECT child_iri, parent_iri,
    CASE WHEN c.id IS NULL AND p.id IS NULL THEN 'both' WHEN c.id IS NULL THEN 'child'
        ELSE 'parent' END AS missing_side,
    count(*) AS record_count, min(fetched_at) AS first_seen_at
FROM named_parents LEFT JOIN terms c ON c.iri = child_iri LEFT JOIN terms p ON p.iri = parent_iri
WHERE c.id IS NULL OR p.id IS NULL GROUP BY ALL
"""

INCREMENTAL_MISSED_LINKS_SQL = f"""{WITH_RECORDS},
skipped AS (SELECT l.*, t.id, t.iri AS stored_iri FROM latest l JOIN terms t USING (term_id, content_hash))
SELECT term_id, 'iri' AS kind, iri AS item FROM skipped WHERE iri <> stored_iri
UNION
SELECT s.term_id, 'mesh', s.mesh_id FROM (SELECT term_id, id, unnest(mesh_ids) AS mesh_id FROM skipped) s
    ANTI JOIN term_xrefs x ON x.term_id = s.id AND x.mesh_id = s.mesh_id
UNION
SELECT s.term_id, 'parent', p.term_id FROM skipped s JOIN named_parents USING (record_id)
    JOIN terms p ON p.iri = parent_iri
    ANTI JOIN term_edges e ON e.child_id = s.id AND e.parent_id = p.id
"""

PUBLISH_GATE_SQL = f"""{WITH_RECORDS},
writes AS (
    SELECT execution_id, term_id, iri FROM records
    QUALIFY row_number() OVER (PARTITION BY execution_id, term_id ORDER BY fetched_at DESC, record_id DESC) = 1),
holders AS (
    SELECT * FROM writes
    UNION SELECT w.execution_id, t.term_id, t.iri FROM writes w JOIN terms t USING (iri)
        ANTI JOIN writes o ON o.execution_id = w.execution_id AND o.term_id = t.term_id),
contested AS (SELECT execution_id, iri FROM holders GROUP BY ALL HAVING count(*) > 1),
pairs AS (SELECT DISTINCT execution_id, term_id, unnest(mesh_ids) AS mesh_id FROM records),
counted AS (
    SELECT execution_id,
        (SELECT count(*) FROM writes w WHERE w.execution_id = d.execution_id) AS term_count,
        (SELECT count(*) FROM writes w JOIN contested USING (execution_id, iri)
         WHERE w.execution_id = d.execution_id) AS iri_conflicts,
        (SELECT count(*) FROM writes w WHERE w.execution_id = d.execution_id AND length(term_id) > 50) AS long_term_ids,
        (SELECT count(*) FROM pairs p WHERE p.execution_id = d.execution_id AND length(mesh_id) > 50) AS long_mesh_ids
    FROM (SELECT DISTINCT execution_id FROM term_records) d)
SELECT *, if(iri_conflicts + long_term_ids + long_mesh_ids > 0, 'failed', 'success') AS status FROM counted
"""

TERMS_UPSERT_SQL = f"""{WITH_RECORDS}
SELECT term_id, l.iri, l.label, l.description, l.content_hash,
    coalesce(t.created_at, TIMESTAMP '2025-02-01') AS created_at, TIMESTAMP '2025-02-01' AS updated_at,
    if(t.id IS NULL, 'inserted', 'updated') AS outcome
FROM latest l LEFT JOIN terms t USING (term_id)
UNION ALL SELECT * EXCLUDE (id), 'kept' FROM terms ANTI JOIN latest USING (term_id)
"""

SYNONYMS_INSERT_IGNORE_SQL = f"""{WITH_RECORDS}
SELECT term_id, synonym, synonym_type, false AS added FROM term_synonyms
UNION ALL SELECT *, NULL, true FROM (
    SELECT id, unnest(synonyms) FROM records JOIN terms USING (term_id)
    EXCEPT SELECT term_id, synonym FROM term_synonyms)
"""

EDGES_INSERT_IGNORE_SQL = f"""{WITH_RECORDS}
SELECT child_id, parent_id, relationship_type, false AS added FROM term_edges
UNION ALL SELECT *, 'is_a', true FROM (
    SELECT c.id AS child_id, p.id FROM named_parents JOIN terms c ON c.iri = child_iri
        JOIN terms p ON p.iri = parent_iri
    EXCEPT SELECT child_id, parent_id FROM term_edges)
"""

XREFS_INSERT_IGNORE_SQL = f"""{WITH_RECORDS}
SELECT term_id, mesh_id, source_db, false AS added FROM term_xrefs
UNION ALL SELECT *, 'MSH', true FROM (
    SELECT id, unnest(mesh_ids) FROM records JOIN terms USING (term_id) EXCEPT SELECT term_id, mesh_id FROM term_xrefs)
"""

STALE_CHILDREN_PRUNE_SQL = f"""{WITH_RECORDS},
owners AS (SELECT l.*, t.id AS owner FROM latest l JOIN terms t USING (term_id))
SELECT 'term_synonyms' AS table_name, s.id, o.term_id, synonym AS item
FROM term_synonyms s JOIN owners o ON s.term_id = owner WHERE NOT list_contains(synonyms, synonym)
UNION ALL
SELECT 'term_xrefs', x.id, o.term_id, mesh_id
FROM term_xrefs x JOIN owners o ON x.term_id = owner WHERE NOT list_contains(mesh_ids, mesh_id)
UNION ALL
SELECT 'term_edges', e.id, o.term_id, p.term_id
FROM term_edges e JOIN owners o ON e.child_id = owner JOIN terms p ON p.id = e.parent_id
    ANTI JOIN named_parents n ON n.record_id = o.record_id AND n.parent_iri = p.iri
WHERE o.parent_refs IS NOT NULL
"""
