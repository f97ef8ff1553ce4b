"""DuckDB reference queries for ``termlake.queries.catalog``."""

from termlake.queries.loads_sql import WITH_RETIRED_DELETED
from termlake.queries.records_sql import WITH_RECORDS


def lower_case_sql(expr: str) -> str:
    """Build SQL for Unicode default lowercasing. DuckDB's ``lower`` lacks the dotted I and final sigma rules."""
    final_sigma = (
        rf"regexp_replace({expr}, '([\p{{Lu}}\p{{Ll}}]\pM*)Σ(\PL|$)', '\1ς\2', 'g')"
    )
    return f"lower(replace({final_sigma}, 'İ', 'i' || chr(775)))"


def _paginate_sql(query: str, group_col: str) -> str:
    return f"""
    SELECT {group_col}, position // 20 AS page_no, list(term_id ORDER BY term_id) AS term_ids, term_count
    FROM (SELECT *, row_number() OVER (PARTITION BY {group_col} ORDER BY term_id) - 1 AS position,
              count(*) OVER (PARTITION BY {group_col}) AS term_count
          FROM ({query}))
    GROUP BY ALL"""


TERM_PROFILE_ARRAYS_SQL = """
SELECT term_id, label,
    (SELECT list(synonym ORDER BY synonym) FROM term_synonyms s WHERE s.term_id = t.id) AS synonyms,
    (SELECT list(p.term_id ORDER BY p.term_id) FROM term_edges JOIN terms p ON p.id = parent_id
     WHERE child_id = t.id) AS parents,
    (SELECT list(mesh_id ORDER BY mesh_id) FROM term_xrefs x WHERE x.term_id = t.id) AS mesh_refs
FROM terms t
"""

TERM_PROFILE_COUNTS_SQL = """
SELECT term_id, label, description,
    (SELECT count(DISTINCT synonym) FROM term_synonyms s WHERE s.term_id = t.id) AS synonym_count,
    (SELECT count(DISTINCT parent_id) FROM term_edges WHERE child_id = t.id) AS parent_count,
    (SELECT count(DISTINCT mesh_id) FROM term_xrefs x WHERE x.term_id = t.id) AS mesh_xref_count
FROM terms t
"""

TERM_POINT_PROFILE_SQL = f"{TERM_PROFILE_COUNTS_SQL} WHERE term_id = 'CORE:0000003'"

VOCABULARY_COVERAGE_SQL = """
SELECT lower(split_part(term_id, ':', 1)) AS vocabulary, count(*) AS term_count,
    count(nullif(description, '')) AS with_description,
    count(*) FILTER (id IN (SELECT term_id FROM term_synonyms)) AS with_synonym,
    count(*) FILTER (id IN (
        SELECT child_id FROM term_edges JOIN terms p ON p.id = parent_id AND p.id <> child_id)) AS with_parent,
    count(*) FILTER (id IN (SELECT term_id FROM term_xrefs)) AS with_mesh,
    count(*) FILTER (id IN (SELECT term_id FROM term_xrefs)) / count(*) AS mesh_share
FROM terms GROUP BY 1
"""

XREF_LISTING_SQL = "SELECT t.term_id, mesh_id, label, source_db FROM term_xrefs x JOIN terms t ON t.id = x.term_id"

XREF_REVERSE_SQL = f"""
SELECT mesh_id, count(*) AS term_count, list(term_id ORDER BY term_id) AS term_ids FROM ({XREF_LISTING_SQL}) GROUP BY 1
"""

XREF_REVERSE_PAGES_SQL = _paginate_sql(XREF_LISTING_SQL, "mesh_id")

SAME_CONTENT_GROUPS_SQL = """
SELECT content_hash, count(*) AS term_count, min(term_id) AS first_term_id, first(label ORDER BY term_id) AS label,
    list(term_id ORDER BY term_id) AS term_ids
FROM terms WHERE content_hash IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

SAME_CONTENT_PAGES_SQL = _paginate_sql(
    f"SELECT content_hash, unnest(term_ids) AS term_id FROM ({SAME_CONTENT_GROUPS_SQL})",
    "content_hash",
)

SAME_CONTENT_MERGE_SQL = """
WITH moves AS (
    SELECT id, term_id, first(id) OVER (PARTITION BY content_hash ORDER BY term_id) AS kept_id
    FROM terms WHERE content_hash IS NOT NULL QUALIFY id <> kept_id),
child_rows(table_name, id, old_owner, old_parent, item) AS (
    SELECT 'term_synonyms', id, term_id, NULL::BIGINT, synonym FROM term_synonyms
    UNION ALL SELECT 'term_edges', id, child_id, parent_id, NULL FROM term_edges
    UNION ALL SELECT 'term_xrefs', id, term_id, NULL, mesh_id FROM term_xrefs),
redirected AS (
    SELECT table_name, r.id, coalesce(o.term_id, p.term_id) AS caused_by, item,
        coalesce(o.kept_id, old_owner) AS owner_id, coalesce(p.kept_id, old_parent) AS parent_id
    FROM child_rows r LEFT JOIN moves o ON o.id = old_owner LEFT JOIN moves p ON p.id = old_parent),
judged AS (
    SELECT *, owner_id IS DISTINCT FROM parent_id AND row_number() OVER (
        PARTITION BY table_name, owner_id, parent_id, item ORDER BY caused_by IS NOT NULL, id) = 1 AS stays
    FROM redirected)
SELECT table_name, id, caused_by, if(stays, 'moved', 'deleted') AS action, owner_id, parent_id
FROM judged WHERE caused_by IS NOT NULL
UNION ALL SELECT 'terms', id, term_id, 'deleted', kept_id, NULL FROM moves
"""

NAME_INDEX_SQL = f"""
SELECT {lower_case_sql("name")} AS name_key, count(DISTINCT term_id) AS term_count,
    count(*) FILTER (is_label) AS label_count,
    first(term_id ORDER BY is_label DESC, term_id) AS best_term_id
FROM (SELECT label AS name, term_id, true AS is_label FROM terms
      UNION ALL SELECT synonym, t.term_id, false FROM term_synonyms s JOIN terms t ON t.id = s.term_id)
GROUP BY 1
"""

RECENTLY_UPDATED_SQL = """
SELECT term_id, row_number() OVER (ORDER BY updated_at DESC, term_id)::INT AS rank_no, label, updated_at
FROM terms QUALIFY rank_no <= 100
"""

TERMS_CHANGED_SINCE_FULL_SQL = """
SELECT term_id, if(cutoff_at IS NULL OR created_at > cutoff_at, 'created', 'updated') AS change_kind,
    iri, label, description, updated_at, cutoff_at
FROM terms, (SELECT max(completed_at) FILTER (status = 'success' AND execution_mode = 'full') AS cutoff_at
    FROM load_runs)
WHERE cutoff_at IS NULL OR updated_at > cutoff_at
"""

CASCADE_DELETE_SQL = """
WITH doomed AS (SELECT id, term_id FROM terms WHERE starts_with(label, 'obsolete_'))
SELECT 'terms' AS table_name, id, term_id AS caused_by FROM doomed
UNION ALL SELECT 'term_synonyms', s.id, d.term_id FROM term_synonyms s JOIN doomed d ON d.id = s.term_id
UNION ALL SELECT 'term_xrefs', x.id, d.term_id FROM term_xrefs x JOIN doomed d ON d.id = x.term_id
UNION ALL SELECT 'term_edges', e.id, first(d.term_id ORDER BY d.id <> child_id)
    FROM (SELECT *, unnest([child_id, parent_id]) AS touched FROM term_edges) e JOIN doomed d ON d.id = touched
        GROUP BY e.id
"""

CATALOG_LOOKUPS_SQL = """
WITH found(lookup, id) AS (
    SELECT 'iri', id FROM terms WHERE iri = 'http://vocab.example/core/CORE_0000003'
    UNION SELECT 'parent', child_id FROM term_edges JOIN terms p ON p.id = parent_id WHERE p.term_id = 'CORE:0000003'
    UNION SELECT 'mesh', term_id FROM term_xrefs WHERE mesh_id IN ('Z0000000001', 'Z0000000020')
    UNION SELECT 'updated', id FROM terms WHERE updated_at >= '2024-12-15' AND updated_at < '2025-01-01')
SELECT lookup, id, term_id, iri, label, updated_at FROM found JOIN terms USING (id)
"""

CATALOG_LOOKUPS_REFRESH_SQL = f"""{WITH_RETIRED_DELETED},
found_terms(lookup, term_id) AS (
    SELECT 'iri', term_id FROM live_terms WHERE iri = 'http://vocab.example/core/CORE_0000003'
    UNION SELECT 'parent', e.term_id FROM final_edges e JOIN live_terms p ON p.term_id = item AND item = 'CORE:0000003'
    UNION SELECT 'mesh', term_id FROM final_xrefs WHERE item IN ('Z0000000001', 'Z0000000020')
    UNION SELECT 'updated', term_id FROM live_terms WHERE updated_at BETWEEN '2024-12-15' AND '2025-02-01')
SELECT lookup, term_id, iri, label, updated_at FROM found_terms JOIN live_terms USING (term_id)
"""

DELIVERED_PARENTS_SQL = f"""{WITH_RECORDS}
SELECT t.term_id, t.iri, starts_with(t.label, 'obsolete_') AS is_retired, count(DISTINCT child_iri) AS child_count
FROM named_parents JOIN terms t ON t.iri = parent_iri GROUP BY ALL
"""
