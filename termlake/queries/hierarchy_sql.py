"""DuckDB SQL equivalents of the queries in ``termlake.queries.hierarchy``.

These enumerate every simple path (no repeated terms), which is easy to read but only suitable for small graphs.
"""

HIERARCHY_PAIRS_SQL = """
SELECT c.term_id, p.term_id AS parent_term_id, c.label, p.label AS parent_label
FROM terms c JOIN term_edges ON c.id = child_id JOIN terms p ON p.id = parent_id
"""

_WITH_PATHS = f"""
WITH RECURSIVE links AS (SELECT term_id, parent_term_id FROM ({HIERARCHY_PAIRS_SQL})),
mapped AS (SELECT t.term_id, mesh_id FROM term_xrefs x JOIN terms t ON t.id = x.term_id),
paths AS (
    SELECT term_id, term_id AS top, [term_id] AS path FROM terms
    UNION ALL
    SELECT p.term_id, parent_term_id, list_prepend(parent_term_id, path)
    FROM paths p JOIN links l ON l.term_id = top WHERE NOT list_contains(path, parent_term_id)),
reach AS (SELECT term_id, top, min(len(path) - 1)::INT AS distance FROM paths GROUP BY ALL)
"""


def _with_components(edges_sql: str, nodes_table: str) -> str:
    """Build CTEs that find connected components by propagating the minimum id from nodes with no smaller neighbour."""
    return f"""{_WITH_PATHS},
    pairs(a, b) AS ({edges_sql}),
    neighbours AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
    spread(term_id, first_id) AS (
        SELECT term_id, term_id FROM {nodes_table} WHERE term_id NOT IN (SELECT a FROM neighbours WHERE b < a)
        UNION SELECT b, first_id FROM spread JOIN neighbours ON a = term_id WHERE first_id < b),
    components AS (SELECT term_id, min(first_id) AS first_id FROM spread GROUP BY 1)"""


HIERARCHY_CHILDREN_SQL = f"""
SELECT parent_term_id, page_no, everyone[page_no * 20 + 1 : page_no * 20 + 20] AS children, len(everyone) AS child_count
FROM (SELECT *, unnest(range((len(everyone) + 19) // 20)) AS page_no
      FROM (SELECT parent_term_id, list(term_id ORDER BY term_id) AS everyone FROM ({HIERARCHY_PAIRS_SQL}) GROUP BY 1))
"""

HIERARCHY_PARENTS_SQL = f"""
SELECT term_id, count(*) AS parent_count, list(parent_term_id ORDER BY parent_term_id) AS parents,
    list(parent_label ORDER BY parent_term_id) AS parent_labels
FROM ({HIERARCHY_PAIRS_SQL}) GROUP BY 1
"""

ANCESTOR_CLOSURE_SQL = f"{_WITH_PATHS} SELECT term_id, top AS ancestor_term_id, distance FROM reach WHERE distance > 0"

TERM_DEPTHS_SQL = f"""{_WITH_PATHS},
best AS (
    SELECT term_id, first(path ORDER BY len(path), path) AS path FROM paths
    WHERE top NOT IN (SELECT term_id FROM links WHERE term_id <> parent_term_id) GROUP BY 1)
SELECT term_id, (len(path) - 1)::INT AS min_depth, path[1] AS root_term_id, path AS root_path
FROM terms LEFT JOIN best USING (term_id)
"""

SUBTREE_ROLLUP_SQL = f"""{_WITH_PATHS}
SELECT top AS term_id, count(DISTINCT r.term_id) AS subtree_terms,
    count(DISTINCT r.term_id) FILTER (
        r.term_id NOT IN (SELECT parent_term_id FROM links WHERE term_id <> parent_term_id)) AS subtree_leaves,
    count(DISTINCT mesh_id) AS subtree_mesh_ids
FROM reach r LEFT JOIN mapped USING (term_id) GROUP BY top
"""

BRANCH_EXPORT_SQL = f"""{_WITH_PATHS},
members AS (SELECT term_id, distance FROM reach WHERE top = 'CORE:0000003')
SELECT term_id, label, distance,
    (SELECT coalesce(list(parent_term_id ORDER BY parent_term_id), []) FROM links l
     WHERE l.term_id = t.term_id AND parent_term_id IN (SELECT term_id FROM members)) AS parents,
    (SELECT count(*) FROM term_synonyms s WHERE s.term_id = t.id) AS synonym_count,
    (SELECT count(*) FROM term_xrefs x WHERE x.term_id = t.id) AS mesh_count
FROM terms t JOIN members USING (term_id)
"""

HIERARCHY_CYCLES_SQL = f"""{_WITH_PATHS}
SELECT *, term_id IN (SELECT term_id FROM links WHERE term_id = parent_term_id) AS has_self_link
FROM (SELECT up.term_id, min(up.top) AS group_term_id, count(*) AS group_size
      FROM reach up JOIN reach back ON back.term_id = up.top AND back.top = up.term_id GROUP BY 1)
WHERE group_size > 1 OR term_id IN (SELECT term_id FROM links WHERE term_id = parent_term_id)
"""

HIERARCHY_COMPONENTS_SQL = f"""{_with_components("FROM links", "terms")}
SELECT term_id, first_id AS component_term_id, count(*) OVER (PARTITION BY first_id) AS component_size FROM components
"""

REDUNDANT_EDGES_SQL = f"""{_WITH_PATHS}
SELECT e.id, c.term_id, p.term_id AS parent_term_id, min(len(path) - 1)::INT AS detour_length
FROM term_edges e JOIN terms c ON c.id = child_id JOIN terms p ON p.id = parent_id
    JOIN paths ON paths.term_id = c.term_id AND top = p.term_id
WHERE len(path) > 2 GROUP BY ALL
"""

RETIRED_TERM_RELINKS_SQL = f"""{_WITH_PATHS},
live AS (SELECT term_id FROM terms WHERE NOT starts_with(label, 'obsolete_')),
bridged AS (
    SELECT term_id, top, path FROM (SELECT *, unnest(path) AS stop FROM paths)
    GROUP BY ALL HAVING bool_and((stop IN (FROM live)) = (stop IN (term_id, top))))
SELECT term_id, top AS parent_term_id, min(len(path) - 2)::INT AS skipped_terms
FROM bridged GROUP BY 1, 2 HAVING skipped_terms > 0
"""

INHERITED_XREFS_SQL = f"""{_WITH_PATHS}
SELECT term_id, mesh_id, distance, min(top) AS source_term_id
FROM (SELECT r.*, mesh_id FROM reach r JOIN mapped m ON m.term_id = top
      QUALIFY distance = min(distance) OVER (PARTITION BY r.term_id))
GROUP BY ALL
"""

XREF_COMMON_ANCESTOR_SQL = f"""{_WITH_PATHS},
shared AS (SELECT mesh_id, count(*) AS term_count FROM mapped GROUP BY 1 HAVING count(*) > 1),
covers AS (SELECT mesh_id, top, count(*) AS term_count, max(distance) AS spread FROM mapped JOIN reach USING (term_id)
    GROUP BY ALL)
SELECT mesh_id, term_count, first(top ORDER BY spread, top) AS ancestor_term_id, min(spread) AS spread
FROM shared LEFT JOIN covers USING (mesh_id, term_count) GROUP BY 1, 2
"""

XREF_CONCEPT_CLUSTERS_SQL = f"""
{_with_components("SELECT a.term_id, b.term_id FROM mapped a JOIN mapped b USING (mesh_id)", "mapped")}
SELECT term_id, first_id AS cluster_term_id, cluster_terms, cluster_mesh_ids
FROM components JOIN (
    SELECT first_id, count(DISTINCT term_id) AS cluster_terms, count(DISTINCT mesh_id) AS cluster_mesh_ids
    FROM components JOIN mapped USING (term_id) GROUP BY 1) USING (first_id)
"""
