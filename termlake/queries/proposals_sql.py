"""DuckDB SQL equivalents of the ``termlake.queries.proposals`` queries that have exact results."""

# DuckDB lowercases character by character, so handle Unicode's two special cases (final sigma, dotted I) first.
_TOKENIZE_SQL = r"""regexp_extract_all(
    lower(replace(regexp_replace(text, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775))), '[\pL\pM\pN]+')"""

TERM_MENTIONS_SQL = f"""
WITH bearers AS (
    SELECT term_id, label AS text, true AS is_label FROM terms
    UNION ALL SELECT t.term_id, synonym, false FROM term_synonyms s JOIN terms t ON t.id = s.term_id),
names AS (
    SELECT {_TOKENIZE_SQL} AS words, count(DISTINCT term_id) AS term_count,
        first(term_id ORDER BY is_label DESC, term_id) AS best_term_id
    FROM bearers GROUP BY 1),
texts AS (SELECT term_id, {_TOKENIZE_SQL} AS words FROM (SELECT term_id, description AS text FROM terms)),
places AS (SELECT term_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
stretches AS (
    SELECT term_id, place, size, words[place : place + size - 1] AS words
    FROM places JOIN (SELECT DISTINCT words[1] AS word, len(words) AS size FROM names) USING (word)
    JOIN texts USING (term_id)),
matches AS (SELECT * FROM stretches JOIN names USING (words) WHERE len(words) = size)
SELECT term_id, (place - 1)::INTEGER AS word_pos, array_to_string(words, ' ') AS name, term_count, best_term_id
FROM matches m WHERE NOT EXISTS (
    FROM matches o WHERE o.term_id = m.term_id AND o.size > m.size
        AND o.place <= m.place AND o.place + o.size >= m.place + m.size)
"""
