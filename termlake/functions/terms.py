"""Column expressions for raw term fields: description, content hash, MeSH ids and parent links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termlake.functions.text import filter_non_empty, strip, words

# MeSH cross-references are identified by their database name, or by a prefix on a plain string.
MESH_DATABASE_PATTERN = "MSH|MESH"
MESH_PREFIX = "MSH:"

# Markers that precede an IRI embedded in a link's query string or path.
QUERY_MARKER = "?iri="
PATH_MARKER = "/terms/"

# Label prefix of retired terms.
OBSOLETE_PREFIX = "obsolete_"


def clean_description(descriptions: Column | str) -> Column:
    """Return the first description, trimmed. Whitespace-only values become null, while '' is preserved."""
    first = F.get(descriptions, 0)
    return F.when(first == "", first).otherwise(F.nullif(strip(first), F.lit("")))


def content_hash(
    label: Column, description: Column, synonyms: Column, parents: Column | None = None
) -> Column:
    """Compute the SHA-256 of ``label|description|synonyms|parents`` for change detection.

    Arrays are sorted and joined with commas, so element order does not matter. Elements are not
    trimmed or deduplicated. Loads omit the parents, because change detection runs before any
    parents are fetched.
    """
    empty = F.lit("")

    def join_sorted(items: Column | None) -> Column:
        return (
            empty
            if items is None
            else F.array_join(F.sort_array(F.array_remove(items, "")), ",")
        )

    parts = (label, description, join_sorted(synonyms), join_sorted(parents))
    return F.sha2(F.concat_ws("|", *(F.coalesce(part, empty) for part in parts)), 256)


def structured_mesh_ids(xrefs: Column | str) -> Column:
    """Extract the raw MeSH ids from ``{database, id}`` cross-references. Never returns null."""
    mesh_xrefs = F.filter(
        xrefs, lambda xref: F.upper(xref["database"]).rlike(MESH_DATABASE_PATTERN)
    )
    return F.coalesce(mesh_xrefs["id"], F.array())


def prefixed_mesh_ids(xrefs: Column | str) -> Column:
    """Extract the raw MeSH ids from strings such as 'MSH:D006321'. Never returns null."""
    mesh_xrefs = F.filter(xrefs, lambda xref: xref.startswith(MESH_PREFIX))
    ids = F.transform(
        mesh_xrefs, lambda xref: F.substr(xref, F.lit(len(MESH_PREFIX) + 1))
    )
    return F.coalesce(ids, F.array())


def href_form(href: Column) -> Column:
    """Classify a parent link by where its IRI appears: in the 'query', in the 'path', or as a 'plain' IRI."""
    return (
        F.when(href.contains(QUERY_MARKER), "query")
        .when(href.contains(PATH_MARKER), "path")
        .otherwise("plain")
    )


def iri_from_href(href: Column) -> Column:
    """Extract the IRI embedded in a link, or return the input unchanged if there is none.

    Only the two percent-escapes that the service writes into paths are decoded. ``url_decode`` would also
    rewrite plus signs and escapes that belong to the IRI itself.
    """
    query_part, path_part = (
        F.split_part(href, F.lit(marker), F.lit(2))
        for marker in (QUERY_MARKER, PATH_MARKER)
    )
    decoded = F.replace(
        F.replace(path_part, F.lit("%3A"), F.lit(":")), F.lit("%2F"), F.lit("/")
    )
    return (
        F.when(href.contains(QUERY_MARKER), F.substring_index(query_part, "&", 1))
        .when(href.contains(PATH_MARKER), decoded)
        .otherwise(href)
    )


def parent_iris(parent_refs: Column | str) -> Column:
    """Extract the distinct IRIs from an array of parent links. A null array stays null."""
    return F.array_distinct(F.transform(filter_non_empty(parent_refs), iri_from_href))


def is_retired(label: Column | str) -> Column:
    """Check whether a label marks its term as obsolete."""
    return F.startswith(label, F.lit(OBSOLETE_PREFIX))


def label_words(label: Column | str) -> Column:
    """Tokenize a label into words after removing the obsolete prefix."""
    return words(F.regexp_replace(label, f"^{OBSOLETE_PREFIX}", ""))
