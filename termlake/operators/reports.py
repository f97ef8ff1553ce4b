"""Profiles, listings and indexes over the stored catalog.

Each child table is aggregated per term before it is joined to the terms, which avoids join fan-out
across a term's synonyms, parents and cross-references.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.functions.text import vocabulary_of
from termlake.operators.skew import lookup, number_rows_within_group
from termlake.schema import Catalog


def with_child_counts(catalog: Catalog, distinct: bool = False) -> DataFrame:
    """Add ``synonym_count``, ``parent_count`` and ``mesh_count`` to the terms. Edges to missing parents are counted.

    Counts rows, or distinct values if ``distinct`` is set. The results differ only if a table has duplicate keys.
    """

    def tag_child_rows(
        rows: DataFrame, id_col: str, value_col: str, kind: str
    ) -> DataFrame:
        pairs = rows.select(id_col, value_col)
        return (pairs.distinct() if distinct else pairs).selectExpr(
            f"{id_col} AS id", f"'{kind}' AS kind"
        )

    kinds = ("synonym", "parent", "mesh")
    counts = (
        tag_child_rows(catalog.synonyms, "term_id", "synonym", "synonym")
        .union(tag_child_rows(catalog.edges, "child_id", "parent_id", "parent"))
        .union(tag_child_rows(catalog.xrefs, "term_id", "mesh_id", "mesh"))
        .groupBy("id")
        .agg(*(F.expr(f"count_if(kind = '{kind}') AS {kind}_count") for kind in kinds))
    )
    return catalog.terms.join(counts, "id", "left").fillna(
        0, [f"{kind}_count" for kind in kinds]
    )


def with_child_lists(
    catalog: Catalog, names: Sequence[str] = ("synonyms", "parents", "mesh_ids")
) -> DataFrame:
    """Add sorted arrays of ``synonyms``, existing ``parents`` and ``mesh_ids`` to the terms, empty if none."""
    parents = lookup(
        catalog.edges,
        catalog.terms.selectExpr("id AS parent_id", "term_id AS parent"),
        "parent_id",
    )
    child_lists = (
        catalog.synonyms.selectExpr(
            "term_id AS id", "'synonyms' AS list", "synonym AS item"
        )
        .union(parents.selectExpr("child_id", "'parents'", "parent"))
        .union(catalog.xrefs.selectExpr("term_id", "'mesh_ids'", "mesh_id"))
        .filter(F.col("list").isin(*names))
        .groupBy("id")
        .agg(
            *(
                F.expr(
                    f"sort_array(collect_list(item) FILTER (WHERE list = '{name}')) AS {name}"
                )
                for name in names
            )
        )
    )
    list_columns = {
        name: F.expr(f"coalesce(array_distinct({name}), array())") for name in names
    }
    return catalog.terms.join(child_lists, "id", "left").withColumns(list_columns)


def filter_catalog_by_term(catalog: Catalog, term_id: str) -> Catalog:
    """Filter the catalog to the rows for one public ``term_id``.

    The term's internal id is collected first, so that every table is read with a literal predicate.
    """
    term = catalog.terms.filter(F.col("term_id") == term_id)
    ids = [row.id for row in term.select("id").take(1)]
    return Catalog(
        term,
        catalog.synonyms.filter(F.col("term_id").isin(ids)),
        catalog.edges.filter(F.col("child_id").isin(ids)),
        catalog.xrefs.filter(F.col("term_id").isin(ids)),
    )


def vocabulary_coverage(catalog: Catalog) -> DataFrame:
    """Count, per vocabulary, the terms that have a description, a synonym, a parent and a cross-reference."""
    non_self_edges = catalog.edges.filter("child_id <> parent_id")
    valid_edges = lookup(
        non_self_edges, catalog.terms.selectExpr("id AS parent_id"), "parent_id"
    )
    kinds = ("synonym", "parent", "mesh")
    coverage_flags = (
        catalog.synonyms.selectExpr("term_id AS id", "'synonym' AS kind")
        .union(valid_edges.selectExpr("child_id", "'parent'"))
        .union(catalog.xrefs.selectExpr("term_id", "'mesh'"))
        .groupBy("id")
        .agg(*(F.expr(f"some(kind = '{kind}') AS has_{kind}") for kind in kinds))
    )
    has_description = F.expr("description <> '' AS has_description")
    return (
        catalog.terms.select(
            "id", vocabulary_of("term_id").alias("vocabulary"), has_description
        )
        .join(coverage_flags, "id", "left")
        .groupBy("vocabulary")
        .agg(
            F.expr("count(*) AS term_count"),
            *(
                F.expr(f"count_if(has_{kind}) AS with_{kind}")
                for kind in ("description", *kinds)
            ),
        )
        .withColumn("mesh_share", F.expr("with_mesh / term_count"))
    )


def label_edges(edges: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the edges between existing terms, with the public id and label of the child and parent."""
    children = lookup(
        edges, terms.selectExpr("id AS child_id", "term_id", "label"), "child_id"
    )
    parents = terms.selectExpr(
        "id AS parent_id", "term_id AS parent_term_id", "label AS parent_label"
    )
    return lookup(children, parents, "parent_id")


def label_xrefs(xrefs: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the cross-references of existing terms, with the term's public id and label."""
    keyed_xrefs = xrefs.selectExpr("term_id AS id", "mesh_id", "source_db")
    return lookup(keyed_xrefs, terms, "id").select(
        "term_id", "mesh_id", "label", "source_db"
    )


def parents_by_term(edges: DataFrame, terms: DataFrame) -> DataFrame:
    """Collect each term's direct parents and their labels, sorted by the parent's public id."""
    return (
        label_edges(edges, terms)
        .groupBy("term_id")
        .agg(
            F.expr("count(*) AS parent_count"),
            F.expr("sort_array(collect_list((parent_term_id, parent_label))) AS pairs"),
        )
        .selectExpr(
            "term_id",
            "parent_count",
            "pairs.parent_term_id AS parents",
            "pairs.parent_label AS parent_labels",
        )
    )


def paginate_terms(rows: DataFrame, group_col: str, page_size: int) -> DataFrame:
    """Paginate each group's sorted ``term_ids``, with the group's ``term_count``. No task holds an entire group."""
    return (
        number_rows_within_group(
            rows.select(group_col, "term_id"), group_col, ["term_id"]
        )
        .groupBy(group_col, F.expr(f"position DIV {page_size} AS page_no"))
        .agg(
            F.expr("sort_array(collect_list(term_id)) AS term_ids"),
            F.expr("max(group_size) AS term_count"),
        )
    )


def children_by_parent(
    edges: DataFrame, terms: DataFrame, page_size: int = 20
) -> DataFrame:
    """Return each parent's direct children, paginated."""
    pages = paginate_terms(label_edges(edges, terms), "parent_term_id", page_size)
    return pages.toDF("parent_term_id", "page_no", "children", "child_count")


def terms_by_mesh_id(xrefs: DataFrame, terms: DataFrame) -> DataFrame:
    """Collect the terms for each MeSH id into one row. For ids with millions of terms, use ``paginate_terms``."""
    return (
        label_xrefs(xrefs, terms)
        .groupBy("mesh_id")
        .agg(
            F.expr("count(*) AS term_count"),
            F.expr("sort_array(collect_list(term_id)) AS term_ids"),
        )
    )


def find_duplicate_content_terms(terms: DataFrame) -> DataFrame:
    """Return the terms that share their stored content hash with another term."""
    hashed = terms.filter("content_hash IS NOT NULL")
    duplicate_hashes = (
        hashed.groupBy("content_hash")
        .count()
        .filter("count > 1")
        .select("content_hash")
    )
    return lookup(hashed, duplicate_hashes, "content_hash")


def same_content_groups(terms: DataFrame) -> DataFrame:
    """Collect the terms for each duplicate content hash into one row. For huge groups, use ``paginate_terms``."""
    return (
        find_duplicate_content_terms(terms)
        .groupBy("content_hash")
        .agg(
            F.expr("count(*) AS term_count"),
            F.expr("min(term_id) AS first_term_id"),
            F.expr("min_by(label, term_id) AS label"),
            F.expr("sort_array(collect_list(term_id)) AS term_ids"),
        )
    )


def term_names(terms: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Return every label and synonym of an existing term as a lowercase ``name_key``."""
    term_synonyms = lookup(
        synonyms.selectExpr("term_id AS id", "synonym"),
        terms.select("id", "term_id"),
        "id",
    )
    labels = terms.selectExpr(
        "id", "term_id", "lower(label) AS name_key", "true AS is_label"
    )
    return labels.union(
        term_synonyms.selectExpr("id", "term_id", "lower(synonym)", "false")
    )


def name_index(terms: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Return the term count and best matching term for each name, preferring labels over synonyms."""
    return (
        term_names(terms, synonyms)
        .groupBy("name_key", "term_id")
        .agg(F.expr("some(is_label) AS is_label"))
        .groupBy("name_key")
        .agg(
            F.expr("count(*) AS term_count"),
            F.expr("count_if(is_label) AS label_count"),
            F.expr(
                "coalesce(min(if(is_label, term_id, NULL)), min(term_id)) AS best_term_id"
            ),
        )
    )


def recently_updated(terms: DataFrame, count: int = 100) -> DataFrame:
    """Rank the most recently updated terms. Only the top ``count`` rows are moved to a single partition."""
    order_by = (F.desc("updated_at"), F.asc("term_id"))
    rank = F.row_number().over(Window.orderBy(*order_by))
    return (
        terms.orderBy(*order_by)
        .limit(count)
        .select("term_id", rank.alias("rank_no"), "label", "updated_at")
    )


def changed_since_full_load(terms: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the terms written after the last successful full load completed, or all terms if there was none."""
    full_loads = runs.filter("status = 'success' AND execution_mode = 'full'")
    # Collect the cutoff as a literal so that it is pushed down to the Parquet scan.
    cutoff = full_loads.selectExpr("string(max(completed_at))").first()[0]
    return (
        terms.withColumn("cutoff_at", F.lit(cutoff).cast("timestamp_ntz"))
        .filter("cutoff_at IS NULL OR updated_at > cutoff_at")
        .withColumn(
            "change_kind", F.expr("if(created_at <= cutoff_at, 'updated', 'created')")
        )
        .select(
            "term_id",
            "change_kind",
            "iri",
            "label",
            "description",
            "updated_at",
            "cutoff_at",
        )
    )
