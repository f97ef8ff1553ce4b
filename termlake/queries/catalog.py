"""Queries on stored terms and their synonyms, edges and cross-references."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession

from termlake.functions.reshape import union_by_name
from termlake.functions.terms import is_retired
from termlake.operators import estimates, narrowing, reports
from termlake.operators.cleaning import clean, parent_rows
from termlake.plans import duplicates, lookups, maintenance
from termlake.plans.load import load
from termlake.queries import RUN_TIME
from termlake.schema import STORED_TABLES, TERMS, Catalog
from termlake.sources.outputs import JobOutputs
from termlake.sources.store import Snapshot
from termlake.sources.tables import TableReader
from termlake.workspace import run_concurrently, materialize

# Default search values for the lookup queries.
_LOOKUP_IRI = "http://vocab.example/core/CORE_0000003"
_LOOKUP_PARENT_ID = "CORE:0000003"
_LOOKUP_MESH_IDS = ("Z0000000001", "Z0000000020")
_UPDATED_FROM = datetime(2024, 12, 15)


def _profile_counts(catalog: Catalog) -> DataFrame:
    return reports.with_child_counts(catalog, distinct=True).selectExpr(
        "term_id",
        "label",
        "description",
        "synonym_count",
        "parent_count",
        "mesh_count AS mesh_xref_count",
    )


def term_profile_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term with arrays of its synonyms, parents and cross-references; empty arrays become null."""
    return reports.with_child_lists(TableReader(spark, data_dir).catalog).selectExpr(
        "term_id",
        "label",
        "nullif(synonyms, array()) AS synonyms",
        "nullif(parents, array()) AS parents",
        "nullif(mesh_ids, array()) AS mesh_refs",
    )


def term_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term with its synonym, parent and cross-reference counts."""
    return _profile_counts(TableReader(spark, data_dir).catalog)


def term_point_profile(
    spark: SparkSession, data_dir: str, term_id: str = "CORE:0000003"
) -> DataFrame:
    """Look up one term by public id and return it with its synonym, parent and cross-reference counts."""
    return _profile_counts(
        reports.filter_catalog_by_term(TableReader(spark, data_dir).catalog, term_id)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many terms in each vocabulary have descriptions, synonyms, parents and MeSH cross-references."""
    return reports.vocabulary_coverage(TableReader(spark, data_dir).catalog)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of labels, synonyms and MeSH ids, per vocabulary and overall."""
    reader = TableReader(spark, data_dir)
    return estimates.estimate_distinct_counts(
        reader.terms, reader.synonyms, reader.xrefs
    )


def xref_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cross-reference with its term's public id and label."""
    reader = TableReader(spark, data_dir)
    return reports.label_xrefs(reader.xrefs, reader.terms)


def xref_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per MeSH id with all terms that reference it."""
    reader = TableReader(spark, data_dir)
    return reports.terms_by_mesh_id(reader.xrefs, reader.terms)


def xref_reverse_pages(
    spark: SparkSession, data_dir: str, page_size: int = 20
) -> DataFrame:
    """Return the terms that reference each MeSH id, paginated to support groups of any size."""
    reader = TableReader(spark, data_dir)
    return reports.paginate_terms(
        reports.label_xrefs(reader.xrefs, reader.terms), "mesh_id", page_size
    )


def same_content_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms stored under different ids with the same label, description and synonyms, one group per row."""
    return reports.same_content_groups(TableReader(spark, data_dir).terms)


def same_content_pages(
    spark: SparkSession, data_dir: str, page_size: int = 20
) -> DataFrame:
    """Return terms with different ids but identical content, paginated to support groups of any size."""
    return reports.paginate_terms(
        reports.find_duplicate_content_terms(TableReader(spark, data_dir).terms),
        "content_hash",
        page_size,
    )


def same_content_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate terms by content, merging each group into its first term, and return the moved or deleted rows."""
    draft = JobOutputs(spark, "same_content_merge", out_dir).new_draft(
        TableReader(spark, data_dir).catalog.by_table()
    )
    return duplicates.merge_terms(
        draft, duplicates.find_duplicate_term_pairs(draft.read(TERMS))
    )


def name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table from labels and synonyms to terms, with counts that identify ambiguous names."""
    reader = TableReader(spark, data_dir)
    return reports.name_index(reader.terms, reader.synonyms)


def recently_updated(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the ``count`` most recently updated terms."""
    return reports.recently_updated(TableReader(spark, data_dir).terms, count)


def terms_changed_since_full(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the terms created or updated since the last successful full load."""
    reader = TableReader(spark, data_dir)
    changed_df = reports.changed_since_full_load(reader.terms, reader.runs)
    return (
        JobOutputs(spark, "terms_changed_since_full", out_dir)
        .write("changed_terms", changed_df)
        .rows
    )


def _run_lookups(
    snapshot: Snapshot,
    outputs: JobOutputs,
    iri: str,
    parent: str,
    mesh_ids: tuple[str, ...],
    *time_range: datetime,
) -> DataFrame:
    """Return the matching terms, tagged by ``lookup``, and write each lookup's scan metrics to the job report."""
    term_lookup = lookups.TermLookup(snapshot)
    queries = {
        "iri": lambda: term_lookup.by_iri([iri]),
        "parent": lambda: term_lookup.children_of([parent]),
        "mesh": lambda: term_lookup.by_mesh_id(mesh_ids),
        "updated": lambda: term_lookup.updated_within(*time_range),
    }
    results = dict(zip(queries, run_concurrently(snapshot.spark, *queries.values())))
    outputs.report(
        {
            name: {"rows_read": result.rows_read, "rows_stored": result.rows_stored}
            for name, result in results.items()
        }
    )
    columns = ("id", "term_id", "iri", "label", "updated_at")
    return union_by_name(
        result.rows.selectExpr(f"'{name}' AS lookup", *columns)
        for name, result in results.items()
    )


def catalog_lookups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    iri: str = _LOOKUP_IRI,
    parent: str = _LOOKUP_PARENT_ID,
    mesh_ids: tuple[str, ...] = _LOOKUP_MESH_IDS,
    updated_from: datetime = _UPDATED_FROM,
    updated_before: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Write the catalogue clustered for data skipping, then look up terms by IRI, parent, MeSH id and update time."""
    outputs = JobOutputs(spark, "catalog_lookups", out_dir)
    clustered = lookups.publish_clustered(
        outputs.new_store(),
        TableReader(spark, data_dir).pick(*lookups.CLUSTERING_COLUMNS),
    )
    return _run_lookups(
        clustered, outputs, iri, parent, mesh_ids, updated_from, updated_before
    )


def catalog_lookups_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    iri: str = _LOOKUP_IRI,
    parent: str = _LOOKUP_PARENT_ID,
    mesh_ids: tuple[str, ...] = _LOOKUP_MESH_IDS,
    updated_from: datetime = _UPDATED_FROM,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Refresh a clustered replica after an incremental load and after deleting retired terms, then run the lookups."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "catalog_lookups_refresh", out_dir)
    store = outputs.new_store(reader.pick(*STORED_TABLES))
    replica = outputs.new_store(name="clustered")
    lookups.refresh_clustered(replica, store)
    load(store, reader, "incremental", run_time=run_time)
    lookups.refresh_clustered(replica, store)
    maintenance.delete_terms(store.draft(), is_retired("label"))
    clustered = lookups.refresh_clustered(replica, store)
    return _run_lookups(
        clustered,
        outputs,
        iri,
        parent,
        mesh_ids,
        updated_from,
        run_time + timedelta.resolution,
    ).drop("id")


def delivered_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored terms that incoming records reference as parents, with a child count and a retired flag.

    A runtime filter drops other terms during the scan, before any shuffle, regardless of the number of parents.
    """
    reader = TableReader(spark, data_dir)
    child_counts_df = materialize(
        parent_rows(clean(reader.records)).distinct().groupBy("parent_iri").count()
    )
    terms_df = reader.terms.select(
        "term_id", "iri", is_retired("label").alias("is_retired")
    )
    parents_df = materialize(
        narrowing.filter_by_runtime_filter(
            terms_df, "iri", narrowing.save_distinct_keys(child_counts_df, "parent_iri")
        ),
        spark,
    )
    return parents_df.join(child_counts_df.toDF("iri", "child_count"), "iri").select(
        "term_id", "iri", "is_retired", "child_count"
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    condition: Column | str | None = None,
) -> DataFrame:
    """Delete matching terms (retired ones by default) and all rows that reference them, and list the deleted rows."""
    draft = JobOutputs(spark, "cascade_delete", out_dir).new_draft(
        TableReader(spark, data_dir).catalog.by_table()
    )
    return maintenance.delete_terms(
        draft, is_retired("label") if condition is None else condition
    )
