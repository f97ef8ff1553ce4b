"""Clean incoming records, compare them with the catalogue and merge them into it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from termlake.operators import changes, cleaning
from termlake.plans import deliveries, maintenance
from termlake.queries import RUN_TIME
from termlake.schema import EDGES, SYNONYMS, TERMS, XREFS, Table
from termlake.sources.outputs import JobOutputs
from termlake.sources.tables import TableReader


def terms_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and flatten valid records to match the stored schema."""
    cleaned = cleaning.clean(TableReader(spark, data_dir).records)
    return cleaned.select(
        "record_id", "term_id", "iri", "label", "description"
    ).distinct()


def terms_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine records that are missing a required field, along with the rejection reason."""
    rejected = cleaning.rejected_records(TableReader(spark, data_dir).records)
    quarantined = (
        JobOutputs(spark, "terms_rejects", out_dir).write("quarantine", rejected).rows
    )
    return quarantined.select(
        "record_id", "execution_id", "obo_id", "iri", "label", "missing_fields"
    )


def synonyms_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated (term, synonym) pairs."""
    return cleaning.extract_synonym_pairs(TableReader(spark, data_dir).records)


def xrefs_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cleaned, deduplicated (term, thesaurus id) pairs from structured and string cross-references."""
    return cleaning.extract_xref_pairs(TableReader(spark, data_dir).records)


def child_rows_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the synonyms and cross-references that a load would silently drop, by reason."""
    reader = TableReader(spark, data_dir)
    return cleaning.count_items_by_status(reader.records, reader.terms)


def href_to_iri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct parent href into an IRI."""
    return cleaning.decode_parent_hrefs(TableReader(spark, data_dir).records)


def term_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid record's content hash, both without parents (as loads do) and with them."""
    return cleaning.compute_record_hashes(TableReader(spark, data_dir).records)


def last_wins_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record for each term."""
    return changes.get_latest_versions(TableReader(spark, data_dir).records)


def term_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each term's content history, with a validity period per version (SCD Type 2)."""
    return changes.build_version_history(TableReader(spark, data_dir).records)


def incremental_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid record as new, changed or unchanged by comparing its hash with the stored hash."""
    reader = TableReader(spark, data_dir)
    return changes.diff_records(reader.records, reader.terms)


def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counters that an incremental load of each delivery would report, as a dry run."""
    reader = TableReader(spark, data_dir)
    return changes.compute_delivery_counters(reader.records, reader.terms)


def edges_unresolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming edges that a load drops because the child or parent is missing from the catalogue."""
    reader = TableReader(spark, data_dir)
    return changes.find_unresolved_parents(reader.records, reader.terms)


def incremental_missed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new parents, cross-references and IRIs that incremental loads miss because the hash excludes them."""
    reader = TableReader(spark, data_dir)
    return changes.find_changes_outside_hash(
        reader.records, reader.terms, reader.edges, reader.xrefs
    )


def publish_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish deliveries that satisfy the uniqueness and length constraints, and reject the others in full."""
    reader = TableReader(spark, data_dir)
    return deliveries.validate_and_route_deliveries(
        reader.records, reader.terms, JobOutputs(spark, "publish_gate", out_dir)
    )


def terms_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert the latest records into a new version of the terms table, preserving ids and creation times."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "terms_upsert", out_dir)
    merge_result = deliveries.upsert_terms(
        outputs.new_store(reader.pick(TERMS)), reader.records, run_time
    )
    outputs.report(merge_result.counts)
    return merge_result.rows


def _insert_child_rows(
    table: Table, reader: TableReader, outputs: JobOutputs
) -> DataFrame:
    merge_result = deliveries.insert_missing_children(
        outputs.new_store(reader.pick(table)), table, reader.records, reader.terms
    )
    outputs.report(merge_result.counts)
    return merge_result.rows


def synonyms_insert_ignore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert incoming synonyms for stored terms, skipping those that already exist."""
    return _insert_child_rows(
        SYNONYMS,
        TableReader(spark, data_dir),
        JobOutputs(spark, "synonyms_insert_ignore", out_dir),
    )


def edges_insert_ignore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert incoming edges between stored terms, skipping those that already exist."""
    return _insert_child_rows(
        EDGES,
        TableReader(spark, data_dir),
        JobOutputs(spark, "edges_insert_ignore", out_dir),
    )


def xrefs_insert_ignore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert incoming cross-references for stored terms, skipping those that already exist."""
    return _insert_child_rows(
        XREFS,
        TableReader(spark, data_dir),
        JobOutputs(spark, "xrefs_insert_ignore", out_dir),
    )


def stale_children_prune(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete and return the synonyms, edges and cross-references that are no longer in a term's latest record."""
    reader = TableReader(spark, data_dir)
    draft = JobOutputs(spark, "stale_children_prune", out_dir).new_draft(
        reader.catalog.by_table()
    )
    return maintenance.prune_stale_children(draft, reader.records)
