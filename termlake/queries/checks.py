"""Integrity checks on the stored and incoming tables."""

from pyspark.sql import DataFrame, SparkSession

from termlake.operators import conflicts, integrity, rules
from termlake.plans import maintenance
from termlake.schema import RECORDS, RUN_EVENTS, RUNS, STORED_TABLES, SYNONYMS, XREFS
from termlake.sources.outputs import JobOutputs
from termlake.sources.tables import TableReader

_CHECKED_TABLES = (*STORED_TABLES, RECORDS, RUN_EVENTS)


def verify_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, orphan counts and a pass/fail flag in one row, for post-load validation."""
    return integrity.verify_integrity(TableReader(spark, data_dir).catalog)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each catalogue table."""
    return integrity.table_counts(TableReader(spark, data_dir).catalog)


def orphan_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored synonyms that reference a missing term."""
    reader = TableReader(spark, data_dir)
    return integrity.find_orphans(SYNONYMS, reader.synonyms, reader.terms).select(
        "id", "term_id", "synonym"
    )


def orphan_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored edges that reference a missing child or parent term."""
    reader = TableReader(spark, data_dir)
    return integrity.find_orphan_edges(reader.edges, reader.terms)


def orphan_xrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored cross-references whose term is missing."""
    reader = TableReader(spark, data_dir)
    return integrity.find_orphans(XREFS, reader.xrefs, reader.terms).select(
        *XREFS.columns
    )


def orphans_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete and list all orphan rows, so that the catalogue passes its integrity check."""
    draft = JobOutputs(spark, "orphans_purge", out_dir).new_draft(
        TableReader(spark, data_dir).catalog.by_table()
    )
    return maintenance.purge_orphans(draft)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate values for each unique key."""
    return rules.count_duplicate_keys(
        TableReader(spark, data_dir).pick_present(*_CHECKED_TABLES)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column."""
    return rules.count_nulls(
        TableReader(spark, data_dir).pick_present(*_CHECKED_TABLES)
    )


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find run modes and statuses outside the allowed values."""
    return rules.find_disallowed_values(
        TableReader(spark, data_dir).pick_present(RUNS, RUN_EVENTS)
    )


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed their column's maximum length."""
    return rules.find_overlong_values(
        TableReader(spark, data_dir).pick_present(*_CHECKED_TABLES)
    )


def iri_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find term ids that share an IRI, which would cause a load to fail."""
    reader = TableReader(spark, data_dir)
    return conflicts.iri_conflicts(reader.records, reader.terms)


def lookalike_term_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming ids that would be treated as new but differ from a stored id only in case or invisible characters."""
    reader = TableReader(spark, data_dir)
    return conflicts.find_confusable_ids(reader.records, reader.terms)
