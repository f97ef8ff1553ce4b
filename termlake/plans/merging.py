"""Merge steps shared by all load types. None of them shuffles a stored table's buckets."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.operators.merge import build_child_inserts, build_term_upserts
from termlake.operators.narrowing import sieve
from termlake.operators.skew import lookup
from termlake.schema import TERMS, Table
from termlake.sources.store import Draft, Snapshot
from termlake.workspace import MaterializedResult, materialize

# Below this threshold, shuffling the entries is faster than building a prefilter for them.
MIN_ENTRIES_WORTH_SIEVING = 10_000


def drop_unchanged_entries(
    stored: Snapshot, entries: DataFrame, at_most: int
) -> DataFrame:
    """Return the normalized entries whose hash differs from their term's stored hash.

    ``at_most`` is an upper bound on the entry count. Entries are aggregated to one row per term for the bucket
    lookup, and only changed terms are joined back.
    """
    hashes = entries.groupBy("term_id").agg(
        F.min("content_hash").alias("low"), F.max("content_hash").alias("high")
    )
    joined_df = stored.look_up(TERMS, hashes, at_most, "content_hash")
    changed_terms = materialize(
        joined_df.filter("low <> high OR NOT low <=> stored.content_hash").select(
            "term_id", "stored"
        )
    )
    if at_most >= MIN_ENTRIES_WORTH_SIEVING:
        entries = sieve(entries, changed_terms.select("term_id"), changed_terms.count())
    return (
        lookup(entries, changed_terms, "term_id")
        .filter("NOT content_hash <=> stored.content_hash")
        .drop("stored")
    )


def prepare_term_upserts(
    draft: Draft, source_terms: DataFrame, at_most: int, run_time: datetime
) -> DataFrame:
    """Apply ``build_term_upserts`` to up to ``at_most`` source terms, which must be unique by ``term_id``."""
    return build_term_upserts(
        draft.look_up(TERMS, source_terms, at_most, "id", "created_at"),
        draft.last_id(TERMS),
        run_time,
    )


def add_absent(
    draft: Draft, table: Table, candidates: DataFrame, at_most: int, **metrics: str
) -> MaterializedResult:
    """Insert and return the candidate pairs missing from a child table. ``at_most`` bounds the candidate count."""
    joined_df = draft.look_up(
        table, candidates.select(*table.bucket_by).distinct(), at_most, "id"
    )
    return draft.append(
        table,
        build_child_inserts(table, joined_df, draft.last_id(table)),
        at_most,
        **metrics,
    )
