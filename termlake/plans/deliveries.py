"""Jobs that validate and route typed deliveries and run messages, and merge them into a store table by table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.operators.changes import get_latest_records
from termlake.operators.cleaning import (
    clean,
    is_valid,
    parent_rows,
    synonym_rows,
    xref_rows,
)
from termlake.operators.conflicts import validate_deliveries
from termlake.operators.merge import resolve_edges, resolve_terms
from termlake.operators.skew import lookup
from termlake.plans.merging import add_absent, prepare_term_upserts
from termlake.schema import EDGES, SYNONYMS, TERMS, XREFS, Table
from termlake.sources.outputs import JobOutputs
from termlake.sources.store import Store
from termlake.workspace import run_concurrently, save_scratch

# Maps each child table to the functions that extract its pairs from records and resolve their term references.
_CHILD_SOURCES: dict[Table, tuple[Callable, Callable]] = {
    SYNONYMS: (synonym_rows, resolve_terms),
    EDGES: (parent_rows, resolve_edges),
    XREFS: (xref_rows, resolve_terms),
}


@dataclass(frozen=True)
class MergeResult:
    """A table read back after a merge, with each row's outcome and summary counts."""

    rows: DataFrame
    counts: dict[str, int]


def with_merge_outcomes(terms: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add each term's merge ``outcome``: 'inserted', 'updated', or 'kept' if the merge did not write it."""
    return terms.join(outcomes.select("id", "outcome"), "id", "left").fillna(
        "kept", "outcome"
    )


def upsert_terms(store: Store, records: DataFrame, run_time: datetime) -> MergeResult:
    """Upsert the latest record for each delivered term and publish a new version."""
    draft = store.draft()
    latest_records = save_scratch(get_latest_records(records))
    upserts = prepare_term_upserts(
        draft, latest_records.rows, latest_records.count, run_time
    )
    written = draft.upsert(
        TERMS, upserts, latest_records.count, inserted="count_if(outcome = 'inserted')"
    )
    latest_records.discard()
    counts = {
        "inserted": written.figures["inserted"],
        "updated": written.count - written.figures["inserted"],
    }
    return MergeResult(
        with_merge_outcomes(draft.publish().read(TERMS), written.rows), counts
    )


def insert_missing_children(
    store: Store, table: Table, records: DataFrame, terms: DataFrame
) -> MergeResult:
    """Insert the delivered pairs that are missing from a child table and publish a new version.

    A distinct pair is skipped if it already exists or references a term that is not in ``terms``.
    """
    draft = store.draft()
    last_id = draft.last_id(table)
    extract_pairs, resolve_refs = _CHILD_SOURCES[table]
    candidates = save_scratch(extract_pairs(clean(records)).distinct())
    inserted = add_absent(
        draft, table, resolve_refs(candidates.rows, terms), candidates.count
    )
    candidates.discard()
    rows = draft.publish().read(table).withColumn("added", F.col("id") > last_id)
    return MergeResult(
        rows, {"added": inserted.count, "skipped": candidates.count - inserted.count}
    )


def validate_and_route_deliveries(
    records: DataFrame, terms: DataFrame, outputs: JobOutputs
) -> DataFrame:
    """Validate every delivery and return the results, which are also written to ``delivery_log``.

    Valid records from passing deliveries are written to ``accepted``. All records from failed
    deliveries are quarantined in ``held_back``.
    """
    delivery_log = outputs.write(
        "delivery_log",
        validate_deliveries(records, terms),
        failed="count_if(status = 'failed')",
    )
    failed_ids = delivery_log.rows.filter("status = 'failed'").select("execution_id")

    def route_records(output_name: str, df: DataFrame, how: str) -> int:
        return outputs.write(
            output_name,
            lookup(df, failed_ids, "execution_id", how)
            .select(*records.columns)
            .distinct(),
        ).count

    num_accepted, num_quarantined = run_concurrently(
        records.sparkSession,
        lambda: route_records("accepted", records.filter(is_valid()), "left_anti"),
        lambda: route_records("held_back", records, "left_semi"),
    )
    outputs.report(
        {
            "deliveries": delivery_log.count,
            "failed_deliveries": delivery_log.figures["failed"],
            "records_accepted": num_accepted,
            "records_held_back": num_quarantined,
        }
    )
    return delivery_log.rows
