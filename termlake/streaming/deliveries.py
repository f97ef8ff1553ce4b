"""Process a stream of delivered records. State lives in the store's tables, so there is no limit on lateness."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.terms import parent_iris
from termlake.functions.text import strip
from termlake.operators.changes import RECORD_ORDER
from termlake.operators.cleaning import clean, rejected_records
from termlake.operators.merge import latest_per_term, assign_ids
from termlake.operators.skew import lookup
from termlake.schema import RECORDS, TERM_CONTENT_COLUMNS, TERMS, Table
from termlake.sources.store import Draft
from termlake.streaming.ingest import lookup_batch_keys, define_state_table
from termlake.streaming.job import StreamJob, make_first_batch_predicate
from termlake.workspace import MaterializedResult, run_concurrently, save_scratch

REJECTED_RECORDS = Table(
    "rejected_records", {**RECORDS.columns, "missing_fields": "string"}, key=RECORDS.key
)

# Tracks each term's source record and whether the stream created the term.
TERM_SOURCES = Table(
    "term_sources",
    {"term_id": "string", "record_id": "bigint", "streamed_in": "boolean"},
    key=("term_id",),
    sort_by=("term_id",),
    bucket_by=("term_id",),
)

# Lookup tables mapping each IRI to its stored public id and to its smallest delivered public id.
STORED_IRIS = define_state_table(
    "stored_iris", {"parent_iri": "string", "stored_id": "string"}, 1
)
DELIVERED_IRIS = define_state_table(
    "delivered_iris", {"parent_iri": "string", "parent_term_id": "string"}, 1
)

# Sorting by state separates the edges that may still change from the much larger set of final edges.
DELIVERED_EDGES = Table(
    "delivered_edges",
    dict.fromkeys(("term_id", "parent_iri", "edge_state", "parent_term_id"), "string"),
    key=("term_id", "parent_iri"),
    sort_by=("edge_state", "term_id"),
)


def terms_upsert(records: DataFrame) -> StreamJob:
    """Build the job that upserts each term from its latest record.

    A record is applied unless its term was updated after the record was fetched. For a term created
    by the stream, ``created_at`` comes from its earliest record, however late that record arrives.
    """
    return StreamJob(
        "terms_upsert", records.withColumn("term_id", strip("obo_id")), _upsert_batch
    )


def _upsert_batch(draft: Draft, records: MaterializedResult) -> None:
    first_fetched_at = F.expr("min(fetched_at) AS first_fetched_at")
    latest_df = latest_per_term(
        clean(records.rows),
        RECORD_ORDER,
        (*TERM_CONTENT_COLUMNS, *RECORD_ORDER),
        first_fetched_at,
    )
    upsert_condition = """id IS NULL OR new.fetched_at > updated_at
                 OR new.fetched_at = updated_at AND (record_id IS NULL OR new.record_id > record_id)"""
    enriched_df = latest_df.selectExpr("term_id", "struct(*) AS new")
    for table in (TERM_SOURCES, TERMS):
        joined_df = draft.look_up(
            table,
            enriched_df,
            records.count,
            *(name for name in table.columns if name != "term_id"),
        )
        enriched_df = joined_df.selectExpr("* EXCEPT (stored)", "stored.*")
    changes_df = (
        enriched_df.withColumns(
            {
                "applies": F.expr(upsert_condition),
                "streamed_in": F.expr("id IS NULL OR streamed_in IS TRUE"),
            }
        )
        .filter("applies OR streamed_in AND new.first_fetched_at < created_at")
        .selectExpr(
            "id",
            "term_id",
            *(
                f"if(applies, new.{name}, {name}) AS {name}"
                for name in (*TERM_CONTENT_COLUMNS, "record_id")
            ),
            "if(streamed_in, least(created_at, new.first_fetched_at), created_at) AS created_at",
            "if(applies, new.fetched_at, updated_at) AS updated_at",
            "streamed_in",
        )
    )
    saved_changes, _ = run_concurrently(
        draft.spark,
        lambda: save_scratch(changes_df),
        lambda: draft.upsert(
            REJECTED_RECORDS, rejected_records(records.rows.drop("term_id"))
        ),
    )
    inserts_df = assign_ids(
        saved_changes.rows.filter("id IS NULL").drop("id"),
        ["term_id"],
        draft.last_id(TERMS),
    )
    run_concurrently(
        draft.spark,
        lambda: draft.upsert(
            TERMS,
            saved_changes.rows.filter("id IS NOT NULL")
            .union(inserts_df)
            .select(*TERMS.columns),
        ),
        lambda: draft.upsert(
            TERM_SOURCES, saved_changes.rows.select(*TERM_SOURCES.columns)
        ),
    )
    saved_changes.discard()


def pending_edges(terms: DataFrame, records: DataFrame) -> StreamJob:
    """Build the job that resolves parent references against the stored ``terms`` and the delivered terms.

    An edge with no matching parent stays 'pending' until that parent arrives. ``terms`` is read once,
    in the job's first batch, which writes its IRIs to a bucketed lookup table for later batches.
    """
    named = clean(records).select(
        "term_id",
        "iri",
        F.explode_outer(parent_iris("parent_refs")).alias("parent_iri"),
    )
    is_first = make_first_batch_predicate("pending_edges.terms_read_by")
    return StreamJob(
        "pending_edges", named, partial(_resolve_batch_edges, terms, is_first)
    )


def _resolve_batch_edges(
    terms: DataFrame,
    is_first: Callable[[Draft], bool],
    draft: Draft,
    named: MaterializedResult,
) -> None:
    if is_first(draft):
        draft.replace(
            STORED_IRIS, terms.select("iri", "term_id").toDF(*STORED_IRIS.columns)
        )
    key = list(DELIVERED_EDGES.key)
    batch_iris_df = named.rows.groupBy(F.col("iri").alias("parent_iri")).agg(
        F.min("term_id").alias("parent_term_id")
    )
    joined_df = draft.look_up(
        DELIVERED_IRIS, batch_iris_df, named.count, "parent_term_id"
    )
    iri_changes_df = joined_df.filter(
        "stored IS NULL OR parent_term_id < stored.parent_term_id"
    ).drop("stored")
    upserted_iris = draft.upsert(DELIVERED_IRIS, iri_changes_df)
    candidate_edges_df = (
        draft.read_matching(DELIVERED_EDGES, "parent_iri", upserted_iris)
        .filter("edge_state <> 'stored'")
        .select(*key)
    )
    resolved_edges_df = lookup(
        candidate_edges_df, upserted_iris.rows, "parent_iri"
    ).withColumn("edge_state", F.lit("delivered"))

    stored_iris_df, delivered_iris_df = (
        lookup_batch_keys(draft, table, named)
        for table in (STORED_IRIS, DELIVERED_IRIS)
    )
    edge_keys_df = named.rows.filter("parent_iri IS NOT NULL").select(*key).distinct()
    new_keys_df = edge_keys_df.join(
        draft.read_matching(DELIVERED_EDGES, "term_id", named), key, "left_anti"
    )
    new_edges_df = lookup(
        lookup(new_keys_df, stored_iris_df, "parent_iri", "left"),
        delivered_iris_df,
        "parent_iri",
        "left",
    ).selectExpr(
        *key,
        """CASE WHEN stored_id IS NOT NULL THEN 'stored'
                WHEN parent_term_id IS NOT NULL THEN 'delivered'
                ELSE 'pending' END AS edge_state""",
        "coalesce(stored_id, parent_term_id) AS parent_term_id",
    )
    draft.upsert(DELIVERED_EDGES, new_edges_df.unionByName(resolved_edges_df))
