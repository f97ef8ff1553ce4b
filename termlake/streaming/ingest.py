"""Continuous incremental load: merge pages into the catalogue as they land, in any order.

Every successful request is applied immediately; use ``feed_load`` to respect the ends of feeds. State tables make
the result independent of batch boundaries. They track the position of each term's latest entry, the terms mapped to
each IRI, the parent IRIs each term has referenced, the parent documents received, and the links still awaiting one.

A batch looks up stored rows only by their bucket keys, so a small batch reads little of the catalogue.
To support this, the first batch copies the stored IRIs into a separate bucketed table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.literals import utc_now
from termlake.functions.responses import parse_response_fields
from termlake.operators.cleaning import (
    normalize,
    rejected_entries,
    synonym_rows,
    xref_rows,
)
from termlake.operators.feed import listing_ddl, flatten_entries
from termlake.operators.merge import resolve_terms
from termlake.operators.parents import resolve_parent_links, resolve_parent_documents
from termlake.operators.skew import lookup
from termlake.plans.merging import (
    add_absent,
    prepare_term_upserts,
    drop_unchanged_entries,
)
from termlake.schema import (
    EDGES,
    FEED_PAGES,
    SYNONYMS,
    TERM_CONTENT_COLUMNS,
    TERMS,
    XREFS,
    Table,
)
from termlake.sources.store import Draft, Snapshot, Store
from termlake.streaming.job import StreamJob, make_first_batch_predicate
from termlake.workspace import (
    MaterializedResult,
    run_concurrently,
    materialize,
    save_scratch,
)

_REQUEST_KEY_COLUMNS = {name: FEED_PAGES.columns[name] for name in FEED_PAGES.key}
POSITION_COLUMNS = {**_REQUEST_KEY_COLUMNS, "pos": "int"}

UNREADABLE_PAGES = Table(
    "unreadable_pages",
    {**_REQUEST_KEY_COLUMNS, "body": "string"},
    key=tuple(_REQUEST_KEY_COLUMNS),
)
REJECTED_ENTRIES = Table(
    "rejected_entries",
    {
        **POSITION_COLUMNS,
        **dict.fromkeys(("term_id", "iri", "label", "missing_fields"), "string"),
    },
    key=tuple(POSITION_COLUMNS),
)


def define_state_table(name: str, columns: dict[str, str], key_length: int) -> Table:
    """Define a state table that is bucketed by its key and sorted by its first column, which lookups use."""
    key = tuple(columns)[:key_length]
    return Table(name, columns, key, sort_by=key[:1], bucket_by=key)


LATEST_POSITIONS = define_state_table(
    "winning_places", {"term_id": "string", **POSITION_COLUMNS}, 1
)
IRI_MAPPINGS = define_state_table(
    "iri_claims", {"parent_iri": "string", "parent_id": "bigint"}, 2
)
INITIAL_IRI_MAPPINGS = define_state_table(
    "first_iri_claims", dict(IRI_MAPPINGS.columns), 1
)
PARENT_REFERENCES = define_state_table(
    "named_parents", {"parent_iri": "string", "child_id": "bigint"}, 2
)
DOCUMENTS = define_state_table(
    "parent_documents", {"url": "string", "parent_refs": "array<string>"}, 1
)
PENDING_LINKS = define_state_table(
    "pending_links", {"url": "string", "term_id": "bigint"}, 2
)


def parse_landed_entries(requests: DataFrame) -> DataFrame:
    """Parse requests with status 200 into normalised entries. A response that is not ``readable`` keeps its body."""
    exploded = (
        requests.filter("status = 200")
        .withColumn("answer", parse_response_fields(listing_ddl()))
        .selectExpr(
            *_REQUEST_KEY_COLUMNS,
            "answer IS NOT NULL AS readable",
            "if(answer IS NULL, body, NULL) AS body",
            "answer._embedded.terms AS entries",
        )
        .selectExpr("* EXCEPT (entries)", "posexplode_outer(entries) AS (pos, entry)")
    )
    return normalize(flatten_entries(exploded))


def page_ingest(store: Store, parent_docs: DataFrame, requests: DataFrame) -> StreamJob:
    """Build the job that merges a stream of page ``requests`` into the catalogue in ``store``.

    ``parent_docs`` is either a stream or a static table that is read in the job's first batch. A link resolves to
    the first response received for it, no matter how long after its page that arrives.
    """
    entries = parse_landed_entries(requests)
    if not parent_docs.isStreaming:
        return StreamJob(
            "page_ingest",
            entries,
            partial(_merge_batch, store, _make_static_documents_provider(parent_docs)),
        )
    combined = entries.unionByName(
        parent_docs.selectExpr("struct(*) AS document"), allowMissingColumns=True
    )
    return StreamJob(
        "page_ingest",
        combined,
        partial(_merge_batch, store, _extract_streamed_documents),
    )


def _extract_streamed_documents(draft: Draft, items: MaterializedResult) -> DataFrame:
    return items.rows.filter("document IS NOT NULL").select("document.*")


def _make_static_documents_provider(
    parent_docs: DataFrame,
) -> Callable[[Draft, MaterializedResult], DataFrame | None]:
    """Build a provider that returns ``parent_docs`` until this job commits a batch, and None afterwards."""
    is_first_batch = make_first_batch_predicate("page_ingest.documents_read_by")
    return lambda draft, items: parent_docs if is_first_batch(draft) else None


def _merge_batch(
    store: Store, documents_of: Callable, draft: Draft, items: MaterializedResult
) -> None:
    # Compare hashes against the snapshot from before the first batch. Using the current
    # terms would make the result depend on the arrival order of a term's entries.
    baseline = store.at(
        draft.notes.setdefault("page_ingest.first_version", draft.version - 1)
    )
    changed_entries, new_documents, *_ = run_concurrently(
        draft.spark,
        lambda: save_scratch(
            drop_unchanged_entries(baseline, items.rows.filter("valid"), items.count)
        ),
        lambda: _insert_new_documents(draft, documents_of(draft, items)),
        lambda: seed_initial_iri_mappings(draft, INITIAL_IRI_MAPPINGS, baseline),
        lambda: quarantine_rows(
            draft, UNREADABLE_PAGES, items.rows.filter("NOT readable")
        ),
        lambda: quarantine_rows(
            draft,
            REJECTED_ENTRIES,
            rejected_entries(items.rows.filter("pos IS NOT NULL")),
        ),
    )
    upsert_latest_terms(draft, LATEST_POSITIONS, changed_entries)
    entries = with_internal_ids(draft, changed_entries)
    run_concurrently(
        draft.spark,
        lambda: add_absent(
            draft, SYNONYMS, synonym_rows(entries.rows), entries.figures["synonyms"]
        ),
        lambda: add_absent(
            draft, XREFS, xref_rows(entries.rows), entries.figures["mesh_ids"]
        ),
        lambda: _insert_resolved_edges(draft, entries, new_documents),
    )


def quarantine_rows(draft: Draft, table: Table, df: DataFrame) -> None:
    draft.upsert(table, df.select(*table.columns).distinct())


def advance(
    draft: Draft,
    state_table: Table,
    entries: DataFrame,
    at_most: int,
    *extra_columns: str,
) -> MaterializedResult:
    """Upsert the latest entry per key into ``state_table``, if the key is new or the entry has a later position.

    Returns the upserted entries with any ``extra_columns``. The ``overturning`` column flags those that supersede
    a stored entry, and the metric of the same name counts them.
    """
    value_columns = [
        *(name for name in state_table.columns if name not in state_table.key),
        *extra_columns,
    ]
    position = F.struct(*POSITION_COLUMNS)
    latest = entries.groupBy(*state_table.key).agg(
        F.max_by(F.struct(*value_columns), position).alias("last")
    )
    lookup_df = draft.look_up(
        state_table,
        latest.select(*state_table.key, "last.*"),
        at_most,
        *POSITION_COLUMNS,
    )
    newer_entries = lookup_df.filter(
        F.isnull("stored") | (position > F.col("stored"))
    ).withColumn("overturning", F.isnotnull("stored"))
    upserts = save_scratch(
        newer_entries.drop("stored"), overturning="count_if(overturning)"
    )
    draft.upsert(state_table, upserts.rows.select(*state_table.columns))
    return upserts


def upsert_latest_terms(
    draft: Draft, positions_table: Table, entries: MaterializedResult
) -> MaterializedResult:
    """Upsert and return the terms whose latest entry so far is in this batch."""
    latest = advance(
        draft, positions_table, entries.rows, entries.count, *TERM_CONTENT_COLUMNS
    )
    return draft.upsert(
        TERMS,
        prepare_term_upserts(draft, latest.rows, latest.count, utc_now()),
        latest.count,
    )


def with_internal_ids(draft: Draft, entries: MaterializedResult) -> MaterializedResult:
    """Run ``resolve_terms`` against the store, collecting the ``synonyms`` and ``mesh_ids`` counts as metrics."""
    ids = draft.look_up(
        TERMS, entries.rows.select("term_id").distinct(), entries.count, "id"
    )
    count_exprs = {
        name: f"coalesce(sum(array_size({name})), 0)"
        for name in ("synonyms", "mesh_ids")
    }
    entries_df = entries.rows.select(
        "term_id", "iri", "url", *count_exprs, *POSITION_COLUMNS
    )
    return save_scratch(
        resolve_terms(entries_df, ids.select("term_id", "stored.id")), **count_exprs
    )


def insert_missing_state(
    draft: Draft, table: Table, df: DataFrame, bucketed: bool = False
) -> MaterializedResult:
    """Insert and return the rows missing from a state table. With ``bucketed``, it is bucketed from the start."""
    candidates = save_scratch(df.toDF(*table.columns).distinct())
    lookup_df = draft.look_up(table, candidates.rows, candidates.count, table.key[0])
    # Bucketing helps most when the lookup column is the table's entire key.
    max_rows = candidates.count if bucketed or len(table.key) == 1 else None
    return draft.append(
        table, lookup_df.filter("stored IS NULL").drop("stored"), max_rows
    )


def lookup_batch_keys(
    snapshot: Snapshot, table: Table, batch: MaterializedResult
) -> DataFrame:
    """Return the state table rows whose key appears in ``batch``. The key must be a single column."""
    [key], value_columns = table.key, [
        name for name in table.columns if name not in table.key
    ]
    lookup_df = snapshot.look_up(
        table, batch.rows.select(key).dropna().distinct(), batch.count, *value_columns
    )
    return lookup_df.filter("stored IS NOT NULL").select(key, "stored.*")


def seed_initial_iri_mappings(draft: Draft, table: Table, baseline: Snapshot) -> None:
    """Seed a bucketed state table with the IRI and id of every term in ``baseline``, once per stream."""
    if not draft.has(table):
        draft.replace(
            table,
            baseline.read(TERMS).select("iri", "id").toDF(*table.columns),
            baseline.size(TERMS),
        )


def _insert_new_documents(
    draft: Draft, requests: DataFrame | None
) -> MaterializedResult | None:
    if requests is None:
        return None
    return insert_missing_state(
        draft,
        DOCUMENTS,
        resolve_parent_documents(requests).select(*DOCUMENTS.columns).dropna(),
    )


def _record_parent_references(
    draft: Draft, entries: MaterializedResult, new_documents: MaterializedResult | None
) -> MaterializedResult:
    """Record the parents referenced by the batch's links and by pending links that its documents resolve."""
    links = entries.rows.select("url", "term_id").dropna()
    documents = materialize(lookup_batch_keys(draft, DOCUMENTS, entries))
    references = resolve_parent_links(links, documents)
    if new_documents and new_documents.count and draft.size(PENDING_LINKS):
        pending_links = draft.read_matching(PENDING_LINKS, "url", new_documents)
        resolved_links = save_scratch(
            lookup(pending_links, new_documents.rows, "url", "left_semi")
        )
        draft.delete(PENDING_LINKS, resolved_links)
        references = references.union(
            resolve_parent_links(resolved_links.rows, new_documents.rows)
        )
    new_references, _ = run_concurrently(
        draft.spark,
        lambda: insert_missing_state(
            draft, PARENT_REFERENCES, references.select("parent_iri", "term_id")
        ),
        lambda: insert_missing_state(
            draft, PENDING_LINKS, lookup(links, documents, "url", "left_anti")
        ),
    )
    return new_references


def _insert_resolved_edges(
    draft: Draft, entries: MaterializedResult, new_documents: MaterializedResult | None
) -> None:
    """Insert the edges resolved by a batch's new parent references or new IRI mappings.

    Parent references are retained after they produce an edge, because another term may later map to the same IRI.
    """
    new_references, new_mappings = run_concurrently(
        draft.spark,
        lambda: _record_parent_references(draft, entries, new_documents),
        lambda: insert_missing_state(
            draft, IRI_MAPPINGS, entries.rows.select("iri", "term_id")
        ),
    )
    initial_mappings = lookup_batch_keys(draft, INITIAL_IRI_MAPPINGS, new_references)
    reference_edges = lookup(
        new_references.rows,
        draft.read_matching(IRI_MAPPINGS, "parent_iri", new_references).union(
            initial_mappings
        ),
        "parent_iri",
    )
    mapping_edges = lookup(
        draft.read_matching(PARENT_REFERENCES, "parent_iri", new_mappings),
        new_mappings.rows,
        "parent_iri",
    )
    resolved_edges = save_scratch(reference_edges.union(mapping_edges))
    add_absent(draft, EDGES, resolved_edges.rows, resolved_edges.count)
