"""Incrementally maintain the edges derived from a crawl's parent links, as links change and IRIs are reassigned.

An edge is derived when the link for the child's IRI references the parent's IRI. A batch can only affect child IRIs
that have a new link, have gained or lost a term mapping, or reference an IRI that has. Their edges are computed on
the state after the batch, and also on the state before it if it supersedes anything. Stale edges are rolled back.

Each step looks up rows by the bucket or sort column of their table, which avoids full scans of the terms, the edges
and the links of earlier batches. Updating a term without changing its IRI costs nothing here, regardless of how many
children it has.
"""

from pyspark.sql import DataFrame

from termlake.operators.merge import resolve_edges
from termlake.operators.skew import lookup
from termlake.plans.merging import add_absent
from termlake.schema import EDGES, TERMS, Table
from termlake.sources.store import Draft, Snapshot
from termlake.streaming.ingest import (
    POSITION_COLUMNS,
    advance,
    seed_initial_iri_mappings,
    insert_missing_state,
    lookup_batch_keys,
    define_state_table,
)
from termlake.workspace import MaterializedResult, run_concurrently, save_scratch


class EdgeResolver:
    """Maintains the edges of the stream called ``name`` and the state tables they are derived from."""

    def __init__(self, name: str):
        mapping_columns = {"iri": "string", "id": "bigint"}
        self._links = define_state_table(
            f"{name}_links",
            {"iri": "string", **POSITION_COLUMNS, "parent_iris": "array<string>"},
            1,
        )
        self._moved = define_state_table(
            f"{name}_moved", {"id": "bigint", "iri": "string"}, 1
        )
        # These three tables are append-only. The two above identify which of their rows are stale.
        self._first_claims = define_state_table(
            f"{name}_first_claims", mapping_columns, 1
        )
        self._claims = define_state_table(f"{name}_claims", mapping_columns, 2)
        self._named = define_state_table(
            f"{name}_named", {"iri": "string", "child_iri": "string"}, 2
        )

    def begin(self, draft: Draft, previous: Snapshot) -> None:
        """Seed the existing IRI mappings and parent references, unless an earlier batch already did."""
        if not draft.has(self._first_claims) and previous.size(self._links):
            self._note_names(draft, previous.read(self._links))
        seed_initial_iri_mappings(draft, self._first_claims, previous)

    def merge(
        self,
        draft: Draft,
        previous: Snapshot,
        baseline: Snapshot,
        links: MaterializedResult,
        upserted_terms: MaterializedResult,
    ) -> None:
        """Update the edges from a batch's ``links`` and ``upserted_terms``, using the latest link per IRI."""
        updated_links, new_mappings = run_concurrently(
            draft.spark,
            lambda: self._relink(draft, links),
            lambda: self._claim(draft, previous, upserted_terms),
        )
        if not (updated_links.count or new_mappings.count):
            return
        child_iris = self._affected(draft, updated_links, new_mappings)
        current_edges = self._implied(draft, child_iris)
        if updated_links.figures["overturning"] or new_mappings.figures["moved"]:
            stale_edges = self._implied(previous, child_iris).rows.join(
                current_edges.rows, list(EDGES.bucket_by), "left_anti"
            )
            roll_back_inserts(draft, baseline, EDGES, stale_edges)
        if current_edges.count:
            add_absent(draft, EDGES, current_edges.rows, current_edges.count)

    def _note_names(self, draft: Draft, links: DataFrame) -> None:
        insert_missing_state(
            draft,
            self._named,
            links.selectExpr("explode(parent_iris)", "iri"),
            bucketed=True,
        )

    def _relink(self, draft: Draft, links: MaterializedResult) -> MaterializedResult:
        updated_links = advance(draft, self._links, links.rows, links.count)
        if updated_links.count:
            self._note_names(draft, updated_links.rows)
        return updated_links

    def _claim(
        self, draft: Draft, previous: Snapshot, upserted_terms: MaterializedResult
    ) -> MaterializedResult:
        """Record and return the IRI mappings of terms that are new or have ``moved`` from a ``former`` IRI."""
        lookup_df = previous.look_up(
            TERMS,
            upserted_terms.rows.select("term_id").distinct(),
            upserted_terms.count,
            "id",
            "iri",
        )
        previous_iris = lookup_df.filter("stored IS NOT NULL").selectExpr(
            "stored.id", "stored.iri AS former"
        )
        terms = upserted_terms.rows.selectExpr(
            "id", "iri", "outcome <> 'inserted' AS moved"
        ).join(previous_iris, "id", "left")
        new_mappings = save_scratch(
            terms.filter("NOT iri <=> former").distinct(), moved="count_if(moved)"
        )
        if new_mappings.count:
            insert_missing_state(
                draft, self._claims, new_mappings.rows.select("iri", "id")
            )
        if new_mappings.figures["moved"]:
            draft.upsert(
                self._moved,
                new_mappings.rows.filter("moved").select("id", "iri"),
                new_mappings.figures["moved"],
            )
        return new_mappings

    def _affected(
        self,
        snapshot: Snapshot,
        updated_links: MaterializedResult,
        new_mappings: MaterializedResult,
    ) -> MaterializedResult:
        """Return a superset of the child IRIs whose edges the batch changes, in the ``iri`` column."""
        if not new_mappings.count:
            return updated_links
        iris = (
            new_mappings.rows.selectExpr("explode(array(iri, former)) AS iri")
            .dropna()
            .distinct()
        )
        references = snapshot.read_matching(
            self._named, "iri", new_mappings, "iri", "former"
        )
        child_iris = lookup(references, iris, "iri", "left_semi").select("child_iri")
        return save_scratch(
            updated_links.rows.select("iri").union(iris).union(child_iris).distinct()
        )

    def _implied(
        self, snapshot: Snapshot, child_iris: MaterializedResult
    ) -> MaterializedResult:
        """Derive the edges for ``child_iris`` from their links in ``snapshot``."""
        links = lookup_batch_keys(snapshot, self._links, child_iris)
        pairs = save_scratch(
            links.selectExpr("iri AS child_iri", "explode(parent_iris) AS parent_iri")
        )
        iris = MaterializedResult(
            pairs.rows.selectExpr("explode(array(child_iri, parent_iri)) AS iri"),
            2 * pairs.count,
            {},
        )
        edges = resolve_edges(pairs.rows, self._holders(snapshot, iris))
        return save_scratch(edges.select(*EDGES.bucket_by).distinct())

    def _holders(self, snapshot: Snapshot, iris: MaterializedResult) -> DataFrame:
        """Return the ``iri`` and ``id`` of every term mapped to one of ``iris`` in ``snapshot``."""
        added_mappings = lookup(
            snapshot.read_matching(self._claims, "iri", iris),
            iris.rows.distinct(),
            "iri",
            "left_semi",
        )
        mappings = save_scratch(
            lookup_batch_keys(snapshot, self._first_claims, iris).unionByName(
                added_mappings
            )
        )
        if not snapshot.size(self._moved):
            return mappings.rows
        current_iris = lookup_batch_keys(snapshot, self._moved, mappings).toDF(
            "id", "current"
        )
        return (
            mappings.rows.join(current_iris, "id", "left")
            .filter("iri = coalesce(current, iri)")
            .select("iri", "id")
        )


def roll_back_inserts(
    draft: Draft, baseline: Snapshot, table: Table, pairs: DataFrame
) -> None:
    """Delete the rows of a child table that match ``pairs`` and were inserted after ``baseline``."""
    stale_keys = save_scratch(pairs.select(*table.bucket_by).distinct())
    if stale_keys.count:
        lookup_df = draft.look_up(
            table, stale_keys.rows, stale_keys.count, "id"
        ).select(*table.bucket_by, "stored.id")
        draft.delete(
            table, save_scratch(lookup_df.filter(f"id > {baseline.last_id(table)}"))
        )
