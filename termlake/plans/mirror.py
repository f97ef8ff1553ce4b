"""Mirror a crawl into the catalog: insert and update like a load, and delete rows that are no longer in the source.

Only changes are written. A term is updated if its content differs. It is deleted, along with all rows referencing it,
if its vocabulary was read completely and it appears in no feed. Each source term's synonyms, MeSH ids and parents
are synced to match the source, except that its existing parents are kept if its parent document has no response.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.text import vocabulary_of
from termlake.operators.cleaning import rejected_entries, synonym_rows, xref_rows
from termlake.operators.feed import FEED_ORDER
from termlake.operators.merge import (
    latest_per_term,
    resolve_edges,
    resolve_terms,
    build_term_upserts,
)
from termlake.operators.parents import (
    chosen_links,
    resolve_parent_links,
    resolve_parent_documents,
)
from termlake.operators.skew import lookup
from termlake.plans.load import (
    Load,
    LoadResult,
    repeated_keys,
    build_constraint_metrics,
    run_logged_load,
)
from termlake.plans.maintenance import find_dependent_rows
from termlake.schema import (
    CATALOG_TABLES,
    CHILD_TABLES,
    EDGES,
    SYNONYMS,
    TERM_CONTENT_COLUMNS,
    TERMS,
    XREFS,
    Table,
)
from termlake.session import rebind_to_session
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
from termlake.workspace import (
    COMPACT_CODEC,
    MaterializedResult,
    run_concurrently,
    materialize,
    save_scratch,
)


def mirror(
    store: Store, landing: TableReader, run_time: datetime | None = None
) -> LoadResult:
    """Publish all upserts and deletes atomically, as a 'full' run that is logged like a ``load``.

    The run's ``report.json`` records the number of rows changed and rows physically written for each table.
    """
    return run_logged_load(
        store, "full", partial(_MirrorLoad, landing=landing), run_time
    )


class _MirrorLoad(Load):
    def write(self) -> dict[Table, DataFrame]:
        spark = self.draft.spark
        entries, documents = run_concurrently(
            spark,
            self._read_entries,
            lambda: materialize(resolve_parent_documents(self.landing.parent_docs)),
        )
        valid_df = entries.rows.filter("valid")
        source_terms, terms_to_delete, links, _ = run_concurrently(
            spark,
            lambda: self._judge_terms(entries),
            lambda: save_scratch(self._vanished(entries.rows)),
            lambda: materialize(chosen_links(valid_df)),
            lambda: self.reports.write(
                "rejected_entries", rejected_entries(entries.rows)
            ),
        )
        terms, parents = run_concurrently(
            spark,
            lambda: self._mirror_terms(source_terms, terms_to_delete),
            lambda: save_scratch(
                resolve_parent_links(links, documents).select("child_iri", "parent_iri")
            ),
        )
        self.run.terms_inserted = terms.figures["inserted"]
        self.run.terms_updated = terms.count - terms.figures["inserted"]
        self.run.terms_skipped = self.run.terms_fetched - terms.count

        unchanged_df = source_terms.rows.filter("NOT differs").select(
            "stored.id", "term_id", "iri"
        )
        owner_terms = MaterializedResult(
            unchanged_df.union(terms.rows.select(*unchanged_df.columns)),
            source_terms.count,
            {},
        )
        linked_terms = self.draft.read_matching(
            TERMS, "iri", parents, "child_iri", "parent_iri"
        )
        unresolved_links = lookup(
            links, documents.filter("parent_refs IS NOT NULL"), "url", "left_anti"
        )
        terms_with_known_parents = owner_terms.rows.join(
            unresolved_links.selectExpr("child_iri AS iri"), "iri", "left_anti"
        )
        edges = lookup(
            resolve_edges(parents.rows, linked_terms),
            owner_terms.rows.selectExpr("id AS child_id"),
            "child_id",
        )
        latest_mesh_ids = latest_per_term(
            valid_df.filter("mesh_ids IS NOT NULL"), FEED_ORDER, ["mesh_ids"]
        )
        sync_inputs = {
            SYNONYMS: (
                resolve_terms(synonym_rows(valid_df), owner_terms.rows),
                owner_terms,
            ),
            EDGES: (
                edges,
                MaterializedResult(terms_with_known_parents, source_terms.count, {}),
            ),
            XREFS: (
                resolve_terms(xref_rows(latest_mesh_ids), owner_terms.rows),
                owner_terms,
            ),
        }
        *child_results, term_duplicates = run_concurrently(
            spark,
            *(
                partial(
                    self._mirror_children, table, *sync_inputs[table], terms_to_delete
                )
                for table in CHILD_TABLES
            ),
            lambda: repeated_keys({TERMS: self._holders_of_iris(terms)}),
        )
        inserted, deleted_counts, orphan_counts = zip(*child_results)
        written = dict(zip(CATALOG_TABLES, (terms, *inserted)))
        known_ids = linked_terms.select("id").union(owner_terms.rows.select("id"))
        self._check(
            written,
            known_ids,
            term_duplicates | {"links_to_deleted_terms": sum(orphan_counts)},
        )
        self.reports.report(
            {
                table.name: {
                    "rows_changed": result.count + deleted_count,
                    "rows_written": self.draft.rows_written[table.name],
                }
                for (table, result), deleted_count in zip(
                    written.items(), (terms_to_delete.count, *deleted_counts)
                )
            }
        )
        return {table: result.rows for table, result in written.items()}

    def _judge_terms(self, entries: MaterializedResult) -> MaterializedResult:
        """Return each source term with its ``stored`` id and creation time, and a ``differs`` change flag.

        For unchanged terms, all content columns except the IRI are set to null.
        """
        valid_df = self._term_buckets(entries).grouping(entries.rows.filter("valid"))
        latest_df = latest_per_term(valid_df, FEED_ORDER, TERM_CONTENT_COLUMNS)
        is_unchanged = " AND ".join(
            f"{name} <=> stored.{name}" for name in TERM_CONTENT_COLUMNS
        )
        joined_df = self.draft.look_up(
            TERMS, latest_df, entries.count, "id", "created_at", *TERM_CONTENT_COLUMNS
        )
        flagged_df = joined_df.selectExpr("*", f"NOT ({is_unchanged}) AS differs")
        content_exprs = {
            name: F.when(flagged_df.differs, flagged_df[name])
            for name in TERM_CONTENT_COLUMNS
            if name != "iri"
        }
        flagged_df = flagged_df.withColumns(
            {
                **content_exprs,
                "stored": flagged_df.stored.dropFields(*TERM_CONTENT_COLUMNS),
            }
        )
        source_terms = save_scratch(
            flagged_df, codec=COMPACT_CODEC, differing="count_if(differs)"
        )
        return MaterializedResult(
            rebind_to_session(self.draft.spark, source_terms.rows),
            source_terms.count,
            source_terms.figures,
        )

    def _vanished(self, entries: DataFrame) -> DataFrame:
        complete_vocabularies = self.audit.rows.filter("complete").select("vocabulary")
        stored_terms = self.draft.read(TERMS).select(
            "id", "term_id", vocabulary_of("term_id").alias("vocabulary")
        )
        in_scope_terms = lookup(
            stored_terms, complete_vocabularies, "vocabulary", "left_semi"
        )
        return in_scope_terms.join(
            entries.select("term_id").distinct(), "term_id", "left_anti"
        )

    def _mirror_terms(
        self, source_terms: MaterializedResult, terms_to_delete: MaterializedResult
    ) -> MaterializedResult:
        self.before_write(TERMS)
        self.draft.delete(TERMS, terms_to_delete)
        upserts = build_term_upserts(
            source_terms.rows.filter("differs"),
            self.draft.last_id(TERMS),
            self.run.started_at,
        )
        metrics = {
            "inserted": "count_if(outcome = 'inserted')",
            **build_constraint_metrics(TERMS),
        }
        return self.draft.upsert(
            TERMS, upserts, source_terms.figures["differing"], **metrics
        )

    def _mirror_children(
        self,
        table: Table,
        pairs: DataFrame,
        owner_terms: MaterializedResult,
        terms_to_delete: MaterializedResult,
    ) -> tuple[MaterializedResult, int, int]:
        """Sync the child rows of ``owner_terms`` to ``pairs``. Return the inserted rows, deleted count and orphan count."""
        source_pairs = save_scratch(pairs.select(*table.bucket_by).distinct())
        columns = ["id", *table.bucket_by]
        stored_df = self.draft.read_matching(table, table.owner, owner_terms, "id")
        in_scope_df = lookup(
            stored_df,
            owner_terms.rows.selectExpr(f"id AS {table.owner}"),
            table.owner,
            "left_semi",
        )
        stale_df = in_scope_df.join(
            source_pairs.rows, list(table.bucket_by), "left_anti"
        ).select(*columns)
        rows_to_delete = save_scratch(
            stale_df.union(
                find_dependent_rows(self.draft, table, terms_to_delete).select(*columns)
            ).distinct()
        )
        self.draft.delete(table, rows_to_delete)
        inserted = self._write_children(table, source_pairs.rows, source_pairs.count)
        return (
            inserted,
            rows_to_delete.count,
            (
                find_dependent_rows(self.draft, table, terms_to_delete).count()
                if terms_to_delete.count
                else 0
            ),
        )
