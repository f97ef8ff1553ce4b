"""Tests that incrementally maintained edges match a full recomputation after each batch."""

import random

from termlake.functions.literals import utc_now
from termlake.plans.merging import prepare_term_upserts
from termlake.schema import EDGES, TERM_CONTENT_COLUMNS, TERMS
from termlake.sources.store import Store
from termlake.streaming.linking import EdgeResolver
from termlake.workspace import MaterializedResult, scratch_scope
from tests.building import make_df, term

LINK_DDL = "iri string, vocabulary string, page_no bigint, attempt int, pos int, parent_iris array<string>"


def test_edges_track_replaced_links_and_reassigned_or_shared_iris(spark, tmp_path):
    rng = random.Random(3)
    iris = [f"iri {n}" for n in range(12)]
    iri_by_term, latest_links, initial_edges = (
        {f"T:{n}": iris[n % 8] for n in range(10)},
        {},
        {(n, (3 * n + 1) % 10) for n in range(10)},
    )
    initial_tables = {
        TERMS: make_df(
            spark,
            TERMS,
            [term(n, iri=iri) for n, iri in enumerate(iri_by_term.values())],
        ),
        EDGES: make_df(
            spark, EDGES, [(n, *edge) for n, edge in enumerate(initial_edges)]
        ),
    }
    store = Store.create(spark, tmp_path, initial_tables)
    resolver = EdgeResolver("crawl")
    initial_snapshot = store.current()
    edge_history = []

    for page_no, term_count, link_count in [
        (2, 4, 9),
        (5, 5, 0),
        (1, 0, 8),
        (7, 0, 6),
        (9, 8, 4),
    ]:
        term_updates = {
            f"T:{n}": rng.choice(iris) for n in rng.sample(range(14), term_count)
        }
        link_updates = {
            iri: rng.sample(iris, rng.randint(0, 4)) or None
            for iri in rng.sample(iris, link_count)
        }
        before, draft = store.current(), store.draft()
        with scratch_scope():
            resolver.begin(draft, before)
            terms_df = make_df(
                spark,
                TERMS,
                [term(0, term_id, iri=iri) for term_id, iri in term_updates.items()],
            )
            terms_df = prepare_term_upserts(
                draft,
                terms_df.select("term_id", *TERM_CONTENT_COLUMNS),
                term_count,
                utc_now(),
            )
            links_df = make_df(
                spark,
                LINK_DDL,
                [
                    (iri, "t", page_no, 1, 0, parents)
                    for iri, parents in link_updates.items()
                ],
            )
            resolver.merge(
                draft,
                before,
                initial_snapshot,
                MaterializedResult(links_df, link_count, {}),
                draft.upsert(TERMS, terms_df, term_count),
            )
        published = draft.publish()

        iri_by_term |= term_updates
        latest_links |= {
            iri: (page_no, parents or [])
            for iri, parents in link_updates.items()
            if page_no > latest_links.get(iri, [0])[0]
        }
        id_by_term = dict(published.read(TERMS).select("term_id", "id").collect())
        derived_edges = {
            (id_by_term[child], id_by_term[parent])
            for child in iri_by_term
            for parent in iri_by_term
            if iri_by_term[child] in latest_links
            and iri_by_term[parent] in latest_links[iri_by_term[child]][1]
        }
        actual_edges = published.read(EDGES).select("child_id", "parent_id").collect()
        assert sorted(map(tuple, actual_edges)) == sorted(initial_edges | derived_edges)
        edge_history.append(derived_edges)

    stale_edges = set().union(*edge_history) - edge_history[-1]
    assert stale_edges - initial_edges and stale_edges & initial_edges
