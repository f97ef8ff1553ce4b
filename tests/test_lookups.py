"""Lookups on tables clustered by uncorrelated columns, the worst case for data skipping."""

from random import Random

import pytest

from termlake.operators.clustering import sort_by_z_order
from termlake.plans import lookups
from termlake.schema import EDGES, TERMS, XREFS
from termlake.sources.store import Store
from tests.building import at, make_df, iri_of, term

SIZE = 16_384
_rng = Random(0)
NAMES, MINUTES = (_rng.sample(range(SIZE), SIZE) for _ in range(2))
PARENTS = [7 if n % 3 == 0 else _rng.randrange(SIZE) for n in range(SIZE)]


@pytest.fixture(scope="module")
def finder(spark, tmp_path_factory) -> lookups.TermLookup:
    tables = {
        TERMS: [
            term(n, f"T:{NAMES[n]}", updated_at=at(MINUTES[n])) for n in range(SIZE)
        ],
        EDGES: [*((n, n, PARENTS[n]) for n in range(SIZE)), (SIZE, -1, PARENTS[1])],
        XREFS: [
            *((n, n, f"D{MINUTES[n]}") for n in range(SIZE)),
            (SIZE, 5, "other"),
            (SIZE + 1, -1, "other"),
        ],
    }
    dfs_by_table = {
        table: make_df(spark, table, rows) for table, rows in tables.items()
    }
    return lookups.TermLookup(
        lookups.publish_clustered(
            Store(spark, tmp_path_factory.mktemp("store")), dfs_by_table
        )
    )


def children(parent_id: int) -> list[int]:
    return [n for n in range(SIZE) if PARENTS[n] == parent_id]


@pytest.mark.parametrize(
    "lookup, arguments, expected",
    [
        ("by_iri", [[iri_of(f"T:{NAMES[9]}")]], [9]),
        ("by_iri", [[iri_of(f"t:{NAMES[9]}")]], []),
        ("by_iri", [[]], []),
        ("children_of", [[f"T:{NAMES[PARENTS[1]]}"]], children(PARENTS[1])),
        ("parents_of", [[f"T:{NAMES[3]}"]], [7]),
        ("by_mesh_id", [[f"D{MINUTES[5]}", "other"]], [5]),
        (
            "updated_within",
            [at(100), at(140)],
            sorted(map(MINUTES.index, range(100, 140))),
        ),
    ],
)
def test_lookup_by_any_clustering_column_skips_most_row_groups(
    finder, lookup, arguments, expected
):
    result = getattr(finder, lookup)(*arguments)
    assert sorted(row.id for row in result.rows.collect()) == expected
    assert len(expected) <= result.rows_read < result.rows_stored / 3


def test_children_lookup_handles_skewed_parent(finder):
    assert sorted(
        row.id for row in finder.children_of([f"T:{NAMES[7]}"]).rows.collect()
    ) == children(7)


def test_sorts_grid_in_z_order(spark):
    grid_df = make_df(
        spark, "x string, y int", [(x, y) for x in "abcd" for y in (None, 5, 50, 5000)]
    )
    sorted_points = [
        (row.x, row.y)
        for row in sort_by_z_order(grid_df, 16, ["x", "y"], ["x", "y"]).collect()
    ]
    assert sorted_points[:8] == [
        ("a", None),
        ("a", 5),
        ("b", None),
        ("b", 5),
        ("a", 50),
        ("a", 5000),
        ("b", 50),
        ("b", 5000),
    ]
