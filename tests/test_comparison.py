"""Test digest-based catalog comparison against a reference implementation using plain dictionaries."""

from copy import deepcopy
from random import Random

import pytest

from termlake.operators import comparison
from termlake.schema import CATALOG_TABLES, Catalog
from termlake.workspace import save_scratch
from tests.building import make_df
from tests.comparing import bag

SIZE = 5000


def content(n: int) -> dict:
    child_sets = {
        "synonyms": {f"name {n}", "shared"},
        "parents": {f"T:{n // 2}"},
        "mesh_ids": set(),
    }
    return {
        "iri": f"iri {n}",
        "label": "café",
        "description": None,
        "content_hash": "equal",
        **child_sets,
    }


BASE_TERMS = {f"T:{n}": content(n) for n in range(SIZE)}
MODIFIED_TERMS = deepcopy(BASE_TERMS) | {"T:new": content(1)}
del MODIFIED_TERMS[f"T:{SIZE - 1}"]
MODIFIED_TERMS["T:1"] |= {"description": ""}
MODIFIED_TERMS["T:2"] |= {"label": "café", "iri": "IRI 2"}
MODIFIED_TERMS["T:3"] |= {"description": "equal", "content_hash": None}
MODIFIED_TERMS["T:4"] |= {"synonyms": {"name 4"}, "mesh_ids": {"shared"}}
MODIFIED_TERMS["T:5"]["parents"].add("T:5")
MODIFIED_TERMS["T:6"], MODIFIED_TERMS["T:8"] = (
    MODIFIED_TERMS["T:8"],
    MODIFIED_TERMS["T:6"],
)


def make_catalog(spark, terms: dict, seed: int) -> Catalog:
    """Build a catalog from `terms` with random surrogate keys, orphan rows and duplicates that depend on the seed."""
    ids = dict(zip(terms, Random(seed).sample(range(10**6), len(terms))))

    def make_child_rows(field: str, convert=str) -> list[tuple]:
        rows = [
            (0, ids[term_id], convert(item))
            for term_id in terms
            for item in terms[term_id][field]
        ]
        return [*rows, *rows[seed : seed + 1], (0, -1, convert(f"T:{seed}"))]

    term_rows = [
        {"id": ids[term_id], "term_id": term_id, **fields}
        for term_id, fields in terms.items()
    ]
    edge_rows = [*make_child_rows("parents", ids.get), (0, ids[f"T:{seed}"], -1)]
    tables = zip(
        CATALOG_TABLES,
        (
            term_rows,
            make_child_rows("synonyms"),
            edge_rows,
            make_child_rows("mesh_ids"),
        ),
    )
    return Catalog(*(make_df(spark, table, rows) for table, rows in tables))


def differences(first: dict, second: dict) -> list[tuple]:
    common_keys = first.keys() & second.keys()
    changes = {
        key: [field for field in first[key] if first[key][field] != second[key][field]]
        for key in common_keys
    }
    return [
        *((key, "only_first", []) for key in first.keys() - common_keys),
        *((key, "only_second", []) for key in second.keys() - common_keys),
        *((key, "differs", fields) for key, fields in changes.items() if fields),
    ]


@pytest.fixture(scope="module")
def digests(spark):
    catalogs = make_catalog(spark, BASE_TERMS, 1), make_catalog(
        spark, MODIFIED_TERMS, 2
    )
    return [save_scratch(comparison.term_digests(catalog)) for catalog in catalogs]


def test_finds_all_differences_in_both_directions(digests, monkeypatch):
    result = comparison.compare_digests(*digests)
    assert bag(result.differences) == bag(differences(BASE_TERMS, MODIFIED_TERMS))
    assert result.counts == {
        "equal": SIZE - 8,
        "only_first": 1,
        "only_second": 1,
        "differs": 7,
    }
    monkeypatch.setattr(comparison, "MAX_BROADCAST_ROWS", 3)
    assert bag(comparison.compare_digests(*reversed(digests)).differences) == bag(
        differences(MODIFIED_TERMS, BASE_TERMS)
    )


def test_only_differing_ranges_are_joined(digests):
    assert all(
        8 <= df.count() < 20
        for df in comparison.find_differing_ranges(*(side.rows for side in digests))
    )


def test_comparison_ignores_surrogate_keys(spark):
    result = comparison.compare(
        make_catalog(spark, BASE_TERMS, 1), make_catalog(spark, BASE_TERMS, 3)
    )
    assert result.differences.isEmpty() and result.counts["equal"] == SIZE
