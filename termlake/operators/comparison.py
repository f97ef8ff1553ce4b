"""Compare two catalogues whose internal ids differ, without joining all their terms.

Each catalogue is first reduced independently to a few digests per term. A hash of the public id gives every term
a position, and the digest of a hash range is the XOR of its term digests, so it is order-independent. The two
Merkle-style trees of ranges are compared top-down, descending only into ranges that differ. Only the terms in the
remaining ranges are shuffled and joined.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.operators.skew import lookup
from termlake.schema import TERM_CONTENT_COLUMNS, Catalog
from termlake.workspace import (
    MAX_BROADCAST_ROWS,
    MaterializedResult,
    run_concurrently,
    save_scratch,
)

_SETS = ("synonyms", "parents", "mesh_ids")
FIELDS = (*TERM_CONTENT_COLUMNS, *_SETS)
VERDICTS = ("only_first", "only_second", "differs")

# Each range splits into 2^BITS_PER_LEVEL child ranges.
BITS_PER_LEVEL = 8

# Stop descending once the differing ranges average at most this many rows each.
ROWS_PER_LEAF = 8


def term_digests(catalog: Catalog, parent_terms: DataFrame | None = None) -> DataFrame:
    """Compute a 64-bit digest of each of the ``FIELDS``, an overall ``digest`` and a ``position`` per ``term_id``.

    Digests ignore internal ids, timestamps, orphans, duplicate child rows and row order. For a subset of a
    catalogue, pass ``parent_terms`` containing every parent that its edges reference.
    """
    parent_lookup = catalog.terms if parent_terms is None else parent_terms
    parents = lookup(
        catalog.edges,
        parent_lookup.selectExpr("id AS parent_id", "xxhash64(term_id) item"),
        "parent_id",
    )
    set_digests = (
        catalog.synonyms.selectExpr(
            "term_id AS id", "0 AS field", "xxhash64(synonym) AS item"
        )
        .union(parents.selectExpr("child_id", "1", "item"))
        .union(catalog.xrefs.selectExpr("term_id", "2", "xxhash64(mesh_id)"))
        .distinct()
        .groupBy("id")
        .agg(
            *(
                F.expr(f"bit_xor(item) FILTER (WHERE field = {i}) AS {name}")
                for i, name in enumerate(_SETS)
            )
        )
    )
    content_digests = catalog.terms.select(
        "id",
        "term_id",
        *(F.xxhash64(name).alias(name) for name in TERM_CONTENT_COLUMNS),
    )
    hash_cols = F.xxhash64("term_id", *FIELDS).alias("digest"), F.xxhash64(
        "term_id"
    ).alias("position")
    return (
        content_digests.join(set_digests, "id", "left")
        .fillna(0, list(_SETS))
        .select("term_id", *FIELDS, *hash_cols)
    )


def find_differing_ranges(
    first: DataFrame, second: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter two ``term_digests`` results to the rows in hash ranges where they differ.

    If a level has too many differing ranges to broadcast, stop and return the previous level's result.
    """
    candidates = first, second
    for bits in range(BITS_PER_LEVEL, 64, BITS_PER_LEVEL):
        range_id = F.shiftrightunsigned("position", 64 - bits)
        # Equal digests cancel out under XOR, so only a differing range has a non-zero result.
        ranges = (
            DataFrame.union(*candidates)
            .groupBy(range_id.alias("range"))
            .agg(F.bit_xor("digest"), F.count("*"))
        )
        level = save_scratch(
            ranges.toDF("range", "rest", "size").filter("rest <> 0"),
            size="coalesce(sum(size), 0)",
        )
        if level.count > MAX_BROADCAST_ROWS:
            break
        diff_ranges = F.broadcast(level.rows.select("range"))
        candidates = tuple(
            side.join(diff_ranges, range_id == F.col("range"), "left_semi")
            for side in (first, second)
        )
        if level.figures["size"] <= ROWS_PER_LEAF * level.count:
            break
    return candidates


@dataclass(frozen=True)
class Comparison:
    """The ``differences`` between two catalogues, with term ``counts`` for 'equal' and for each verdict."""

    differences: DataFrame
    counts: dict[str, int]


def compare_digests(
    first: MaterializedResult, second: MaterializedResult
) -> Comparison:
    """Compare two precomputed ``term_digests`` results. See ``compare``."""
    left, right = (
        side.select("term_id", F.struct(*FIELDS).alias(name))
        for side, name in zip(
            find_differing_ranges(first.rows, second.rows), ("one", "other")
        )
    )
    field_diffs = ", ".join(
        f"if(one.{name} <> other.{name}, '{name}', NULL)" for name in FIELDS
    )
    verdict = "CASE WHEN other IS NULL THEN '{}' WHEN one IS NULL THEN '{}' ELSE '{}' END".format(
        *VERDICTS
    )
    differences = save_scratch(
        left.join(right, "term_id", "full")
        .filter("NOT one <=> other")
        .selectExpr(
            "term_id",
            f"{verdict} AS verdict",
            f"array_compact(array({field_diffs})) AS differing_fields",
        ),
        **{name: f"count_if(verdict = '{name}')" for name in VERDICTS},
    )
    equal_count = (
        first.count - differences.figures["only_first"] - differences.figures["differs"]
    )
    return Comparison(differences.rows, {"equal": equal_count, **differences.figures})


def compare(first: Catalog, second: Catalog) -> Comparison:
    """Report each ``term_id`` that differs or is missing on one side, with its ``verdict`` and ``differing_fields``.

    Text comparison is exact and null-safe. Parents are compared by the public ids of existing terms.
    """
    tasks = (
        partial(save_scratch, term_digests(catalog)) for catalog in (first, second)
    )
    return compare_digests(*run_concurrently(first.terms.sparkSession, *tasks))
