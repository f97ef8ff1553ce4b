"""Compare the many distinct sets that share a hot shingle, such as pages generated from the same template.

A join on the shingle would generate all their pairs in one skewed task and then shuffle both sets for every pair.
Instead, the sets are split into tiles of bounded size and shuffled once per tile. Within a tile, the prefix filters
for all orderings and the intersection sizes are vectorized, and only matching edges are emitted. To avoid duplicates,
a pair is evaluated only under the first shingle that its sets share.

A posting is a ``shingle`` with the ``node``, ``component``, ``size`` and ``reach`` of a set whose prefix contains it.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.llm.arrays import lengths_to_offsets, iter_row_slices, expand_ranges
from termlake.operators.skew import lookup

# A plain join is cheap enough for a shingle if all of its pairs involve one of at most this many sets.
MAX_UNCROWDED = 64

# Approximate number of shingles on each side of a tile. Every set counts as at least _LEAST_SHINGLES.
SHINGLES_PER_SIDE = 1 << 19
_LEAST_SHINGLES = 384

# Approximate cost of counting one pair by scatter-add, relative to one cell of a matrix product.
_SCATTER_COST = 400

_ITEMS_PER_PRODUCT = 1024
_PAIRS_PER_STEP = 1 << 20


def find_hot_shingles(postings: DataFrame) -> DataFrame:
    """Return each hot ``shingle`` with the dimensions of its tile grid, ``tile_rows`` and ``tile_columns``.

    The columns hold all of the shingle's sets. The rows need only one set of every pair, so they hold the smaller of
    two groups: the sets outside the largest component (then marked ``passive``), or those that can be the smaller
    set of a pair.
    """
    weight = f"least(greatest(size, {_LEAST_SHINGLES}), {SHINGLES_PER_SIDE})"
    metrics = {"sets": "1", "weight": weight}
    metrics |= {
        f"smaller_{name}": f"if(size <= reach, {expr}, 0)"
        for name, expr in metrics.items()
    }
    aggs = [
        *(F.sum(name).alias(name) for name in metrics),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    ]
    return (
        postings.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in metrics.items())
        )
        .groupBy("shingle", "component")
        .agg(*aggs)
        .groupBy("shingle")
        .agg(
            *aggs,
            F.max("sets").alias("most"),
            *(F.max_by(name, "sets") for name in ("component", "weight")),
        )
        .toDF(
            "shingle",
            *metrics,
            "smallest",
            "furthest",
            "largest_sets",
            "largest",
            "largest_weight",
        )
        .filter(f"least(smaller_sets, sets - largest_sets) > {MAX_UNCROWDED}")
        .selectExpr(
            "shingle",
            "smallest",
            "furthest",
            "if(weight - largest_weight < smaller_weight, largest, NULL) AS passive",
            f"ceil(least(weight - largest_weight, smaller_weight) / {SHINGLES_PER_SIDE}) AS tile_rows",
            f"ceil(weight / {SHINGLES_PER_SIDE}) AS tile_columns",
        )
    )


def compute_intersection_sizes(one: pa.ListArray, other: pa.ListArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two lists of sets.

    Frequent items are counted by dense matrix multiplication, and the rest by scatter-add.
    """
    encoded = pa.concat_arrays([one.flatten(), other.flatten()]).dictionary_encode()
    rows, columns = (
        np.repeat(np.arange(len(side)), side.value_lengths().to_numpy())
        for side in (one, other)
    )
    left, right = np.split(encoded.indices.to_numpy(), [len(rows)])
    left_freq, right_freq = (
        np.bincount(items, minlength=len(encoded.dictionary)) for items in (left, right)
    )
    counts = np.zeros((len(one), len(other)), np.int64)
    is_frequent = left_freq * right_freq * _SCATTER_COST > counts.size

    dense_ids = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    for start in range(0, is_frequent.sum(), _ITEMS_PER_PRODUCT):
        width = min(_ITEMS_PER_PRODUCT, is_frequent.sum() - start)
        incidence = [np.zeros((size, width), np.float32) for size in counts.shape]
        for matrix, set_ids, item_ids in zip(
            incidence,
            (rows, columns),
            (dense_ids[left] - start, dense_ids[right] - start),
        ):
            in_chunk = (item_ids >= 0) & (item_ids < width)
            matrix[set_ids[in_chunk], item_ids[in_chunk]] = 1
        counts += (incidence[0] @ incidence[1].T).astype(np.int64)

    fanout = right_freq * (~is_frequent & (left_freq > 0))
    left_mask = fanout[left] > 0
    right_mask = fanout[right] > 0
    offsets = lengths_to_offsets(fanout)
    left, rows, inverted_index = (
        left[left_mask],
        rows[left_mask],
        columns[right_mask][np.argsort(right[right_mask])],
    )
    for chunk in iter_row_slices(lengths_to_offsets(fanout[left]), _PAIRS_PER_STEP):
        matched_columns = inverted_index[
            expand_ranges(offsets[left[chunk]], fanout[left[chunk]])
        ]
        np.add.at(
            counts.ravel(),
            np.repeat(rows[chunk] * len(other), fanout[left[chunk]]) + matched_columns,
            1,
        )
    return counts


def _find_component_roots(edges: np.ndarray, count: int) -> np.ndarray:
    """Map each of ``count`` nodes to the smallest node in its connected component. ``edges`` has one column per edge."""
    roots = np.arange(count)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots


@dataclass(frozen=True)
class Tiles:
    """Tiled similarity join for sets that share a hot shingle.

    Attributes:
        spanning: whether each tile emits a spanning forest with the same connectivity instead of all matching edges.
    """

    threshold: Fraction
    spanning: bool

    def deal(
        self, postings: DataFrame, hot_shingles: DataFrame, sets: DataFrame
    ) -> DataFrame:
        """Join each hot posting to its set and replicate it to every ``tile`` that uses it as a row or a column."""
        row, column = (
            f"pmod(xxhash64(node), tile_{name})" for name in ("rows", "columns")
        )
        row_tiles = f"sequence({row} * tile_columns, ({row} + 1) * tile_columns - 1)"
        column_tiles = f"sequence({column}, tile_rows * tile_columns - 1, tile_columns)"
        return (
            lookup(postings, hot_shingles, "shingle")
            .filter("smallest <= reach AND size <= furthest")
            .join(sets.select("node", "shared", "prefix", "further_prefixes"), "node")
            .withColumn(
                "earlier",
                F.expr("slice(prefix, 1, array_position(prefix, shingle) - 1)"),
            )
            .withColumn("asks", F.expr("coalesce(component <> passive, size <= reach)"))
            .withColumn(
                "is_row",
                F.explode(F.expr("if(asks, array(true, false), array(false))")),
            )
            .withColumn(
                "tile", F.explode(F.expr(f"if(is_row, {row_tiles}, {column_tiles})"))
            )
            .drop("prefix", *hot_shingles.drop("shingle").columns)
        )

    def links(self, tiled_postings: DataFrame) -> DataFrame:
        """Return ``src``-``dst`` edges between similar sets of different components, with ``jaccard`` unless spanning."""
        # Use a lambda: Spark would count a bound method's ``self`` and assume that it also takes the grouping key.
        grouped = tiled_postings.groupBy("shingle", "tile")
        return grouped.applyInArrow(
            lambda tile: self._search(tile), "src bigint, dst bigint, jaccard double"
        )

    @staticmethod
    def _candidates(*sides: pa.RecordBatch) -> np.ndarray:
        """Return a mask of pairs that share no earlier shingle and pass the size filter and all other prefix filters."""
        names = ("node", "component", "size", "reach", "asks")
        a, b = (
            {name: side[name].to_numpy(zero_copy_only=False) for name in names}
            for side in sides
        )
        mask = (a["component"][:, None] != b["component"]) & (
            (a["node"][:, None] < b["node"]) | ~b["asks"]
        )
        mask &= (a["size"][:, None] <= b["reach"]) & (b["size"] <= a["reach"][:, None])
        mask &= compute_intersection_sizes(*(side["earlier"] for side in sides)) == 0
        for ordering in range(len(sides[0]["further_prefixes"][0])):
            mask &= (
                compute_intersection_sizes(
                    *(
                        pc.list_element(side["further_prefixes"], ordering)
                        for side in sides
                    )
                )
                > 0
            )
        return mask

    def _search(self, tile: pa.Table) -> pa.Table:
        batch = pa.concat_batches(tile.to_batches())
        left = batch.filter(batch["is_row"])
        right = batch.filter(pc.invert(batch["is_row"]))
        if not (
            len(left) and len(right) and (mask := self._candidates(left, right)).any()
        ):
            return pa.table({})
        has_candidate = mask.any(axis=1), mask.any(axis=0)
        left = left.filter(has_candidate[0])
        right = right.filter(has_candidate[1])
        mask = mask[np.ix_(*has_candidate)]
        overlap = compute_intersection_sizes(left["shared"], right["shared"])
        union = left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlap
        rows, columns = np.nonzero(
            mask
            & (overlap * self.threshold.denominator >= union * self.threshold.numerator)
        )

        nodes = np.append(left["node"], right["node"])
        edges = np.stack([rows, len(left) + columns])
        if self.spanning:
            pairs = np.stack([nodes, nodes[_find_component_roots(edges, len(nodes))]])
            pairs = pairs[:, pairs[0] != pairs[1]]
            jaccard = pa.nulls(pairs.shape[1], pa.float64())
        else:
            pairs = nodes[edges]
            jaccard = overlap[rows, columns] / union[rows, columns]
        return pa.table(
            {"src": pairs.min(axis=0), "dst": pairs.max(axis=0), "jaccard": jaccard}
        )
