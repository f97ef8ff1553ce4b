"""Exact top-k maximum inner product search, using buckets of vectors with similar norms.

Based on Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015).
Candidates are scanned in descending norm order. A query's current k-th best score, divided by its own norm and by a
bucket's maximum norm, is the minimum cosine similarity that a vector in that bucket must reach. If it exceeds 1, the
bucket is skipped. Otherwise this local threshold gives two filters, and the more selective one is used: pruning by
norm, or pruning by unit vector coordinates. The latter also bounds each inner product using the partial product over
those coordinates and the norms of the remaining ones. Exact inner products are computed for candidates that pass.

Norm pruning is ineffective when all norms are similar, so candidates are first partitioned into cones of similar
direction (see ``compute_cones``) and sorted by norm within each. A query first searches its home shard, which holds
the highest-norm vectors in its direction. Those scores determine which other shards and buckets it must search.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.llm.arrays import index_within_group, expand_ranges
from termlake.llm.cones import (
    TOLERANCE,
    choose_pivots,
    compute_cones,
    inner_product_upper_bound,
    assign_cells,
)
from termlake.llm.frames import broadcast_if_small, settle
from termlake.llm.vectors import (
    to_padded_matrices,
    rank_top_k,
    search_in_blocks,
    argsmallest_per_query,
    filter_valid_vectors,
)
from termlake.operators.skew import lookup, number_rows_within_group

VECTORS_PER_SHARD = 8192

# A bucket ends where norms drop below this fraction of its largest norm, subject to these min and max sizes.
_BUCKET_SPREAD = 0.9
_BUCKET_SIZES = (32, 2048)

# Number of query coordinates used for pruning. The largest in magnitude are chosen, as they dominate its direction.
_FOCUS_COORDINATES = 3

# Approximate cost of scoring scattered pairs, relative to scoring them in a dense matrix product.
_SCATTER_COST = 8

_QUERIES_PER_STEP = 256

MAX_SCORE = 2**63 - 1

_SCORE = "score bigint, overflow binary"

# Wide enough for the inner product of two maximum-length arrays of 64-bit integers.
_PRODUCT_BITS = 160


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Apply ``filter_valid_vectors`` and map each component ``x`` to ``floor(scale * x)``, clamped to int64."""
    scaled = F.transform("embedding", lambda value: F.floor(value * scale))
    return filter_valid_vectors(vectors).withColumn("embedding", scaled)


def _with_norms(vectors: DataFrame) -> DataFrame:
    squared_norm = F.expr(
        "aggregate(embedding, 0D, (total, value) -> total + double(value) * value)"
    )
    return vectors.select("vec_id", "embedding", F.sqrt(squared_norm).alias("length"))


def _to_unit_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(norms, 1)[:, None]


def _cosine_upper_bounds(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return an upper bound on the cosine of each pair of unit vectors, given a subset of their coordinates."""
    residual_norms = [
        np.sqrt((1 - np.square(coords).sum(axis=1)).clip(0)) for coords in (one, other)
    ]
    return (one * other).sum(axis=1) + residual_norms[0] * residual_norms[1]


def _select_exact_dtype(bound: float) -> type:
    """Return the fastest dtype that keeps integer products up to ``bound`` exact. Doubles multiply much faster."""
    return np.float64 if bound < 2**52 else np.int64 if bound < 2**62 else object


def _as_integers(products: np.ndarray) -> np.ndarray:
    return products if products.dtype == object else products.astype(np.int64)


def _to_score_columns(products: np.ndarray) -> dict[str, pa.Array]:
    """Clamp products to 64-bit scores. Those at either limit get an order-preserving binary ``overflow`` key."""
    scores = products.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
    overflows = [b""] * len(products)
    for i in np.flatnonzero(np.abs(scores) == MAX_SCORE):
        overflows[i] = (int(products[i]) + 2 ** (_PRODUCT_BITS - 1)).to_bytes(
            _PRODUCT_BITS // 8
        )
    return {"score": pa.array(scores), "overflow": pa.array(overflows, pa.binary())}


class _Bucket:
    """Vectors of similar norm, in descending norm order, with a sorted index on each unit vector coordinate."""

    def __init__(self, vectors: np.ndarray, norms: np.ndarray):
        self.vectors = vectors
        self.lengths = norms
        self.directions = _to_unit_vectors(vectors, norms)
        self.sorted_members = np.argsort(self.directions.T, axis=1)
        # Coordinates lie in [-1, 1], so offsetting each axis by 4 combines the per-axis lists into one sorted array.
        axis_offsets = 4 * np.arange(vectors.shape[1])[:, None]
        self.sorted_values = (
            np.take_along_axis(self.directions.T, self.sorted_members, 1) + axis_offsets
        ).ravel()
        mean = self.directions.mean(axis=0)
        self.centre = mean / (np.linalg.norm(mean) or 1)
        self.radius = np.arccos((self.directions @ self.centre).min().clip(-1, 1))

    def highest_products(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each query's ``inner_product_upper_bound``, using the cone around the bucket's mean direction."""
        angle_to_cone = (
            np.arccos((_to_unit_vectors(queries, norms) @ self.centre).clip(-1, 1))
            - self.radius
        )
        return (
            norms
            * self.lengths[0]
            * (np.cos(angle_to_cone.clip(0)).clip(0) + TOLERANCE)
        )

    def search(
        self, queries: np.ndarray, norms: np.ndarray, thresholds: np.ndarray, count: int
    ) -> tuple[np.ndarray, ...]:
        """Return query indices, member indices and their inner products.

        The result is a superset of each query's top ``count`` matches that score at least its threshold.
        """
        min_norms = np.where(
            thresholds > 0, thresholds * (1 - TOLERANCE) / np.maximum(norms, 1), -np.inf
        )
        min_cosines = min_norms / max(self.lengths[0], 1)
        norm_cutoffs = np.searchsorted(-self.lengths, -min_norms, "right")

        # If a vector is within some angle of the query, their angles to any axis differ by at most that much.
        top_axes = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
        query_coords = np.take_along_axis(
            _to_unit_vectors(queries, norms), top_axes, 1
        ).clip(-1, 1)
        axis_angles = np.arccos(query_coords)
        max_angles = np.arccos(min_cosines.clip(-1, 1))[:, None]
        low, high = (
            np.cos((axis_angles + sign * max_angles).clip(0, np.pi)) - sign * TOLERANCE
            for sign in (1, -1)
        )
        start, end = (
            np.searchsorted(self.sorted_values, bound[:, 0] + 4 * top_axes[:, 0])
            for bound in (low, high)
        )
        use_coord_pruning = (end - start) * _SCATTER_COST < norm_cutoffs

        scan_counts = (end - start) * use_coord_pruning
        query_idx = np.repeat(np.arange(len(queries)), scan_counts)
        members = self.sorted_members.ravel()[expand_ranges(start, scan_counts)]
        coords = self.directions[members[:, None], top_axes[query_idx]]
        mask = ((low[query_idx] <= coords) & (coords <= high[query_idx])).all(axis=1)
        mask &= (
            _cosine_upper_bounds(query_coords[query_idx], coords) + TOLERANCE
        ) * self.lengths[members] >= min_norms[query_idx]
        query_idx = query_idx[mask]
        members = members[mask]
        dtype = _select_exact_dtype(norms.max() * self.lengths[0])
        products = np.einsum(
            "ij,ij->i",
            queries[query_idx].astype(dtype),
            self.vectors[members].astype(dtype),
        )
        matches = [(query_idx, members, _as_integers(products))]

        norm_query_idx = np.flatnonzero(~use_coord_pruning & (norm_cutoffs > 0))
        if len(norm_query_idx):
            candidates = self.vectors[: norm_cutoffs[norm_query_idx].max()].astype(
                dtype
            )
            scores = _as_integers(queries[norm_query_idx].astype(dtype) @ candidates.T)
            kth = max(len(candidates) - count, 0)
            rows, members = np.nonzero(
                scores >= np.partition(scores, kth, axis=1)[:, [kth]]
            )
            matches.append((norm_query_idx[rows], members, scores[rows, members]))
        return tuple(map(np.concatenate, zip(*matches)))


def _bucket_slices(norms: np.ndarray) -> Iterator[slice]:
    start = 0
    while start < len(norms):
        similar_count = (
            np.searchsorted(-norms, -_BUCKET_SPREAD * norms[start], "right") - start
        )
        yield slice(start, start := start + np.clip(similar_count, *_BUCKET_SIZES))


def _build_buckets(
    offered: pa.Table, vectors: np.ndarray
) -> list[tuple[np.ndarray, _Bucket]]:
    """Split each cell into buckets and return (member ids, bucket) pairs in descending order of maximum norm."""
    ids, norms, cells = (
        offered[name].to_numpy() for name in ("vec_id", "length", "cell")
    )
    order = np.lexsort([-norms, cells])
    by_cell = np.split(order, np.flatnonzero(np.diff(cells[order])) + 1)
    bucket_indices = [
        members[span] for members in by_cell for span in _bucket_slices(norms[members])
    ]
    bucket_indices.sort(key=lambda idx: -norms[idx[0]])
    return [(ids[idx], _Bucket(vectors[idx], norms[idx])) for idx in bucket_indices]


def _search_shard(asked: pa.Table, offered: pa.Table, count: int) -> pa.Table:
    queries, vectors = to_padded_matrices(asked["embedding"], offered["embedding"])
    query_ids, query_norms, min_scores = (
        asked[name].to_numpy() for name in ("vec_id", "length", "threshold")
    )
    buckets = _build_buckets(offered, vectors)
    thresholds = min_scores.copy()
    results = []
    for batch in map(
        np.array,
        batched(np.argsort(min_scores / np.maximum(query_norms, 1)), _QUERIES_PER_STEP),
    ):
        top_k = [np.zeros(0, np.int64)] * 3
        for member_ids, bucket in buckets:
            active = batch[
                thresholds[batch]
                <= bucket.highest_products(queries[batch], query_norms[batch])
            ]
            if not len(active):
                continue
            # Fetch one extra match, as the results may include the query itself.
            query_idx, members, products = bucket.search(
                queries[active], query_norms[active], thresholds[active], count + 1
            )
            query_idx, ids, products = map(
                np.concatenate,
                zip(top_k, (active[query_idx], member_ids[members], products)),
            )
            non_self = np.flatnonzero(query_ids[query_idx] != ids)
            top_idx = non_self[
                argsmallest_per_query(
                    query_idx[non_self], -products[non_self], ids[non_self], count
                )
            ]
            query_idx, ids, products = top_k = (
                query_idx[top_idx],
                ids[top_idx],
                products[top_idx],
            )
            kth_idx = np.flatnonzero(index_within_group(query_idx) == count - 1)
            thresholds[query_idx[kth_idx]] = np.maximum(
                thresholds[query_idx[kth_idx]], products[kth_idx].astype(float)
            )
        results.append(top_k)
    query_idx, ids, products = map(np.concatenate, zip(*results))
    pairs = pa.table(
        {"query_id": query_ids[query_idx], "vec_id": ids, **_to_score_columns(products)}
    )
    return pairs.filter(products.astype(float) >= min_scores[query_idx])


def _search_routed(
    queries: DataFrame, shards: DataFrame, routes: DataFrame, count: int
) -> DataFrame:
    """Search each route's ``shard`` for matches to its query that score at least its ``threshold``.

    Shards with no routed queries are not shuffled.
    """
    routes = settle(routes).rows
    query_counts = broadcast_if_small(settle(routes.groupBy("shard").count()))
    routed = routes.join(queries.select("vec_id", "embedding", "length"), "vec_id")
    # Spark cannot cogroup two DataFrames that share a column unless each side has renamed it.
    query_df, shard_df = (
        lookup(df, query_counts, "shard").withColumnRenamed("count", "asked")
        for df in (routed, shards)
    )
    return search_in_blocks(
        query_df, F.col("asked"), shard_df, partial(_search_shard, count=count), _SCORE
    )


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must hold integer vectors with unique ids, as produced by ``quantize``, which drops nulls and
    duplicates. A query never matches its own id. Ties go to the smaller ``vec_id``. If there are fewer than ``k``
    candidates, all are returned. Shorter vectors are zero-padded, so a task needs about 32 bytes times its shard's
    vector count times the largest dimension. Ranking is exact at any magnitude, but scores that overflow 64 bits are
    reported as plus or minus ``MAX_SCORE``. Other columns are dropped. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    corpus = settle(_with_norms(candidates))
    pivots = choose_pivots(corpus.rows, corpus.count // VECTORS_PER_SHARD + 1)
    query_df = settle(assign_cells(_with_norms(queries), pivots)).rows
    assigned = (
        assign_cells(corpus.rows, pivots)
        .drop("angles")
        .selectExpr("*", "0 AS corpus", "-length AS shortness")
    )
    numbered = number_rows_within_group(
        assigned, "corpus", ["cell", "shortness", "vec_id"]
    )
    shard = F.expr(f"int(position DIV {VECTORS_PER_SHARD}) AS shard")
    shards = settle(
        numbered.select("vec_id", "embedding", "length", "cell", "angle", shard)
    ).rows
    corpus.discard()
    shard_cones = settle(compute_cones(shards, "shard"))

    # Safe to broadcast: one row per cell, so at most ``MAX_CELLS`` rows.
    home_shards = F.broadcast(
        shard_cones.rows.groupBy("cell").agg(F.min("shard").alias("home"))
    )
    with_home = (
        query_df.join(home_shards, "cell", "left")
        .fillna(0, "home")
        .select("vec_id", "length", "angles", "home")
    )
    home_routes = with_home.selectExpr(
        "vec_id", "home AS shard", "double('-inf') AS threshold"
    )
    home_matches = settle(_search_routed(query_df, shards, home_routes, k)).rows

    kth_best = home_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.expr(
            f"if(count(*) = {k} AND min(score) > {-MAX_SCORE}, double(min(score)), NULL) AS kth_best"
        )
    )
    by_cell = with_home.join(kth_best, "vec_id", "left").selectExpr(
        "* EXCEPT (angles)",
        "coalesce(kth_best, double('-inf')) AS threshold",
        "posexplode(angles) AS (cell, angle)",
    )
    eligible = lookup(by_cell, broadcast_if_small(shard_cones), "cell").filter(
        F.col("threshold") <= inner_product_upper_bound()
    )
    other_routes = (
        eligible.filter("shard <> home").select(*home_routes.columns).distinct()
    )
    matches = home_matches.union(_search_routed(query_df, shards, other_routes, k))
    return rank_top_k(matches, F.struct("score", "overflow").desc(), k)
