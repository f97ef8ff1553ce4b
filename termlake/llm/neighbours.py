"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard.

Vectors are hash-partitioned into shards by id, so clusters and duplicate vectors cannot cause skew.
The index is a plain DataFrame that can be persisted and reused. Every query runs a beam search in
every shard, and the per-shard results are merged by exact distance.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.llm.arrays import lengths_to_offsets, expand_ranges
from termlake.llm.frames import settle
from termlake.llm.proximity_graph import SEARCHES_PER_STEP, beam_search, build_graph
from termlake.llm.vectors import (
    to_padded_matrices,
    rank_top_k,
    search_in_blocks,
    argsmallest_per_query,
    replicate_to_shards,
    filter_valid_vectors,
)

_INDEX_SCHEMA = "shard int, node int, vec_ids array<bigint>, embedding array<double>, edges array<int>, is_entry boolean"


def _filter_indexable_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(
        vectors.filter(F.exists("embedding", lambda value: value != 0))
    )


def build_index(
    vectors: DataFrame,
    degree: int = 32,
    beam_width: int = 48,
    relaxation: float = 1.2,
    shard_size: int = 8192,
) -> DataFrame:
    """Build an index with one row per graph ``node`` in each ``shard``, listing the ``vec_ids`` that share it.

    Zero vectors are dropped, and ``filter_valid_vectors`` handles invalid vectors, nulls and duplicate rows.
    Shorter vectors are zero-padded. Other columns are dropped. Empty input produces an empty index.

    Args:
        degree: the number of edges per node that pruning retains.
        beam_width: the beam width used to search for a node's candidate neighbours.
        relaxation: the pruning factor, at least 1; larger values keep more edges in similar directions.
        shard_size: the average number of vectors per shard.
    """
    if min(degree, beam_width, relaxation, shard_size) < 1:
        raise ValueError(
            "degree, beam_width, relaxation and shard_size must be at least 1"
        )

    def index_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        points, first_indices, row_to_node = np.unique(
            *to_padded_matrices(rows["embedding"]),
            axis=0,
            return_index=True,
            return_inverse=True
        )
        neighbours, entry_points = build_graph(points, degree, beam_width, relaxation)
        node_ids = np.arange(len(points), dtype=np.int32)
        is_edge = neighbours < len(points)
        vec_ids = rows["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        columns = {
            "shard": rows["shard"].take(first_indices),
            "node": node_ids,
            "vec_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row_to_node)), vec_ids
            ),
            "embedding": rows["embedding"].take(first_indices),
            "edges": pa.ListArray.from_arrays(
                lengths_to_offsets(is_edge.sum(axis=1)), neighbours[is_edge]
            ),
            "is_entry": np.isin(node_ids, entry_points),
        }
        return pa.table(columns)

    points = settle(_filter_indexable_vectors(vectors))
    shard = F.pmod(
        F.xxhash64("vec_id"), F.lit(max(1, ceil(points.count / shard_size)))
    ).cast("int")
    return settle(
        points.rows.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(index_shard, _INDEX_SCHEMA)
    ).rows


def _search_shard(
    asked: pa.Table, shard: pa.Table, count: int, propose: Callable
) -> pa.Table:
    """Return each query's ``count`` nearest vector ids among the candidate nodes from ``propose``."""
    shard = shard.sort_by("node")
    queries, points = to_padded_matrices(asked["embedding"], shard["embedding"])
    query_ids = asked["vec_id"].to_numpy()
    vec_ids = pc.list_flatten(shard["vec_ids"]).to_numpy()
    id_offsets = lengths_to_offsets(pc.list_value_length(shard["vec_ids"]).to_numpy())

    results = []
    for start in range(0, len(queries), SEARCHES_PER_STEP):
        candidates = propose(shard, points, queries[start : start + SEARCHES_PER_STEP])
        rows, cols = np.nonzero(candidates < len(points))
        query_indices = start + rows
        nodes = candidates[rows, cols]
        distances = np.sqrt(
            np.cumsum(np.square(points[nodes] - queries[query_indices]), axis=1)[:, -1]
        )
        # A node's ids are sorted and equidistant, so only the first count + 1 matter (one may be the query's own).
        id_counts = np.minimum(np.diff(id_offsets)[nodes], count + 1)
        src_ids = np.repeat(query_ids[query_indices], id_counts)
        dst_ids = vec_ids[expand_ranges(id_offsets[nodes], id_counts)]
        pairs = pa.table(
            {
                "query_id": src_ids,
                "vec_id": dst_ids,
                "score": np.repeat(distances, id_counts),
            }
        ).filter(src_ids != dst_ids)
        src_ids, dst_ids, distances = (column.to_numpy() for column in pairs.columns)
        results.append(
            pairs.take(argsmallest_per_query(src_ids, distances, dst_ids, count))
        )
    return pa.concat_tables(results)


def _search(
    queries: DataFrame, index: DataFrame, k: int, propose: Callable
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be positive")
    valid_queries = settle(_filter_indexable_vectors(queries))
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    search = partial(_search_shard, count=k, propose=propose)
    replicated = replicate_to_shards(valid_queries.rows, range(last_shard + 1))
    return rank_top_k(
        search_in_blocks(
            replicated, valid_queries.count, index, search, "score double"
        ),
        F.asc("score"),
        k,
    )


def nearest_neighbours(
    queries: DataFrame, index: DataFrame, k: int, beam_width: int = 64
) -> DataFrame:
    """Return the ``k`` nearest vectors found per query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``score`` is the exact distance in double precision. A query's own id is excluded, and ties resolve to the
    smaller ``vec_id``. A wider beam improves recall; a beam as wide as a shard makes the search exact.
    Queries are filtered as in ``build_index``. The result is empty if there are no queries or the index is empty.
    """

    def find_candidates(
        shard: pa.Table, points: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        (edges,), degrees = (
            to_padded_matrices(shard["edges"]),
            pc.list_value_length(shard["edges"]).to_numpy(),
        )
        neighbours = np.where(
            np.arange(edges.shape[1]) < degrees[:, None], edges, len(points)
        )
        entry_points = np.flatnonzero(shard["is_entry"].to_numpy())
        return beam_search(
            points, neighbours, entry_points, query_vectors, max(beam_width, k + 1)
        )[0]

    return _search(queries, index, k, find_candidates)


def recall(results: DataFrame, queries: DataFrame, index: DataFrame, k: int) -> float:
    """Compute recall@k of ``results`` against the true nearest neighbours, found by brute force."""

    def find_candidates(
        _: pa.Table, points: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        distances = np.stack(
            [np.square(points - query).sum(axis=1) for query in query_vectors]
        )
        cutoffs = np.sort(distances, axis=1)[:, [min(k, len(points) - 1)]] * (1 + 1e-9)
        return np.where(distances <= cutoffs, np.arange(len(points)), len(points))

    hits = results.selectExpr("query_id", "vec_id", "1 AS hit")
    ground_truth = _search(queries, index, k, find_candidates).join(
        hits, ["query_id", "vec_id"], "left"
    )
    return ground_truth.selectExpr(
        "coalesce(try_divide(count(hit), count(*)), 1D)"
    ).first()[0]
