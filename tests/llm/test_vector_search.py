import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from termlake.llm import neighbours, top_products
from termlake.llm.proximity_graph import beam_search, build_graph, robust_prune
from tests.llm.brute_force import find_nearest_neighbors, distance
from tests.llm.corpora import (
    make_parquet_df,
    assert_same_rows,
    with_conflicting_columns,
)

DDL = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    (-10, None),
    (-20, [1.0, None]),
    (-30, [math.nan]),
    (-40, [1.0, -math.inf]),
    (None, [1.0]),
]


def negated_product(one, other):
    return -sum(a * b for a, b in zip(one, other))


def compute_top_products(spark, vectors, k):
    quantized_df = top_products.quantize(
        with_conflicting_columns(make_parquet_df(spark, vectors, DDL)), 256
    )
    rows = top_products.top_k_inner_products(
        quantized_df.filter("vec_id % 10 = 0"), quantized_df, k
    ).collect()
    return [(*row[:3], -row.score) for row in rows]


def expected_top_products(vectors, k):
    quantized = [(n, [math.floor(256 * x) for x in vector]) for n, vector in vectors]
    top_k = find_nearest_neighbors(
        [row for row in quantized if row[0] % 10 == 0], quantized, k, negated_product
    )
    return [
        (*match, max(-top_products.MAX_SCORE, min(score, top_products.MAX_SCORE)))
        for *match, score in top_k
    ]


@pytest.mark.parametrize(("dimensions", "scale"), [(3, 1), (16, 0.02), (6, 50_000)])
def test_top_k_inner_products_match_brute_force(spark, small_shards, dimensions, scale):
    rng = np.random.default_rng(dimensions)
    points = (
        scale * rng.normal(size=(500, dimensions)) * rng.lognormal(size=(500, 1))
    ).tolist()
    vectors = [
        *enumerate(points + [points[10]] * 200),
        (1000, [0.0] * dimensions),
        (1010, []),
        (1020, [-2.0]),
    ]
    ignored = [*INVALID_VECTORS, vectors[20], (30, [1e6] * dimensions)]
    assert assert_same_rows(
        compute_top_products(spark, vectors + ignored, 5),
        expected_top_products(vectors, 5),
    )


def test_large_norm_vectors_are_included_and_scores_saturate_at_int64(
    spark, small_shards
):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(400, 4)) * 10.0 ** rng.choice(
        [0, 0, 3, 4, 5, 9], size=(400, 1)
    )
    vectors = list(enumerate(points.tolist()))
    expected = list(
        expected_top_products([*vectors, (-50, [(2**63 - 1) / Fraction(256)])], 5)
    )
    assert {score == -top_products.MAX_SCORE for *_, score in expected} == {True, False}
    assert assert_same_rows(
        compute_top_products(spark, [*vectors, (-50, [1e30])], 5), expected
    )


def test_products_below_int64_min_are_ranked_exactly_across_shards(spark, small_shards):
    vectors = [(0, [1e12]), *((10 * n + 1, [-1e12 + n]) for n in range(400))]
    assert compute_top_products(spark, vectors, 2) == [
        (0, 1, 3991, 2**63 - 1),
        (0, 2, 3981, 2**63 - 1),
    ]


def clustered(clusters: int, size: int) -> np.ndarray:
    """Generate clustered unit vectors, ordered by cluster."""
    rng = np.random.default_rng(5)
    points = np.repeat(rng.normal(size=(clusters, 32)), size, 0) + 0.2 * rng.normal(
        size=(clusters * size, 32)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_queries_on_clustered_data_are_routed_to_few_shards(
    spark, small_shards, monkeypatch
):
    def spy_search(queries_df, *args, search=top_products.search_in_blocks):
        routed_counts.append(queries_df.count())
        return search(queries_df, *args)

    vectors = list(enumerate(clustered(12, 150).tolist()))
    routed_counts = []
    monkeypatch.setattr(top_products, "search_in_blocks", spy_search)
    assert assert_same_rows(
        compute_top_products(spark, vectors, 5), expected_top_products(vectors, 5)
    )
    assert routed_counts == [180, 0]


def test_buckets_with_dissimilar_directions_are_pruned(monkeypatch):
    def spy_as_integers(products, convert=top_products._as_integers):
        verified_counts.append(products.size)
        return convert(products)

    points = np.floor(256 * clustered(10, 200)).astype(np.int64)
    verified_counts = []
    products = points @ points.T
    ids = np.arange(len(points))
    np.fill_diagonal(products, 0)
    columns = {
        "vec_id": ids,
        "embedding": list(points),
        "length": np.linalg.norm(points, axis=1),
        "cell": ids // 200,
    }
    shard = pa.table(columns | {"threshold": np.full(len(points), 0.8 * 256**2)})
    monkeypatch.setattr(top_products, "_as_integers", spy_as_integers)
    result = top_products._search_shard(shard, shard, 1).sort_by("query_id")
    assert result["vec_id"].to_pylist() == products.argmax(axis=1).tolist()
    assert sum(verified_counts) <= products.size / 10


def test_equal_norm_vectors_are_pruned_by_coordinates(spark):
    angles = np.random.default_rng(0).uniform(0, 2 * np.pi, 3000)
    vectors = list(
        enumerate(np.stack([40 * np.cos(angles), 40 * np.sin(angles)], axis=1).tolist())
    )
    assert assert_same_rows(
        compute_top_products(spark, vectors, 3), expected_top_products(vectors, 3)
    )

    points = np.array([vector for _, vector in vectors]).astype(np.int64)
    points = points[np.argsort(-np.linalg.norm(points, axis=1))]
    bucket = top_products._Bucket(points, np.linalg.norm(points, axis=1))
    _, candidates, _ = bucket.search(
        np.array([[40, 0]]), np.array([40.0]), np.array([1560.0]), len(points)
    )
    assert (
        set(np.flatnonzero(points[:, 0] >= 39)) <= set(candidates)
        and len(candidates) < len(points) / 8
    )


@pytest.mark.parametrize(
    "vectors", [[], [(0, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [-3.0])]]
)
def test_handles_fewer_than_k_candidates(spark, vectors):
    assert assert_same_rows(
        compute_top_products(spark, vectors, 5), expected_top_products(vectors, 5)
    )
    df = make_parquet_df(spark, vectors, DDL)
    result_df = neighbours.nearest_neighbours(df, neighbours.build_index(df), 10)
    assert assert_same_rows(
        result_df.collect(), find_nearest_neighbors(vectors, vectors, 10, distance)
    )


def test_graph_search_reaches_90_percent_recall_with_exact_distances(
    spark, small_shards
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 48))
    vectors = list(
        enumerate(
            np.vstack([points, points[0] + 1e-3 * rng.normal(size=(1000, 48))]).tolist()
        )
    )
    df = make_parquet_df(spark, vectors, DDL)
    queries_df = df.filter("vec_id % 60 = 0")
    index_df = neighbours.build_index(df, degree=12, shard_size=1500)
    result_df = neighbours.nearest_neighbours(queries_df, index_df, 10)
    rows = result_df.collect()
    true_pairs = {
        (query, match)
        for query, _, match, _ in find_nearest_neighbors(
            vectors[::60], vectors, 10, distance
        )
    }
    recall = len(true_pairs & {(row.query_id, row.vec_id) for row in rows}) / len(
        true_pairs
    )
    assert len(rows) == 500 and recall >= 0.9
    assert neighbours.recall(result_df, queries_df, index_df, 10) == pytest.approx(
        recall
    )
    assert all(
        row.score == distance(vectors[row.query_id][1], vectors[row.vec_id][1])
        for row in rows
    )
    assert sorted(
        vec_id for node in index_df.collect() for vec_id in node.vec_ids
    ) == list(range(3000))


def test_wide_beam_is_exact_with_duplicates_ties_and_invalid_rows(spark):
    grid = [[float(x), float(y)] for x in range(1, 9) for y in range(8)]
    vectors = list(enumerate([*grid, *[grid[9]] * 100, [2.5], [1e30, 1e-30, 3.0]]))
    df = with_conflicting_columns(
        make_parquet_df(
            spark,
            [*vectors, *INVALID_VECTORS, vectors[3], (-1, [0.0, -0.0]), (-2, [])],
            DDL,
        )
    )
    index_df = neighbours.build_index(df, degree=2, shard_size=60)
    result_df = neighbours.nearest_neighbours(df, index_df, 10, beam_width=99)
    assert assert_same_rows(
        result_df.collect(), find_nearest_neighbors(vectors, vectors, 10, distance)
    )


def test_robust_prune_prefers_diverse_directions_and_relaxes_only_below_max_degree():
    points = np.array([[0.0], [1.0], [2.0], [30.0], [-50.0]])

    def prune(degree, relaxation):
        return robust_prune(
            points, np.array([0]), np.array([[4, 3, 2, 1, 0, 5]]), degree, relaxation
        )[0].tolist()

    assert (prune(2, 1.2), prune(4, 1.0), prune(4, 1.2)) == (
        [1, 4],
        [1, 4, 5, 5],
        [1, 4, 3, 5],
    )


def test_every_point_is_reachable_in_low_degree_graph():
    points = np.random.default_rng(2).normal(size=(300, 8))
    edges, entry_points = build_graph(points, degree=2, beam_width=4, relaxation=1.0)
    nearest, _ = beam_search(points, edges, entry_points, points[:1], width=300)
    assert (
        nearest[0].tolist()
        == np.argsort(np.square(points - points[0]).sum(axis=1)).tolist()
    )
