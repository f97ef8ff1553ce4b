import math
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from termlake.llm import hard_negatives
from termlake.llm.hard_negatives import mine_hard_negatives
from termlake.llm.kronecker import IntegerVectors, PackedCandidates, iter_inner_products
from tests.llm import brute_force
from tests.llm.corpora import (
    make_parquet_df,
    assert_same_rows,
    with_conflicting_columns,
)

DDL = "vec_id bigint, label int, embedding array<double>"
COMPONENTS = st.one_of(*(st.floats(-limit, limit) for limit in (1, 100, 3e6, 1e308)))
VECTORS = st.lists(
    st.lists(COMPONENTS, max_size=5) | st.lists(st.floats(-1, 1), max_size=9),
    min_size=1,
    max_size=12,
)


@settings(deadline=None, max_examples=300)
@given(VECTORS, VECTORS)
def test_packed_inner_products_are_exact_for_arbitrary_vectors(anchors, candidates):
    operands = (
        IntegerVectors(pa.chunked_array([side], pa.list_(pa.float64())), 256)
        for side in (anchors, candidates)
    )
    actual = {i: scores.tolist() for i, scores in iter_inner_products(*operands)}
    quantized_anchors, quantized_candidates = (
        [[math.floor(256 * Fraction(x)) for x in row] for row in side]
        for side in (anchors, candidates)
    )
    assert actual == {
        i: [sum(map(int.__mul__, a, c)) for c in quantized_candidates]
        for i, a in enumerate(quantized_anchors)
    }


def test_packs_three_unit_vectors_per_machine_word():
    vectors = np.random.default_rng(0).normal(size=(100, 768))
    quantized = np.floor(
        256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ).astype(np.int64)
    packed = PackedCandidates(np.vstack([quantized, -quantized]), quantized)
    assert (
        packed.fields == 3
        and (
            packed.products(quantized)
            == quantized @ np.vstack([quantized, -quantized]).T
        ).all()
    )


def generate_edge_case_vectors() -> list[tuple]:
    rng = random.Random(5)
    rows = [
        (n, rng.choice([0, 0, 0, 1, 2, -1]), [rng.randint(-2, 4) / 8 for _ in range(4)])
        for n in range(300)
    ]
    rows += [(n, n % 2, [0.5] * 4) for n in range(300, 400)]
    rows += [
        (400, 7, [0.3] * 4),
        (410, 1, []),
        (420, 1, [0.0] * 4),
        (430, 2, [0.4]),
        (440, 0, [0.01] * 5000),
    ]
    rows += [
        (451, 8, [1e300] * 4),
        (452, 9, [1e300, -1e300, 0.3, 0.3]),
        (460, 5, [1.0]),
        (461, 5, [-1e300]),
    ]
    rows += [
        (470, None, [0.5]),
        (480, 0, None),
        (490, 0, [None]),
        (500, 0, [math.nan]),
        (510, 0, [math.inf]),
    ]
    return [
        *rows,
        rows[10],
        rows[11],
        (20, -5, [0.2] * 4),
        (21, -5, [0.2] * 4),
        (None, 0, [0.5] * 4),
    ]


@pytest.mark.parametrize(
    ("options", "tile_side"), [((5, 10, (30, 90)), 1 << 22), ((2, 3, (0, 100)), 2000)]
)
def test_triplets_match_brute_force(spark, monkeypatch, options, tile_side):
    monkeypatch.setattr(hard_negatives, "COMPONENTS_PER_SIDE", tile_side)
    rows = generate_edge_case_vectors()
    vectors_df = with_conflicting_columns(
        make_parquet_df(spark, rows, DDL), "tile", "score", "rank", "positives"
    )
    actual = mine_hard_negatives(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, *options
    ).collect()
    anchors = [row for row in rows if (row[0] or 0) % 10 == 0]
    assert len(actual) > 200 and assert_same_rows(
        actual, brute_force.hard_negatives(anchors, rows, *options[:2], *options[2])
    )


def test_supports_string_labels_and_inclusive_score_bounds(spark):
    rows = [
        (0, "a", [1.0]),
        (1, "a", [100.0]),
        *((n, "b", [float(n)]) for n in (29, 30, 90, 91)),
    ]
    vectors_df = make_parquet_df(
        spark, rows, "vec_id int, label string, embedding array<float>"
    )
    actual = mine_hard_negatives(
        vectors_df.filter("vec_id = 0"), vectors_df, scale=1
    ).collect()
    assert assert_same_rows(actual, [(0, 1, 1, 90, 100, 90), (0, 1, 2, 30, 100, 30)])


def test_raises_on_score_overflow(spark):
    vectors_df = make_parquet_df(
        spark, [(1, 0, [1e12]), (2, 0, [1e12]), (3, 1, [5e11])], DDL
    )
    with pytest.raises(PythonException, match="over 64 bits"):
        mine_hard_negatives(vectors_df, vectors_df).collect()


def test_empty_input_returns_no_rows(spark):
    empty_df = make_parquet_df(spark, [], DDL)
    vectors_df = make_parquet_df(spark, [(1, 0, [1.0])], DDL)
    assert (
        mine_hard_negatives(empty_df, vectors_df).collect()
        == mine_hard_negatives(vectors_df, empty_df).collect()
        == []
    )
