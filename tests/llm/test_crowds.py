import random
from collections import Counter

import pyarrow as pa
import pytest

from termlake.llm import crowds
from termlake.llm.jaccard import JaccardJoin
from termlake.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpora import make_parquet_df, assert_same_rows


def generate_templated_documents(
    count: int, num_words: int, edit_counts: tuple[int, ...]
) -> list[tuple[int, str]]:
    """Generate documents from one template, replacing random words with words unique to each document."""
    rng, docs = random.Random(count), []
    for doc_id in range(count):
        edit_positions = rng.sample(range(num_words), rng.choice(edit_counts))
        docs.append(
            (
                doc_id,
                " ".join(
                    f"own{doc_id}-{n}" if n in edit_positions else f"w{n}"
                    for n in range(num_words)
                ),
            )
        )
    return docs


@pytest.fixture
def watched(monkeypatch) -> dict:
    """Reduce the tile size, and record tile row counts in ``sizes`` and matched pairs in ``found``."""

    class TilesSpy:
        def __init__(self, *args):
            self.tiles = crowds.Tiles(*args)
            self.deal = self.tiles.deal

        def links(self, tiled_df):
            edges_df = materialize(self.tiles.links(tiled_df))
            captured["sizes"] = [
                row["count"]
                for row in tiled_df.groupBy("shingle", "tile").count().collect()
            ]
            captured["found"] = Counter(row[:2] for row in edges_df.collect())
            return edges_df

    captured = {}
    monkeypatch.setattr(crowds, "SHINGLES_PER_SIDE", 40_000)
    monkeypatch.setattr("termlake.llm.jaccard.Tiles", TilesSpy)
    return captured


@pytest.mark.parametrize(
    ("universe", "most"), [(20, 20), (3000, 1500), (50_000, 300), (5, 1)]
)
def test_intersection_sizes_match_python_sets(monkeypatch, universe, most):
    monkeypatch.setattr(crowds, "_PAIRS_PER_STEP", 100)
    rng = random.Random(universe)
    left, right = (
        [rng.sample(range(universe), rng.randrange(most)) for _ in range(size)]
        for size in (60, 45)
    )
    intersection_sizes = crowds.compute_intersection_sizes(
        *(pa.array(side, pa.list_(pa.int64())) for side in (left, right))
    )
    assert intersection_sizes.tolist() == [
        [len(set(a) & set(b)) for b in right] for a in left
    ]


def test_templated_document_groups_match_brute_force_with_small_tiles(spark, watched):
    docs = generate_templated_documents(600, 100, (2,))
    expected = list(brute_force.find_near_duplicate_groups(docs, 5, 0.8))
    assert 1 < len({group for *_, group in expected}) < len(docs)
    assert assert_same_rows(
        JaccardJoin(make_parquet_df(spark, docs)).components().collect(), expected
    )
    assert max(watched["sizes"]) < min(300, sum(watched["sizes"]) / 10)


def test_tiled_join_emits_each_edge_exactly_once(spark, watched, monkeypatch):
    monkeypatch.setattr(crowds, "MAX_UNCROWDED", 20)
    docs = generate_templated_documents(250, 100, (1, 2, 3))
    edges_df, doc_sets_df = JaccardJoin(make_parquet_df(spark, docs)).links()
    doc_id_by_set_id = {set_id: doc_id for doc_id, set_id in doc_sets_df.collect()}
    pairs = (
        sorted([doc_id_by_set_id[edge.src], doc_id_by_set_id[edge.dst]])
        for edge in edges_df.collect()
    )
    assert assert_same_rows(pairs, brute_force.find_similar_pairs(docs, 5, 0.8))
    assert set(watched["found"].values()) == {1}


@pytest.mark.parametrize("most", [0, 40])
def test_finds_non_leader_edges_in_skewed_and_regular_buckets(
    spark, watched, monkeypatch, most
):
    monkeypatch.setattr(crowds, "MAX_UNCROWDED", most)
    rng = random.Random(0)
    docs = [
        (
            n,
            " ".join(
                f"w{word}" for word in rng.sample(range(24), rng.randrange(7, 12))
            ),
        )
        for n in range(300)
    ]
    expected = brute_force.find_near_duplicate_groups(docs, 1, 0.65)
    assert (
        assert_same_rows(
            JaccardJoin(make_parquet_df(spark, docs), 1, 0.65).components().collect(),
            expected,
        )
        and watched["found"]
    )
