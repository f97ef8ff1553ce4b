"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Anchors and candidates are cogrouped into tiles of bounded size, where exact inner products are computed by
Kronecker-packed multiplication. The first pass finds each anchor's positives, scoring only rows with the same label.
Each positive then defines a score band, and the second pass finds the top-scoring rows in each band. Tiles are
hash-partitioned by id, so frequent labels or vectors cannot cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from termlake.llm.kronecker import IntegerVectors, iter_inner_products
from termlake.workspace import ScratchStorage, save_scratch

# Approximate maximum number of vector components on each side of a tile: 65,536 vectors of 64 dimensions.
COMPONENTS_PER_SIDE = 1 << 22

# Every vector counts as at least this many components, to account for the memory overhead of its row and results.
_LEAST_COMPONENTS = 64

_LONGS = np.iinfo(np.int64)
_FOUND = pa.schema(
    dict.fromkeys(
        ("anchor_id", "positive_id", "positive_score", "vec_id", "score"), pa.int64()
    )
)


def _usable(vectors: DataFrame) -> ScratchStorage:
    non_null = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding"
    ).dropna()
    finite = non_null.filter(
        F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    )
    deduped = (
        finite.groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("row"))
        .select("vec_id", "row.*")
    )
    return save_scratch(
        deduped,
        components=f"coalesce(sum(greatest(size(embedding), {_LEAST_COMPONENTS})), 0)",
    )


def _top_k_in_range(
    scores: np.ndarray, sorted_scores: np.ndarray, lowest: int, highest: int, count: int
) -> np.ndarray:
    """Return the indices of the top ``count`` scores in ``[lowest, highest]``, breaking ties by lower index."""
    start = sorted_scores.searchsorted(lowest)
    end = sorted_scores.searchsorted(highest, "right")
    if start >= end:
        return np.zeros(0, np.int64)
    indices = np.flatnonzero(
        (scores >= sorted_scores[max(start, end - count)]) & (scores <= highest)
    )
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]


def _to_arrow_table(matches: Iterator[tuple]) -> pa.Table:
    """Build a table with the ``_FOUND`` schema, exploding the id and score arrays at the end of each tuple."""
    tables = [_FOUND.empty_table()]
    for batch in batched(matches, 4096):
        *keys, ids, scores = zip(*batch)
        key_cols = (
            np.repeat(np.array(key, np.int64), list(map(len, ids))) for key in keys
        )
        tables.append(
            pa.table(
                [
                    *key_cols,
                    np.concatenate(ids),
                    np.concatenate(scores).astype(np.int64),
                ],
                _FOUND.names,
            )
        )
    return pa.concat_tables(tables)


@dataclass(frozen=True)
class _TripletMiner:
    scale: int
    positives: int
    negatives: int
    band_percent: tuple[int, int]

    def find_positives(
        self, anchors: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple]:
        def index_by_label(table: pa.Table) -> dict:
            indexed = pa.table({"label": table["label"], "row": np.arange(len(table))})
            grouped = indexed.group_by("label", use_threads=False).aggregate(
                [("row", "list")]
            )
            return dict(zip(grouped["label"].to_pylist(), grouped["row_list"]))

        anchor_index = index_by_label(anchors)
        candidate_index = index_by_label(candidates)
        for label in anchor_index.keys() & candidate_index.keys():
            left, right = anchors.take(anchor_index[label].values), candidates.take(
                candidate_index[label].values
            )
            anchor_ids = left["vec_id"].to_numpy()
            candidate_ids = right["vec_id"].to_numpy()
            for row, scores in iter_inner_products(
                *(
                    IntegerVectors(side["embedding"], self.scale)
                    for side in (left, right)
                )
            ):
                eligible = np.flatnonzero(candidate_ids != anchor_ids[row])
                scores = (
                    scores[eligible].clip(_LONGS.min + 1, _LONGS.max).astype(np.int64)
                )
                top_k = _top_k_in_range(
                    scores, np.sort(scores), _LONGS.min, _LONGS.max, self.positives
                )
                yield anchor_ids[row], 0, 0, candidate_ids[eligible[top_k]], scores[
                    top_k
                ]

    def find_negatives(
        self, anchors: pa.Table, candidates: pa.Table
    ) -> Iterator[tuple]:
        labels = pa.concat_tables(
            side.select(["label"]) for side in (anchors, candidates)
        )["label"].combine_chunks()
        anchor_labels, labels = np.split(
            labels.dictionary_encode().indices.to_numpy(), [len(anchors)]
        )
        anchor_ids = anchors["vec_id"].to_numpy()
        candidate_ids = candidates["vec_id"].to_numpy()
        min_percent, max_percent = self.band_percent
        sides = (
            IntegerVectors(side["embedding"], self.scale)
            for side in (anchors, candidates)
        )
        for row, scores in iter_inner_products(*sides):
            eligible = np.flatnonzero(labels != anchor_labels[row])
            scores = scores[eligible]
            sorted_scores = np.sort(scores)
            for positive_id, positive_score in map(
                dict.values, anchors["positives"][row].as_py()
            ):
                if positive_score == _LONGS.max:
                    raise OverflowError(
                        f"the score of rows {anchor_ids[row]} and {positive_id} needs over 64 bits"
                    )
                band = (
                    -(-min_percent * positive_score // 100),
                    max_percent * positive_score // 100,
                )
                top_k = _top_k_in_range(scores, sorted_scores, *band, self.negatives)
                yield anchor_ids[row], positive_id, positive_score, candidate_ids[
                    eligible[top_k]
                ], scores[top_k]


def _search_tiles(
    anchors: DataFrame,
    blocks: int,
    candidates: DataFrame,
    shards: int,
    search_fn: Callable,
) -> DataFrame:
    """Apply ``search_fn`` to every pair of anchor block and candidate shard, with the candidates sorted by id."""

    def replicate_to_tiles(df: DataFrame, tiles_expr: str) -> GroupedData:
        replicated = df.withColumn("tile", F.explode(F.expr(tiles_expr)))
        # An explicit partition count stops AQE from coalescing tiles, whose byte size understates their compute cost.
        return replicated.repartition(2 * blocks * shards, "tile").groupBy("tile")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _to_arrow_table(
            search_fn(block, shard.sort_by("vec_id"))
            if len(block) and len(shard)
            else ()
        )

    left = replicate_to_tiles(
        anchors,
        f"sequence(pmod(xxhash64(vec_id), {blocks}), {blocks * shards - 1}, {blocks})",
    )
    first_tile = f"pmod(xxhash64(vec_id), {shards}) * {blocks}"
    right = replicate_to_tiles(
        candidates, f"sequence({first_tile}, {first_tile} + {blocks - 1})"
    )
    return left.cogroup(right).applyInArrow(
        search_tile, ", ".join(f"{name} bigint" for name in _FOUND.names)
    )


def _first(matches: DataFrame, count: int, *group_cols: str) -> DataFrame:
    """Return the top ``count`` rows per group with their ``rank``. Spark limits each partition before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= count)


def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    band_percent: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Mine training triplets from two DataFrames of ``vec_id``, ``label`` and ``embedding``, which may be the same.

    Each component ``x`` is quantized to ``floor(scale * x)``, and a candidate's score is its exact inner product with
    the anchor. Candidates are ranked by descending score, then ascending id. For each anchor, the top ``positives``
    candidates with the same label and a different id are selected. For each positive, the top ``negatives``
    candidates with a different label and a score within ``band_percent`` of the positive's (inclusive) are selected.
    A positive that scores below 0 therefore has no negatives. Returns ``anchor_id``, ``positive_id``, ``rank``
    (1-based), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. The rest are deduplicated by
    id, keeping the row with the smallest label and then vector. Shorter vectors are zero-padded, and an empty vector
    scores 0. Vectors may have any dimension and magnitude, but a positive whose score overflows 64 bits raises an
    error. Other columns are dropped. Empty input produces an empty result.
    """
    if (
        min(positives, negatives, scale) < 1
        or not 0 <= band_percent[0] < band_percent[1] <= 100
    ):
        raise ValueError(
            "positives, negatives and scale must be positive, and band_percent must rise within 0 to 100"
        )
    miner = _TripletMiner(scale, positives, negatives, band_percent)
    queries = _usable(anchors)
    corpus = _usable(candidates)
    blocks, shards = (
        max(1, ceil(side.figures["components"] / COMPONENTS_PER_SIDE))
        for side in (queries, corpus)
    )
    shards = max(
        shards, ceil(anchors.sparkSession.sparkContext.defaultParallelism / blocks)
    )

    positives_df = _search_tiles(
        queries.rows, blocks, corpus.rows, shards, miner.find_positives
    )
    top_positives = (
        _first(positives_df.filter("score >= 0"), positives, "anchor_id")
        .groupBy("anchor_id")
        .agg(F.collect_list(F.struct("vec_id", "score")))
        .toDF("vec_id", "positives")
    )
    negatives_df = _search_tiles(
        queries.rows.join(top_positives, "vec_id"),
        blocks,
        corpus.rows,
        shards,
        miner.find_negatives,
    )
    return _first(negatives_df, negatives, "anchor_id", "positive_id").selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
