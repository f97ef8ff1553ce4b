"""Shared vector search helpers for cleaning vectors and cogrouping query blocks with candidate shards."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.llm.arrays import index_within_group

QUERIES_PER_BLOCK = 8192


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, with its ``embedding`` cast to double precision.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. The remaining
    rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    )
    finite = typed.filter("vec_id IS NOT NULL").filter(
        F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    )
    return finite.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices of equal width, zero-padding shorter vectors."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    positions = np.arange(np.concatenate(lengths).max(initial=1))
    matrices = []
    for column, length in zip(columns, lengths):
        values = pc.list_flatten(column).to_numpy()
        matrices.append(np.zeros((len(column), len(positions)), values.dtype))
        matrices[-1][positions < length[:, None]] = values
    return matrices


def argsmallest_per_query(
    queries: np.ndarray, costs: np.ndarray, ids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each query's ``count`` smallest costs, in order, with ties going to the smaller id."""
    order = np.lexsort([ids, costs, queries])
    return order[index_within_group(queries[order]) < count]


def replicate_to_shards(queries: DataFrame, shards: range) -> DataFrame:
    """Replicate each query to every ``shard`` in the range."""
    shard_ids = (
        F.sequence(F.lit(shards.start), F.lit(shards.stop - 1))
        if shards
        else F.array().cast("array<int>")
    )
    return queries.withColumn("shard", F.explode(shard_ids))


def search_in_blocks(
    queries: DataFrame,
    query_count: int | Column,
    candidates: DataFrame,
    search: Callable,
    score_ddl: str,
) -> DataFrame:
    """Call ``search`` with each block of queries routed to a ``shard`` and that shard's candidates.

    Blocks and shards are bounded in size, so tasks stay small regardless of input size. If ``query_count`` varies
    by shard, it must be a column of both inputs. ``search`` returns ``query_id``, ``vec_id`` and the score.
    """
    num_blocks = F.greatest(
        F.ceil(F.lit(query_count) / QUERIES_PER_BLOCK), F.lit(1)
    ).cast("int")
    query_df = queries.withColumn("query_block", F.pmod(F.hash("vec_id"), num_blocks))
    candidate_df = candidates.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )

    def search_if_non_empty(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return (
            search(query_block, shard)
            if len(query_block) and len(shard)
            else pa.table({})
        )

    cogrouped = query_df.groupBy("shard", "query_block").cogroup(
        candidate_df.groupBy("shard", "query_block")
    )
    return cogrouped.applyInArrow(
        search_if_non_empty, f"query_id bigint, vec_id bigint, {score_ddl}"
    )


def rank_top_k(matches: DataFrame, order_by: Column, count: int) -> DataFrame:
    """Return each query's top ``count`` rows with their ``rank``. Spark prunes each partition before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(order_by, "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )
