"""Run corpus-wide lookups on each document's words or bytes while shuffling the texts only once.

Deduplication needs a lookup for nearly every word, such as the frequency of a passage. One row per query,
joined back to its document, would shuffle many times the size of the corpus. Instead, documents are
hash-partitioned into blocks of a few megabytes. Each block batches its distinct queries into a few rows (see
``polls``), and the responses are cogrouped with the block. Spark reuses the same shuffle of the texts for
every such step in a query plan.

Blocks are balanced regardless of content, and queries are deduplicated per block, so neither duplicate
documents nor frequent passages cause task skew. All steps are pure functions that Spark can safely retry,
provided that the input partitions contain the same rows on every read, as table partitions do.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termlake.llm.arrays import from_binary
from termlake.llm.frames import alias_passthrough_columns
from termlake.llm.polls import LookupSpec, route

# Approximate per-row overhead in a block, excluding the row's values.
ROW_BYTES = 32

BLOCK_BYTES = 4 << 20
QUESTIONS_PER_SHARD = 1_000_000

# Scale factor for the block and shard sizes. Task memory grows linearly with it, and queries per row quadratically.
SCALE_SETTING = "spark.termlake.blockScale"


@dataclass(frozen=True)
class Block:
    """A group of documents sorted by id (nulls last), with their texts concatenated into one byte array."""

    number: int
    rows: pa.Table
    content: np.ndarray
    offsets: np.ndarray

    @property
    def identities(self) -> list[dict]:
        """The ``document_key`` of each document."""
        return self.rows.select(["doc_id", "text_hash"]).to_pylist()


def _build_block(rows: pa.Table, schema: pa.Schema) -> Block:
    # Spark passes timestamps in the session time zone, but only accepts them back in UTC.
    rows = rows.cast(schema)
    # Input order is nondeterministic, so sort to give each text the same offset in every step.
    rows = rows.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    return Block(rows["block"][0].as_py(), rows, *from_binary(rows["text"]))


class BlockedCorpus:
    """Documents partitioned into blocks.

    ``text`` is cast to binary, and extra columns are renamed by ``alias_passthrough_columns``.
    """

    def __init__(self, docs: DataFrame):
        self._cores = docs.sparkSession.sparkContext.defaultParallelism
        self._scale = float(docs.sparkSession.conf.get(SCALE_SETTING, "1"))
        aliased = alias_passthrough_columns(docs, "doc_id", "text")
        size_exprs = (
            F.sum(F.octet_length(F.col(name).cast("string"))).alias(name)
            for name in aliased.columns
        )
        sizes = aliased.agg(F.count("*") * ROW_BYTES, *size_exprs).first()
        self._bytes = sizes.text or 0
        block_count = self._parts_of(sum(filter(None, sizes)), BLOCK_BYTES)
        # Salt the hash with the partition id so that even identical rows are spread across blocks.
        block_id = F.pmod(
            F.hash("doc_id", "text_hash", F.spark_partition_id()), F.lit(block_count)
        )
        hashed = aliased.withColumns(
            {"text": F.col("text").cast("binary"), "text_hash": F.xxhash64("text")}
        )
        self.rows = hashed.withColumn("block", block_id)

    def _parts_of(self, total_bytes: int, partition_bytes: float) -> int:
        return max(self._cores, ceil(total_bytes / partition_bytes / self._scale))

    def schema_with(self, ddl: str) -> StructType:
        """Return the block row schema with the columns in ``ddl`` appended."""
        return StructType([*self.rows.schema, *StructType.fromDDL(ddl)])

    def apply(
        self,
        func: Callable,
        schema: str | StructType,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each ``Block`` and, if given, the ``side_input`` rows cogrouped on ``block``."""
        grouped = self.rows.groupBy("block")
        arrow_schema = to_arrow_schema(self.rows.schema)
        if side_input is None:
            return grouped.applyInArrow(
                lambda rows: func(_build_block(rows, arrow_schema)), schema
            )
        cogrouped = grouped.cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(_build_block(rows, arrow_schema), side_rows),
            schema,
        )

    def poll(
        self,
        spec: LookupSpec,
        query_func: Callable,
        bytes_per_query: float,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Run each block's lookup queries and return the responses, to be read with ``polls.answers``.

        ``query_func`` takes the same arguments as ``func`` in ``apply``. It returns the sorted 64-bit hashes
        that route the queries to shards, followed by one array per field. ``bytes_per_query`` estimates the
        amount of text per query and is only used to size the shards.
        """
        shard_count = self._parts_of(self._bytes, bytes_per_query * QUESTIONS_PER_SHARD)
        router = route(spec, shard_count, BLOCK_BYTES * self._scale / bytes_per_query)

        def send_queries(block: Block, *side_rows: pa.Table) -> pa.Table:
            return router.send(block.number, *query_func(block, *side_rows))

        return router.replies(self.apply(send_queries, router.schema, side_input))
