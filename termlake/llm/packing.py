"""Pack documents into fixed-length training sequences by concatenating and chunking their tokens.

The first pass tokenizes each partition and computes partition-local token offsets. A cumulative sum of the
partition totals converts these to global offsets, and the second pass splits documents at sequence
boundaries. Tokens are never shuffled, and only the last sequence can be partially filled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.llm.arrays import lengths_to_offsets
from termlake.llm.encoding import ID_BYTES, Encoder, split_batches
from termlake.llm.frames import (
    broadcast_if_small,
    limit_arrow_batch_size,
    settle,
    share,
    text_bytes,
)

# Broadcast threshold for the partition offset table, which takes 12 bytes per partition.
MAX_BROADCAST_PARTITIONS = 4_000_000


def _encode_documents(docs: DataFrame, encoder: Encoder, end_id: int) -> DataFrame:
    """Tokenize each document into ``ids`` and record its partition (``part``) and token offset within it."""
    broadcast_encoder = share(docs.sparkSession, encoder)
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total_tokens = 0
        for batch in split_batches(batches, "text"):
            ids = pc.binary_join_element_wise(
                broadcast_encoder.value.encode(batch["text"]), end_bytes, b""
            )
            offsets = total_tokens + lengths_to_offsets(
                pc.binary_length(ids).to_numpy() // ID_BYTES
            )
            total_tokens = offsets[-1]
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "doc_tokens": np.diff(offsets),
                "part": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "offset_in_part": offsets[:-1],
            }
            yield pa.record_batch(columns)

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    ).mapInArrow(
        encode_partition,
        "doc_id bigint, ids binary, doc_tokens bigint, part int, offset_in_part bigint",
    )


def pack(
    docs: DataFrame, encoder: Encoder, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into chunks that fill consecutive sequences.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (token offset in the sequence) and ``ids``
    (little-endian uint32). Documents are packed in read order. The first pass is materialized so that
    executor loss cannot change that order.

    Null or empty text encodes to just ``end_id``, and long documents span as many sequences as needed. Each
    input row is a separate document, including duplicates and rows with a null id. Other columns are dropped.
    Empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    limit_arrow_batch_size(docs.sparkSession)
    encoded = settle(_encode_documents(docs, encoder, end_id)).rows
    partition_totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    partition_offsets = broadcast_if_small(
        settle(partition_totals.select("part", preceding_tokens.alias("part_offset"))),
        MAX_BROADCAST_PARTITIONS,
    )

    doc_start = F.col("part_offset") + F.col("offset_in_part")
    doc_end = doc_start + F.col("doc_tokens")
    first_seq_id, last_seq_id = (
        F.call_function("div", pos, F.lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest(doc_start, sequence_start)
    chunk_end = F.least(doc_end, sequence_start + sequence_length)
    start = chunk_start - doc_start
    length = chunk_end - chunk_start
    return (
        encoded.join(partition_offsets, "part")
        .withColumn("sequence_id", F.explode(F.sequence(first_seq_id, last_seq_id)))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (chunk_start - sequence_start).alias("offset"),
            F.substring(
                "ids",
                (ID_BYTES * start + 1).cast("int"),
                (ID_BYTES * length).cast("int"),
            ).alias("ids"),
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Aggregate the chunks from ``pack`` into one row per sequence: ``n_tokens``, ``ids`` and ``boundaries``.

    A short sequence is padded with ``pad_id`` unless its length is a power of two.
    """
    chunk_struct = F.struct("offset", "doc_id", "start", "length", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk_struct)).alias("pieces"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    boundaries = F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
        "boundaries"
    )
    return sequences.select(
        "sequence_id", "n_tokens", F.concat(ids, padding).alias("ids"), boundaries
    )
