"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Chunks of equal length are interchangeable, so packing is planned on the length histogram alone (see
``configurations``). The plan has one slot per chunk. Each chunk is assigned a slot by its rank among chunks of
the same length. Ranks come from prefix sums over the partitions, which avoids shuffling the chunks by length.
"""

import logging
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    index_within_group,
    to_binary,
)
from termlake.llm.configurations import PackingPlan, plan_sequences
from termlake.llm.encoding import ID_BYTES, Encoder, split_batches
from termlake.llm.frames import (
    broadcast_if_small,
    with_isolated_session,
    share,
    text_bytes,
)
from termlake.session import rebind_to_session
from termlake.workspace import materialize, save_scratch

log = logging.getLogger(__name__)

# Maximum number of (partition, length) rank offsets to broadcast, at 20 bytes each.
MAX_BROADCAST_TURNS = 1_000_000

_SLOTS = pa.schema(
    dict.fromkeys(
        ("length", "first_turn", "turns", "copies", "sequence", "first_offset"),
        pa.int64(),
    )
)


def _split_into_chunks(
    docs: DataFrame, encoder: Encoder, end_id: int, sequence_length: int
) -> DataFrame:
    """Return each chunk's token ``ids``, its partition (``part``) and its rank by partition and length."""
    encoder_bc = share(docs.sparkSession, encoder)
    eos = end_id.to_bytes(ID_BYTES, "little")

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length_counts = np.zeros(sequence_length + 1, np.int64)
        for batch in split_batches(batches, "text"):
            ids, offsets = from_binary(
                pc.binary_join_element_wise(
                    encoder_bc.value.encode(batch["text"]), eos, b""
                ),
                "<u4",
            )
            token_counts = np.diff(offsets)
            doc_indices = np.repeat(
                np.arange(len(batch)), -(-token_counts // sequence_length)
            )
            chunk_indices = index_within_group(doc_indices)
            lengths = np.minimum(
                token_counts[doc_indices] - chunk_indices * sequence_length,
                sequence_length,
            )
            order = np.argsort(lengths, kind="stable")
            ranks = length_counts[lengths]
            ranks[order] += index_within_group(lengths[order])
            np.add.at(length_counts, lengths, 1)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "length": lengths,
                "ids": to_binary(ids, lengths_to_offsets(lengths)),
                "part": np.full(
                    len(doc_indices), TaskContext.get().partitionId(), np.int32
                ),
                "turn_in_part": ranks,
            }
            yield pa.record_batch(columns)

    texts = with_isolated_session(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
        )
    )
    chunks = texts.mapInArrow(
        chunk_partition,
        "doc_id bigint, piece int, length bigint, ids binary, part int, turn_in_part bigint",
    )
    return rebind_to_session(docs.sparkSession, materialize(chunks))


def _slots(plan: PackingPlan) -> pa.Table:
    """Build the slot table: the rank range, first sequence and first offset for each length in each configuration."""
    slots, assigned, seq_id = [], Counter(), 0
    for configuration, count in sorted(plan.sequences.items(), reverse=True):
        offset = 0
        for length, copies in Counter(configuration).items():
            slots.append(
                dict(
                    zip(
                        _SLOTS.names,
                        (
                            length,
                            assigned[length],
                            count * copies,
                            copies,
                            seq_id,
                            offset,
                        ),
                    )
                )
            )
            assigned[length] += count * copies
            offset += length * copies
        seq_id += count
    return pa.Table.from_pylist(slots, _SLOTS)


def pack_best_fit(
    docs: DataFrame, encoder: Encoder, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Pack documents, each followed by ``end_id``, into sequences of at most ``sequence_length`` tokens.

    Only longer documents are split, into full sequences and a remainder. Each output row is one chunk: ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``sequence_id`` (zero-based),
    ``offset`` (in the sequence, without gaps) and ``ids`` (little-endian uint32). ``packing.assemble_sequences``
    builds sequences from these rows. Sequence ids are ordered by chunk lengths, so shuffle sequences for training.
    Chunks are materialized before slot assignment so that executor loss cannot change their ranks.

    A null or empty text yields only ``end_id``. Each text is encoded whole, which takes tens of times its size in
    memory. Every row is a separate document, including duplicates and rows with null ids, and chunks of equal
    length fill their slots in read order. Other columns are dropped. Empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    chunks = _split_into_chunks(docs, encoder, end_id, sequence_length)
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    chunk_counts = save_scratch(
        chunks.groupBy("part", "length").count().withColumn("turns_before", rank_offset)
    )
    plan = plan_sequences(
        dict(chunk_counts.rows.groupBy("length").sum("count").collect()),
        sequence_length,
    )
    log.info(
        "packing into %d sequences, %d of them begun by the linear program",
        len(plan),
        plan.from_program,
    )

    # Safe to broadcast: the plan's size is bounded by the sequence length, regardless of corpus size.
    slots = F.broadcast(docs.sparkSession.createDataFrame(_slots(plan)))
    return (
        chunks.join(
            broadcast_if_small(chunk_counts, MAX_BROADCAST_TURNS), ["part", "length"]
        )
        .join(slots, "length")
        .withColumn("place", F.expr("turns_before + turn_in_part - first_turn"))
        .filter("place >= 0 AND place < turns")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {sequence_length}L AS start",
            "length",
            "sequence + place DIV copies AS sequence_id",
            "first_offset + place % copies * length AS offset",
            "ids",
        )
    )
