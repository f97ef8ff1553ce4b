"""Remove masked byte spans from the texts in a block."""

import numpy as np
import pyarrow as pa

from termlake.llm.arrays import lengths_to_offsets, find_row_indices, runs, to_binary
from termlake.llm.blocks import Block

SPAN_REMOVAL_SCHEMA = "kept binary, spans array<struct<start: bigint, end: bigint>>"


def remove_spans(block: Block, removal_mask: np.ndarray) -> pa.Table:
    """Return the block's rows with ``kept`` (remaining bytes) and ``spans`` (removed ranges of the original text)."""
    starts, ends = runs(removal_mask, block.offsets)
    text_starts = block.offsets[find_row_indices(block.offsets, starts)]
    span_offsets = np.searchsorted(starts, block.offsets)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    remaining_bytes = to_binary(
        block.content[~removal_mask],
        block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    return block.rows.append_column("kept", remaining_bytes).append_column(
        "spans", pa.ListArray.from_arrays(span_offsets, spans)
    )
