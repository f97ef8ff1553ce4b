"""Remove long duplicate byte sequences from a corpus using sharded suffix arrays.

Identical windows must be routed to the same shard. Each window is keyed by a content-defined anchor, its
minimizer (the substring with the smallest hash). Consecutive windows that share an anchor form a chunk.

1. Count anchors across the corpus. A chunk whose anchor occurs only once cannot contain a duplicate.
2. Shuffle the remaining chunks by anchor and collapse identical chunks into a single weighted row.
3. Build a suffix array per shard. Group adjacent suffixes whose common prefix is at least one window
   long, and mark the windows of any group with a total weight of two or more as duplicates.
4. Salt very frequent anchors to spread their chunks over several shards. Each shard's distinct windows
   for those anchors are then compared across shards by 128-bit digest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from termlake.llm.arrays import (
    interval_mask,
    from_binary,
    iter_row_slices,
    find_row_indices,
    runs,
    mix64,
    is_group_start,
)
from termlake.llm.blocks import Block, BlockedCorpus
from termlake.llm.frames import restored
from termlake.llm.polls import (
    FREQUENCY,
    STEPS_PER_DOUBLING,
    resolve_frequency_magnitudes,
    build_frequency_requests,
)
from termlake.llm.spans import SPAN_REMOVAL_SCHEMA, remove_spans
from termlake.llm.suffix_array import uint64_windows, compute_permuted_lcp, suffix_array

SHARD_BYTES = 2 << 20

# Select anchors for this many windows at a time, so that a position fits in the low 16 bits of a
# 32-bit integer and leaves the high 16 bits for a hash.
_WINDOWS_PER_STEP = MAX_WINDOW_BYTES = 1 << 15
_POSITION_BITS = np.uint32(0xFFFF)

_PIECES = "route bigint, piece binary, weight tinyint, split boolean, block int, start bigint, end bigint"
_FINDINGS = "block int, start bigint, end bigint, digest binary"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _build_span_batch(
    chunks: pa.Table,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    digests=None,
) -> pa.RecordBatch:
    """Convert chunk-relative spans to block-relative spans. A null digest marks a confirmed duplicate."""
    block, chunk_starts = (chunks[name].to_numpy()[rows] for name in ("block", "start"))
    digest = (
        pa.nulls(len(rows), pa.binary())
        if digests is None
        else pa.array(digests, pa.binary())
    )
    return pa.record_batch(
        {
            "block": block,
            "start": chunk_starts + starts,
            "end": chunk_starts + ends,
            "digest": digest,
        }
    )


def _mark_fully_repeated(chunks: pa.Table, mask: np.ndarray) -> pa.RecordBatch:
    lengths = pc.subtract(chunks["end"], chunks["start"]).to_numpy()[mask]
    return _build_span_batch(
        chunks, np.flatnonzero(mask), np.zeros_like(lengths), lengths
    )


def _deduplicate_chunks(chunks: pa.Table) -> tuple[pa.Table, pa.RecordBatch]:
    """Deduplicate adjacent chunks. Return the reweighted distinct chunks and the full spans of the duplicates."""
    is_duplicate = np.append(
        False, pc.equal(chunks["piece"][1:], chunks["piece"][:-1]).to_numpy()
    )
    weight = np.where(
        np.append(is_duplicate[1:], False), 2, chunks["weight"].to_numpy()
    ).astype(np.int8)
    is_duplicate |= pc.equal(chunks["piece"], b"").to_numpy()
    weighted = chunks.set_column(
        chunks.schema.get_field_index("weight"), chunks.field("weight"), [weight]
    )
    return weighted.filter(~is_duplicate), _mark_fully_repeated(chunks, is_duplicate)


@dataclass(frozen=True)
class _RepeatSearch:
    window: int
    shard_bytes: int

    @property
    def anchor_bytes(self) -> int:
        return max(8, self.window // 4)

    def _anchor_changes(self, packed_bytes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the window positions where the anchor may change, with the start of each one's anchor."""
        num_candidates = self.window - self.anchor_bytes + 1
        num_windows = len(packed_bytes) - self.window
        for start in range(0, num_windows, _WINDOWS_PER_STEP):
            prefixes = packed_bytes[
                start : min(start + _WINDOWS_PER_STEP, num_windows) + num_candidates - 1
            ]
            hashes = (prefixes * np.uint64(0x9E3779B97F4A7C15) >> 32).astype(np.uint32)
            minimizers = _sliding_minimum(
                hashes & ~_POSITION_BITS | np.arange(len(prefixes), dtype=np.uint32),
                num_candidates,
            )
            changes = np.flatnonzero(is_group_start(minimizers))
            yield start + np.stack(
                [changes, (minimizers[changes] & _POSITION_BITS).astype(np.int64)]
            )

    def _cut(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's start, end and anchor fingerprint. Chunks never cross document boundaries."""
        packed_bytes = uint64_windows(block.content)
        changes, anchors = np.hstack(
            [np.zeros((2, 0), np.int64), *self._anchor_changes(packed_bytes)]
        )
        is_new_anchor = is_group_start(anchors)
        changes = changes[is_new_anchor]
        anchors = anchors[is_new_anchor]

        starts = np.sort(
            np.append(
                changes, block.offsets[:-1][np.diff(block.offsets) >= self.window]
            )
        )
        text_ends = block.offsets[find_row_indices(block.offsets, starts) + 1]
        ends = np.minimum(
            np.append(starts, len(block.content))[1:] + self.window - 1, text_ends
        )
        has_full_window = ends - starts >= self.window
        anchors = anchors[find_row_indices(changes, starts[has_full_window])]
        fingerprints = np.zeros(len(anchors), np.uint64)
        for offset in [*range(0, self.anchor_bytes - 8, 8), self.anchor_bytes - 8]:
            fingerprints = mix64(fingerprints ^ packed_bytes[anchors + offset])
        return starts[has_full_window], ends[has_full_window], fingerprints

    def ask_about_anchors(self, block: Block) -> tuple[np.ndarray, ...]:
        return build_frequency_requests(self._cut(block)[2])

    def suspect_pieces(self, block: Block, anchor_responses: pa.Table) -> pa.Table:
        """Return distinct chunks with a repeated anchor, then span-only rows for their duplicates in this block."""
        starts, ends, anchors = self._cut(block)
        magnitudes = resolve_frequency_magnitudes(anchors, anchor_responses)
        starts, ends, anchors, magnitudes = (
            values[magnitudes > 0] for values in (starts, ends, anchors, magnitudes)
        )

        content = block.content.tobytes()
        first_index_by_chunk = {}
        first_indices = (
            first_index_by_chunk.setdefault(content[start:end], i)
            for i, (start, end) in enumerate(zip(starts, ends))
        )
        weights = np.bincount(
            np.fromiter(first_indices, np.int64), minlength=len(starts)
        )
        distinct = np.flatnonzero(weights)
        duplicates = np.flatnonzero(weights == 0)
        dup_starts, dup_ends = runs(
            interval_mask(starts[duplicates], ends[duplicates], len(content)),
            block.offsets,
        )

        num_salts = np.ceil(
            np.exp2(magnitudes[distinct] / STEPS_PER_DOUBLING)
            * self.window
            / self.shard_bytes
        )
        salts = np.fromiter(
            map(xxh3_64_intdigest, first_index_by_chunk), np.uint64
        ) % num_salts.astype(np.uint64)
        padding = np.zeros(len(dup_starts), np.int64)
        columns = {
            "route": np.append(
                (anchors[distinct] + salts).view(np.int64), padding + block.number
            ),
            "piece": pa.array(
                [*first_index_by_chunk, *[b""] * len(padding)], pa.binary()
            ),
            "weight": np.append(np.minimum(weights[distinct], 2), padding).astype(
                np.int8
            ),
            "split": np.append(num_salts, padding) > 1,
            "block": np.full(len(distinct) + len(padding), block.number, np.int32),
            "start": np.append(starts[distinct], dup_starts),
            "end": np.append(ends[distinct], dup_ends),
        }
        return pa.table(columns)

    def _search_shard(self, chunks: pa.Table) -> Iterator[pa.RecordBatch]:
        # If every chunk of an unsalted anchor has a duplicate, all its windows repeat, so skip the suffix sort.
        routes = np.cumsum(is_group_start(chunks["route"].to_numpy()))
        weights = chunks["weight"].to_numpy()
        needs_search = (np.bincount(routes, weights == 1)[routes] > 0) | chunks[
            "split"
        ].to_numpy()
        yield _mark_fully_repeated(chunks, ~needs_search)

        chunks = chunks.filter(needs_search)
        content, offsets = from_binary(chunks["piece"])
        sa = suffix_array(content)
        group_ids = np.empty(len(content), np.int32)
        group_ids[sa] = np.cumsum(compute_permuted_lcp(content, sa)[sa] < self.window)

        # A window that crosses into the next chunk does not exist in the corpus, so it gets zero weight.
        is_valid_window = interval_mask(
            offsets[:-1], offsets[1:] - self.window + 1, len(content)
        )
        weights = (
            np.repeat(chunks["weight"].to_numpy(), np.diff(offsets)) * is_valid_window
        )
        is_duplicate = (
            is_valid_window & (np.bincount(group_ids, weights) > 1)[group_ids]
        )
        starts, ends = runs(is_duplicate, offsets)
        rows = find_row_indices(offsets, starts)
        yield _build_span_batch(
            chunks, rows, starts - offsets[rows], ends - offsets[rows] + self.window - 1
        )

        starts = np.flatnonzero(
            is_valid_window & np.repeat(chunks["split"].to_numpy(), np.diff(offsets))
        )
        starts = starts[np.unique(group_ids[starts], return_index=True)[1]]
        digests = [
            xxh3_128_digest(content[start : start + self.window])
            for start in starts.tolist()
        ]
        rows = find_row_indices(offsets, starts)
        yield _build_span_batch(
            chunks,
            rows,
            starts - offsets[rows],
            starts - offsets[rows] + self.window,
            digests,
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shard chunks on route boundaries and search each shard. Input must be sorted by route and content."""
        pending = None
        for batch in batches:
            pending, duplicates = _deduplicate_chunks(
                pa.Table.from_batches(
                    [*(pending.to_batches() if pending else []), batch]
                )
            )
            yield duplicates
            route_starts = np.append(
                np.flatnonzero(is_group_start(pending["route"].to_numpy())),
                len(pending),
            )
            shards = list(
                iter_row_slices(
                    from_binary(pending["piece"])[1][route_starts], self.shard_bytes
                )
            )
            for shard in shards[:-1]:
                yield from self._search_shard(
                    pending[route_starts[shard.start] : route_starts[shard.stop]]
                )
            if shards:
                pending = pending[route_starts[shards[-1].start] :]
        if pending:
            yield from self._search_shard(pending)


def _remove_repeated_spans(block: Block, repeats: pa.Table) -> pa.Table:
    return remove_spans(
        block,
        interval_mask(
            repeats["start"].to_numpy(), repeats["end"].to_numpy(), len(block.content)
        ),
    )


def remove_repeats(docs_df: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every byte sequence of at least ``min_bytes`` that occurs more than once in the input.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones and those
    within a single document. Matches never cross document boundaries. Adds ``kept`` (the remaining bytes,
    which may split a multibyte character) and ``spans`` (the maximal removed ranges); ``text`` is unchanged.

    All rows are returned, and null text is treated as empty. Duplicate rows match each other, so bytes
    are removed from both. IDs are ignored and may be null. Each text, regardless of length, is chunked
    by a single task and searched by many. Empty input produces empty output.
    """
    if not 8 <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 8 and {MAX_WINDOW_BYTES}")
    searcher = _RepeatSearch(min_bytes, SHARD_BYTES)
    corpus = BlockedCorpus(docs_df)
    anchors_df = corpus.poll(
        FREQUENCY,
        searcher.ask_about_anchors,
        (min_bytes - searcher.anchor_bytes) / 2 + 1,
    )
    chunks_df = corpus.apply(searcher.suspect_pieces, _PIECES, anchors_df)
    spans_df = (
        chunks_df.repartition("route")
        .sortWithinPartitions("route", "piece")
        .mapInArrow(searcher.search, _FINDINGS)
    )

    is_confirmed = F.col("digest").isNull()
    shard_count = F.count("*").over(
        Window.partitionBy("digest", F.when(is_confirmed, F.hash("block", "start")))
    )
    duplicates_df = spans_df.withColumn("in_shards", shard_count).filter(
        is_confirmed | (F.col("in_shards") > 1)
    )
    deduped_df = corpus.apply(
        _remove_repeated_spans,
        corpus.schema_with(SPAN_REMOVAL_SCHEMA),
        duplicates_df.select("block", "start", "end"),
    )
    return restored(
        deduped_df.withColumn("text", F.col("text").cast("string")),
        docs_df,
        "kept",
        "spans",
    )
