"""Deduplicate substrings using difference-cover anchors, keeping the first occurrence.

A difference cover modulo ``v`` is a set of residues such that any two positions can be shifted into the set
by a common offset ``0 <= d < v``. Two identical windows of ``w`` words therefore always contain identical
anchors of ``w - v + 1`` words at cover positions, so only about ``1 / sqrt(v)`` of positions need hashing.

1. Hash the anchors at cover positions and count them across the corpus.
2. Extend each repeated anchor in both directions to the ``v`` candidate windows that contain it.
3. Group candidates by 128-bit fingerprint and remove all but the earliest. There is no pairwise
   comparison, so even a very frequent passage costs no more than its length per occurrence.
"""

from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.llm.arrays import (
    interval_mask,
    find_row_indices,
    runs,
    is_group_start,
    sum_by_row,
)
from termlake.llm.blocks import Block, BlockedCorpus
from termlake.llm.frames import restored
from termlake.llm.polls import (
    FREQUENCY,
    LookupSpec,
    answers,
    resolve_frequency_magnitudes,
    build_frequency_requests,
)
from termlake.llm.spans import SPAN_REMOVAL_SCHEMA, remove_spans
from termlake.llm.words import TYPICAL_WORD_BYTES, Words

# Brute-force search for a minimum cover is fast up to this period.
MAX_PERIOD = 31


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose differences cover every residue modulo ``period``."""
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _group_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's group ID, assigned in sorted order, and the index of each group's first member."""
    sort_indices = np.lexsort([low, high])
    is_first = is_group_start(high[sort_indices], low[sort_indices])
    group_ids = np.empty(len(sort_indices), np.int64)
    group_ids[sort_indices] = np.cumsum(is_first) - 1
    return group_ids, sort_indices[is_first]


def _occurs_in_earlier_doc(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    group_ids, first_indices = _group_fingerprints(high, low)
    min_doc_ids = doc_ids[first_indices]
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


# The upper 32 bits of ``high`` select the shard, so only the remaining fingerprint bits are shuffled.
_EARLIER_DOC_LOOKUP = LookupSpec(
    {"high": np.uint32, "low": np.uint64, "doc_id": np.int64},
    _occurs_in_earlier_doc,
    np.minimum,
)


@dataclass(frozen=True)
class _CandidateWindows:
    """The windows in a block that contain a repeated anchor, in text order."""

    firsts: np.ndarray
    rows: np.ndarray
    doc_ids: np.ndarray
    high: np.ndarray
    low: np.ndarray

    def questions(self) -> tuple[np.ndarray, ...]:
        _, first_indices = _group_fingerprints(self.high, self.low)
        return (
            self.high[first_indices],
            self.high[first_indices],
            self.low[first_indices],
            self.doc_ids[first_indices],
        )

    def repeats(self, responses: pa.Table) -> np.ndarray:
        """Return the word offsets of windows seen earlier in the same text, or under a smaller ID in any block."""
        group_ids, first_indices = _group_fingerprints(self.high, self.low)
        seen_in_same_doc = np.ones(len(group_ids), bool)
        seen_in_same_doc[_group_fingerprints(group_ids, self.rows)[1]] = False
        seen_in_other_block = answers(responses, len(first_indices)) > 0
        return self.firsts[
            seen_in_same_doc
            | (self.doc_ids > self.doc_ids[first_indices][group_ids])
            | seen_in_other_block[group_ids]
        ]


@dataclass(frozen=True)
class _SubstringSearch:
    window: int
    period: int
    cover: tuple[int, ...]

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        anchor_length = self.window - self.period + 1
        starts = words.run_starts(anchor_length)
        starts = starts[
            np.isin(np.arange(self.period), self.cover)[starts % self.period]
        ]
        return starts, words.run_hashes(starts, anchor_length)

    def _extend(
        self, block: Block, words: Words, anchor_responses: pa.Table
    ) -> _CandidateWindows:
        anchors, hashes = self._anchors(words)
        anchors = anchors[resolve_frequency_magnitudes(hashes, anchor_responses) > 0]
        starts = words.run_starts(self.window)
        starts = starts[
            interval_mask(
                np.maximum(anchors - self.period + 1, 0), anchors + 1, len(words)
            )[starts]
        ]
        rows = find_row_indices(words.offsets, starts)
        doc_ids = (
            block.rows["doc_id"]
            .cast(pa.int64())
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()
        )
        high, low = (words.run_hashes(starts, self.window, lane) for lane in (0, 1))
        return _CandidateWindows(starts, rows, doc_ids[rows], high, low)

    def ask_about_anchors(self, block: Block) -> tuple[np.ndarray, ...]:
        return build_frequency_requests(
            self._anchors(Words(block.content, block.offsets))[1]
        )

    def ask_about_extensions(
        self, block: Block, anchor_responses: pa.Table
    ) -> tuple[np.ndarray, ...]:
        return self._extend(
            block, Words(block.content, block.offsets), anchor_responses
        ).questions()

    def remove(self, block: Block, responses: pa.Table) -> pa.Table:
        words = Words(block.content, block.offsets)
        candidates = self._extend(
            block, words, responses.filter(responses["on_anchors"])
        )
        duplicate_starts = candidates.repeats(
            responses.filter(pc.invert(responses["on_anchors"]))
        )
        removal_mask = interval_mask(
            duplicate_starts, duplicate_starts + self.window, len(words)
        )
        starts, ends = runs(removal_mask, words.offsets)
        return (
            remove_spans(
                block,
                interval_mask(
                    words.starts[starts], words.ends[ends - 1], len(block.content)
                ),
            )
            .append_column("n_words", pa.array(np.diff(words.offsets)))
            .append_column(
                "n_removed", pa.array(sum_by_row(removal_mask, words.offsets))
            )
        )


def dedup_substrings(
    docs_df: DataFrame, window: int = 20, period: int = 13
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared exactly. An earlier occurrence has a smaller ``doc_id``
    or a lower offset in the same text, based on the original input. Whitespace around a removed span is kept.
    Adds ``n_words``, ``n_removed`` (in words) and ``spans`` (the removed UTF-8 byte ranges).
    A larger ``period`` hashes fewer but shorter anchors and does not affect the result.

    All rows are returned. Null and empty texts have no words and are unchanged. Rows with the same ID,
    such as duplicate rows, are not deduplicated against each other. Null IDs sort last. Each text,
    regardless of length, is processed by a single task. Empty input produces empty output.
    """
    if not 1 <= period <= min(window, MAX_PERIOD):
        raise ValueError(
            f"period must be positive, and exceed neither window nor {MAX_PERIOD}"
        )
    searcher = _SubstringSearch(window, period, difference_cover(period))
    corpus = BlockedCorpus(docs_df)
    anchors_df = corpus.poll(
        FREQUENCY,
        searcher.ask_about_anchors,
        TYPICAL_WORD_BYTES * period / len(searcher.cover),
    )
    extensions_df = corpus.poll(
        _EARLIER_DOC_LOOKUP,
        searcher.ask_about_extensions,
        TYPICAL_WORD_BYTES,
        anchors_df,
    )
    responses_df = anchors_df.withColumn("on_anchors", F.lit(True)).union(
        extensions_df.withColumn("on_anchors", F.lit(False))
    )
    deduped_df = corpus.apply(
        searcher.remove,
        corpus.schema_with(f"{SPAN_REMOVAL_SCHEMA}, n_words bigint, n_removed bigint"),
        responses_df,
    )
    deduped_text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return restored(
        deduped_df.withColumn("text", deduped_text),
        docs_df,
        "n_words",
        "n_removed",
        "spans",
    )
