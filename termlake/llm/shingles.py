"""Build word shingle sets, with prefixes under several global orderings for prefix filtering.

If two sets have a Jaccard similarity of at least ``t``, then under any global ordering their prefixes of
``n - ceil(t * n) + 1`` shingles must overlap. Every ordering used here sorts rare shingles first to keep
common passages out of the prefixes; the orderings differ in frequency bucket size and in the tie-breaking
hash. Shingles unique to one document always sort first and can never match, so they are counted but not
stored. For most documents, the prefix contains only unique shingles.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from termlake.llm.arrays import lengths_to_offsets, mix64, is_group_start, expand_ranges
from termlake.llm.blocks import Block, BlockedCorpus
from termlake.llm.polls import (
    FREQUENCY,
    resolve_frequency_magnitudes,
    build_frequency_requests,
)
from termlake.llm.words import TYPICAL_WORD_BYTES, Words

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "identity": pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()}),
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "node": pa.int64(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "further_prefixes": pa.list_(pa.list_(pa.int32())),
    }
)


def _select_prefix(
    ordering: int, shingles: np.ndarray, magnitudes: np.ndarray, count: int
) -> np.ndarray:
    return shingles[
        np.lexsort([mix64(shingles + np.uint64(ordering)), magnitudes >> ordering])[
            :count
        ]
    ]


@dataclass(frozen=True)
class _Shingler:
    words: int
    threshold: Fraction
    orders: int

    def _sets(self, block: Block) -> list[np.ndarray]:
        words = Words(block.content, block.offsets, lower_case=True)
        lengths = np.minimum(np.diff(words.offsets), self.words)
        counts = np.diff(words.offsets) - lengths + (lengths > 0)
        hashes = words.run_hashes(
            expand_ranges(words.offsets[:-1], counts), np.repeat(lengths, counts)
        )
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in pairwise(lengths_to_offsets(counts))
        )
        return [shingles[is_group_start(shingles)] for shingles in sorted_hashes]

    def ask(self, block: Block) -> tuple[np.ndarray, ...]:
        return build_frequency_requests(np.concatenate(self._sets(block)))

    def describe(self, block: Block, responses: pa.Table) -> pa.Table:
        shingle_sets = self._sets(block)
        magnitudes_by_doc = np.split(
            resolve_frequency_magnitudes(np.concatenate(shingle_sets), responses),
            np.cumsum(list(map(len, shingle_sets))),
        )
        rows, seen_digests = [], set()
        for doc_key, shingles, magnitudes in zip(
            block.identities, shingle_sets, magnitudes_by_doc
        ):
            row = {"identity": doc_key, "n_shingles": len(shingles)}
            shared, magnitudes = shingles[magnitudes > 0], magnitudes[magnitudes > 0]
            prefix_length = len(shared) - ceil(self.threshold * len(shingles)) + 1
            if len(shared) and prefix_length > 0:
                row["set_digest"] = xxh3_128_digest(shingles)
                if row["set_digest"] not in seen_digests:
                    seen_digests.add(row["set_digest"])
                    first_prefix, *other_prefixes = (
                        _select_prefix(i, shared, magnitudes, prefix_length)
                        for i in range(self.orders)
                    )
                    row["node"] = block.number << 32 | len(rows)
                    row["shared"], row["prefix"] = shared.view(
                        np.int64
                    ), first_prefix.view(np.int64)
                    row["further_prefixes"] = [
                        prefix.astype(np.int32) for prefix in other_prefixes
                    ]
            rows.append(row)
        return pa.Table.from_pylist(rows, _SHINGLE_SET_SCHEMA)


def build_shingle_sets(
    docs_df: DataFrame, shingle_size: int, threshold: Fraction, num_orderings: int
) -> DataFrame:
    """Return one row per document with its ``identity`` and ``n_shingles``. Shingles are 64-bit hashes.

    ``set_digest`` is set for documents with enough shared shingles to reach the threshold. Within each block,
    the first document per digest also gets a unique ``node`` ID, all its ``shared`` shingles, its ``prefix``
    under the first ordering, and its ``further_prefixes`` under the others (hashes truncated to 32 bits).
    """
    shingler = _Shingler(shingle_size, threshold, num_orderings)
    corpus = BlockedCorpus(
        docs_df.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    )
    frequencies_df = corpus.poll(FREQUENCY, shingler.ask, TYPICAL_WORD_BYTES)
    return corpus.apply(
        shingler.describe, from_arrow_schema(_SHINGLE_SET_SCHEMA), frequencies_df
    )
