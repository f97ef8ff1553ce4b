"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest-common-prefix (PLCP) array.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A suffix is *S-type* if it is
smaller than the next suffix and *L-type* if larger; an S-type suffix preceded by an L-type is *LMS* (leftmost S).
"""

import numpy as np

from termlake.llm.arrays import (
    lengths_to_offsets,
    index_within_group,
    expand_ranges,
    sum_by_row,
)

_BUCKETS_PER_SCAN = 256

# Up to this batch size, a Python loop is faster than vectorised operations.
_SMALL_BATCH_THRESHOLD = 32


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes the type of its last suffix."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    return np.append(
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    )


def _enqueue(
    sa: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray
) -> None:
    """Insert suffixes into the next free slots of their buckets, preserving their order."""
    if len(suffixes) <= _SMALL_BATCH_THRESHOLD:
        for suffix, bucket in zip(suffixes.tolist(), buckets.tolist()):
            slot = heads.item(bucket)
            sa[slot], heads[bucket] = suffix, slot + 1
        return
    sort_indices = buckets.argsort(kind="stable")
    buckets = buckets[sort_indices].astype(np.intp)
    sa[heads[buckets] + index_within_group(buckets)] = suffixes[sort_indices]
    np.add.at(heads, buckets, 1)


def _induce(
    sa: np.ndarray,
    heads: np.ndarray,
    sizes: np.ndarray,
    predecessor_buckets: np.ndarray,
) -> None:
    """Scan ``sa`` and insert each suffix's predecessor into its bucket, skipping negative bucket IDs.

    Buckets have ``sizes`` free slots starting at ``heads``. All entries before the first free slot are
    final, so the scan processes them in a single batch.
    """
    ends, bucket, scan_pos = heads + sizes, 0, 0
    while bucket < len(heads):
        has_free_slot = (
            heads[bucket : bucket + _BUCKETS_PER_SCAN]
            < ends[bucket : bucket + _BUCKETS_PER_SCAN]
        )
        first_free = has_free_slot.argmax()
        if not has_free_slot[first_free]:
            bucket += _BUCKETS_PER_SCAN
            continue
        bucket += first_free
        suffixes = sa[scan_pos : heads[bucket]]
        scan_pos = heads[bucket]
        buckets = predecessor_buckets[suffixes]
        valid_indices = (buckets >= 0).nonzero()[0]
        _enqueue(sa, heads, suffixes[valid_indices] - 1, buckets[valid_indices])


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the given order of the LMS suffixes."""
    size, max_symbol = len(symbols), symbols.max()
    l_counts, s_counts = (
        np.bincount(symbols[mask], minlength=int(max_symbol) + 1)
        for mask in (~is_s_type, is_s_type)
    )
    bucket_offsets = lengths_to_offsets(l_counts + s_counts)

    def get_predecessor_buckets(
        buckets: np.ndarray, type_mask: np.ndarray
    ) -> np.ndarray:
        return np.insert(np.where(type_mask, buckets, -1)[:-1], 0, -1)

    # Suffix 0 has no predecessor, so 0 can also mark empty slots.
    sa = np.zeros(size, np.int64)
    _enqueue(sa, bucket_offsets[:-1] + l_counts, lms_suffixes, symbols[lms_suffixes])
    _induce(
        sa,
        bucket_offsets[:-1].copy(),
        l_counts,
        get_predecessor_buckets(symbols, ~is_s_type),
    )
    # Induce S-type suffixes with a reverse scan, skipping the sentinel, which is already in place.
    s_counts[0] = 0
    _induce(
        sa[::-1],
        size - bucket_offsets[:0:-1],
        s_counts[::-1],
        get_predecessor_buckets(max_symbol - symbols, is_s_type),
    )
    return sa


def _rank_substrings(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to sorted substrings, so that two share a rank if and only if they are equal."""
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    left, right = (
        symbols[expand_ranges(starts[indices], lengths[same_length])]
        for indices in (same_length, same_length + 1)
    )
    differs = np.ones(len(starts) - 1, bool)
    differs[same_length] = (
        sum_by_row(left != right, lengths_to_offsets(lengths[same_length])) > 0
    )
    return lengths_to_offsets(differs)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``, which must be one or more positive values followed by a 0 sentinel."""
    # NumPy uses linear-time radix sort for 16-bit integers.
    symbols = symbols.astype(
        np.int16 if symbols.max() < np.iinfo(np.int16).max else np.int32
    )
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    # One induced sort orders the LMS substrings, regardless of the initial order of the LMS suffixes.
    initial_sa = _induced_sort(symbols, is_s_type, lms_positions)
    sorted_lms = initial_sa[is_lms[initial_sa]]
    del initial_sa
    lms_indices = (np.cumsum(is_lms, dtype=np.int32) - 1)[sorted_lms]
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_indices] = _rank_substrings(
        symbols,
        sorted_lms,
        np.diff(lms_positions, append=lms_positions[-1])[lms_indices] + 1,
    )
    if ranks.max() + 1 < len(ranks):
        sorted_lms = lms_positions[_sort_suffixes(ranks)]
    return _induced_sort(symbols, is_s_type, sorted_lms)


def suffix_array(content: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order."""
    if not len(content):
        return np.zeros(0, np.int64)
    return _sort_suffixes(np.append(content.astype(np.int16) + 1, np.int16(0)))[1:]


def uint64_windows(content: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset through ``len(content)`` as a uint64, zero-padded past the end."""
    return np.ndarray(
        len(content) + 1, "<u8", np.append(content, np.zeros(8, np.uint8)), strides=(1,)
    )


def compute_permuted_lcp(content: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return, in text order, the LCP length between each suffix and the previous one in the suffix array ``sa``.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at the
    previous position. Only irreducible positions are compared directly.
    """
    size = len(content)
    prev_suffix = np.full(size, size)
    prev_suffix[sa[1:]] = sa[:-1]
    prev_byte = np.concatenate([[-1], content[:-1], [-2]]).astype(np.int16)
    irreducible = np.flatnonzero(prev_byte[:size] != prev_byte[prev_suffix])
    prev_starts = prev_suffix[irreducible]
    packed_bytes = uint64_windows(content)

    lengths = np.zeros(len(irreducible), np.int64)
    max_lengths = size - np.maximum(irreducible, prev_starts)
    active = np.arange(len(irreducible))
    offset = 0
    while len(active):
        diff_bits = (
            packed_bytes[irreducible[active] + offset]
            ^ packed_bytes[prev_starts[active] + offset]
        )
        lengths[active] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        offset += 8
        active = active[(diff_bits == 0) & (offset < max_lengths[active])]

    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + np.minimum(lengths, max_lengths)
    return np.maximum.accumulate(match_ends) - np.arange(size)
