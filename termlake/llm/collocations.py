"""Find collocations: phrases whose parts co-occur far more often than expected by chance.

Candidates (see ``phrases``) are stored in double-array tries, which are broadcast one at a time. Each
partition traverses the trie from all text positions at once, one word per step, and counts the visited
states. The per-partition counts are then summed. Trie size is bounded, so more candidates require more
passes over the texts rather than more memory.

A phrase is represented as a ``path``: its language followed by its words. The language-only path is visited
once per word, so its count is the language's total word count.
"""

import pickle
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.llm.arrays import from_binary, get_key_offsets, iter_row_slices, to_binary
from termlake.llm.double_array import DEAD, ROOT, DoubleArrayTrie
from termlake.llm.frames import with_isolated_session, settle, share, text_bytes
from termlake.llm.phrases import WordRuns, find_candidate_phrases
from termlake.operators.skew import lookup, number_rows_within_group
from termlake.session import rebind_to_session
from termlake.workspace import ScratchStorage, read_combined

PATHS_PER_TRIE = 1_000_000
MAX_TRIE_BYTES = 64 << 20

_PORTION_BYTES = 4 << 20


def _build_bounded_tries(paths: pa.Table) -> pa.Table:
    """Build tries of at most ``MAX_TRIE_BYTES``, each pickled with its path ids and keyed by the ``first`` id."""
    path_ids = paths["number"].to_numpy()
    trie = DoubleArrayTrie.of(paths["path"].combine_chunks())
    if len(paths) > 1 and trie.nbytes + path_ids.nbytes > MAX_TRIE_BYTES:
        return pa.concat_tables(
            map(
                _build_bounded_tries,
                (paths[: len(paths) // 2], paths[len(paths) // 2 :]),
            )
        )
    return pa.table(
        {"first": path_ids[:1], "trie": [pickle.dumps((vars(trie), path_ids))]}
    )


def count_paths(trie: DoubleArrayTrie, text: WordRuns) -> np.ndarray:
    """Count the occurrences of each trie path, including overlapping matches."""
    symbols = trie.symbols(text.words.dictionary).take(text.words.indices.to_numpy())
    states = trie.advance(ROOT, trie.symbols(text.languages.dictionary)).take(
        text.languages.indices.to_numpy()
    )
    visited = [states]
    positions = np.arange(len(states))
    while len(positions):
        states = trie.advance(states, symbols.take(positions))
        visited.append(states)
        active = np.flatnonzero((states != DEAD) & text.joined.take(positions + 1))
        states = states.take(active)
        positions = positions.take(active) + 1
    return np.bincount(np.concatenate(visited), minlength=len(trie.check)).take(
        trie.accepting
    )


def _count_trie_matches(texts: DataFrame, pickled_trie: bytes) -> ScratchStorage:
    """Compute the ``count`` for each path id (``number``) in a trie, in one pass over the texts.

    Each partition emits its nonzero counts as arrays, one per range of paths.
    """
    trie_fields, trie_path_ids = pickle.loads(pickled_trie)
    trie_bc = share(texts.sparkSession, (DoubleArrayTrie(**trie_fields), trie_path_ids))
    range_size = ceil(
        len(trie_path_ids) / texts.sparkSession.sparkContext.defaultParallelism
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, path_ids = trie_bc.value
        counts = np.zeros(len(path_ids), np.int64)
        for batch in batches:
            for row_slice in iter_row_slices(
                from_binary(batch["text"])[1], _PORTION_BYTES
            ):
                counts += count_paths(
                    trie,
                    WordRuns(
                        *from_binary(batch["text"][row_slice]), batch["lang"][row_slice]
                    ),
                )
        matched = np.flatnonzero(counts).astype(np.int32)
        ranges, offsets = get_key_offsets(matched // range_size)
        yield pa.record_batch(
            {
                "range": ranges,
                "seen": to_binary(matched, offsets),
                "counts": to_binary(counts[matched], offsets),
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path_ids = trie_bc.value[1]
        sums = np.zeros(len(path_ids), np.int64)
        for batch in batches:
            np.add.at(
                sums,
                from_binary(batch["seen"], np.int32)[0],
                from_binary(batch["counts"], np.int64)[0],
            )
        yield pa.record_batch({"number": path_ids[sums > 0], "count": sums[sums > 0]})

    partial_counts = texts.select("lang", "text").mapInArrow(
        count_partition, "range int, seen binary, counts binary"
    )
    total_counts = settle(
        partial_counts.repartition("range").mapInArrow(
            merge_counts, "number bigint, count bigint"
        )
    )
    trie_bc.destroy()
    return total_counts


def _subphrase_path(first: Column | int, words: Column | int) -> Column:
    """Return the path of the subphrase of ``path`` with length ``words``, starting at zero-based index ``first``."""
    return F.concat(F.slice("path", 1, 1), F.slice("path", first + 2, words))


def _count_phrases(texts: DataFrame, min_count: int, max_words: int) -> ScratchStorage:
    """Compute the exact ``count`` per ``path`` for every frequent phrase, both sides of its splits and its language."""
    distinct_paths = find_candidate_phrases(texts, min_count, max_words).distinct()
    paths = settle(distinct_paths.withColumn("number", F.monotonically_increasing_id()))
    if not paths.count:
        return settle(paths.rows.toDF("path", "count"))
    buckets = ceil(paths.count / PATHS_PER_TRIE)
    bucketed = paths.rows.withColumn(
        "lot", F.pmod(F.xxhash64("path"), F.lit(buckets))
    ).repartition(buckets, "lot")
    tries = settle(
        bucketed.groupBy("lot").applyInArrow(
            _build_bounded_tries, "first bigint, trie binary"
        )
    )
    counts_per_trie = [
        _count_trie_matches(
            texts, tries.rows.filter(F.col("first") == trie_id).first().trie
        )
        for (trie_id,) in tries.rows.select("first").collect()
    ]
    counts = settle(
        paths.rows.join(read_combined(counts_per_trie), "number").drop("number")
    )
    for scratch in (paths, tries, *counts_per_trie):
        scratch.discard()
    return counts


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    word_count = F.size("path") - 1
    split = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), word_count - 1))
    )
    for name, subpath in {
        "l": _subphrase_path(0, split),
        "r": _subphrase_path(split, word_count - split),
        "n": _subphrase_path(0, 0),
    }.items():
        splits = lookup(
            splits.withColumn("part", subpath), counts.toDF("part", name), "part"
        ).drop("part")
    score = F.expr(
        "(CAST(a AS DECIMAL(17)) * 1000 * n) DIV (CAST(l AS DECIMAL(17)) * r)"
    ).alias("score")
    weakest = splits.groupBy("path", "a").agg(
        F.min(F.struct(score, "cut", "l", "r", "n")).alias("weakest")
    )
    return weakest.selectExpr(
        "string(path[0]) AS lang",
        "array_join(CAST(slice(path, 2, size(path)) AS array<string>), ' ') AS phrase",
        "a",
        *(f"weakest.{name}" for name in ("l", "r", "n", "score")),
    )


def score_counts(
    counts: DataFrame, min_count: int, subsumption_percent: int
) -> DataFrame:
    """Score phrases as in ``score_phrases``, given the precomputed ``count`` of each ``path``."""
    candidates = counts.filter(
        (F.size("path") > 2) & (F.col("count") >= min_count)
    ).toDF("path", "a")
    word_count = F.size("path") - 1
    # Checking one-word extensions is enough: no longer extension occurs more often than the most frequent of them.
    subpath = F.explode(
        F.array(_subphrase_path(0, word_count - 1), _subphrase_path(1, word_count - 1))
    ).alias("path")
    extensions = (
        candidates.filter(word_count > 2)
        .select(subpath, "a")
        .groupBy("path")
        .agg(F.max("a").alias("longer"))
    )
    unsubsumed = candidates.join(extensions, "path", "left").filter(
        f"longer IS NULL OR 100 * longer < {subsumption_percent} * a"
    )
    return _find_weakest_splits(unsubsumed, counts)


def score_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumption_percent: int = 100,
) -> DataFrame:
    """Score, per ``lang``, each ``phrase`` of 2 to ``max_words`` words that occurs at least ``min_count`` times.

    ASCII letters are lowercased. Words are delimited by spaces and tabs, and phrases never span ``.,;:!?`` or a
    line break. ``a`` is the phrase count, including overlaps, and ``n`` is the language's word count. Splitting a
    phrase in two gives parts with counts ``l`` and ``r``, and a ``score`` of exactly floor(1000 * a * n / (l * r)).
    The lowest-scoring split is used, with ties going to the first. A phrase is dropped if it is subsumed by a longer
    candidate with at least ``subsumption_percent`` percent of its count (``absorbing_percent`` in error messages).

    A null ``lang`` defaults to 'und'. Null and empty texts have no words. Each text is read whole, which takes
    tens of times its size in memory. Duplicate rows are counted each time, ids may be null or non-unique, and other
    columns are dropped. Empty input produces empty output.
    """
    if min_count < 1 or max_words < 2 or subsumption_percent < 0:
        raise ValueError(
            "min_count must be at least 1, max_words at least 2 and absorbing_percent at least 0"
        )
    language = F.coalesce("lang", F.lit("und")).cast("binary").alias("lang")
    texts = with_isolated_session(
        docs.filter("text <> ''").select("doc_id", language, text_bytes().alias("text"))
    )
    counts = rebind_to_session(
        docs.sparkSession, _count_phrases(texts, min_count, max_words).rows
    )
    return score_counts(counts, min_count, subsumption_percent)


def get_top_phrases_per_language(scored: DataFrame, count: int) -> DataFrame:
    """Return each language's top phrases with their ``rank``, by descending score and count, then UTF-8 byte order."""
    with_sort_keys = scored.selectExpr("*", "-score AS by_score", "-a AS by_count")
    top_phrases = number_rows_within_group(
        with_sort_keys, "lang", ["by_score", "by_count", "phrase"]
    ).filter(F.col("position") < count)
    return top_phrases.selectExpr(
        "lang", "position + 1 AS rank", *scored.drop("lang").columns
    )
