"""Split texts into words and generate candidate frequent phrases (n-grams).

Most phrases are rare, and emitting them all as text would shuffle many times the corpus size. Instead, document
blocks look up corpus frequencies by hash: first for bigrams, then for longer n-grams made up entirely of frequent
bigrams, since a phrase cannot be more frequent than any subphrase (Apriori pruning). Of the blocks that contain
a frequent hash, only one or a few are selected to emit the phrase text.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from termlake.llm.arrays import (
    get_key_offsets,
    lengths_to_offsets,
    runs,
    mix64,
    expand_ranges,
    to_binary,
)
from termlake.llm.blocks import Block, BlockedCorpus
from termlake.llm.polls import LookupSpec, answers
from termlake.llm.words import TYPICAL_WORD_BYTES

_IS_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)

# A vote packs a hash's capped per-block count into the high bits and a tie-breaker between blocks into the low bits.
_TIE_BITS, _LARGEST_COUNT = 16, 0xFFFF
_RARE, _FREQUENT, _TO_SPELL = range(3)


def _hash_words(words: pa.DictionaryArray) -> np.ndarray:
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return vocab_hashes.take(words.indices.to_numpy())


class WordRuns:
    """Lowercased words parsed from texts stored in a single byte array.

    Attributes:
        words, languages: the word at each position and the language of its text.
        joined: whether a phrase can continue from the previous position to this one. Has one trailing sentinel.
    """

    def __init__(self, content: np.ndarray, offsets: np.ndarray, languages: pa.Array):
        in_word = _IS_WORD_BYTE[content]
        starts, ends = runs(in_word, offsets)
        word_offsets = np.searchsorted(starts, offsets)
        encoded_languages = languages.dictionary_encode()
        self.words = to_binary(
            _LOWER_CASE[content[in_word]], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        self.languages = encoded_languages.take(
            np.repeat(np.arange(len(encoded_languages)), np.diff(word_offsets))
        )
        self.joined = np.ones(len(starts) + 1, bool)
        self.joined[np.searchsorted(starts, np.flatnonzero(_IS_DELIMITER[content]))] = (
            False
        )
        self.joined[word_offsets] = False

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return _hash_words(self.words)

    def spell(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return the path of each given phrase: its language followed by its words."""
        offsets = lengths_to_offsets(lengths + 1)
        codes = self.words.indices.to_numpy()[expand_ranges(starts - 1, lengths + 1)]
        codes[offsets[:-1]] = (
            len(self.words.dictionary) + self.languages.indices.to_numpy()[starts]
        )
        vocab = pa.concat_arrays([self.words.dictionary, self.languages.dictionary])
        return pa.ListArray.from_arrays(offsets, vocab.take(codes))


@dataclass(frozen=True)
class _Occurrences:
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray

    def questions(self, block: Block) -> tuple[np.ndarray, ...]:
        distinct, offsets = get_key_offsets(np.sort(self.hashes))
        return (
            distinct,
            distinct,
            np.minimum(np.diff(offsets), _LARGEST_COUNT) << _TIE_BITS
            | block.number % 256,
        )

    def verdicts(self, responses: pa.Table) -> np.ndarray:
        """Return the status of each occurrence, marking at most one per hash as ``_TO_SPELL``."""
        order = np.argsort(self.hashes)
        distinct, offsets = get_key_offsets(self.hashes[order])
        hash_statuses = answers(responses, len(distinct))
        statuses = np.empty(len(order), np.uint8)
        statuses[order] = np.repeat(
            np.minimum(hash_statuses, _FREQUENT), np.diff(offsets)
        )
        statuses[order[offsets[:-1]]] = hash_statuses
        return statuses


def _deduplicate_positions(
    positions: np.ndarray, *columns: pa.DictionaryArray
) -> np.ndarray:
    """Keep one position per distinct combination of column values."""
    values = np.stack(
        [column.indices.to_numpy()[positions] for column in columns], axis=1
    )
    return positions[np.unique(values, axis=0, return_index=True)[1]]


def _build_word_runs(block: Block) -> WordRuns:
    return WordRuns(block.content, block.offsets, block.rows.column(0).combine_chunks())


def _find_bigrams(text: WordRuns) -> _Occurrences:
    starts = np.flatnonzero(text.joined[1:])
    prefix_hashes = mix64(
        mix64(_hash_words(text.languages)[starts]) + text.word_hashes[starts]
    )
    return _Occurrences(
        starts,
        np.full(len(starts), 2),
        mix64(prefix_hashes + text.word_hashes[starts + 1]),
    )


@dataclass(frozen=True)
class _PhraseSearch:
    min_count: int
    max_words: int

    def judge(self, hashes: np.ndarray, votes: np.ndarray) -> np.ndarray:
        order = np.argsort(hashes)
        offsets = get_key_offsets(hashes[order])[1]
        votes = votes[order].astype(np.int64)
        is_frequent = np.add.reduceat(votes >> _TIE_BITS, offsets[:-1]) >= min(
            self.min_count, _LARGEST_COUNT
        )
        is_max = votes == np.repeat(
            np.maximum.reduceat(votes, offsets[:-1]), np.diff(offsets)
        )
        statuses = np.empty(len(order), np.uint8)
        statuses[order] = np.where(
            np.repeat(is_frequent, np.diff(offsets)),
            np.where(is_max, _TO_SPELL, _FREQUENT),
            _RARE,
        )
        return statuses

    def _longer(
        self, text: WordRuns, bigrams: _Occurrences, statuses: np.ndarray
    ) -> _Occurrences:
        """Find n-grams of three or more words whose bigrams are all frequent."""
        starts = bigrams.starts[statuses != _RARE]
        hashes = bigrams.hashes[statuses != _RARE]
        ends_frequent_bigram = np.zeros(len(text.joined), bool)
        ngrams = [(starts[:0], starts[:0], hashes[:0])]
        ends_frequent_bigram[starts + 1] = True
        for length in range(3, self.max_words + 1):
            can_extend = ends_frequent_bigram[starts + length - 1]
            starts = starts[can_extend]
            hashes = mix64(hashes[can_extend] + text.word_hashes[starts + length - 1])
            ngrams.append((starts, np.full(len(starts), length), hashes))
        return _Occurrences(*map(np.concatenate, zip(*ngrams)))

    def ask_pairs(self, block: Block) -> tuple[np.ndarray, ...]:
        return _find_bigrams(_build_word_runs(block)).questions(block)

    def ask_longer(self, block: Block, responses: pa.Table) -> tuple[np.ndarray, ...]:
        bigrams = _find_bigrams(text := _build_word_runs(block))
        return self._longer(text, bigrams, bigrams.verdicts(responses)).questions(block)

    def spell(self, block: Block, responses: pa.Table) -> pa.Table:
        bigrams, is_bigram = (
            _find_bigrams(text := _build_word_runs(block)),
            responses["on_pairs"].to_numpy(),
        )
        bigram_statuses = bigrams.verdicts(responses.filter(is_bigram))
        ngrams = self._longer(text, bigrams, bigram_statuses)
        should_emit = ngrams.verdicts(responses.filter(~is_bigram)) == _TO_SPELL
        bigram_starts = bigrams.starts[bigram_statuses == _TO_SPELL]
        # The frequent bigrams already cover every word and language that appears in a frequent phrase.
        starts_by_length = (
            _deduplicate_positions(bigram_starts, text.languages),
            _deduplicate_positions(
                np.append(bigram_starts, bigram_starts + 1), text.languages, text.words
            ),
            bigram_starts,
        )
        paths = [
            text.spell(starts, np.full(len(starts), length))
            for length, starts in enumerate(starts_by_length)
        ]
        paths.append(
            text.spell(ngrams.starts[should_emit], ngrams.lengths[should_emit])
        )
        return pa.table({"path": pa.concat_arrays(paths)})


def find_candidate_phrases(
    docs: DataFrame, min_count: int, max_words: int
) -> DataFrame:
    """Find phrases of 2 to ``max_words`` words whose 64-bit hash occurs at least ``min_count`` times.

    ``docs`` must have ``doc_id`` and UTF-8 encoded ``lang`` and ``text`` columns. The result holds the ``path`` of
    each phrase, plus paths for its individual words and its language, and may contain duplicates.
    """
    search = _PhraseSearch(min_count, max_words)
    spec = LookupSpec({"key": np.uint64, "vote": np.uint32}, search.judge, np.add)
    # Blocks sort rows by id and text only, so hash the language into the id to keep the order deterministic.
    blocks = BlockedCorpus(
        docs.select("lang", F.xxhash64("doc_id", "lang").alias("doc_id"), "text")
    )
    bigram_responses = blocks.poll(
        spec, search.ask_pairs, 2 * TYPICAL_WORD_BYTES
    ).withColumn("on_pairs", F.lit(True))
    ngram_responses = blocks.poll(
        spec, search.ask_longer, 2 * TYPICAL_WORD_BYTES, bigram_responses
    )
    responses = bigram_responses.union(
        ngram_responses.withColumn("on_pairs", F.lit(False))
    )
    return blocks.apply(search.spell, "path array<binary>", responses)
