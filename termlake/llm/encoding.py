"""Encode texts as token ids with a pretrained tokenizer loaded from a ``.json`` or ``.model`` file.

Subword merging is slow, and words repeat often in a corpus. If the tokenizer's definition guarantees
that no token crosses a word boundary, each distinct word is tokenized once and cached. The ids are
identical to those for the full text. All other tokenizers are run on the full texts.
"""

import json
import os
from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from importlib.metadata import version
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from termlake.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    iter_row_slices,
    to_binary,
)
from termlake.llm.word_cache import WordCache

ID_BYTES = 4

# Bound memory per task by limiting the bytes of text encoded per batch and the number of cached words.
_PORTION_BYTES = 1 << 20
_REMEMBERED_WORDS = 1_000_000

_WORDS_PER_CALL = 200

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;=?@^"))

_SQUEEZE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORDS_ONLY = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# Normalizers and pre-tokenizer sequences that process each side of a word boundary independently.
_WORDWISE_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, _SQUEEZE_SPACES]
_WORDWISE_SPLITTERS = [
    [{**_BYTE_LEVEL, "use_regex": True}],
    [_WORDS_ONLY, {**_BYTE_LEVEL, "use_regex": False}],
]


def _word_end_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, from 0 to ``len(content)``, at which a word is guaranteed to end.

    A word ends before ASCII whitespace that follows a visible one- or two-byte character, and before
    common punctuation that follows a Latin-1 letter.
    """
    prev_bytes, next_bytes = content[:-1], content[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_visible[1:] |= (content[:-2] >= 0xC3) & (content[:-2] <= 0xDF)
    is_letter = (prev_bytes | 0x20) - ord("a") < 26
    # All characters with this UTF-8 lead byte are letters, except for the signs × and ÷.
    is_letter[1:] |= (content[:-2] == 0xC3) & (prev_bytes[1:] | 0x20 != "÷".encode()[1])
    is_word_end = np.zeros(len(content) + 1, bool)
    is_word_end[1:-1] = is_visible & _IS_SPACE.take(
        next_bytes
    ) | is_letter & _IS_PUNCTUATION.take(next_bytes)
    return is_word_end


def _get_component_steps(component: dict | None, field: str) -> list[dict]:
    return [] if component is None else component.get(field, [component])


def _supports_per_word_encoding(definition: dict) -> bool:
    def is_single_word(token: dict) -> bool:
        content = token["content"]
        matches_whitespace = (
            token["lstrip"] or token["rstrip"] or content.split() != [content]
        )
        return (
            not matches_whitespace
            and not _word_end_mask(np.frombuffer(content.encode(), np.uint8)).any()
        )

    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_component_steps(definition["normalizer"], "normalizers")
        )
        and _get_component_steps(definition["pre_tokenizer"], "pretokenizers")
        in _WORDWISE_SPLITTERS
        and all(map(is_single_word, definition["added_tokens"]))
    )


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless the tokenizer is a lossless byte-level BPE."""
    model = definition["model"]
    is_plain_bpe = model["type"] == "BPE" and not (
        model["continuing_subword_prefix"] or model["end_of_word_suffix"]
    )
    if (
        definition["normalizer"]
        or definition["pre_tokenizer"]["type"] != "ByteLevel"
        or not is_plain_bpe
    ):
        return None
    if not model["vocab"].keys() >= set(ByteLevel.alphabet()):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode())
        for token in definition["added_tokens"]
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _interleave(mask: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays, taking the next item from ``first`` where ``mask`` is true and from ``second`` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(first) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([first, second]).take(indices)


def split_batches(
    batches: Iterator[pa.RecordBatch], text: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the column named by ``text`` is small enough to encode at once."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_row_slices(from_binary(batch[text])[1], _PORTION_BYTES)
    )


class Encoder:
    """A broadcastable tokenizer that embeds its file's contents, so executors do not need access to the file.

    It does not add BOS, EOS or other special tokens, and does not truncate or pad. Special-token strings
    in the input follow the default behavior of the tokenizer library.

    Attributes:
        version: a hash of the tokenizer file and the version of the library that loads it.
        squeezes_spaces: whether any run of whitespace encodes to the same ids as a single space.
    """

    def __init__(self, path: str | Path):
        self._library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if self._library is None:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        self._definition = Path(path).read_bytes()
        self.version = sha256(
            f"{self._library} {version(self._library)} ".encode() + self._definition
        ).hexdigest()
        parsed = json.loads(self._definition) if self._library == "tokenizers" else None
        self._wordwise = parsed is not None and _supports_per_word_encoding(parsed)
        self.squeezes_spaces = (
            self._wordwise
            and _SQUEEZE_SPACES
            in _get_component_steps(parsed["normalizer"], "normalizers")
        )
        self._token_bytes = _token_bytes(parsed) if self._wordwise else None
        self._tokenize: Callable[[str], Sequence[int]] | None = None
        self._remembered: WordCache | None = None

    def __getstate__(self) -> dict:
        return {**vars(self), "_tokenize": None, "_remembered": None}

    def _load(self) -> Callable[[str], Sequence[int]]:
        if self._library == "sentencepiece":
            return SentencePieceProcessor(model_proto=self._definition).encode
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return lambda text: tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )[0].ids

    def _ids(self, text: bytes) -> Sequence[int]:
        self._tokenize = self._tokenize or self._load()
        return self._tokenize(text.decode(errors="replace"))

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        id_lists = list(map(self._ids, words.to_numpy(zero_copy_only=False)))
        return to_binary(
            np.fromiter(chain.from_iterable(id_lists), "<u4"),
            lengths_to_offsets(list(map(len, id_lists))),
        )

    def _strung_together(self, words: pa.Array) -> pa.Array:
        content, offsets = from_binary(words)
        chunks = (
            content[start:end].tobytes()
            for start, end in pairwise([*offsets[::_WORDS_PER_CALL], len(content)])
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), "<u4")
        return to_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching many into one tokenizer call when the tokens can be split back by word."""
        if self._token_bytes is None:
            return self._one_by_one(words)
        # Concatenation preserves the boundaries of words that start with whitespace and would end before a space.
        content, offsets = from_binary(pc.binary_join_element_wise(words, b" ", b""))
        can_batch = (
            _IS_SPACE[content[offsets[:-1]]] & _word_end_mask(content)[offsets[1:] - 1]
        )
        batched = self._strung_together(words.filter(can_batch))
        unbatched = self._one_by_one(words.filter(~can_batch))
        return _interleave(can_batch, batched, unbatched)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as little-endian uint32 token ids. Nulls are treated as empty strings."""
        content, offsets = from_binary(texts)
        is_boundary = (
            _word_end_mask(content)
            if self._wordwise
            else np.zeros(len(content) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(content, boundaries).dictionary_encode()

        self._remembered = self._remembered or WordCache(_REMEMBERED_WORDS)
        is_cached, cached_ids = self._remembered.get(words.dictionary)
        new_words = words.dictionary.filter(~is_cached)
        new_ids = self._encode_words(new_words)
        self._remembered.put(new_words, new_ids)
        ids, word_offsets = from_binary(
            _interleave(is_cached, cached_ids, new_ids).take(words.indices)
        )
        return to_binary(ids, word_offsets[np.searchsorted(boundaries, offsets)])


def named_encoder(file_name: str, folder: str | None = None) -> Encoder:
    """Load a tokenizer from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder of {file_name}, or set TOKENIZER_DIR")
    return Encoder(Path(folder, file_name))
