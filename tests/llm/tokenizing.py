"""Reference tokenizers that encode whole texts directly with the underlying libraries."""

import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"


@cache
def plain_tokenizer(file_name: str) -> Callable[[str | None], list[int]]:
    path = str(Path(os.environ["TOKENIZER_DIR"], file_name))
    if file_name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
