import json
import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termlake.llm import encoding
from tests.llm.corpora import generate_edge_case_documents
from tests.llm.tokenizing import BYTE_BPE, PIECE_BPE, WORD_BPE, plain_tokenizer

FRAGMENTS = [
    *" \n\t\r\v\f\x00\x1c\x1f\x7f\x85\xa0   　́.,'!1sStéΣİя漢😀",
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "word",
        "×",
        "÷",
        "=\u0338",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
    *["<|ENDOFTEXT|>", "</s>"],
]
TEXTS = st.none() | st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)

get_cached_encoder = cache(encoding.named_encoder)


def encode_texts(encoder, texts):
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]


@pytest.mark.parametrize("file_name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_token_ids_match_full_text_tokenization(file_name, texts):
    assert encode_texts(get_cached_encoder(file_name), texts) == list(
        map(plain_tokenizer(file_name), texts)
    )


def test_small_batch_and_cache_sizes_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_PORTION_BYTES", 900)
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 50)
    encoder = encoding.named_encoder(BYTE_BPE)
    texts = [text for _, text in generate_edge_case_documents(0)]
    batches = list(encoding.split_batches([pa.record_batch({"text": texts})], "text"))
    token_ids = [
        ids for batch in batches for ids in encode_texts(encoder, batch["text"])
    ]
    assert len(batches) > 20 and token_ids == list(
        map(plain_tokenizer(BYTE_BPE), texts)
    )


def test_context_dependent_tokenizer_falls_back_to_full_text(tmp_path):
    tokenizer_config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTE_BPE).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(tokenizer_config))
    encoder = encoding.Encoder(path)
    text = "One, two.\nThree"
    assert encode_texts(encoder, [text]) == [plain_tokenizer(str(path))(text)]
    assert encoder.version != get_cached_encoder(BYTE_BPE).version
