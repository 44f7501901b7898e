"""Tests that chunked token counts match the tokenizer libraries' counts for the full texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthroll.llm.token_counts import (
    _TokenCounter,
    count_tokens,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_words

TEXT_FRAGMENTS = [
    "the",
    "It",
    "'s",
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "12",
    "é",
    "日本",
    "🙂",
    "<|endoftext|>",
    "<s>",
    "▁",
    " ",
    "_",
    ",",
    ". ",
    "!",
]
TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunking_and_batching_preserve_token_counts(spark, name):
    rng = random.Random(0)
    path = resolve_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(400)))
            for _ in range(150)
        ),
    ]
    full_texts = [text or "" for text in texts]
    if name.endswith(".json"):
        encoded = Tokenizer.from_file(str(path)).encode_batch(
            full_texts, add_special_tokens=False
        )
    else:
        encoded = SentencePieceProcessor(model_file=str(path)).encode(full_texts)
    rows = (
        count_tokens(documents(spark, texts), path, batch_bytes=200)
        .sort("doc_id")
        .collect()
    )
    assert [row[1:] for row in rows] == [
        (len(text.encode()), len(tokens)) for text, tokens in zip(full_texts, encoded)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_long_text_without_single_spaces_is_encoded_in_small_chunks(name):
    fragments = [fragment for fragment in TEXT_FRAGMENTS if " " not in fragment] + [
        "  ",
        "\r\n",
        "\t",
        ".",
        "?",
        ":",
        ";",
        "。",
        "、",
        "，",
        "ー",
    ]
    texts = [
        "\n".join(random_words(1, 3_000)),
        *(
            "".join(random.Random(seed).choices(fragments, k=5_000))
            for seed in range(10)
        ),
    ]
    counter = _TokenCounter(
        resolve_tokenizer_path(name).read_bytes(), name.endswith(".model"), 200, 1 << 20
    )
    encode, seen_chunks = counter._encode, []
    counter._encode = lambda chunks: seen_chunks.extend(chunks) or encode(chunks)
    assert counter.count(pa.array(texts)).tolist() == list(map(len, encode(texts)))
    assert max(map(len, seen_chunks)) < 1_000


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    result_df = count_tokens(odd, path)
    long_doc_tokens = Tokenizer.from_file(str(path)).encode(collect_by_id(odd)[20].text)
    assert result_df.count() == odd.count()
    assert [collect_by_id(result_df)[doc_id].n_tokens for doc_id in (0, 1, 20)] == [
        0,
        0,
        len(long_doc_tokens),
    ]
    assert count_tokens(nothing, path).collect() == []


def test_cache_eviction_preserves_token_counts(spark, monkeypatch):
    docs_df = documents(spark, [random_words(1, 100_000)] * 4).coalesce(1)
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    expected = count_tokens(docs_df, path).collect()
    monkeypatch.setattr("hearthroll.llm.token_counts.MEMORY_BYTES", 0)
    assert count_tokens(docs_df, path).collect() == expected


def test_rejects_unsupported_tokenizer_format(nothing):
    with pytest.raises(ValueError, match="tokenizer file"):
        count_tokens(nothing, resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
