"""Tests that token counts computed per pre-token match tokenizing the full text."""

import json
from random import Random

import pytest

from cardsieve.llm.token_counts import count_tokens, piece_counts
from cardsieve.llm.tokenizing import TokenizerFile
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words, text
from tests.support.tables import collect_by_key, in_order

SENTENCEPIECE_TOKENIZER = TokenizerFile.read("piece_bpe_32k.model")
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "▁",
    " ",
    "a",
    "the",
    "'s",
    ".",
    "é",
    "1",
    "<s>",
    "<|endoftext|>",
]
RANDOM_TEXTS = [
    "".join(Random(seed).choices(FRAGMENTS, k=seed % 12)) for seed in range(1500)
]
TEXTS = [*EDGE_CASE_TEXTS, *RANDOM_TEXTS, text(generate_words(0, 30_000))]


@pytest.mark.parametrize(
    ("name", "common_bytes"),
    [
        (SENTENCEPIECE_TOKENIZER.name, 0),
        (SENTENCEPIECE_TOKENIZER.name, 20_000),
        ("byte_bpe_50k.json", 10**8),
        ("word_bpe_49k.json", 9000),
    ],
)
def test_counts_match_tokenizer_regardless_of_broadcast_size(spark, name, common_bytes):
    tokenizer = TokenizerFile.read(name)
    texts = [text or "" for text in TEXTS]
    expected = [
        (len(text.encode()), len(ids))
        for text, ids in zip(texts, tokenizer.encoder()(texts), strict=True)
    ]
    counts_df = count_tokens(documents(spark, TEXTS), tokenizer, common_bytes)
    assert in_order(counts_df, "doc_id", "n_bytes", "n_tokens") == expected


def test_piece_counts_returns_one_row_per_distinct_pre_token(spark):
    vocabulary_df = piece_counts(
        documents(spark, ["the the  cat", "the the"] * 3), SENTENCEPIECE_TOKENIZER
    )
    counts = collect_by_key(vocabulary_df, "pre_token", "occurrences", "pieces")
    assert counts == {"\nthe": (6, 1), " the": (6, 1), "  cat": (3, 2)}


def test_rejects_tokenizer_with_multi_word_tokens(spark):
    model = {
        "model": {"type": "WordLevel", "vocab": {"?": 0, "of the": 1}, "unk_token": "?"}
    }
    with pytest.raises(ValueError, match="span words"):
        count_tokens(
            documents(spark, []),
            TokenizerFile("phrases.json", json.dumps(model).encode()),
        )
