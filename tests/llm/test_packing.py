"""Test that sequence packing preserves all tokens, needs minimal padding and groups related documents."""

from collections import Counter, defaultdict
from math import log
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.bm25 import InvertedIndex, Statistics
from cardsieve.llm.packing import (
    SEQUENCES_PER_SHARD,
    assemble_sequences,
    pack_by_retrieval,
)
from cardsieve.llm.tokenizing import PackedEncoder, TokenizerFile
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_df, generate_words, text

WORD_TOKENIZER = TokenizerFile.read("word_bpe_49k.json")
UINT16_DTYPE = np.dtype(np.uint16)
EOS_TOKEN_ID = 2


@pytest.fixture(
    scope="module",
    params=["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"],
)
def encoders(request):
    tokenizer = TokenizerFile.read(request.param)
    return PackedEncoder(tokenizer, UINT16_DTYPE), tokenizer.encoder()


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("aAsİΣé́.,' \n 1") | st.sampled_from(EDGE_CASE_TEXTS[1:]),
        max_size=6,
    )
)
def test_cached_encoding_matches_tokenizer_library(encoders, texts):
    packed_encoder, reference_encoder = encoders
    assert [
        np.frombuffer(ids, UINT16_DTYPE).tolist()
        for ids in packed_encoder([doc_text.encode() for doc_text in texts])
    ] == reference_encoder(texts)


def test_bm25_scores_use_corpus_wide_statistics(spark):
    rng = Random(0)
    corpus = [
        [int(rng.paretovariate(0.4)) % 300 for _ in range(rng.randint(1, 40))]
        for _ in range(120)
    ]
    arrays = [np.array(ids, UINT16_DTYPE) for ids in corpus]
    encoded_df = make_df(
        spark,
        "doc_tokens long, ids binary",
        [(len(ids), ids.tobytes()) for ids in arrays],
    )
    index = InvertedIndex(arrays[:80], Statistics.gather(encoded_df, 300, UINT16_DTYPE))
    doc_freqs = Counter(term for ids in corpus for term in set(ids))
    avg_doc_length = sum(map(len, corpus)) / 120

    def score_term(term, ids):
        idf = log(1 + (120 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        return (
            idf
            * 2.2
            * ids.count(term)
            / (ids.count(term) + 1.2 * (0.25 + 0.75 * len(ids) / avg_doc_length))
        )

    for query_id in range(10):
        expected = [
            sum(score_term(term, ids) for term in set(corpus[query_id]))
            for ids in corpus[10:80]
        ]
        assert index.scores(query_id)[10:] == pytest.approx(expected, rel=1e-5)


def test_packing_preserves_tokens_and_only_last_sequence_per_shard_is_short(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text(generate_words(seed, seed)) for seed in range(60)),
        *["the same"] * 300,
        text(generate_words(99, 9000)),
    ]
    docs_df = documents(spark, texts)
    packed_df = pack_by_retrieval(
        docs_df, WORD_TOKENIZER, EOS_TOKEN_ID, sequence_tokens=128, shard_tokens=4000
    )
    pieces = sorted(packed_df.collect())
    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in pieces:
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and len(piece.ids) == 4 * piece.length > 0
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert list(tokens_by_doc.values()) == [
        [*ids, EOS_TOKEN_ID]
        for ids in WORD_TOKENIZER.encoder()([doc_text or "" for doc_text in texts])
    ]

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(
            sequences[piece.sequence_id]
        ) and piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        sequences[piece.sequence_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(
        len(ids) == 128 or len(ids) < 128 and seq_id + 1 not in sequences
        for seq_id, ids in sequences.items()
    )
    assert {
        row.sequence_id: row.input_ids
        for row in assemble_sequences(packed_df).collect()
    } == sequences

    duplicates_per_shard = Counter(
        piece.sequence_id // SEQUENCES_PER_SHARD
        for piece in pieces
        if texts[piece.doc_id] == "the same"
    )
    assert max(duplicates_per_shard.values()) < 100
    assert (
        sorted(
            pack_by_retrieval(
                docs_df.repartition(5), WORD_TOKENIZER, EOS_TOKEN_ID, 128, 4000
            ).collect()
        )
        == pieces
    )


def test_seed_document_is_packed_with_nearest_unused_neighbors(spark):
    topics = [
        "dog cat horse cow sheep",
        "red blue green yellow pink",
        "piano guitar drum violin flute",
    ]
    texts = [
        text(Random(doc_id).sample(topics[doc_id % 3].split(), 4))
        for doc_id in range(12)
    ]
    sequences_df = assemble_sequences(
        pack_by_retrieval(
            documents(spark, texts), WORD_TOKENIZER, EOS_TOKEN_ID, sequence_tokens=20
        )
    )
    assert sorted(sorted(row.doc_ids) for row in sequences_df.collect()) == [
        list(range(n, 12, 3)) for n in range(3)
    ]
