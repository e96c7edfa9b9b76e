"""Test the corpus queries on the sample data against SQL or Python reference implementations."""

import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardsieve.llm import queries, queries_sql
from cardsieve.llm.tokenizing import TokenizerFile
from cardsieve.sources.tables import table_path
from tests.llm.support import plain_words
from tests.support.compare import assert_same_rows
from tests.support.tables import collect_by_key


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(table_path(sample_dir, "documents")).to_pylist()
    }


def encode_texts(texts, tokenizer_name):
    return dict(
        zip(
            texts,
            TokenizerFile.read(tokenizer_name).encoder()(list(texts.values())),
            strict=True,
        )
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS_SQL),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["contamination", "quality", "near duplicates"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        assert_same_rows(query(spark, sample_dir), pa.table(connection.sql(sql)))


def test_license_scan_counts_every_key_phrase(spark, sample_dir, texts):
    phrases = {
        "cc-by": b"cc by",
        "gpl": b"general public license",
        "reserved": b"all rights reserved",
    }
    rows = queries.license_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        words = plain_words(texts[row.doc_id])
        matches = {
            start: label
            for start in range(len(words))
            for label, phrase in phrases.items()
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        assert row[1:5] == (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(matches.values())))
        assert (
            set(matches.values()) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        )


def test_shards_are_balanced_by_size(spark, sample_dir, texts):
    rows = sorted(queries.balanced_shards(spark, sample_dir).collect())
    shard_sizes = Counter()
    encoded = {doc_id: text.encode() for doc_id, text in sorted(texts.items())}
    assert [row[:3] for row in rows] == [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert [row.shard for row in rows] == sorted(row.shard for row in rows) and set(
        shard_sizes
    ) <= set(range(40))
    assert max(shard_sizes.values()) <= shard_sizes.total() / 40 + max(
        row.size for row in rows
    )


def test_token_counts_match_tokenizer_library(spark, sample_dir, texts):
    expected = {
        doc_id: (len(ids), len(ids) > 4096)
        for doc_id, ids in encode_texts(texts, "piece_bpe_32k.model").items()
    }
    assert (
        collect_by_key(
            queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
        )
        == expected
    )


def test_packed_piece_checksums_match_token_ids(spark, sample_dir, texts):
    ids = {
        doc_id: np.array([*tokens, 2], "<u4")
        for doc_id, tokens in encode_texts(texts, "word_bpe_49k.json").items()
    }
    pieces = queries.retrieval_packing(spark, sample_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    total_tokens = sum(map(len, ids.values()))
    assert (
        sum(row.length for row in pieces)
        == total_tokens
        > 4096 * (len({row.sequence_id for row in pieces}) - 1)
    )
