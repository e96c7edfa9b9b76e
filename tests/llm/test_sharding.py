"""Test that shards are contiguous, balanced and match the assignments from a global cumulative sum."""

from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardsieve.llm.sharding import assign_shards, record_size, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents, make_df


def collect_shard_assignments(docs_df, n_shards):
    assignments_df = assign_shards(docs_df, n_shards, record_size(), [F.col("doc_id")])
    return sorted(
        assignments_df.select(
            "byte_offset", "row.doc_id", "size", "shard", "slot"
        ).collect()
    )


@pytest.mark.parametrize("shards", [1, 7, 5000])
def test_shard_boundaries_match_cumulative_sum(spark, shards):
    rng = Random(shards)
    texts = EDGE_CASE_TEXTS + ["é" * rng.choice([0, 5, 90, 4000]) for _ in range(600)]
    sizes = [len((text or "").encode()) + 16 for text in texts]
    expected = []
    offset = 0
    row_counts = Counter()
    shard_sizes = Counter()
    for doc_id, size in enumerate(sizes):
        shard = (2 * offset + size) * shards // (2 * sum(sizes))
        expected.append((offset, doc_id, size, shard, row_counts[shard]))
        offset, row_counts[shard], shard_sizes[shard] = (
            offset + size,
            row_counts[shard] + 1,
            shard_sizes[shard] + size,
        )

    assert (
        collect_shard_assignments(documents(spark, texts).repartition(5), shards)
        == expected
    )
    assert all(
        abs(shard_sizes[shard] - sum(sizes) / shards) <= max(sizes)
        for shard in range(shards)
    )


def test_duplicate_rows_are_distributed_evenly(spark, either_plan):
    rows = collect_shard_assignments(
        make_df(
            spark, "doc_id long, text string", [(None, "same")] * 2 + [(1, "same")] * 10
        ),
        4,
    )
    assert [(row.shard, row.slot) for row in rows] == [divmod(i, 3) for i in range(12)]
    assert [row.doc_id for row in rows[:3]] == [None, None, 1]


def test_written_shards_round_trip_in_order(spark, tmp_path):
    docs_df = documents(spark, ["word " * (i % 9) for i in range(200)]).withColumn(
        "shard", F.lit("own")
    )
    manifest = sorted(write_shards(docs_df, 3, str(tmp_path / "shards")).collect())
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written_docs = [
        document
        for path in files
        for document in pq.read_table(path)["document"].to_pylist()
    ]
    assert written_docs == [row.asDict() for row in docs_df.collect()]
    assert [row.first_doc_id for row in manifest] == [
        0,
        *(row.last_doc_id + 1 for row in manifest[:-1]),
    ]
