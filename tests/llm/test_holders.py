"""Test batched hash aggregation and window overlaps against brute-force counts."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import holders
from cardsieve.llm.compact_windows import WINDOW_DTYPE, overlaps
from cardsieve.llm.holders import ENTRY, map_shared_hashes, records
from tests.llm.support import make_df


@pytest.mark.parametrize("batch_size", [1, 100, 10**6])
def test_hash_stats_cover_all_documents_regardless_of_batch_size(
    spark, monkeypatch, batch_size
):
    monkeypatch.setattr(holders, "HASHES_AT_A_TIME", batch_size)
    rng, entry_dtype = Random(1), np.dtype(ENTRY)
    values = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    hashes_by_doc = {
        doc_id: [*rng.choices(values, k=rng.randrange(30)), 7]
        for doc_id in range(40, -20, -1)
    }
    hashes_by_doc |= {2**62: [5, 5, 6, 6], 2**61: [0, 6, 6], -(2**63): [], 50: [1]}

    def to_entries(rows):
        return (
            records(entry_dtype, hashes, doc_id, np.arange(len(hashes)))
            for doc_id, hashes in rows
        )

    def to_columns(entries, stats):
        yield [
            *(entries[name] for name in entry_dtype.names),
            stats["source_id"],
            stats["source_place"],
            stats["n"],
        ]

    schema = (
        "hash long, doc_id long, place int, source_id long, source_place int, n long"
    )
    docs_df = make_df(spark, "doc_id long, hashes array<long>", hashes_by_doc.items())
    postings_by_hash = defaultdict(list)
    for doc_id, hashes in hashes_by_doc.items():
        for position, value in enumerate(hashes):
            postings_by_hash[value].append((doc_id, position))
    shared = {
        value: postings
        for value, postings in postings_by_hash.items()
        if min(postings)[0] < max(postings)[0]
    }
    expected = [
        (value, *posting, *min(postings), len(postings))
        for value, postings in shared.items()
        for posting in postings
    ]
    assert sorted(
        map_shared_hashes(
            docs_df, to_entries, entry_dtype, 1000, to_columns, schema
        ).collect()
    ) == sorted(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-1, 1), st.integers(0, 9), st.integers(1, 6), st.booleans()
        )
    ),
    st.integers(1, 3),
)
def test_overlaps_returns_positions_meeting_min_depth(intervals, min_depth):
    keys, starts, lengths, flags = np.array(intervals, np.int64).reshape(-1, 4).T
    ends = starts + lengths
    spans = overlaps(
        records(WINDOW_DTYPE, keys, keys, 0, starts, ends), [keys], min_depth, flags > 0
    )
    masks = {
        (key, pos): (keys == key) & (starts <= pos) & (pos < ends)
        for key in (-1, 0, 1)
        for pos in range(16)
    }
    expected = [
        location
        for location, mask in masks.items()
        if mask.sum() >= min_depth and flags[mask].any()
    ]
    assert [
        (key, pos)
        for key, start, end in zip(*spans, strict=True)
        for pos in range(start, end)
    ] == expected
