"""Test that rare-shingle bucketing retains all similar pairs and prunes pairs that share only boilerplate."""

from itertools import combinations
from random import Random

from cardsieve.llm.documents import store
from cardsieve.llm.rare_shingles import build_rare_shingle_buckets
from tests.llm.support import make_df, jaccard

BOILERPLATE = set(range(-100, 0))


def make_page_shingles(page_id, n_unique_shingles):
    return BOILERPLATE | set(range(1000 * page_id, 1000 * page_id + n_unique_shingles))


def members(spark, shingle_sets, groups):
    rows = [
        (doc_id, groups[doc_id], len(shingles), sorted(shingles))
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    shingles_df = store(
        make_df(
            spark,
            "doc_id long, group long, n_shingles long, shingles array<long>",
            rows,
        ),
        "sets",
    )
    return build_rare_shingle_buckets(shingles_df, 0.8).collect()


def test_every_similar_cross_group_pair_shares_a_bucket(spark, either_plan):
    rng = Random(0)
    shingle_sets = [set(rng.sample(range(14), rng.randint(1, 12))) for _ in range(150)]
    shingle_sets += [make_page_shingles(i, i) for i in range(1, 30)]
    groups = [doc_id // 3 for doc_id in range(len(shingle_sets))]
    rows = members(spark, shingle_sets, groups)
    buckets = {}
    for row in rows:
        buckets.setdefault(row.bucket, {row.first}).add(row.doc_id)

    cross_group_pairs = [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if groups[i] != groups[j]
    ]
    similar_pairs = {
        (i, j)
        for i, j in cross_group_pairs
        if jaccard(shingle_sets[i], shingle_sets[j]) >= 0.8
    }
    assert len(similar_pairs) > 100
    assert similar_pairs <= {
        pair for bucket in buckets.values() for pair in combinations(sorted(bucket), 2)
    }
    assert all(row.size == len(buckets[row.bucket]) for row in rows)
    assert all(
        row.in_group_of_first == (groups[row.doc_id] == groups[row.first])
        for row in rows
    )


def test_only_near_duplicates_share_a_bucket_among_pages_just_below_threshold(spark):
    shingle_sets = [
        *(make_page_shingles(page_id, 13) for page_id in range(500)),
        make_page_shingles(7, 15),
    ]
    rows = members(spark, shingle_sets, range(len(shingle_sets)))
    assert {(row.first, row.doc_id, row.size) for row in rows} == {(7, 500, 2)}
    assert len(rows) == 1
