"""Test that near-duplicate groups equal the connected components of all pairs meeting the Jaccard threshold."""

from itertools import combinations, pairwise
from random import Random

import pytest

from cardsieve.llm import minhash
from cardsieve.llm.components import find_connected_components
from cardsieve.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    jaccard,
    generate_words,
    replaced,
    word_ngrams,
    spaced_words,
    text,
)
from tests.support.tables import collect_by_key, in_order


def label_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_duplicates(texts, config):
    shingle_sets = [
        set(word_ngrams(words, min(config.shingle_words, len(words)))) - {()}
        for words in map(spaced_words, texts)
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (src, dst)
        for src, dst in pairs
        if jaccard(shingle_sets[src], shingle_sets[dst]) >= config.threshold
    ]
    labels = label_connected_components(range(len(texts)), edges)
    return [
        (len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def groups(spark, texts, config):
    groups_df = near_duplicate_groups(documents(spark, texts), config)
    return in_order(groups_df, "doc_id", "n_shingles", "component_id", "kept")


def test_connected_components_handles_long_chain_and_max_id_hub(spark):
    chain = Random(0).sample(range(-20, 20), 40)
    edges = [
        *pairwise(chain),
        *((999, spoke) for spoke in range(100, 140)),
        (500, 501),
        (501, 500),
        (7, 7),
    ]
    labels = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(
        make_df(spark, "a long, b long", [*edges, (None, 3), (600, None)])
    )
    assert collect_by_key(components_df, "node", "component") == {
        node: label for node, label in labels.items() if node != label
    }


def test_groups_exact_duplicates_chains_and_pairs_at_threshold(spark):
    base = generate_words(1, 101)
    chain_words = generate_words(2, 200)
    long_words = generate_words(3, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        text(base[:80]),
        text(base),
        text(base[20:]),
        *(text(chain_words[start : start + 100]) for start in (40, 0, 30, 10, 20, 70)),
        text(long_words),
        text(long_words[:34_000]),
        text(long_words[:15_000], generate_words(4, 25_000)),
    ]
    config = MinHashConfig(shingle_words=2)
    assert groups(spark, texts, config) == brute_force_near_duplicates(texts, config)


def test_finds_edges_in_large_bucket_when_first_member_has_no_match(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 4)
    # With one band of one hash, all or nearly all of these documents share an LSH bucket.
    config = MinHashConfig(
        shingle_words=1, threshold=0.995, band_hashes=1, miss_probability=0.5
    )
    shared = generate_words(5, 3000)
    distinct_texts = [text(shared, generate_words(seed, 20)) for seed in range(10, 22)]
    cluster_texts = [
        text(shared, generate_words(30, 20), [f"own{i}"]) for i in range(25)
    ]
    near_duplicates = [
        text(shared, generate_words(seed, 20), ["twin"]) for seed in (15, 20)
    ]
    transitive_match = text(
        shared, generate_words(30, 20), ["own24"], generate_words(31, 15)
    )
    texts = [*distinct_texts, *cluster_texts, *near_duplicates, transitive_match]
    expected = brute_force_near_duplicates(texts, config)
    assert [label for _, label, _ in expected[-3:]] == [5, 10, 12]
    assert groups(spark, texts, config) == expected


def test_random_edits_near_threshold_match_brute_force(spark, monkeypatch, either_plan):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 8)
    rng, base = Random(6), generate_words(6, 100)
    texts = [
        text(replaced(base, *rng.sample(range(100), rng.randint(2, 6)), mark=f"n{n}x"))
        for n in range(70)
    ]
    config = MinHashConfig(shingle_words=2)
    assert groups(spark, texts, config) == brute_force_near_duplicates(texts, config)


def test_large_cluster_is_compared_with_non_members_once_across_bands(
    spark, monkeypatch
):
    tile_row_counts = []
    original_links = minhash._links

    def links_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(minhash, "_links", links_spy)
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 16)
    base = generate_words(9, 100)
    config = MinHashConfig(shingle_words=2)
    texts = [text(base, [f"own{i}"]) for i in range(120)]
    texts += [text(base, generate_words(seed, 30)) for seed in range(20, 24)] + [
        text(base, ["own119"], generate_words(30, 25))
    ]
    expected = brute_force_near_duplicates(texts, config)
    assert [label for _, label, _ in expected[-5:]] == [120, 121, 122, 123, 0]
    assert groups(spark, texts, config) == expected
    assert tile_row_counts[1] < 3 * len(texts)


def test_splitting_large_bucket_by_rare_shingles_preserves_edges(spark):
    # With one band of one hash, these documents share an LSH bucket whose first member has no near duplicate.
    config = MinHashConfig(
        shingle_words=1,
        threshold=0.995,
        band_hashes=1,
        miss_probability=0.5,
        crowded_members=3,
    )
    shared = generate_words(5, 3000)
    chain_words = generate_words(30, 60)
    distinct_texts = [text(shared, generate_words(seed, 20)) for seed in range(10, 22)]
    chain = [
        text(shared, chain_words[start : start + 20]) for start in (14, 0, 21, 7, 40)
    ]
    texts = [*distinct_texts, text(shared, generate_words(15, 20), ["twin"]), *chain]
    expected = brute_force_near_duplicates(texts, config)
    assert [label for _, label, _ in expected[-6:]] == [5, 13, 13, 13, 13, 17]
    assert groups(spark, texts, config) == expected


def test_deduplication_keeps_first_document_per_group(spark):
    base = generate_words(7, 200)
    texts = [
        text(replaced(base, 9)),
        text(generate_words(8, 50)),
        text(base),
        text(base),
        None,
        None,
    ]
    assert set(
        collect_by_key(drop_near_duplicates(documents(spark, texts)), "doc_id")
    ) == {0, 1, 4, 5}


def test_band_count_bounds_miss_probability_at_threshold():
    config = MinHashConfig()
    assert (1 - config.threshold**config.band_hashes) ** config.bands <= 1e-6
    assert MinHashConfig(threshold=1).bands == 1
    with pytest.raises(ValueError):
        MinHashConfig(threshold=0)
