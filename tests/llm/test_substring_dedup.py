"""Tests for compact window generation and substring deduplication."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm import substring_dedup
from cardsieve.llm.compact_windows import generate_compact_windows
from cardsieve.llm.probes import choose_probes
from cardsieve.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_repeated_passages,
    drop_repeated_passages,
    find_repeated_passages,
)
from cardsieve.sources.scratch import stage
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

PASSAGE = generate_words(0, 50)


def cartesian_tree(values, left, right, width):
    if right - left + 1 >= width:
        centre = min(range(left, right + 1), key=values.__getitem__)
        yield from cartesian_tree(values, left, centre - 1, width)
        yield left, centre, right
        yield from cartesian_tree(values, centre + 1, right, width)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=40), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width(texts, width):
    hashes = [np.array(values, np.uint64) << 32 for values in texts]
    ((doc_indices, _, *positions),) = generate_compact_windows(
        hashes, np.ones(1, np.uint64), width
    )
    trees = [cartesian_tree(values, 0, len(values) - 1, width) for values in texts]
    assert list(zip(doc_indices, *positions, strict=True)) == [
        (n, *node) for n, tree in enumerate(trees) for node in tree
    ]


def get_verified_covered_words(spark, texts, config):
    """Validate each reported match against the texts and return the matched word positions per document."""
    words = list(map(spaced_words, texts))
    covered = [set() for _ in texts]
    for match in find_repeated_passages(documents(spark, texts), config).collect():
        target_ngrams = set(
            word_ngrams(
                words[match.doc_id][match.start : match.end], config.shingle_words
            )
        )
        source_ngrams = set(
            word_ngrams(
                words[match.source_id][match.source_start : match.source_end],
                config.shingle_words,
            )
        )
        assert (
            match.source_id < match.doc_id
            and match.end - match.start >= config.min_words
        )
        assert (
            match.similarity
            == jaccard(target_ngrams, source_ngrams)
            >= config.threshold
        )
        covered[match.doc_id].update(range(match.start, match.end))
    return covered


def find_exact_duplicate_words(texts, length):
    seen = set()
    for windows in (word_ngrams(spaced_words(doc), length) for doc in texts):
        yield {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(length)
        }
        seen.update(windows)


def test_finds_all_exact_duplicates_in_texts_with_shared_lines(spark, either_plan):
    rng = Random(1)
    lines = [generate_words(seed, 6 + seed) for seed in range(1, 6)]
    texts = [text(*rng.choices(lines, k=rng.randrange(30))) for _ in range(150)] + [
        "la " * 400,
        "LA " * 70,
    ]
    expected = list(find_exact_duplicate_words(texts, 50))
    assert sum(map(bool, expected)) > 20
    assert all(
        actual >= required
        for actual, required in zip(
            get_verified_covered_words(spark, texts, SubstringDedupConfig()),
            expected,
            strict=True,
        )
    )


def test_finds_duplicate_passage_despite_earlier_partial_matches(spark):
    excerpt_docs = [
        text(
            generate_words(100 + start, 60),
            PASSAGE[start : start + 30],
            generate_words(200 + start, 60),
        )
        for start in range(0, 21, 2)
    ]
    texts = [
        *excerpt_docs,
        text(generate_words(2, 70), PASSAGE),
        text(PASSAGE, generate_words(3, 10)),
    ]
    assert get_verified_covered_words(spark, texts, SubstringDedupConfig(votes=6)) == [
        set()
    ] * 12 + [set(range(50))]


def test_finds_full_near_duplicates_and_ignores_overlaps_below_thresholds(spark):
    sources = [generate_words(seed, 120) for seed in range(10, 50)]
    edited = [replaced(words, 40)[:80] + words[81:] for words in sources]
    below_threshold = [sources[0][:49], replaced(sources[1], *range(5, 120, 12))]
    texts = [
        text(generate_words(1000 + n, 9 * n), words, generate_words(2000 + n, 30))
        for n, words in enumerate(sources)
    ]
    texts += [
        text(generate_words(3000 + n, 25), words, generate_words(4000 + n, 25))
        for n, words in enumerate(edited + below_threshold)
    ]
    assert (
        get_verified_covered_words(spark, texts, SubstringDedupConfig())
        == [set()] * 40 + [set(range(25, 144))] * 40 + [set()] * 2
    )


def make_texts_with_excerpts(words, seed):
    return [
        text(
            generate_words(seed + start, 60),
            words[start : start + 30],
            generate_words(seed + start + 1, 60),
        )
        for start in range(0, 61, 10)
    ]


def find_near_duplicate_words(texts, config):
    """Yield the near-duplicate word positions per document, computed by brute force.

    A minimum-length passage matches if it is similar to one in an earlier document with the same first and last shingle.
    """
    seen = defaultdict(list)
    for doc in texts:
        windows = word_ngrams(
            word_ngrams(spaced_words(doc), config.shingle_words), config.width
        )
        yield {
            start + offset
            for start, window in enumerate(windows)
            if any(
                jaccard(set(window), other) >= config.threshold
                for other in seen[window[0], window[-1]]
            )
            for offset in range(config.min_words)
        }
        for window in windows:
            seen[window[0], window[-1]].append(set(window))


def test_finds_near_duplicates_despite_earlier_partial_matches(spark, either_plan):
    sources = [generate_words(seed, 90) for seed in range(10, 40)]
    texts = [
        doc
        for n, words in enumerate(sources)
        for doc in make_texts_with_excerpts(words, 10_000 + 100 * n)
    ]
    texts += [
        text(generate_words(1000 + n, 9 * n), words, generate_words(2000 + n, 30))
        for n, words in enumerate(sources)
    ]
    texts += [
        text(
            generate_words(3000 + n, 25),
            replaced(words, 45),
            generate_words(4000 + n, n),
        )
        for n, words in enumerate(sources)
    ]
    covered = get_verified_covered_words(spark, texts, SubstringDedupConfig())
    expected = list(find_near_duplicate_words(texts, SubstringDedupConfig()))
    assert sum(map(bool, expected)) == 30
    assert (
        sum(
            not actual >= required
            for actual, required in zip(covered, expected, strict=True)
        )
        == 0
    )
    assert covered == [set()] * 240 + [set(range(25, 115))] * 30


def test_finds_source_among_many_partial_matches(spark):
    words = generate_words(7, 90)
    texts = [
        doc
        for n in range(400)
        for doc in make_texts_with_excerpts(words, 10_000 + 100 * n)
    ]
    texts += [text(words), text(replaced(words, 45))]
    assert get_verified_covered_words(spark, texts, SubstringDedupConfig()) == [
        set()
    ] * 2801 + [set(range(90))]


def test_near_duplicates_reuse_fetched_sources(spark, monkeypatch):
    fetch_counts = []
    original_with_texts = substring_dedup.with_texts

    def with_texts_spy(df, *args):
        fetch_counts.append(df.count())
        return original_with_texts(df, *args)

    monkeypatch.setattr(substring_dedup, "with_texts", with_texts_spy)
    rng, base = Random(8), generate_words(8, 150)
    texts = [
        text(replaced(base, *rng.sample(range(150), 5), mark=f"n{n}x"))
        for n in range(200)
    ]
    covered = get_verified_covered_words(spark, texts, SubstringDedupConfig())
    assert all(
        actual >= required
        for actual, required in zip(
            covered, find_exact_duplicate_words(texts, 50), strict=True
        )
    )
    assert sum(map(bool, covered)) > 150
    assert sum(fetch_counts) < 15 * len(texts)

    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 40_000)
    assert get_verified_covered_words(spark, texts, SubstringDedupConfig()) == covered


def test_does_not_materialize_a_row_per_window_or_shingle(spark, monkeypatch):
    row_counts = []

    def stage_spy(df, purpose):
        staged_df = stage(df, purpose)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr("cardsieve.llm.documents.stage", stage_spy)
    texts = [
        text(generate_words(100 + n, 20), generate_words(9, 600)) for n in range(30)
    ]
    assert (
        get_verified_covered_words(spark, texts, SubstringDedupConfig())
        == [set()] + [set(range(20, 620))] * 29
    )
    assert max(row_counts) < 10 * len(texts)


def test_searches_with_many_candidates_are_split_across_more_blocks(spark):
    rows = [(n, n % 2, 4000, [2, 20_000 if n % 2 else 900]) for n in range(2000)]
    searches_df = make_df(
        spark, "doc_id long, family long, room long, n array<long>", rows
    )

    def count_blocks_per_family(candidate_limit):
        blocks_df = (
            substring_dedup._assign_blocks(searches_df, candidate_limit)
            .select("family", "block")
            .distinct()
        )
        return collect_by_key(blocks_df.groupBy("family").count(), "family", "count")

    assert count_blocks_per_family(1024) == {0: 1, 1: 1}
    assert count_blocks_per_family(32_768) == {0: 1, 1: 10}


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(0, 13), st.integers(2, 40), max_size=10),
    st.sets(st.integers(0, 13)),
)
def test_every_possible_source_contains_a_probe(counts, uncovered):
    positions = np.array(sorted(counts), int)
    probes, _ = choose_probes(
        positions,
        np.array([counts[position] for position in positions]),
        np.array(sorted(uncovered), int),
        5,
        0.7,
    )
    non_probe_positions = np.delete(positions, probes).tolist()
    for (first_index, first), (last_index, last) in combinations(
        enumerate(non_probe_positions), 2
    ):
        passage = range(first, last + 1)
        assert (
            len(passage) < 5
            or last_index - first_index + 1 < 0.7 * len(passage)
            or uncovered.isdisjoint(passage)
        )


def test_removal_preserves_first_occurrence_and_surrounding_text(spark):
    long_passage = generate_words(5, 40_000)
    duplicate = "\t".join(PASSAGE).upper()
    texts = [
        f" \n{text(long_passage)}  \r\n {text(PASSAGE)}",
        f" Before,\n{duplicate}\n\nafter. ",
        duplicate,
        text(long_passage, ["end"]),
    ]
    texts += EDGE_CASE_TEXTS
    deduplicated_df = remove_repeated_passages(documents(spark, texts))
    assert in_order(
        deduplicated_df, "document.doc_id", "text", "n_removed_words", "source_ids"
    ) == [
        (texts[0], 0, []),
        (" Before,\nafter. ", 50, [0]),
        ("", 50, [0]),
        ("end", 40_000, [0]),
        *((edge_case, 0, []) for edge_case in EDGE_CASE_TEXTS),
    ]
    remaining = collect_by_key(
        drop_repeated_passages(documents(spark, texts)), "doc_id", "text"
    )
    assert set(remaining) == set(range(len(texts))) - {2} and remaining[3] == "end"
