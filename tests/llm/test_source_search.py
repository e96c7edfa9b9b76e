"""Tests that source search only prunes candidates whose alignment would remove no text. All texts are synthetic."""

from random import Random

import numpy as np
import pytest

from cardsieve.llm import source_search
from cardsieve.llm.shingles import shingle_texts
from cardsieve.llm.source_search import Holdings, SourceSearch, SourceCandidate
from tests.llm.support import generate_words, replaced, text


def run_source_search(words, earlier_docs):
    """Search earlier documents for passages repeated in ``words``. Return the search object and its matches."""
    target_shingles, *source_shingles = shingle_texts(
        [text(doc).encode() for doc in (words, *earlier_docs)], 5
    )
    positions = np.flatnonzero(
        np.isin(target_shingles, np.concatenate(source_shingles))
    )
    search = SourceSearch(
        target_shingles,
        np.array(
            [
                positions,
                np.full_like(positions, len(source_shingles)),
                np.zeros_like(positions),
            ]
        ),
        [],
        4,
        46,
        0.8,
    )
    sources = [
        SourceCandidate(source_id, 0.5, 0, shingles)
        for source_id, shingles in enumerate(source_shingles)
    ]
    batches = Holdings.in_batches(
        sources, np.unique(target_shingles), len(target_shingles)
    )
    return search, [
        match
        for batch in batches
        for match in search.repeats(len(source_shingles), batch, len(source_shingles))
    ]


def apply_random_edits(rng, words):
    words = list(words)
    for _ in range(5):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = generate_words(
            rng.random(), rng.randrange(3)
        )
    return words


@pytest.mark.parametrize("seed", range(20))
def test_pruned_search_matches_exhaustive_alignment(monkeypatch, seed):
    rng = Random(seed)
    lines = [
        generate_words(1, 70),
        generate_words(2, 30),
        generate_words(3, 9),
        ["la"] * 25,
        ["to", "fro"] * 10,
    ]
    base = (
        text(*rng.choices(lines, k=7)).split()
        if seed % 2
        else generate_words(seed, 200)
    )
    words, *earlier_docs = (apply_random_edits(rng, base) for _ in range(60))
    _, matches_with_pruning = run_source_search(words, earlier_docs)
    monkeypatch.setattr(SourceSearch, "_promising", lambda _, holdings, rows: rows)
    assert (
        matches_with_pruning
        and matches_with_pruning == run_source_search(words, earlier_docs)[1]
    )


def test_pruning_skips_alignment_for_most_near_duplicates(monkeypatch):
    calls, original_align = [], source_search.align
    monkeypatch.setattr(
        source_search, "align", lambda *args: calls.append(1) or original_align(*args)
    )
    rng, base = Random(1), generate_words(1, 300)
    words, *earlier_docs = (
        replaced(base, *rng.sample(range(300), 9), mark=f"n{n}x") for n in range(1001)
    )
    assert run_source_search(words, earlier_docs)[1]
    assert len(calls) < 50


def test_repeated_word_runs_yield_no_probes_unless_adjacent_in_a_source():
    search, matches = run_source_search(
        ["la"] * 35 + ["di"] * 35, [["la"] * 35 + ["da"] * 35 + ["di"] * 35]
    )
    assert (len(search.probes), matches) == (0, [])
