"""Align two short text spans to verify exact or near-duplicate passages. Texts are arrays of shingle hashes."""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

ROUNDING_TOLERANCE = 1e-6
COMPARISON_BATCH_SIZE = 1024


class Match(NamedTuple):
    """A shingle range ``[start, end)`` in a text and the matching range in its source."""

    start: int
    end: int
    source_start: int
    source_end: int
    similarity: float = 1.0


def compute_window_fingerprints(shingles: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint each sliding window of ``width`` shingles. Equal fingerprints indicate the same shingles."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    return prefix_sums[width:] - prefix_sums[:-width]


def _common_prefix_length(mine: np.ndarray, theirs: np.ndarray) -> int:
    """Return the length of the longest common prefix of two arrays."""
    min_length = min(len(mine), len(theirs))
    for start in range(0, min_length, COMPARISON_BATCH_SIZE):
        end = min(start + COMPARISON_BATCH_SIZE, min_length)
        mismatches = mine[start:end] != theirs[start:end]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return start + int(first_mismatch)
    return min_length


def _find_common_runs(
    mine: np.ndarray, theirs: np.ndarray, lookahead: int, at_least: float = 1
) -> list[Match]:
    """Return common runs that cover every value of ``mine`` that also occurs in ``theirs``.

    The result is empty if fewer than ``at_least`` values are shared. For repeated values, an occurrence
    within ``lookahead`` positions after the end of the previous run is preferred.
    """
    if not len(theirs):
        return []
    order = theirs.argsort(kind="stable")
    source_positions = order.take(theirs[order].searchsorted(mine), mode="clip")
    (shared_positions,) = (theirs[source_positions] == mine).nonzero()
    runs, num_covered, source_end = [], 0, 0
    while num_covered < len(shared_positions) >= at_least:
        start = int(shared_positions[num_covered])
        (offsets,) = (
            theirs[source_end : source_end + lookahead] == mine[start]
        ).nonzero()
        source_start = (
            source_end + int(offsets[0])
            if len(offsets)
            else int(source_positions[start])
        )
        length = _common_prefix_length(mine[start:], theirs[source_start:])
        num_covered = num_covered + length
        source_end = source_start + length
        runs.append(Match(start, start + length, source_start, source_end))
    return runs


def _chain_runs(runs: list[Match], max_gap: int) -> Iterator[list[Match]]:
    """Group consecutive runs into chains with gaps of at most ``max_gap`` in both texts."""
    chain = []
    for run in runs:
        if (
            chain
            and max(
                run.start - chain[-1].end, abs(run.source_start - chain[-1].source_end)
            )
            > max_gap
        ):
            yield chain
            chain = []
        chain.append(run)
    yield chain


def _find_exact_matches(
    mine: np.ndarray, theirs: np.ndarray, runs: list[Match], width: int
) -> list[Match]:
    if all(run.end < next_run.start for run, next_run in pairwise(runs)):
        return [run for run in runs if run.end - run.start >= width]
    # Adjacent runs may occur as one contiguous run elsewhere in the source.
    window_runs = _find_common_runs(
        compute_window_fingerprints(mine, width),
        compute_window_fingerprints(theirs, width),
        width,
    )
    return [
        run._replace(end=run.end + width - 1, source_end=run.source_end + width - 1)
        for run in window_runs
    ]


def _jaccard(mine: np.ndarray, theirs: np.ndarray) -> float:
    text_set = set(mine.tolist())
    source_set = set(theirs.tolist())
    intersection_size = len(text_set & source_set)
    return intersection_size / (len(text_set) + len(source_set) - intersection_size)


def _find_near_matches(
    mine: np.ndarray,
    theirs: np.ndarray,
    runs: list[Match],
    width: int,
    threshold: float,
) -> Iterator[Match]:
    """Yield near matches by extending each common run to the farthest run that keeps enough shingles aligned."""
    for chain in _chain_runs(runs, width):
        # With m aligned shingles in spans of length a and b, m / (a + b - m) >= t iff t (a + b) - (1 + t) m <= 0.
        # This cost is additive along the chain, so the farthest end can be found by binary search.
        gains = [
            (1 + threshold) * count
            for count in accumulate((run.end - run.start for run in chain), initial=0)
        ]
        costs = [
            threshold * (run.end + run.source_end) - gains[index]
            for index, run in enumerate(chain, 1)
        ]
        suffix_min = list(accumulate(reversed(costs), min))[::-1]
        next_index = 0
        for index, first in enumerate(chain):
            start_cost = threshold * (first.start + first.source_start) - gains[index]
            end_index = bisect_right(suffix_min, start_cost + ROUNDING_TOLERANCE)
            last = chain[end_index - 1]
            if index < next_index or last.end - first.start < width:
                continue
            text_span = mine[first.start : last.end]
            source_span = theirs[first.source_start : last.source_end]
            if (
                similarity := 1.0 if last is first else _jaccard(text_span, source_span)
            ) >= threshold:
                next_index = end_index
                yield Match(
                    first.start,
                    last.end,
                    first.source_start,
                    last.source_end,
                    similarity,
                )


def align(
    mine: np.ndarray, theirs: np.ndarray, width: int, threshold: float
) -> tuple[list[Match], list[Match]]:
    """Return the matches whose Jaccard similarity is at least ``threshold``, and the exact matches.

    A match spans at least ``width`` shingles and starts and ends with shared shingles, so it excludes
    the surrounding original text. Each list covers every run of ``width`` shingles common to both texts.
    """
    runs = _find_common_runs(mine, theirs, width, at_least=threshold * width)
    near = list(_find_near_matches(mine, theirs, runs, width, threshold))
    exact = _find_exact_matches(mine, theirs, runs, width)
    uncovered = [
        run
        for run in exact
        if not any(match.start <= run.start and run.end <= match.end for match in near)
    ]
    return near + uncovered, exact
