"""Select probe shingles that retrieve every source of a repeated passage not yet removed.

A repeated passage starts and ends with shingles from its source, and the fraction of its shingles
found in the source meets the threshold. The rarest shingles are selected as *probes* until the rest
cannot form such a passage, so every source contains at least one probe. A boilerplate line within
original text is never a probe. Neither is a run of one repeated word, since similarity counts
distinct shingles.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cardsieve.llm.alignment import ROUNDING_TOLERANCE


def build_coverage_mask(spans: Iterable[Sequence[int]], length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by any ``[start, end)`` span."""
    is_covered = np.zeros(length, bool)
    for start, end in spans:
        is_covered[start:end] = True
    return is_covered


def find_dense_spans(
    positions: np.ndarray, max_gap: int, min_count: float
) -> Iterator[tuple[int, int]]:
    """Yield spans containing at least ``min_count`` of the sorted positions, with no gap larger than ``max_gap``."""
    for cluster in np.split(
        positions, np.flatnonzero(np.diff(positions) > max_gap + 1) + 1
    ):
        if len(cluster) >= max(min_count - ROUNDING_TOLERANCE, 1):
            yield int(cluster[0]), int(cluster[-1]) + 1


def find_uncut_shingles(is_removed: np.ndarray, trailing_words: int) -> np.ndarray:
    """Return the positions of shingles with at least one retained word. Shingles span ``trailing_words + 1`` words."""
    return np.flatnonzero(
        np.convolve(~is_removed, np.ones(trailing_words + 1), "valid")
    )


def suffix_min(values: np.ndarray) -> np.ndarray:
    """Return the reverse cumulative minimum along the last axis."""
    return np.minimum.accumulate(values[..., ::-1], axis=-1)[..., ::-1]


class SetBound(NamedTuple):
    """Bound on a passage's distinct-shingle overlap with a source, as a cumulative deficit against the threshold.

    The source lacks at least one distinct shingle per unmatched position that is a shingle's first
    occurrence. It shares at most one per matched position that does not repeat a nearby earlier
    shingle, plus one per such local repeat whose previous occurrence is before the passage start.
    """

    owed: np.ndarray
    worth: np.ndarray
    grace: np.ndarray

    @classmethod
    def of(
        cls, shingles: np.ndarray, max_distance: int, threshold: float
    ) -> "SetBound | None":
        """Build the bound, or return None if no shingle repeats. Repeats within ``max_distance`` count as local."""
        order = shingles.argsort(kind="stable")
        is_duplicate = shingles[order[1:]] == shingles[order[:-1]]
        if not is_duplicate.any():
            return None
        prev_positions = order[:-1][is_duplicate]
        repeat_positions = order[1:][is_duplicate]
        is_local = repeat_positions - prev_positions <= max_distance
        position_arrays = (
            repeat_positions,
            prev_positions[is_local],
            repeat_positions[is_local],
        )
        repeats, local_origins, local_repeats = (
            np.bincount(positions, minlength=len(shingles))
            for positions in position_arrays
        )
        cost = threshold * (1 - repeats)
        gain = (1 - threshold) * (1 - local_repeats)
        spanning_repeats = (
            np.cumsum(local_origins - local_repeats) - local_origins + local_repeats
        )
        return cls(
            threshold * np.cumsum(1 - repeats),
            cost + gain,
            gain + (1 - threshold) * spanning_repeats,
        )

    def debts(
        self, positions: np.ndarray, is_shared: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end deficits at the sorted positions. A repeated passage requires end <= start."""
        end_deficit = self.owed[positions] - np.cumsum(
            is_shared * self.worth[positions], axis=-1
        )
        start_deficit = (
            end_deficit + self.grace[positions] + ROUNDING_TOLERANCE * len(positions)
        )
        return np.where(is_shared, start_deficit, -np.inf), np.where(
            is_shared, end_deficit, np.inf
        )


def in_possible_repeat(
    positions: np.ndarray,
    retained: np.ndarray,
    width: int,
    threshold: float,
    bound: SetBound | None = None,
) -> np.ndarray:
    """Flag the ``positions`` that would be in a repeat containing a retained shingle if one source matched them all."""
    # A passage is dense enough if its end score is at least its start score. Wide gaps get a prohibitive penalty.
    wide_gaps = np.cumsum(np.diff(positions, prepend=positions[:1]) > width + 1)
    scores = (
        np.arange(len(positions)) - threshold * positions - wide_gaps * len(positions)
    )
    max_end_idx = suffix_min(-scores).searchsorted(
        1 - threshold - scores + ROUNDING_TOLERANCE, "right"
    )
    if bound:
        start_deficit, end_deficit = bound.debts(positions)
        max_end_idx = np.minimum(
            max_end_idx, suffix_min(end_deficit).searchsorted(start_deficit, "right")
        )
    ends = positions[max_end_idx - 1] + 1
    is_start = (ends - positions >= width) & (
        retained.searchsorted(ends) > retained.searchsorted(positions)
    )
    return positions < np.maximum.accumulate(ends * is_start)


def choose_probes(
    positions: np.ndarray,
    counts: np.ndarray,
    retained: np.ndarray,
    width: int,
    threshold: float,
    bound: SetBound | None = None,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Return the probe indices and the spans that may still contain a repeated passage.

    ``positions`` are the sorted positions of shingles found in earlier texts, and ``counts`` their total frequencies.
    ``retained`` are the sorted positions of shingles with a word not covered by any known repeat.
    ``bound`` reduces the number of probes where the text repeats itself.
    """
    is_probe = np.zeros(len(positions), bool)
    (candidates,) = in_possible_repeat(positions, retained, width, threshold).nonzero()
    spans = list(find_dense_spans(positions[candidates], width, 1))
    while len(
        candidates := candidates[
            in_possible_repeat(positions[candidates], retained, width, threshold, bound)
        ]
    ):
        is_probe[candidates] = counts[candidates] < 2 * counts[candidates].min()
        candidates = candidates[~is_probe[candidates]]
    return np.flatnonzero(is_probe), spans
