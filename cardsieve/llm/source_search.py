"""Check candidate sources against a text's remaining spans and align only those that could remove more words.

Near-duplicates all contain each other's probes, but few remove anything beyond what the first ones did.
The positions of the text's shingles in a source are enough to prune it, and this check is vectorized
over a batch of sources.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

from cardsieve.llm.alignment import ROUNDING_TOLERANCE, align
from cardsieve.llm.probes import (
    SetBound,
    choose_probes,
    find_dense_spans,
    build_coverage_mask,
    suffix_min,
    find_uncut_shingles,
)

# Upper bound on words per text, given Spark's 2 GB string limit.
MOST_WORDS = 2**30
# Target number of cells in each batch's source-by-shingle matrix.
CELLS_AT_A_TIME = 2**19


class SourceCandidate(NamedTuple):
    """An earlier document's ``shingles``, starting at offset ``since``. ``lot`` is its sampling key, from 0 to 1."""

    doc_id: int
    lot: float
    since: int
    shingles: np.ndarray


def _find_in_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_array``, and their indices in that array."""
    insertion_points = sorted_array.searchsorted(values)
    (found,) = (insertion_points < len(sorted_array)).nonzero()
    found = found[sorted_array[insertion_points[found]] == values[found]]
    return found, insertion_points[found]


def _add_repeated_positions(
    seen: np.ndarray, shingles: np.ndarray, width: int
) -> np.ndarray:
    """Add uncounted positions that lie within spans of ``seen`` positions and repeat a seen shingle."""
    positions = np.flatnonzero(
        build_coverage_mask(find_dense_spans(seen[0], width, 1), len(shingles))
    )
    sorted_seen = seen[:, shingles[seen[0]].argsort()]
    found, seen_indices = _find_in_sorted(shingles[positions], shingles[sorted_seen[0]])
    return np.vstack([positions[found], sorted_seen[1:, seen_indices]])


class Holdings:
    """Index of the ``first`` and ``last`` position of each of the sorted ``shingles``, with one row per source."""

    def __init__(self, sources: Sequence[SourceCandidate], shingles: np.ndarray):
        self.sources, self.shingles = sources, shingles
        self.ids = np.array([src.doc_id for src in sources])
        self.lots = np.array([src.lot for src in sources])
        self.first = np.full((len(sources), len(shingles)), MOST_WORDS)
        self.last = -self.first
        for first, last, source in zip(self.first, self.last, sources, strict=True):
            positions, columns = _find_in_sorted(source.shingles, shingles)
            np.minimum.at(first, columns, positions)
            np.maximum.at(last, columns, positions)
        self.holds = self.last >= 0

    @classmethod
    def in_batches(
        cls, sources: Sequence[SourceCandidate], wanted: np.ndarray, max_positions: int
    ) -> Iterator["Holdings"]:
        """Yield size-bounded indexes of the sorted ``wanted`` shingles, for up to ``max_positions`` lookups per text."""
        shingles = wanted[
            np.unique(
                _find_in_sorted(
                    np.concatenate([src.shingles for src in sources]), wanted
                )[1]
            )
        ]
        batch_size = max(CELLS_AT_A_TIME // max(len(shingles), max_positions), 1)
        return (cls(batch, shingles) for batch in batched(sources, batch_size))


class SourceSearch:
    """Search state for one text: its ``probes`` and the positions (``places``) that duplicates may still cover.

    ``seen`` contains the sorted positions of shingles found in earlier texts, their counts, and the ID
    of the first document containing each. Each probe keeps its count and first document ID. ``before``
    and ``after`` bound how many words a source passage can extend on either side of a probe.
    """

    def __init__(
        self,
        shingles: np.ndarray,
        seen: np.ndarray,
        cut: list,
        overlap: int,
        width: int,
        threshold: float,
    ):
        self.shingles = shingles
        self._overhang = overlap
        self._width = width
        self._threshold = threshold
        self._is_cut = build_coverage_mask(cut, len(shingles) + overlap)
        self._bound = SetBound.of(shingles, width, threshold)
        self._uncut = find_uncut_shingles(self._is_cut, overlap)
        seen = _add_repeated_positions(seen, shingles, width) if self._bound else seen
        selected, self._spans = choose_probes(
            *seen[:2], self._uncut, width, threshold, self._bound
        )
        probe_positions, self.counts, self._first_holders = seen[:, selected]
        self.probes, self.places = shingles[probe_positions], np.flatnonzero(
            build_coverage_mask(self._spans, len(shingles))
        )

        spans = np.array(self._spans, int).reshape(-1, 2)
        starts, ends = spans[spans[:, 0].searchsorted(probe_positions, "right") - 1].T
        # A source passage may be longer than its duplicate, by as much as the threshold allows.
        padding = (
            np.ceil((ends - starts) * (1 / threshold - 1)).astype(int)
            if threshold
            else MOST_WORDS
        )
        self.before = probe_positions - starts + padding
        self.after = ends - probe_positions + padding + overlap

    def repeats(
        self, doc_id: int, index: Holdings, sample_size: int
    ) -> Iterator[tuple]:
        """Mark and yield spans duplicated from earlier sources, sampling about ``sample_size`` sources per probe."""
        (rows,) = (index.ids < doc_id).nonzero()
        found, columns = _find_in_sorted(self.probes, index.shingles)
        if not (len(rows) and len(found)):
            return
        is_candidate = index.holds.take(columns, axis=1)
        if self.counts.max() > sample_size:
            is_first = index.ids[:, None] == self._first_holders[found]
            is_candidate &= is_first | (
                index.lots[:, None] * self.counts[found] < sample_size
            )
        rows = self._promising(index, rows[is_candidate.any(axis=1)[rows]])
        while len(rows):
            row, rows = rows[0], rows[1:]
            source, probes, probe_columns = (
                index.sources[row],
                found[is_candidate[row]],
                columns[is_candidate[row]],
            )
            excerpt_start = max(
                int((index.first[row, probe_columns] - self.before[probes]).min()), 0
            )
            excerpt_end = (
                int((index.last[row, probe_columns] + self.after[probes]).max())
                - self._overhang
            )
            if matches := list(
                self._cut_by(
                    source.shingles[excerpt_start:excerpt_end],
                    source.since + excerpt_start,
                )
            ):
                yield from (
                    (doc_id, start, end, source.doc_id, *rest)
                    for start, end, *rest in matches
                )
                self._uncut = find_uncut_shingles(self._is_cut, self._overhang)
                rows = self._promising(index, rows)

    def _promising(self, index: Holdings, rows: np.ndarray) -> np.ndarray:
        """Keep rows whose source could match a passage containing a word not yet removed, with no false negatives."""
        found, columns = _find_in_sorted(self.shingles[self.places], index.shingles)
        positions = self.places[found]
        threshold = self._threshold
        next_uncut = np.append(self._uncut, MOST_WORDS)[
            self._uncut.searchsorted(positions)
        ]
        earliest_ends = positions.searchsorted(
            np.maximum(positions + self._width - 1, next_uncut)
        )
        earliest_ends = earliest_ends[earliest_ends < len(positions)]
        if not (len(rows) and len(earliest_ends)):
            return rows[:0]

        def can_match(start_costs: np.ndarray, end_costs: np.ndarray) -> np.ndarray:
            return (
                suffix_min(end_costs).take(earliest_ends, axis=1)
                <= start_costs[:, : len(earliest_ends)]
            ).any(axis=1)

        # The cumulative cost used by ``align``, assuming the shortest source span that its positions allow.
        has_shingle = index.holds.take(columns, axis=1)[rows]
        costs = threshold * positions - (1 + threshold) * has_shingle.cumsum(
            axis=1, dtype=np.int32
        )
        start_costs = (
            costs
            + threshold * index.last.take(columns, axis=1)[rows]
            + (1 - threshold + ROUNDING_TOLERANCE)
        )
        can_align = can_match(
            start_costs, costs + threshold * index.first.take(columns, axis=1)[rows]
        )
        rows = rows[can_align]
        return (
            rows[can_match(*self._bound.debts(positions, has_shingle[can_align]))]
            if self._bound
            else rows
        )

    def _cut_by(self, excerpt: np.ndarray, source_offset: int) -> Iterator[tuple]:
        overlap = self._overhang
        width = self._width
        threshold = self._threshold
        for span_start, span_end in self._spans:
            span_shingles = self.shingles[span_start:span_end]
            is_cut = self._is_cut[span_start : span_end + overlap]
            if is_cut.all():
                continue
            for first, last in find_dense_spans(
                _find_in_sorted(excerpt, np.sort(span_shingles))[0],
                width,
                threshold * width,
            ):
                matches, _ = align(span_shingles, excerpt[first:last], width, threshold)
                for start, end, source_start, source_end, similarity in matches:
                    if not is_cut[start : end + overlap].all():
                        is_cut[start : end + overlap] = True
                        source_span = (
                            source_offset + first + source_start,
                            source_offset + first + source_end + overlap,
                        )
                        yield span_start + start, span_start + end + overlap, *source_span, similarity
