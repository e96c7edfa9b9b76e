"""Compact windows: represent the min-hashes of all long passages of a text in a few rows.

Hash the shingles of a text and build their Cartesian tree, whose root is the smallest hash and whose
subtrees are built from the text to its left and right. A node at ``centre`` whose subtree spans
``left`` to ``right`` is then the min-hash of every passage within that span that contains ``centre``.
Passages of at least w shingles need only the nodes spanning at least w: about 2n/w nodes for n shingles.

See Peng, Wang and Deng, "Near-duplicate sequence search at scale for large language model
memorization evaluation", 2023.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from cardsieve.llm.holders import ENTRY, find_run_boundaries, records
from cardsieve.llm.shingles import generate_hash_coefficients, shingle_texts
from cardsieve.llm.tasks import Rows, chunk_text_rows

# A shingle's rank packs its hash into the high 32 bits and its position into the low 32, so ties pick the leftmost.
POSITION_MASK = np.uint64(2**32 - 1)
# Set in the rank of every shingle, and unset for the sentinels that separate texts.
SHINGLE_BIT = np.uint64(2**63)

WINDOW_DTYPE = np.dtype([*ENTRY, ("since", "i4"), ("until", "i4")])


def _find_wide_nodes(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the nodes whose subtree spans at least ``width``, i.e. the sliding-window minima for that width."""
    minima, span = ranks, 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima[np.append(True, minima[1:] != minima[:-1])]


def _find_left_ancestors(nodes: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
    """Find the nearest smaller node to the left of each of ``query_indices``, using binary lifting."""
    minima = [nodes]
    while (step := 2 ** (len(minima) - 1)) < len(nodes):
        minima.append(
            np.concatenate(
                [minima[-1][:step], np.minimum(minima[-1][step:], minima[-1][:-step])]
            )
        )
    cursors = query_indices - 1
    query_ranks = nodes[query_indices]
    for level in reversed(range(len(minima))):
        cursors -= (minima[level][cursors] > query_ranks) * 2**level
    return nodes[cursors]


def generate_compact_windows(
    texts: Sequence[np.ndarray], multipliers: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each odd hash multiplier, yield the Cartesian tree nodes that span at least ``width`` shingles.

    Yields arrays of the text index, the min-hash, and the inclusive left, centre and right positions.
    All trees are built at once, as subtrees separated by sentinels that rank below every shingle.
    Running time is independent of tree depth, which is large for repetitive text.
    """
    sentinel = np.zeros(1, np.uint64)
    shingles = np.concatenate(
        [part for text in texts for part in (sentinel, text)] + [sentinel.repeat(width)]
    )
    sentinel_positions = np.cumsum([0, *(len(text) + 1 for text in texts)])
    tagged_positions = np.arange(len(shingles), dtype=np.uint64) | SHINGLE_BIT
    for multiplier in multipliers:
        hashes = shingles * multiplier
        ranks = hashes & ~POSITION_MASK | tagged_positions
        ranks[sentinel_positions] = sentinel_positions
        nodes = _find_wide_nodes(ranks, width)
        indices = np.flatnonzero(nodes >= SHINGLE_BIT)
        bounds = (
            _find_left_ancestors(nodes, indices),
            nodes[indices],
            _find_left_ancestors(nodes[::-1], len(nodes) - 1 - indices),
        )
        left_bound, centre, right_bound = (
            (bound & POSITION_MASK).astype(np.int64) for bound in bounds
        )
        text_index = np.searchsorted(sentinel_positions, centre) - 1
        start = sentinel_positions[text_index] + 1
        yield text_index, hashes[
            centre
        ], left_bound + 1 - start, centre - start, right_bound - 1 - start


def compact_windows(
    rows: Rows, shingle_words: int, width: int, hashes: int
) -> Iterator[np.ndarray]:
    """Yield ``WINDOW_DTYPE`` arrays of the windows spanning at least ``width`` shingles in (id, text) rows.

    Uses ``hashes`` hash functions, each with its own ``hash`` values. ``place`` is the centre, and the
    window's shortest passages start in ``[since, until)``. Positions are zero-based shingle offsets,
    which are also word offsets.
    """
    multipliers = generate_hash_coefficients(hashes, seed=3) | np.uint64(1)
    for doc_ids, texts in chunk_text_rows(rows):
        windows = generate_compact_windows(
            shingle_texts(texts, shingle_words), multipliers, width
        )
        text_index, min_hash, left, centre, right = map(
            np.concatenate, zip(*windows, strict=True)
        )
        start_range = (
            np.maximum(left, centre - width + 1),
            np.minimum(centre, right - width + 1) + 1,
        )
        yield records(
            WINDOW_DTYPE,
            min_hash.view(np.int64),
            np.array(doc_ids, np.int64)[text_index],
            centre,
            *start_range,
        )


def overlaps(
    windows: np.ndarray,
    keys: Sequence[np.ndarray],
    min_depth: int,
    is_marked: np.ndarray | None = None,
) -> list[np.ndarray]:
    """Return the keys, starts and ends of intervals where at least ``min_depth`` windows with the same keys overlap.

    If ``is_marked`` is given, at least one of the overlapping windows must be marked. Uses a single
    sweep-line pass over the window endpoints.
    """
    key_order = np.lexsort(keys[::-1])
    bounds = find_run_boundaries(*(key[key_order] for key in keys))
    group_bits = bounds[:-1].repeat(np.diff(bounds)) << 32
    endpoints = np.concatenate(
        [
            group_bits | windows["since"][key_order],
            group_bits | windows["until"][key_order],
        ]
    )
    order = endpoints.argsort()
    deltas = np.where(order < len(windows), 1, -1)
    endpoints = endpoints[order]
    in_overlap = deltas.cumsum() >= min_depth
    if is_marked is not None:
        in_overlap &= (deltas * np.tile(is_marked[key_order], 2)[order]).cumsum() > 0
    last_events = find_run_boundaries(endpoints)[1:] - 1
    groups, positions = np.divmod(
        endpoints[last_events][np.diff(in_overlap[last_events], prepend=False)], 2**32
    )
    return [
        *(key[key_order[groups[::2]]] for key in keys),
        positions[::2],
        positions[1::2],
    ]
