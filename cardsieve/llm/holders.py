"""Find hashes shared across documents, along with their counts and first occurrences.

Documents have hundreds of hashes each. One Spark row per hash would cost far more than the hashing,
so they are shuffled as arrays. Each batch of documents sends one partial aggregate per distinct hash
to that hash's bucket and receives the totals. Even a hash found in every document therefore produces
only one record per batch and needs no salting.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from math import ceil

import numpy as np
from pyspark.sql import DataFrame

from cardsieve.llm.tasks import Rows, chunk_by_size, map_to_columns
from cardsieve.session import get_shuffle_partitions

# Approximate number of hashes per batch, and the target maximum per bucket.
HASHES_AT_A_TIME = 2**18
BUCKETS_PER_TASK = 4

ENTRY = [("hash", "i8"), ("doc_id", "i8"), ("place", "i4")]
# Per-hash aggregate. ``slot`` is its index within the originating batch.
TALLY = np.dtype(
    [
        ("hash", "i8"),
        ("source_id", "i8"),
        ("source_place", "i4"),
        ("n", "i8"),
        ("is_shared", "?"),
        ("slot", "i4"),
    ]
)


def records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from columns. Any column except the first may be a scalar."""
    table = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        table[name] = column
    return table


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the exclusive end of the last run."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def _pack_records(table: np.ndarray) -> bytes:
    """Serialize records as byte planes (all first bytes, all second bytes, etc.), which Spark compresses far better."""
    return table.view(np.uint8).reshape(len(table), table.itemsize).T.copy().tobytes()


def _unpack_records(payloads: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    planes = np.hstack(
        [
            np.frombuffer(payload, np.uint8).reshape(dtype.itemsize, -1)
            for payload in payloads
        ]
    )
    return planes.T.ravel().view(dtype)


def _merge_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate counts by hash. Return the merged records and each input record's index into them."""
    order = counts["hash"].argsort()
    counts = counts.take(order)
    bounds = find_run_boundaries(counts["hash"])
    starts = bounds[:-1]
    group_ids = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
    first_ids = np.minimum.reduceat(counts["source_id"], starts)
    is_later_doc = counts["source_id"] != first_ids[group_ids]
    first_positions = np.minimum.reduceat(
        np.where(is_later_doc, np.iinfo(np.int32).max, counts["source_place"]), starts
    )
    is_shared = np.logical_or.reduceat(is_later_doc | counts["is_shared"], starts)
    indices = np.empty_like(group_ids)
    indices[order] = group_ids
    totals = np.add.reduceat(counts["n"], starts)
    return (
        records(
            TALLY,
            counts["hash"][starts],
            first_ids,
            first_positions,
            totals,
            is_shared,
            group_ids[starts],
        ),
        indices,
    )


def _partition_counts(
    counts: np.ndarray, targets: np.ndarray, sender: int
) -> list[Sequence]:
    """Partition and serialize counts into one row per target, returned in columnar form."""
    order = targets.argsort(kind="stable")
    counts, bounds = counts.take(order), find_run_boundaries(targets[order])
    payloads = [
        _pack_records(counts[start:end]) for start, end in pairwise(bounds.tolist())
    ]
    return [
        targets[order[bounds[:-1]]],
        [sender] * len(payloads),
        payloads,
        [b""] * len(payloads),
    ]


def _map_by_target(
    rows: DataFrame, func: Callable[..., Iterable[Sequence]], schema: str
) -> DataFrame:
    """Group rows by ``target`` and apply ``func(senders, packed_counts, packed_entries)`` to each group's columns."""

    def map_groups(partition: Rows) -> Iterator[Sequence]:
        for _, group in groupby(partition, lambda row: row[0]):
            yield from func(*list(zip(*group, strict=True))[1:])

    return map_to_columns(
        rows.repartition("target").sortWithinPartitions("target"), map_groups, schema
    )


def map_shared_hashes(
    docs: DataFrame,
    extract_entries: Callable[[Rows], Iterable[np.ndarray]],
    dtype: np.dtype,
    expected_entries: float,
    func: Callable[[np.ndarray, np.ndarray], Iterable[Sequence]],
    schema: str,
    with_hashes: bool = True,
) -> DataFrame:
    """Apply ``func(entries, totals)``, which yields columns, to entries whose hash occurs in multiple documents.

    ``extract_entries`` converts rows with unique IDs into arrays whose ``dtype`` starts with the
    ``ENTRY`` fields, producing about ``expected_entries`` in total. A document's entries must be in a
    single array and are passed to a single call. Each is paired with the corpus-wide ``TALLY`` for its
    hash: the count ``n`` and the document ID and position of the first occurrence.
    If ``with_hashes`` is false, hashes are not shuffled back and the ``hash`` field is 0.
    """
    num_buckets = max(
        ceil(expected_entries / HASHES_AT_A_TIME),
        BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession),
    )

    def aggregate_batches(rows: Rows) -> Iterator[Sequence]:
        for arrays in chunk_by_size(
            filter(len, extract_entries(rows)), len, HASHES_AT_A_TIME
        ):
            entries = np.concatenate([array.view(np.uint8) for array in arrays]).view(
                dtype
            )
            batch_id = int(entries["doc_id"][0])
            partial_counts, slots = _merge_counts(
                records(
                    TALLY,
                    entries["hash"],
                    entries["doc_id"],
                    entries["place"],
                    1,
                    False,
                    0,
                )
            )
            # Range-partition by hash so each bucket gets consecutive slots, which compress well.
            yield _partition_counts(
                partial_counts,
                partial_counts["hash"] // (2**64 // num_buckets),
                batch_id,
            )
            entries["hash"] = slots
            yield [[batch_id], [batch_id], [b""], [_pack_records(entries)]]

    def reduce_bucket(
        senders: Sequence[int],
        packed_counts: Sequence[bytes],
        packed_entries: Sequence[bytes],
    ) -> Iterator[Sequence]:
        partial_counts = _unpack_records(packed_counts, TALLY)
        totals, indices = _merge_counts(partial_counts)
        (shared,) = totals["is_shared"][indices].nonzero()
        if len(shared):
            shared_totals = totals.take(indices[shared])
            shared_totals["slot"] = partial_counts["slot"][shared]
            if not with_hashes:
                shared_totals["hash"] = 0
            yield _partition_counts(
                shared_totals,
                np.repeat(
                    senders,
                    [len(payload) // TALLY.itemsize for payload in packed_counts],
                )[shared],
                0,
            )
        yield from (
            [[batch_id], [0], [b""], [payload]]
            for batch_id, payload in zip(senders, packed_entries, strict=True)
            if payload
        )

    def apply_to_batch(
        _: Sequence[int],
        packed_totals: Sequence[bytes],
        packed_entries: Sequence[bytes],
    ) -> Iterator[Sequence]:
        totals = _unpack_records(packed_totals, TALLY)
        entries = _unpack_records(packed_entries, dtype)
        index_by_slot = np.full(len(entries), -1)
        index_by_slot[totals["slot"]] = np.arange(len(totals))
        indices = index_by_slot[entries["hash"]]
        if len(totals):
            entries = entries.compress(indices >= 0)
            totals = totals.take(indices[indices >= 0])
            entries["hash"] = totals["hash"]
            yield from func(entries, totals)

    message_schema = "target long, sender long, tallies binary, entries binary"
    # Sort so that batches are deterministic across task retries.
    messages = map_to_columns(
        docs.sortWithinPartitions("doc_id"), aggregate_batches, message_schema
    )
    return _map_by_target(
        _map_by_target(messages, reduce_bucket, message_schema), apply_to_batch, schema
    )
