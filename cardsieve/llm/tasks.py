"""Helpers for streaming each partition's rows through a Python generator in small Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterator[tuple]

ROW_BATCH_SIZE = 256
TEXT_BATCH_BYTES = 256 * 1024
ROW_BYTES = 200


def _convert_arrow_column(column: pa.Array, as_arrays: bool) -> Sequence:
    return column.to_numpy(zero_copy_only=False) if as_arrays else column.to_pylist()


def _iter_rows(batches: Iterable[pa.RecordBatch], arrays: Sequence[str]) -> Rows:
    for batch in batches:
        as_arrays = [name in arrays for name in batch.schema.names]
        for start in range(0, batch.num_rows, ROW_BATCH_SIZE):
            yield from zip(
                *map(
                    _convert_arrow_column,
                    batch.slice(start, ROW_BATCH_SIZE).columns,
                    as_arrays,
                ),
                strict=True
            )


def map_to_columns(
    df: DataFrame,
    func: Callable[[Rows], Iterable[Sequence]],
    schema: str,
    arrays: Sequence[str] = (),
) -> DataFrame:
    """Apply a function that takes a partition's rows as tuples and yields batches as one list or array per column.

    Numeric list columns named in ``arrays`` are passed as NumPy arrays, which is much faster for long lists.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(_iter_rows(batches, arrays)):
            arrow_columns = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrow_columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Rows], Iterable[tuple]],
    schema: str,
    arrays: Sequence[str] = (),
) -> DataFrame:
    """Apply a function that takes a partition's rows as tuples and yields tuples."""

    def apply_and_batch(rows: Rows) -> Iterator[list]:
        return (
            list(zip(*batch, strict=True))
            for batch in batched(func(rows), ROW_BATCH_SIZE)
        )

    return map_to_columns(df, apply_and_batch, schema, arrays)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func(*key, rows)`` to each group. Rows are streamed sorted by ``order_by``, without the key columns."""
    n_keys = len(keys)
    value_cols = [name for name in df.columns if name not in keys]

    def apply_to_groups(rows: Rows) -> Rows:
        for key, group_rows in groupby(rows, lambda row: row[:n_keys]):
            yield from func(*key, (row[n_keys:] for row in group_rows))

    partitioned = (
        df.select(*keys, *value_cols)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
    )
    return map_rows(partitioned, apply_to_groups, schema)


def chunk_by_size(
    rows: Iterable[tuple], size_func: Callable[[tuple], int], target_size: int
) -> Iterator[list[tuple]]:
    """Group consecutive rows into chunks, ending each as soon as its total size reaches or exceeds ``target_size``."""
    chunk, chunk_size = [], 0
    for row in rows:
        chunk.append(row)
        chunk_size += size_func(row)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def chunk_text_rows(
    rows: Iterable[tuple], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[tuple[tuple, ...]]:
    """Group rows ending in a text into columnar chunks of about ``target_bytes``. The default fits in CPU cache."""
    chunks = chunk_by_size(rows, lambda row: len(row[-1]) + ROW_BYTES, target_bytes)
    return (tuple(zip(*chunk, strict=True)) for chunk in chunks)
