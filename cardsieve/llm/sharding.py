"""Split a corpus into contiguous shards of roughly equal byte size.

Rows are range-partitioned, and a prefix sum of the partition totals gives each row its global byte
offset without any task reading more than its own partition. Shard boundaries are evenly spaced over
the total size, and each row is assigned to the shard containing its midpoint. No shard differs from
the mean size by more than the size of the largest row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.llm.documents import text_or_empty
from cardsieve.operators.skew import lookup_join
from cardsieve.operators.slices import SLICE_COLUMN, partition_by_range
from cardsieve.sources.scratch import stage

# Fixed overhead per record, in addition to its text.
RECORD_BYTES = 16


def record_size() -> Column:
    """Return a document's size in a shard, in bytes. Null text counts as empty."""
    return F.octet_length(text_or_empty()).cast("long") + RECORD_BYTES


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[Column]
) -> DataFrame:
    """Return each ``row`` as a struct, with its ``size``, ``byte_offset``, ``shard`` and ``slot`` within the shard.

    ``df`` must be materialized and sizes must be positive. Offsets, shards and slots are zero-based. Nulls sort
    first. Tied rows, including duplicates, get consecutive slots. Some shards are empty if there are too few rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sort_key = F.struct(*(column.alias(f"by_{i}") for i, column in enumerate(order_by)))
    keyed = df.select(
        F.struct("*").alias("row"),
        sort_key.alias("key"),
        size.cast("long").alias("size"),
    )
    partitioned = partition_by_range(
        keyed,
        ["key"],
        bytes_before=(F.sum, F.col("size")),
        rows_before=(F.sum, F.lit(1)),
    )

    def sum_preceding(base_col: str, value: Column) -> Column:
        window = (
            Window.partitionBy(SLICE_COLUMN)
            .orderBy("key", "size")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.coalesce(base_col, F.lit(0)) + F.sum(value).over(window) - value

    offset = sum_preceding("bytes_before", F.col("size"))
    rank = sum_preceding("rows_before", F.lit(1))
    ranked = stage(
        partitioned.select(
            "row", "size", offset.alias("byte_offset"), rank.alias("rank")
        ),
        "offsets",
    )
    total_bytes = ranked.agg(F.sum("size")).first()[0] or 1

    # Use decimals because a petabyte times a million shards overflows a long.
    twice_midpoint = (2 * F.col("byte_offset") + F.col("size")).cast("decimal(20,0)")
    sharded = ranked.withColumn(
        "shard",
        F.call_function("div", twice_midpoint * n_shards, F.lit(2 * total_bytes)).cast(
            "int"
        ),
    )
    shard_starts = stage(
        sharded.groupBy("shard").agg(F.min("rank").alias("opening")), "shard-openings"
    )
    slot = (F.col("rank") - F.col("opening")).alias("slot")
    return lookup_join(sharded, shard_starts, "shard", salt="rank").select(
        "row", "size", "byte_offset", "shard", slot
    )


def write_shards(docs: DataFrame, n_shards: int, path: str) -> DataFrame:
    """Write documents in ID order to a new directory, with one ``shard=N`` partition per shard.

    A large shard is written by multiple tasks, and its file names sort in row order. Returns one row
    per shard with its document count, byte size, and first and last document IDs.
    """
    sharded = assign_shards(
        docs, n_shards, record_size(), [F.col("doc_id"), F.xxhash64("text")]
    )
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.select(
        "shard", "slot", F.col("row").alias("document")
    ).write.partitionBy("shard").parquet(path)
    return sharded.groupBy("shard").agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("bytes"),
        F.min("row.doc_id").alias("first_doc_id"),
        F.max("row.doc_id").alias("last_doc_id"),
    )
