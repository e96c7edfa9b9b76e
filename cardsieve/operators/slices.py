"""Cumulative aggregations over ordered data that is too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.skew import broadcast_if_small
from cardsieve.session import get_shuffle_partitions
from cardsieve.sources.scratch import stage

SLICE_COLUMN = "_slice"
ROWS_PER_SLICE = 2_000_000

Aggregate = Callable[[Column], Column]


def partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], **carried: tuple[Aggregate, Column]
) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into one slice per task, and add aggregates of the preceding slices.

    Adds the slice ID as ``SLICE_COLUMN``. Each ``carried`` column aggregates a value over all rows of
    the preceding slices and is null in the first. The aggregate must be applicable to its own partial
    results, like ``sum`` or ``max``. A window over each slice can then complete the calculation.

    The number of slices scales with the row count, and slices stay small even if most rows share the
    leading sort columns. Spark samples the range boundaries, so the slices are materialized before
    use. The input is read three times and should be cheap to compute.
    """
    num_slices = max(
        get_shuffle_partitions(df.sparkSession), df.count() // ROWS_PER_SLICE
    )
    slices = stage(
        df.repartitionByRange(num_slices, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        ),
        "slices",
    )
    totals = slices.groupBy(SLICE_COLUMN).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in carried.items())
    )
    # This unpartitioned window processes only one row per slice.
    window = Window.orderBy(SLICE_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    prior_totals = totals.withColumns(
        {
            name: agg_fn(F.col(name)).over(window)
            for name, (agg_fn, _) in carried.items()
        }
    )
    return slices.repartitionById(num_slices, SLICE_COLUMN).join(
        broadcast_if_small(stage(prior_totals, "slice-totals")), SLICE_COLUMN, "left"
    )
