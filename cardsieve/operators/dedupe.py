"""Deduplicate rows by transaction id, keeping the first delivery.

Large tables are shuffled by id once. For smaller tables, whose duplicate ids are expected to fit in a
broadcast, the ids are found from two narrow columns and the wide rows are filtered without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.skew import (
    broadcast_if_small,
    first_per_key,
    fits_broadcast,
    exceeds_broadcast_limit,
    sort_prefix,
)
from cardsieve.sources.scratch import stage

DELIVERY_COLUMNS = ("row_id", "dt")
# Estimated size of the duplicate id list as a fraction of raw file bytes, assuming 2% of rows are duplicates.
DUPLICATE_FRACTION = 0.1


def _find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return each duplicated transaction id as ``repeated_id``, with its ``first_row_id``."""
    id_counts = raw.groupBy(F.col("transaction_id").alias("repeated_id")).agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("copies")
    )
    return stage(id_counts.filter(F.col("copies") > 1).drop("copies"), "repeated-ids")


def _is_duplicate() -> Column:
    return F.col("transaction_id").eqNullSafe(F.col("repeated_id"))


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Keep the row with the smallest ``row_id`` per transaction. The result can be reused without another shuffle."""
    if exceeds_broadcast_limit(raw, DUPLICATE_FRACTION):
        return stage(
            first_per_key(raw, ["transaction_id"], ["row_id"]), "first-deliveries"
        )
    duplicate_ids = _find_duplicate_ids(raw)
    is_redelivery = _is_duplicate() & (F.col("row_id") > F.col("first_row_id"))
    if fits_broadcast(duplicate_ids):
        return raw.join(F.broadcast(duplicate_ids), is_redelivery, "left_anti")
    return stage(
        raw.join(duplicate_ids, is_redelivery, "left_anti"), "first-deliveries"
    )


def deduplicate_with_copy_stats(raw: DataFrame) -> DataFrame:
    """Keep each first delivery, adding the delivery count (``copies``) and a conflict flag (``copies_differ``)."""
    if exceeds_broadcast_limit(raw, DUPLICATE_FRACTION):
        return _compare_duplicates(raw)
    duplicate_ids = broadcast_if_small(_find_duplicate_ids(raw))
    unique_rows = raw.join(duplicate_ids, _is_duplicate(), "left_anti")
    duplicate_rows = raw.join(duplicate_ids, _is_duplicate(), "left_semi")
    return _compare_duplicates(duplicate_rows).unionByName(
        unique_rows.withColumns({"copies": F.lit(1), "copies_differ": F.lit(False)})
    )


def _compare_duplicates(raw: DataFrame) -> DataFrame:
    """Deduplicate and flag conflicting copies by comparing their min and max, which needs constant state per key."""
    value_columns = [
        name
        for name in raw.columns
        if name not in (*DELIVERY_COLUMNS, "transaction_id")
    ]
    payload = F.struct(*value_columns)
    summary = raw.groupBy(sort_prefix("transaction_id"), "transaction_id").agg(
        F.min(F.struct(*DELIVERY_COLUMNS, *value_columns)).alias("first"),
        F.count("*").alias("copies"),
        (F.min(payload) != F.max(payload)).alias("copies_differ"),
    )
    return summary.select("*", "first.*").select(
        *raw.columns, "copies", "copies_differ"
    )
