"""Idempotent upserts by key, with deduplication and change detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.schemas import LOADED_FACT_SCHEMA, cast_to_schema


def upsert(existing_df: DataFrame, incoming_df: DataFrame, key: str) -> DataFrame:
    """Fully replace existing rows that match on ``key`` and insert new ones. ``incoming_df`` must be unique by key."""
    return existing_df.join(incoming_df.select(key), key, "left_anti").unionByName(
        incoming_df
    )


def deduplicate_staged(staged_df: DataFrame) -> DataFrame:
    """Return each transaction's latest staged version, cast to the fact schema with amounts rounded to cents.

    Shuffling by transaction ID alone aligns rows with the fact table's buckets. Spark also keeps only
    one row per ID before the shuffle, so an ID can safely have any number of versions.
    """
    latest_first_window = Window.partitionBy("transaction_id").orderBy(
        F.desc("load_date"), F.desc("stage_id")
    )
    return cast_to_schema(
        staged_df.withColumn("age", F.row_number().over(latest_first_window)).filter(
            F.col("age") == 1
        ),
        LOADED_FACT_SCHEMA,
    )


def with_change_kind(
    merged_df: DataFrame, previous_df: DataFrame, key: str
) -> DataFrame:
    """Add ``change_kind`` to a merged dimension: 'inserted', 'updated' or 'unchanged' relative to ``previous_df``."""
    attributes = F.struct(*(name for name in merged_df.columns if name != key))
    change_kind = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == attributes, "unchanged")
        .otherwise("updated")
    )
    joined_df = merged_df.join(
        previous_df.select(key, attributes.alias("before")), key, "left"
    )
    return joined_df.withColumn("change_kind", change_kind).drop("before")
