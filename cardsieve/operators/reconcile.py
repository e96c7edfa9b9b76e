"""Reconciliation of merchant and customer attributes that are repeated on every transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import explode_records, build_struct
from cardsieve.functions.text import fill_unknown
from cardsieve.operators.votes import mode_per_key, winner
from cardsieve.schemas import UNKNOWN

CATEGORY_COLUMN = "merchant_category"

# Attributes resolved to their most frequent value, keyed by the ID column of the entity they describe.
RECONCILED_ATTRIBUTES = {
    "merchant_id": (CATEGORY_COLUMN, "merchant_risk_tier"),
    "customer_id": ("customer_risk_segment",),
}


def get_majority_attributes(df: DataFrame, key: str) -> DataFrame:
    """Return one row per merchant or customer, with the mode of each attribute as ``usual_<attribute>``."""
    attributes = RECONCILED_ATTRIBUTES[key]
    modes = mode_per_key(df, key, attributes, last_resorts={CATEGORY_COLUMN: UNKNOWN})
    return modes.withColumnsRenamed({name: f"usual_{name}" for name in attributes})


def build_reconciliation_report(df: DataFrame) -> DataFrame:
    """Report the chosen value for each attribute and entity, and the number of rows it overwrites."""
    records = [
        build_struct(attribute=name, entity_id=F.col(key), value=F.col(name))
        for key, attributes in RECONCILED_ATTRIBUTES.items()
        for name in attributes
    ]
    groups = (
        df.select(explode_records(records))
        .dropna(subset=["entity_id"])
        .groupBy("attribute", "entity_id", "value")
    )
    is_category = F.col("attribute") == CATEGORY_COLUMN
    modes = (
        groups.count()
        .groupBy("attribute", "entity_id")
        .agg(
            winner(
                "value", last_resort=is_category & (F.col("value") == UNKNOWN)
            ).alias("winner"),
            F.sum("count").alias("transactions"),
        )
    )
    chosen = F.when(is_category, fill_unknown("winner.value")).otherwise(
        F.col("winner.value")
    )
    match_count = F.when(chosen.isNull(), F.col("transactions")).otherwise(
        F.coalesce("winner.votes", F.lit(0))
    )
    overwritten_count = F.col("transactions") - match_count
    return modes.select(
        "attribute",
        "entity_id",
        chosen.alias("chosen"),
        "transactions",
        overwritten_count.alias("overwritten"),
    )
