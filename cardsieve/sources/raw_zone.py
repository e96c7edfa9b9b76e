"""The raw zone: every delivered row, uncleaned, in one folder per delivery day.

Cleaning only ever reads it, so history can be reprocessed when a rule changes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.errors import MissingExportError
from cardsieve.functions.measures import is_true
from cardsieve.schemas import RAW_SCHEMA, cast_to_schema
from cardsieve.sources.releases import Draft, Output, partition_by_day

RAW_TABLE = "raw_transactions"
OUT_OF_RANGE_TABLE = "out_of_range_rows"

# The first values that the warehouse's columns can't hold: twelve digits of cents, and a 32-bit tenure.
AMOUNT_LIMIT = 1e10 - 0.005
TENURE_LIMIT = 2**31


def publish_raw_table(raw: DataFrame, zone: Output) -> DataFrame:
    """Publish raw rows, divided by ``dt``, and return them as stored."""
    with zone.publishing() as draft:
        return draft.write(RAW_TABLE, partition_by_day(raw, "dt"), partition_by="dt")


def get_latest_delivery_date(raw: DataFrame) -> date | None:
    """The last delivery day; None if nothing was ever delivered."""
    return raw.agg(F.max("dt")).first()[0]


def extract_day(raw: DataFrame, run_date: date | None) -> DataFrame:
    """The rows delivered on the run date. On a landed table this reads only that day's folder.

    A day without rows is an error, so that a late export is never mistaken for a quiet day.
    """
    delivered = raw.filter(F.col("dt") == run_date)
    if delivered.isEmpty():
        raise MissingExportError(f"No export has been delivered for {run_date}")
    return delivered


def _is_out_of_range() -> Column:
    amount = F.col("amount")
    tenure = F.col("customer_tenure_months")
    return (
        (amount >= AMOUNT_LIMIT)
        | (amount <= -AMOUNT_LIMIT)
        | (tenure >= TENURE_LIMIT)
        | (tenure < -TENURE_LIMIT)
    )


def filter_in_range(delivered: DataFrame) -> DataFrame:
    """The delivered rows whose numbers the warehouse can hold, in the types that cleaning expects."""
    return cast_to_schema(delivered.filter(~is_true(_is_out_of_range())), RAW_SCHEMA)


def quarantine_out_of_range(delivered: DataFrame, draft: Draft) -> DataFrame:
    """Add the rows that are not ``within_range`` and their number to a release, and return the others.

    Such a row, with a card number for an amount say, counts as not delivered, so a corrected copy of
    it is taken. Finding them is cheap, as Parquet statistics rule out nearly every file.
    """
    draft.notes["out_of_range_rows"] = draft.write(
        OUT_OF_RANGE_TABLE, delivered.filter(_is_out_of_range())
    ).count()
    return (
        filter_in_range(delivered)
        if draft.notes["out_of_range_rows"]
        else cast_to_schema(delivered, RAW_SCHEMA)
    )
