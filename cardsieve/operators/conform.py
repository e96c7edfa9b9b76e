"""Row-level cleaning steps that work on both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.text import conformed
from cardsieve.functions.times import parse_export_time
from cardsieve.schemas import CATEGORICALS


def conform(raw: DataFrame) -> DataFrame:
    """Normalize the values of the seven categorical columns."""
    return raw.withColumns({name: conformed(name) for name in CATEGORICALS})


def with_parsed_time(raw: DataFrame) -> DataFrame:
    """Add ``transaction_ts``, null where ``transaction_datetime`` can't be parsed."""
    return raw.withColumn(
        "transaction_ts", parse_export_time(F.col("transaction_datetime"))
    )
