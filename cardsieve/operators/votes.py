"""Mode aggregations that resolve an entity's attributes to their most frequent values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.skew import sort_prefix


def winner(value_col: str, last_resort: Column | None = None) -> Column:
    """Aggregate values and their ``count`` into a struct of the mode (``value``) and its frequency (``votes``).

    Nulls are ignored and ties resolve to the smallest value. A value matching ``last_resort`` is
    chosen only when there is no other.
    """
    fallback_sort_keys = (
        [] if last_resort is None else [last_resort.alias("last_resort")]
    )
    sort_key = F.struct(
        *fallback_sort_keys,
        F.negative("count").alias("rank"),
        F.col(value_col).alias("value")
    )
    top_ranked = F.min(F.when(F.col(value_col).isNotNull(), sort_key))
    return F.struct(
        top_ranked["value"].alias("value"),
        F.negative(top_ranked["rank"]).alias("votes"),
    )


def mode_per_key(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    last_resorts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per non-null key with the most frequent value of each column, computed independently.

    ``last_resorts`` maps a column to a fallback value that is chosen only when there is no other. All
    columns are counted in one pass. Unlike ``mode``, both aggregations keep constant state per group,
    so an entity may have any number of rows and distinct values.
    """
    fallback_conditions = {
        column: F.col(column) == value for column, value in (last_resorts or {}).items()
    }
    value_counts = (
        df.filter(F.col(key).isNotNull())
        .groupingSets([[key, column] for column in columns], key, *columns)
        .agg(F.count("*").alias("count"))
    )
    modes = (
        winner(name, fallback_conditions.get(name))["value"].alias(name)
        for name in columns
    )
    return value_counts.groupBy(sort_prefix(key), key).agg(*modes).select(key, *columns)
