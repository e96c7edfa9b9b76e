"""As-of (point-in-time) join of rows to the latest version of their key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.measures import build_struct
from cardsieve.llm.documents import store
from cardsieve.operators.slices import SLICE_COLUMN, partition_by_range


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    strict: bool = False,
) -> DataFrame:
    """Add a ``version`` struct with the latest version of each row's keys at or before its time.

    If ``strict``, only earlier versions match. Null keys and times never match. Ties on time are
    broken by taking the greatest version, compared column by column. Both tables are unioned and
    range-partitioned regardless of key boundaries, and the last preceding version is carried into
    each slice. This handles arbitrary key skew in either table and never pairs a row with more
    than one version.
    """
    join_key = F.struct(*keys).alias("key")
    left_df = df.select(
        join_key,
        time_col,
        F.lit(not strict).alias("goes_last"),
        F.struct("*").alias("row"),
    )
    right_df = versions_df.dropna(subset=[*keys, time_col]).select(
        join_key,
        time_col,
        F.lit(strict).alias("goes_last"),
        F.struct("*").alias("version"),
    )
    timeline_df = store(
        left_df.unionByName(right_df, allowMissingColumns=True), "timeline"
    )

    sort_cols = ["key", time_col, "goes_last"]
    entry = F.when(
        F.isnotnull("version"),
        build_struct(key=F.col("key"), time=F.col(time_col), version=F.col("version")),
    )
    # The hash acts as a salt, so rows with the same key and time can be split across slices.
    sliced_df = partition_by_range(
        timeline_df, [*sort_cols, F.xxhash64("row", "version")], carried=(F.max, entry)
    )
    window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_df = sliced_df.withColumn(
        "latest", F.greatest(F.max(entry).over(window), "carried")
    ).filter(F.isnotnull("row"))
    return latest_df.select(
        "row.*",
        F.when(F.col("latest.key") == F.col("key"), F.col("latest.version")).alias(
            "version"
        ),
    )
