"""Median amounts for groups of any size.

Spark's ``median`` holds all of a group's distinct values in memory, which is fine for regular customers.
For large groups, amounts are first counted in histogram bins (bands). The band counts locate the band
containing the median, and only that band's values are sorted. Band b covers cents from b**2 up to
(b+1)**2, so even amounts near ten billion produce at most two million bands of at most two million
distinct values, regardless of row count. Typical amounts produce about a thousand of each.

All functions read a ``cents`` column, ignore nulls and return ``median_cents``. The exact median
averages the two middle values. An ``approximate`` median is always an observed value: the quantile
sketch estimate for a regular group, or the lower of the two middle values for a large one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.skew import HotKeys, sort_prefix

# Approximate medians have a relative rank error of at most 1 / APPROXIMATE_ACCURACY.
APPROXIMATE_ACCURACY = 10_000


def _amount_band() -> Column:
    cents = F.col("cents")
    # Make the band non-nullable. Otherwise the join adds a null filter to one branch of the plan,
    # and the counts are computed twice.
    return F.coalesce(
        (F.signum(cents) * F.floor(F.sqrt(F.abs(cents)))).cast("long"), F.lit(0)
    )


def _filter_median_entries(
    counts_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the one or two histogram entries per group that contain the middle ranks.

    ``size`` is the group's row count. On input, ``below`` is the number of rows preceding all the
    supplied entries. On output, it is the number preceding each entry.
    """
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_count = (
        F.min("below").over(cumulative_window)
        + F.sum("count").over(cumulative_window)
        - F.col("count")
    )
    ends_at_or_after_median = 2 * (F.col("below") + F.col("count")) >= F.col("size")
    starts_at_or_before_median = 2 * F.col("below") <= F.col("size")
    return counts_df.withColumn("below", preceding_count).filter(
        ends_at_or_after_median & starts_at_or_before_median
    )


def _find_median_bands(band_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    with_totals_df = band_counts_df.withColumns(
        {"size": F.sum("count").over(Window.partitionBy(*keys)), "below": F.lit(0)}
    )
    return _filter_median_entries(with_totals_df, keys, "band").drop("count")


def _median_from_counts(
    value_counts_df: DataFrame,
    median_bands_df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[str], Column] = F.avg,
) -> DataFrame:
    middle_values_df = _filter_median_entries(
        value_counts_df.join(median_bands_df, [*keys, "band"]), keys, "cents"
    )
    median = agg_func("cents").cast("double").alias("median_cents")
    return middle_values_df.groupBy(*keys).agg(
        median, F.max("size").alias("known_amounts")
    )


def compute_banded_medians(
    df: DataFrame, keys: Sequence[str] = (), approximate: bool = False
) -> DataFrame:
    """Compute the median of each group with non-null amounts, or one global median if ``keys`` is empty."""
    value_counts_df = (
        df.dropna(subset=[*keys, "cents"])
        .groupBy(*keys, "cents")
        .count()
        .withColumn("band", _amount_band())
    )
    band_counts_df = value_counts_df.groupBy(*keys, "band").agg(
        F.sum("count").alias("count")
    )
    return _median_from_counts(
        value_counts_df,
        _find_median_bands(band_counts_df, keys),
        keys,
        F.min if approximate else F.avg,
    ).drop("known_amounts")


def compute_group_medians(
    df: DataFrame,
    key: str,
    hot: HotKeys,
    salt: str,
    extra_aggs: Sequence[Column] = (),
    approximate: bool = False,
) -> DataFrame:
    """Compute the median per non-null key, using bands for ``hot`` keys. ``extra_aggs`` run in the same pass."""
    keyed_df = df.dropna(subset=[key])
    regular_df, hot_df = hot.split(keyed_df, key, salt) if hot else (keyed_df, None)
    # For small groups, a partial median or sketch retains every value, so shuffling the raw rows is cheaper.
    repartitioned_df = regular_df.withColumn("_prefix", sort_prefix(key)).repartition(
        "_prefix"
    )
    median = (
        F.percentile_approx("cents", 0.5, APPROXIMATE_ACCURACY)
        if approximate
        else F.median("cents")
    )
    medians_df = (
        repartitioned_df.groupBy("_prefix", key)
        .agg(median.cast("double").alias("median_cents"), *extra_aggs)
        .drop("_prefix")
    )
    if not hot:
        return medians_df
    hot_aggs_df = (
        hot_df.groupBy(key).agg(F.count("*").alias("count"), *extra_aggs).drop("count")
    )
    return medians_df.unionByName(
        hot_aggs_df.join(
            compute_banded_medians(hot_df, [key], approximate), key, "left"
        )
    )


def _cumulative_prior_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each group's sparse per-step counts into its cumulative count before every later step."""
    step_window = Window.partitionBy(*keys).orderBy("step")
    intervals_df = counts_df.select(
        *keys,
        F.sum("count").over(step_window).alias("count"),
        (F.col("step") + 1).alias("since"),
        F.coalesce(F.lead("step").over(step_window), "last_step").alias("until"),
    )
    return intervals_df.select(
        *keys, "count", F.explode(F.sequence("since", "until")).alias("step")
    )


def compute_point_in_time_medians(df: DataFrame, key: str) -> DataFrame:
    """Compute the median and count of amounts from earlier days, for each key and observed ``day``.

    Each key's days are numbered as consecutive steps. Cumulative band counts are forward-filled across
    steps, while value counts are forward-filled only for bands that contain the median at some step.
    The cost therefore scales with days * bands rather than days * rows.
    """
    dated_df = df.dropna(subset=[key, "day"])
    key_window = Window.partitionBy(key)
    steps_df = (
        dated_df.select(key, "day")
        .distinct()
        .withColumns(
            {
                "step": F.row_number().over(key_window.orderBy("day")),
                "last_step": F.count("*").over(key_window),
            }
        )
    )
    value_counts_df = (
        dated_df.dropna(subset=["cents"])
        .groupBy(key, "day", "cents")
        .count()
        .join(steps_df.filter(F.col("step") < F.col("last_step")), [key, "day"])
        .withColumn("band", _amount_band())
    )
    band_counts_df = value_counts_df.groupBy(key, "band", "step", "last_step").agg(
        F.sum("count").alias("count")
    )
    median_bands_df = _find_median_bands(
        _cumulative_prior_counts(band_counts_df, [key, "band"]), [key, "step"]
    )
    candidates_df = _cumulative_prior_counts(
        value_counts_df.join(median_bands_df, [key, "band"], "left_semi"),
        [key, "band", "cents"],
    )
    medians_df = _median_from_counts(candidates_df, median_bands_df, [key, "step"])
    return medians_df.join(steps_df, [key, "step"]).select(
        key, "day", "known_amounts", "median_cents"
    )
