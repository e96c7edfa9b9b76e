"""Per-transaction features derived from the customer's transaction history.

Each measure has two execution strategies that produce the same exact result.

``windowed`` handles regular accounts. All measures are window expressions over the same
partitioning, so any number of them require only one shuffle and no join. The task count scales
with the row count.

``split`` handles hot accounts, which are too large for one task (e.g. a pooled corporate card). It
uses pre-aggregated counts and range partitioning, so no single partition holds a whole account.

``with_history`` detects hot accounts and routes rows to the appropriate strategy. Rows with a null
customer ID have no history and do not contribute to any other row's history.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardsieve.functions.measures import is_true, total
from cardsieve.functions.money import to_cents
from cardsieve.functions.times import (
    SECONDS_PER_HOUR,
    fact_epoch_days,
    fact_wall_clock_seconds,
)
from cardsieve.operators.medians import (
    compute_banded_medians,
    compute_point_in_time_medians,
)
from cardsieve.operators.skew import (
    HotKeys,
    first_per_key,
    hot_keys,
    lookup_join,
    sort_prefix,
)
from cardsieve.operators.slices import SLICE_COLUMN, partition_by_range
from cardsieve.operators.votes import winner
from cardsieve.session import run_concurrently
from cardsieve.sources.scratch import stage

CUSTOMER = "customer_id"
ROWS_PER_TASK = 250_000

Transform = Callable[[DataFrame], DataFrame]


class Measure(Protocol):
    """Feature columns derived from a customer's ``timeline`` rows."""

    def windowed(self) -> dict[str, Column]:
        """Return window expressions keyed by output column name."""

    def split(self, rows: DataFrame) -> Transform:
        """Precompute from the staged hot-account rows and return a transform that adds the columns to them."""


def timeline(fact_df: DataFrame) -> DataFrame:
    """Add the numeric columns that measures depend on: ``second``, ``day`` and ``cents``."""
    return fact_df.withColumns(
        {
            "second": fact_wall_clock_seconds(),
            "day": fact_epoch_days(),
            "cents": to_cents(F.col("amount")),
        }
    )


def with_history(
    rows: DataFrame, *measures: Measure, hot: HotKeys | None = None
) -> DataFrame:
    """Add each measure's columns. Rows must have a transaction ID. Pass ``hot`` to skip hot key detection."""
    hot = hot_keys(rows, CUSTOMER) if hot is None else hot
    if not hot:
        return _by_windows(rows, measures, hot.total_rows)
    regular_df, hot_df = hot.split(rows, CUSTOMER, salt="transaction_id")
    return _by_windows(regular_df, measures, hot.total_rows).unionByName(
        _compute_split_measures(hot_df, measures)
    )


def _by_windows(
    rows: DataFrame, measures: tuple[Measure, ...], total_rows: int
) -> DataFrame:
    columns = {
        name: column
        for measure in measures
        for name, column in measure.windowed().items()
    }
    keyed_df = rows.withColumn(
        "_account", sort_prefix(F.coalesce(CUSTOMER, "transaction_id"))
    )
    if total_rows > ROWS_PER_TASK:
        # Spark sizes tasks by compressed bytes, but each window sort buffers all of a task's rows uncompressed.
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        keyed_df = keyed_df.repartition(
            parallelism * ceil(total_rows / ROWS_PER_TASK / parallelism), "_account"
        )
    return keyed_df.withColumns(columns).drop("_account")


def _compute_split_measures(
    rows: DataFrame, measures: tuple[Measure, ...]
) -> DataFrame:
    # Materialize the hot-account rows once so that each measure's aggregation avoids a full table scan.
    rows = stage(rows, "large-accounts")
    for transform in run_concurrently(
        rows.sparkSession, *(partial(measure.split, rows) for measure in measures)
    ):
        rows = transform(rows)
    return rows


def _make_join_transform(
    lookup_df: DataFrame, source: DataFrame, *keys: str
) -> Transform:
    """Return a transform that joins a lookup table with one row per hot account and ``keys``.

    The join must handle skew: a single second, merchant or day may cover much of an account.
    """
    staged_df = stage(lookup_df, "account-measures")
    return lambda rows: lookup_join(
        rows, staged_df, CUSTOMER, *keys, salt="transaction_id", source=source
    )


def _time_order() -> list[Column]:
    return [F.asc_nulls_last("second"), F.asc("transaction_id")]


def _account(*also: str) -> WindowSpec:
    """Return a window partitioned by customer and any columns in ``also``.

    Rows with a null customer ID are distributed by transaction ID, and callers mask their results.
    """
    return Window.partitionBy("_account", CUSTOMER, *also)


def _account_window() -> WindowSpec:
    """Return an unbounded customer window, ordered so that Spark evaluates it in the same pass as the trailing count."""
    time_window = _account().orderBy(F.asc_nulls_last("second"))
    return time_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _when_not_null(value: Column, *required_cols: str) -> Column:
    all_not_null = F.isnotnull(CUSTOMER)
    for name in required_cols:
        all_not_null &= F.isnotnull(name)
    return F.when(all_not_null, value)


@dataclass(frozen=True)
class AccountSize:
    """Adds ``account_rows``: the customer's total row count."""

    def windowed(self) -> dict[str, Column]:
        return {"account_rows": _when_not_null(F.count("*").over(_account_window()))}

    def split(self, rows: DataFrame) -> Transform:
        return _make_join_transform(
            rows.groupBy(CUSTOMER).agg(F.count("*").alias("account_rows")), rows
        )


@dataclass(frozen=True)
class MedianSpend:
    """Adds ``median_cents``: the exact median of all the customer's amounts, including later transactions."""

    def windowed(self) -> dict[str, Column]:
        return {
            "median_cents": _when_not_null(
                F.percentile("cents", 0.5).over(_account_window())
            )
        }

    def split(self, rows: DataFrame) -> Transform:
        return _make_join_transform(compute_banded_medians(rows, [CUSTOMER]), rows)


@dataclass(frozen=True)
class PreviousRow:
    """Adds ``previous``: a struct of ``columns`` from the customer's immediately preceding row."""

    columns: tuple[str, ...] = ("second", "country")

    def windowed(self) -> dict[str, Column]:
        time_window = _account().orderBy(*_time_order())
        return {
            "previous": _when_not_null(
                F.struct(
                    *(
                        F.lag(name).over(time_window).alias(name)
                        for name in self.columns
                    )
                )
            )
        }

    def split(self, rows: DataFrame) -> Transform:
        payload = F.struct(*self.columns)
        sort_key = F.struct(
            CUSTOMER,
            F.isnull("second"),
            "second",
            "transaction_id",
            payload.alias("carried"),
        )
        lag_within_slice = F.lag(payload).over(
            Window.partitionBy(SLICE_COLUMN, CUSTOMER).orderBy(*_time_order())
        )
        lag_across_slices = F.when(
            F.col("_before")[CUSTOMER] == F.col(CUSTOMER), F.col("_before.carried")
        )
        return lambda df: (
            partition_by_range(df, [sort_key], _before=(F.max, sort_key))
            .withColumn("previous", F.coalesce(lag_within_slice, lag_across_slices))
            .drop(SLICE_COLUMN, "_before")
        )


@dataclass(frozen=True)
class TrailingCount:
    """Adds ``window_count``: the customer's row count over the trailing ``seconds``, with both bounds inclusive."""

    seconds: int = SECONDS_PER_HOUR

    def windowed(self) -> dict[str, Column]:
        return {
            "window_count": _when_not_null(
                self._trailing(F.lit(1), _account()), "second"
            )
        }

    def split(self, rows: DataFrame) -> Transform:
        # Sum per-second counts within time blocks. Replicate each block's tail into the next block
        # to cover windows that cross the boundary.
        block_seconds = 24 * max(self.seconds, 1)
        current_block = F.floor(F.col("second") / block_seconds)
        target_blocks = F.sequence(
            current_block, F.floor((F.col("second") + self.seconds) / block_seconds)
        )
        per_second_df = (
            rows.dropna(subset=["second"]).groupBy(CUSTOMER, "second").count()
        )
        counts_df = (
            per_second_df.withColumn("block", F.explode(target_blocks))
            .withColumn(
                "window_count",
                self._trailing(F.col("count"), Window.partitionBy(CUSTOMER, "block")),
            )
            .filter(F.col("block") == current_block)
        )
        return _make_join_transform(
            counts_df.select(CUSTOMER, "second", "window_count"), rows, "second"
        )

    def _trailing(self, count: Column, group: WindowSpec) -> Column:
        # Subtracting two running totals takes linear time; a sliding frame would be recomputed for every row.
        time_window = group.orderBy(F.asc_nulls_last("second"))
        running_total = F.sum(count).over(
            time_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
        expired_total = F.sum(count).over(
            time_window.rangeBetween(Window.unboundedPreceding, -self.seconds - 1)
        )
        return running_total - F.coalesce(expired_total, F.lit(0))


@dataclass(frozen=True)
class FirstAtMerchant:
    """Adds ``is_first``: whether this is the customer's earliest transaction with the merchant."""

    def windowed(self) -> dict[str, Column]:
        row_number = F.row_number().over(
            _account("merchant_id").orderBy(*_time_order())
        )
        return {"is_first": is_true(_when_not_null(row_number == 1, "merchant_id"))}

    def split(self, rows: DataFrame) -> Transform:
        earliest_df = first_per_key(rows, [CUSTOMER, "merchant_id"], _time_order())
        first_ids_df = earliest_df.select(
            CUSTOMER, "merchant_id", F.col("transaction_id").alias("first_id")
        )
        is_first = is_true(F.col("transaction_id") == F.col("first_id"))
        join_first_ids = _make_join_transform(first_ids_df, rows, "merchant_id")
        return (
            lambda df: join_first_ids(df)
            .withColumn("is_first", is_first)
            .drop("first_id")
        )


@dataclass(frozen=True)
class PriorDaysMedian:
    """Adds ``prior_median_cents`` and ``prior_amounts``: the median and count of amounts on earlier days."""

    def windowed(self) -> dict[str, Column]:
        prior_days_window = (
            _account().orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
        )
        cents = _when_not_null(F.col("cents"), "day")
        return {
            "prior_median_cents": F.percentile(cents, 0.5).over(prior_days_window),
            "prior_amounts": F.count(cents).over(prior_days_window),
        }

    def split(self, rows: DataFrame) -> Transform:
        medians_df = compute_point_in_time_medians(rows, CUSTOMER).withColumnsRenamed(
            {"median_cents": "prior_median_cents", "known_amounts": "prior_amounts"}
        )
        join_medians = _make_join_transform(medians_df, rows, "day")
        return lambda df: join_medians(df).fillna({"prior_amounts": 0})


@dataclass(frozen=True)
class UsualCountry:
    """Adds ``usual_country`` and ``history_rows``: the mode and non-null count of ``country`` over the prior ``days``."""

    days: int = 30

    def windowed(self) -> dict[str, Column]:
        lookback_window = _account().orderBy("day").rangeBetween(-self.days, -1)
        country = _when_not_null(F.col("country"), "day")
        return {
            "usual_country": F.mode(country, deterministic=True).over(lookback_window),
            "history_rows": F.count(country).over(lookback_window),
        }

    def split(self, rows: DataFrame) -> Transform:
        # Explode each daily country count to every later day whose lookback window includes it.
        daily_counts_df = (
            rows.dropna(subset=["day", "country"])
            .groupBy(CUSTOMER, "day", "country")
            .count()
        )
        lookback_counts_df = (
            daily_counts_df.withColumn(
                "day", F.explode(F.sequence(F.col("day") + 1, F.col("day") + self.days))
            )
            .groupBy(CUSTOMER, "day", "country")
            .agg(total("count").alias("count"))
        )
        modal_countries_df = lookback_counts_df.groupBy(CUSTOMER, "day").agg(
            winner("country")["value"].alias("usual_country"),
            total("count").alias("history_rows"),
        )
        join_countries = _make_join_transform(modal_countries_df, rows, "day")
        return lambda df: join_countries(df).fillna({"history_rows": 0})
