"""The six fraud signals and the risk score, which counts how many of them fired.

Signals are 1 or 0, and 0 whenever a required input is null. None of them uses a label.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import to_flag, row_sum
from cardsieve.functions.times import (
    SECONDS_PER_HOUR,
    from_wall_clock_seconds,
    wall_clock_hour,
)
from cardsieve.operators.history import (
    FirstAtMerchant,
    Measure,
    MedianSpend,
    PreviousRow,
    TrailingCount,
    timeline,
    with_history,
)
from cardsieve.operators.skew import HotKeys, hot_keys, lookup_join
from cardsieve.session import run_concurrently

SIGNALS = (
    "geo_mismatch",
    "amount_anomaly",
    "odd_hour",
    "velocity",
    "new_merchant_high_value",
    "cnp",
)
# Row-level signals, which need no transaction history.
ROW_SIGNALS = ("odd_hour", "cnp")

# A transaction goes to manual review when at least this many signals fire together.
REVIEW_THRESHOLD = 2


def gap_seconds() -> Column:
    """Return the seconds elapsed since the customer's previous transaction."""
    return F.col("second") - F.col("previous.second")


@dataclass(frozen=True)
class SignalRules:
    """Signal thresholds, with one method per signal over the columns that ``history`` provides."""

    geo_hours: float = 3
    amount_factor: float = 5
    night_end_hour: int = 5
    velocity_count: int = 4
    velocity_minutes: int = 60
    new_merchant_factor: float = 3

    def geo_mismatch(self) -> Column:
        """Flag implausible travel: a change of country shortly after the customer's previous transaction."""
        country_changed = F.col("country") != F.col("previous.country")
        return to_flag(
            country_changed & (gap_seconds() <= self.geo_hours * SECONDS_PER_HOUR)
        )

    def amount_anomaly(self) -> Column:
        """Flag amounts above ``amount_factor`` times the customer's median."""
        return to_flag(F.col("cents") > self.amount_factor * F.col("median_cents"))

    def odd_hour(self) -> Column:
        """Flag transactions between midnight and ``night_end_hour``."""
        return to_flag(wall_clock_hour(F.col("second")) < self.night_end_hour)

    def velocity(self) -> Column:
        """Flag transactions whose trailing window count reaches ``velocity_count``."""
        return to_flag(F.col("window_count") >= self.velocity_count)

    def new_merchant_high_value(self) -> Column:
        """Flag a customer's first purchase at a merchant if it exceeds ``new_merchant_factor`` times their median."""
        return to_flag(
            F.col("is_first")
            & (F.col("cents") > self.new_merchant_factor * F.col("median_cents"))
        )

    def cnp(self) -> Column:
        """Flag card-not-present transactions."""
        return to_flag(F.col("channel_type").rlike(r"(?i)\Aonline\z"))

    def columns(self, names: tuple[str, ...] = SIGNALS) -> dict[str, Column]:
        """Return the requested signal expressions, keyed by name."""
        return {name: getattr(self, name)() for name in names}

    def trailing_count(self) -> TrailingCount:
        """Return the history measure used by the velocity signal."""
        return TrailingCount(self.velocity_minutes * 60)


DEFAULT_RULES = SignalRules()


def is_flagged(threshold: int = REVIEW_THRESHOLD) -> Column:
    """Return whether a scored transaction needs manual review."""
    return F.col("risk_score") >= threshold


def reasons() -> Column:
    """Return the comma-separated names of the signals that fired."""
    return F.concat_ws(",", *(F.when(F.col(name) == 1, name) for name in SIGNALS))


def score(
    fact: DataFrame,
    locations: DataFrame,
    channels: DataFrame,
    rules: SignalRules = DEFAULT_RULES,
    also: tuple[Measure, ...] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``transaction_ts``, the history measures, the six signals and ``risk_score`` to every fact row.

    Extra measures in ``also`` share the same shuffle. Columns that a caller doesn't use are pruned before it.
    Pass known hot customer keys as ``hot`` to save a pass over an input that is expensive to compute.
    """

    def join_dimensions() -> DataFrame:
        with_location = lookup_join(
            timeline(fact), locations, "location_id", salt="transaction_id"
        )
        # Evaluate cnp on the channel dimension so that the flag is shuffled instead of the channel name.
        flags = channels.withColumn("cnp", rules.cnp())
        return lookup_join(
            with_location, flags, "channel_id", salt="transaction_id", source=fact
        ).fillna({"cnp": 0})

    def get_hot_customers() -> HotKeys:
        return hot_keys(fact, "customer_id") if hot is None else hot

    enriched, hot_customers = run_concurrently(
        fact.sparkSession, join_dimensions, get_hot_customers
    )
    measures = (
        PreviousRow(),
        rules.trailing_count(),
        MedianSpend(),
        FirstAtMerchant(),
        *also,
    )
    with_measures = with_history(enriched, *measures, hot=hot_customers)
    with_signals = with_measures.withColumns(
        rules.columns(tuple(name for name in SIGNALS if name != "cnp"))
    )
    return with_signals.withColumns(
        {
            "risk_score": row_sum(SIGNALS),
            "transaction_ts": from_wall_clock_seconds(F.col("second")),
        }
    )


def usual_country_mismatch() -> Column:
    """Flag transactions outside the customer's ``UsualCountry``. This weaker location signal is never scored."""
    return to_flag(F.col("country") != F.col("usual_country"))


def home_mismatch() -> Column:
    """Flag transactions whose ``country`` differs from the customer's ``home_country``.

    This is a diagnostic and never part of a score, because legitimate purchases abroad also trigger it.
    """
    return to_flag(F.col("country") != F.col("home_country"))
