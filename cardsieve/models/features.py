"""Behavioural features, each encoded as a small integer.

Discretization lets the models scale: the number of distinct feature patterns is bounded regardless
of transaction volume. Fitting a model to the patterns, weighted by their counts, is equivalent to
fitting it to every row. No feature depends on a label.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.times import wall_clock_hour
from cardsieve.operators.history import AccountSize
from cardsieve.operators.signals import gap_seconds, home_mismatch, score
from cardsieve.schemas import DOMAINS, RISK_LEVELS

UNKNOWN_CODE = 0


class Feature(NamedTuple):
    """A feature encoded from 1 to ``levels``, or as ``UNKNOWN_CODE`` where an input is missing."""

    code: Column
    levels: int


def _ordinal_feature(value: Column, min_value: int, max_value: int) -> Feature:
    clipped = F.greatest(F.lit(min_value), F.least(F.lit(max_value), F.floor(value)))
    code = F.when(value.isNotNull(), clipped - min_value + 1).otherwise(UNKNOWN_CODE)
    return Feature(code.cast("int"), max_value - min_value + 1)


def _binary_feature(condition: Column) -> Feature:
    return _ordinal_feature(condition.cast("int"), 0, 1)


def _categorical_feature(name: str, categories: tuple[str, ...]) -> Feature:
    """Encode known categories by position. Unrecognized values share the last code, distinct from missing values."""
    position = F.array_position(
        F.lit([category.lower() for category in categories]), F.lower(name)
    )
    other_code = len(categories) + 1
    code = F.when(position == 0, other_code).otherwise(
        F.coalesce(position, F.lit(UNKNOWN_CODE))
    )
    return Feature(code.cast("int"), other_code)


def behaviour_features() -> dict[str, Feature]:
    """Return features comparing a transaction with its customer's history. Requires the ``with_behaviour`` columns."""
    return {
        "spend_ratio": _ordinal_feature(
            2 * F.log2(F.try_divide("cents", "median_cents")), -6, 7
        ),
        "amount_size": _ordinal_feature(F.log2(F.col("cents") / 100), 1, 10),
        "hour_of_day": _ordinal_feature(wall_clock_hour(F.col("second")), 0, 23),
        "channel": _categorical_feature("channel_type", DOMAINS["channel"]),
        "burst_length": _ordinal_feature(F.col("window_count"), 1, 5),
        "pause": _ordinal_feature(F.log(3.0, 1 + gap_seconds() / 60), 0, 7),
        "changed_country": _binary_feature(
            F.col("country") != F.col("previous.country")
        ),
        "travelled_fast": _binary_feature(F.col("geo_mismatch")),
        "new_merchant": _binary_feature(F.col("is_first")),
        "account_size": _ordinal_feature(F.log(4.0, "account_rows"), 1, 6),
    }


def with_behaviour(
    fact: DataFrame, locations: DataFrame, channels: DataFrame
) -> DataFrame:
    """Add the columns required by ``behaviour_features`` to the fact rows."""
    return score(fact, locations, channels, also=(AccountSize(),))


def profile_features() -> dict[str, Feature]:
    """Return features derived from customer and merchant dimension attributes."""
    return {
        "abroad": _binary_feature(home_mismatch()),
        "segment": _categorical_feature("risk_segment", RISK_LEVELS),
        "tier": _categorical_feature("risk_tier", RISK_LEVELS),
    }


def encode_features(
    df: DataFrame, features: Mapping[str, Feature], *passthrough_columns: str
) -> DataFrame:
    """Select ``transaction_id``, the ``passthrough_columns`` and the encoded features."""
    return df.select(
        "transaction_id",
        *passthrough_columns,
        *(feature.code.alias(name) for name, feature in features.items())
    )
