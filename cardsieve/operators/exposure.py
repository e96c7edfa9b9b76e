"""Fraud exposure by channel, category, country, time, amount band and risk class.

``outcomes`` are fact rows with ``is_fraud`` (``labels.with_fraud_labels``). They are pre-aggregated by
dimension key, so only the totals are joined to the dimension and a hot merchant cannot skew the join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.measures import explode_records, percent, build_struct
from cardsieve.functions.money import sum_amounts
from cardsieve.functions.text import fill_unknown
from cardsieve.functions.times import (
    SECONDS_PER_HOUR,
    day_name,
    fact_wall_clock_seconds,
    from_wall_clock_seconds,
    is_weekend,
)
from cardsieve.operators.star import with_dimensions

# Upper bounds of the amount bands. Lower bounds are inclusive and upper bounds exclusive.
AMOUNT_BAND_LIMITS = (20, 50, 100, 250)


def _aggregate_outcomes(outcomes: DataFrame, *keys: Column | str) -> DataFrame:
    return outcomes.groupBy(*keys).agg(
        F.count("*").alias("transactions"),
        F.count_if("is_fraud").alias("frauds"),
        F.sum("amount").alias("amount_total"),
        F.sum(F.when(F.col("is_fraud"), F.col("amount"))).alias("fraud_amount"),
    )


def _report_aggregates() -> list[Column]:
    """Return the expressions that roll up partial aggregates into a report row."""
    return [
        F.sum("transactions").alias("transactions"),
        F.sum("frauds").alias("frauds"),
        percent(F.sum("frauds"), F.sum("transactions")).alias("fraud_rate"),
        sum_amounts("amount_total").alias("amount_total"),
        sum_amounts("fraud_amount").alias("fraud_amount"),
    ]


def _exposure_by_attribute(
    outcomes: DataFrame, dimension: DataFrame, key: str, attribute: str
) -> DataFrame:
    joined = _aggregate_outcomes(outcomes, key).join(dimension, key, "left")
    return (
        joined.groupBy(fill_unknown(attribute).alias(attribute))
        .agg(*_report_aggregates())
        .drop("amount_total")
    )


def compute_exposure_by_channel(outcomes: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute the fraud rate and fraud amount per channel."""
    return _exposure_by_attribute(outcomes, channels, "channel_id", "channel_type")


def compute_exposure_by_country(outcomes: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the fraud rate and fraud amount per transaction country."""
    return _exposure_by_attribute(outcomes, locations, "location_id", "country")


def compute_exposure_by_category(
    outcomes: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Compute the fraud rate and fraud amount per merchant category, ranked by descending rate."""
    rank = F.row_number().over(Window.orderBy(F.desc("fraud_rate"), "category"))
    return _exposure_by_attribute(
        outcomes, merchants, "merchant_id", "category"
    ).withColumn("rate_rank", rank)


def compute_exposure_by_amount_band(
    outcomes: DataFrame, limits: tuple[int, ...] = AMOUNT_BAND_LIMITS
) -> DataFrame:
    """Compute the fraud rate and fraud amount per amount band."""
    amount = F.col("amount")
    band = F.when(amount < limits[0], f"under_{limits[0]}")
    for lower, upper in zip(limits, limits[1:]):
        band = band.when(amount < upper, f"{lower}_to_{upper}")
    band = fill_unknown(band.when(amount.isNotNull(), f"{limits[-1]}_up"))
    return (
        _aggregate_outcomes(outcomes, band.alias("amount_band"))
        .groupBy("amount_band")
        .agg(*_report_aggregates())
        .drop("amount_total")
    )


def compute_exposure_by_time(outcomes: DataFrame) -> DataFrame:
    """Compute the fraud rate by hour, day of week and weekend vs. weekday, keyed by ``breakdown`` and ``bucket``."""
    timestamp = F.col("moment")
    buckets = {
        "hour": F.lpad(F.hour(timestamp).cast("string"), 2, "0"),
        "day_of_week": day_name(timestamp),
        "weekend": F.when(is_weekend(timestamp), "weekend").when(
            timestamp.isNotNull(), "weekday"
        ),
    }
    hourly_totals = _aggregate_outcomes(
        outcomes, F.floor(fact_wall_clock_seconds() / SECONDS_PER_HOUR).alias("hours")
    )
    bucketed = hourly_totals.withColumn(
        "moment", from_wall_clock_seconds(F.col("hours") * SECONDS_PER_HOUR)
    ).withColumns(buckets)
    breakdowns = bucketed.select(
        "*",
        explode_records(
            [
                build_struct(breakdown=name, bucket=fill_unknown(name))
                for name in buckets
            ]
        ),
    )
    return (
        breakdowns.groupBy("breakdown", "bucket")
        .agg(*_report_aggregates())
        .drop("amount_total", "fraud_amount")
    )


def compute_exposure_by_risk_class(
    outcomes: DataFrame, star: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute exposure per customer risk segment and merchant risk tier, with subtotals and a grand total."""
    with_merchants = with_dimensions(outcomes, star, "wh_merchant")
    per_customer = _aggregate_outcomes(with_merchants, "customer_id", "risk_tier").join(
        star["wh_customer"], "customer_id", "left"
    )
    risk_columns = ("risk_segment", "risk_tier")
    cube = per_customer.withColumns(
        {name: fill_unknown(name) for name in risk_columns}
    ).cube(*risk_columns)
    breakdown = F.lit(["both", "segment", "tier", "total"])[F.grouping_id().cast("int")]
    report = cube.agg(breakdown.alias("breakdown"), *_report_aggregates()).fillna(
        "All", list(risk_columns)
    )
    return report.select(
        "breakdown", *(name for name in report.columns if name != "breakdown")
    )


def compute_channel_ratios(outcomes: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute the fraud rate ratio for each ordered pair of known channels.

    The pairwise comparison runs on aggregated rates, so its input is no larger than the channel dimension.
    """
    channel_totals = _aggregate_outcomes(outcomes, "channel_id").join(
        channels.dropna(subset=["channel_type"]), "channel_id"
    )
    rates = channel_totals.groupBy("channel_type").agg(*_report_aggregates())
    all_rates = F.collect_list(
        build_struct(
            other_channel=F.col("channel_type"), other_rate=F.col("fraud_rate")
        )
    )
    pairs = rates.withColumn("others", all_rates.over(Window.partitionBy())).select(
        "*", F.inline("others")
    )
    ratio = F.try_divide("fraud_rate", "other_rate").alias("ratio")
    return pairs.filter(F.col("channel_type") != F.col("other_channel")).select(
        "channel_type", "other_channel", "fraud_rate", "other_rate", ratio
    )
