"""Individual fraud signals, combined risk scores and review queues. None of these queries reads fraud labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.money import median_from_cents
from cardsieve.operators import estimates, grading, history, review
from cardsieve.operators.history import timeline, with_history
from cardsieve.operators.signals import (
    DEFAULT_RULES,
    REVIEW_THRESHOLD,
    ROW_SIGNALS,
    SIGNALS,
    usual_country_mismatch,
    gap_seconds,
    home_mismatch,
)
from cardsieve.operators.skew import lookup_join
from cardsieve.operators.star import with_dimensions
from cardsieve.queries.inputs import (
    fact_rows,
    get_scored_fact,
    read_scoring_tables,
    staged_rows,
)
from cardsieve.sources.tables import read_star, read_table


def _get_timeline_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    locations_df = read_table(spark, data_dir, "wh_location")
    return lookup_join(
        timeline(fact_rows(spark, data_dir)),
        locations_df,
        "location_id",
        salt="transaction_id",
    )


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every warehouse transaction using the six fraud signals."""
    return get_scored_fact(spark, data_dir).select(
        "transaction_id", *SIGNALS, "risk_score"
    )


def signal_geo_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a change of country within three hours of the customer's previous transaction."""
    return with_history(
        _get_timeline_with_location(spark, data_dir), history.PreviousRow()
    ).select(
        "transaction_id",
        "country",
        F.col("previous.country").alias("previous_country"),
        gap_seconds().alias("gap_seconds"),
        DEFAULT_RULES.geo_mismatch().alias("geo_mismatch"),
    )


def signal_amount_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts above five times the customer's median."""
    return with_history(
        timeline(fact_rows(spark, data_dir)), history.MedianSpend()
    ).select(
        "transaction_id",
        "amount",
        median_from_cents(F.col("median_cents")).alias("customer_median"),
        DEFAULT_RULES.amount_anomaly().alias("amount_anomaly"),
    )


def signal_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag four or more transactions by one customer within a trailing one-hour window."""
    counts_df = with_history(
        timeline(fact_rows(spark, data_dir)), DEFAULT_RULES.trailing_count()
    )
    return counts_df.select(
        "transaction_id", "window_count", DEFAULT_RULES.velocity().alias("velocity")
    )


def signal_new_merchant_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a first purchase at a merchant when it exceeds three times the customer's median."""
    df = with_history(
        timeline(fact_rows(spark, data_dir)),
        history.MedianSpend(),
        history.FirstAtMerchant(),
    )
    signal = DEFAULT_RULES.new_merchant_high_value().alias("new_merchant_high_value")
    return df.select("transaction_id", "is_first", signal)


def single_row_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signals that need no history: night-time, card-not-present and home country mismatch."""
    star_tables = read_star(
        spark, data_dir, "wh_fact", "wh_location", "wh_channel", "wh_customer"
    )
    df = with_dimensions(
        timeline(star_tables["wh_fact"]),
        star_tables,
        "wh_location",
        "wh_channel",
        "wh_customer",
    )
    signals = DEFAULT_RULES.columns(ROW_SIGNALS) | {"home_mismatch": home_mismatch()}
    return df.withColumns(signals).select("transaction_id", *signals)


def signal_usual_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions outside the customer's most frequent country over the previous 30 days."""
    df = with_history(
        _get_timeline_with_location(spark, data_dir), history.UsualCountry()
    )
    return df.select(
        "transaction_id",
        "country",
        "usual_country",
        "history_rows",
        usual_country_mismatch().alias("away"),
    )


def point_in_time_amount_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount anomaly signal as of each daily run, using the median of prior days only."""
    df = with_history(timeline(fact_rows(spark, data_dir)), history.PriorDaysMedian())
    return df.withColumnRenamed("prior_median_cents", "median_cents").select(
        "transaction_id",
        F.col("prior_amounts").alias("history_rows"),
        median_from_cents(F.col("median_cents")).alias("prior_median"),
        DEFAULT_RULES.amount_anomaly().alias("amount_anomaly"),
    )


def signal_trigger_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's trigger rate to identify signals that fire too often to be informative."""
    return grading.compute_trigger_rates(
        get_scored_fact(spark, data_dir), read_table(spark, data_dir, "wh_customer")
    )


def flagged_transactions(
    spark: SparkSession, data_dir: str, threshold: int = REVIEW_THRESHOLD
) -> DataFrame:
    """List transactions whose risk score meets the threshold, with the signals that fired."""
    return review.build_review_list(get_scored_fact(spark, data_dir), threshold)


def rescore_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions inserted by the staged batches and existing transactions whose score changes."""
    fact_df, locations_df, channels_df = read_scoring_tables(spark, data_dir)
    return review.find_score_changes(
        fact_df, staged_rows(spark, data_dir), locations_df, channels_df
    )


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's alerts into cases for manual review."""
    return review.build_alert_cases(get_scored_fact(spark, data_dir))


def merchant_review_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by flagged amount in each category."""
    return review.merchant_priorities(
        get_scored_fact(spark, data_dir), read_table(spark, data_dir, "wh_merchant")
    )


def customer_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's spending and alerts for investigators."""
    return review.build_customer_profiles(
        get_scored_fact(spark, data_dir), read_table(spark, data_dir, "wh_customer")
    )


def approx_flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and flagged customers per day, per month and overall."""
    return estimates.estimate_distinct_customers(get_scored_fact(spark, data_dir))
