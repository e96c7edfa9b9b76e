"""Rule performance and fraud exposure reports, based on labels from fraud investigations."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import exposure, grading
from cardsieve.operators.cleaning import CleaningPipeline
from cardsieve.operators.history import UsualCountry
from cardsieve.operators.labels import filter_confirmed_frauds, with_fraud_labels
from cardsieve.operators.links import build_link_groups
from cardsieve.operators.signals import score
from cardsieve.plans.curate import curate
from cardsieve.plans.dashboard import refresh_dashboard
from cardsieve.queries.inputs import (
    fact_rows,
    get_labeled_scored_fact,
    labels,
    get_labeled_fact,
    read_raw_transactions,
    get_scored_fraud_customer_rows,
    read_scoring_tables,
    create_scratch_output,
)
from cardsieve.sources.tables import read_star, read_table


def exports_to_detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detection report end to end: clean, model and score raw transactions, then evaluate the rule."""
    star_tables = curate(
        read_raw_transactions(spark, data_dir), create_scratch_output(spark, "curated")
    )
    scored_df = score(
        star_tables["wh_fact"], star_tables["wh_location"], star_tables["wh_channel"]
    )
    return grading.detection_report(
        with_fraud_labels(scored_df, labels(spark, data_dir))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare detection and false positive rates at each signal count threshold."""
    return grading.threshold_sweep(get_labeled_scored_fact(spark, data_dir))


def detection_by_fraud_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rule's detection rate by fraud type."""
    return grading.detection_by_type(
        get_scored_fraud_customer_rows(spark, data_dir), labels(spark, data_dir)
    )


def signal_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's precision, recall and lift, and the impact of removing it from the rule."""
    return grading.signal_reliability(get_labeled_scored_fact(spark, data_dir))


def signal_combination_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each observed combination of signals."""
    return grading.compute_combination_rates(get_labeled_scored_fact(spark, data_dir))


def missed_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List confirmed frauds that the rule does not flag (false negatives)."""
    return grading.missed_frauds(
        get_scored_fraud_customer_rows(spark, data_dir), labels(spark, data_dir)
    )


def customer_false_alarm_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers with no confirmed fraud who would be flagged at each threshold."""
    return grading.customer_false_alarms(get_labeled_scored_fact(spark, data_dir))


def signal_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule over a grid of thresholds for the amount, velocity and geo mismatch signals."""
    return grading.parameter_sweep(get_labeled_scored_fact(spark, data_dir))


def location_signal_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule's detection and false positive rates across location signal definitions."""
    labeled_df = with_fraud_labels(
        score(*read_scoring_tables(spark, data_dir), also=(UsualCountry(),)),
        labels(spark, data_dir),
    )
    return grading.evaluate_location_signals(
        labeled_df, read_table(spark, data_dir, "wh_customer")
    )


def frauds_altered_by_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """List frauds with amounts changed by cleaning. Treating a real spike as a data entry error masks its signal."""
    return filter_confirmed_frauds(
        CleaningPipeline(read_raw_transactions(spark, data_dir)).altered_amounts(),
        labels(spark, data_dir),
    )


def daily_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trends in transaction volume, alerts and detection rate."""
    return grading.daily_trend(get_labeled_scored_fact(spark, data_dir))


def fraud_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by channel."""
    return exposure.compute_exposure_by_channel(
        get_labeled_fact(spark, data_dir), read_table(spark, data_dir, "wh_channel")
    )


def channel_exposure_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise fraud rate ratios between channels."""
    return exposure.compute_channel_ratios(
        get_labeled_fact(spark, data_dir), read_table(spark, data_dir, "wh_channel")
    )


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank merchant categories by fraud rate."""
    return exposure.compute_exposure_by_category(
        get_labeled_fact(spark, data_dir), read_table(spark, data_dir, "wh_merchant")
    )


def fraud_rate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by hour, day of week and weekend versus weekday."""
    return exposure.compute_exposure_by_time(get_labeled_fact(spark, data_dir))


def fraud_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by transaction country."""
    return exposure.compute_exposure_by_country(
        get_labeled_fact(spark, data_dir), read_table(spark, data_dir, "wh_location")
    )


def fraud_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by transaction amount band."""
    return exposure.compute_exposure_by_amount_band(get_labeled_fact(spark, data_dir))


def risk_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud exposure by customer risk segment and merchant risk tier, with subtotals."""
    star_tables = read_star(spark, data_dir, "wh_fact", "wh_customer", "wh_merchant")
    return exposure.compute_exposure_by_risk_class(
        get_labeled_fact(spark, data_dir), star_tables
    )


def fraud_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group confirmed frauds that share customers or merchants, so they can be investigated together."""
    return build_link_groups(
        filter_confirmed_frauds(fact_rows(spark, data_dir), labels(spark, data_dir))
    )


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard tables in a single release and return their manifest."""
    return refresh_dashboard(
        read_star(spark, data_dir),
        labels(spark, data_dir),
        create_scratch_output(spark, "dashboard"),
    )
