"""Rules and models fitted to the warehouse, as challengers to the two-signal rule."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.models import anomalies, rules, supervised
from cardsieve.queries.inputs import (
    get_labeled_scored_fact,
    labels,
    read_scoring_tables,
)
from cardsieve.sources.tables import read_star


def greedy_rule_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select signal combinations that detect fraud within a 2% false positive rate budget."""
    return rules.fit_greedy_rules(get_labeled_scored_fact(spark, data_dir))


def learned_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weight for each signal as an alternative to equal weighting."""
    return rules.fit_signal_weights(get_labeled_scored_fact(spark, data_dir))


def learned_fraud_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fraud probabilities for the last three weeks of transactions with a model trained on earlier data."""
    star_tables = read_star(
        spark,
        data_dir,
        "wh_fact",
        "wh_customer",
        "wh_merchant",
        "wh_location",
        "wh_channel",
    )
    return supervised.predict_fraud_probabilities(star_tables, labels(spark, data_dir))


def learned_fraud_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of each fraud in the last three weeks from earlier labeled cases."""
    return supervised.fraud_types(
        *read_scoring_tables(spark, data_dir), labels(spark, data_dir)
    )


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised model of card behavior and return an anomaly score for each transaction."""
    return anomalies.anomaly_scores(*read_scoring_tables(spark, data_dir))
