"""Fraud labels from investigations. Used for evaluation and training, never for scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import is_true
from cardsieve.operators.skew import fits_broadcast, filter_matching_keys


def get_confirmed_frauds(labels_df: DataFrame) -> DataFrame:
    """Return one row per transaction with any positive fraud label, keeping the minimum ``fraud_type``.

    Adds a broadcast hint if the positive labels, an upper bound on the result size, are small enough.
    """
    positive_labels_df = labels_df.filter("is_fraud").select(
        "transaction_id", "fraud_type"
    )
    frauds_df = positive_labels_df.groupBy("transaction_id").agg(
        F.min("fraud_type").alias("fraud_type")
    )
    return F.broadcast(frauds_df) if fits_broadcast(positive_labels_df) else frauds_df


def with_fraud_labels(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add ``is_fraud`` and ``fraud_type`` without dropping or duplicating rows. Unlabeled rows count as legitimate."""
    frauds_df = get_confirmed_frauds(labels_df).withColumn("is_fraud", F.lit(True))
    return df.join(frauds_df, "transaction_id", "left").withColumn(
        "is_fraud", is_true(F.col("is_fraud"))
    )


def filter_confirmed_frauds(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Filter to confirmed frauds and add their ``fraud_type``."""
    return df.join(get_confirmed_frauds(labels_df), "transaction_id")


def get_fraud_customer_histories(fact_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return confirmed frauds and their customers' other transactions, which are needed to score them."""
    frauds_df = filter_confirmed_frauds(fact_df, labels_df).select(*fact_df.columns)
    histories_df = filter_matching_keys(
        fact_df, frauds_df, "customer_id", salt="transaction_id"
    )
    return histories_df.unionByName(frauds_df.filter(F.isnull("customer_id")))


def find_label_conflicts(labels_df: DataFrame) -> DataFrame:
    """Find transactions labeled both fraudulent and legitimate, or confirmed with multiple fraud types."""
    label_counts_df = labels_df.groupBy("transaction_id").agg(
        F.count_if("is_fraud").alias("confirmed"),
        F.count_if(~F.col("is_fraud")).alias("cleared"),
        F.count_distinct(F.when(F.col("is_fraud"), F.col("fraud_type"))).alias(
            "fraud_types"
        ),
    )
    return label_counts_df.filter(
        ((F.col("confirmed") > 0) & (F.col("cleared") > 0)) | (F.col("fraud_types") > 1)
    )
