"""Input readers and scratch output helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.labels import get_fraud_customer_histories, with_fraud_labels
from cardsieve.operators.signals import score
from cardsieve.operators.skew import hot_keys
from cardsieve.session import run_concurrently
from cardsieve.sources.releases import Output
from cardsieve.sources.scratch import create_scratch_dir
from cardsieve.sources.tables import (
    read_as_stored,
    read_star,
    read_table,
    read_tables,
    table_version,
)
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.facts import Baselines


def read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def delivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw transactions, including rows with out-of-range numbers, for jobs that quarantine them."""
    return read_as_stored(spark, data_dir, "raw_transactions")


def read_flat_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flat_transactions")


def staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_fact")


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wh_fact")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fraud_labels")


def read_scoring_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the fact table and the location and channel dimensions."""
    return read_tables(spark, data_dir, "wh_fact", "wh_location", "wh_channel")


def get_scored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table with fraud signals and risk scores."""
    return score(*read_scoring_tables(spark, data_dir))


def get_scored_fraud_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scored transactions of customers with confirmed fraud, for fraud-only reports."""
    fact_df, locations_df, channels_df = read_scoring_tables(spark, data_dir)
    # Detect hot keys on the stored fact table so that the joins that filter it run only once.
    histories_df, hot_customers = run_concurrently(
        spark,
        lambda: get_fraud_customer_histories(fact_df, labels(spark, data_dir)),
        lambda: hot_keys(fact_df, "customer_id"),
    )
    return score(histories_df, locations_df, channels_df, hot=hot_customers)


def get_labeled_scored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored fact table with each transaction's fraud label."""
    return with_fraud_labels(get_scored_fact(spark, data_dir), labels(spark, data_dir))


def get_labeled_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscored fact table with each transaction's fraud label."""
    return with_fraud_labels(fact_rows(spark, data_dir), labels(spark, data_dir))


def get_cached_baselines(store: Output, data_dir: str) -> Baselines:
    """Return baselines for the fact table in ``data_dir``, cached in ``store`` until the table changes."""
    version = table_version(store.spark, data_dir, "wh_fact")
    fact_df, channels_df = read_tables(store.spark, data_dir, "wh_fact", "wh_channel")
    return Baselines.stored_in(store, fact_df, version, channels_df)


def create_scratch_output(spark: SparkSession, purpose: str) -> Output:
    """Create an empty, temporary release store that lasts until the application exits."""
    return Output(spark, create_scratch_dir(spark, purpose))


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a temporary warehouse seeded with copies of the given tables."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    return (
        warehouse.replace(read_star(spark, data_dir, *tables)) if tables else warehouse
    )
