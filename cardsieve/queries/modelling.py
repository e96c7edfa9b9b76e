"""Queries that build the full star schema and its individual tables."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import star
from cardsieve.operators.integrity import union_by_name
from cardsieve.plans.curate import curate_table, publish_star
from cardsieve.queries.inputs import read_flat_transactions, create_scratch_output
from cardsieve.schemas import FACT_TABLE, RAW_SCHEMA
from cardsieve.sources.catalog import register_parquet
from cardsieve.sources.raw_zone import RAW_TABLE
from cardsieve.sources.scratch import scratch_database
from cardsieve.sources.tables import read_star, table_path


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the flat table into a fact table and five dimensions, write them as CSV and return the fact table."""
    return publish_star(
        read_flat_transactions(spark, data_dir),
        create_scratch_output(spark, "star"),
        "csv",
    )[FACT_TABLE]


def curate_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog raw data, clean it with approximate medians, write a Parquet star schema and return the fact table."""
    with scratch_database(spark) as database:
        table_name = f"{database}.{RAW_TABLE}"
        register_parquet(spark, table_name, table_path(data_dir, RAW_TABLE), RAW_SCHEMA)
        return curate_table(table_name, create_scratch_output(spark, "curated"))[
            FACT_TABLE
        ]


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the flat table, with one row per customer."""
    return star.build_customer_dimension(read_flat_transactions(spark, data_dir))


def build_dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension from the flat table, with one row per merchant including its operating country."""
    return star.build_merchant_dimension(read_flat_transactions(spark, data_dir))


def build_location_channel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the flat table's countries and channels in sorted order."""
    flat_df = read_flat_transactions(spark, data_dir)
    return union_by_name(
        dimension.as_members(dimension.build(flat_df))
        for dimension in star.SURROGATE_KEY_DIMENSIONS
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per distinct transaction date."""
    return star.build_date_dimension(read_flat_transactions(spark, data_dir))


def transaction_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized view of every warehouse transaction joined to all five dimensions."""
    return star.build_transaction_details(read_star(spark, data_dir))
