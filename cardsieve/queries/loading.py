"""Loading the warehouse: in full, by batch and daily."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators.star import build_customer_dimension, build_merchant_dimension
from cardsieve.plans import full_load, loads
from cardsieve.plans.daily import DailyRun
from cardsieve.queries.inputs import (
    read_flat_transactions,
    read_raw_transactions,
    create_scratch_output,
    create_scratch_warehouse,
    staged_rows,
)
from cardsieve.sources.raw_zone import get_latest_delivery_date
from cardsieve.sources.scratch import scratch_database
from cardsieve.sources.tables import read_star
from cardsieve.sources.warehouse import Warehouse


def load_warehouse_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from CSV extracts of its six tables, and return each one's control totals."""
    extract_store = create_scratch_output(spark, "extracts")
    full_load.export_extracts(read_star(spark, data_dir), extract_store)
    with scratch_database(spark) as database:
        return full_load.load_full(
            extract_store, create_scratch_warehouse(spark, data_dir), database
        )


def daily_warehouse_run(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Run the daily pipeline, by default for the latest export, and return the loaded fact table."""
    raw_df = read_raw_transactions(spark, data_dir)
    warehouse = create_scratch_warehouse(
        spark, data_dir, "wh_fact", "wh_location", "wh_channel"
    )
    DailyRun(
        raw_df,
        run_date or get_latest_delivery_date(raw_df),
        create_scratch_output(spark, "curated"),
        warehouse,
    ).run()
    return warehouse.fact()


def upsert_fact_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged batches by transaction ID and return the updated fact table."""
    return loads.upsert_batches(
        create_scratch_warehouse(spark, data_dir, "wh_fact"),
        staged_rows(spark, data_dir),
    )


def resume_batch_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure in the middle batch of a catch-up load, resume the load and return its log."""
    staged_df = staged_rows(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir, "wh_fact")
    load_dates = sorted(
        row.load_date for row in staged_df.select("load_date").distinct().collect()
    )

    def fail_on_middle_batch(load_date: date) -> None:
        if load_date == load_dates[len(load_dates) // 2]:
            raise InterruptedError(f"Stopped during the batch of {load_date}")

    with suppress(InterruptedError):
        loads.load_pending_batches(
            warehouse, staged_df, before_publish=fail_on_middle_batch
        )
    load_log_df = loads.load_pending_batches(
        Warehouse(spark, warehouse.path), staged_df
    )
    return load_log_df.select(
        "load_date", "staged_rows", "replaced", "inserted", "rows_after"
    )


def gated_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only staged batches that pass data quality checks and return validation results for all batches."""
    load_log_df = loads.load_pending_batches(
        create_scratch_warehouse(spark, data_dir, "wh_fact"),
        staged_rows(spark, data_dir),
        gated=True,
    )
    return load_log_df.drop("failed_checks", "replaced", "inserted")


def merge_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the customer dimension (SCD Type 1) and report each customer's change type."""
    incoming_df = build_customer_dimension(read_flat_transactions(spark, data_dir))
    return loads.merge_dimension(
        create_scratch_warehouse(spark, data_dir, "wh_customer"),
        "wh_customer",
        incoming_df,
    )


def merge_merchant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the merchant dimension (SCD Type 1) and report each merchant's change type."""
    incoming_df = build_merchant_dimension(read_flat_transactions(spark, data_dir))
    return loads.merge_dimension(
        create_scratch_warehouse(spark, data_dir, "wh_merchant"),
        "wh_merchant",
        incoming_df,
    )


def extend_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to new countries and channels, preserving existing keys."""
    warehouse = create_scratch_warehouse(spark, data_dir, "wh_location", "wh_channel")
    return loads.extend_keys(warehouse, read_flat_transactions(spark, data_dir))
