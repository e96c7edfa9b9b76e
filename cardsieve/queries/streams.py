"""Streaming queries. Each replays a stored table in several batches and restarts the job between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.money import sum_amounts
from cardsieve.functions.text import fill_unknown
from cardsieve.queries.inputs import (
    fact_rows,
    read_raw_transactions,
    create_scratch_output,
    create_scratch_warehouse,
    staged_rows,
    get_cached_baselines,
)
from cardsieve.sources.scratch import create_scratch_dir
from cardsieve.sources.tables import read_table
from cardsieve.streaming import alerts, deliveries, facts
from cardsieve.streaming.replay import replay


def stream_land_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform incoming exports, parse their timestamps and append them to a landing table exactly once."""
    output_dir = create_scratch_dir(spark, "landing")
    replay(
        read_raw_transactions(spark, data_dir),
        "dt",
        lambda source: deliveries.land_exports(spark, source, output_dir),
    )
    return deliveries.read_landing_table(spark, output_dir)


def stream_dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming transactions, regardless of how late a duplicate arrives."""
    output = create_scratch_output(spark, "deduplicated")
    replay(
        read_raw_transactions(spark, data_dir),
        "dt",
        lambda source: deliveries.deduplicate_deliveries(source, output),
    )
    return output.read(deliveries.FIRST_DELIVERIES_TABLE).select(
        "transaction_id",
        "row_id",
        "dt",
        "customer_id",
        "merchant_id",
        "transaction_datetime",
        "amount",
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of data quality issues and late rows per delivery date as exports arrive."""
    output = create_scratch_output(spark, "monitor")
    replay(
        read_raw_transactions(spark, data_dir),
        "dt",
        lambda source: deliveries.monitor_quality(source, output),
    )
    return output.read(deliveries.DAILY_FAULTS_TABLE)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged batches into the fact table as they arrive, and return its daily totals."""
    warehouse = create_scratch_warehouse(spark, data_dir, "wh_fact")
    replay(
        staged_rows(spark, data_dir),
        "load_date",
        lambda source: facts.upsert_fact_stream(source, warehouse),
    )
    by_date = warehouse.fact().groupBy(fill_unknown("date_id").alias("date_id"))
    return by_date.agg(
        F.count("*").alias("transactions"), sum_amounts("amount").alias("amount_total")
    )


def stream_baseline_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional scores for incoming staged rows against customer baselines from the warehouse."""
    output = create_scratch_output(spark, "provisional")
    baselines = get_cached_baselines(output, data_dir)
    replay(
        staged_rows(spark, data_dir),
        "load_date",
        lambda source: facts.score_fact_stream(source, output, baselines),
    )
    return output.read(facts.PROVISIONAL_TABLE)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit velocity alerts from the raw stream, handling duplicate and late rows."""
    output = create_scratch_output(spark, "bursts")
    replay(
        read_raw_transactions(spark, data_dir),
        "dt",
        lambda source: alerts.emit_velocity_alerts(source, output),
    )
    return output.read(alerts.ALERTS_TABLE).select(
        "transaction_id", "customer_id", "transaction_ts"
    )


def stream_geo_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit impossible-travel alerts for incoming fact rows, keeping each customer's last country as state."""
    output = create_scratch_output(spark, "travel")
    locations_df = read_table(spark, data_dir, "wh_location")
    replay(
        fact_rows(spark, data_dir),
        "date_id",
        lambda source: alerts.emit_geo_alerts(source, output, locations_df),
    )
    return output.read(alerts.ALERTS_TABLE)
