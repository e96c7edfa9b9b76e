"""Ingest and clean exports into the flat table, end to end or one step at a time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.times import matched_format
from cardsieve.operators import impute
from cardsieve.operators.cleaning import CleaningPipeline, compute_restatements
from cardsieve.operators.conform import conform, with_parsed_time
from cardsieve.operators.dedupe import first_deliveries, deduplicate_with_copy_stats
from cardsieve.operators.profiling import count_missing_values
from cardsieve.operators.reconcile import build_reconciliation_report
from cardsieve.plans.curate import publish_flat, reprocess_flat
from cardsieve.plans.ingest import QUARANTINE_TABLE, ingest_exports
from cardsieve.queries.inputs import read_raw_transactions, create_scratch_output
from cardsieve.schemas import CATEGORICALS
from cardsieve.sources import exports, raw_zone
from cardsieve.sources.releases import Output
from cardsieve.sources.scratch import create_scratch_dir
from cardsieve.sources.tables import read_table


def _ingest_to_scratch(spark: SparkSession, data_dir: str) -> Output:
    landing_dir = create_scratch_dir(spark, "landing")
    raw_store = create_scratch_output(spark, "raw-zone")
    exports.restore_export_files(
        read_table(spark, data_dir, "export_lines"), landing_dir
    )
    ingest_exports(landing_dir, raw_store)
    return raw_store


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV exports into one typed raw table, quarantining malformed records."""
    return _ingest_to_scratch(spark, data_dir).read(raw_zone.RAW_TABLE).drop("row_id")


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quarantined records with their source file and rejection reason, so the bank can resend them."""
    return _ingest_to_scratch(spark, data_dir).read(QUARANTINE_TABLE)


def extract_daily_export(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Extract one day's rows from the raw zone (the latest day by default), failing if that export is missing."""
    raw = read_raw_transactions(spark, data_dir)
    published_raw = raw_zone.publish_raw_table(
        raw, create_scratch_output(spark, "raw-zone")
    )
    return raw_zone.extract_day(
        published_raw, run_date or raw_zone.get_latest_delivery_date(raw)
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw rows into the flat table, with one row per transaction."""
    return publish_flat(
        read_raw_transactions(spark, data_dir), create_scratch_output(spark, "curated")
    )


def conform_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw categorical columns to their canonical values."""
    return conform(read_raw_transactions(spark, data_dir)).select(
        "row_id", *CATEGORICALS
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw timestamp and report which of the two formats matched."""
    format_col = matched_format(
        F.col("transaction_datetime"), F.col("transaction_ts")
    ).alias("matched_format")
    return with_parsed_time(read_raw_transactions(spark, data_dir)).select(
        "row_id", "transaction_ts", format_col
    )


def fill_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing countries from the same merchant's other rows."""
    imputed = impute.impute_countries(read_raw_transactions(spark, data_dir))
    return imputed.select("row_id", "merchant_id", "transaction_country", "was_filled")


def fill_missing_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing tenures with the customer's first non-null value."""
    imputed = impute.impute_tenures(read_raw_transactions(spark, data_dir))
    return imputed.select(
        "row_id", "customer_id", "customer_tenure_months", "was_filled"
    )


def repair_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing, negative and 100x-inflated amounts, flagging the corrections applied to each row."""
    repaired = impute.repair_amounts(read_raw_transactions(spark, data_dir))
    return repaired.select(
        "row_id",
        "amount",
        "customer_median",
        "was_filled",
        "was_negative",
        "was_scaled",
    )


def dedupe_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the first record with its occurrence count and a conflict flag."""
    return deduplicate_with_copy_stats(read_raw_transactions(spark, data_dir))


def reconcile_entity_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile categories, risk tiers and risk segments by majority vote, and count the overridden rows."""
    return build_reconciliation_report(
        conform(first_deliveries(read_raw_transactions(spark, data_dir)))
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audit counts for a cleaning run: input and output rows, repaired values and remaining missing values."""
    return CleaningPipeline(read_raw_transactions(spark, data_dir)).audit()


def cleaned_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values remaining in each column after cleaning."""
    return count_missing_values(
        CleaningPipeline(read_raw_transactions(spark, data_dir)).flat_table()
    )


def restatements_after_new_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned values of historical transactions that change when the latest export is included."""
    raw = read_raw_transactions(spark, data_dir)
    return compute_restatements(
        raw, is_new=F.col("dt") >= raw_zone.get_latest_delivery_date(raw)
    )


def reprocess_with_changed_rule(
    spark: SparkSession, data_dir: str, factor: float = 20
) -> DataFrame:
    """Reprocess the full history with a different entry-error factor and list the changed amounts."""
    return reprocess_flat(
        read_raw_transactions(spark, data_dir),
        create_scratch_output(spark, "curated"),
        factor,
    )
