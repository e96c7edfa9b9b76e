"""Export profiling and data quality checks for every stage, from source files to the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import estimates, integrity, profiling, quality
from cardsieve.operators.conform import conform
from cardsieve.operators.labels import find_label_conflicts
from cardsieve.queries.inputs import (
    fact_rows,
    read_flat_transactions,
    labels,
    read_raw_transactions,
    staged_rows,
)
from cardsieve.schemas import (
    DIMENSION_SCHEMAS,
    EXPORT_SCHEMA,
    STAR_TABLE_SCHEMAS,
    primary_key,
)
from cardsieve.sources.tables import read_star, read_table

# Expected unique key columns for each table.
KEYS = {
    "raw_transactions": ["transaction_id"],
    "flat_transactions": ["transaction_id"],
    "staged_fact": ["load_date", "transaction_id"],
} | {name: [primary_key(name)] for name in STAR_TABLE_SCHEMAS}


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed records per export file and flag files with no records."""
    return quality.audit_export_files(read_table(spark, data_dir, "export_lines"))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag delivery dates that are missing or have unusually low or high row counts."""
    return quality.check_daily_volumes(read_raw_transactions(spark, data_dir))


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per export column, treating blank and 'nan' categories as missing."""
    return profiling.count_missing_values(
        conform(read_raw_transactions(spark, data_dir)).select(*EXPORT_SCHEMA.names)
    )


def profile_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the spelling variants of each categorical value and flag values outside the documented domain."""
    return profiling.summarize_category_values(read_raw_transactions(spark, data_dir))


def unparsed_timestamp_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unparseable timestamp patterns by delivery date."""
    return profiling.find_unparsed_timestamp_patterns(
        read_raw_transactions(spark, data_dir)
    )


def daily_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each day's categorical distributions relative to all previous days."""
    return profiling.compute_daily_drift(read_raw_transactions(spark, data_dir))


def amount_missingness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether amount missingness is independent of each categorical column."""
    return profiling.compute_amount_missingness(read_raw_transactions(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the raw amounts, including the median."""
    return estimates.estimate_amount_quantiles(read_raw_transactions(spark, data_dir))


def approx_customer_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's median spend, the baseline for detecting entry errors."""
    return estimates.estimate_customer_medians(read_raw_transactions(spark, data_dir))


def warehouse_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the loaded fact table for negative amounts, null customer IDs and anomalous daily row counts."""
    return quality.run_fact_checks(fact_rows(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that keys are unique at every stage."""
    return integrity.union_by_name(
        integrity.check_key_uniqueness(name, read_table(spark, data_dir, name), key)
        for name, key in KEYS.items()
    )


def orphan_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the foreign keys of the loaded and staged fact tables against the dimensions."""
    facts = {
        "wh_fact": fact_rows(spark, data_dir),
        "staged_fact": staged_rows(spark, data_dir),
    }
    return integrity.orphan_keys(facts, read_star(spark, data_dir, *DIMENSION_SCHEMAS))


def new_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and merchants of the flat table that the warehouse has never seen."""
    flat = read_flat_transactions(spark, data_dir)
    return integrity.union_by_name(
        integrity.find_new_members(
            flat, entity, read_table(spark, data_dir, f"wh_{entity}"), f"{entity}_id"
        )
        for entity in ("customer", "merchant")
    )


def customer_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with conflicting attribute values in the flat table."""
    return integrity.find_customer_conflicts(read_flat_transactions(spark, data_dir))


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions with conflicting fraud labels, since all evaluation uses the labels as ground truth."""
    return find_label_conflicts(labels(spark, data_dir))
