"""Data quality checks for deliveries, batches and the loaded fact table. None of them modifies data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.errors import QualityError
from cardsieve.functions.measures import explode_records, is_true, build_struct, total
from cardsieve.functions.records import (
    BAD_NUMBER,
    WRONG_FIELD_COUNT,
    extract_partition_date,
    fault,
)
from cardsieve.schemas import MONEY_TOTAL

# A day's row count is anomalous if it is below the daily median divided by this factor or above the median times it.
VOLUME_TOLERANCE = 2


def _is_low_volume(count_col: str) -> Column:
    return F.col(count_col) < F.col("median_count") / VOLUME_TOLERANCE


def _is_high_volume(count_col: str) -> Column:
    return F.col(count_col) > F.col("median_count") * VOLUME_TOLERANCE


def _with_median_count(daily_counts: DataFrame, count_col: Column | str) -> DataFrame:
    """Add the exact median of ``count_col`` as ``median_count``. Expects one row per calendar day."""
    return daily_counts.withColumn(
        "median_count", F.median(count_col).over(Window.partitionBy())
    )


def audit_export_files(lines: DataFrame) -> DataFrame:
    """Count records and parse errors per export file. A file without records is a placeholder for a missing day."""
    is_record = (F.col("line_no") > 1) & (F.col("line_text") != "")
    error_counts = [
        F.count_if(F.col("fault") == kind).alias(kind)
        for kind in (WRONG_FIELD_COUNT, BAD_NUMBER)
    ]
    file_stats = (
        lines.withColumn("fault", F.when(is_record, fault(F.col("line_text"))))
        .groupBy("file_path")
        .agg(F.count_if(is_record).alias("records"), *error_counts)
    )
    has_errors = F.col(WRONG_FIELD_COUNT) + F.col(BAD_NUMBER) > 0
    return file_stats.select(
        "file_path",
        extract_partition_date(F.col("file_path")).alias("dt"),
        "records",
        WRONG_FIELD_COUNT,
        F.col(BAD_NUMBER).alias("bad_numbers"),
        F.when(F.col("records") == 0, "empty")
        .when(has_errors, "damaged")
        .otherwise("ok")
        .alias("status"),
    )


def check_daily_volumes(raw: DataFrame) -> DataFrame:
    """Classify the volume of each calendar day in the delivery period as 'missing', 'low', 'high' or 'ok'."""
    deliveries = _with_median_count(
        raw.groupBy(F.col("dt").alias("delivered")).count(), "count"
    )
    end_date = F.coalesce(
        F.date_sub(F.lead("delivered").over(Window.orderBy("delivered")), 1),
        "delivered",
    )
    calendar = deliveries.withColumn("until", end_date).withColumn(
        "dt", F.explode(F.sequence("delivered", "until"))
    )
    days = calendar.withColumn(
        "row_count",
        F.when(F.col("dt") == F.col("delivered"), F.col("count")).otherwise(0),
    )
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(_is_low_volume("row_count"), "low")
        .when(_is_high_volume("row_count"), "high")
        .otherwise("ok")
    )
    return days.select("dt", "row_count", "median_count", status.alias("status"))


def run_fact_checks(fact: DataFrame) -> DataFrame:
    """Check for negative amounts, null customer IDs and anomalous daily volumes in a single pass.

    A fact table with no amounts fails, so that an empty load can't pass unnoticed.
    """
    days = fact.groupBy("date_id").agg(
        F.count("*").alias("count"),
        F.min("amount").alias("min_amount"),
        F.count_if(F.isnull("customer_id")).alias("null_customers"),
    )
    days = _with_median_count(
        days.withColumn("count", F.when(F.isnotnull("date_id"), F.col("count"))),
        "count",
    )
    metrics = days.agg(
        F.min("min_amount").alias("min_amount"),
        total("null_customers").alias("null_customer_id"),
        F.count_if(_is_low_volume("count") | _is_high_volume("count")).alias(
            "daily_row_count"
        ),
    )
    pass_conditions = {
        "min_amount": is_true(F.col("min_amount") >= 0),
        "null_customer_id": F.col("null_customer_id") == 0,
        "daily_row_count": F.col("daily_row_count") == 0,
    }
    checks = [
        build_struct(
            check_name=name, check_value=F.col(name).cast(MONEY_TOTAL), passed=condition
        )
        for name, condition in pass_conditions.items()
    ]
    return metrics.select(explode_records(checks))


def run_row_checks(fact: DataFrame) -> DataFrame:
    """Run the checks a daily run must pass. Volume is excluded because late-arriving rows create low-volume days."""
    return run_fact_checks(fact).filter(F.col("check_name") != "daily_row_count")


def is_invalid_row() -> Column:
    """Return whether a fact row would by itself cause ``run_row_checks`` to report a failure."""
    return F.isnull("customer_id") | (F.col("amount") < 0)


def enforce_checks(checks: DataFrame) -> None:
    """Raise a ``QualityError`` listing every failed check, if there are any."""
    failed = [
        f"{check.check_name} ({check.check_value})"
        for check in checks.collect()
        if not check.passed
    ]
    if failed:
        raise QualityError(f"Failed checks: {', '.join(failed)}")


def run_batch_checks(staged: DataFrame) -> DataFrame:
    """Return one row per staged batch with its violation counts and the names of its ``failed_checks``."""
    transaction_stats = staged.groupBy("load_date", "transaction_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("amount") < 0).alias("negative_amounts"),
        F.count_if(F.isnull("customer_id")).alias("null_customers"),
        F.count("amount").alias("known_amounts"),
    )
    batch_stats = transaction_stats.groupBy("load_date").agg(
        F.sum("rows").alias("staged_rows"),
        *(
            F.sum(name).alias(name)
            for name in ("negative_amounts", "null_customers", "known_amounts")
        ),
        F.sum(F.col("rows") - 1).alias("repeated_ids"),
    )
    volume_ok = ~(_is_low_volume("staged_rows") | _is_high_volume("staged_rows"))
    failures = {
        name: F.col(name) > 0
        for name in ("negative_amounts", "null_customers", "repeated_ids")
    }
    failures |= {"volume": ~volume_ok, "no_amounts": F.col("known_amounts") == 0}
    failed_checks = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in failures.items()))
    )
    with_median = _with_median_count(batch_stats, "staged_rows")
    return with_median.withColumns(
        {"volume_ok": volume_ok, "failed_checks": failed_checks}
    ).drop("known_amounts", "median_count")
