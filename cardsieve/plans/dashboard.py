"""Build and publish the tables for the risk manager's dashboard."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardsieve.functions.times import to_date_id
from cardsieve.operators import exposure, grading, review
from cardsieve.operators.labels import with_fraud_labels
from cardsieve.operators.quality import run_fact_checks
from cardsieve.operators.signals import SIGNALS, score
from cardsieve.schemas import FACT_SCHEMA, FACT_TABLE, TEXT, build_schema
from cardsieve.session import row_counts, create_small_dataframe
from cardsieve.sources.releases import Output
from cardsieve.sources.scratch import stage

CONTENTS_SCHEMA = build_schema(table_name=TEXT, question=TEXT, row_count=LongType())

_SCORED_COLUMNS = (
    *FACT_SCHEMA.names,
    "transaction_ts",
    "second",
    "day",
    "country",
    *SIGNALS,
    "risk_score",
)


def build_dashboard_tables(
    star: Mapping[str, DataFrame], labels: DataFrame
) -> dict[str, tuple[str, DataFrame]]:
    """Map each dashboard table name to the question it answers and its DataFrame.

    The fact table is scored, labelled and materialized once. Each table then reads only the columns it needs.
    """
    customers = star["wh_customer"]
    merchants = star["wh_merchant"]
    locations = star["wh_location"]
    channels = star["wh_channel"]
    scored = score(star[FACT_TABLE], locations, channels).select(*_SCORED_COLUMNS)
    labelled = stage(with_fraud_labels(scored, labels).drop("fraud_type"), "graded")
    date_dim = star["wh_date"].drop("full_date")
    trend = grading.daily_trend(labelled).withColumn(
        "date_id", to_date_id(F.col("full_date"))
    )
    return {
        "threshold_tradeoff": (
            "What does each threshold catch, at what cost?",
            grading.threshold_sweep(labelled),
        ),
        "detection_by_type": (
            "Which kinds of fraud get caught?",
            grading.detection_by_type(labelled, labels),
        ),
        "missed_frauds": (
            "Which frauds got through?",
            grading.missed_frauds(labelled, labels),
        ),
        "signal_triggers": (
            "How often does each signal fire?",
            grading.compute_trigger_rates(labelled, customers),
        ),
        "signal_reliability": (
            "Which signals point to fraud?",
            grading.signal_reliability(labelled),
        ),
        "signal_combinations": (
            "Which patterns of signals point to fraud?",
            grading.compute_combination_rates(labelled),
        ),
        "customer_false_alarms": (
            "How many honest customers get bothered?",
            grading.customer_false_alarms(labelled),
        ),
        "daily_trend": (
            "How are volume and alerts developing?",
            trend.join(date_dim, "date_id", "left"),
        ),
        "fraud_by_channel": (
            "Which channels carry the fraud?",
            exposure.compute_exposure_by_channel(labelled, channels),
        ),
        "fraud_by_category": (
            "Which merchant categories carry it?",
            exposure.compute_exposure_by_category(labelled, merchants),
        ),
        "fraud_by_country": (
            "Does it cluster by place?",
            exposure.compute_exposure_by_country(labelled, locations),
        ),
        "fraud_by_time": (
            "Does it cluster by time?",
            exposure.compute_exposure_by_time(labelled),
        ),
        "fraud_by_amount": (
            "Does it cluster by size?",
            exposure.compute_exposure_by_amount_band(labelled),
        ),
        "fraud_by_risk_class": (
            "Do risk classes predict it?",
            exposure.compute_exposure_by_risk_class(labelled, star),
        ),
        "review_cases": (
            "What is waiting for manual review?",
            review.build_alert_cases(labelled),
        ),
        "merchant_priorities": (
            "Which merchants need a look first?",
            review.merchant_priorities(labelled, merchants),
        ),
        "data_quality": ("Can these numbers be trusted?", run_fact_checks(labelled)),
    }


def refresh_dashboard(
    star: Mapping[str, DataFrame],
    labels: DataFrame,
    output: Output,
    database: str | None = None,
) -> DataFrame:
    """Publish all dashboard tables in one release to keep them consistent, and return a table of contents.

    If ``database`` is set, its catalog tables are updated to point to the new release.
    """
    tables = build_dashboard_tables(star, labels)
    with output.publishing() as draft:
        stored = draft.write_all({name: df for name, (_, df) in tables.items()})
        counts = draft.notes["row_counts"] = row_counts(stored)
    if database:
        output.register(database, stored)
    contents = (
        {"table_name": name, "question": question, "row_count": counts[name]}
        for name, (question, _) in tables.items()
    )
    return create_small_dataframe(output.spark, contents, CONTENTS_SCHEMA)
