"""Evaluation metrics for the fraud signals and the rule that combines them.

``labeled_df`` holds scored transactions with fraud labels (see ``labels.with_fraud_labels``). Each
report pre-aggregates them in a single pass. Rates are percentages, and the false positive rate is
relative to all legitimate transactions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.measures import percent, build_struct, row_sum, total
from cardsieve.functions.text import fill_unknown
from cardsieve.operators.labels import filter_confirmed_frauds
from cardsieve.operators.signals import (
    DEFAULT_RULES,
    REVIEW_THRESHOLD,
    SIGNALS,
    usual_country_mismatch,
    home_mismatch,
    is_flagged,
    reasons,
)

THRESHOLDS = (1, 2, 3, 4)
DEFAULT_GRID = {
    "amount_factor": (3, 5, 8),
    "velocity_count": (3, 4, 5),
    "geo_hours": (1, 3, 6),
}

# Parameters that are simple thresholds on a measure, mapped to the signal each one controls.
TUNED_SIGNALS = {
    "geo_hours": "geo_mismatch",
    "amount_factor": "amount_anomaly",
    "night_end_hour": "odd_hour",
    "velocity_count": "velocity",
    "new_merchant_factor": "new_merchant_high_value",
}


def _compute_confusion_matrices(
    counts_df: DataFrame, grid: Mapping[str, Sequence[float | str]], prediction: Column
) -> DataFrame:
    """Compute a confusion matrix for each parameter combination in ``grid``.

    ``counts_df`` holds pre-aggregated transactions with ``is_fraud`` and ``count`` columns.
    ``prediction`` references the grid parameters as columns.
    """
    # A zero-count row ensures that every combination appears even when the input is empty.
    placeholder_df = counts_df.sparkSession.range(1).select(F.lit(0).alias("count"))
    expanded_df = counts_df.unionByName(placeholder_df, allowMissingColumns=True)
    for param, values in grid.items():
        expanded_df = expanded_df.withColumn(param, F.explode(F.lit(list(values))))
    is_fraud = F.col("is_fraud")
    metrics_df = expanded_df.groupBy(*grid).agg(
        total("count").alias("transactions"),
        total("count", prediction).alias("flagged"),
        total("count", prediction & is_fraud).alias("tp"),
        total("count", prediction & ~is_fraud).alias("fp"),
        total("count", ~prediction & is_fraud).alias("fn"),
        total("count", ~prediction & ~is_fraud).alias("tn"),
    )
    return metrics_df.withColumns(
        {
            "detection_rate": percent("tp", F.col("tp") + F.col("fn")),
            "false_positive_rate": percent("fp", F.col("fp") + F.col("tn")),
            "precision_pct": percent("tp", "flagged"),
        }
    )


def _evaluate_thresholds(labeled_df: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    counts_df = labeled_df.groupBy("risk_score", "is_fraud").count()
    return _compute_confusion_matrices(
        counts_df, {"threshold": thresholds}, F.col("risk_score") >= F.col("threshold")
    )


def _select_summary_metrics(metrics_df: DataFrame, *leading_cols: str) -> DataFrame:
    return metrics_df.select(
        *leading_cols,
        "flagged",
        F.col("tp").alias("caught"),
        "detection_rate",
        "false_positive_rate",
    )


def threshold_sweep(
    labeled_df: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Return the confusion matrix and derived rates for each risk score threshold."""
    return _evaluate_thresholds(labeled_df, thresholds).drop("transactions")


def detection_report(
    labeled_df: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Summarize alert volume, detection rate and false positive rate for each threshold."""
    return _select_summary_metrics(
        _evaluate_thresholds(labeled_df, thresholds), "threshold", "transactions"
    )


def parameter_sweep(
    labeled_df: DataFrame,
    grid: Mapping[str, Sequence[float]] = DEFAULT_GRID,
    threshold: int = REVIEW_THRESHOLD,
) -> DataFrame:
    """Evaluate the rule for every combination of ``SignalRules`` parameters in ``grid``.

    A single scan covers the whole grid. Each transaction is reduced to a bitmask per tuned signal,
    with one bit per parameter value, plus the number of other signals triggered.
    """
    tuned_signals = {param: TUNED_SIGNALS[param] for param in grid}

    def build_signal_bitmask(param: str) -> Column:
        signals = (
            getattr(replace(DEFAULT_RULES, **{param: value}), tuned_signals[param])()
            for value in grid[param]
        )
        return row_sum(
            F.shiftleft(signal.cast("long"), bit) for bit, signal in enumerate(signals)
        )

    def get_signal_bit(param: str) -> Column:
        bit = F.array_position(F.lit(list(grid[param])), F.col(param)) - 1
        return F.bit_get(tuned_signals[param], bit.cast("int"))

    untuned_score = row_sum(
        [F.lit(0), *(name for name in SIGNALS if name not in tuned_signals.values())]
    )
    bitmasks = [
        build_signal_bitmask(param).alias(signal)
        for param, signal in tuned_signals.items()
    ]
    counts_df = labeled_df.groupBy(
        *bitmasks, untuned_score.alias("others"), "is_fraud"
    ).count()
    return _select_summary_metrics(
        _compute_confusion_matrices(
            counts_df,
            grid,
            row_sum(["others", *map(get_signal_bit, grid)]) >= threshold,
        ),
        *grid,
    )


def evaluate_location_signals(
    labeled_df: DataFrame, customers_df: DataFrame, threshold: int = REVIEW_THRESHOLD
) -> DataFrame:
    """Evaluate the rule with each location signal definition, and with no location signal as a baseline.

    The input must have been scored with the ``UsualCountry`` measure included.
    """
    definitions = {
        "none": F.lit(0),
        "previous_transaction": F.col("geo_mismatch"),
        "usual_country": F.col("away"),
        "home_country": home_mismatch(),
    }
    non_geo_score = (F.col("risk_score") - F.col("geo_mismatch")).alias("others")
    customer_counts_df = labeled_df.groupBy(
        "customer_id",
        "country",
        "geo_mismatch",
        usual_country_mismatch().alias("away"),
        non_geo_score,
        "is_fraud",
    ).count()
    counts_df = (
        customer_counts_df.join(customers_df, "customer_id", "left")
        .groupBy(
            *(signal.alias(name) for name, signal in definitions.items()),
            "others",
            "is_fraud",
        )
        .agg(total("count").alias("count"))
    )
    location_signal = F.coalesce(
        *(F.when(F.col("definition") == name, F.col(name)) for name in definitions)
    )
    metrics_df = _compute_confusion_matrices(
        counts_df,
        {"definition": list(definitions)},
        F.col("others") + location_signal >= threshold,
    )
    return _select_summary_metrics(metrics_df, "definition")


def detection_by_type(
    scored_df: DataFrame, labels_df: DataFrame, threshold: int = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute the detection rate per fraud type. A transaction with multiple types counts toward each."""
    fraud_types_df = (
        labels_df.filter("is_fraud")
        .select("transaction_id", fill_unknown("fraud_type").alias("fraud_type"))
        .distinct()
    )
    return (
        scored_df.select("transaction_id", "risk_score")
        .join(fraud_types_df, "transaction_id")
        .groupBy("fraud_type")
        .agg(
            F.count_if(is_flagged(threshold)).alias("caught"),
            F.count("*").alias("total"),
        )
        .withColumn("detection_rate", percent("caught", "total"))
    )


def compute_trigger_rates(scored_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Compute trigger rates for each signal and the ``home_mismatch`` diagnostic. Labels are not required."""
    customer_country_df = scored_df.groupBy("customer_id", "country").agg(
        F.count("*").alias("count"), *(F.sum(name).alias(name) for name in SIGNALS)
    )
    trigger_counts = {name: F.col(name) for name in SIGNALS} | {
        "home_mismatch": home_mismatch() * F.col("count")
    }
    signal_totals = F.array(
        *(
            build_struct(signal_name=name, fired=total(count))
            for name, count in trigger_counts.items()
        )
    )
    totals_df = customer_country_df.join(customers_df, "customer_id", "left").agg(
        total("count").alias("transactions"), signal_totals.alias("all")
    )
    return totals_df.select("transactions", F.inline("all")).select(
        "signal_name",
        "transactions",
        "fired",
        percent("fired", "transactions").alias("trigger_pct"),
    )


def count_signal_patterns(labeled_df: DataFrame) -> DataFrame:
    """Count ``transactions`` and ``frauds`` for each observed signal combination (at most 64 rows)."""
    return labeled_df.groupBy(*SIGNALS).agg(
        F.count("*").alias("transactions"), F.count_if("is_fraud").alias("frauds")
    )


def compute_combination_rates(labeled_df: DataFrame) -> DataFrame:
    """Compute each signal combination's fraud rate and share of total fraud."""
    total_frauds = F.sum("frauds").over(Window.partitionBy())
    return count_signal_patterns(labeled_df).withColumns(
        {
            "fraud_rate": percent("frauds", "transactions"),
            "share_of_fraud": percent("frauds", total_frauds),
        }
    )


def signal_reliability(
    labeled_df: DataFrame, threshold: int = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute each signal's precision, recall and lift, and the alerts lost if it were removed from the rule."""
    is_at_threshold = row_sum(SIGNALS) == threshold

    def build_signal_metrics(name: str) -> Column:
        is_triggered = F.col(name) == 1
        trigger_count = total("transactions", is_triggered)
        true_positives = total("frauds", is_triggered)
        return build_struct(
            signal_name=name,
            fired=trigger_count,
            fired_frauds=true_positives,
            precision_pct=percent(true_positives, trigger_count),
            recall_pct=percent(true_positives, total("frauds")),
            lift=F.try_divide(
                percent(true_positives, trigger_count),
                percent(total("frauds"), total("transactions")),
            ),
            frauds_lost=total("frauds", is_triggered & is_at_threshold),
            false_alarms_saved=total(
                F.col("transactions") - F.col("frauds"), is_triggered & is_at_threshold
            ),
        )

    return (
        count_signal_patterns(labeled_df)
        .agg(F.array(*map(build_signal_metrics, SIGNALS)).alias("cards"))
        .select(F.inline("cards"))
    )


def missed_frauds(scored_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return unflagged confirmed frauds (false negatives), with the single triggered signal, if any."""
    false_negatives_df = filter_confirmed_frauds(scored_df, labels_df).filter(
        ~is_flagged()
    )
    only_signal = F.nullif(reasons(), F.lit("")).alias("only_signal")
    return false_negatives_df.select(
        "transaction_id",
        "customer_id",
        "amount",
        "fraud_type",
        "risk_score",
        only_signal,
    )


def customer_false_alarms(
    labeled_df: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """For each threshold, count the fraud-free customers who would be alerted and the alerts they would receive."""
    alert_cols = {threshold: f"alerts_at_{threshold}" for threshold in thresholds}
    fraud_free_customers_df = (
        labeled_df.dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.bool_or("is_fraud").alias("had_fraud"),
            *(
                F.count_if(is_flagged(threshold)).alias(name)
                for threshold, name in alert_cols.items()
            ),
        )
        .filter(~F.col("had_fraud"))
    )
    threshold_metrics = [
        build_struct(
            threshold=threshold,
            genuine_customers=F.count("*"),
            bothered_customers=F.count_if(F.col(name) > 0),
            alerts=total(name),
            max_alerts=F.coalesce(F.max(name), F.lit(0)),
        )
        for threshold, name in alert_cols.items()
    ]
    metrics_df = fraud_free_customers_df.agg(
        F.array(*threshold_metrics).alias("cards")
    ).select(F.inline("cards"))
    return metrics_df.withColumn(
        "bothered_pct", percent("bothered_customers", "genuine_customers")
    )


def daily_trend(labeled_df: DataFrame) -> DataFrame:
    """Return daily transaction, alert and fraud counts, with rolling seven-day flag and detection rates."""
    daily_df = (
        labeled_df.groupBy("day")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(is_flagged()).alias("flagged"),
            F.count_if("is_fraud").alias("frauds"),
            F.count_if(is_flagged() & F.col("is_fraud")).alias("caught"),
        )
        .dropna(subset=["day"])
    )
    rolling_window = Window.orderBy("day").rangeBetween(-6, 0)

    def compute_rolling_rate(numerator: str, denominator: str) -> Column:
        return percent(
            F.sum(numerator).over(rolling_window),
            F.sum(denominator).over(rolling_window),
        )

    return daily_df.select(
        F.date_from_unix_date("day").alias("full_date"),
        "transactions",
        "flagged",
        "frauds",
        "caught",
        compute_rolling_rate("flagged", "transactions").alias("flag_rate_7d"),
        compute_rolling_rate("caught", "frauds").alias("detection_rate_7d"),
    )
