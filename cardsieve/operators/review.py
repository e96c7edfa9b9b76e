"""Review lists for investigators, built from scored transactions without using labels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.measures import to_flag, is_true
from cardsieve.functions.money import median_from_cents, sum_amounts
from cardsieve.functions.text import fill_unknown
from cardsieve.functions.times import to_wall_clock_seconds
from cardsieve.operators.merges import deduplicate_staged, upsert
from cardsieve.operators.signals import REVIEW_THRESHOLD, is_flagged, reasons, score
from cardsieve.operators.skew import filter_matching_keys
from cardsieve.session import run_concurrently
from cardsieve.sources.scratch import stage

CASE_GAP_MINUTES = 60
MERCHANTS_PER_CATEGORY = 10


def build_review_list(
    scored: DataFrame, threshold: int = REVIEW_THRESHOLD
) -> DataFrame:
    """Return the flagged transactions, with the signals that fired as ``reasons``."""
    columns = (
        "transaction_id",
        "customer_id",
        "merchant_id",
        "transaction_ts",
        "amount",
        "risk_score",
    )
    return scored.filter(is_flagged(threshold)).select(
        *columns, reasons().alias("reasons")
    )


def build_alert_cases(
    scored: DataFrame, gap_minutes: int = CASE_GAP_MINUTES
) -> DataFrame:
    """Sessionize each customer's alerts into cases, starting a new case after a gap longer than ``gap_minutes``.

    Alerts in the same gap-sized time bucket always share a case, so they are pre-aggregated.
    Sessionization then processes at most one row per customer and bucket, regardless of alert
    volume. An alert with no customer or timestamp forms its own case.
    """
    gap_seconds = gap_minutes * 60
    standalone_id = F.when(
        F.isnull("customer_id") | F.isnull("second"), F.col("transaction_id")
    ).alias("alone")
    buckets = (
        scored.filter(is_flagged())
        .groupBy(
            "customer_id",
            standalone_id,
            F.floor(F.col("second") / max(gap_seconds, 1)).alias("stretch"),
        )
        .agg(
            F.min(F.struct("transaction_ts", "transaction_id")).alias("first"),
            F.max("transaction_ts").alias("ended"),
            F.count("*").alias("alerts"),
            F.max("risk_score").alias("max_score"),
            F.sum("amount").alias("amount_total"),
        )
    )
    window = Window.partitionBy("customer_id", "alone").orderBy("stretch")
    elapsed = to_wall_clock_seconds(
        F.col("first.transaction_ts")
    ) - to_wall_clock_seconds(F.lag("ended").over(window))
    sessionized = buckets.withColumn(
        "opens", to_flag(elapsed > gap_seconds)
    ).withColumn("case", F.sum("opens").over(window))
    cases = sessionized.groupBy("customer_id", "alone", "case").agg(
        F.min("first")["transaction_id"].alias("case_id"),
        F.min("first")["transaction_ts"].alias("started"),
        F.max("ended").alias("ended"),
        F.sum("alerts").alias("alerts"),
        F.max("max_score").alias("max_score"),
        sum_amounts("amount_total").alias("amount_total"),
    )
    return cases.select(
        "case_id",
        "customer_id",
        "started",
        "ended",
        "alerts",
        "max_score",
        "amount_total",
    )


def merchant_priorities(
    scored: DataFrame, merchants: DataFrame, top_n: int = MERCHANTS_PER_CATEGORY
) -> DataFrame:
    """Return the ``top_n`` merchants in each category by total flagged amount."""
    totals = scored.groupBy("merchant_id").agg(
        F.count("*").alias("transactions"),
        F.count_if(is_flagged()).alias("flagged"),
        sum_amounts(F.when(is_flagged(), F.col("amount"))).alias("flagged_amount"),
    )
    candidates = totals.filter(F.isnotnull("merchant_id") & (F.col("flagged") > 0))
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("flagged_amount"), "merchant_id")
    )
    return (
        candidates.join(merchants, "merchant_id", "left")
        .withColumn("category", fill_unknown("category"))
        .select(
            "merchant_id",
            "category",
            rank.alias("review_rank"),
            "transactions",
            "flagged",
            "flagged_amount",
        )
        .filter(F.col("review_rank") <= top_n)
    )


def build_customer_profiles(scored: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize spending and alerts for each customer.

    ``mode`` is safe here: its state is bounded by the number of countries in the location dimension.
    """
    summaries = (
        scored.dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if("is_first").alias("merchants"),
            median_from_cents(F.max("median_cents")).alias("median_amount"),
            F.mode("country", deterministic=True).alias("usual_country"),
            F.count_if(is_flagged()).alias("flagged"),
            F.max("risk_score").alias("max_score"),
            F.max(F.when(is_flagged(), F.col("transaction_ts"))).alias("last_flagged"),
        )
    )
    profiles = summaries.join(
        customers.select("customer_id", "risk_segment"), "customer_id", "left"
    )
    return profiles.select("customer_id", "risk_segment", *summaries.columns[1:])


def find_score_changes(
    fact: DataFrame, staged: DataFrame, locations: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return the transactions that loading ``staged`` inserts, and existing ones whose risk score it changes.

    A score depends only on rows of the same customer, so only customers who gain or lose a row are
    scored, before and after the upsert. The rest of the warehouse is skipped.
    """
    batch = stage(deduplicate_staged(staged).select(*fact.columns), "batch")
    replaced = fact.join(batch, "transaction_id", "left_semi")
    affected_customers = batch.select("customer_id").union(
        replaced.select("customer_id")
    )
    histories = filter_matching_keys(
        fact, affected_customers, "customer_id", salt="transaction_id"
    )
    existing = stage(
        histories.unionByName(replaced.filter(F.isnull("customer_id"))),
        "touched-histories",
    )

    def compute_scores(df: DataFrame, score_col: str) -> DataFrame:
        return score(df, locations, channels).select(
            "transaction_id", F.col("risk_score").alias(score_col)
        )

    old_scores, new_scores = run_concurrently(
        fact.sparkSession,
        lambda: compute_scores(existing, "old_score"),
        lambda: compute_scores(upsert(existing, batch, "transaction_id"), "new_score"),
    )
    newly_flagged = (F.col("new_score") >= REVIEW_THRESHOLD) & ~is_true(
        F.col("old_score") >= REVIEW_THRESHOLD
    )
    return (
        new_scores.join(old_scores, "transaction_id", "left")
        .filter(~F.col("old_score").eqNullSafe(F.col("new_score")))
        .select(
            "transaction_id",
            "old_score",
            "new_score",
            newly_flagged.alias("newly_flagged"),
        )
    )
