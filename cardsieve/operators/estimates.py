"""Single-pass approximate aggregates using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import explode_records, build_struct, total
from cardsieve.operators.medians import compute_group_medians
from cardsieve.operators.signals import is_flagged
from cardsieve.operators.skew import hot_keys

PERCENTILES = (5, 25, 50, 75, 95)
# Gives a relative rank error of 0.2%. A single task merges all the sketches, so they are kept small.
PERCENTILE_ACCURACY = 500

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14


def estimate_amount_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the raw, signed amounts. Each estimate is an observed value."""
    summary = raw.agg(
        F.count("amount").alias("known_amounts"),
        F.percentile_approx(
            "amount", [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
        ).alias("amounts"),
    )
    records = [
        build_struct(
            pct=pct,
            known_amounts=F.col("known_amounts"),
            amount=F.col("amounts")[index],
        )
        for index, pct in enumerate(percentiles)
    ]
    return summary.select(explode_records(records))


def estimate_customer_medians(raw: DataFrame) -> DataFrame:
    """Estimate each customer's median absolute amount. Very large accounts use bucket counts instead of sketches."""
    # Amounts are not converted to cents, so that the median is exactly one of the input values.
    abs_amounts = raw.withColumn("cents", F.abs("amount"))
    non_null_count = F.count("amount").alias("known_amounts")
    medians = compute_group_medians(
        abs_amounts,
        "customer_id",
        hot_keys(raw, "customer_id"),
        "row_id",
        [non_null_count],
        approximate=True,
    )
    return medians.select(
        "customer_id", "known_amounts", F.col("median_cents").alias("median_amount")
    )


def estimate_distinct_customers(scored: DataFrame) -> DataFrame:
    """Estimate distinct active and flagged customers per day (yyyyMMdd), per month (yyyyMM) and overall ('all').

    HyperLogLog sketches are built once per day, then merged for the longer periods.
    """
    # Hash the id, because the sketch would ignore an empty string.
    customer_hash = F.when(F.isnotnull("customer_id"), F.xxhash64("customer_id"))
    daily_sketches = scored.groupBy("date_id").agg(
        F.count("*").alias("transactions"),
        F.hll_sketch_agg(customer_hash, SKETCH_BITS).alias("active_customers"),
        F.hll_sketch_agg(F.when(is_flagged(), customer_hash), SKETCH_BITS).alias(
            "flagged_customers"
        ),
    )

    def merge_and_estimate(sketch: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(sketch)

    periods = F.array_compact(
        F.array("date_id", F.substring("date_id", 1, 6), F.lit("all"))
    )
    total_placeholder = scored.sparkSession.range(1).select(
        F.lit("all").alias("period")
    )
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total("transactions").alias("transactions"),
            merge_and_estimate("active_customers"),
            merge_and_estimate("flagged_customers"),
        )
    )
