"""Tests that approximate queries match brute-force results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise, product
from random import Random
from statistics import median_high, median_low

import pytest
from pyspark.sql import functions as F

from cardsieve.operators.estimates import estimate_distinct_customers
from cardsieve.queries import checks, cleaning_sql, modelling, modelling_sql, scoring
from tests.support import brute_force
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import get_physical_plan
from tests.support.tables import collect_by_key, make_raw_records, write_tables


@pytest.fixture(scope="module")
def raw():
    """Return edge-case rows plus an account with more amounts than a quantile sketch retains."""
    rng = Random(4)
    large_account = (
        {"customer_id": "LARGE", "amount": round(rng.lognormvariate(3, 2) - 5, 2)}
        for _ in range(120_000)
    )
    return (
        make_raw_records(*large_account)
        + generate_edge_case_tables(seed=1)["raw_transactions"]
    )


@pytest.fixture(scope="module")
def raw_dir(raw, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("estimates"), raw_transactions=raw)


def rank_error(values, estimate, target_rank):
    """Return the distance from the target rank to the nearest rank whose value equals the estimate."""
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank, "the estimate is none of the values"
    return max(min_rank - target_rank, target_rank - max_rank, 0)


def test_amount_quantile_rank_error_is_within_one_percent(spark, raw, raw_dir):
    amounts = [row["amount"] for row in raw if row.get("amount") is not None]
    quantiles = sorted(checks.approx_amount_quantiles(spark, raw_dir).collect())
    assert [row.pct for row in quantiles] == [5, 25, 50, 75, 95]
    for pct, non_null_count, amount in quantiles:
        assert non_null_count == len(amounts)
        assert (
            rank_error(amounts, amount, pct / 100 * non_null_count)
            <= 0.01 * non_null_count + 1
        )


def test_customer_median_rank_error_is_within_one_thousandth(spark, raw, raw_dir):
    medians = collect_by_key(
        checks.approx_customer_medians(spark, raw_dir),
        "customer_id",
        "known_amounts",
        "median_amount",
    )
    assert set(medians) == {row["customer_id"] for row in raw} - {None}
    assert medians.pop("BARE") == (0, None)
    for customer_id, (non_null_count, median) in medians.items():
        abs_amounts = [
            abs(row["amount"])
            for row in raw
            if row["customer_id"] == customer_id and row["amount"] is not None
        ]
        assert non_null_count == len(abs_amounts)
        assert (
            rank_error(abs_amounts, median, (non_null_count + 1) / 2)
            <= 0.001 * non_null_count + 0.5
        )


def test_median_plan_avoids_shuffling_sketches_and_uses_bands_for_large_accounts(
    spark, raw_dir
):
    plan_lines = get_physical_plan(
        checks.approx_customer_medians(spark, raw_dir)
    ).splitlines()
    assert not any(
        "Exchange" in line and "percentile_approx" in next_line
        for line, next_line in pairwise(plan_lines)
    )
    assert any("band" in line for line in plan_lines)


def test_approximate_queries_handle_empty_tables(spark, empty_dir):
    assert {
        row[1:] for row in checks.approx_amount_quantiles(spark, empty_dir).collect()
    } == {(0, None)}
    assert checks.approx_customer_medians(spark, empty_dir).isEmpty()
    assert scoring.approx_flagged_customers(spark, empty_dir).collect() == [
        ("all", 0, 0, 0)
    ]


def test_distinct_customers_per_period_are_exact_at_low_cardinality(spark, awkward_dir):
    tables = generate_edge_case_tables(seed=1)
    rows_by_period = defaultdict(list)
    for row in brute_force.compute_history_features(
        tables["wh_fact"], tables["wh_location"]
    ).values():
        for period in [
            "all",
            *([row["date_id"], row["date_id"][:6]] if row["date_id"] else []),
        ]:
            rows_by_period[period].append(row)

    def count_customers(rows, threshold):
        matching_rows = (
            row
            for row in rows
            if sum(brute_force.compute_signals(row, tables["wh_channel"])) >= threshold
        )
        return len({row["customer_id"] for row in matching_rows} - {None})

    expected = {
        (period, len(rows), count_customers(rows, 0), count_customers(rows, 2))
        for period, rows in rows_by_period.items()
    }
    assert (
        set(scoring.approx_flagged_customers(spark, awkward_dir).collect()) == expected
    )


def test_distinct_customers_are_within_five_percent_at_high_cardinality(spark):
    id_col = F.col("id")
    scored_df = spark.range(400_000).select(
        (id_col % 300_000).cast("string").alias("customer_id"),
        F.when(id_col < 200_000, "20240301").otherwise("20240302").alias("date_id"),
        (id_col % 4).alias("risk_score"),
    )
    counts = collect_by_key(
        estimate_distinct_customers(scored_df),
        "period",
        "active_customers",
        "flagged_customers",
    )
    assert counts["20240302"] == pytest.approx((200_000, 100_000), rel=0.05)
    assert counts["202403"] == pytest.approx((300_000, 150_000), rel=0.05)


def test_catalog_job_cleans_amounts_using_low_or_high_medians(
    spark, awkward_dir, tmp_path
):
    rows = sorted(
        generate_edge_case_tables(seed=1)["raw_transactions"],
        key=lambda row: row["row_id"],
    )
    signed_amounts = [
        None if row.get("amount") is None else Decimal(f"{row['amount']:.2f}")
        for row in rows
    ]
    allowed = defaultdict(set)
    for global_median_fn, customer_median_fn in product(
        (median_low, median_high), repeat=2
    ):
        fill_value = global_median_fn(
            [amount for amount in signed_amounts if amount is not None]
        )
        imputed_rows = [
            row | {"size": abs(fill_value if amount is None else amount)}
            for row, amount in zip(rows, signed_amounts)
        ]
        for transaction_id, row in {
            row["transaction_id"]: row for row in reversed(imputed_rows)
        }.items():
            median = customer_median_fn(
                [
                    other["size"]
                    for other in imputed_rows
                    if other["customer_id"] == row["customer_id"]
                ]
            )
            divisor = (
                100
                if row["customer_id"] is not None and row["size"] > 50 * median
                else 1
            )
            amount = (row["size"] / divisor).quantize(Decimal("0.01"), ROUND_HALF_UP)
            allowed[transaction_id].add(
                (row["customer_id"], row["merchant_id"], amount)
            )

    fact_df = modelling.curate_catalog_table(spark, awkward_dir)
    curated = collect_by_key(
        fact_df, "transaction_id", "customer_id", "merchant_id", "amount"
    )
    assert set(curated) == set(allowed)
    assert all(
        row in allowed[transaction_id] for transaction_id, row in curated.items()
    )

    flat_rows = run_sql(awkward_dir, cleaning_sql.CLEAN_TRANSACTIONS_SQL).to_pylist()
    expected = run_sql(
        write_tables(tmp_path, flat_transactions=flat_rows),
        modelling_sql.BUILD_STAR_SCHEMA_SQL,
    )
    assert_same_rows(fact_df.drop("amount"), expected.drop_columns("amount"))
