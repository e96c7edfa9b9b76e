"""Tests for the cleaning rules, their order and their thresholds, using inputs small enough to verify by hand."""

from decimal import Decimal

from cardsieve.operators.cleaning import CleaningPipeline
from cardsieve.operators.dedupe import first_deliveries, deduplicate_with_copy_stats
from cardsieve.operators.impute import repair_amounts
from cardsieve.plans.curate import FLAT_TABLE, publish_flat, reprocess_flat
from cardsieve.sources.releases import Output
from tests.support.tables import collect_by_key, in_order, make_raw_df


def make_customer_transactions(customer_id, *amounts):
    return [{"customer_id": customer_id, "amount": amount} for amount in amounts]


def test_rescales_only_amounts_strictly_above_fifty_times_median(spark, either_plan):
    raw_df = make_raw_df(
        spark,
        *make_customer_transactions("C1", 100.0, 100.01, -100.5, 1e6, *[2.0] * 5),
        *make_customer_transactions(None, 1.0, 1.0, 1e6)
    )
    repaired_rows = in_order(
        repair_amounts(raw_df), "row_id", "amount", "was_negative", "was_scaled"
    )
    assert repaired_rows[:4] == [
        (Decimal("100.00"), False, False),
        (Decimal("1.00"), False, True),
        (Decimal("1.01"), True, True),
        (Decimal("10000.00"), False, True),
    ]
    assert repaired_rows[-1] == (Decimal("1000000.00"), False, False)


def test_imputes_null_amount_with_signed_median_rounded_away_from_zero(spark):
    repaired_df = repair_amounts(
        make_raw_df(spark, *make_customer_transactions("C1", None, -10.0, -10.01))
    )
    assert in_order(repaired_df, "row_id", "amount", "was_filled", "was_negative")[
        0
    ] == (Decimal("10.01"), True, True)


def test_skips_imputation_when_all_amounts_are_null(spark):
    repaired_df = repair_amounts(
        make_raw_df(spark, *make_customer_transactions("C1", None))
    )
    assert in_order(
        repaired_df, "row_id", "amount", "customer_median", "was_filled"
    ) == [(None, None, False)]


def test_deduplication_keeps_first_record_even_if_later_one_is_more_complete(
    spark, either_plan
):
    ids_and_amounts = [
        ("A", None),
        ("B", 1.0),
        ("A", 5.0),
        ("a", 2.0),
        ("B", 1.0),
        (None, 3.0),
        (None, 4.0),
    ]
    raw_df = make_raw_df(
        spark,
        *({"transaction_id": id_, "amount": amount} for id_, amount in ids_and_amounts)
    )
    assert collect_by_key(first_deliveries(raw_df), "transaction_id", "amount") == {
        "A": None,
        "B": 1.0,
        "a": 2.0,
        None: 3.0,
    }
    assert collect_by_key(
        deduplicate_with_copy_stats(raw_df),
        "transaction_id",
        "row_id",
        "copies",
        "copies_differ",
    ) == {
        "A": (0, 2, True),
        "B": (1, 2, False),
        "a": (3, 1, False),
        None: (5, 2, True),
    }


def test_duplicates_count_toward_country_mode_but_not_category_mode(spark):
    duplicate = {
        "transaction_id": "R",
        "merchant_id": "M1",
        "transaction_country": "usa",
        "merchant_category": "fuel",
    }
    unique = {
        "merchant_id": "M1",
        "transaction_country": "france",
        "merchant_category": "TRAVEL",
    }
    flat_df = CleaningPipeline(
        make_raw_df(
            spark,
            {"merchant_id": "M1"},
            unique,
            unique,
            duplicate,
            duplicate,
            duplicate,
        )
    ).flat_table()
    assert collect_by_key(
        flat_df, "transaction_id", "transaction_country", "merchant_category"
    ) == {
        "T0": ("USA", "Travel"),
        "T1": ("France", "Travel"),
        "T2": ("France", "Travel"),
        "R": ("USA", "Travel"),
    }


def test_mode_ignores_unknown_values_and_null_ids_and_breaks_ties_ascending(spark):
    merchant_rows = [
        ("M1", "unknown", "low"),
        ("M1", "Unknown", "HIGH"),
        ("M1", "Zoo", None),
        ("M2", None, None),
        (None, "Fuel", "Low"),
    ]
    raw_df = make_raw_df(
        spark,
        *(
            dict(zip(("merchant_id", "merchant_category", "merchant_risk_tier"), row))
            for row in merchant_rows
        )
    )
    cleaned_rows = in_order(
        CleaningPipeline(raw_df).flat_table(),
        "transaction_id",
        "merchant_category",
        "merchant_risk_tier",
    )
    assert cleaned_rows == [("Zoo", "High")] * 3 + [("Unknown", None)] * 2


def test_publish_records_cleaning_metrics_and_replaces_previous_output(spark, tmp_path):
    store = Output(spark, str(tmp_path))
    publish_flat(make_raw_df(spark, {"transaction_id": "OLD"}), store)
    tenure_records = [
        {"customer_id": "C1", "customer_tenure_months": months}
        for months in (None, 30, 12)
    ]
    publish_flat(
        make_raw_df(
            spark, *tenure_records, {"transaction_id": "T0"}, {"customer_id": "C2"}
        ),
        store,
    )

    reopened_store = Output(spark, str(tmp_path))
    assert in_order(
        reopened_store.read(FLAT_TABLE), "transaction_id", "customer_tenure_months"
    ) == [30, 30, 12, None]
    report = reopened_store.latest(FLAT_TABLE).notes["cleaning"]
    assert [
        report[name]
        for name in ("rows_in", "repeats_removed", "rows_out", "tenures_missing")
    ] == [5, 1, 4, 1]
    assert report["missing_pct"]["customer_tenure_months"] == 25


def test_reprocessing_publishes_new_amounts_and_returns_changed_rows(spark, tmp_path):
    raw_df = make_raw_df(
        spark, *make_customer_transactions("C1", 300.0, 600.0, 10.0, 10.0, 10.0)
    )
    store = Output(spark, str(tmp_path))
    assert reprocess_flat(raw_df, store, factor=50).isEmpty()
    assert collect_by_key(
        reprocess_flat(raw_df, store, factor=20),
        "transaction_id",
        "old_amount",
        "new_amount",
    ) == {"T0": (300, 3)}
    assert in_order(store.read(FLAT_TABLE), "transaction_id", "amount") == [
        3,
        6,
        10,
        10,
        10,
    ]
