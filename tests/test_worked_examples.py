"""Tests that compare query results on small datasets with hand-calculated expected values."""

from datetime import timedelta
from decimal import Decimal

import pytest

from cardsieve.queries import checks, cleaning, learning, reports, scoring
from cardsieve.schemas import CATEGORICALS
from tests.support.tables import (
    CHANNELS,
    FIRST_DAY,
    LOCATIONS,
    collect_by_key,
    make_fact_record,
    make_raw_records,
    make_staged_records,
    write_tables,
)

NEXT_DAY = FIRST_DAY + timedelta(1)
ONLINE = {"channel_id": "CH01"}
FRANCE = {"location_id": "LOC001"}


def label(transaction_id, is_fraud=True, fraud_type=None):
    return {
        "transaction_id": transaction_id,
        "is_fraud": is_fraud,
        "fraud_type": fraud_type,
    }


@pytest.fixture
def raw_dir(tmp_path):
    return lambda *records, **extra_tables: write_tables(
        tmp_path, raw_transactions=make_raw_records(*records), **extra_tables
    )


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory):
    """Write a dataset of eight transactions, of which a3 and b2 are fraudulent. Only these signals fire:

    a3  amount_anomaly (6 times the median), cnp
    b2  geo_mismatch (after 2 hours), cnp
    c1  odd_hour, cnp
    c2  cnp
    """
    fact_records = [
        make_fact_record("a1", "20240301 10:00:00", customer_id="A"),
        make_fact_record("a2", "20240302 10:00:00", customer_id="A"),
        make_fact_record("a3", "20240303 10:00:00", "60", customer_id="A", **ONLINE),
        make_fact_record("b1", "20240301 10:00:00", customer_id="B", merchant_id="M2"),
        make_fact_record(
            "b2", "20240301 12:00:00", customer_id="B", **ONLINE, **FRANCE
        ),
        make_fact_record("c1", "20240301 04:30:00", customer_id="C", **ONLINE),
        make_fact_record("c0", "20240301 05:00:00", None, customer_id="C"),
        make_fact_record("c2", "20240301 05:30:00", customer_id="C", **ONLINE),
    ]
    staged_batch = [
        make_fact_record("a1", "20240301 10:00:00", "12", customer_id="A"),
        make_fact_record("c3", "20240301 05:15:00", customer_id="C"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("bank"),
        wh_fact=fact_records,
        staged_fact=make_staged_records(staged_batch),
        wh_location=LOCATIONS,
        wh_channel=CHANNELS,
        wh_customer=[
            {"customer_id": "A", "risk_segment": "Low", "home_country": "UK"},
            {"customer_id": "B", "risk_segment": "Low", "home_country": "UK"},
            {"customer_id": "C", "home_country": "France"},
        ],
        wh_merchant=[{"merchant_id": "M1", "risk_tier": "High"}],
        fraud_labels=[
            label("a3"),
            label("b2"),
            label("b2"),
            label("b2", False),
            label("c1", False),
            label("other"),
        ],
    )


def test_signal_reliability(spark, bank_dir):
    assert {
        row[0]: row[1:] for row in reports.signal_reliability(spark, bank_dir).collect()
    } == {
        "geo_mismatch": (1, 1, 100, 50, 4, 1, 0),
        "amount_anomaly": (1, 1, 100, 50, 4, 1, 0),
        "odd_hour": (1, 0, 0, 0, 0, 0, 1),
        "velocity": (0, 0, None, 0, None, 0, 0),
        "new_merchant_high_value": (0, 0, None, 0, None, 0, 0),
        "cnp": (4, 2, 50, 100, 2, 2, 1),
    }


def test_signal_parameter_sweep(spark, bank_dir):
    metrics = {
        row[:3]: row[3:]
        for row in reports.signal_parameter_sweep(spark, bank_dir).collect()
    }
    assert len(metrics) == 27
    assert metrics[5, 4, 3] == metrics[3, 5, 6] == pytest.approx((3, 2, 100, 100 / 6))
    assert metrics[8, 4, 3] == metrics[5, 4, 1] == pytest.approx((2, 1, 50, 100 / 6))
    assert metrics[8, 3, 1] == pytest.approx((2, 0, 0, 200 / 6))


def test_location_signal_comparison(spark, bank_dir):
    assert collect_by_key(
        reports.location_signal_comparison(spark, bank_dir),
        "definition",
        "flagged",
        "caught",
    ) == {
        "none": (2, 1),
        "previous_transaction": (3, 2),
        "usual_country": (2, 1),
        "home_country": (4, 2),
    }


def test_risk_exposure_rollup(spark, bank_dir):
    assert {
        row[:3]: row[3:]
        for row in reports.risk_exposure_rollup(spark, bank_dir).collect()
    } == {
        ("both", "Low", "High"): (4, 2, 50, 90, 70),
        ("both", "Low", "Unknown"): (1, 0, 0, 10, 0),
        ("both", "Unknown", "High"): (3, 0, 0, 20, 0),
        ("segment", "Low", "All"): (5, 2, 40, 100, 70),
        ("segment", "Unknown", "All"): (3, 0, 0, 20, 0),
        ("tier", "All", "High"): (7, 2, 200 / 7, 110, 70),
        ("tier", "All", "Unknown"): (1, 0, 0, 10, 0),
        ("total", "All", "All"): (8, 2, 25, 120, 70),
    }


def test_rescore_after_load(spark, bank_dir):
    """A's median rises to 12, so 60 no longer exceeds five times it. The new row triggers the velocity signal on c2."""
    changes = set(scoring.rescore_after_load(spark, bank_dir).collect())
    assert changes == {("a3", 2, 1, False), ("c2", 1, 2, True), ("c3", None, 0, False)}


def test_greedy_rule_selection(spark, tmp_path):
    """The false positive budget is 2 of 100 legitimate rows. odd_hour costs 2, cnp 3, and their conjunction 0."""
    night = "20240301 02:00:00"
    noon = "20240301 12:00:00"
    cases = [(night, ONLINE, True)] * 2 + [(night, {}, True), (noon, ONLINE, True)]
    cases += (
        [(night, {}, False)] * 2
        + [(noon, ONLINE, False)] * 3
        + [(noon, {}, False)] * 95
    )
    data_dir = write_tables(
        tmp_path,
        wh_fact=[
            make_fact_record(f"T{i}", ts, customer_id=f"C{i}", **overrides)
            for i, (ts, overrides, _) in enumerate(cases)
        ],
        wh_channel=CHANNELS,
        fraud_labels=[
            label(f"T{i}", is_fraud) for i, (*_, is_fraud) in enumerate(cases)
        ],
    )
    rules = sorted(learning.greedy_rule_selection(spark, data_dir).collect())
    assert rules == [(1, 4 + 32, 2, 0, 2, 0), (2, 4, 1, 2, 3, 2)]


def test_daily_profile_drift(spark, raw_dir):
    """Channel shares shift from POS 3/4 and ATM 1/4 to POS 1/4, App 1/4 and missing 1/2.

    The total variation distance is (1/2 + 1/4 + 1/4 + 1/2) / 2.
    """
    first_day = ({"channel": channel} for channel in ("pos", "POS", " Pos", "atm"))
    next_day = (
        {"channel": channel, "dt": NEXT_DAY} for channel in ("pos", "app", "nan", None)
    )
    drift = {
        row.column_name: row
        for row in checks.daily_profile_drift(
            spark, raw_dir(*first_day, *next_day)
        ).collect()
    }
    assert len(drift) == 7
    assert drift["channel"] == (NEXT_DAY, "channel", 0.75, 1, 50, 0)
    assert drift["account_type"] == (NEXT_DAY, "account_type", 0, 0, 100, 100)


def test_amount_missingness(spark, raw_dir):
    """Missing counts are 3 of 4 and 1 of 4 against an expected 2, so each of the four cells adds 1/2 to chi-square."""
    amounts = {"pos": [None, None, None, 1.0], "atm": [None, 1.0, 1.0, 1.0]}
    data_dir = raw_dir(
        *(
            {"channel": channel, "amount": amount}
            for channel in amounts
            for amount in amounts[channel]
        )
    )
    results = {
        row[0]: row[1:]
        for row in checks.amount_missingness_test(spark, data_dir).collect()
    }
    assert results == dict.fromkeys(CATEGORICALS, (1, 0, 0)) | {"channel": (2, 2, 1)}


def test_amount_missingness_returns_all_categoricals_for_empty_input(spark, empty_dir):
    rows = checks.amount_missingness_test(spark, empty_dir).collect()
    assert sorted(rows) == sorted((name, 0, None, -1) for name in CATEGORICALS)


def test_restatements_after_new_day(spark, raw_dir):
    """The median rises from 10 to 30, and the merchant's most frequent country and category both change."""
    old = {
        "merchant_id": "M1",
        "amount": 10.0,
        "transaction_country": "uk",
        "merchant_category": "fuel",
    }
    new = old | {
        "dt": NEXT_DAY,
        "amount": 30.0,
        "transaction_country": "spain",
        "merchant_category": "travel",
    }
    assert set(
        cleaning.restatements_after_new_day(
            spark, raw_dir(old, {"merchant_id": "M1"}, new, new)
        ).collect()
    ) == {
        ("T0", "merchant_category", "Fuel", "Travel"),
        ("T1", "merchant_category", "Fuel", "Travel"),
        ("T1", "amount", "10.00", "30.00"),
        ("T1", "transaction_country", "UK", "Spain"),
    }


def test_frauds_altered_by_cleaning(spark, raw_dir):
    """Both medians are 10. T0 is fraudulent but unchanged, and T6 is altered but legitimate."""
    records = (
        {"customer_id": "C1", "amount": amount}
        for amount in (10.0, 10.0, 10.0, 900.0, -7.0, None, -20.0)
    )
    data_dir = raw_dir(*records, fraud_labels=[label(f"T{i}") for i in (0, 3, 4, 5)])
    altered_df = reports.frauds_altered_by_cleaning(spark, data_dir)
    assert collect_by_key(
        altered_df,
        "transaction_id",
        "raw_amount",
        "amount",
        "was_filled",
        "was_negative",
        "was_scaled",
    ) == {
        "T3": (900, 9, False, False, True),
        "T4": (-7, 7, False, True, False),
        "T5": (None, 10, True, False, False),
    }


def test_cleaned_missing_values(spark, raw_dir):
    populated_record = {
        "customer_id": "C1",
        "merchant_id": "M1",
        "transaction_country": "uk",
        "amount": 5.0,
    }
    data_dir = raw_dir(
        populated_record,
        {"merchant_id": "M1"},
        {"merchant_id": "M2"},
        {"transaction_id": "T0"},
    )
    missing = {
        row[0]: row[1:]
        for row in cleaning.cleaned_missing_values(spark, data_dir).collect()
    }
    assert missing["transaction_country"] == (3, 1, Decimal("33.33"))
    assert missing["customer_id"] == (3, 2, Decimal("66.67"))
    assert missing["amount"] == missing["merchant_category"] == (3, 0, 0)


def test_conflicting_labels(spark, raw_dir):
    labels = [label("repeated", True, "velocity")] * 2 + [
        label("repeated"),
        label("cleared", False),
    ]
    labels += [
        label("overturned"),
        label("overturned", False),
        label("two", True, "a"),
        label("two", True, "b"),
    ]
    conflicts = checks.conflicting_labels(spark, raw_dir(fraud_labels=labels)).collect()
    assert sorted(conflicts) == [("overturned", 1, 1, 0), ("two", 2, 0, 2)]
