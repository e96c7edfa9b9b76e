"""Boundary tests and brute-force comparisons for the signals, under both the regular and the hot-key plans."""

import pytest

from cardsieve.operators.history import PriorDaysMedian, UsualCountry
from cardsieve.operators.review import build_alert_cases
from cardsieve.operators.signals import DEFAULT_RULES, SIGNALS, SignalRules, score
from tests.support import brute_force
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import (
    CHANNELS,
    LOCATIONS,
    collect_by_key,
    make_fact_record,
    make_fact_df,
    table,
)

FOREIGN_LOCATION = {"location_id": "LOC001"}
ONLINE = {"channel_id": "CH01"}


def scored(spark, *records, rules=DEFAULT_RULES):
    locations_df = table(spark, "wh_location", LOCATIONS)
    channels_df = table(spark, "wh_channel", CHANNELS)
    return score(make_fact_df(spark, *records), locations_df, channels_df, rules)


def fired(scores_df, signal):
    return {
        txn_id
        for txn_id, value in collect_by_key(scores_df, "transaction_id", signal).items()
        if value == 1
    }


def test_geo_mismatch_compares_only_previous_transaction_within_three_hours(
    spark, either_plan
):
    scores_df = scored(
        spark,
        make_fact_record("first", "20240301 22:00:00"),
        make_fact_record("at the limit", "20240302 01:00:00", **FOREIGN_LOCATION),
        make_fact_record("a second over", "20240302 04:00:01"),
        make_fact_record("nowhere", "20240302 04:10:00", location_id=None),
        make_fact_record("after nowhere", "20240302 04:20:00", **FOREIGN_LOCATION),
        make_fact_record("same time", "20240302 04:20:00"),
        make_fact_record("untimed", **FOREIGN_LOCATION),
    )
    assert fired(scores_df, "geo_mismatch") == {"at the limit", "same time"}


def test_velocity_window_is_trailing_with_inclusive_bounds(spark, either_plan):
    timestamps = [
        "20240301 23:30:00",
        "20240302 00:00:00",
        "20240302 00:30:00",
        "20240302 00:30:00",
        "20240302 01:00:01",
    ]
    scores_df = scored(
        spark,
        *(make_fact_record(f"T{i}", ts) for i, ts in enumerate([*timestamps, None])),
    )
    assert collect_by_key(scores_df, "transaction_id", "window_count") == {
        "T0": 1,
        "T1": 2,
        "T2": 4,
        "T3": 4,
        "T4": 3,
        "T5": None,
    }


def test_amount_thresholds_are_exclusive(spark, either_plan):
    baseline_records = [
        make_fact_record(f"usual {i}", "20240301 12:00:00") for i in range(5)
    ]
    high_value_records = [
        make_fact_record(amount, None, amount, merchant_id=amount)
        for amount in ("30", "30.01", "50")
    ]
    scores_df = scored(
        spark,
        *baseline_records,
        *high_value_records,
        make_fact_record("50.01", "20240302 12:00:00", "50.01"),
    )
    assert fired(scores_df, "amount_anomaly") == {"50.01"}
    assert fired(scores_df, "new_merchant_high_value") == {"30.01", "50"}


def test_odd_hour_cutoff_defaults_to_five_and_is_configurable(spark):
    records = [
        make_fact_record(time, f"20240331 {time}")
        for time in ("23:59:59", "00:00:00", "04:59:59", "05:00:00")
    ]
    records.append(make_fact_record("no date", transaction_time="01:00:00"))
    assert fired(scored(spark, *records), "odd_hour") == {"00:00:00", "04:59:59"}
    assert fired(
        scored(spark, *records, rules=SignalRules(night_end_hour=4)), "odd_hour"
    ) == {"00:00:00"}


def test_alerts_at_most_one_hour_apart_are_grouped_into_one_case(spark):
    alerts = [
        make_fact_record(time, f"20240301 {time}", **ONLINE)
        for time in ("00:59:00", "01:59:00", "02:59:01")
    ]
    cases_df = build_alert_cases(
        scored(spark, *alerts, make_fact_record("no alert", "20240301 02:30:00"))
    )
    assert collect_by_key(cases_df, "case_id", "alerts", "amount_total") == {
        "00:59:00": (2, 20),
        "02:59:01": (1, 10),
    }


@pytest.mark.parametrize("one_moment", [False, True])
def test_all_features_and_signals_match_brute_force(spark, either_plan, one_moment):
    tables = generate_edge_case_tables(seed=5)
    timestamp_overrides = (
        {"date_id": "20240301", "transaction_time": "00:00:00"} if one_moment else {}
    )
    records = [row | timestamp_overrides for row in tables["wh_fact"]]
    locations_df, channels_df = (
        table(spark, name, tables[name]) for name in ("wh_location", "wh_channel")
    )

    rows = score(
        make_fact_df(spark, *records),
        locations_df,
        channels_df,
        also=(PriorDaysMedian(), UsualCountry()),
    ).collect()

    expected_by_id = brute_force.compute_history_features(
        records, tables["wh_location"]
    )
    assert sorted(row.transaction_id for row in rows) == sorted(expected_by_id)
    for row in rows:
        expected = expected_by_id[row.transaction_id]
        assert tuple(row[name] for name in SIGNALS) == brute_force.compute_signals(
            expected, tables["wh_channel"]
        )
        assert (row.previous.country if row.previous else None) == expected["previous"][
            "country"
        ]
        assert all(
            row[name] == expected[name]
            for name in ("window_count", "is_first", "usual_country")
        )
        assert all(
            row[f"{name}_cents"] == (expected[name] and expected[name] * 100)
            for name in ("median", "prior_median")
        )
