"""Tests for report metrics, fraud link groups and the dashboard."""

from random import Random

import pytest

from cardsieve.operators.grading import threshold_sweep
from cardsieve.operators.links import build_link_groups
from cardsieve.plans.dashboard import refresh_dashboard
from cardsieve.queries import checks_sql, reports, reports_sql, scoring_sql
from cardsieve.sources.releases import Output
from cardsieve.sources.scratch import scratch_database
from cardsieve.sources.tables import read_star, read_table
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import collect_by_key, make_fact_record, make_fact_df

DASHBOARD_SQL = {
    "threshold_tradeoff": reports_sql.THRESHOLD_SWEEP_SQL,
    "detection_by_type": reports_sql.DETECTION_BY_FRAUD_TYPE_SQL,
    "missed_frauds": reports_sql.MISSED_FRAUD_CASES_SQL,
    "signal_triggers": scoring_sql.SIGNAL_TRIGGER_RATES_SQL,
    "signal_reliability": reports_sql.SIGNAL_RELIABILITY_SQL,
    "signal_combinations": reports_sql.SIGNAL_COMBINATION_RATES_SQL,
    "customer_false_alarms": reports_sql.CUSTOMER_FALSE_ALARM_RATES_SQL,
    "daily_trend": reports_sql.DAILY_RISK_TREND_SQL,
    "fraud_by_channel": reports_sql.FRAUD_RATE_BY_CHANNEL_SQL,
    "fraud_by_category": reports_sql.FRAUD_RATE_BY_CATEGORY_SQL,
    "fraud_by_country": reports_sql.FRAUD_RATE_BY_COUNTRY_SQL,
    "fraud_by_time": reports_sql.FRAUD_RATE_BY_TIME_SQL,
    "fraud_by_amount": reports_sql.FRAUD_RATE_BY_AMOUNT_BAND_SQL,
    "fraud_by_risk_class": reports_sql.RISK_EXPOSURE_ROLLUP_SQL,
    "review_cases": scoring_sql.ALERT_CASES_SQL,
    "merchant_priorities": scoring_sql.MERCHANT_REVIEW_PRIORITIES_SQL,
    "data_quality": checks_sql.WAREHOUSE_QUALITY_CHECK_SQL,
}


def test_false_positive_rate_is_relative_to_legitimate_transactions(spark):
    outcomes = [(2, True)] * 6 + [(1, True)] * 2 + [(3, False)] * 4 + [(0, False)] * 196
    metrics_df = threshold_sweep(
        spark.createDataFrame(outcomes, "risk_score int, is_fraud boolean")
    )
    rates = collect_by_key(
        metrics_df,
        "threshold",
        "flagged",
        "detection_rate",
        "false_positive_rate",
        "precision_pct",
    )
    assert rates[2] == (10, 75, 2, 60)
    assert rates[4] == (0, 0, 0, None)


def test_link_groups_handle_long_chain_and_high_degree_node(spark):
    chain = [(f"C{i // 2}", f"M{(i + 1) // 2}") for i in range(600)]
    Random(2).shuffle(chain)
    edges = {f"chain {i:03d}": pair for i, pair in enumerate(chain)}
    edges |= {f"hub {i:03d}": (f"H{i}" if i else None, "HUB") for i in range(300)}
    edges |= {
        "namesake": ("HUB", None),
        "alone 1": (None, None),
        "alone 2": (None, None),
    }
    frauds = (
        make_fact_record(txn_id, customer_id=customer, merchant_id=merchant)
        for txn_id, (customer, merchant) in edges.items()
    )

    groups = build_link_groups(make_fact_df(spark, *frauds)).collect()
    assert sorted(row.transaction_id for row in groups) == sorted(edges)
    assert {row[1:] for row in groups} == {
        ("chain 000", 600, 300, 301),
        ("hub 000", 300, 299, 1),
        ("namesake", 1, 1, 0),
        ("alone 1", 1, 0, 0),
        ("alone 2", 1, 0, 0),
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_fraud_groups_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    frauds = run_sql(
        data_dir,
        "FROM wh_fact SEMI JOIN (FROM fraud_labels WHERE is_fraud) USING (transaction_id)",
    )
    expected = {
        txn_id: (min(component), len(component))
        for component in brute_force.find_connected_components(frauds.to_pylist())
        for txn_id in component
    }
    assert (
        collect_by_key(
            reports.fraud_link_groups(spark, data_dir),
            "transaction_id",
            "group_id",
            "group_frauds",
        )
        == expected
    )


def test_dashboard_tables_are_published_listed_and_match_reference_sql(
    spark, awkward_dir, tmp_path
):
    star = read_star(spark, awkward_dir)
    labels_df = read_table(spark, awkward_dir, "fraud_labels")
    with scratch_database(spark) as database:
        summary_df = refresh_dashboard(
            star, labels_df, Output(spark, str(tmp_path)), database
        )
        row_counts = collect_by_key(summary_df, "table_name", "row_count")
        assert set(row_counts) == set(DASHBOARD_SQL)
        for name, sql in DASHBOARD_SQL.items():
            expected = run_sql(awkward_dir, sql)
            assert row_counts[name] == expected.num_rows
            assert_same_rows(
                spark.table(f"{database}.{name}").select(*expected.column_names),
                expected,
            )


def test_dashboard_has_all_tables_for_empty_warehouse(spark, empty_dir):
    assert set(
        collect_by_key(reports.dashboard_extracts(spark, empty_dir), "table_name")
    ) == set(DASHBOARD_SQL)
