"""Tests for the fitted models: holdout accuracy, label leakage and edge-case input."""

import math

import numpy as np
import pandas as pd
import pytest

from cardsieve.errors import ConvergenceError
from cardsieve.models.rules import WEIGHT_PENALTY
from cardsieve.operators.signals import SIGNALS
from cardsieve.queries import learning
from tests.support import brute_force
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import run_sql
from tests.support.tables import (
    CHANNELS,
    collect_by_key,
    make_fact_record,
    write_tables,
)

OUTCOMES_SQL = """
SELECT transaction_id,
       coalesce(bool_or(is_fraud), false) AS is_fraud,
       min(fraud_type) FILTER (is_fraud) AS fraud_type,
       coalesce(strptime(date_id, '%Y%m%d') > (SELECT strptime(max(date_id), '%Y%m%d') FROM wh_fact) - INTERVAL 21 DAY,
                false) AS held_out
FROM wh_fact LEFT JOIN fraud_labels USING (transaction_id)
GROUP BY transaction_id, date_id
"""
# The edge-case tables end on 1 April, so their three-week holdout period starts on this date.
FIRST_HELD_OUT_DAY = "20240312"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def outcomes(data_dir):
    return run_sql(data_dir, OUTCOMES_SQL).to_pandas()


def join_predictions(expected_pdf: pd.DataFrame, predictions_df) -> pd.DataFrame:
    """Assert that predictions cover exactly the expected transactions, then join on ``transaction_id``."""
    predictions_pdf = predictions_df.toArrow().to_pandas()
    assert sorted(predictions_pdf.transaction_id) == sorted(expected_pdf.transaction_id)
    return expected_pdf.merge(predictions_pdf, on="transaction_id")


def area_under_roc(scores: pd.Series, is_fraud: pd.Series) -> float:
    num_fraud = is_fraud.sum()
    num_genuine = (~is_fraud).sum()
    return (scores.rank()[is_fraud].sum() - num_fraud * (num_fraud + 1) / 2) / (
        num_fraud * num_genuine
    )


def test_fraud_probabilities_meet_auc_and_calibration_thresholds(
    spark, data_dir, outcomes
):
    scored_pdf = join_predictions(
        outcomes[outcomes.held_out],
        learning.learned_fraud_probabilities(spark, data_dir),
    )
    assert area_under_roc(scored_pdf.fraud_probability, scored_pdf.is_fraud) >= 0.85
    assert 0.5 <= scored_pdf.fraud_probability.mean() / scored_pdf.is_fraud.mean() <= 2


def test_fraud_type_predictions_meet_accuracy_threshold(spark, data_dir, outcomes):
    scored_pdf = join_predictions(
        outcomes[outcomes.held_out & outcomes.is_fraud],
        learning.learned_fraud_types(spark, data_dir),
    )
    labelled_pdf = scored_pdf.dropna(subset="fraud_type")
    assert (labelled_pdf.predicted_type == labelled_pdf.fraud_type).mean() >= 0.7


def test_unsupervised_anomaly_scores_meet_auc_threshold(spark, data_dir, outcomes):
    scored_pdf = join_predictions(
        outcomes, learning.learned_anomaly_scores(spark, data_dir)
    )
    assert area_under_roc(scored_pdf.anomaly_score, scored_pdf.is_fraud) >= 0.75


def test_every_edge_case_row_gets_a_finite_anomaly_score(spark, awkward_dir):
    scores = collect_by_key(
        learning.learned_anomaly_scores(spark, awkward_dir),
        "transaction_id",
        "anomaly_score",
    )
    assert len(scores) == len(generate_edge_case_tables(seed=1)["wh_fact"])
    assert all(map(math.isfinite, scores.values()))


@pytest.mark.parametrize(
    ("query", "column", "falsified"),
    [
        (learning.learned_fraud_probabilities, "fraud_probability", {"is_fraud": True}),
        (learning.learned_fraud_types, "predicted_type", {"fraud_type": "leaked"}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, column, falsified
):
    tables = generate_edge_case_tables(seed=1)
    holdout_ids = {
        row["transaction_id"]
        for row in tables["wh_fact"]
        if (row["date_id"] or "") >= FIRST_HELD_OUT_DAY
    }
    labels = [
        label | falsified if label["transaction_id"] in holdout_ids else label
        for label in tables["fraud_labels"]
    ]
    perturbed_dir = write_tables(tmp_path, **tables | {"fraud_labels": labels})

    baseline = collect_by_key(query(spark, awkward_dir), "transaction_id", column)
    perturbed = collect_by_key(query(spark, perturbed_dir), "transaction_id", column)
    assert baseline and set(baseline) <= holdout_ids and None not in baseline.values()
    assert perturbed == pytest.approx(baseline, abs=1e-6)


def test_undocumented_channel_is_anomalous_but_null_channel_is_not(spark, tmp_path):
    channel_ids = ["CH03", None, *["CH01"] * 100, *["CH02"] * 20]
    fact_rows = [
        make_fact_record(f"T{i}", customer_id=f"C{i}", channel_id=channel)
        for i, channel in enumerate(channel_ids)
    ]
    channels = [*CHANNELS, {"channel_id": "CH03", "channel_type": "Mobile"}]
    scored_df = learning.learned_anomaly_scores(
        spark, write_tables(tmp_path, wh_fact=fact_rows, wh_channel=channels)
    )
    scores = collect_by_key(scored_df, "transaction_id", "anomaly_score")
    mobile, missing, online, in_store = (scores[f"T{i}"] for i in (0, 1, 2, 121))
    assert mobile > in_store > missing > online


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (learning.learned_fraud_probabilities, "supervised.MAX_ITERATIONS"),
        (learning.learned_signal_weights, "rules.MAX_NEWTON_STEPS"),
    ],
)
def test_fit_raises_convergence_error_at_iteration_limit(
    spark, awkward_dir, monkeypatch, query, limit
):
    monkeypatch.setattr(f"cardsieve.models.{limit}", 2)
    with pytest.raises(ConvergenceError, match="2 steps"):
        query(spark, awkward_dir)


def test_loss_gradient_is_near_zero_at_fitted_signal_weights(spark, awkward_dir):
    tables = generate_edge_case_tables(seed=1)
    features = brute_force.compute_history_features(
        tables["wh_fact"], tables["wh_location"]
    )
    fraud_ids = {
        label["transaction_id"] for label in tables["fraud_labels"] if label["is_fraud"]
    }
    design_matrix = np.array(
        [
            (1, *brute_force.compute_signals(row, tables["wh_channel"]))
            for row in features.values()
        ]
    )
    is_fraud = np.array([transaction_id in fraud_ids for transaction_id in features])

    weights_by_term = collect_by_key(
        learning.learned_signal_weights(spark, awkward_dir), "term", "weight"
    )
    weights = np.array([weights_by_term[term] for term in ("intercept", *SIGNALS)])
    residuals = 1 / (1 + np.exp(-design_matrix @ weights)) - is_fraud
    gradient = design_matrix.T @ residuals / len(
        features
    ) + 2 * WEIGHT_PENALTY * np.array([0, *weights[1:]])
    assert np.abs(gradient).max() < 1e-6


def test_empty_fraud_labels_yield_no_weights_and_zero_probabilities(spark, tmp_path):
    unlabelled_dir = write_tables(
        tmp_path, **generate_edge_case_tables(seed=1) | {"fraud_labels": []}
    )
    assert learning.learned_signal_weights(spark, unlabelled_dir).isEmpty()
    assert {
        row.fraud_probability
        for row in learning.learned_fraud_probabilities(spark, unlabelled_dir).collect()
    } == {0}


@pytest.mark.parametrize("only_type", [None, "velocity"])
def test_fraud_type_classifier_handles_fewer_than_two_classes(
    spark, tmp_path, only_type
):
    tables = generate_edge_case_tables(seed=1)
    tables["fraud_labels"] = [
        label | {"fraud_type": only_type} for label in tables["fraud_labels"]
    ]
    predictions_df = learning.learned_fraud_types(
        spark, write_tables(tmp_path, **tables)
    )
    assert {row.predicted_type for row in predictions_df.collect()} == {only_type}


@pytest.mark.parametrize(
    "query",
    [
        learning.learned_fraud_probabilities,
        learning.learned_fraud_types,
        learning.learned_anomaly_scores,
    ],
)
def test_empty_warehouse_yields_no_predictions(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
