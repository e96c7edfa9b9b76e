"""Tests for the daily job: missing exports, restarts and data quality checks."""

from datetime import timedelta

import pytest

from cardsieve.errors import MissingExportError, QualityError
from cardsieve.plans.daily import STEPS, DailyRun
from cardsieve.schemas import FACT_TABLE
from cardsieve.sources.releases import Output
from cardsieve.sources.warehouse import Warehouse
from tests.support.tables import (
    FIRST_DAY,
    LOCATIONS,
    collect_by_key,
    make_fact_record,
    make_fact_df,
    make_raw_df,
    table,
)

BASE_RAW_RECORD = {
    "customer_id": "C1",
    "amount": 5.0,
    "channel": "pos",
    "transaction_datetime": "1/3/2024 9:00",
}


@pytest.fixture
def daily_run(spark, tmp_path):
    """Return a factory for ``DailyRun`` instances that share only persisted state."""
    fact_df = make_fact_df(
        spark,
        make_fact_record("old", "20240101 10:00:00"),
        make_fact_record("T0", "20240101 10:00:00"),
    )
    warehouse_dir = str(tmp_path / "warehouse")
    Warehouse(spark, warehouse_dir).replace(
        {FACT_TABLE: fact_df, "wh_location": table(spark, "wh_location", LOCATIONS)}
    )

    def make_run(*records, run_date=FIRST_DAY, gated=False):
        curated = Output(spark, str(tmp_path / "curated"))
        return DailyRun(
            make_raw_df(spark, *records),
            run_date,
            curated,
            Warehouse(spark, warehouse_dir),
            gated,
        )

    return make_run


def test_missing_export_raises_with_date_and_publishes_nothing(daily_run):
    run = daily_run(BASE_RAW_RECORD, run_date=FIRST_DAY + timedelta(1))
    with pytest.raises(MissingExportError, match="2024-03-02"):
        run.run()
    assert run.curated.releases() == []


def test_restart_repeats_only_the_interrupted_step(daily_run, monkeypatch):
    attempts = []

    def make_fail_once_step(name):
        step = getattr(DailyRun, name)

        def wrapper(run, draft):
            step(run, draft)
            attempts.append(name)
            if attempts.count(name) == 1:
                raise InterruptedError

        return wrapper

    for name in STEPS:
        monkeypatch.setattr(DailyRun, name, make_fail_once_step(name))
    records = (
        BASE_RAW_RECORD | {"transaction_country": "uk"},
        BASE_RAW_RECORD | {"transaction_country": "austria"},
    )
    for _ in STEPS:
        with pytest.raises(InterruptedError):
            daily_run(*records).run()
    final_run = daily_run(*records)

    assert all(check.passed for check in final_run.run().collect())
    assert attempts == [name for name in STEPS for _ in range(2)]
    assert collect_by_key(
        final_run.warehouse.fact(), "transaction_id", "date_id", "location_id"
    ) == {
        "old": ("20240101", "LOC002"),
        "T0": ("20240301", "LOC002"),
        "T1": ("20240301", "LOC003"),
    }
    assert (
        collect_by_key(
            final_run.warehouse.table("wh_location"), "location_id", "country"
        )["LOC003"]
        == "Austria"
    )


def test_ungated_run_records_failed_check_and_still_loads_rows(daily_run):
    run = daily_run(BASE_RAW_RECORD | {"customer_id": None})
    run.run()
    assert run.curated.releases()[-1].notes["failed_checks"] == ["null_customer_id"]
    assert collect_by_key(run.warehouse.fact(), "transaction_id", "customer_id") == {
        "old": "C1",
        "T0": None,
    }


def test_gated_run_rejects_invalid_rows_and_loads_them_once_corrected(daily_run):
    rejected_run = daily_run(BASE_RAW_RECORD | {"customer_id": None}, gated=True)
    with pytest.raises(QualityError, match="null_customer_id"):
        rejected_run.run()
    assert len(rejected_run.warehouse.releases()) == 1

    corrected_run = daily_run(BASE_RAW_RECORD | {"customer_id": "C2"}, gated=True)
    corrected_run.run()
    assert collect_by_key(
        corrected_run.warehouse.fact(), "transaction_id", "customer_id"
    ) == {"old": "C1", "T0": "C2"}


def test_late_arriving_row_does_not_fail_quality_gate(daily_run):
    run = daily_run(
        *[BASE_RAW_RECORD] * 9,
        BASE_RAW_RECORD | {"transaction_datetime": "2/2/2024 9:00"},
        gated=True
    )
    assert all(check.passed for check in run.run().collect())


def test_previously_loaded_invalid_row_does_not_fail_quality_gate(spark, daily_run):
    run = daily_run(
        BASE_RAW_RECORD | {"customer_id": None}, BASE_RAW_RECORD, gated=True
    )
    run.warehouse.replace(
        {FACT_TABLE: make_fact_df(spark, make_fact_record("T0", customer_id=None))}
    )
    run.run()
    assert collect_by_key(run.warehouse.fact(), "transaction_id", "customer_id") == {
        "T0": None,
        "T1": "C1",
    }
