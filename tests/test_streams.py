"""Tests that streaming jobs process records exactly once across micro-batch boundaries and restarts."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from cardsieve.queries.inputs import get_cached_baselines
from cardsieve.schemas import FACT_TABLE
from cardsieve.sources.files import StorageDirectory
from cardsieve.sources.releases import Output
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming import alerts, deliveries, facts
from tests.support.plans import get_physical_plan, count_shuffles
from tests.support.tables import (
    CHANNELS,
    FIRST_DAY,
    LOCATIONS,
    collect_by_key,
    make_fact_record,
    make_fact_df,
    make_raw_records,
    session_settings,
    make_staged_records,
    table,
    write_parquet,
)

NEXT_DAY = FIRST_DAY + timedelta(1)


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def feed(tmp_path, monkeypatch):
    """Return a helper that runs a job on two files, failing the second batch once before and once after its commit."""
    original_create_text = StorageDirectory.create_text

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        original_create_text(*args)
        raise InterruptedError

    def run_with_failures(table_name, first_batch, second_batch, job):
        input_dir = tmp_path / "inbox"
        write_parquet(input_dir / "1.parquet", table_name, first_batch)
        job(str(input_dir))
        write_parquet(input_dir / "2.parquet", table_name, second_batch)
        for inject_failure in (fail_before_commit, fail_after_commit):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(StorageDirectory, "create_text", inject_failure)
                job(str(input_dir))
        job(str(input_dir))

    return run_with_failures


def test_landing_ingests_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    landing_dir = tmp_path / "landing"
    for i, record in enumerate(
        make_raw_records({"channel": "pos", "amount": -1.15}, {"dt": NEXT_DAY})
    ):
        write_parquet(input_dir / f"{i}.parquet", "raw_transactions", [record])
        for _ in range(2):
            deliveries.land_exports(spark, str(input_dir), str(landing_dir))
    assert collect_by_key(
        deliveries.read_landing_table(spark, str(landing_dir)),
        "row_id",
        "dt",
        "channel",
    ) == {
        0: (FIRST_DAY, "POS"),
        1: (NEXT_DAY, None),
    }
    assert (landing_dir / "landed" / f"dt={NEXT_DAY}").is_dir()


def test_deduplication_keeps_first_delivery_regardless_of_row_order(feed, output):
    records = make_raw_records(*({"transaction_id": txn_id} for txn_id in "AABACC"))
    feed(
        "raw_transactions",
        records[2::-1],
        records[:2:-1],
        lambda input_dir: deliveries.deduplicate_deliveries(input_dir, output),
    )
    deduplicated_df = output.read(deliveries.FIRST_DELIVERIES_TABLE)
    assert collect_by_key(deduplicated_df, "transaction_id", "row_id") == {
        "A": 0,
        "B": 2,
        "C": 4,
    }


def test_deduplication_drops_late_duplicate_from_earlier_day(feed, output):
    late_duplicate, original, next_day_record, first_day_record = make_raw_records(
        {"transaction_id": "A"},
        {"transaction_id": "A", "dt": NEXT_DAY},
        {"transaction_id": "B", "dt": NEXT_DAY},
        {"transaction_id": "B"},
    )
    second_batch = [late_duplicate, next_day_record, first_day_record]
    feed(
        "raw_transactions",
        [original],
        second_batch,
        lambda input_dir: deliveries.deduplicate_deliveries(input_dir, output),
    )
    assert collect_by_key(
        output.read(deliveries.FIRST_DELIVERIES_TABLE), "transaction_id", "row_id"
    ) == {"A": 1, "B": 3}


def test_daily_quality_counts_include_late_rows(feed, output):
    records = make_raw_records(
        {"dt": NEXT_DAY}, {"amount": -1.0}, {"transaction_datetime": "29/02/2024 23:59"}
    )
    feed(
        "raw_transactions",
        records[:2],
        records[2:],
        lambda input_dir: deliveries.monitor_quality(input_dir, output),
    )
    assert collect_by_key(
        output.read(deliveries.DAILY_FAULTS_TABLE),
        "dt",
        "row_count",
        "negative_amounts",
        "late_rows",
    ) == {
        FIRST_DAY: (2, 1, 1),
        NEXT_DAY: (1, 0, 0),
    }


def test_velocity_alerts_count_late_rows_but_not_duplicates(feed, output):
    def make_record(customer_id, time, day="1/3/2024"):
        return {
            "transaction_id": f"{customer_id} {time}",
            "customer_id": customer_id,
            "transaction_datetime": f"{day} {time}",
        }

    on_time_records = [
        make_record(customer, time)
        for customer in "ABC"
        for time in ("0:10", "0:20", "0:30")
    ] + [make_record("C", "0:40")]
    late_records = [
        make_record("A", "23:30", day="29/2/2024"),
        make_record("B", "0:20"),
        make_record("C", "0:50"),
    ]
    records = make_raw_records(*on_time_records, *late_records)
    feed(
        "raw_transactions",
        records[:-3],
        records[-3:],
        lambda input_dir: alerts.emit_velocity_alerts(input_dir, output),
    )
    assert set(collect_by_key(output.read(alerts.ALERTS_TABLE), "transaction_id")) == {
        "A 0:30",
        "C 0:40",
        "C 0:50",
    }


def test_geo_alerts_keep_last_country_state_across_midnight(spark, feed, output):
    before_midnight = [
        make_fact_record("T1", "20240301 21:00:00"),
        make_fact_record("T2", "20240301 23:59:59", customer_id="C2"),
    ]
    after_midnight = [
        make_fact_record("T3", "20240302 00:00:00", location_id="LOC001"),
        make_fact_record(
            "T4", "20240302 03:00:00", location_id="LOC001", customer_id="C2"
        ),
    ]
    locations_df = table(spark, "wh_location", LOCATIONS)
    feed(
        "wh_fact",
        before_midnight,
        after_midnight,
        lambda input_dir: alerts.emit_geo_alerts(input_dir, output, locations_df),
    )
    alerts_df = output.read(alerts.ALERTS_TABLE)
    assert collect_by_key(
        alerts_df, "transaction_id", "previous_transaction_id", "gap_seconds"
    ) == {"T3": ("T1", 10_800)}


def test_upsert_keeps_latest_version_when_updates_arrive_out_of_order(
    spark, feed, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.replace(
        {FACT_TABLE: make_fact_df(spark, make_fact_record("T1", amount="1"))}
    )
    first_batch = [
        make_fact_record("T1", amount="2"),
        make_fact_record("T2", amount="2"),
    ]
    records = make_staged_records(first_batch, [make_fact_record("T1", amount="3")])
    feed(
        "staged_fact",
        records[2:],
        records[:2],
        lambda input_dir: facts.upsert_fact_stream(input_dir, warehouse),
    )
    assert collect_by_key(warehouse.fact(), "transaction_id", "amount") == {
        "T1": 3,
        "T2": 2,
    }


def test_provisional_scores_use_unrounded_amounts_and_static_baselines(
    spark, feed, output
):
    history_df = make_fact_df(spark, make_fact_record("T0"))
    channels_df = table(spark, "wh_channel", CHANNELS)
    baselines = facts.Baselines.stored_in(output, history_df, "first", channels_df)
    new_merchant_record = make_fact_record("T2", amount="30.0001", merchant_id="M2")
    records = make_staged_records(
        [make_fact_record("T1", amount="50.0001"), new_merchant_record],
        [new_merchant_record],
    )
    feed(
        "staged_fact",
        records[:2],
        records[2:],
        lambda input_dir: facts.score_fact_stream(input_dir, output, baselines),
    )
    scores_df = output.read(facts.PROVISIONAL_TABLE)
    assert collect_by_key(
        scores_df, "stage_id", "amount_anomaly", "new_merchant_high_value"
    ) == {0: (1, 0), 1: (0, 1), 2: (0, 1)}


def test_baselines_are_cached_until_warehouse_changes_and_never_shuffled(
    spark, output, tmp_path
):
    def load_warehouse(amount):
        fact_df = make_fact_df(spark, make_fact_record("T0", amount=amount))
        warehouse.replace(
            {FACT_TABLE: fact_df, "wh_channel": table(spark, "wh_channel", CHANNELS)}
        )

    def get_baselines():
        return get_cached_baselines(Output(spark, output.path), warehouse.path)

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    load_warehouse("1")
    assert [get_baselines().medians.first().median_cents for _ in range(2)] == [
        100,
        100,
    ]
    assert len(output.releases()) == 1
    load_warehouse("2")
    baselines = get_baselines()
    batch_df = table(
        spark, "staged_fact", make_staged_records([make_fact_record("T1")])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        medians_df, merchants_df = baselines.needed_for(batch_df)
        assert all(
            count_shuffles(df) == 1 and "Bucketed: true" in get_physical_plan(df)
            for df in (medians_df, merchants_df)
        )
    assert medians_df.collect() == [("C1", 200)]
