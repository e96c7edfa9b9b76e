"""Loading the warehouse in full and by batch, with reruns, stops and bad batches."""

from datetime import timedelta
from decimal import Decimal

import pytest

from cardsieve.errors import QualityError
from cardsieve.plans import full_load, loads
from cardsieve.schemas import FACT_TABLE, STAR_TABLE_SCHEMAS
from cardsieve.sources import warehouse as warehouse_module
from cardsieve.sources.releases import Output
from cardsieve.sources.scratch import scratch_database
from cardsieve.sources.tables import read_star
from cardsieve.sources.warehouse import CHANGES_TABLE, Warehouse
from tests.support.plans import get_physical_plan
from tests.support.tables import (
    FIRST_DAY,
    collect_by_key,
    make_fact_record,
    make_fact_df,
    session_settings,
    make_staged_records,
    table,
)

MONDAY = "20240226 10:00:00"
TUESDAY = "20240227 10:00:00"
BATCHES = (
    [make_fact_record("moved", TUESDAY, "2"), make_fact_record("twice", MONDAY, "3")],
    [make_fact_record("twice", MONDAY, "4"), make_fact_record("twice", None, "5.005")],
    [make_fact_record("new", TUESDAY, None)],
)
EXPECTED_AFTER_ALL_BATCHES = {
    "kept": ("20240226", 1),
    "moved": ("20240227", 2),
    "twice": (None, Decimal("5.01")),
    "new": ("20240227", None),
}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def warehouse(spark, tmp_path):
    fact_df = make_fact_df(
        spark,
        make_fact_record("kept", MONDAY, "1"),
        make_fact_record("moved", MONDAY, "1"),
    )
    return Warehouse(spark, str(tmp_path / "the warehouse")).replace(
        {FACT_TABLE: fact_df}
    )


def staged(spark, *batches):
    return table(spark, "staged_fact", make_staged_records(*batches))


def stored(warehouse):
    return collect_by_key(
        Warehouse(warehouse.spark, warehouse.path).fact(),
        "transaction_id",
        "date_id",
        "amount",
    )


def test_upsert_is_idempotent_for_reruns_and_replayed_old_batches(spark, warehouse):
    for batches in (BATCHES, BATCHES, BATCHES[:1]):
        loads.upsert_batches(warehouse, staged(spark, *batches))
        assert stored(warehouse) == EXPECTED_AFTER_ALL_BATCHES


@pytest.mark.parametrize("stopped_batch", range(len(BATCHES)))
def test_interrupted_batch_is_not_committed_and_restart_completes_load(
    spark, warehouse, stopped_batch
):
    def interrupt_load(load_date):
        if load_date == FIRST_DAY + timedelta(stopped_batch):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        loads.load_pending_batches(
            warehouse, staged(spark, *BATCHES), before_publish=interrupt_load
        )
    assert (
        stored(warehouse).get("twice")
        == [None, ("20240226", 3), EXPECTED_AFTER_ALL_BATCHES["twice"]][stopped_batch]
    )
    assert "new" not in stored(warehouse)

    resumed_dates = []
    log_df = loads.load_pending_batches(
        Warehouse(spark, warehouse.path),
        staged(spark, *BATCHES),
        before_publish=resumed_dates.append,
    )
    assert len(resumed_dates) == len(BATCHES) - stopped_batch
    assert log_df.orderBy("load_date").select(
        "staged_rows", "replaced", "inserted", "rows_after"
    ).collect() == [
        (2, 1, 1, 3),
        (2, 1, 0, 3),
        (1, 0, 1, 4),
    ]
    assert stored(warehouse) == EXPECTED_AFTER_ALL_BATCHES


def test_batch_load_initializes_new_warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    log_df = loads.load_pending_batches(warehouse, staged(spark, *BATCHES))
    assert sorted(row.rows_after for row in log_df.collect()) == [2, 2, 3]
    assert stored(warehouse) == {
        key: row for key, row in EXPECTED_AFTER_ALL_BATCHES.items() if key != "kept"
    }


def test_rejected_batches_are_quarantined_without_blocking_later_batches(
    spark, warehouse
):
    invalid_batch = [
        make_fact_record("moved", TUESDAY, "-0.0001"),
        make_fact_record("anonymous", customer_id=None),
    ]
    loads.load_pending_batches(
        warehouse,
        staged(spark, invalid_batch, BATCHES[1], [make_fact_record("sound", MONDAY)]),
        gated=True,
    )
    assert stored(warehouse) == {
        "kept": ("20240226", 1),
        "moved": ("20240226", 1),
        "sound": ("20240226", 10),
    }
    assert collect_by_key(
        warehouse.read(loads.REJECTED_ROWS_TABLE), "stage_id", "failed_checks"
    ) == {
        0: ["negative_amounts", "null_customers"],
        1: ["negative_amounts", "null_customers"],
        2: ["repeated_ids"],
        3: ["repeated_ids"],
    }


def test_rejected_batch_loads_once_corrected_without_overwriting_later_batches(
    spark, warehouse
):
    def make_batches(amount):
        return staged(
            spark,
            [
                make_fact_record("new", MONDAY, amount),
                make_fact_record("moved", MONDAY, "7"),
            ],
            BATCHES[0],
        )

    for amount in ("-1", "-1", "1"):
        log_df = loads.load_pending_batches(warehouse, make_batches(amount), gated=True)
    assert sorted(log_df.select("loaded", "rows_after").collect()) == [
        (True, 3),
        (True, 4),
    ]
    assert warehouse.read(loads.REJECTED_ROWS_TABLE).count() == 2
    assert (stored(warehouse)["new"], stored(warehouse)["moved"]) == (
        ("20240226", 1),
        ("20240227", 2),
    )


def test_merge_on_read_does_not_shuffle_base_table(spark, warehouse):
    loads.load_pending_batches(warehouse, staged(spark, *BATCHES))
    with session_settings(spark, NO_BROADCASTS):
        plan_above_base_scan, bucketed_marker, _ = get_physical_plan(
            warehouse.fact()
        ).partition("Bucketed: true")
    assert bucketed_marker
    assert "Exchange" not in plan_above_base_scan


@pytest.mark.parametrize("partitions", [8, 3])
def test_compaction_writes_plain_parquet_with_one_bucket_per_shuffle_partition(
    spark, warehouse, partitions
):
    loads.load_pending_batches(warehouse, staged(spark, *BATCHES[:2]))
    assert warehouse.obsolete_folders() == []
    with session_settings(
        spark, NO_BROADCASTS | {"spark.sql.shuffle.partitions": str(partitions)}
    ):
        warehouse.compact()
        assert (
            warehouse.latest(FACT_TABLE).tables[FACT_TABLE].buckets.count == partitions
        )
        assert spark.read.parquet(warehouse.location(FACT_TABLE)).count() == 3
        assert len(warehouse.obsolete_folders()) == 3
        loads.upsert_batches(warehouse, staged(spark, *BATCHES))
        assert stored(warehouse) == EXPECTED_AFTER_ALL_BATCHES


def test_pending_load_limit_triggers_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_PENDING_LOADS", 2)
    loads.load_pending_batches(warehouse, staged(spark, *BATCHES))
    assert warehouse.parts(CHANGES_TABLE) == []
    assert stored(warehouse) == EXPECTED_AFTER_ALL_BATCHES


def test_dimension_merge_applies_scd_type_1_and_is_idempotent(spark, warehouse):
    def make_customers_df(**segments):
        return table(
            spark,
            "wh_customer",
            ({"customer_id": key, "risk_segment": s} for key, s in segments.items()),
        )

    warehouse.replace(
        {"wh_customer": make_customers_df(absent="Low", same="Low", cleared="High")}
    )
    incoming_df = make_customers_df(same="Low", cleared=None, new="High")
    first_merge_df, second_merge_df = (
        loads.merge_dimension(warehouse, "wh_customer", incoming_df) for _ in range(2)
    )
    assert collect_by_key(
        first_merge_df, "customer_id", "risk_segment", "change_kind"
    ) == {
        "absent": ("Low", "unchanged"),
        "same": ("Low", "unchanged"),
        "cleared": (None, "updated"),
        "new": ("High", "inserted"),
    }
    assert [row.change_kind for row in second_merge_df.collect()] == ["unchanged"] * 4


def test_full_load_preserves_source_values_and_overwrites_existing_data(
    spark, awkward_dir, tmp_path, warehouse
):
    loads.load_pending_batches(warehouse, staged(spark, BATCHES[0]))
    source_tables = read_star(spark, awkward_dir)
    extracts = Output(spark, str(tmp_path / "extracts"))
    full_load.export_extracts(source_tables, extracts)
    with scratch_database(spark) as database:
        full_load.load_full(extracts, warehouse, database)
        for name, df in source_tables.items():
            expected = {
                tuple(None if value == "" else value for value in row)
                for row in df.collect()
            }
            assert (
                set(warehouse.table(name).collect())
                == set(spark.table(f"{database}.{name}").collect())
                == expected
            )
            assert spark.table(f"{database}.{name}").dtypes == df.dtypes
    assert warehouse.latest(FACT_TABLE).notes["orphan_rows"]["location_id"] > 0


@pytest.fixture
def extracts_with_channels(spark, tmp_path):
    def write_extracts(channel_csv):
        for name, schema in STAR_TABLE_SCHEMAS.items():
            (tmp_path / f"{name}.csv").write_text(
                channel_csv if name == "wh_channel" else ",".join(schema.names) + "\n"
            )
        return Output(spark, str(tmp_path))

    return write_extracts


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_extract_columns_are_matched_by_name(
    warehouse, extracts_with_channels, line_end
):
    full_load.load_full(
        extracts_with_channels(f"channel_type,channel_id{line_end}POS,CH01{line_end}"),
        warehouse,
    )
    assert warehouse.table("wh_channel").collect() == [("CH01", "POS")]


@pytest.mark.parametrize("second_key", ["CH01", ""])
def test_duplicate_or_null_key_fails_load_and_leaves_warehouse_unchanged(
    warehouse, extracts_with_channels, second_key
):
    with pytest.raises(QualityError, match="wh_channel"):
        full_load.load_full(
            extracts_with_channels(
                f"channel_id,channel_type\nCH01,POS\n{second_key},ATM\n"
            ),
            warehouse,
        )
    assert set(stored(warehouse)) == {"kept", "moved"}


def test_batches_are_reloaded_after_fact_table_is_replaced(spark, warehouse):
    original_df = warehouse.fact()
    loads.load_pending_batches(warehouse, staged(spark, *BATCHES))
    warehouse.replace({FACT_TABLE: original_df})
    assert loads.load_pending_batches(
        warehouse, staged(spark, *BATCHES)
    ).count() == len(BATCHES)
    assert stored(warehouse) == EXPECTED_AFTER_ALL_BATCHES
