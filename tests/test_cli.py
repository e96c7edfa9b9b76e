"""End-to-end tests that chain CLI commands as an operator would."""

from decimal import Decimal

import pytest

from cardsieve.cli import main
from cardsieve.sources.releases import Output
from cardsieve.sources.tables import read_table
from tests.support.awkward import generate_edge_case_tables
from tests.support.exports import export_line, write_export
from tests.support.tables import (
    collect_by_key,
    make_fact_record,
    make_staged_records,
    write_parquet,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a directory under ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def make_purchase_line(transaction_id, day, amount, **overrides):
    defaults = {
        "customer_id": "C1",
        "merchant_id": "M1",
        "channel": "online",
        "transaction_country": "uk",
    }
    return export_line(
        transaction_id,
        transaction_datetime=f"{day} 02:00:00",
        amount=amount,
        **defaults | overrides,
    )


def test_two_day_pipeline_from_ingestion_to_flagged_transactions(
    spark, run, tmp_path, caplog
):
    daily_cmd = "daily --raw @raw --out @curated --warehouse @warehouse --run-date"
    write_export(
        tmp_path / "landing",
        "2024-04-05",
        [make_purchase_line("T1", "2024-04-05", "-10", channel="pos")],
    )
    assert run("ingest --landing @landing --out @raw") == 0
    assert run(f"{daily_cmd} 2024-04-05") == 0
    assert run(f"{daily_cmd} 2024-04-06") == 1
    assert "No export has been delivered for 2024-04-06" in caplog.text

    second_day = [
        make_purchase_line("T1", "2024-04-05", "99"),
        make_purchase_line("T2", "2024-04-06", "12.5", transaction_country="eire"),
    ]
    write_export(tmp_path / "landing", "2024-04-06", second_day)
    assert run("ingest --landing @landing --out @raw --only-new") == 0
    assert run(f"{daily_cmd} 2024-04-06") == 0
    assert run("check --warehouse @warehouse") == 0
    assert (
        run(
            "query --name flagged_transactions --data @warehouse --out @review --file-format csv"
        )
        == 0
    )

    fact_df = read_table(spark, str(tmp_path / "warehouse"), "wh_fact")
    assert collect_by_key(fact_df, "transaction_id", "location_id", "amount") == {
        "T1": ("LOC001", 10),
        "T2": ("LOC002", Decimal("12.5")),
    }
    flagged_df = Output(spark, str(tmp_path / "review")).read("flagged_transactions")
    assert collect_by_key(flagged_df, "transaction_id", "reasons") == {
        "T2": "odd_hour,cnp"
    }


def test_individual_commands_build_warehouse_and_check_detects_negative_amount(
    run, tmp_path, caplog, capsys
):
    write_export(
        tmp_path / "landing",
        "2024-04-05",
        [make_purchase_line("T1", "2024-04-05", "10", customer_tenure_months="12.0")],
    )
    write_tables(
        tmp_path / "staged",
        staged_fact=make_staged_records([make_fact_record("T2", amount="-1")]),
    )
    assert run("ingest --landing @landing --out @raw") == 0
    assert run("extract --raw @raw --run-date 2024-04-05") == 0
    assert run("clean --raw @raw --out @flat") == 0
    assert run("model --flat @flat --out @star") == 0
    assert run("load-full --extracts @star --warehouse @warehouse") == 0
    assert run("load-batches --staged @staged --warehouse @warehouse") == 0
    assert run("compact --warehouse @warehouse") == 0
    assert run("check --warehouse @warehouse") == 1
    assert "Failed checks: min_amount (-1.00)" in caplog.text

    capsys.readouterr()
    assert run("obsolete --out @warehouse") == 0
    assert [line.rpartition("/")[2] for line in capsys.readouterr().out.split()] == [
        "wh_fact",
        "wh_fact_changes",
    ]


def test_out_of_range_rows_are_quarantined_and_counted(spark, run, tmp_path):
    # The card number used as an amount is a well-known dummy test value.
    lines = [
        make_purchase_line("T1", "2024-04-05", "9999999999.99", customer_id="C2"),
        make_purchase_line("T2", "2024-04-05", "4111111111111111"),
        make_purchase_line(
            "T3", "2024-04-05", "10", customer_tenure_months="99999999999"
        ),
        make_purchase_line("T3", "2024-04-05", "12"),
    ]
    write_export(tmp_path / "landing", "2024-04-05", lines)
    assert run("ingest --landing @landing --out @raw") == 0
    assert (
        run(
            "daily --raw @raw --out @curated --warehouse @warehouse --run-date 2024-04-05"
        )
        == 0
    )
    assert run("query --name repair_amounts --data @raw") == 0

    curated = Output(spark, str(tmp_path / "curated"))
    fact_df = read_table(spark, str(tmp_path / "warehouse"), "wh_fact")
    assert collect_by_key(fact_df, "transaction_id", "amount") == {
        "T1": Decimal("9999999999.99"),
        "T3": 12,
    }
    assert collect_by_key(
        curated.read("out_of_range_rows"),
        "transaction_id",
        "amount",
        "customer_tenure_months",
    ) == {
        "T2": (4111111111111111, None),
        "T3": (10, 99999999999),
    }
    assert curated.latest("out_of_range_rows").notes["out_of_range_rows"] == 2


def test_runbook_repair_persists_across_later_runs(spark, run, tmp_path):
    daily_cmd = "daily --raw @raw --out @curated --warehouse @warehouse --run-date"
    landing = tmp_path / "landing"
    write_export(
        landing,
        "2024-04-05",
        [make_purchase_line("T1", "2024-04-05", "10", customer_id="")],
    )
    assert run("ingest --landing @landing --out @raw --only-new") == 0
    assert run(f"{daily_cmd} 2024-04-05") == 1

    write_export(
        landing,
        "2024-04-05",
        [make_purchase_line("T1", "2024-04-05", "10", customer_id="C7")],
    )
    assert run("ingest --landing @landing --out @raw") == 0
    assert run(f"{daily_cmd} 2024-04-05") == 0

    write_export(landing, "2024-04-06", [make_purchase_line("T2", "2024-04-06", "10")])
    assert run("ingest --landing @landing --out @raw --only-new") == 0
    assert run(f"{daily_cmd} 2024-04-06") == 0
    fact_df = read_table(spark, str(tmp_path / "warehouse"), "wh_fact")
    assert collect_by_key(fact_df, "transaction_id", "customer_id") == {
        "T1": "C7",
        "T2": "C1",
    }


def test_missing_table_error_includes_table_name(run, caplog):
    assert run("clean --raw @nowhere --out @flat") == 1
    assert "No table raw_transactions" in caplog.text
    assert run("curate-table --table unheard_of --out @curated") == 1
    assert "No table unheard_of" in caplog.text


@pytest.mark.parametrize(
    ("command", "arriving", "published"),
    [
        ("stream-dedupe --out @out", "raw_transactions", "first_deliveries"),
        ("stream-quality --out @out", "raw_transactions", "daily_faults"),
        ("stream-velocity --out @out", "raw_transactions", "alerts"),
        ("stream-travel --warehouse @tables --out @out", "wh_fact", "alerts"),
        (
            "stream-scores --warehouse @tables --out @out",
            "staged_fact",
            "provisional_scores",
        ),
        ("stream-load --warehouse @out", "staged_fact", "wh_fact"),
    ],
)
def test_stream_command_publishes_output_for_available_input(
    spark, run, tmp_path, command, arriving, published
):
    tables = generate_edge_case_tables(seed=1)
    write_tables(tmp_path / "tables", **tables)
    write_parquet(tmp_path / "inbox" / "first.parquet", arriving, tables[arriving])
    assert run(f"{command} --inbox @inbox") == 0
    assert not Output(spark, str(tmp_path / "out")).read(published).isEmpty()
