"""Tests for ingesting CSV exports from the landing zone. All records, including corrupt ones, are synthetic."""

import os
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cardsieve.errors import MissingExportError
from cardsieve.operators.dedupe import first_deliveries
from cardsieve.plans.ingest import QUARANTINE_TABLE, classify_lines, ingest_exports
from cardsieve.sources.exports import LandingZone
from cardsieve.sources.releases import Output
from cardsieve.sources.scratch import stage
from tests.support.exports import HEADER, export_line, write_export
from tests.support.plans import get_physical_plan, count_shuffles
from tests.support.tables import (
    collect_by_key,
    snapshot_files,
    in_order,
    session_settings,
)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def zone(spark, tmp_path):
    return Output(spark, str(tmp_path / "raw"))


def test_ingest_preserves_field_values(landing, zone):
    line = export_line(
        "T1",
        merchant_category='"Café, ""Le Coin"""',
        channel=" pos\t",
        amount="-3.5",
        customer_id='""',
    )
    write_export(landing, "2024-04-05", [line], name="a+b c.csv")
    row = ingest_exports(str(landing), zone).first()
    assert (row.file_path, row.dt) == (
        "transactions/dt=2024-04-05/a+b c.csv",
        date(2024, 4, 5),
    )
    assert (row.merchant_category, row.channel) == ('Café, "Le Coin"', " pos\t")
    assert (row.amount, row.customer_id) == (-3.5, None)


def test_records_are_accepted_or_quarantined_without_modifying_source_files(
    landing, zone
):
    errors_by_line = {
        "T2,cut": "wrong_field_count",
        export_line("T3") + ",": "wrong_field_count",
        export_line("T4", channel='"left open'): "wrong_field_count",
        export_line("T5", amount="NaN"): "bad_number",
        export_line("T6", amount='"1,000.00"'): "bad_number",
        HEADER: "bad_number",
    }
    write_export(
        landing,
        "2024-04-05",
        [export_line("T1"), "", export_line("T1"), *errors_by_line],
    )
    write_export(landing, "2024-04-06", [])
    files_before = snapshot_files(landing)

    assert in_order(ingest_exports(str(landing), zone), "row_id", "transaction_id") == [
        "T1",
        "T1",
    ]
    assert (
        collect_by_key(zone.read(QUARANTINE_TABLE), "line_text", "fault")
        == errors_by_line
    )
    assert zone.releases()[-1].notes["quarantined"] == len(errors_by_line)
    assert snapshot_files(landing) == files_before


def test_row_ids_are_ordered_by_day_file_and_line_regardless_of_line_endings(
    landing, zone
):
    write_export(landing, "2024-04-06", [export_line("A")])
    write_export(
        landing,
        "2024-04-05",
        [export_line("C"), export_line("B")],
        name="export_2.csv",
        line_end="\r\n",
    )
    write_export(
        landing, "2024-04-05", [export_line("E"), export_line("D")], name="export_1.csv"
    )
    assert in_order(
        ingest_exports(str(landing), zone), "row_id", "transaction_id"
    ) == list("EDCBA")


def test_files_split_across_partitions_get_ordered_row_ids_without_shuffle(
    spark, landing, zone
):
    transaction_ids = [f"T{i}" for i in range(3000)]
    for i, (start, end) in enumerate(pairwise([0, 5, 1500, 1510, 3000])):
        write_export(
            landing,
            "2024-04-05",
            list(map(export_line, transaction_ids[start:end])),
            name=f"export {i}.csv",
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        landing_zone = LandingZone(spark, str(landing))
        lines_df = classify_lines(
            landing_zone.lines(stage(landing_zone.files(), "files"))
        )
        assert (
            count_shuffles(lines_df),
            get_physical_plan(lines_df).count("FileScan text"),
            get_physical_plan(lines_df).count("RLIKE"),
        ) == (0, 1, 1)
        assert (
            in_order(ingest_exports(str(landing), zone), "row_id", "transaction_id")
            == transaction_ids
        )


def test_incremental_ingest_appends_new_files_once_and_full_ingest_reloads_all(
    landing, zone
):
    def ingest_and_collect(**options):
        return in_order(
            ingest_exports(str(landing), zone, **options),
            "row_id",
            "transaction_id",
            "dt",
        )

    first_day = date(2024, 4, 5)
    next_day = date(2024, 4, 6)
    write_export(landing, first_day, [export_line("A"), "cut"])
    assert ingest_and_collect(only_new=True) == [("A", first_day)]
    write_export(landing, next_day, [], name="placeholder.csv")
    assert ingest_and_collect(only_new=True) == [("A", first_day)]

    write_export(landing, first_day, [export_line("sent again")])
    write_export(landing, first_day, [export_line("B")], name="late.csv")
    write_export(landing, next_day, [export_line("C"), "cut"])
    for _ in range(2):
        assert ingest_and_collect(only_new=True) == [
            ("A", first_day),
            ("B", first_day),
            ("C", next_day),
        ]
        assert zone.read(QUARANTINE_TABLE).count() == 2
    assert zone.obsolete_folders() == []

    for only_new in (False, True):
        assert ingest_and_collect(only_new=only_new) == [
            ("sent again", first_day),
            ("B", first_day),
            ("C", next_day),
        ]


def test_late_files_deduplicate_identically_in_incremental_and_full_ingest(
    landing, zone
):
    write_export(
        landing,
        "2024-04-06",
        [export_line("T1", amount="6"), export_line("T2", amount="6")],
    )
    ingest_exports(str(landing), zone)
    write_export(landing, "2024-04-05", [export_line("T1", amount="5")])
    write_export(
        landing, "2024-04-06", [export_line("T2", amount="7")], name="another.csv"
    )
    for only_new in (True, False):
        deduplicated_df = first_deliveries(ingest_exports(str(landing), zone, only_new))
        assert collect_by_key(deduplicated_df, "transaction_id", "amount") == {
            "T1": 5,
            "T2": 6,
        }


def test_incremental_ingest_continues_after_compaction(landing, zone):
    for i in range(3):
        assert len(zone.compact_appended()) == (3 if i == 2 else 0)
        write_export(
            landing, "2024-04-05", [export_line(f"T{i}")], name=f"export_{9 - i}.csv"
        )
        raw_df = ingest_exports(str(landing), zone, only_new=True)
    assert in_order(raw_df, "row_id", "transaction_id", "dt") == [
        (f"T{i}", date(2024, 4, 5)) for i in range(3)
    ]


def test_row_ids_do_not_overflow_with_millions_of_files_or_extreme_dates(
    spark, landing
):
    for day in ("0001-01-01", "2024-04-05", "9999-12-31"):
        write_export(landing, day, [export_line("T1")])
    landing_zone = LandingZone(spark, str(landing))
    id_col = F.col("id")
    (day_id,) = (
        landing_zone.files().filter("dt = '2024-04-05'").select("day_id").first()
    )
    known_files_df = spark.range(2**23 + 1).select(
        id_col.cast("string").alias("name"),
        F.lit(day_id).alias("day_id"),
        (day_id + 210_000 * id_col).alias("end_id"),
    )
    lines = sorted(
        landing_zone.lines(
            stage(landing_zone.files(known_files_df, only_new=True), "files")
        )
        .select("row_id", "dt")
        .collect()
    )
    assert [line.dt.year for line in lines] == [1, 1, 2024, 2024, 9999, 9999]
    assert lines[2].row_id == day_id + 210_000 * 2**23


def test_unselected_files_are_pruned_from_scan(spark, landing):
    for day in range(1, 5):
        write_export(landing, f"2024-04-0{day}", [export_line("T1")])
    write_export(landing, "2024-04-02", [export_line("T1")], name="earlier.csv")
    os.utime(next(landing.rglob("earlier.csv")), (0, 0))
    landing_zone = LandingZone(spark, str(landing))
    files_df = stage(landing_zone.files().filter("name like '%02/export.csv'"), "files")
    assert landing_zone.lines(files_df).rdd.getNumPartitions() == 1


def test_ingest_raises_when_landing_zone_has_no_exports(landing, zone):
    with pytest.raises(MissingExportError):
        ingest_exports(str(landing), zone)
