"""Tests for modelling the flat table as a star schema."""

import pytest

from cardsieve.operators.integrity import orphan_keys
from cardsieve.operators.star import CHANNEL_DIMENSION, LOCATION_DIMENSION
from cardsieve.plans.curate import publish_star
from cardsieve.queries import modelling_sql
from cardsieve.schemas import FACT_TABLE, STAR_TABLE_SCHEMAS
from cardsieve.sources.releases import Output
from cardsieve.sources.tables import read_table
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import collect_by_key, table


def make_flat_df(spark, column, *values):
    return table(
        spark,
        "flat_transactions",
        ({"transaction_id": "T", column: value} for value in values),
    )


def test_surrogate_keys_follow_code_point_order(spark):
    flat_df = make_flat_df(
        spark, "transaction_country", "Österreich", "USA", None, "UK", "Zambia", "UK"
    )
    assert collect_by_key(
        LOCATION_DIMENSION.build(flat_df), "location_id", "country"
    ) == {
        "LOC001": "UK",
        "LOC002": "USA",
        "LOC003": "Zambia",
        "LOC004": "Österreich",
    }


def test_extend_preserves_existing_keys_and_does_not_truncate_new_keys(spark):
    existing_df = table(
        spark, "wh_channel", [{"channel_id": "CH99", "channel_type": "POS"}]
    )
    flat_df = make_flat_df(spark, "channel", "POS", "Phone", "App")
    extended_df = CHANNEL_DIMENSION.extend(flat_df, existing_df)
    assert collect_by_key(extended_df, "channel_type", "channel_id") == {
        "POS": "CH99",
        "App": "CH100",
        "Phone": "CH101",
    }
    assert sorted(CHANNEL_DIMENSION.extend(flat_df, extended_df).collect()) == sorted(
        extended_df.collect()
    )


def test_null_like_ids_survive_csv_round_trip(spark, tmp_path):
    ids = ["\uffff", "", "null", "\\N", None]
    star = publish_star(
        make_flat_df(spark, "customer_id", *ids), Output(spark, str(tmp_path))
    )
    assert set(collect_by_key(star[FACT_TABLE], "customer_id")) == set(ids)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_rerun_overwrites_all_tables_and_preserves_referential_integrity(
    spark, awkward_dir, tmp_path, file_format
):
    publish_star(
        make_flat_df(spark, "customer_id", "GONE"),
        Output(spark, str(tmp_path)),
        file_format,
    )
    publish_star(
        read_table(spark, awkward_dir, "flat_transactions"),
        Output(spark, str(tmp_path)),
        file_format,
    )

    output = Output(spark, str(tmp_path))
    star = {name: output.read(name) for name in STAR_TABLE_SCHEMAS}
    assert {name: df.schema for name, df in star.items()} == STAR_TABLE_SCHEMAS
    assert_same_rows(
        star[FACT_TABLE], run_sql(awkward_dir, modelling_sql.BUILD_STAR_SCHEMA_SQL)
    )
    assert_same_rows(
        star["wh_customer"], run_sql(awkward_dir, modelling_sql.BUILD_DIM_CUSTOMER_SQL)
    )
    assert_same_rows(
        star["wh_merchant"], run_sql(awkward_dir, modelling_sql.BUILD_DIM_MERCHANT_SQL)
    )
    assert_same_rows(
        star["wh_date"], run_sql(awkward_dir, modelling_sql.BUILD_DIM_DATE_SQL)
    )
    assert all(
        check.passed
        for check in orphan_keys({FACT_TABLE: star[FACT_TABLE]}, star).collect()
    )

    metadata = output.latest(FACT_TABLE).notes
    assert metadata["row_counts"] == {name: df.count() for name, df in star.items()}
    assert [len(rows) for rows in metadata["preview"].values()] == [3, 3]
