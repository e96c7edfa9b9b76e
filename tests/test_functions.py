"""Tests for text, time and money column expressions. All misspelt and corrupted text is synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, TimestampNTZType

from cardsieve.functions import times
from cardsieve.functions.money import from_cents, median_from_cents, to_cents
from cardsieve.functions.text import WHITE_SPACE, conformed
from cardsieve.schemas import TEXT, build_schema
from cardsieve.session import create_small_dataframe

few_examples_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def value():
    return F.col("value")


def make_values_df(spark, values, data_type=TEXT):
    return create_small_dataframe(
        spark, ({"value": item} for item in values), build_schema(value=data_type)
    )


def evaluate(spark, expression, values, data_type=TEXT):
    return dict(
        make_values_df(spark, values, data_type).select(value(), expression).collect()
    )


@pytest.mark.parametrize(
    ("column", "expected"),
    [
        (
            "channel",
            {
                "pos": "POS",
                "\tAtm\xa0": "ATM",
                " ONLINE ": "Online",
                "uk": "Uk",
                "mobile  APP": "Mobile  App",
            },
        ),
        (
            "transaction_country",
            {"usa": "USA", "\tUk": "UK", "pos": "Pos", "ÖSTERREICH": "Österreich"},
        ),
        (
            "merchant_category",
            {
                "online RETAIL": "Online Retail",
                "card-PRESENT": "Card-present",
                "nano": "Nano",
            },
        ),
        (
            "account_type",
            {None: None, "": None, " \t": None, "NaN": None, "\xa0nan ": None},
        ),
    ],
)
def test_normalizes_text_per_column(spark, column, expected):
    assert evaluate(spark, conformed(column, value()), expected) == expected


@few_examples_settings
@given(
    st.lists(
        st.text("uUkKsSaAnNéÉ-'" + WHITE_SPACE[:8], max_size=6),
        min_size=100,
        max_size=200,
    )
)
def test_normalization_ignores_case_and_padding_and_is_idempotent(spark, texts):
    def normalize(text):
        return conformed("transaction_country", text)

    padded_upper = F.concat(F.lit(WHITE_SPACE), F.upper(value()), F.lit("\t"))
    variants = F.array(
        normalize(value()), normalize(normalize(value())), normalize(padded_upper)
    )
    assert all(
        len(set(results)) == 1 for results in evaluate(spark, variants, texts).values()
    )


def test_parses_both_timestamp_formats(spark):
    expected = {
        "2024-04-03 09:05:07": datetime(2024, 4, 3, 9, 5, 7),
        "\xa02024-4-3 9:5:7\n": datetime(2024, 4, 3, 9, 5, 7),
        "03/04/2024 23:59": datetime(2024, 4, 3, 23, 59),
        " 29/2/2024 0:0\t": datetime(2024, 2, 29),
        "2024-03-31 01:30:00": datetime(2024, 3, 31, 1, 30),
    }
    assert evaluate(spark, times.parse_export_time(value()), expected) == expected


def test_unsupported_or_invalid_timestamps_parse_to_null(spark):
    unsupported = [
        "",
        "2024-04-03",
        "2024-04-03T09:05:07",
        "2024-04-03 09:05",
        "03/04/24 09:05",
        "03/04/2024 09:05:07",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "31/04/2024 10:00",
        "2024-04-03 24:00:00",
        "2024-04-03 10:00:60",
    ]
    assert set(
        evaluate(
            spark, times.parse_export_time(value()), [None, *unsupported, *invalid]
        ).values()
    ) == {None}


@few_examples_settings
@given(
    st.lists(
        st.datetimes().map(lambda ts: ts.replace(microsecond=0)),
        min_size=30,
        max_size=60,
    )
)
def test_timestamps_round_trip_through_fact_columns(spark, timestamps):
    edge_cases = [
        datetime(2024, 3, 31, 1, 30),
        datetime(2024, 10, 27, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    fact_df = make_values_df(
        spark, timestamps + edge_cases, TimestampNTZType()
    ).withColumns(
        {
            "date_id": times.to_date_id(value()),
            "transaction_time": times.time_of_day(value()),
        }
    )
    seconds = times.fact_wall_clock_seconds()
    restored_df = fact_df.select(
        value(),
        times.from_wall_clock_seconds(seconds).alias("restored"),
        times.wall_clock_hour(seconds).alias("hour"),
    )
    for row in restored_df.toArrow().to_pylist():
        assert (row["restored"], row["hour"]) == (row["value"], row["value"].hour)


@few_examples_settings
@given(st.lists(st.integers(-(10**12) + 1, 10**12 - 1), min_size=50, max_size=100))
def test_cents_conversion_is_exact_across_supported_range(spark, cent_values):
    amounts = {
        cents / 100: Decimal(cents).scaleb(-2)
        for cents in [*cent_values, 29, 115, 10**12 - 1]
    }
    cents = to_cents(value())
    results = evaluate(
        spark,
        F.struct(from_cents(cents), median_from_cents(cents - 0.5)),
        amounts,
        DoubleType(),
    )
    assert results == {
        amount: (exact, exact - Decimal("0.005")) for amount, exact in amounts.items()
    }
