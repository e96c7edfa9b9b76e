"""Tests that mode_per_key sorts by a hash first, since IDs with a common prefix are slow to compare."""

import re

from cardsieve.operators.votes import mode_per_key
from tests.support.plans import get_physical_plan


def test_mode_per_key_does_not_use_raw_id_as_leading_sort_key(spark):
    df = spark.sql(
        "VALUES ('C1', 'UK'), ('C1', 'USA'), ('C1', 'USA'), ('C2', NULL)"
    ).toDF("customer_id", "country")
    modes_df = mode_per_key(df, "customer_id", ["country"])
    assert not re.search(r"Sort \[customer_id", get_physical_plan(modes_df))
    assert sorted(modes_df.collect()) == [("C1", "USA"), ("C2", None)]
