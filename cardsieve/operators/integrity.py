"""Key uniqueness and referential integrity checks, since Parquet does not enforce constraints."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import to_flag, row_sum, total
from cardsieve.schemas import DIMENSION_SCHEMAS, MONEY_TOTAL, primary_key

CUSTOMER_ATTRIBUTES = (
    "account_type",
    "customer_home_country",
    "customer_tenure_months",
    "customer_risk_segment",
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def check_key_uniqueness(
    table_name: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a one-row summary with the number of duplicate keys and the maximum row count per key."""
    rows_per_key = F.col("count")
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            F.lit(table_name).alias("table_name"),
            total(rows_per_key).alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_if(rows_per_key > 1).alias("repeated_keys"),
            F.coalesce(F.max(rows_per_key), F.lit(0)).alias("max_copies"),
        )
        .withColumn("passed", F.col("repeated_keys") == 0)
    )


def compute_control_totals(table_name: str, df: DataFrame) -> DataFrame:
    """Compute control totals for a star schema table.

    The primary key is valid if and only if ``distinct_keys`` equals ``row_count``.
    """
    amount_total = F.sum("amount") if "amount" in df.columns else F.lit(None)
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.count_distinct(primary_key(table_name)).alias("distinct_keys"),
        total(row_sum(to_flag(F.isnull(name)) for name in df.columns)).alias(
            "null_cells"
        ),
        amount_total.cast(MONEY_TOTAL).alias("amount_total"),
    )


def orphan_keys(
    facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows with a null key or no matching dimension row, for each fact table and foreign key.

    Each fact table is scanned once and aggregated by key value before joining to the dimensions.
    """
    dimensions_by_key = {
        primary_key(name): dimensions[name] for name in DIMENSION_SCHEMAS
    }
    fact_keys_df = union_by_name(
        fact_df.unpivot(
            [F.lit(name).alias("table_name")],
            list(dimensions_by_key),
            "foreign_key",
            "value",
        )
        for name, fact_df in facts.items()
    )
    dimension_keys_df = union_by_name(
        dimension_df.select(F.lit(key).alias("foreign_key"), F.col(key).alias("value"))
        for key, dimension_df in dimensions_by_key.items()
    )
    counts_df = fact_keys_df.groupBy("table_name", "foreign_key", "value").count()
    joined_df = counts_df.join(
        dimension_keys_df.withColumn("is_member", F.lit(True)),
        ["foreign_key", "value"],
        "left",
    )
    # Emit a row for every check, even when a fact table is empty.
    checks_df = (
        fact_keys_df.sparkSession.range(1)
        .select(F.explode(F.lit(list(facts))).alias("table_name"))
        .withColumn("foreign_key", F.explode(F.lit(list(dimensions_by_key))))
    )
    is_orphan = F.isnotnull("value") & F.isnull("is_member")
    return (
        joined_df.unionByName(checks_df, allowMissingColumns=True)
        .groupBy("table_name", "foreign_key")
        .agg(
            total("count", F.isnull("value")).alias("null_rows"),
            total("count", is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
        .withColumn("passed", F.col("orphan_rows") == 0)
    )


def find_new_members(
    flat_df: DataFrame, dimension_name: str, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Return IDs in the flat table that are missing from the dimension, with a summary of their activity."""
    activity_df = (
        flat_df.dropna(subset=[key])
        .groupBy(key)
        .agg(
            F.count("*").alias("transactions"),
            F.min("transaction_ts").alias("first_seen"),
            F.sum("amount").alias("amount_total"),
        )
    )
    # An anti join would be pushed below the aggregation and shuffle every transaction for a hot key.
    existing_keys_df = dimension_df.select(key, F.lit(True).alias("is_member"))
    new_members_df = (
        activity_df.join(existing_keys_df, key, "left")
        .filter(F.isnull("is_member"))
        .drop("is_member")
    )
    return new_members_df.withColumnRenamed(key, "member_id").select(
        F.lit(dimension_name).alias("dimension"), "*"
    )


def find_customer_conflicts(flat_df: DataFrame) -> DataFrame:
    """Find customer attributes with conflicting values and count the rows that differ from the mode."""
    string_cols = [
        F.col(name).cast("string").alias(name) for name in CUSTOMER_ATTRIBUTES
    ]
    unpivoted_df = flat_df.unpivot(
        ["customer_id"], string_cols, "attribute", "value"
    ).dropna()
    return (
        unpivoted_df.groupBy("customer_id", "attribute", "value")
        .count()
        .groupBy("customer_id", "attribute")
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("count").alias("known_rows"),
            (F.sum("count") - F.max("count")).alias("minority_rows"),
        )
        .filter(F.col("distinct_values") > 1)
    )
