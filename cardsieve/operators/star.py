"""Build the star schema from the flat table: a transaction fact table and five dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.times import (
    day_name,
    fact_wall_clock_seconds,
    from_wall_clock_seconds,
    is_weekend,
    time_of_day,
    to_date_id,
)
from cardsieve.operators.skew import lookup_join, sort_prefix
from cardsieve.operators.votes import mode_per_key
from cardsieve.schemas import (
    CUSTOMER_SCHEMA,
    DIMENSION_SCHEMAS,
    FACT_SCHEMA,
    FACT_TABLE,
    UNKNOWN,
    primary_key,
)
from cardsieve.sources.scratch import stage


def build_customer_dimension(flat: DataFrame) -> DataFrame:
    """Build one row per customer, resolving conflicts with each attribute's mode and the earliest reported tenure."""
    attributes = flat.select(
        "customer_id",
        "account_type",
        F.col("customer_home_country").alias("home_country"),
        F.col("customer_risk_segment").alias("risk_segment"),
    )
    time_order = F.struct(
        F.isnull("transaction_ts"), "transaction_ts", "transaction_id"
    )
    tenures = (
        flat.dropna(subset=["customer_id", "customer_tenure_months"])
        .groupBy(sort_prefix("customer_id"), "customer_id")
        .agg(F.min_by("customer_tenure_months", time_order).alias("tenure_months"))
    )
    modes = mode_per_key(
        attributes, "customer_id", ["account_type", "home_country", "risk_segment"]
    )
    return modes.join(tenures, "customer_id", "left").select(*CUSTOMER_SCHEMA.names)


def build_merchant_dimension(flat: DataFrame) -> DataFrame:
    """Build one row per merchant, using its most frequent transaction country as its operating country."""
    attributes = flat.select(
        "merchant_id",
        F.col("merchant_category").alias("category"),
        F.col("merchant_risk_tier").alias("risk_tier"),
        F.col("transaction_country").alias("country"),
    )
    return mode_per_key(
        attributes,
        "merchant_id",
        ["category", "risk_tier", "country"],
        {"category": UNKNOWN},
    )


def build_date_dimension(flat: DataFrame) -> DataFrame:
    """Build one row per distinct transaction date."""
    full_date = F.col("full_date")
    dates = (
        flat.select(F.col("transaction_ts").cast("date").alias("full_date"))
        .dropna()
        .distinct()
    )
    return dates.select(
        to_date_id(full_date).alias("date_id"),
        full_date,
        F.month(full_date).alias("month"),
        F.quarter(full_date).alias("quarter"),
        day_name(full_date).alias("day_of_week"),
        is_weekend(full_date).alias("is_weekend"),
    )


@dataclass(frozen=True)
class SurrogateKeyDimension:
    """A single-attribute dimension whose surrogate keys are a prefix plus a sequence number."""

    name: str
    table: str
    key: str
    member: str
    flat_column: str
    prefix: str
    digits: int

    def build(self, flat: DataFrame) -> DataFrame:
        """Assign surrogate keys to the flat table's distinct members, starting at 1, in code point order."""
        return self._numbered(self._names(flat), after=F.lit(0))

    def extend(self, flat: DataFrame, existing: DataFrame) -> DataFrame:
        """Append new members, preserving existing keys and continuing from the highest sequence number.

        Renumbering would silently point foreign keys in already loaded facts at the wrong members.
        """
        sequence_number = F.substr(F.col(self.key), F.lit(len(self.prefix) + 1)).cast(
            "long"
        )
        max_sequence = existing.select(
            F.coalesce(F.max(sequence_number), F.lit(0))
        ).scalar()
        new_members = self._names(flat).join(existing, self.member, "left_anti")
        return existing.unionByName(self._numbered(new_members, after=max_sequence))

    def resolve(self, flat: DataFrame, dimension: DataFrame) -> DataFrame:
        """Look up and add this dimension's surrogate key for each flat row."""
        key_lookup = dimension.select(
            self.key, F.col(self.member).alias(self.flat_column)
        )
        return lookup_join(flat, key_lookup, self.flat_column, salt="transaction_id")

    def as_members(self, dimension: DataFrame) -> DataFrame:
        """Convert the dimension to the schema shared by all surrogate key dimensions."""
        members = dimension.withColumnsRenamed(
            {self.key: "member_id", self.member: "member_name"}
        )
        return members.select(F.lit(self.name).alias("dimension"), "*")

    def _names(self, flat: DataFrame) -> DataFrame:
        return (
            flat.select(F.col(self.flat_column).alias(self.member)).dropna().distinct()
        )

    def _numbered(self, members: DataFrame, after: Column) -> DataFrame:
        # This unpartitioned window processes only distinct countries or channels, never transactions.
        ranked = members.withColumn(
            "position", F.row_number().over(Window.orderBy(self.member))
        )
        key = F.format_string(
            f"{self.prefix}%0{self.digits}d", after + F.col("position")
        )
        return ranked.select(key.alias(self.key), self.member)


LOCATION_DIMENSION = SurrogateKeyDimension(
    "location", "wh_location", "location_id", "country", "transaction_country", "LOC", 3
)
CHANNEL_DIMENSION = SurrogateKeyDimension(
    "channel", "wh_channel", "channel_id", "channel_type", "channel", "CH", 2
)
SURROGATE_KEY_DIMENSIONS = (LOCATION_DIMENSION, CHANNEL_DIMENSION)


def build_small_dimensions(
    flat: DataFrame, existing: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the location, channel and date dimensions in one pass, by table name. Preserves keys in ``existing``."""
    columns = [*(dim.flat_column for dim in SURROGATE_KEY_DIMENSIONS), "transaction_ts"]
    with_dates = flat.withColumn("transaction_ts", F.col("transaction_ts").cast("date"))
    members = stage(
        with_dates.groupingSets([[name] for name in columns], *columns).count(),
        "members",
    )
    dimensions = {
        dim.table: (
            dim.extend(members, current)
            if (current := existing.get(dim.table))
            else dim.build(members)
        )
        for dim in SURROGATE_KEY_DIMENSIONS
    }
    return dimensions | {"wh_date": build_date_dimension(members)}


def build_party_dimensions(flat: DataFrame) -> dict[str, DataFrame]:
    """Build the customer and merchant dimensions, keyed by table name."""
    return {
        "wh_customer": build_customer_dimension(flat),
        "wh_merchant": build_merchant_dimension(flat),
    }


def build_fact_table(
    flat: DataFrame, locations: DataFrame, channels: DataFrame
) -> DataFrame:
    """Build one fact row per flat row. Rows missing a country, channel or time are kept with a null foreign key."""
    timestamp = F.col("transaction_ts")
    with_keys = CHANNEL_DIMENSION.resolve(
        LOCATION_DIMENSION.resolve(flat, locations), channels
    )
    return with_keys.withColumns(
        {"date_id": to_date_id(timestamp), "transaction_time": time_of_day(timestamp)}
    ).select(*FACT_SCHEMA.names)


def with_dimensions(
    df: DataFrame, star: Mapping[str, DataFrame], *names: str
) -> DataFrame:
    """Join the named dimensions to fact rows. The merchant's ``country`` is renamed to ``merchant_country``."""
    for name in names:
        dimension = (
            star[name].withColumnRenamed("country", "merchant_country")
            if name == "wh_merchant"
            else star[name]
        )
        df = lookup_join(
            df,
            dimension,
            primary_key(name),
            salt="transaction_id",
            source=star[FACT_TABLE],
        )
    return df


def build_transaction_details(star: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the fact table, adding the timestamp and the attributes of all five dimensions."""
    joined = with_dimensions(star[FACT_TABLE], star, *DIMENSION_SCHEMAS)
    attributes = [
        name for name in joined.columns if name not in (*FACT_SCHEMA.names, "full_date")
    ]
    timestamp = from_wall_clock_seconds(fact_wall_clock_seconds()).alias(
        "transaction_ts"
    )
    return joined.select(
        "transaction_id", "customer_id", "merchant_id", timestamp, "amount", *attributes
    )
