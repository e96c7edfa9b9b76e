"""Missing value imputation and amount correction using statistics from the raw data.

All statistics are computed over every raw row, including duplicates.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import is_true
from cardsieve.functions.money import from_cents, median_from_cents, to_cents
from cardsieve.functions.text import conformed
from cardsieve.operators.medians import compute_banded_medians, compute_group_medians
from cardsieve.operators.skew import HotKeys, hot_keys, lookup_join
from cardsieve.operators.votes import mode_per_key
from cardsieve.session import run_concurrently
from cardsieve.sources.scratch import stage

# Amounts above this multiple of the customer's median are treated as entered in cents instead of whole units.
ENTRY_ERROR_FACTOR = 50
ENTRY_ERROR_SCALE = 100


def get_merchant_modal_countries(raw_df: DataFrame) -> DataFrame:
    """Return each merchant's most frequent country as ``usual_country``."""
    countries_df = raw_df.select(
        "merchant_id", conformed("transaction_country").alias("usual_country")
    )
    return mode_per_key(countries_df, "merchant_id", ["usual_country"])


def _first_known_tenure() -> Column:
    tenure = F.col("customer_tenure_months")
    return F.min_by(tenure, F.when(tenure.isNotNull(), F.col("row_id"))).alias(
        "first_tenure"
    )


def _fill_nulls(df: DataFrame, target_col: str, fallback_col: str) -> DataFrame:
    was_filled = F.col(target_col).isNull() & F.col(fallback_col).isNotNull()
    return df.withColumns(
        {target_col: F.coalesce(target_col, fallback_col), "was_filled": was_filled}
    ).drop(fallback_col)


def impute_countries(raw_df: DataFrame) -> DataFrame:
    """Normalize countries, fill nulls with the merchant's most frequent country and add ``was_filled``."""
    normalized_df = raw_df.withColumn(
        "transaction_country", conformed("transaction_country")
    )
    countries_df = stage(get_merchant_modal_countries(raw_df), "countries")
    return _fill_nulls(
        lookup_join(normalized_df, countries_df, "merchant_id", salt="row_id"),
        "transaction_country",
        "usual_country",
    )


def impute_tenures(raw_df: DataFrame) -> DataFrame:
    """Fill null tenures with the customer's first non-null tenure and add ``was_filled``."""
    tenures_df = stage(
        raw_df.groupBy("customer_id").agg(_first_known_tenure()), "tenures"
    )
    return _fill_nulls(
        lookup_join(raw_df, tenures_df, "customer_id", salt="row_id"),
        "customer_tenure_months",
        "first_tenure",
    )


class Baselines(NamedTuple):
    """The fill value for null amounts, in cents, and each customer's ``median_cents`` and ``first_tenure``."""

    fill_cents: int | None
    customers: DataFrame
    hot_customers: HotKeys


def compute_amount_baselines(raw_df: DataFrame, approximate: bool = False) -> Baselines:
    """Compute the global median of signed amounts, then per-customer medians of imputed absolute amounts.

    The global median is evaluated eagerly so that all downstream steps use the same value.
    """
    signed_df = raw_df.withColumn("cents", to_cents(F.col("amount")))
    global_median_df = compute_banded_medians(signed_df, approximate=approximate)
    fill_cents, hot_customers = run_concurrently(
        raw_df.sparkSession,
        lambda: global_median_df.select(F.round("median_cents").cast("long")).first()[
            0
        ],
        lambda: hot_keys(raw_df, "customer_id"),
    )
    absolute_df = signed_df.withColumn(
        "cents", F.abs(F.coalesce("cents", F.lit(fill_cents)))
    )
    customers_df = compute_group_medians(
        absolute_df,
        "customer_id",
        hot_customers,
        "row_id",
        [_first_known_tenure()],
        approximate,
    )
    return Baselines(fill_cents, customers_df, hot_customers)


def amount_repair(
    fill_cents: Column, median_cents: Column, factor: float = ENTRY_ERROR_FACTOR
) -> dict[str, Column]:
    """Return expressions for the corrected ``amount`` and a flag for each of the three corrections."""
    imputed_cents = F.coalesce(to_cents(F.col("amount")), fill_cents)
    absolute_cents = F.abs(imputed_cents)
    is_entry_error = is_true(absolute_cents > factor * median_cents)
    return {
        "amount": from_cents(
            F.when(
                is_entry_error, F.round(absolute_cents / ENTRY_ERROR_SCALE).cast("long")
            ).otherwise(absolute_cents)
        ),
        "was_filled": F.col("amount").isNull() & fill_cents.isNotNull(),
        "was_negative": is_true(imputed_cents < 0),
        "was_scaled": is_entry_error,
    }


def repair_amounts(raw_df: DataFrame, factor: float = ENTRY_ERROR_FACTOR) -> DataFrame:
    """Impute null amounts, take absolute values and rescale entry errors.

    Also adds the correction flags and ``customer_median``.
    """
    fill_cents, customers_df, hot_customers = compute_amount_baselines(raw_df)
    median = F.col("median_cents")
    repair_cols = amount_repair(F.lit(fill_cents).cast("long"), median, factor)
    medians_df = stage(customers_df.select("customer_id", median), "medians")
    joined_df = lookup_join(
        raw_df, medians_df, "customer_id", salt="row_id", hot=hot_customers
    )
    return joined_df.withColumns(
        repair_cols | {"customer_median": median_from_cents(median)}
    ).drop("median_cents")
