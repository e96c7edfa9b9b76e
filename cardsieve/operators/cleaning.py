"""Clean raw rows into the flat table.

The rules apply in this order, each to the output of the previous ones:

1. Conform the categorical columns and parse the timestamp.
2. Impute missing amounts with the global median, missing countries with the merchant's mode
   and missing tenures with the customer's first value.
3. Take absolute amounts, and divide by 100 those far above the customer's median.
4. Deduplicate transactions, keeping the first delivery.
5. Overwrite category, risk tier and risk segment with the majority value among the deduplicated rows.

Running them sequentially would join the wide rows six times. Instead, the statistics they need are
computed from narrow aggregates and combined into one merchant and one customer lookup table.
The deduplicated rows are then joined to each table once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import explode_records, build_struct
from cardsieve.functions.text import fill_unknown
from cardsieve.operators.conform import conform, with_parsed_time
from cardsieve.operators.dedupe import first_deliveries
from cardsieve.operators.impute import (
    ENTRY_ERROR_FACTOR,
    Baselines,
    amount_repair,
    compute_amount_baselines,
    get_merchant_modal_countries,
)
from cardsieve.operators.reconcile import get_majority_attributes
from cardsieve.operators.skew import (
    HotKeys,
    hot_keys,
    exceeds_broadcast_limit,
    lookup_join,
    repartition_if_few_splits,
)
from cardsieve.schemas import FLAT_SCHEMA, MONEY, UNKNOWN
from cardsieve.session import run_concurrently
from cardsieve.sources.scratch import stage


@dataclass(frozen=True)
class Statistics:
    """Cleaning statistics computed from a set of raw rows.

    ``hot`` maps each join key to its hot values, where known. ``prefix`` prevents column name
    collisions when two sets of statistics are joined to the same rows.
    """

    raw: DataFrame
    fill_cents: int | None
    merchants: DataFrame
    customers: DataFrame
    hot: dict[str, HotKeys | None]
    prefix: str = ""

    @classmethod
    def learn(
        cls,
        raw: DataFrame,
        deduplicated: DataFrame,
        baselines: Baselines,
        prefix: str = "",
    ) -> "Statistics":
        """Compute imputation values from ``raw``, including duplicates, and majority values from ``deduplicated``."""

        def with_majority_attributes(table: DataFrame, key: str) -> DataFrame:
            return stage(
                table.join(
                    get_majority_attributes(conform(deduplicated), key), key, "left"
                ),
                "statistics",
            )

        merchants, customers, hot_merchants = run_concurrently(
            raw.sparkSession,
            lambda: with_majority_attributes(
                get_merchant_modal_countries(raw), "merchant_id"
            ),
            lambda: with_majority_attributes(baselines.customers, "customer_id"),
            lambda: (
                hot_keys(raw, "merchant_id") if exceeds_broadcast_limit(raw) else None
            ),
        )
        hot = {"merchant_id": hot_merchants, "customer_id": baselines.hot_customers}
        return cls(raw, baselines.fill_cents, merchants, customers, hot, prefix)

    def attach(self, df: DataFrame, earlier: "Statistics | None" = None) -> DataFrame:
        """Join the merchant and customer statistics to ``df``, including any ``earlier`` ones in the same joins."""
        for key in ("merchant_id", "customer_id"):
            table = self._table(key)
            if earlier:
                table = stage(
                    table.join(earlier._table(key), key, "left"), "statistics"
                )
            df = self._look_up(df, table, key)
        return df

    def attach_customers(self, df: DataFrame) -> DataFrame:
        """Join only the customer statistics to ``df``."""
        return self._look_up(df, self._table("customer_id"), "customer_id")

    def repairs(self, factor: float = ENTRY_ERROR_FACTOR) -> dict[str, Column]:
        """Return a cleaning expression for each column that depends on other rows. Requires attached statistics."""
        return {
            "amount": self.amount_repair(factor)["amount"],
            "transaction_country": F.coalesce(
                "transaction_country", self._known("usual_country")
            ),
            "customer_tenure_months": F.coalesce(
                "customer_tenure_months", self._known("first_tenure")
            ),
            "merchant_category": fill_unknown(self._known("usual_merchant_category")),
            "merchant_risk_tier": self._known("usual_merchant_risk_tier"),
            "customer_risk_segment": self._known("usual_customer_risk_segment"),
        }

    def amount_repair(self, factor: float = ENTRY_ERROR_FACTOR) -> dict[str, Column]:
        """Return the repaired amount and flags indicating which repairs were applied."""
        return amount_repair(
            F.lit(self.fill_cents).cast("long"), self._known("median_cents"), factor
        )

    def _look_up(self, df: DataFrame, table: DataFrame, key: str) -> DataFrame:
        return lookup_join(
            df, table, key, salt="row_id", source=self.raw, hot=self.hot[key]
        )

    def _table(self, key: str) -> DataFrame:
        table = self.merchants if key == "merchant_id" else self.customers
        return table.withColumnsRenamed(
            {name: self.prefix + name for name in table.columns if name != key}
        )

    def _known(self, name: str) -> Column:
        return F.col(self.prefix + name)


class CleaningPipeline:
    """Cleans a raw table. The constructor runs the expensive passes, and the methods reuse their results."""

    def __init__(self, raw: DataFrame, approximate_medians: bool = False):
        self.raw = raw
        self.kept, baselines = run_concurrently(
            raw.sparkSession,
            lambda: first_deliveries(raw),
            lambda: compute_amount_baselines(raw, approximate_medians),
        )
        self.statistics = Statistics.learn(raw, self.kept, baselines)

    def flat_table(self, factor: float = ENTRY_ERROR_FACTOR) -> DataFrame:
        """Return one cleaned row per transaction."""
        df = with_parsed_time(
            conform(repartition_if_few_splits(self.kept, "row_id", source=self.raw))
        )
        return (
            self.statistics.attach(df)
            .withColumns(self.statistics.repairs(factor))
            .select(*FLAT_SCHEMA.names)
        )

    def audit(self) -> DataFrame:
        """Count input and output rows, repaired values and values still missing, as ``metric`` and ``row_count``."""
        repairs = self.statistics.repairs()
        amount = self.statistics.amount_repair()

        def is_imputed(name: str) -> Column:
            return F.col(name).isNull() & repairs[name].isNotNull()

        raw_metrics = self.statistics.attach(conform(self.raw)).agg(
            F.count("*").alias("rows_in"),
            F.count_if(amount["was_filled"]).alias("amounts_filled"),
            F.count_if(is_imputed("transaction_country")).alias("countries_filled"),
            F.count_if(is_imputed("customer_tenure_months")).alias("tenures_filled"),
            F.count_if(amount["was_negative"]).alias("signs_fixed"),
            F.count_if(amount["was_scaled"]).alias("amounts_scaled"),
        )
        flat_metrics = self.flat_table().agg(
            F.count("*").alias("rows_out"),
            F.count_if(F.isnull("transaction_ts")).alias("times_missing"),
            F.count_if(F.isnull("transaction_country")).alias("countries_missing"),
            F.count_if(F.isnull("customer_tenure_months")).alias("tenures_missing"),
            F.count_if(F.col("merchant_category") == UNKNOWN).alias(
                "categories_unknown"
            ),
        )
        metrics = raw_metrics.unionByName(flat_metrics, allowMissingColumns=True)
        counts = metrics.agg(*(F.max(name).alias(name) for name in metrics.columns))
        counts = counts.withColumn(
            "repeats_removed", F.col("rows_in") - F.col("rows_out")
        )
        return counts.select(
            explode_records(
                [
                    build_struct(metric=name, row_count=F.col(name))
                    for name in counts.columns
                ]
            )
        )

    def altered_amounts(self) -> DataFrame:
        """Return transactions whose amount was changed by cleaning, with the raw amount and repair flags."""
        repair = self.statistics.amount_repair()
        amounts = self.statistics.attach_customers(self.kept).select(
            "transaction_id",
            "customer_id",
            F.col("amount").cast(MONEY).alias("raw_amount"),
            *(value.alias(name) for name, value in repair.items()),
        )
        return amounts.filter(~F.col("raw_amount").eqNullSafe(F.col("amount")))

    def amounts_moved_by(
        self, new_factor: float, old_factor: float = ENTRY_ERROR_FACTOR
    ) -> DataFrame:
        """Return transactions whose cleaned amount differs between the two entry-error factors."""
        amounts = self.statistics.attach_customers(self.kept).select(
            "transaction_id",
            "customer_id",
            self.statistics.amount_repair(old_factor)["amount"].alias("old_amount"),
            self.statistics.amount_repair(new_factor)["amount"].alias("new_amount"),
        )
        return amounts.filter(F.col("old_amount") != F.col("new_amount"))


def compute_restatements(raw: DataFrame, is_new: Column) -> DataFrame:
    """Return the cleaned values of existing transactions that change when the ``is_new`` rows are added.

    New rows arrive after the existing ones, so they never replace a first delivery. Both cleaning
    runs therefore share the same deduplicated rows and differ only in the statistics joined to them.
    """
    existing_raw = raw.filter(~is_new)
    deduplicated, old_baselines, new_baselines = run_concurrently(
        raw.sparkSession,
        lambda: first_deliveries(raw),
        lambda: compute_amount_baselines(existing_raw),
        lambda: compute_amount_baselines(raw),
    )
    existing = deduplicated.filter(~is_new)
    old_stats, new_stats = run_concurrently(
        raw.sparkSession,
        lambda: Statistics.learn(existing_raw, existing, old_baselines, prefix="old_"),
        lambda: Statistics.learn(raw, deduplicated, new_baselines, prefix="new_"),
    )
    before = old_stats.repairs()
    after = new_stats.repairs()
    changes = [
        F.when(
            ~before[name].eqNullSafe(after[name]),
            build_struct(
                column_name=name,
                old_value=before[name].cast("string"),
                new_value=after[name].cast("string"),
            ),
        )
        for name in before
    ]
    joined = new_stats.attach(conform(existing), earlier=old_stats)
    return joined.select("transaction_id", explode_records(changes)).dropna(
        subset=["column_name"]
    )
