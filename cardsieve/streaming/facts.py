"""Streaming jobs for staged fact batches: warehouse upserts and provisional scoring ahead of the load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import row_sum
from cardsieve.functions.times import fact_wall_clock_seconds
from cardsieve.operators.history import timeline
from cardsieve.operators.medians import compute_group_medians
from cardsieve.operators.signals import DEFAULT_RULES, SignalRules
from cardsieve.operators.skew import hot_keys, lookup_join
from cardsieve.plans.loads import get_latest_versions
from cardsieve.schemas import STAGED_FACT_SCHEMA
from cardsieve.session import run_concurrently
from cardsieve.sources.catalog import Buckets
from cardsieve.sources.releases import Output
from cardsieve.sources.scratch import stage
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming.runner import read_inbox_stream, publish_batches

PROVISIONAL_TABLE = "provisional_scores"
MEDIANS_TABLE = "baseline_medians"
MERCHANTS_TABLE = "baseline_merchants"

# Signals that don't depend on neighbouring transactions and can therefore be computed on arrival.
PROVISIONAL_SIGNALS = ("amount_anomaly", "new_merchant_high_value", "odd_hour", "cnp")

CUSTOMER_MERCHANT_KEYS = ["customer_id", "merchant_id"]


def upsert_fact_stream(inbox: str, warehouse: Warehouse) -> None:
    """Upsert incoming staged rows into the fact table by transaction id. Rows may arrive out of order."""
    publish_batches(
        read_inbox_stream(warehouse.spark, inbox, STAGED_FACT_SCHEMA),
        warehouse,
        lambda batch_df, draft: warehouse.merge(
            draft, get_latest_versions(warehouse, batch_df)
        ),
    )


@dataclass(frozen=True)
class Baselines:
    """What the warehouse knows of each customer.

    Both tables grow with the fact, so they are bucketed: a batch takes its few keys to them and
    brings back the rows that it needs, and never shuffles or measures them.
    """

    medians: DataFrame
    known_merchants: DataFrame
    channels: DataFrame

    @classmethod
    def stored_in(
        cls,
        output: Output,
        fact_df: DataFrame,
        fact_version: str,
        channels_df: DataFrame,
    ) -> "Baselines":
        """Load baselines from ``output``, first publishing them if they are missing or don't match ``fact_version``."""
        if (
            not output.has(MEDIANS_TABLE)
            or output.latest(MEDIANS_TABLE).notes["fact_version"] != fact_version
        ):
            medians_df = compute_group_medians(
                timeline(fact_df),
                "customer_id",
                hot_keys(fact_df, "customer_id"),
                "transaction_id",
            )
            customer_buckets = Buckets.by(output.spark, "customer_id")
            pair_buckets = Buckets.by(output.spark, *CUSTOMER_MERCHANT_KEYS)
            pairs_df = fact_df.select(*CUSTOMER_MERCHANT_KEYS).dropna().distinct()
            with output.publishing(fact_version=fact_version) as draft:
                run_concurrently(
                    output.spark,
                    lambda: draft.write(
                        MEDIANS_TABLE,
                        customer_buckets.arrange(medians_df),
                        buckets=customer_buckets,
                    ),
                    lambda: draft.write(
                        MERCHANTS_TABLE,
                        pair_buckets.arrange(pairs_df),
                        buckets=pair_buckets,
                    ),
                )
        return cls(
            output.read(MEDIANS_TABLE), output.read(MERCHANTS_TABLE), channels_df
        )

    def needed_for(self, staged_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the medians and known merchants that match the join keys in ``staged_df``."""
        return (
            staged_df.select("customer_id")
            .distinct()
            .join(self.medians, "customer_id"),
            staged_df.select(*CUSTOMER_MERCHANT_KEYS)
            .distinct()
            .join(self.known_merchants, CUSTOMER_MERCHANT_KEYS),
        )

    def score(
        self, staged_df: DataFrame, rules: SignalRules = DEFAULT_RULES
    ) -> DataFrame:
        """Compute the provisional signals and their sum for each staged row."""
        medians_df, known_merchants_df = (
            stage(baseline_df, "batch-baselines")
            for baseline_df in self.needed_for(staged_df)
        )
        df = lookup_join(staged_df, self.channels, "channel_id", salt="stage_id")
        df = lookup_join(
            df, medians_df, "customer_id", salt="stage_id", source=staged_df
        )
        df = lookup_join(
            df,
            known_merchants_df.withColumn("is_known", F.lit(True)),
            *CUSTOMER_MERCHANT_KEYS,
            salt="stage_id",
            source=staged_df
        )
        feature_cols = {
            "second": fact_wall_clock_seconds(),
            # Staged amounts are not rounded yet, and are compared as they are.
            "cents": F.col("amount") * 100,
            "is_first": F.isnotnull("merchant_id") & F.isnull("is_known"),
        }
        signals_df = df.withColumns(feature_cols).withColumns(
            rules.columns(PROVISIONAL_SIGNALS)
        )
        score = row_sum(PROVISIONAL_SIGNALS).alias("provisional_score")
        return signals_df.select(
            "stage_id", "transaction_id", *PROVISIONAL_SIGNALS, score
        )


def score_fact_stream(inbox: str, output: Output, baselines: Baselines) -> None:
    """Append a provisional score for every incoming staged row to ``provisional_scores``."""
    publish_batches(
        read_inbox_stream(output.spark, inbox, STAGED_FACT_SCHEMA),
        output,
        lambda batch_df, draft: draft.append(
            PROVISIONAL_TABLE, baselines.score(batch_df)
        ),
    )
