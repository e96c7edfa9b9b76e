"""Velocity and geo-mismatch alerts on incoming transactions.

Both jobs reuse the batch scoring features, including their skew handling for very large accounts;
per-customer group state would send such an account to a single task. State is instead stored in a
table that is committed atomically with each micro-batch's alerts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.times import SECONDS_PER_HOUR, to_wall_clock_seconds
from cardsieve.operators.conform import with_parsed_time
from cardsieve.operators.history import PreviousRow, timeline, with_history
from cardsieve.operators.signals import DEFAULT_RULES, SignalRules, gap_seconds
from cardsieve.operators.skew import first_per_key, lookup_join, filter_matching_keys
from cardsieve.schemas import FACT_SCHEMA, RAW_SCHEMA
from cardsieve.session import run_concurrently
from cardsieve.sources.releases import Draft, Output
from cardsieve.streaming.deliveries import get_first_deliveries, with_copy_counts
from cardsieve.streaming.runner import read_inbox_stream, publish_batches

ALERTS_TABLE = "alerts"
SEEN_TABLE = "timed_transactions"
LAST_SEEN_TABLE = "last_seen"

SLOTS_PER_BLOCK = 24


def emit_velocity_alerts(
    inbox: str, output: Output, rules: SignalRules = DEFAULT_RULES
) -> None:
    """Append one row to ``alerts`` for each raw transaction that triggers the velocity rule.

    Duplicate deliveries are ignored. A late row can push previously received rows over the
    threshold, so each batch is counted together with the stored rows for the same customer in the
    same or an adjacent time slot, where a slot is one window long. Stored rows are sorted by
    ``block`` (a range of slots), which lets Parquet skip time ranges that the batch doesn't affect.
    """
    trailing_count = rules.trailing_count()
    block = F.floor(F.col("slot") / SLOTS_PER_BLOCK)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        timestamped_df = (
            with_parsed_time(get_first_deliveries(batch_df))
            .select("transaction_id", "customer_id", "transaction_ts")
            .dropna()
            .withColumn("second", to_wall_clock_seconds(F.col("transaction_ts")))
            .withColumn("slot", F.floor(F.col("second") / trailing_count.seconds))
            .withColumn("block", block)
        )
        df = draft.append(SEEN_TABLE, timestamped_df.sortWithinPartitions("block"))
        existing_alerts_df = df.limit(0)
        if output.has(SEEN_TABLE):
            nearby_slots = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
            slot_keys_df = df.select("customer_id", nearby_slots.alias("slot"))
            in_affected_block = F.col("block").isin(
                [
                    block_id
                    for (block_id,) in slot_keys_df.select(block).distinct().collect()
                ]
            )
            history_df = output.read(SEEN_TABLE).filter(in_affected_block)
            df = df.unionByName(
                filter_matching_keys(
                    history_df,
                    slot_keys_df,
                    "customer_id",
                    "slot",
                    salt="transaction_id",
                )
            )
            existing_alerts_df = output.read(ALERTS_TABLE).filter(in_affected_block)
        flagged_df = with_history(df, trailing_count).filter(rules.velocity() == 1)
        alerts_df = flagged_df.select(
            "transaction_id", "customer_id", "transaction_ts", "block"
        )
        draft.append(
            ALERTS_TABLE,
            alerts_df.join(existing_alerts_df, "transaction_id", "left_anti"),
        )

    stream_df = read_inbox_stream(output.spark, inbox, RAW_SCHEMA, whole_days=True)
    projected_df = stream_df.select(
        "row_id", "dt", "transaction_id", "customer_id", "transaction_datetime"
    )
    publish_batches(
        with_copy_counts(projected_df), output, process_batch, output_mode="update"
    )


def emit_geo_alerts(
    inbox: str,
    output: Output,
    locations_df: DataFrame,
    rules: SignalRules = DEFAULT_RULES,
) -> None:
    """Append to ``alerts`` each fact row that changes country too soon after the customer's previous transaction.

    Days must arrive complete and in order. Only activity in the final hours of a batch can then
    trigger an alert in the next, so ``last_seen`` keeps only the customers active in those hours.
    """
    previous_row = PreviousRow(("transaction_id", "second", "country"))

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        enriched_df = lookup_join(
            timeline(batch_df), locations_df, "location_id", salt="transaction_id"
        )
        df = enriched_df.select(*previous_row.columns, "customer_id").dropna(
            subset=["customer_id", "second"]
        )
        if output.has(LAST_SEEN_TABLE):
            df = df.unionByName(output.read(LAST_SEEN_TABLE))
        alerts_df = (
            with_history(df, previous_row)
            .filter(rules.geo_mismatch() == 1)
            .select(
                "transaction_id",
                "customer_id",
                F.col("previous.transaction_id").alias("previous_transaction_id"),
                "country",
                F.col("previous.country").alias("previous_country"),
                gap_seconds().alias("gap_seconds"),
            )
        )
        retention_cutoff = df.select(
            F.max("second") - rules.geo_hours * SECONDS_PER_HOUR
        ).scalar()
        newest_first = [F.desc("second"), F.desc("transaction_id")]
        last_seen_df = first_per_key(
            df.filter(F.col("second") >= retention_cutoff),
            ["customer_id"],
            newest_first,
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(ALERTS_TABLE, alerts_df),
            lambda: draft.write(LAST_SEEN_TABLE, last_seen_df),
        )

    publish_batches(
        read_inbox_stream(output.spark, inbox, FACT_SCHEMA, whole_days=True),
        output,
        process_batch,
    )
