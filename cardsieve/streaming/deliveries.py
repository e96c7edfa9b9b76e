"""Streaming jobs for the raw feed: landing, deduplication and data quality monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.operators.conform import conform, with_parsed_time
from cardsieve.operators.skew import sort_prefix
from cardsieve.schemas import FLAT_SCHEMA, RAW_SCHEMA, cast_to_schema
from cardsieve.session import with_settings
from cardsieve.sources.releases import Output
from cardsieve.streaming.runner import (
    read_inbox_stream,
    publish_batches,
    run_available_now,
)

LANDING_SCHEMA = StructType([RAW_SCHEMA["row_id"], RAW_SCHEMA["dt"], *FLAT_SCHEMA])
FIRST_DELIVERIES_TABLE = "first_deliveries"
DAILY_FAULTS_TABLE = "daily_faults"
# Only per-day counts are shuffled and kept in state, regardless of input volume.
MONITOR_SETTINGS = {"spark.sql.shuffle.partitions": 2}


def land_exports(spark: SparkSession, inbox: str, output_dir: str) -> None:
    """Conform incoming raw rows, parse their timestamps and append them to a table partitioned by ``dt``."""
    landing_df = cast_to_schema(
        with_parsed_time(conform(read_inbox_stream(spark, inbox, RAW_SCHEMA))),
        LANDING_SCHEMA,
    )
    writer = (
        landing_df.writeStream.format("parquet")
        .partitionBy("dt")
        .option("path", f"{output_dir}/landed")
    )
    run_available_now(writer, output_dir)


def read_landing_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the landing table. Spark's file sink log excludes files from uncommitted batches."""
    return (
        spark.read.schema(LANDING_SCHEMA)
        .parquet(f"{output_dir}/landed")
        .select(*LANDING_SCHEMA.names)
    )


def with_copy_counts(deliveries_df: DataFrame) -> DataFrame:
    """Union a raw stream with one running count row (``copies_so_far``) per transaction in each batch.

    ``dropDuplicates`` would keep an arbitrary row within a batch and send all duplicates of an id to
    one task. This count is partially aggregated before the shuffle, and its state is only an id and
    a count per transaction. There is no watermark, because duplicates must be dropped however late
    they arrive. Run it in update mode and pass each batch to ``get_first_deliveries``.
    """
    counts_df = deliveries_df.groupBy("transaction_id").agg(
        F.count("*").alias("copies_so_far")
    )
    return deliveries_df.unionByName(counts_df, allowMissingColumns=True)


def get_first_deliveries(batch_df: DataFrame) -> DataFrame:
    """Return the first row, by ``dt`` and ``row_id``, of each transaction not seen in an earlier batch."""
    columns = batch_df.drop("copies_so_far").columns
    is_delivery = F.isnull("copies_so_far")
    transactions_df = batch_df.groupBy(
        sort_prefix("transaction_id"), "transaction_id"
    ).agg(
        F.min(
            F.when(
                is_delivery, F.struct("dt", "row_id", F.struct(*columns).alias("row"))
            )
        ).alias("first"),
        (F.count_if(is_delivery) == F.max("copies_so_far")).alias("is_new"),
    )
    return transactions_df.filter("is_new").select("first.row.*")


def deduplicate_deliveries(inbox: str, output: Output) -> None:
    """Append each transaction's first delivery to ``first_deliveries``. Late-arriving duplicates are also dropped."""
    publish_batches(
        with_copy_counts(
            read_inbox_stream(output.spark, inbox, RAW_SCHEMA, whole_days=True)
        ),
        output,
        lambda batch_df, draft: draft.append(
            FIRST_DELIVERIES_TABLE, get_first_deliveries(batch_df)
        ),
        output_mode="update",
    )


def daily_faults(raw_df: DataFrame) -> DataFrame:
    """Count data quality issues and late rows per delivery day, for a streaming or batch DataFrame."""
    counts_df = (
        with_parsed_time(raw_df)
        .groupBy("dt")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("customer_id")).alias("null_customers"),
            F.count_if(F.isnull("amount")).alias("null_amounts"),
            F.count_if(F.col("amount") < 0).alias("negative_amounts"),
            F.count_if(F.isnull("transaction_ts")).alias("unreadable_times"),
            F.count_if(F.col("transaction_ts").cast("date") < F.col("dt")).alias(
                "late_rows"
            ),
        )
    )
    return counts_df.withColumn(
        "passed", (F.col("null_customers") == 0) & (F.col("negative_amounts") == 0)
    )


def monitor_quality(inbox: str, output: Output) -> None:
    """Keep ``daily_faults`` up to date. State is only one row per day, so late rows never need to be dropped."""
    publish_batches(
        daily_faults(
            read_inbox_stream(
                with_settings(output.spark, MONITOR_SETTINGS), inbox, RAW_SCHEMA
            )
        ),
        output,
        lambda batch_df, draft: draft.write(DAILY_FAULTS_TABLE, batch_df),
        output_mode="complete",
    )
