"""Run file streams with exactly-once semantics for each micro-batch.

A streaming job processes all available files in its inbox and then stops; the next run resumes
from the checkpoint. The checkpoint is stored in the job's output directory, because neither is
usable without the other.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cardsieve.sources.releases import Draft, Output

MAX_FILES_PER_BATCH = 20_000


def read_inbox_stream(
    spark: SparkSession, inbox: str, schema: StructType, whole_days: bool = False
) -> DataFrame:
    """Read the Parquet files arriving in ``inbox`` as a stream.

    A backlog is processed in bounded micro-batches. ``whole_days`` removes the limit so that days are not split.
    """
    rate_limit_options = (
        {} if whole_days else {"maxFilesPerTrigger": MAX_FILES_PER_BATCH}
    )
    return spark.readStream.schema(schema).options(**rate_limit_options).parquet(inbox)


def run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    """Process everything that has arrived since the last run."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{output_dir}/_checkpoint"
    ).awaitTermination()


def publish_batches(
    stream_df: DataFrame,
    output: Output,
    process_batch: Callable[[DataFrame, Draft], object],
    output_mode: str = "append",
) -> None:
    """Idempotently publish each micro-batch as one release of ``output``.

    Spark replays the last batch if it stopped before committing it to the checkpoint. An already
    published batch is then written to the noop sink, which lets stateful operators commit their state.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        published_ids = (
            release.notes["batch_id"]
            for release in output.newest_first()
            if "batch_id" in release.notes
        )
        if batch_id <= next(published_ids, -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with output.publishing(batch_id=batch_id) as draft:
            process_batch(batch_df, draft)

    run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(publish_batch),
        output.path,
    )
