"""Replay historical data through a streaming job, for backfills or testing."""

from collections.abc import Callable
from itertools import batched
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.skew import repartition_if_few_splits
from cardsieve.sources.scratch import create_scratch_dir

DEFAULT_DELIVERIES = 3


def replay(
    df: DataFrame,
    day_col: str,
    job: Callable[[str], None],
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> None:
    """Write ``df`` to a new inbox in batches of complete days, oldest first, and run the job after each batch.

    ``job`` is called with the inbox path. Every run after the first resumes from the job's checkpoint.
    Rows with a null ``day_col`` are included in the first batch.
    """
    inbox = create_scratch_dir(df.sparkSession, "inbox")
    days = sorted(
        row[day_col] for row in df.select(day_col).dropna().distinct().collect()
    ) or [None]
    df = repartition_if_few_splits(df, day_col)
    for batch_index, batch_days in enumerate(
        batched(days, ceil(len(days) / num_deliveries))
    ):
        in_batch = F.col(day_col).between(batch_days[0], batch_days[-1])
        df.filter(
            in_batch | F.isnull(day_col) if batch_index == 0 else in_batch
        ).write.mode("append").parquet(inbox)
        job(inbox)
