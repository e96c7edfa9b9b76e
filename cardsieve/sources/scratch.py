"""Intermediate results, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardsieve.errors import CardsieveError
from cardsieve.sources.files import StorageDirectory

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise CardsieveError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        StorageDirectory(spark, tempfile.gettempdir()).create_temporary(
            f"cardsieve-{uuid.uuid4().hex}"
        )
    )
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty temporary directory that lasts until the application exits."""
    return StorageDirectory(spark, _get_checkpoint_dir(spark)).create_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def stage(df: DataFrame, prefix: str, partition_by: str | None = None) -> DataFrame:
    """Materialize a DataFrame and return it with its lineage truncated.

    Writing Parquet instead of checkpointing allows column pruning on downstream reads and gives
    the optimizer accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, prefix)}/rows"
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary catalog database, yield its name and drop it on exit."""
    name = f"cardsieve_{uuid.uuid4().hex}"
    path = create_scratch_dir(spark, "database")
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :path",
        {"path": StorageDirectory(spark, path).uri()},
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")
