"""SparkSession configuration and helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# These settings only affect performance. Results are the same in any session, regardless of time zone.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer shuffled hash joins when all partitions are small, since IDs with a common prefix are slow to sort.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Per-customer medians have many small groups; the default falls back to sort-based aggregation after 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # Streaming deduplication keeps every ID in state, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8


def get_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("cardsieve").config(
        map=DEFAULT_SPARK_CONF | dict(overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, the setting used to size a cluster's parallelism for its data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_settings(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session with the same configuration plus ``overrides``, which apply to anything read through it."""
    session = spark.newSession()
    for key, value in [
        *(spark.conf.getAll.items() - session.conf.getAll.items()),
        *overrides.items(),
    ]:
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that a small job doesn't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def row_counts(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table. Requires at least one table."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(spark, *(df.count for df in tables.values())),
            strict=True,
        )
    )


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
