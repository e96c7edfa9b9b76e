"""Catalog registration that exposes stored tables to SQL and reporting tools."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.errors import CardsieveError
from cardsieve.session import get_shuffle_partitions
from cardsieve.sources.files import StorageDirectory


@dataclass(frozen=True)
class Buckets:
    """Hash bucketing spec for a table. Joins on ``keys`` avoid shuffling the table."""

    keys: list[str]
    count: int

    @classmethod
    def by(cls, spark: SparkSession, *keys: str) -> "Buckets":
        """Create a spec with one bucket per shuffle partition."""
        return cls(list(keys), get_shuffle_partitions(spark))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket keys so that each bucket is handled by one task."""
        return df.repartition(self.count, *self.keys)


def register_parquet(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: StructType,
    partition_by: str | None = None,
    buckets: Buckets | None = None,
) -> None:
    """Create or replace a catalog table over existing Parquet files, using an explicit schema.

    Only external tables are dropped, so data files are never deleted.
    """
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise CardsieveError(f"{table_name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": table_name})
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    bucket_clause = (
        f"CLUSTERED BY ({', '.join(buckets.keys)}) INTO {buckets.count} BUCKETS"
        if buckets
        else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet {partition_clause} {bucket_clause} LOCATION :path",
        {"name": table_name, "path": StorageDirectory(spark, path).uri()},
    )
    if partition_by:
        spark.catalog.recoverPartitions(table_name)
