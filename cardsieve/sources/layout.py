"""Table storage layout: file format, partitioning and bucketing."""

import uuid
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.functions.records import CSV_DIALECT
from cardsieve.sources.catalog import Buckets, register_parquet
from cardsieve.sources.files import StorageDirectory
from cardsieve.sources.scratch import scratch_database, create_scratch_dir

CSV_OPTIONS = CSV_DIALECT | {
    "header": "true",
    "multiLine": "true",
    "enforceSchema": "false",
}
WRITE_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
READ_OPTIONS = {
    # Allows date partitions from multiple releases to be read as one table.
    "parquet": {"ignoreInvalidPartitionPaths": "true"},
    # Null is written as an unquoted empty field and an empty string as "". The reader only distinguishes
    # them when nullValue is non-empty, so use a random sentinel that won't occur in stored data.
    "csv": CSV_OPTIONS | {"nullValue": uuid.uuid4().hex},
}


@dataclass(frozen=True)
class Layout:
    """Storage spec for writing a table and reading it back. ``sort_by`` sorts rows within each bucket.

    Spark only supports bucketing through the catalog, so bucketed tables are registered there temporarily.
    A table that shares its directory with rows filtered out of it is stored in ``subfolder``.
    """

    schema: StructType
    file_format: str = "parquet"
    partition_by: str | None = None
    buckets: Buckets | None = None
    sort_by: str | None = None
    subfolder: str = ""

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new directory. Each task writes one file per date partition or bucket it has rows for."""
        if not self.buckets:
            df.write.save(
                path,
                self.file_format,
                partitionBy=self.partition_by,
                **WRITE_OPTIONS[self.file_format],
            )
            return
        writer = df.write.bucketBy(self.buckets.count, self.buckets.keys)
        if self.sort_by:
            writer = writer.sortBy(self.sort_by)
        with scratch_database(df.sparkSession) as database:
            writer.saveAsTable(
                f"{database}.bucketed",
                "parquet",
                path=StorageDirectory(df.sparkSession, path).uri(),
            )

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read one or more directories written with this layout. Bucketed tables take exactly one path."""
        if self.buckets:
            with scratch_database(spark) as database:
                self.register(spark, f"{database}.bucketed", *paths)
                return spark.table(f"{database}.bucketed")
        df = spark.read.load(
            list(paths), self.file_format, self.schema, **READ_OPTIONS[self.file_format]
        )
        return df.select(*self.schema.names) if self.partition_by else df

    def register(self, spark: SparkSession, table_name: str, path: str) -> None:
        """Register a Parquet directory as a catalog table."""
        register_parquet(
            spark, table_name, path, self.schema, self.partition_by, self.buckets
        )

    def to_json(self) -> dict[str, Any]:
        return asdict(self) | {"schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> "Layout":
        buckets = Buckets(**data["buckets"]) if data["buckets"] else None
        return cls(
            **data | {"schema": StructType.fromJson(data["schema"]), "buckets": buckets}
        )


def stage_bucketed(df: DataFrame, buckets: Buckets, purpose: str) -> DataFrame:
    """Stage data already partitioned by ``buckets`` as a bucketed table, so later joins on the keys avoid a shuffle."""
    layout = Layout(df.schema, buckets=buckets)
    path = f"{create_scratch_dir(df.sparkSession, purpose)}/rows"
    layout.write(df, path)
    return layout.read(df.sparkSession, path)
