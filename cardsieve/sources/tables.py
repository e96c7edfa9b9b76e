"""Resolve and read input tables by name.

A data directory either contains one ``<name>.parquet`` per table or is the output of another job.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.schemas import STAR_TABLE_SCHEMAS, TABLE_SCHEMAS, cast_to_schema
from cardsieve.sources.files import StorageDirectory
from cardsieve.sources.raw_zone import RAW_TABLE, filter_in_range
from cardsieve.sources.warehouse import Warehouse


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a plain Parquet data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table unfiltered, keeping the column types it was published with."""
    path = table_path(data_dir, name)
    if StorageDirectory(spark, path).exists():
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return Warehouse(spark, data_dir).table(name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. For an ingested raw table, exclude the rows that cleaning quarantines."""
    df = read_as_stored(spark, data_dir, name)
    if df.schema == TABLE_SCHEMAS[name]:
        return df
    return (
        filter_in_range(df)
        if name == RAW_TABLE
        else cast_to_schema(df, TABLE_SCHEMAS[name])
    )


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a version string that changes whenever the table may have changed."""
    table_dir = StorageDirectory(spark, table_path(data_dir, name))
    if table_dir.exists():
        return table_dir.stamp()
    return next(
        (release.folder for release in Warehouse(spark, data_dir).newest_first()), ""
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_star(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read star schema tables into a dict keyed by name. Defaults to all six tables."""
    return {
        name: read_table(spark, data_dir, name) for name in names or STAR_TABLE_SCHEMAS
    }
