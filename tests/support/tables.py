"""Helpers for building small test tables and collecting results."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cardsieve.schemas import TABLE_SCHEMAS
from cardsieve.session import create_small_dataframe

Record = dict[str, Any]

FIRST_DAY = date(2024, 3, 1)
LOCATIONS = [
    {"location_id": "LOC001", "country": "France"},
    {"location_id": "LOC002", "country": "UK"},
]
CHANNELS = [
    {"channel_id": "CH01", "channel_type": "Online"},
    {"channel_id": "CH02", "channel_type": "POS"},
]


def table(spark: SparkSession, table_name: str, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Columns missing from a record are null."""
    return create_small_dataframe(spark, records, TABLE_SCHEMAS[table_name])


def make_raw_records(*records: Record) -> list[Record]:
    """Build raw records in delivery order. Each defaults to a unique transaction id and a ``dt`` of ``FIRST_DAY``."""
    return [
        {"row_id": index, "dt": FIRST_DAY, "transaction_id": f"T{index}"} | record
        for index, record in enumerate(records)
    ]


def make_raw_df(spark: SparkSession, *records: Record) -> DataFrame:
    return table(spark, "raw_transactions", make_raw_records(*records))


def make_fact_record(
    transaction_id: str,
    timestamp: str | None = None,
    amount: str | None = "10",
    **overrides: Any,
) -> Record:
    """Build a fact record, by default for customer C1 and merchant M1. ``timestamp`` is 'yyyyMMdd HH:mm:ss'."""
    date_id, transaction_time = timestamp.split() if timestamp else (None, None)
    return {
        "transaction_id": transaction_id,
        "customer_id": "C1",
        "merchant_id": "M1",
        "location_id": "LOC002",
        "channel_id": "CH02",
        "date_id": date_id,
        "transaction_time": transaction_time,
        "amount": None if amount is None else Decimal(amount),
    } | overrides


def make_fact_df(spark: SparkSession, *records: Record) -> DataFrame:
    return table(spark, "wh_fact", records)


def make_staged_records(*batches: Iterable[Record]) -> list[Record]:
    """Build staged fact records with sequential stage ids and one load date per batch, starting at ``FIRST_DAY``."""
    dated_rows = [
        row | {"load_date": FIRST_DAY + timedelta(offset)}
        for offset, batch in enumerate(batches)
        for row in batch
    ]
    return [row | {"stage_id": index} for index, row in enumerate(dated_rows)]


def write_parquet(path: Path, table_name: str, records: Iterable[Record]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write every table as Parquet and return the data directory. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict[Any, Any]:
    """Collect a dict mapping each key to its column value (a tuple for multiple columns). Fail on duplicate keys."""
    rows = df.select(key, *columns).collect()
    values = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(values) == len(rows), f"{key} repeats"
    return values


def in_order(df: DataFrame, key: str, *columns: str) -> list[Any]:
    """Collect column values (tuples for multiple columns) sorted by key."""
    return [value for _, value in sorted(collect_by_key(df, key, *columns).items())]


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    """Read every file under a directory so a test can later assert that none changed."""
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
