"""Helpers for writing CSV exports to the landing directory in the bank's format."""

from datetime import date
from pathlib import Path

from cardsieve.schemas import EXPORT_SCHEMA

HEADER = ",".join(EXPORT_SCHEMA.names)


def export_line(transaction_id: str, **fields: str) -> str:
    """Build a CSV line from the given fields without quoting or escaping. Omitted fields are empty."""
    return ",".join(
        (fields | {"transaction_id": transaction_id}).get(name, "")
        for name in EXPORT_SCHEMA.names
    )


def write_export(
    landing_dir: Path,
    partition_date: date | str,
    lines: list[str],
    name: str = "export.csv",
    line_end: str = "\n",
) -> None:
    partition_dir = landing_dir / "transactions" / f"dt={partition_date}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_bytes(
        "".join(line + line_end for line in [HEADER, *lines]).encode()
    )
