"""Atomic publishing of a job's output tables.

Overwriting Parquet in place deletes the old data before writing the new, and cannot replace several
tables atomically. Instead, a job writes its tables to a new directory and commits the release by
creating a small JSON manifest that lists them. Readers see the latest release, so a job that fails
before committing has no visible effect. This module never deletes files; ``obsolete_folders`` lists
the directories that can be removed.

    <output>/_releases/00000002.json
    <output>/00000002-5f0c.../<table>/part-*.parquet
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from cardsieve.errors import ConcurrentWriteError, MissingTableError
from cardsieve.session import run_concurrently
from cardsieve.sources.files import StorageDirectory
from cardsieve.sources.layout import Layout

_RELEASE_FOLDER = re.compile(r"(?P<number>\d{8})-[0-9a-f]{32}")


def partition_by_day(df: DataFrame, day_col: str) -> DataFrame:
    """Rebalance for a write partitioned by day. Small partitions get one file; large ones are split across tasks."""
    return df.hint("rebalance", day_col)


@dataclass
class Release:
    """Manifest of one run: the tables it published, which of them were appends, and the run's metadata."""

    number: int
    folder: str
    tables: dict[str, Layout] = field(default_factory=dict)
    appended: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def to_text(self) -> str:
        tables = {name: layout.to_json() for name, layout in self.tables.items()}
        return json.dumps(vars(self) | {"tables": tables}, default=str)

    @classmethod
    def from_text(cls, text: str) -> "Release":
        manifest = json.loads(text)
        return cls(
            **manifest
            | {
                "tables": {
                    name: Layout.from_json(layout)
                    for name, layout in manifest["tables"].items()
                }
            }
        )


class Output:
    """An output directory of versioned releases. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._index = StorageDirectory(spark, f"{self.path}/_releases")
        # Releases are immutable, so parsed manifests and file listings can be cached.
        self._parsed: dict[str, Release] = {}
        self._opened: dict[str, tuple[list[str], DataFrame]] = {}

    def newest_first(self, table: str | None = None) -> Iterator[Release]:
        """Yield releases newest first, optionally only those containing ``table``. Manifests are read lazily."""
        for name in reversed(
            [name for name in self._index.names() if name.endswith(".json")]
        ):
            if name not in self._parsed:
                self._parsed[name] = Release.from_text(self._index.read_text(name))
            if table is None or table in self._parsed[name].tables:
                yield self._parsed[name]

    def releases(self, table: str | None = None) -> list[Release]:
        """Return releases oldest first, optionally only those containing ``table``."""
        return list(self.newest_first(table))[::-1]

    def has(self, table: str) -> bool:
        """Return whether the table has ever been published."""
        return any(self.newest_first(table))

    def parts(self, table: str) -> list[Release]:
        """Return the releases that make up the current table: the last overwrite and all later appends."""
        parts = []
        for release in self.newest_first(table):
            parts.append(release)
            if table not in release.appended:
                break
        return parts[::-1]

    def latest(self, table: str) -> Release:
        """Return the latest release containing the table."""
        return self._existing_parts(table)[-1]

    def location(self, table: str, release: Release | None = None) -> str:
        """Return the table's data directory in the given release, defaulting to its latest."""
        release = release or self.latest(table)
        subfolder = release.tables[table].subfolder if table in release.tables else ""
        return f"{self.path}/{release.folder}/{table}{subfolder}"

    def read(self, table: str, *releases: Release) -> DataFrame:
        """Read the current table, or the union of its rows from the given releases."""
        releases = releases or self._existing_parts(table)
        paths = [self.location(table, release) for release in releases]
        cached_paths, df = self._opened.get(table, (None, None))
        if paths != cached_paths:
            df = releases[-1].tables[table].read(self.spark, *paths)
            self._opened[table] = paths, df
        return df

    @contextmanager
    def publishing(self, **notes: Any) -> Iterator["Draft"]:
        """Yield a draft release and commit it if the block exits without an exception."""
        number = next((release.number for release in self.newest_first()), 0) + 1
        release = Release(number, f"{number:08d}-{uuid.uuid4().hex}", notes=notes)
        yield Draft(self, release)
        if not self._index.create_text(
            f"{number:08d}.json", release.to_text(), f"{release.folder}.draft"
        ):
            raise ConcurrentWriteError(
                f"Release {number} of {self.path} was published by another job"
            )

    def compact_appended(self) -> list[str]:
        """Compact tables that span several releases into a single release and return their names.

        Readers then scan one directory per table and need no older manifests.
        """
        appended_tables = {
            table for release in self.releases() for table in release.appended
        }
        tables = sorted(
            table for table in appended_tables if len(self.parts(table)) > 1
        )
        if tables:
            with self.publishing(compacted=True) as draft:
                for table in tables:
                    layout = self.latest(table).tables[table]
                    draft.write(
                        table,
                        self.read(table),
                        layout.file_format,
                        partition_by=layout.partition_by,
                    )
        return tables

    def register(self, database: str, tables: Iterable[str]) -> None:
        """Register each table's latest release in the catalog as ``<database>.<table>``."""
        for table in tables:
            release = self.latest(table)
            release.tables[table].register(
                self.spark, f"{database}.{table}", self.location(table, release)
            )

    def obsolete_folders(self) -> list[str]:
        """List directories that new readers don't need: superseded tables and drafts that can no longer be committed."""
        releases = self.releases()
        written = {
            (table, release.folder) for release in releases for table in release.tables
        }
        active = {
            (table, part.folder)
            for table in {table for table, _ in written}
            for part in self.parts(table)
        }
        published = {release.number: release.folder for release in releases}
        dir_matches = filter(
            None,
            map(
                _RELEASE_FOLDER.fullmatch,
                StorageDirectory(self.spark, self.path).names(),
            ),
        )
        orphaned = [
            match[0]
            for match in dir_matches
            if published.get(int(match["number"]), match[0]) != match[0]
        ]
        superseded = [f"{folder}/{table}" for table, folder in written - active]
        return sorted(f"{self.path}/{name}" for name in superseded + orphaned)

    def _existing_parts(self, table: str) -> list[Release]:
        parts = self.parts(table)
        if not parts:
            raise MissingTableError(
                f"No table {table} has been published to {self.path}"
            )
        return parts


class Draft:
    """An uncommitted release. Its tables can be read back and validated before they become visible to readers."""

    def __init__(self, output: Output, release: Release):
        self._output = output
        self._release = release
        self.spark = output.spark
        self.number = release.number
        self.notes = release.notes

    def write(
        self,
        table: str,
        df: DataFrame,
        file_format: str = "parquet",
        **layout_options: Any,
    ) -> DataFrame:
        """Write a full replacement for the table and read it back. ``layout_options`` are passed to ``Layout``."""
        layout = Layout(df.schema, file_format, **layout_options)
        layout.write(df, self._output.location(table, self._release))
        self._release.tables[table] = layout
        return self._output.read(table, self._release)

    def append(self, table: str, df: DataFrame, **layout_options: Any) -> DataFrame:
        """Append rows to the table and read back only the appended rows."""
        self._release.appended.append(table)
        return self.write(table, df, **layout_options)

    def sift(
        self,
        table: str,
        df: DataFrame,
        condition: Column,
        columns: list[str],
        day_col: str,
        append: bool = False,
    ) -> tuple[DataFrame, DataFrame]:
        """In one pass, write or append rows matching ``condition`` to the table and the rest to a sibling partition.

        Returns both sets, read back from storage: the accepted rows with only ``columns``, and the
        rejected rows with all columns.
        """
        table_dir = self._output.location(table, self._release)
        df.withColumn("belongs", condition).write.parquet(
            table_dir, partitionBy=["belongs", day_col]
        )
        for partition_value in ("true", "false"):
            StorageDirectory(
                self.spark, f"{table_dir}/belongs={partition_value}"
            ).create()
        self._release.tables[table] = Layout(
            df.select(*columns).schema, partition_by=day_col, subfolder="/belongs=true"
        )
        if append:
            self._release.appended.append(table)
        rejected_df = Layout(df.schema, partition_by=day_col).read(
            self.spark, f"{table_dir}/belongs=false"
        )
        return self._output.read(table, self._release), rejected_df

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        write_tasks = (
            partial(self.write, table, df, file_format) for table, df in tables.items()
        )
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )
