"""Storage for the star schema.

A daily batch can update transactions from any date, so date partitioning would not prune anything
during a load. The fact table is bucketed by transaction id instead, so a load shuffles only the
incoming rows. Rows are sorted by day within each bucket so that readers still get data skipping.

A small load writes only a delta, which is merged on read with the last full snapshot using an anti
join. A large load, one load in every ``MAX_PENDING_LOADS``, and ``compact`` write a new snapshot.
"""

from collections.abc import Mapping
from functools import partial
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.merges import upsert
from cardsieve.operators.skew import first_per_key
from cardsieve.schemas import (
    DIMENSION_SCHEMAS,
    FACT_SCHEMA,
    FACT_TABLE,
    LOADED_FACT_SCHEMA,
    STAR_TABLE_SCHEMAS,
    cast_to_schema,
    primary_key,
)
from cardsieve.session import run_concurrently
from cardsieve.sources.catalog import Buckets
from cardsieve.sources.releases import Draft, Output, Release

FACT_KEY = primary_key(FACT_TABLE)
CHANGES_TABLE = "wh_fact_changes"
MAX_PENDING_LOADS = 30


def _with_load_metadata(df: DataFrame) -> DataFrame:
    """Return fact rows with ``load_date`` and ``stage_id``, which are null for rows that were never staged."""
    missing_cols = {
        name: F.lit(None)
        for name in ("load_date", "stage_id")
        if name not in df.columns
    }
    return cast_to_schema(df.withColumns(missing_cols), LOADED_FACT_SCHEMA)


class Warehouse(Output):
    """Fact and dimension tables stored in one directory. Each change is committed as a single release."""

    def parts(self, table: str) -> list[Release]:
        """Return the releases that make up a table, excluding deltas superseded by a fact snapshot."""
        if table != CHANGES_TABLE:
            return super().parts(table)
        since_snapshot = takewhile(
            lambda release: FACT_TABLE not in release.tables, self.newest_first()
        )
        return [release for release in since_snapshot if table in release.tables][::-1]

    def fact_history(self) -> list[Release]:
        """Return the releases since the fact table was last fully replaced, which discarded all earlier loads."""
        releases = self.releases()
        overwrites = (
            release.number
            for release in releases
            if FACT_TABLE in release.notes.get("replaced_tables", [])
        )
        last_overwrite = max(overwrites, default=0)
        return [release for release in releases if release.number > last_overwrite]

    def table(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        return self.fact() if name == FACT_TABLE else self.read(name)

    def dimensions(self) -> dict[str, DataFrame]:
        """Return the dimension tables loaded so far, keyed by name."""
        return {name: self.read(name) for name in DIMENSION_SCHEMAS if self.has(name)}

    def fact(self) -> DataFrame:
        """Return the current fact table, with one row per transaction."""
        return self._current().select(*FACT_SCHEMA.names)

    def fact_layers(self) -> list[DataFrame]:
        """Return the last snapshot and the pending deltas, where they exist. Superseded rows are still included."""
        return [
            _with_load_metadata(self.read(name))
            for name in (FACT_TABLE, CHANGES_TABLE)
            if self.parts(name)
        ]

    def store(
        self, draft: Draft, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Cast complete star schema tables to their declared schemas, write them concurrently and read them back."""

        def write_table(name: str) -> DataFrame:
            df = cast_to_schema(tables[name], STAR_TABLE_SCHEMAS[name])
            return (
                self._write_full_copy(draft, df)
                if name == FACT_TABLE
                else draft.write(name, df)
            )

        draft.notes.setdefault("replaced_tables", []).extend(tables)
        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *(partial(write_table, name) for name in tables)
                ),
                strict=True,
            )
        )

    def replace(self, tables: Mapping[str, DataFrame], **notes: Any) -> "Warehouse":
        """Overwrite the given tables in a single release."""
        with self.publishing(**notes) as draft:
            self.store(draft, tables)
        return self

    def merge(
        self,
        draft: Draft,
        df: DataFrame,
        full_copy: bool = False,
        lying_in: Buckets | None = None,
    ) -> None:
        """Upsert ``df``, one row per transaction, into the fact table. Takes effect when the draft is published.

        Set ``full_copy`` to write a snapshot when ``df`` is a large share of the table, avoiding merge-on-read.
        ``lying_in`` is the existing bucketing of ``df``; if it matches the fact table's, the shuffle is skipped.
        """
        changes_df = _with_load_metadata(df)
        if not self.has(FACT_TABLE):
            self._write_full_copy(draft, changes_df, lying_in)
        elif full_copy or len(self.parts(CHANGES_TABLE)) >= MAX_PENDING_LOADS:
            self._write_full_copy(
                draft,
                self._overlaid(self._current(), changes_df, lying_in),
                lying_in=self._buckets(),
            )
        else:
            draft.append(
                CHANGES_TABLE, changes_df.withColumn("release", F.lit(draft.number))
            )

    def compact(self) -> None:
        """Merge pending deltas into a single plain Parquet snapshot that any tool can read."""
        if self.parts(CHANGES_TABLE):
            with self.publishing(compacted=True) as draft:
                self._write_full_copy(draft, self._current(), lying_in=self._buckets())

    def compact_appended(self) -> list[str]:
        """Merge pending deltas into the fact table, then compact the remaining appended tables."""
        self.compact()
        return super().compact_appended()

    def _write_full_copy(
        self, draft: Draft, df: DataFrame, lying_in: Buckets | None = None
    ) -> DataFrame:
        buckets = Buckets.by(self.spark, FACT_KEY)
        bucketed_df = df if lying_in == buckets else buckets.arrange(df)
        return draft.write(FACT_TABLE, bucketed_df, buckets=buckets, sort_by="date_id")

    def _buckets(self) -> Buckets | None:
        """Return the last snapshot's bucket spec. A fact table published by the modelling job is not bucketed."""
        return self.latest(FACT_TABLE).tables[FACT_TABLE].buckets

    def _overlaid(
        self, stored: DataFrame, changes_df: DataFrame, lying_in: Buckets | None = None
    ) -> DataFrame:
        buckets = self._buckets()
        return upsert(
            stored,
            changes_df if buckets in (None, lying_in) else buckets.arrange(changes_df),
            FACT_KEY,
        )

    def _current(self) -> DataFrame:
        # List the deltas first, so that a snapshot committed between the two lookups supersedes them.
        deltas = self.parts(CHANGES_TABLE)
        snapshot = self.latest(FACT_TABLE)
        snapshot_df = _with_load_metadata(self.read(FACT_TABLE, snapshot))
        pending_deltas = [
            release for release in deltas if release.number > snapshot.number
        ]
        if not pending_deltas:
            return snapshot_df
        changes_df = self.read(CHANGES_TABLE, *pending_deltas)
        if len(pending_deltas) > 1:
            changes_df = first_per_key(changes_df, [FACT_KEY], [F.desc("release")])
        return self._overlaid(snapshot_df, changes_df.drop("release"))
