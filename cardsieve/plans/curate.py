"""Publish the flat table and the star schema."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardsieve.errors import MissingTableError
from cardsieve.operators.cleaning import CleaningPipeline
from cardsieve.operators.impute import ENTRY_ERROR_FACTOR
from cardsieve.operators.star import (
    build_fact_table,
    build_party_dimensions,
    build_small_dimensions,
)
from cardsieve.schemas import FACT_TABLE, primary_key
from cardsieve.session import run_concurrently
from cardsieve.sources.raw_zone import quarantine_out_of_range
from cardsieve.sources.releases import Draft, Output, partition_by_day

log = logging.getLogger(__name__)

FLAT_TABLE = "flat_transactions"
PREVIEW_TABLES = ("wh_customer", "wh_merchant")
PREVIEW_ROWS = 3


def write_flat(
    draft: Draft, pipeline: CleaningPipeline, factor: float = ENTRY_ERROR_FACTOR
) -> DataFrame:
    """Write the flat table to a release, recording row counts and null percentages during the write."""
    df = pipeline.flat_table(factor)
    observation = Observation()
    null_counts = (F.count_if(F.isnull(name)).alias(name) for name in df.columns)
    observed = df.observe(observation, F.count("*").alias("rows_out"), *null_counts)
    flat, rows_in = run_concurrently(
        draft.spark, lambda: draft.write(FLAT_TABLE, observed), pipeline.raw.count
    )
    metrics = observation.get
    rows_out = metrics.pop("rows_out")
    draft.notes["cleaning"] = {
        "rows_in": rows_in,
        "repeats_removed": rows_in - rows_out,
        "rows_out": rows_out,
        "tenures_missing": metrics["customer_tenure_months"],
        "missing_pct": {
            name: round(100 * metrics[name] / max(rows_out, 1), 2)
            for name in df.columns
        },
    }
    log.info("Cleaned: %s", draft.notes)
    return flat


def write_star(
    draft: Draft,
    flat: DataFrame,
    file_format: str = "parquet",
    existing: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Write the six star schema tables and their row counts to a release, preserving ``existing`` surrogate keys."""
    row_counts = draft.notes["row_counts"] = {}

    def write_table(name: str, df: DataFrame, **partition_options: Any) -> DataFrame:
        observation = Observation()
        stored = draft.write(
            name,
            df.observe(observation, F.count("*").alias("rows")),
            file_format,
            **partition_options,
        )
        row_counts[name] = observation.get["rows"]
        return stored

    def write_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        stored = run_concurrently(
            draft.spark,
            *(partial(write_table, name, df) for name, df in tables.items()),
        )
        return dict(zip(tables, stored, strict=True))

    def write_lookups_and_fact() -> dict[str, DataFrame]:
        lookups = write_tables(build_small_dimensions(flat, existing or {}))
        fact = build_fact_table(flat, lookups["wh_location"], lookups["wh_channel"])
        if file_format == "parquet":
            return lookups | {
                FACT_TABLE: write_table(
                    FACT_TABLE,
                    partition_by_day(fact, "date_id"),
                    partition_by="date_id",
                )
            }
        return lookups | {FACT_TABLE: write_table(FACT_TABLE, fact)}

    lookups_and_fact, party_dims = run_concurrently(
        draft.spark,
        write_lookups_and_fact,
        lambda: write_tables(build_party_dimensions(flat)),
    )
    log.info("Modelled: %s", row_counts)
    return party_dims | lookups_and_fact


def publish_flat(raw: DataFrame, output: Output) -> DataFrame:
    """Clean all raw rows and publish the flat table, replacing the previous version."""
    with output.publishing() as draft:
        return write_flat(draft, CleaningPipeline(quarantine_out_of_range(raw, draft)))


def reprocess_flat(raw: DataFrame, output: Output, factor: float) -> DataFrame:
    """Republish the flat table with a different entry-error factor and return the changed amounts."""
    with output.publishing(entry_error_factor=factor) as draft:
        pipeline = CleaningPipeline(quarantine_out_of_range(raw, draft))
        _, changed_amounts = run_concurrently(
            output.spark,
            lambda: write_flat(draft, pipeline, factor),
            lambda: draft.write("moved_amounts", pipeline.amounts_moved_by(factor)),
        )
    return changed_amounts


def publish_star(
    flat: DataFrame, output: Output, file_format: str = "csv"
) -> dict[str, DataFrame]:
    """Build the star schema from the flat table and atomically replace all six published tables."""
    with output.publishing() as draft:
        star = write_star(draft, flat, file_format)
        draft.notes["preview"] = {
            name: [
                row.asDict()
                for row in star[name].orderBy(primary_key(name)).take(PREVIEW_ROWS)
            ]
            for name in PREVIEW_TABLES
        }
    log.info("First rows: %s", draft.notes["preview"])
    return star


def curate(
    raw: DataFrame, output: Output, approximate_medians: bool = False
) -> dict[str, DataFrame]:
    """Clean and model raw rows, publish the flat table and star schema as Parquet, and return the star tables."""
    with output.publishing() as draft:
        pipeline = CleaningPipeline(
            quarantine_out_of_range(raw, draft), approximate_medians
        )
        return write_star(draft, write_flat(draft, pipeline))


def curate_table(table_name: str, output: Output) -> dict[str, DataFrame]:
    """Curate a catalog table using approximate medians. This is the entry point for the cluster job."""
    if not output.spark.catalog.tableExists(table_name):
        raise MissingTableError(f"No table {table_name} is in the catalog")
    return curate(output.spark.table(table_name), output, approximate_medians=True)
