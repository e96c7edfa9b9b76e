"""Full load of the warehouse from CSV extracts."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardsieve.errors import QualityError
from cardsieve.operators.integrity import (
    orphan_keys,
    union_by_name,
    compute_control_totals,
)
from cardsieve.schemas import DIMENSION_SCHEMAS, FACT_TABLE, STAR_TABLE_SCHEMAS
from cardsieve.session import run_concurrently, create_small_dataframe
from cardsieve.sources.layout import CSV_OPTIONS
from cardsieve.sources.releases import Output
from cardsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def export_extracts(star: Mapping[str, DataFrame], extracts: Output) -> None:
    """Publish the star schema tables as CSV with headers."""
    with extracts.publishing() as draft:
        draft.write_all(star, "csv")


def get_extract_paths(extracts: Output) -> dict[str, str]:
    """Return each extract's path in the latest release, falling back to ``<table>.csv`` in the store's root."""
    return {
        name: (
            extracts.location(name)
            if extracts.has(name)
            else f"{extracts.path}/{name}.csv"
        )
        for name in STAR_TABLE_SCHEMAS
    }


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV extract as string columns named and ordered by its header. Empty strings become null.

    Multiline values are allowed, so each file is read by a single task. Supply large tables as a directory
    of part files.
    """
    return spark.read.options(**CSV_OPTIONS).csv(path)


def load_full(
    extracts: Output, warehouse: Warehouse, database: str | None = None
) -> DataFrame:
    """Overwrite all six tables from their extracts and return control totals for the loaded data.

    A null or duplicate primary key fails the load and leaves the warehouse unchanged. Rows with
    orphan foreign keys are loaded and reported. If ``database`` is set, its six catalog tables
    are dropped and recreated over the loaded files.
    """
    spark = warehouse.spark
    paths = get_extract_paths(extracts)
    with warehouse.publishing(source=extracts.path) as draft:
        stored = warehouse.store(
            draft,
            {name: read_extract(spark, paths[name]) for name in DIMENSION_SCHEMAS},
        )
        stored |= warehouse.store(
            draft, {FACT_TABLE: read_extract(spark, paths[FACT_TABLE])}
        )

        totals_df = union_by_name(
            compute_control_totals(name, df) for name, df in stored.items()
        )
        fk_checks_df = orphan_keys({FACT_TABLE: stored[FACT_TABLE]}, stored)
        totals, fk_checks = run_concurrently(
            spark, totals_df.collect, fk_checks_df.collect
        )
        invalid_tables = [
            row.table_name for row in totals if row.distinct_keys != row.row_count
        ]
        if invalid_tables:
            raise QualityError(
                f"Null or repeated primary keys in {', '.join(invalid_tables)}"
            )
        draft.notes["row_counts"] = {row.table_name: row.row_count for row in totals}
        draft.notes["orphan_rows"] = {
            check.foreign_key: check.orphan_rows
            for check in fk_checks
            if not check.passed
        }

    log.info("Loaded: %s", draft.notes["row_counts"])
    if draft.notes["orphan_rows"]:
        log.warning(
            "Fact rows whose key has no dimension row: %s", draft.notes["orphan_rows"]
        )
    if database:
        warehouse.register(database, STAR_TABLE_SCHEMAS)
    return create_small_dataframe(
        spark, (row.asDict() for row in totals), totals_df.schema
    )
