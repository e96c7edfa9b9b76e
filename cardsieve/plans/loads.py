"""Incremental loads into the warehouse. None of them can create a duplicate, however often it runs."""

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, LongType

from cardsieve.operators.merges import deduplicate_staged, upsert, with_change_kind
from cardsieve.operators.quality import run_batch_checks
from cardsieve.operators.skew import first_per_key
from cardsieve.operators.star import SURROGATE_KEY_DIMENSIONS
from cardsieve.schemas import TEXT, primary_key, build_schema
from cardsieve.session import run_concurrently, create_small_dataframe
from cardsieve.sources.catalog import Buckets
from cardsieve.sources.layout import stage_bucketed
from cardsieve.sources.scratch import stage
from cardsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REJECTED_ROWS_TABLE = "refused_rows"

LOAD_LOG_SCHEMA = build_schema(
    load_date=DateType(),
    staged_rows=LongType(),
    negative_amounts=LongType(),
    null_customers=LongType(),
    repeated_ids=LongType(),
    volume_ok=BooleanType(),
    failed_checks=ArrayType(TEXT),
    loaded=BooleanType(),
    replaced=LongType(),
    inserted=LongType(),
    rows_after=LongType(),
)


def get_latest_versions(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return the latest staged version of each transaction, unless the warehouse has a newer one.

    This prevents a replayed batch from overwriting a correction. Only stored rows dated on or after
    the earliest staged load date can be newer, so Parquet statistics let the scan skip the rest.
    """
    min_load_date = staged.select(F.min("load_date")).scalar()
    version = F.struct("load_date", "stage_id")
    is_superseded = (F.col("transaction_id") == F.col("stored_id")) & (
        version < F.col("stored_origin")
    )
    latest = deduplicate_staged(staged)
    for layer in warehouse.fact_layers():
        recent = layer.filter(F.col("load_date") >= min_load_date)
        stored_versions = recent.select(
            F.col("transaction_id").alias("stored_id"), version.alias("stored_origin")
        )
        latest = latest.join(stored_versions, is_superseded, "left_anti")
    return latest


def upsert_batches(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert all staged batches in a single merge and return the fact table. Staged rows are shuffled once."""
    buckets = Buckets.by(warehouse.spark, "transaction_id")
    changes = stage_bucketed(get_latest_versions(warehouse, staged), buckets, "changes")
    with warehouse.publishing() as draft:
        warehouse.merge(draft, changes, full_copy=True, lying_in=buckets)
    fact = warehouse.fact()
    log.info("The fact has %d rows after the load", fact.count())
    return fact


def _read_logged_batches(warehouse: Warehouse) -> dict[date, dict]:
    entries = (
        release.notes["batch"]
        for release in warehouse.fact_history()
        if "batch" in release.notes
    )
    return {date.fromisoformat(entry["load_date"]): entry for entry in entries}


def read_load_log(warehouse: Warehouse) -> DataFrame:
    """Return the latest outcome of each batch loaded or rejected by ``load_pending_batches``."""
    entries = (
        entry | {"load_date": day}
        for day, entry in _read_logged_batches(warehouse).items()
    )
    return create_small_dataframe(warehouse.spark, entries, LOAD_LOG_SCHEMA)


def _count_new_transactions(
    warehouse: Warehouse, batches: DataFrame
) -> dict[date, int]:
    """Count new transactions per load date, attributing each to the first batch that contains it."""
    new_transactions = batches.select("transaction_id", "load_date")
    for layer in warehouse.fact_layers():
        new_transactions = new_transactions.join(layer, "transaction_id", "left_anti")
    first_load_dates = new_transactions.groupBy("transaction_id").agg(
        F.min("load_date").alias("load_date")
    )
    return dict(first_load_dates.groupBy("load_date").count().collect())


def load_pending_batches(
    warehouse: Warehouse,
    staged: DataFrame,
    gated: bool = False,
    before_publish: Callable[[date], None] | None = None,
) -> DataFrame:
    """Load pending batches in date order and return the load log.

    Each batch is committed with its log entry in one release, so an interrupted run can safely resume.
    With ``gated``, a batch that fails a quality check is quarantined in ``refused_rows`` and doesn't
    block later batches. Once corrected, it is loaded by the next run without overwriting newer data.
    ``before_publish`` is called after each batch is written but before it becomes visible; it can
    raise to abort the run.

    Batches are joined against the stored fact table once per run rather than once per batch.
    """
    logged_batches = _read_logged_batches(warehouse)
    loaded_dates = [day for day, entry in logged_batches.items() if entry["loaded"]]
    is_pending = ~F.col("load_date").isin(loaded_dates)
    deduplicated = first_per_key(
        staged.filter(is_pending), ["load_date", "transaction_id"], [F.desc("stage_id")]
    )
    checks, batches, rows_after = run_concurrently(
        warehouse.spark,
        lambda: sorted(run_batch_checks(staged).filter(is_pending).collect()),
        lambda: stage(deduplicated, "batches", partition_by="load_date"),
        lambda: warehouse.fact().count() if warehouse.fact_layers() else 0,
    )
    accepted_dates = [
        batch.load_date for batch in checks if not (gated and batch.failed_checks)
    ]
    insert_counts = _count_new_transactions(
        warehouse, batches.filter(F.col("load_date").isin(accepted_dates))
    )

    for batch in checks:
        is_accepted = batch.load_date in accepted_dates
        inserted = insert_counts.get(batch.load_date, 0)
        if not is_accepted and batch.load_date in logged_batches:
            continue
        replaced = (
            batch.staged_rows - batch.repeated_ids - inserted if is_accepted else 0
        )
        rows_after += inserted
        load_stats = {
            "loaded": is_accepted,
            "replaced": replaced,
            "inserted": inserted,
            "rows_after": rows_after,
        }
        batch_filter = F.col("load_date") == batch.load_date
        with warehouse.publishing(batch=batch.asDict() | load_stats) as draft:
            if is_accepted:
                batch_df, is_late = batches.filter(batch_filter), any(
                    day > batch.load_date for day in loaded_dates
                )
                warehouse.merge(
                    draft,
                    get_latest_versions(warehouse, batch_df) if is_late else batch_df,
                )
            else:
                rejected_df = staged.filter(batch_filter).withColumn(
                    "failed_checks", F.lit(batch.failed_checks)
                )
                draft.append(REJECTED_ROWS_TABLE, rejected_df)
            if before_publish:
                before_publish(batch.load_date)
        log.info("Batch %s: %s", batch.load_date, load_stats)
    return read_load_log(warehouse)


def upsert_dimensions(
    warehouse: Warehouse, incoming: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the stored dimensions with incoming members upserted. No history is kept (SCD Type 1)."""
    existing = warehouse.dimensions()
    return {
        name: (
            upsert(existing[name], members, primary_key(name))
            if name in existing
            else members
        )
        for name, members in incoming.items()
    }


def merge_dimension(warehouse: Warehouse, name: str, incoming: DataFrame) -> DataFrame:
    """Upsert into one stored dimension and return it with each member's ``change_kind``."""
    previous = warehouse.table(name)
    warehouse.replace(upsert_dimensions(warehouse, {name: incoming}))
    return with_change_kind(warehouse.table(name), previous, primary_key(name))


def extend_keys(warehouse: Warehouse, flat: DataFrame) -> DataFrame:
    """Store surrogate keys for new countries and channels, and return all members of both with an ``is_new`` flag."""
    previous = warehouse.dimensions()
    warehouse.replace(
        {
            dim.table: dim.extend(flat, previous[dim.table])
            for dim in SURROGATE_KEY_DIMENSIONS
        }
    )
    locations, channels = (
        dim.as_members(
            with_change_kind(warehouse.table(dim.table), previous[dim.table], dim.key)
        )
        for dim in SURROGATE_KEY_DIMENSIONS
    )
    members = locations.unionByName(channels)
    return members.withColumn("is_new", F.col("change_kind") == "inserted").drop(
        "change_kind"
    )
