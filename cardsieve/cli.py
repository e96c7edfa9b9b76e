"""Command-line interface: ``python -m cardsieve <command> --help``.

On a data error, such as a missing export or a failed quality check, a command logs the reason and
exits with status 1 so that a scheduler can retry it or raise an alert.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardsieve.errors import CardsieveError
from cardsieve.operators.quality import enforce_checks, run_fact_checks
from cardsieve.plans import curate, full_load, loads
from cardsieve.plans.daily import DailyRun
from cardsieve.plans.dashboard import refresh_dashboard
from cardsieve.plans.ingest import ingest_exports
from cardsieve.queries import (
    checks,
    cleaning,
    learning,
    loading,
    modelling,
    reports,
    scoring,
    streams,
)
from cardsieve.queries.inputs import (
    delivered_rows,
    fact_rows,
    read_flat_transactions,
    labels,
    staged_rows,
    get_cached_baselines,
)
from cardsieve.schemas import STAR_TABLE_SCHEMAS
from cardsieve.session import get_session
from cardsieve.sources.raw_zone import extract_day
from cardsieve.sources.releases import Output
from cardsieve.sources.tables import read_star, read_table
from cardsieve.sources.warehouse import Warehouse
from cardsieve.streaming import alerts, deliveries, facts

log = logging.getLogger("cardsieve")

QUERY_MODULES = (
    cleaning,
    modelling,
    loading,
    checks,
    scoring,
    reports,
    learning,
    streams,
)
MAX_DISPLAY_ROWS = 100


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def ingest(spark: SparkSession, landing: str, out: str, only_new: bool = False) -> None:
    """Ingest landed CSV exports into the raw zone, quarantining malformed records."""
    ingest_exports(landing, Output(spark, out), only_new)


def extract(spark: SparkSession, raw: str, run_date: date) -> None:
    """Verify that the export for the run date has been delivered."""
    log.info(
        "%d rows were delivered for %s",
        extract_day(delivered_rows(spark, raw), run_date).count(),
        run_date,
    )


def clean(spark: SparkSession, raw: str, out: str) -> None:
    """Clean the raw zone data and publish the flat table."""
    curate.publish_flat(delivered_rows(spark, raw), Output(spark, out))


def reprocess(spark: SparkSession, raw: str, out: str, factor: float) -> None:
    """Reprocess the full history with a different entry-error factor and show the changed amounts."""
    curate.reprocess_flat(delivered_rows(spark, raw), Output(spark, out), factor).show()


def model(spark: SparkSession, flat: str, out: str, file_format: str = "csv") -> None:
    """Split the flat table into a fact table and five dimension tables."""
    curate.publish_star(
        read_flat_transactions(spark, flat), Output(spark, out), file_format
    )


def curate_table(spark: SparkSession, table: str, out: str) -> None:
    """Clean a catalog table with approximate medians, and write its star schema as Parquet."""
    curate.curate_table(table, Output(spark, out))


def load_full(
    spark: SparkSession, extracts: str, warehouse: str, database: str | None = None
) -> None:
    """Rebuild the warehouse from six CSV extracts."""
    full_load.load_full(
        Output(spark, extracts), Warehouse(spark, warehouse), database
    ).show()


def load_batches(
    spark: SparkSession, staged: str, warehouse: str, gated: bool = False
) -> None:
    """Load pending staged batches sequentially."""
    loads.load_pending_batches(
        Warehouse(spark, warehouse), staged_rows(spark, staged), gated
    )


def compact(spark: SparkSession, warehouse: str, database: str | None = None) -> None:
    """Compact recent loads into one plain Parquet fact table for external tools to read."""
    store = Warehouse(spark, warehouse)
    store.compact()
    log.info("The fact is at %s", store.location("wh_fact"))
    if database:
        store.register(database, STAR_TABLE_SCHEMAS)


def compact_output(spark: SparkSession, out: str) -> None:
    """Compact each table appended to by a streaming or ingestion job into a single folder."""
    log.info(
        "Compacted: %s",
        ", ".join(Warehouse(spark, out).compact_appended()) or "nothing",
    )


def obsolete(spark: SparkSession, out: str) -> None:
    """List the output or warehouse folders that are safe to delete once active readers have finished."""
    for folder in Warehouse(spark, out).obsolete_folders():
        print(folder)


def daily(
    spark: SparkSession,
    raw: str,
    out: str,
    warehouse: str,
    run_date: date,
    gated: bool = False,
) -> None:
    """Extract, clean, model, load and check. After a failure, the same command resumes at the failed step."""
    run = DailyRun(
        delivered_rows(spark, raw),
        run_date,
        Output(spark, out),
        Warehouse(spark, warehouse),
        gated,
    )
    enforce_checks(run.run())


def check(spark: SparkSession, warehouse: str) -> None:
    """Run data quality checks on the loaded fact table, and fail with the names of any failed checks."""
    enforce_checks(run_fact_checks(fact_rows(spark, warehouse)))
    log.info("All checks passed")


def dashboard(
    spark: SparkSession,
    warehouse: str,
    outcomes: str,
    out: str,
    database: str | None = None,
) -> None:
    """Publish the risk dashboard tables."""
    summary_df = refresh_dashboard(
        read_star(spark, warehouse),
        labels(spark, outcomes),
        Output(spark, out),
        database,
    )
    summary_df.show(truncate=False)


def stream_landing(spark: SparkSession, inbox: str, out: str) -> None:
    """Land the raw rows that have arrived since the last run."""
    deliveries.land_exports(spark, inbox, out)


def stream_dedupe(spark: SparkSession, inbox: str, out: str) -> None:
    """Deduplicate the raw rows that have arrived since the last run, keeping the first delivery."""
    deliveries.deduplicate_deliveries(inbox, Output(spark, out))


def stream_quality(spark: SparkSession, inbox: str, out: str) -> None:
    """Update the daily data quality error counts with newly arrived raw rows."""
    deliveries.monitor_quality(inbox, Output(spark, out))


def stream_velocity(spark: SparkSession, inbox: str, out: str) -> None:
    """Emit velocity alerts for the raw rows that have arrived since the last run."""
    alerts.emit_velocity_alerts(inbox, Output(spark, out))


def stream_travel(spark: SparkSession, inbox: str, warehouse: str, out: str) -> None:
    """Emit impossible-travel alerts for the fact rows that have arrived since the last run."""
    alerts.emit_geo_alerts(
        inbox, Output(spark, out), read_table(spark, warehouse, "wh_location")
    )


def stream_scores(spark: SparkSession, inbox: str, warehouse: str, out: str) -> None:
    """Compute provisional scores for the staged rows that have arrived since the last run."""
    store = Output(spark, out)
    facts.score_fact_stream(inbox, store, get_cached_baselines(store, warehouse))


def stream_load(spark: SparkSession, inbox: str, warehouse: str) -> None:
    """Upsert the staged rows that have arrived since the last run into the fact table."""
    facts.upsert_fact_stream(inbox, Warehouse(spark, warehouse))


def query(
    spark: SparkSession,
    name: str,
    data: str,
    out: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Run a named query on a data folder, and show the first rows or publish the full result."""
    result_df = get_query_registry()[name](spark, data)
    if out is None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
        return
    store = Output(spark, out)
    with store.publishing(source=data) as draft:
        draft.write(name, result_df, file_format)
    log.info("The result is at %s", store.location(name))


COMMANDS = (
    ingest,
    extract,
    clean,
    reprocess,
    model,
    curate_table,
    load_full,
    load_batches,
    compact,
    compact_output,
    obsolete,
    daily,
    check,
    dashboard,
    stream_landing,
    stream_dedupe,
    stream_quality,
    stream_velocity,
    stream_travel,
    stream_scores,
    stream_load,
    query,
)

# Each command parameter after ``spark`` maps to one option. Those without a default are required.
OPTIONS = {
    "landing": {"help": "folder that holds transactions/dt=YYYY-MM-DD/*.csv"},
    "raw": {"help": "data folder with raw_transactions"},
    "flat": {"help": "data folder with flat_transactions"},
    "staged": {"help": "data folder with staged_fact"},
    "outcomes": {"help": "data folder with fraud_labels"},
    "data": {"help": "data folder with the tables that the query reads"},
    "extracts": {"help": "output of the model command, or a folder of <table>.csv"},
    "warehouse": {"help": "folder of the warehouse"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "out": {"help": "folder to publish to"},
    "table": {"help": "catalog name of the raw table"},
    "database": {"help": "existing catalog database in which to register the tables"},
    "run_date": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "delivery day of the run",
    },
    "factor": {
        "type": float,
        "help": "amounts above this many times the customer's median are divided by 100",
    },
    "file_format": {"choices": ("csv", "parquet"), "help": "default: %(default)s"},
    "only_new": {
        "action": "store_true",
        "help": "add just the files that no earlier run has taken in",
    },
    "gated": {
        "action": "store_true",
        "help": "refuse data that fails the checks instead of loading it",
    },
    "name": {
        "choices": get_query_registry(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="cardsieve", description="Clean, load and analyse card transactions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                "--" + name.replace("_", "-"), **OPTIONS[name], **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.pop("command")(SparkSession.getActiveSession() or get_session(), **args)
    except CardsieveError as error:
        log.error("%s", error)
        return 1
    return 0
