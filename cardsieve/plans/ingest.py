"""Ingest CSV exports from the landing zone into the raw table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.measures import explode_records, to_flag, build_struct, total
from cardsieve.functions.records import fault, is_header, is_well_formed, parse_record
from cardsieve.session import run_concurrently
from cardsieve.sources.exports import LandingZone
from cardsieve.sources.raw_zone import RAW_TABLE
from cardsieve.sources.releases import Output

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"
INGESTED_FILES_TABLE = "ingested_files"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Validate each line once, parsing valid lines into the export columns and keeping ``line_text`` for the rest."""
    text = F.col("line_text")
    # Use a generator expression so Spark can't re-evaluate the parse for every column that references it.
    parsed = lines.select(
        "*",
        explode_records(
            [build_struct(fields=F.when(is_well_formed(text), parse_record(text)))]
        ),
    )
    return parsed.select(
        "row_id",
        "file_path",
        "dt",
        "fields.*",
        F.when(F.isnull("fields"), text).alias("line_text"),
    )


def get_rejected_records(malformed: DataFrame) -> DataFrame:
    """Return the distinct malformed lines per file, with rejection reason (``fault``) and count (``copies``).

    One header per file is ignored. Additional headers are rejected like any other malformed line.
    """
    text = F.col("line_text")
    line_counts = malformed.groupBy("file_path", "dt", "line_text").count()
    copies = F.col("count") - to_flag(is_header(text))
    return (
        line_counts.withColumns({"fault": fault(text), "copies": copies})
        .filter(F.col("copies") > 0)
        .drop("count")
    )


def ingest_exports(
    landing_dir: str, raw_zone: Output, only_new: bool = False
) -> DataFrame:
    """Publish the raw and quarantine tables from the landed exports and return the raw table.

    Each line is read once, and every record goes to one of the two tables. Source files are not
    modified. With ``only_new``, only files not yet ingested are appended to the existing tables.
    """
    landing = LandingZone(raw_zone.spark, landing_dir)
    ingested_files = (
        raw_zone.read(INGESTED_FILES_TABLE)
        if raw_zone.has(INGESTED_FILES_TABLE)
        else None
    )
    files = landing.files(ingested_files, only_new)
    is_incremental = only_new and ingested_files is not None
    if is_incremental and files.isEmpty():
        log.info("No new export has been delivered")
        return raw_zone.read(RAW_TABLE)

    with raw_zone.publishing(source=landing_dir) as draft:
        write_table = draft.append if is_incremental else draft.write
        files = write_table(INGESTED_FILES_TABLE, files)
        lines = classify_lines(landing.lines(files))
        raw, malformed = draft.sift(
            RAW_TABLE,
            lines,
            F.isnull("line_text"),
            lines.columns[:-1],
            "dt",
            is_incremental,
        )
        counts = run_concurrently(
            raw_zone.spark,
            files.count,
            raw.count,
            lambda: write_table(QUARANTINE_TABLE, get_rejected_records(malformed))
            .agg(total("copies"))
            .first()[0],
        )
        draft.notes.update(
            zip(("files", "accepted", "quarantined"), counts, strict=True)
        )
    log.info("Ingested exports: %s", draft.notes)
    return raw_zone.read(RAW_TABLE)
