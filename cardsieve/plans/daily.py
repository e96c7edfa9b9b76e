"""The daily job: extract, clean, model, load, check.

The job can run under any scheduler and is safe to retry. Each step publishes a release to the
curated directory on completion, so a retry resumes from the failed step.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.times import to_date_id
from cardsieve.operators.cleaning import CleaningPipeline
from cardsieve.operators.quality import enforce_checks, is_invalid_row, run_row_checks
from cardsieve.plans.curate import FLAT_TABLE, write_flat, write_star
from cardsieve.plans.loads import upsert_dimensions
from cardsieve.schemas import DIMENSION_SCHEMAS, FACT_TABLE
from cardsieve.session import run_concurrently
from cardsieve.sources.raw_zone import extract_day, quarantine_out_of_range
from cardsieve.sources.releases import Draft, Output
from cardsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STEPS = ("extract", "clean", "model", "load", "check")
QUALITY_CHECKS_TABLE = "quality_checks"


@dataclass
class DailyRun:
    """A pipeline run for one date. With ``gated``, new fact rows must pass quality checks before any are loaded."""

    raw: DataFrame
    run_date: date
    curated: Output
    warehouse: Warehouse
    gated: bool = False

    def run(self) -> DataFrame:
        """Run the remaining steps and return the post-load quality check results, including failures."""
        for step in self.remaining_steps():
            with self.curated.publishing(
                run_date=str(self.run_date), step=step
            ) as draft:
                getattr(self, step)(draft)
            log.info("Finished: %s", draft.notes)
        return self.curated.read(QUALITY_CHECKS_TABLE)

    def remaining_steps(self) -> tuple[str, ...]:
        """Return the unfinished steps if this date's run was interrupted, otherwise all steps."""
        latest_notes = next(
            (release.notes for release in self.curated.newest_first()), {}
        )
        if latest_notes.get("run_date") != str(self.run_date):
            return STEPS
        return STEPS[STEPS.index(latest_notes["step"]) + 1 :] or STEPS

    def extract(self, draft: Draft) -> None:
        """Record the row count of the run date's export, failing if the export is missing."""
        draft.notes["delivered_rows"] = extract_day(self.raw, self.run_date).count()

    def clean(self, draft: Draft) -> None:
        """Clean the full history, because each new day affects the medians and modes used for all rows.

        The quality gate runs in this step so that a retry after a rejection reads the corrected raw rows.
        """
        flat = write_flat(
            draft, CleaningPipeline(quarantine_out_of_range(self.raw, draft))
        )
        if self.gated:
            self._guard(flat.withColumn("date_id", to_date_id(F.col("transaction_ts"))))

    def _guard(self, facts: DataFrame) -> None:
        """Refuse faults that the warehouse doesn't have yet. One that was let in before holds up no later day."""
        if self.warehouse.has(FACT_TABLE):
            facts = facts.join(
                self.warehouse.fact().filter(is_invalid_row()),
                "transaction_id",
                "left_anti",
            )
        if not facts.isEmpty():
            enforce_checks(run_row_checks(facts))

    def model(self, draft: Draft) -> None:
        """Build the star tables on the keys that the warehouse already uses."""
        write_star(
            draft, self.curated.read(FLAT_TABLE), existing=self.warehouse.dimensions()
        )

    def load(self, draft: Draft) -> None:
        """Upsert the dimension and fact tables in one release to preserve referential integrity for readers."""
        fact = self.curated.read(FACT_TABLE)
        dimensions = upsert_dimensions(
            self.warehouse,
            {name: self.curated.read(name) for name in DIMENSION_SCHEMAS},
        )
        with self.warehouse.publishing(run_date=str(self.run_date)) as warehouse_draft:
            run_concurrently(
                draft.spark,
                lambda: self.warehouse.store(warehouse_draft, dimensions),
                lambda: self.warehouse.merge(warehouse_draft, fact, full_copy=True),
            )
        draft.notes["fact_rows"] = self.warehouse.fact().count()

    def check(self, draft: Draft) -> None:
        """Record quality check results for the loaded fact table without modifying it."""
        checks = draft.write(
            QUALITY_CHECKS_TABLE, run_row_checks(self.warehouse.fact())
        )
        draft.notes["failed_checks"] = [
            check.check_name for check in checks.collect() if not check.passed
        ]
