"""Orchestrate the pipeline steps from source sheets to report data, individually or in sequence.

Each step reads its upstream output from the workspace and publishes its own output atomically,
so an interrupted run is safe to restart.
"""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillstar.dashboard import datasets
from tillstar.incremental.nightly import merge_into_warehouse
from tillstar.plans import charts, report, results
from tillstar.plans.extract import ROW_CAP, Source, extract, source_lines
from tillstar.plans.load import load, load_strictly
from tillstar.plans.transform import transform
from tillstar.rules import MAIN_RULES, STRICT_RULES, Rules
from tillstar.sources.store import Version, Workspace
from tillstar.warehouse.catalog import FACT, Warehouse

log = logging.getLogger(__name__)


class PipelineRun:
    """A pipeline run in a workspace. Step durations, in seconds, are recorded in the ``timings`` store."""

    def __init__(
        self,
        workspace: Workspace,
        database: str | None = None,
        rules: Rules = MAIN_RULES,
    ):
        self.workspace = workspace
        self.warehouse = Warehouse(workspace.store("warehouse"), database)
        self.rules = rules
        self.timings: list[dict] = []
        self._open_steps = 0

    def stored(self, name: str) -> Version:
        """Return the current version of the named workspace store. See the steps below for store names."""
        return self.workspace.store(name).current()

    def extract(
        self, source: Source, force: bool = False, rows_per_sheet: int = 0
    ) -> Version:
        """Extract the source into the ``snapshot`` store."""
        with self._timed("extract"):
            return extract(
                source, self.workspace.store("snapshot"), force, rows_per_sheet
            )

    def transform(self) -> Version:
        """Transform ``snapshot`` into a star schema and write it to the ``star`` store."""
        with self._timed("transform"):
            snapshot = self.stored("snapshot")
            store = self.workspace.store("star")
            return transform(
                source_lines(snapshot),
                store,
                self.rules,
                snapshot.notes.get(ROW_CAP, 0),
            )

    def load(self, with_staging: bool = True) -> dict[str, int]:
        """Load the warehouse from the ``snapshot`` and ``star`` stores."""
        with self._timed("load"):
            return load(
                source_lines(self.stored("snapshot")),
                self.stored("star"),
                self.warehouse,
                with_staging,
            )

    def load_strictly(self, rules: Rules = STRICT_RULES) -> dict[str, int]:
        """Rebuild the warehouse's star schema from its staging table."""
        with self._timed("strict load"):
            return load_strictly(self.warehouse, rules=rules)

    def merge(self, feed_df: DataFrame) -> None:
        """Merge an incremental feed into the loaded warehouse."""
        with self._timed("merge"):
            merge_into_warehouse(self.warehouse, feed_df, self.rules)

    def publish_kpis(self) -> Version:
        """Compute KPIs from the warehouse and publish them to the ``kpis`` store."""
        with self._timed("kpis"):
            return results.publish_kpis(
                self.warehouse.star().sales, self.workspace.store("kpis")
            )

    def publish_analyses(self) -> Version:
        """Run the analyses on the warehouse and publish them to the ``results`` store."""
        with self._timed("analyses"):
            return results.publish_analyses(
                self.warehouse.star(), self.workspace.store("results"), rules=self.rules
            )

    def publish_findings(self) -> Version:
        """Compute findings from ``kpis`` and ``results`` and publish them to the ``report`` store."""
        with self._timed("findings"):
            return report.publish_findings(
                self.stored("kpis"),
                self.stored("results"),
                self.workspace.store("report"),
            )

    def publish_charts(self) -> Version:
        """Build chart data from the warehouse and ``results`` and publish it to the ``charts`` store."""
        with self._timed("charts"):
            sales_df = self.warehouse.star().sales
            return charts.publish_charts(
                self.stored("results"), sales_df, self.workspace.store("charts")
            )

    def refresh_dashboard(self, force: bool = False) -> Version:
        """Refresh the ``dashboard`` store from the warehouse if it is stale or ``force`` is set."""
        with self._timed("dashboard"):
            max_age = 0 if force else datasets.MAX_AGE_SECONDS
            return datasets.refresh(
                self.workspace.store("dashboard"), self.warehouse.star(), max_age
            )

    def etl(
        self,
        source: Source,
        force: bool = False,
        with_staging: bool = True,
        rows_per_sheet: int = 0,
    ) -> None:
        """Extract, transform and load. ``force`` re-extracts the source even if a snapshot exists."""
        with self._timed("etl"):
            self.extract(source, force, rows_per_sheet)
            self.transform()
            self.load(with_staging)

    def is_loaded(self, rows_per_sheet: int = 0) -> bool:
        """Return whether the warehouse was loaded with the given per-sheet row limit (0 means the full source)."""
        current_version = self.warehouse.store.current()
        return (
            FACT in current_version
            and current_version.notes.get(ROW_CAP, 0) == rows_per_sheet
        )

    def refresh(
        self,
        source: Source,
        reload: bool = False,
        with_staging: bool = True,
        rows_per_sheet: int = 0,
    ) -> None:
        """Publish KPIs, analyses and findings.

        The warehouse is rebuilt first if it is empty, was loaded with a different row limit, or ``reload`` is set.
        """
        with self._timed("refresh"):
            if reload or not (
                self.is_loaded(rows_per_sheet) and self.warehouse.has_sales()
            ):
                self.etl(source, reload, with_staging, rows_per_sheet)
            else:
                log.info(
                    "Keeping the loaded warehouse at %s.", self.warehouse.store.path
                )
                self.warehouse.register()
            self.publish_kpis()
            self.publish_analyses()
            self.publish_findings()

    @contextmanager
    def _timed(self, step: str) -> Iterator[None]:
        timing = {"step": step, "succeeded": False}
        start_time = time.perf_counter()
        self._open_steps += 1
        try:
            yield
            timing["succeeded"] = True
        finally:
            self._open_steps -= 1
            timing["seconds"] = round(time.perf_counter() - start_time, 3)
            self.timings.append(timing)
            log.info(
                "%s %s after %.1f s.",
                step,
                "finished" if timing["succeeded"] else "failed",
                timing["seconds"],
            )
            if not self._open_steps:
                with self.workspace.store("timings").rebuild() as draft:
                    draft.notes["steps"] = self.timings
