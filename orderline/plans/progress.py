"""Track the tables a run has completed so that a restart can skip them."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderline.sources import files
from orderline.sources.rewrite import clear_pending_rewrite
from orderline.sources.tables import TableFolder
from orderline.sources.workspace import unique_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProgressTracker:
    """Track a run's progress in a folder. Reuse `run_id` to resume; use a new one for new input.

    A table's marker is reset before the write and set to the run ID afterwards, so a partially
    written table, or one left by another run, is never treated as complete.
    """

    folder: TableFolder
    run_id: str

    @classmethod
    def of_run(cls, folder: TableFolder, run_id: str | None = None) -> ProgressTracker:
        """Return a tracker for an existing run, or for a new run if `run_id` is omitted."""
        progress = cls(folder, run_id or unique_name("run"))
        log.info("Run %s writes to %s", progress.run_id, folder.path)
        return progress

    def is_complete(self, table: str) -> bool:
        """Return whether this run has finished writing the table."""
        marker = files.read_marker(self.folder.spark, self._marker(table))
        return marker == f"completed by {self.run_id}" and table in self.folder

    def complete(self, table: str, write: Callable[[], object]) -> DataFrame:
        """Call `write` unless this run already completed the table, then read the table back."""
        if self.is_complete(table):
            log.info("Run %s has already stored %s", self.run_id, table)
        else:
            self._mark(table, "incomplete")
            clear_pending_rewrite(self.folder, table)
            write()
            self._mark(table, f"completed by {self.run_id}")
            log.info("Run %s stored %s", self.run_id, table)
        return self.folder[table]

    def _mark(self, table: str, state: str) -> None:
        files.write_marker(self.folder.spark, self._marker(table), state)

    def _marker(self, table: str) -> str:
        return f"{self.folder.path}/progress/{table}.txt"
