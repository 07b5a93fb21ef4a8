"""Run job stages and record them in a journal so that an interrupted job can resume."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from landsieve.files import HadoopPath
from landsieve.sources.warehouse import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A job step that modifies ``targets``. It must be idempotent, because it is rerun after a crash.

    The action's return value is stored in the journal as JSON.
    """

    name: str
    action: Callable[[], object]
    targets: Sequence[str] = ()


class Journal:
    """A log of a run's stage outcomes, stored as one small JSON file per entry."""

    def __init__(self, folder: HadoopPath, settings: dict) -> None:
        self.folder = folder
        self.settings = json.loads(json.dumps(settings))
        self._log = folder / "log"

    def entries(self) -> list[dict]:
        """Return all journal entries, oldest first."""
        return [(self._log / name).read_json() for name in self._log.names()]

    def finished(self) -> dict[str, object]:
        """The stages that are done, with their results. Refuses a run that was begun with other settings."""
        completed = [entry for entry in self.entries() if entry["outcome"] == "OK"]
        if any(entry["settings"] != self.settings for entry in completed):
            raise ValueError(
                f"{self.folder.path} records a run with other settings; give this run another name"
            )
        return {entry["stage"]: entry["result"] for entry in completed}

    def run(self, stage: Stage) -> None:
        """Run a stage and record it as OK, or record it as FAIL and re-raise the exception."""
        start_time = time.monotonic()

        def record_outcome(outcome: str, level: int, **details: object) -> None:
            elapsed_seconds = round(time.monotonic() - start_time, 3)
            finished_at = timestamp()
            log.log(level, "%s: %s (%.1f s)", stage.name, outcome, elapsed_seconds)
            entry = {
                "stage": stage.name,
                "outcome": outcome,
                "at": finished_at,
                "seconds": elapsed_seconds,
                **details,
            }
            (self._log / f"{finished_at}-{stage.name}.json").publish_json(entry)

        try:
            result = stage.action()
        except Exception as error:
            record_outcome("FAIL", logging.ERROR, error=str(error))
            raise
        record_outcome("OK", logging.INFO, result=result, settings=self.settings)

    def write_plan(self, stages: Sequence[Stage]) -> str:
        """Write the stages and their target tables to a new plan file, and return its path."""
        plan_file = self.folder / f"plan-{timestamp()}.json"
        plan_file.publish_json(
            [{"stage": stage.name, "targets": list(stage.targets)} for stage in stages]
        )
        return plan_file.path


def plan_and_apply(
    staging_table: Table,
    plan_changes: Callable[[], DataFrame],
    apply_changes: Callable[[DataFrame], None],
) -> DataFrame:
    """Update several tables in two phases and return the staged rows.

    The output of ``plan_changes`` is first written to ``staging_table``, so the next call can complete an
    interrupted update. ``apply_changes`` must depend only on the staged rows and be idempotent.
    """

    def apply_pending() -> None:
        applied_marker = (
            staging_table.folder / "_applied" / f"{staging_table.version()}.json"
        )
        if staging_table.exists() and not applied_marker.exists():
            apply_changes(staging_table.read())
            applied_marker.publish_json({})

    apply_pending()
    staged = staging_table.replace(plan_changes())
    apply_pending()
    return staged


def timestamp() -> str:
    """Return the current UTC time as a sortable, filename-safe string."""
    return datetime.now(timezone.utc).strftime("%Y-%m-%dT%H%M%S.%fZ")
