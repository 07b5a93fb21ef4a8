"""The yearly cleaning pipeline, from reading the mask and alerts to deleting rows from production tables."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from landsieve.config import Columns, Rules, Tables
from landsieve.files import input_paths
from landsieve.functions.attributes import is_clearing
from landsieve.functions.shapes import SHAPE
from landsieve.operators import dissolve, grid
from landsieve.operators.reconcile import KeepList
from landsieve.operators.selection import filter_by_keys
from landsieve.plans import backup, mask, reports, routing
from landsieve.plans.alerts import alphabetical, union_tables
from landsieve.plans.mask import Mask
from landsieve.plans.routing import KEPT, REMOVED, RESULT_MASK
from landsieve.plans.screening import ANY_TYPE, Profile, mask_features, require_columns
from landsieve.plans.stages import Journal, Stage
from landsieve.runtime import (
    COMPRESSION_OPTIONS,
    mark_materialized,
    discarding_intermediates,
    materialize,
    memoize,
    run_concurrently,
)
from landsieve.sources import archives
from landsieve.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Source = DataFrame | str

ALERTS_CHANGED = (
    "the alerts have changed since this run began; start a run under another name"
)


@dataclass(frozen=True)
class Job:
    """Configuration for one yearly cleaning job.

    A source is a DataFrame, a warehouse table, a Parquet path or a catalog table.
    ``archives`` is a directory of zipped shapefiles to import the mask from, as an alternative to ``mask``.
    ``production`` maps warehouse tables to their sources; rows of alerts that are not kept are deleted from
    them. Every run starts from the source's current state; use a table as its own source to clean it in place.
    ``in_place`` names a warehouse table to overwrite with only the kept rows; ``alerts`` is its source.
    ``quarantine`` quarantines rows with a bad key or geometry instead of failing the run.
    ``keep_decisions`` also writes each alert's rule and destination.
    """

    warehouse: str
    alerts: Source
    mask: Source | None = None
    archives: str | None = None
    production: Mapping[str, Source] = field(default_factory=dict)
    in_place: str | None = None
    quarantine: bool = False
    backup: bool = False
    keep_decisions: bool = False
    rules: Rules = Rules()
    columns: Columns = Columns()
    tables: Tables = Tables()
    run_name: str = "clean_{year}"

    def __post_init__(self) -> None:
        if (self.mask is None) == (self.archives is None):
            raise ValueError("give either a mask or a folder of archives")


@dataclass(frozen=True)
class Outcome:
    """The result of one invocation: executed stages, pending stages and elapsed time.

    A dry run also sets ``plan_file`` and ``preview``, the affected row counts by target and class.
    """

    ran: list[str]
    pending: list[str]
    elapsed: timedelta
    plan_file: str | None = None
    preview: DataFrame | None = None


def clean_year(
    spark: SparkSession, job: Job, dry_run: bool = False, stop_after: str | None = None
) -> Outcome:
    """Run a yearly cleaning job, or resume an incomplete run.

    The run stops at the first failed stage, or after the ``stop_after`` stage, for example to review
    the removables before production is modified. A dry run does not modify any table.

    All stages use the same snapshot of the alerts. If the alerts no longer match it before the deletes
    or on resume, the run aborts to avoid deleting alerts that were never written to a result table.
    """
    pipeline = _CleaningPipeline(spark, job)
    phases, journal = pipeline.phases(), pipeline.journal
    names = [stage.name for phase in phases for stage in phase]
    if stop_after not in (None, *names):
        raise ValueError(f"stop_after must be one of {', '.join(names)}")
    finished = pipeline.finished
    pending = [name for name in names if name not in finished]
    scheduled = [
        name
        for name in pending
        if stop_after is None or names.index(name) <= names.index(stop_after)
    ]
    phases = [[stage for stage in phase if stage.name in scheduled] for phase in phases]

    if dry_run:
        pipeline.check_inputs()
        plan_file = journal.write_plan([stage for phase in phases for stage in phase])
        preview = pipeline.preview()
        return Outcome([], pending, pipeline.elapsed(), plan_file, preview)

    with discarding_intermediates():
        if scheduled and finished:
            pipeline.check_resumable()
        for phase in phases:
            run_concurrently(spark, *(partial(journal.run, stage) for stage in phase))
    log.info(
        "ran %d of %d stages in %s", len(scheduled), len(names), pipeline.elapsed()
    )
    return Outcome(scheduled, pending[len(scheduled) :], pipeline.elapsed())


def get_journal(spark: SparkSession, job: Job) -> Journal:
    """Return the job's run journal, which is stored in its warehouse."""
    run_dir = (
        Warehouse(spark, job.warehouse).root
        / "_runs"
        / job.run_name.format(year=job.rules.year)
    )
    return Journal(run_dir, _get_run_settings(job))


class _CleaningPipeline:
    """The stages of one cleaning job.

    The snapshot, dissolved mask and routing decisions are intermediates, discarded after each invocation.
    A resumed run recomputes them as needed, after verifying by checksum that the alerts are unchanged.
    """

    def __init__(self, spark: SparkSession, job: Job) -> None:
        self.started = time.monotonic()
        self.spark = spark
        self.job = job
        self.rules = job.rules
        self.warehouse = Warehouse(spark, job.warehouse)
        self.names = job.tables.of(job.rules.year)
        # Tables to delete rows from, mapped to their sources.
        self.shrinking = {
            **job.production,
            **({job.in_place: job.alerts} if job.in_place else {}),
        }
        self.journal = get_journal(spark, job)
        self.finished, self.label = self.journal.finished(), self.journal.folder.path
        self.writes_both_results = not self.finished.keys() & {
            "write_removables",
            "write_result_mask",
        }
        deletes_applied = (
            self.warehouse[name].has_label(self.label) for name in self.shrinking
        )
        self.resumes_deletes = "audit" in self.finished and any(deletes_applied)
        self.ground = Mask(
            lambda: Mask.of_year(self.features(), self.rules, "class_name").fragments
        )
        self.patches = memoize(lambda: mask.class_patches(self.ground))
        self.decisions = memoize(self.decide)

    def phases(self) -> list[list[Stage]]:
        """Return the stages grouped into ordered phases. Stages in a phase run concurrently; deletes run alone."""
        job, names = self.job, self.names

        def stage(
            action: Callable[[], None], *targets: str, when: object = True
        ) -> list[Stage]:
            return [Stage(action.__name__, action, targets)] if when else []

        return [
            stage(self.check_inputs),
            stage(
                self.import_mask,
                names.imported_mask,
                names.rejected_archives,
                when=job.archives,
            ),
            stage(self.copy_tables, *self.shrinking, when=job.backup and self.shrinking)
            + stage(self.prepare_mask, names.prepared_mask)
            + stage(self.route_alerts),
            stage(self.audit, names.audit),
            stage(self.write_quarantine, names.quarantine, when=job.quarantine)
            + stage(self.write_decisions, names.decisions, when=job.keep_decisions)
            + stage(self.write_removables, names.removables)
            + stage(self.write_result_mask, names.result_mask)
            + stage(self.back_up, when=job.backup and self.shrinking)
            + stage(self.confirm_alerts, when=self.shrinking),
            *(
                [Stage(f"delete_from_{name}", partial(self.delete_from, name), [name])]
                for name in job.production
            ),
            stage(self.leave_kept_alerts, job.in_place, when=job.in_place),
        ]

    def check_inputs(self) -> dict:
        for name, source in self.job.production.items():
            require_columns(
                self.source(source), name, {self.job.columns.uuid: ANY_TYPE}
            )
        return run_concurrently(self.spark, self.check_alerts, self.check_mask)[0]

    def check_alerts(self) -> dict:
        checks = [] if self.job.quarantine else [self.profile.check]
        return run_concurrently(self.spark, lambda: self.checksum, *checks)[0]

    def check_mask(self) -> None:
        """Validate the mask input. Materializing a supplied mask's fragments verifies that all geometries are readable."""
        if not self.job.archives:
            self.ground.stored()
        elif self.unpacked.deliveries.filter("status = 'ok'").isEmpty():
            raise ValueError(f"no archive in {self.job.archives} is readable")

    def check_resumable(self) -> None:
        """Verify the alerts are unchanged. A view may reflect this run's deletes; then only kept alerts must match."""
        if self.resumes_deletes and _checksum(self.kept_keys) == self.finished["audit"]:
            return
        if self.checksum != self.finished["check_inputs"]:
            raise RuntimeError(ALERTS_CHANGED)

    def confirm_alerts(self) -> None:
        """Verify the alerts match the snapshot. Warehouse files are immutable, so unchanged paths need no rescan."""
        current_alerts = self.source(self.job.alerts)
        if self.in_warehouse(self.job.alerts) and set(
            input_paths(current_alerts)
        ) == set(input_paths(self.alerts)):
            return
        if _checksum(current_alerts) != self.checksum:
            raise RuntimeError(ALERTS_CHANGED)

    def copy_tables(self) -> None:
        """Copy tables that have a separate source into the warehouse so they can be backed up."""
        to_copy = (
            name
            for name, source in self.shrinking.items()
            if not isinstance(source, str) or source != name
        )
        self.warehouse.replace(
            {name: self.source(self.shrinking[name]) for name in to_copy}
        )

    def import_mask(self) -> None:
        mask.write_import(self.warehouse, self.unpacked, self.names)

    def prepare_mask(self) -> None:
        self.warehouse[self.names.prepared_mask].replace(
            mask.to_prepared_rows(dissolve.assign_piece_ids(*self.patches()))
        )

    def route_alerts(self) -> None:
        self.decisions()

    def audit(self) -> dict:
        n_read, routing_counts, kept_checksum = run_concurrently(
            self.spark,
            lambda: (
                self.profile.accepted().count()
                if self.job.quarantine
                else self.checksum["rows"]
            ),
            lambda: reports.routing_counts(self.decisions()),
            lambda: _checksum(
                routing.sent_to(self.decisions(), KEPT).select("object_id", "uuid")
            ),
        )
        table = self.warehouse[self.names.audit]
        elapsed_seconds = self.elapsed().total_seconds()
        reports.audit(
            table,
            {"alerts_read": n_read, **routing_counts},
            elapsed_seconds,
            self.label,
        )
        return kept_checksum

    def back_up(self) -> None:
        backup.create(self.warehouse, list(self.shrinking))

    def write_quarantine(self) -> None:
        self.warehouse[self.names.quarantine].replace(self.profile.quarantined())

    def write_decisions(self) -> None:
        self.warehouse[self.names.decisions].replace(self.decisions().drop("_row_no"))

    def write_removables(self) -> None:
        rows = self.sent_to(REMOVED, "write_result_mask", self.names.result_mask)
        self.warehouse[self.names.removables].replace(rows)

    def write_result_mask(self) -> None:
        rows = self.sent_to(RESULT_MASK, "write_removables", self.names.removables)
        self.warehouse[self.names.result_mask].replace(alphabetical(rows))

    def delete_from(self, name: str) -> None:
        self.warehouse[name].replace(
            self.keep_list.split(self.source(self.job.production[name])).surviving,
            self.label,
        )

    def leave_kept_alerts(self) -> None:
        self.warehouse[self.job.in_place].replace(
            self.kept.select("_row.*"), self.label
        )

    def preview(self) -> DataFrame:
        year_mask = (
            Mask.of_year(self.unpacked.current_features(), self.rules)
            if self.job.archives
            else self.ground
        )
        routed = routing.route(self.profile.accepted(), year_mask, self.rules)
        routed = materialize(routed.select("uuid", "class_name", "destination"))
        by_target = {
            "removables": routing.sent_to(routed, REMOVED),
            "result_mask": routing.sent_to(routed, RESULT_MASK),
        }
        keep_list = self.keep_list_of(routing.sent_to(routed, KEPT))
        affected = {
            name: keep_list.split(self.source(source)).deleted
            for name, source in self.job.production.items()
        }
        if self.job.quarantine:
            affected["quarantine"] = self.profile.quarantined()
        class_column = self.job.columns.class_name
        for name, df in affected.items():
            by_target[name] = df.select(
                df[class_column].alias("class_name")
                if class_column in df.columns
                else []
            )
        return (
            union_tables(by_target, "target")
            .groupBy("target", "class_name")
            .agg(expr("count(*) AS n_rows"))
        )

    def decide(self) -> DataFrame:
        """Route alerts against the prepared mask, using its table if an earlier invocation wrote it, else its patches."""
        if "prepare_mask" in self.finished:
            prepared_mask = Mask.prepared(
                self.warehouse[self.names.prepared_mask].read()
            )
        else:
            prepared_mask = Mask(
                lambda: mark_materialized(
                    grid.to_default_grid(self.patches()[0].select())
                )
            )
        routed = routing.route(self.undecided(), prepared_mask, self.rules)
        decisions = routed.select("object_id", "uuid", "rule", "destination", "_row_no")
        if self.routes_only_for_result_mask():
            decisions = decisions.filter(f"destination = '{RESULT_MASK}'").drop("uuid")
        return materialize(decisions, **COMPRESSION_OPTIONS)

    def routes_only_for_result_mask(self) -> bool:
        consumer_stages = {
            "audit",
            "write_removables",
            *(["write_decisions"] if self.job.keep_decisions else []),
        }
        return consumer_stages <= self.finished.keys()

    def undecided(self) -> DataFrame:
        """Return the alerts to route. If only the result mask is pending, filter to clearings, as no others qualify."""
        alerts = self.profile.accepted()
        return (
            alerts.filter(is_clearing(self.rules))
            if self.routes_only_for_result_mask()
            else alerts
        )

    def sent_to(self, target: str, other_stage: str, other_table: str) -> DataFrame:
        """Return the repaired alerts routed to ``target``, excluding any an earlier invocation wrote to ``other_table``."""
        decisions = (
            self.decisions()
            .filter(f"destination = '{target}'")
            .select("object_id", "destination", "_row_no")
        )
        if other_stage in self.finished:
            decisions = materialize(
                decisions.join(self.keys_in(other_table), "object_id", "anti")
            )
        rows = routing.get_alerts_for_destination(
            self.profile.accepted(), decisions, target, self.rules, by_place=True
        )
        return self.profile.repaired(rows)

    @cached_property
    def kept(self) -> DataFrame:
        """The alerts in neither result table. Keeping them ensures no alert is deleted before it has been written."""
        if self.writes_both_results:
            return filter_by_keys(
                self.profile.accepted(),
                routing.sent_to(self.decisions(), KEPT).select("_row_no"),
            )
        return self.not_in(
            self.profile.accepted(), self.names.removables, self.names.result_mask
        )

    @cached_property
    def kept_keys(self) -> DataFrame:
        """The ``object_id`` and ``uuid`` of the kept alerts.

        Resuming the deletes requires only these keys, so they replace the full snapshot in that case,
        unless full rows must be validated, decoded or written.
        """
        job, columns = self.job, self.job.columns
        if self.writes_both_results:
            return routing.sent_to(self.decisions(), KEPT).select("object_id", "uuid")
        needs_full_rows = (
            job.quarantine
            or job.in_place
            or dict(self.alerts.dtypes).get(columns.shape) != SHAPE
        )
        if needs_full_rows or not self.resumes_deletes:
            return self.kept.select("object_id", "uuid")
        keys = self.alerts.selectExpr(
            f"`{columns.key}` AS object_id", f"`{columns.uuid}` AS uuid"
        )
        return materialize(
            keys.join(
                self.keys_in(self.names.removables, self.names.result_mask),
                "object_id",
                "anti",
            )
        )

    def not_in(self, alerts: DataFrame, *tables: str) -> DataFrame:
        return filter_by_keys(alerts, self.keys_in(*tables), "anti")

    def keys_in(self, *tables: str) -> DataFrame:
        keys = (
            self.warehouse[name]
            .read()
            .selectExpr(f"`{self.job.columns.key}` AS object_id")
            for name in tables
        )
        return reduce(DataFrame.union, keys)

    def features(self) -> DataFrame:
        if self.job.archives:
            return self.warehouse[self.names.imported_mask].read()
        return mask_features(self.source(self.job.mask), self.job.columns)

    def source(self, table: Source) -> DataFrame:
        if not isinstance(table, str):
            return table
        if "/" in table:
            return self.spark.read.parquet(table)
        return (
            self.warehouse[table].read()
            if self.in_warehouse(table)
            else self.spark.table(table)
        )

    def in_warehouse(self, table: Source) -> bool:
        return (
            isinstance(table, str)
            and "/" not in table
            and self.warehouse[table].exists()
        )

    def keep_list_of(self, kept: DataFrame) -> KeepList:
        uuid_column = self.job.columns.uuid
        return KeepList.of(kept.select(col("uuid").alias(uuid_column)), uuid_column)

    def elapsed(self) -> timedelta:
        return timedelta(seconds=time.monotonic() - self.started)

    @cached_property
    def alerts(self) -> DataFrame:
        """The source alerts as of the time of the snapshot."""
        return self.source(self.job.alerts)

    @cached_property
    def profile(self) -> Profile:
        return Profile.of(self.alerts, self.job.columns, self.job.quarantine)

    @cached_property
    def checksum(self) -> dict:
        return _checksum(self.profile.snapshot)

    @cached_property
    def unpacked(self) -> archives.Unpacked:
        """The unpacked archives. Three steps read the statuses, so they are materialized to avoid rescanning all records."""
        unpacked = archives.unpack(archives.read_folder(self.spark, self.job.archives))
        return replace(unpacked, deliveries=materialize(unpacked.deliveries))

    @cached_property
    def keep_list(self) -> KeepList:
        return self.keep_list_of(self.kept_keys)


def _checksum(rows: DataFrame) -> dict:
    return backup.fingerprints({"rows": rows})["rows"]


def _get_run_settings(job: Job) -> dict:
    """Return the settings that must not change when a run is resumed."""
    alerts, features = (
        "DataFrame" if isinstance(table, DataFrame) else table
        for table in (job.alerts, job.mask)
    )
    return asdict(
        replace(
            job,
            warehouse="",
            alerts=alerts,
            mask=features,
            production=sorted(job.production),
        )
    )
