"""End-to-end cleaning jobs, run on writable copies of the tables they delete from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landsieve.config import Columns, Rules, Tables
from landsieve.plans import backup, publishing, revisions
from landsieve.plans.alerts import union_tables
from landsieve.plans.cleaning import Job, clean_year
from landsieve.plans.mask import Mask
from landsieve.plans.production import merge_edits
from landsieve.queries import RULES, SAVANNA_COLUMNS, TABLES
from landsieve.runtime import discarding_intermediates, new_folder_path
from landsieve.sources import archives
from landsieve.sources.inputs import (
    PRODUCTION_TABLES,
    read,
    read_tables,
    copy_to_warehouse,
)
from landsieve.sources.warehouse import Warehouse

BACKFILL_YEARS = (2022, 2023, 2024)
CYCLE_YEARS = (2023, 2024)


def yearly_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Run the yearly cleaning job with an existing mask table and return the rows of its output tables.

    Alerts must no longer report areas covered by the year's mask. ``target`` identifies each row's
    output table: the removables, the result mask or a production table.
    """
    warehouse, job = _create_production_job(
        spark, folder, mask=read(spark, folder, "mask_features")
    )
    clean_year(spark, job)
    return union_tables(_results(warehouse), "target").select(
        "target", "object_id", "uuid"
    )


def yearly_clean_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Run the yearly cleaning job with the mask imported from a folder of zipped shapefiles.

    This is the usual case when the mask comes from another team. Unreadable archives are rejected, and
    only the latest readable version of each file is used.
    """
    archive_dir = new_folder_path(spark, "deliveries")
    archives.write_folder(read(spark, folder, "mask_archives"), archive_dir)
    warehouse, job = _create_production_job(spark, folder, archives=archive_dir)
    clean_year(spark, job)
    return union_tables(_results(warehouse), "target").select(
        "target", "object_id", "uuid"
    )


def yearly_clean_second_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the savanna export in place and return the destination of each distinct row.

    Runs the same job with a different column mapping. The export has no primary key, so identical rows
    are deduplicated, and rows with a null or duplicate ID or an undecodable geometry are quarantined.
    """
    name = "savanna_alerts"
    warehouse = copy_to_warehouse(spark, folder, name)
    mask = read(spark, folder, "mask_features")
    clean_year(
        spark,
        Job(
            warehouse.root.path,
            name,
            mask,
            in_place=name,
            quarantine=True,
            columns=SAVANNA_COLUMNS,
        ),
    )
    tables = {
        "kept": name,
        "removed": TABLES.removables,
        "result_mask": TABLES.result_mask,
        "quarantined": TABLES.quarantine,
    }
    dfs = {
        destination: warehouse[table].read().select("object_id", "uuid")
        for destination, table in tables.items()
    }
    return union_tables(dfs, "destination")


def yearly_clean_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a cleaning job twice, complete it, rerun it, and return the row counts of its output tables.

    The job stops after writing the removables and between the two deletes, where rows are most likely to
    be lost or duplicated. The counts match those of an uninterrupted run.
    """
    warehouse, job = _create_production_job(
        spark, folder, mask=read(spark, folder, "mask_features")
    )
    for stop_after in ("write_removables", "delete_from_production_alerts", None, None):
        clean_year(spark, job, stop_after=stop_after)
    count_exprs = ["count(*) AS n_rows", "count(DISTINCT object_id) AS n_object_ids"]
    counts_by_target = {
        target: df.selectExpr(*count_exprs)
        for target, df in _results(warehouse).items()
    }
    return union_tables(counts_by_target, "target").select(
        "target", "n_rows", "n_object_ids"
    )


def yearly_clean_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows the cleaning job would insert or delete, by table and class, without applying changes.

    Production deletes are hard to roll back, so their volume should be reviewed first. The planned
    stages are written to a file, and no tables are created.
    """
    _, job = _create_production_job(
        spark, folder, mask=read(spark, folder, "mask_features")
    )
    return clean_year(spark, job, dry_run=True).preview


@discarding_intermediates()
def yearly_clean_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill three years in order and return the year in which each alert was removed, if any.

    Use this to catch up on missed runs. Each year uses its own mask and cutoff date, and writes its own
    removables and result mask tables.
    """
    alerts = read(spark, folder, "alerts")
    features = read(spark, folder, "mask_features")
    warehouse = Warehouse.fresh(spark, "backfill")
    revisions.backfill(warehouse, alerts, features, RULES, BACKFILL_YEARS)
    return revisions.read_backfill_results(warehouse, BACKFILL_YEARS)


@discarding_intermediates()
def production_year_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Clean one year in place, merge the season's changes, clean the next year, and return all output rows.

    This mirrors the production lifecycle: each run reads the current state of the tables, including
    external writes since the previous run, and leaves the previous year's outputs unchanged.
    """
    warehouse = copy_to_warehouse(spark, folder, "alerts", *PRODUCTION_TABLES)
    features = read(spark, folder, "mask_features")
    first_year_job, second_year_job = (
        Job(
            warehouse.root.path,
            "alerts",
            features,
            production={name: name for name in PRODUCTION_TABLES},
            in_place="alerts",
            rules=Rules(year),
            columns=Columns(date="CAST(data_img AS date)"),
        )
        for year in CYCLE_YEARS
    )
    clean_year(spark, first_year_job)
    merge_edits(warehouse, read(spark, folder, "alert_changes"))
    clean_year(spark, second_year_job)
    outputs = [
        name
        for names in map(Tables().of, CYCLE_YEARS)
        for name in (names.removables, names.result_mask)
    ]
    dfs = {
        name: warehouse[name].read().select("object_id", "uuid")
        for name in (*outputs, *PRODUCTION_TABLES)
    }
    return union_tables(dfs, "target").select("target", "object_id", "uuid")


@discarding_intermediates()
def results_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four output tables with standard geometries and summarize the published files.

    Databases and GIS tools can read them without this library: each table is a plain Parquet directory
    with valid geometries encoded as well-known binary (WKB).
    """
    tables = publishing.results(
        read(spark, folder, "alerts"), read(spark, folder, "mask_features"), RULES
    )
    published = publishing.publish(
        Warehouse.fresh(spark, "publication")[f"results_{RULES.year}"],
        tables,
        RULES.year,
    )
    return publishing.summarize_published_tables(spark, published)


def production_backup_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Count production rows before cleaning, after cleaning, and after restoring the backup.

    This exercises the rollback procedure for an unintended run. The restored tables are verified
    against checksums of the originals.
    """
    warehouse, job = _create_production_job(
        spark, folder, mask=read(spark, folder, "mask_features"), backup=True
    )

    def count_production_rows() -> DataFrame:
        counts = {
            name: warehouse[name].read().selectExpr("count(*) AS n_rows")
            for name in job.production
        }
        return union_tables(counts, "table_name")

    clean_year(spark, job, stop_after="back_up")
    counts_by_phase = {"before": count_production_rows()}
    clean_year(spark, job)
    counts_by_phase["cleaned"] = count_production_rows()
    backup.restore(warehouse)
    counts_by_phase["restored"] = count_production_rows()
    return union_tables(counts_by_phase, "phase").select(
        "table_name", "phase", "n_rows"
    )


@discarding_intermediates()
def incremental_reclean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all alerts, apply the change feed, and return each changed alert's old and new destination.

    Only changed alerts are rerouted, but the resulting tables match a full run. The destination is null
    before an alert is inserted and after it is deleted.
    """
    warehouse = Warehouse.fresh(spark, "reclean")
    mask = Mask.of_year(read(spark, folder, "mask_features"), RULES).stored()
    revisions.write_destinations(warehouse, read(spark, folder, "alerts"), mask, RULES)
    return revisions.reclean(
        warehouse, read(spark, folder, "alert_changes"), mask, RULES
    )


def reroute_after_mask_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts whose routing differs between the current and the newly delivered mask version.

    The row count indicates whether the new version justifies rerunning the cleaning job.
    """
    old_mask = Mask.of_year(read(spark, folder, "mask_features"), RULES)
    new_mask = Mask.of_year(
        archives.unpack(read(spark, folder, "mask_archives")).current_features(), RULES
    )
    return revisions.rerouted(read(spark, folder, "alerts"), old_mask, new_mask, RULES)


def _create_production_job(
    spark: SparkSession, folder: str, **options
) -> tuple[Warehouse, Job]:
    warehouse = Warehouse.fresh(spark, "cleaning")
    production = read_tables(spark, folder, *PRODUCTION_TABLES)
    return warehouse, Job(
        warehouse.root.path,
        read(spark, folder, "alerts"),
        production=production,
        **options,
    )


def _results(warehouse: Warehouse) -> dict[str, DataFrame]:
    tables = {"removables": TABLES.removables, "result_mask": TABLES.result_mask}
    return {
        target: warehouse[tables.get(target, target)].read()
        for target in (*tables, *PRODUCTION_TABLES)
    }
