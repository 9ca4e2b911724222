"""Resumable full refresh: clean, stage, build the star schema and validate it."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderline.cleaning.intake import take_in
from orderline.cleaning.steps import clean_order_lines
from orderline.errors import KeyConstraintError
from orderline.plans.progress import ProgressTracker
from orderline.plans.publish import finish_build, write_star
from orderline.reports.service import late_rate_by_shipping_mode
from orderline.schema import STAGING_TABLE, STAR_KEYS
from orderline.session import run_concurrently
from orderline.sources import catalog
from orderline.sources.landed import DEFAULT_PARSING_RULES, ParsingRules
from orderline.sources.landing_folder import open_landed
from orderline.sources.tables import TableFolder
from orderline.validation.keys import referential_integrity
from orderline.validation.suite import failed_checks, validate_star
from orderline.validation.totals import verify_load
from orderline.warehouse.fact import NATURAL_KEYS
from orderline.warehouse.star import StarSchema

log = logging.getLogger(__name__)


def refresh_warehouse(
    spark: SparkSession,
    export_dir: str,
    warehouse_dir: str,
    run_id: str | None = None,
    namespace: str = "dw",
    rules: ParsingRules = DEFAULT_PARSING_RULES,
) -> DataFrame:
    """Build and validate a star schema from the landed files, and register its namespace.

    Returns late orders by shipping mode. Unparseable input is listed under `quarantine` and check
    results under `validation`; a failed check is logged and does not abort the run. No PII is
    written. To resume an interrupted run, pass the same `run_id`.
    """
    warehouse = TableFolder(spark, warehouse_dir)
    progress = ProgressTracker.of_run(warehouse, run_id)

    def stage_export() -> None:
        with take_in(open_landed(spark, export_dir), rules) as ingestion:
            run_concurrently(
                spark,
                lambda: _write_staging(
                    ingestion.clean_lines(), ingestion.raw_lines().count(), warehouse
                ),
                lambda: (warehouse / "quarantine").write_all(ingestion.findings()),
            )

    write_star(progress.complete(STAGING_TABLE, stage_export), progress)
    finish_refresh(warehouse, namespace)
    return late_rate_by_shipping_mode(StarSchema(warehouse))


def refresh_from_raw(
    raw: DataFrame,
    progress: ProgressTracker,
    tables: Collection[str] = tuple(STAR_KEYS),
) -> None:
    """Build staging and the star schema `tables` from typed raw lines, skipping completed tables."""
    clean_lines = clean_order_lines(raw)
    staging = progress.complete(
        STAGING_TABLE, lambda: _write_staging(clean_lines, raw.count(), progress.folder)
    )
    write_star(staging, progress, tables)


def finish_refresh(warehouse: TableFolder, namespace: str) -> DataFrame:
    """Validate the warehouse, set its build status, replace its namespace and return the results."""
    validation_folder = warehouse / "validation"
    check_results = validate_star(warehouse, validation_folder)
    finish_build(warehouse, validation_folder["primary_keys"])
    failures = failed_checks(check_results)
    if failures:
        log.warning("Checks that failed in %s: %s", warehouse.path, ", ".join(failures))
    catalog.replace_namespace(warehouse, namespace, STAR_KEYS)
    return check_results


def verify_surrogate_keys(warehouse: TableFolder) -> None:
    """Raise if a geography or shipping key in the fact table is missing from its dimension."""
    orphans = referential_integrity(warehouse, NATURAL_KEYS).where(
        col("orphan_rows") > 0
    )
    if not orphans.isEmpty():
        raise KeyConstraintError(
            f"The fact in {warehouse.path} was not built from its dimensions"
        )


def _write_staging(
    lines: DataFrame, source_row_count: int, warehouse: TableFolder
) -> None:
    verify_load(
        STAGING_TABLE, source_row_count, warehouse.write(STAGING_TABLE, lines).count()
    )
