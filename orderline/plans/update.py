"""Incremental load: merge staged lines into a published star schema and refresh the catalog."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderline.schema import STAR_KEYS
from orderline.session import run_concurrently
from orderline.sources import catalog
from orderline.sources.tables import TableFolder
from orderline.validation.keys import check_primary_keys, referential_integrity
from orderline.validation.totals import report_unfit_amounts
from orderline.warehouse.incremental import update_star

log = logging.getLogger(__name__)


def update_published_star(
    staging: DataFrame, warehouse: TableFolder, namespace: str = "dw"
) -> DataFrame:
    """Upsert the four dimensions, then the fact table, and register them under the same names.

    Returns the merged fact table with each row's `change`. Rows that cannot be merged go to
    `quarantined_lines`. Primary key and referential integrity results are written under
    `validation`; a failed check does not abort the job. Reruns are idempotent, even after an
    interruption.
    """
    merged_fact = update_star(warehouse, staging)
    catalog.replace_namespace(warehouse, namespace, STAR_KEYS)

    validation_folder = warehouse / "validation"
    tables = {name: warehouse[name] for name in STAR_KEYS}
    fk_checks = referential_integrity(tables).withColumn(
        "passed", col("orphan_rows") == 0
    )
    pk_checks, fk_checks, _ = run_concurrently(
        warehouse.spark,
        lambda: validation_folder.write(
            "primary_keys", check_primary_keys(tables, STAR_KEYS)
        ),
        lambda: validation_folder.write("referential_integrity", fk_checks),
        lambda: report_unfit_amounts(staging, warehouse),
    )
    failures = [
        f"key of {check.table_name}"
        for check in pk_checks.where("NOT key_holds").collect()
    ]
    failures += [
        f"orphans of {fk_check.dimension}"
        for fk_check in fk_checks.where("NOT passed").collect()
    ]
    if failures:
        log.warning(
            "Checks that failed in %s: %s", warehouse.path, ", ".join(sorted(failures))
        )
    return merged_fact
