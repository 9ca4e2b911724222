"""Full rebuild of the star schema from staged order lines."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderline.errors import KeyConstraintError
from orderline.functions.nulls import all_not_null
from orderline.plans.progress import ProgressTracker
from orderline.schema import FACT_TABLE, STAR_KEYS
from orderline.session import map_concurrently, run_concurrently
from orderline.sources import catalog, files
from orderline.sources.tables import TableFolder
from orderline.validation.keys import check_primary_keys
from orderline.validation.totals import report_unfit_amounts
from orderline.warehouse import dimensions
from orderline.warehouse.fact import (
    LOOKUP_COLUMNS,
    NATURAL_KEYS,
    build_fact,
    to_warehouse_types,
)

log = logging.getLogger(__name__)

_DIMENSION_BUILDERS = {
    "dim_customer": dimensions.build_dim_customer,
    "dim_product": dimensions.build_dim_product,
    "dim_geography": dimensions.build_dim_geography,
    "dim_shipping": dimensions.build_dim_shipping,
    "dim_date": lambda staging: dimensions.build_dim_date(staging.sparkSession),
}


def publish_star(
    staging: DataFrame,
    warehouse: TableFolder,
    namespace: str = "dw",
    strict: bool = False,
) -> DataFrame:
    """Overwrite the six star schema tables and replace their catalog namespace.

    Returns the row count and primary key check of each written table. Key violations are reported
    but never repaired. They mark the build as failed or, if `strict`, abort the job before any
    existing table is modified.
    """
    if strict:
        _require_valid_keys(staging)
    write_star(staging, ProgressTracker.of_run(warehouse))
    checks = check_primary_keys(warehouse, STAR_KEYS)
    checks = (warehouse / "validation").write("primary_keys", checks)
    finish_build(warehouse, checks)
    catalog.replace_namespace(warehouse, namespace, STAR_KEYS)
    return checks.select(
        "table_name",
        "key_column",
        "row_count",
        (col("row_count") - col("non_null_keys")).alias("null_keys"),
        (col("non_null_keys") - col("distinct_keys")).alias("repeated_keys"),
        "key_holds",
    )


def write_star(
    staging: DataFrame,
    progress: ProgressTracker,
    tables: Collection[str] = tuple(STAR_KEYS),
) -> None:
    """Write the requested `tables`, skipping any that the run has already completed.

    The fact table looks up its surrogate keys in the persisted dimensions, so requesting it also
    builds those dimensions.
    """
    warehouse = progress.folder
    _set_build_status(warehouse, "building")

    def write_dimension(name: str) -> DataFrame:
        build = _DIMENSION_BUILDERS[name]
        return progress.complete(name, lambda: warehouse.write(name, build(staging)))

    required_tables = {*tables, *(NATURAL_KEYS if FACT_TABLE in tables else ())}
    dimension_names = [name for name in _DIMENSION_BUILDERS if name in required_tables]
    dimension_tables = map_concurrently(
        warehouse.spark, write_dimension, dimension_names
    )
    if FACT_TABLE in tables:
        lookup_dimensions = [dimension_tables[name] for name in NATURAL_KEYS]
        fact = build_fact(staging, *lookup_dimensions)
        run_concurrently(
            warehouse.spark,
            lambda: progress.complete(
                FACT_TABLE, lambda: warehouse.write(FACT_TABLE, fact)
            ),
            lambda: report_unfit_amounts(staging, warehouse),
        )


def finish_build(warehouse: TableFolder, checks: DataFrame) -> None:
    """Mark the build as succeeded or failed based on the primary key `checks`."""
    invalid_tables = _tables_with_invalid_key(checks)
    status = (
        f"failed: broken key in {invalid_tables}" if invalid_tables else "succeeded"
    )
    _set_build_status(warehouse, status)
    level = logging.WARNING if invalid_tables else logging.INFO
    log.log(level, "The build in %s %s", warehouse.path, status)


def read_build_status(warehouse: TableFolder) -> str | None:
    """Return `building`, `succeeded`, `failed` with a reason, or None if no build has run."""
    return files.read_marker(warehouse.spark, _status_marker_path(warehouse))


def _require_valid_keys(staging: DataFrame) -> None:
    """Validate the three primary keys taken from the source. The build generates the others."""
    tables = {
        "dim_customer": dimensions.build_dim_customer(staging),
        "dim_product": dimensions.build_dim_product(staging),
        FACT_TABLE: to_warehouse_types(staging.where(all_not_null(*LOOKUP_COLUMNS))),
    }
    invalid_tables = _tables_with_invalid_key(
        check_primary_keys(tables, {n: STAR_KEYS[n] for n in tables})
    )
    if invalid_tables:
        raise KeyConstraintError(
            f"Nothing was published: the key would be broken in {invalid_tables}"
        )


def _tables_with_invalid_key(checks: DataFrame) -> str:
    failures = checks.where(~col("key_holds")).collect()
    return ", ".join(sorted(check.table_name for check in failures))


def _set_build_status(warehouse: TableFolder, status: str) -> None:
    files.write_marker(warehouse.spark, _status_marker_path(warehouse), status)


def _status_marker_path(warehouse: TableFolder) -> str:
    return f"{warehouse.path}/build_status.txt"
