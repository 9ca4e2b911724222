"""Full validation suite for a star schema and the staging table it was built from."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from orderline.functions.numbers import sum_or_zero
from orderline.operators.frames import aggregate_to_rows, union_all
from orderline.reports.statuses import status_distribution
from orderline.schema import (
    FACT_TABLE,
    MONEY_TOTAL_TYPE,
    PRIMARY_KEYS,
    STAGING_TABLE,
    STAR_KEYS,
)
from orderline.session import map_concurrently
from orderline.sources.tables import TableFolder, Tables
from orderline.validation import consistency, keys, totals
from orderline.warehouse.star import StarSchema

_RECONCILIATION_CHECKS = {
    "rows_gap": "row_count",
    "units_gap": "units",
    "gross_sales_gap": "gross_sales",
    "net_sales_gap": "net_sales",
    "profit_gap": "profit",
}
_ORPHAN_CHECKS = {
    "customer_orphans": "dim_customer",
    "product_orphans": "dim_product",
    "geography_orphans": "dim_geography",
    "shipping_orphans": "dim_shipping",
    "order_date_orphans": "dim_date",
}
_DATE_CHECKS = {
    "missing_order_date": "missing_order_dates",
    "missing_ship_date": "missing_ship_dates",
    "shipped_before_ordered": "shipped_before_ordered",
}


def validate_star(tables: Tables, output: TableFolder) -> DataFrame:
    """Run read-only checks on staging and the six star schema tables, returning one row per check.

    A check passes if `found` is 0; failures do not raise. The `block` column groups the checks:
    1 row counts, 2 fact primary key, 3 reconciliation, 4 referential integrity and 5 dates. The
    results, their underlying metrics and the order status distribution are written to `output`.
    """
    fact = tables[FACT_TABLE]
    report_builders = {
        "table_volumes": lambda: keys.table_volumes(tables, PRIMARY_KEYS),
        "primary_keys": lambda: keys.check_primary_keys(tables, STAR_KEYS),
        "reconciliation": lambda: totals.reconcile_totals(tables[STAGING_TABLE], fact),
        "referential_integrity": lambda: keys.referential_integrity(tables),
        "date_consistency": lambda: consistency.date_consistency(fact),
        "status_distribution": lambda: status_distribution(StarSchema(tables)),
    }
    reports = map_concurrently(
        output.spark, lambda n: output.write(n, report_builders[n]()), report_builders
    )
    return output.write("verdicts", _evaluate_checks(reports))


def failed_checks(results_df: DataFrame) -> list[str]:
    """Return the sorted names of the failed checks."""
    return sorted(row.check_name for row in results_df.where(~col("passed")).collect())


def _evaluate_checks(reports: Tables) -> DataFrame:
    def diff_totals(measure: str) -> Column:
        return sum_or_zero(
            when(col("side") == "staging", col(measure)).otherwise(-col(measure))
        )

    def count_orphans(dimension: str) -> Column:
        return sum_or_zero(when(col("dimension") == dimension, col("orphan_rows")))

    duplicate_count = when(col("table_name") == FACT_TABLE, col("possible_duplicates"))
    check_groups = {
        "table_volumes": {"empty_tables": count_if(col("row_count") == 0)},
        "primary_keys": {"duplicate_lines": sum_or_zero(duplicate_count)},
        "reconciliation": {
            check: diff_totals(measure)
            for check, measure in _RECONCILIATION_CHECKS.items()
        },
        "referential_integrity": {
            check: count_orphans(name) for check, name in _ORPHAN_CHECKS.items()
        },
        "date_consistency": {
            check: sum_or_zero(count) for check, count in _DATE_CHECKS.items()
        },
    }
    return union_all(
        _evaluate_check_group(group_id, reports[name], checks)
        for group_id, (name, checks) in enumerate(check_groups.items(), 1)
    )


def _evaluate_check_group(
    group_id: int, metrics_df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    records = [
        {
            "check_name": lit(name),
            "block": lit(group_id),
            "found": metric.cast(MONEY_TOTAL_TYPE),
            "passed": metric == 0,
        }
        for name, metric in checks.items()
    ]
    return aggregate_to_rows(metrics_df, records)
