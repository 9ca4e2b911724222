"""Top-level KPIs, overall or grouped and filtered by any attribute."""

import operator
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from orderline.functions.nulls import any_null
from orderline.functions.numbers import safe_divide
from orderline.functions.times import in_calendar, period_start
from orderline.operators.cube import summarize_cube
from orderline.operators.frames import merge_summaries
from orderline.operators.joins import lookup_join
from orderline.operators.measures import (
    MONEY_MEASURES,
    ORDER_COUNTS,
    measure,
    summarize,
    with_margin,
)
from orderline.schema import STAR_KEYS
from orderline.warehouse.star import DIMENSION_ATTRIBUTES, StarSchema

SLICERS = ("year", "market", "segment", "department", "shipping_mode")


def executive_summary(
    star: StarSchema, customers: DataFrame | None = None
) -> DataFrame:
    """Return one row of sales, profit and delivery KPIs.

    Pass `customers` to reuse the fact table's precomputed distinct `customer_id` values.
    """
    customers = star.customers() if customers is None else customers
    customer_count = customers.agg(count("customer_id").alias("customer_count"))
    return merge_summaries(summarize(star.fact), customer_count).select(
        "line_count",
        "order_count",
        "customer_count",
        "units",
        *MONEY_MEASURES,
        "margin",
        safe_divide("loss_lines", "line_count").alias("loss_line_share"),
        "eligible_orders",
        "late_orders",
        "on_time_orders",
        "late_rate_pct",
    )


def slice_measures(
    star: StarSchema,
    by: Sequence[str] = (),
    filters: Mapping[str, Collection] | None = None,
) -> DataFrame:
    """Compute commercial and service measures per group for the lines matching all `filters`.

    `by` and `filters` accept any fact column or dimension attribute. Each filter lists the values
    to keep; include None to keep nulls. Only the referenced dimensions are joined, starting with
    those used in filters.
    """
    lines = star.fact
    for attribute, values in (filters or {}).items():
        lines = star.describe(lines, attribute).where(
            _is_in_null_safe(attribute, values)
        )
    return summarize(star.describe(lines, *by), by).select(
        *by,
        "line_count",
        "units",
        "net_sales",
        "profit",
        "margin",
        *ORDER_COUNTS,
        "late_rate_pct",
    )


def slicer_cube(star: StarSchema, slicers: Sequence[str] = SLICERS) -> DataFrame:
    """Precompute measures for every combination of slicers, since order counts are non-additive."""
    return summarize_cube(star.lines(*slicers), slicers).select(
        "all_mask", *slicers, "line_count", "net_sales", "profit", *ORDER_COUNTS
    )


def monthly_load_figures(star: StarSchema) -> DataFrame:
    """Compute control totals per order month and segment to show how a load affects reports.

    `orphan_rows` counts lines with a null or unmatched customer, product, destination or shipping
    key.
    """
    lines, match_flags = star.fact, []
    for name in DIMENSION_ATTRIBUTES:
        key = STAR_KEYS[name]
        attributes = ["segment"] if name == "dim_customer" else []
        match_flags.append(f"in_{name}")
        dimension = star.tables[name].select(
            key, *attributes, lit(True).alias(match_flags[-1])
        )
        lines = lookup_join(lines, dimension, [key], keys_like=star.fact)

    by = ["month_start", "segment"]
    lines = lines.withColumn("month_start", period_start("order_date"))
    totals = measure(lines, by, orphan_rows=count_if(any_null(*match_flags)))
    return with_margin(totals).select(
        *by, "line_count", "net_sales", "eligible_orders", "late_orders", "orphan_rows"
    )


def _is_in_null_safe(attribute: str, values: Collection) -> Column:
    if isinstance(values, str):
        raise TypeError(
            f"The filter on {attribute} must be a list of values, not one text"
        )
    non_null_values = [value for value in values if value is not None]
    if attribute == "year":
        # A date range allows predicate pushdown; a filter on year(date) would not.
        predicates = [
            in_calendar("order_date", date(y, 1, 1), date(y, 12, 31))
            for y in map(int, non_null_values)
        ]
    else:
        predicates = [col(attribute).isin(non_null_values)]
    if None in values:
        predicates.append(isnull(attribute))
    return reduce(operator.or_, predicates, lit(False))
