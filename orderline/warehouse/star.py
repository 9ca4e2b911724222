"""Query the star schema, joining only the dimension attributes that a report requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from orderline.functions.nulls import all_not_null
from orderline.operators.joins import lookup_join
from orderline.schema import FACT_TABLE, STAR_KEYS
from orderline.sources.tables import TableFolder, Tables
from orderline.warehouse.dimensions import date_attributes
from orderline.warehouse.fact import build_order_grain

# Maps report attributes to dimension columns. Unprefixed location names refer to the destination.
# The customer dimension comes first because its join is the most likely to need a shuffle, and
# rows are narrowest before the other joins.
DIMENSION_ATTRIBUTES = {
    "dim_customer": {
        "segment": "segment",
        "customer_city": "city",
        "customer_state": "state",
        "customer_country": "country",
    },
    "dim_product": {
        name: name for name in ("product", "category", "department", "price")
    },
    "dim_geography": {
        name: name for name in ("market", "region", "country", "state", "city")
    },
    "dim_shipping": {"shipping_mode": "shipping_mode"},
}


class StarSchema:
    """A fact table and its dimensions. A dimension is read only when an attribute requires it."""

    def __init__(self, tables: Tables, fact: DataFrame | None = None):
        self.tables = tables
        self.fact = tables[FACT_TABLE] if fact is None else fact

    def where(self, condition: Column) -> StarSchema:
        """Return a new star schema with the fact table filtered by `condition`."""
        return StarSchema(self.tables, self.fact.where(condition))

    def lines(self, *attributes: str) -> DataFrame:
        """Return the order lines enriched with `attributes`."""
        return self.describe(self.fact, *attributes)

    def orders(self) -> DataFrame:
        """Aggregate the fact table to one row per order."""
        return build_order_grain(self.fact)

    def customers(self) -> DataFrame:
        """Return the distinct `customer_id` values in the fact table, including null."""
        return self.fact.select("customer_id").distinct()

    def describe(
        self, rows: DataFrame, *attributes: str, hot_keys: bool = True
    ) -> DataFrame:
        """Add dimension or date attributes, or `has_delivery`, to rows that have the fact's keys.

        Rows are never dropped or duplicated: unmatched keys get nulls. Attributes already in
        `rows` are left unchanged. Pass `hot_keys=False` to skip skew detection when the rows are
        already aggregated by key.
        """
        missing = [name for name in attributes if name not in rows.columns]
        for dimension, columns in DIMENSION_ATTRIBUTES.items():
            selected = [
                col(columns[name]).alias(name) for name in missing if name in columns
            ]
            if not selected:
                continue
            join_key = STAR_KEYS[dimension]
            dim_df = self.tables[dimension].select(join_key, *selected)
            if hot_keys:
                rows = lookup_join(rows, dim_df, [join_key], keys_like=self.fact)
            else:
                rows = rows.join(dim_df, join_key, "left")
            missing = [name for name in missing if name not in columns]
        return _with_derived_attributes(rows, missing) if missing else rows


def open_star_schema(spark: SparkSession, path: str) -> StarSchema:
    """Open the star schema stored at `path`."""
    return StarSchema(TableFolder(spark, path))


def _with_derived_attributes(rows: DataFrame, attributes: list[str]) -> DataFrame:
    has_delivery = (
        all_not_null("delivery_status")
        | all_not_null("ship_date")
        | all_not_null("actual_days")
    )
    derived = {**date_attributes("order_date"), "has_delivery": has_delivery}
    unknown = [name for name in attributes if name not in derived]
    if unknown:
        raise ValueError(f"The star has no attribute {', '.join(unknown)}")
    return rows.withColumns({name: derived[name] for name in attributes})
