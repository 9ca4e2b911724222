"""Preview the changes that a merge would make to existing fact rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderline.operators.joins import lookup_join
from orderline.sources.workspace import materialize
from orderline.warehouse.fact import to_warehouse_types

# Fact columns that come from the source, excluding surrogate keys and derived measures.
SOURCE_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "ship_date",
    "payment_type",
    "order_status",
    "delivery_status",
    "quantity",
    "gross_sales",
    "discount",
    "net_sales",
    "profit",
    "actual_days",
    "scheduled_days",
)


def restated_line_changes(
    fact: DataFrame, staging: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Return each `line_id` and `column_name` whose `stored_value` and `staged_value` differ.

    Values are cast to strings and compared with null-safe equality. For duplicate ids, every
    distinct stored value is compared with every distinct staged value.
    """
    staged = to_warehouse_types(staging)
    common_ids = materialize(
        staged.select("line_id").intersect(fact.select("line_id")), "restated_ids"
    )

    def unpivot_values(df: DataFrame, value_col: str) -> DataFrame:
        restated = lookup_join(
            df.select("line_id", *columns), common_ids, ["line_id"], "left_semi"
        )
        as_strings = restated.withColumns(
            {column: col(column).cast("string") for column in columns}
        )
        return as_strings.unpivot(
            "line_id", list(columns), "column_name", value_col
        ).distinct()

    unpivoted = unpivot_values(fact, "stored_value"), unpivot_values(
        staged, "staged_value"
    )
    joined = unpivoted[0].join(unpivoted[1], ["line_id", "column_name"])
    return joined.where(~col("stored_value").eqNullSafe(col("staged_value")))
