"""Regression of units and profit per order line on the discount."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, var_pop, when

from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import is_finite, safe_divide
from orderline.warehouse.star import StarSchema

# A slope this close to 0 is floating-point noise.
_EPSILON = 1e-9


def fit_discount_response(star: StarSchema) -> DataFrame:
    """Fit least-squares slopes of units and profit on the discount percent, per category.

    Product fixed effects ensure that only lines of the same product are compared, so expensive
    products with large discounts do not confound the estimate. The slope is the sum of the
    products' co-moments over the sum of their squared deviations, which takes two aggregations and
    no solver. It is null if no product's discount varies, and measures association, not causation.
    """
    is_valid = all_not_null("product_id", "quantity", "profit") & is_finite(
        "discount_pct"
    )
    product_stats = (
        star.fact.where(is_valid)
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"),
            var_pop("discount_pct").alias("discount_variance"),
            *[
                covar_pop("discount_pct", name).alias(name)
                for name in ("quantity", "profit")
            ],
        )
    )

    def slope(covariance_col: str) -> Column:
        line_count = col("lines")
        pooled = safe_divide(
            F.sum(line_count * col(covariance_col)),
            F.sum(line_count * col("discount_variance")),
        )
        return when(F.abs(pooled) <= _EPSILON, 0.0).otherwise(pooled)

    return (
        star.describe(product_stats, "category", hot_keys=False)
        .groupBy("category")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("product_count"),
            slope("quantity").alias("units_per_point"),
            slope("profit").alias("profit_per_point"),
        )
    )
