"""Adjusted effects of shipping mode, destination and month on lateness.

Lateness is fitted as an intercept plus one effect per factor, by least squares with a ridge penalty
that shrinks the effects of small groups towards 0.

Destination cardinality is unbounded, but given the other effects, each destination's effect is just
its shrunken mean residual, so those stay on the executors. Only the intercept and the effects of
the few modes and months are held on the driver and solved for by conjugate gradients. Each
iteration is one Spark job over order counts per mode, destination and month.
"""

import logging
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit

from orderline.errors import NotConvergedError
from orderline.functions.nulls import all_not_null
from orderline.functions.numbers import safe_divide
from orderline.operators.frames import union_with_label
from orderline.sources.workspace import checkpoint
from orderline.warehouse.star import StarSchema

log = logging.getLogger(__name__)

# The intercept (`constant`) is handled as a factor with one level and no penalty.
_LOW_CARDINALITY_FACTORS = ("constant", "shipping_id", "month")


def adjusted_late_effects(
    star: StarSchema,
    penalty: float = 30.0,
    tolerance: float = 1e-9,
    max_steps: int = 200,
) -> DataFrame:
    """Return the late share per factor and level, both observed and adjusted for other factors.

    `adjusted_late_share` is the mean fitted value if every order had this level and kept its other
    levels. Raises `NotConvergedError` if the solver does not converge within `max_steps`.
    """
    orders = star.orders().where((col("is_eligible") == 1) & all_not_null("order_date"))
    cells = checkpoint(
        star.describe(orders, "month")
        .groupBy("shipping_id", "geography_id", "month")
        .agg(count("*").alias("orders"), F.sum("is_late").alias("late"))
        .withColumn("constant", lit(0))
    )
    system = _ReducedSystem(cells, penalty)
    effects = conjugate_gradients(
        system.times, system.right_side, system.preconditioner(), tolerance, max_steps
    )

    # The intercept is unpenalized, so the mean fitted value equals the observed late share.
    # Giving every order one level shifts it by that level's effect minus the factor's mean effect.
    mean_effects = system.same_factor @ (system.shares * effects)
    adjusted = system.late_share + effects - mean_effects
    residual_sum = F.sum(col("late") - col("orders") * system.fitted(effects))
    adjusted_shares = {
        "shipping_id": system.value_of("shipping_id", adjusted),
        "geography_id": float(system.shares @ effects)
        + residual_sum / (F.sum("orders") + penalty),
        "month": system.value_of("month", adjusted),
    }
    factor_summaries = {
        factor: cells.groupBy(factor)
        .agg(
            F.sum("orders").alias("order_count"),
            safe_divide(F.sum("late"), F.sum("orders")).alias("late_share"),
            share.alias("adjusted_late_share"),
        )
        .withColumnRenamed(factor, "level")
        for factor, share in adjusted_shares.items()
    }
    return union_with_label("factor", factor_summaries)


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> np.ndarray:
    """Solve a positive definite system `matvec(x) = rhs` by preconditioned conjugate gradients."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = correction = np.linalg.solve(preconditioner, residual)
    steps = 0
    while not np.abs(correction).max(initial=0) <= tolerance:
        if steps == max_steps:
            raise NotConvergedError(
                f"The effects had not settled after {max_steps} steps"
            )
        steps += 1
        product = matvec(direction)
        rho = residual @ correction
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        correction = np.linalg.solve(preconditioner, residual)
        direction = correction + (residual @ correction) / rho * direction
    log.info("The effects settled after %d steps", steps)
    return solution


class _ReducedSystem:
    """The normal equations of the low-cardinality factors, with destination effects eliminated."""

    def __init__(self, cells: DataFrame, penalty: float):
        self._cells, self._penalty = cells, penalty
        orders, late = col("orders"), col("late")
        sums = self._level_sums(
            orders, late, self._unexplained(orders), self._unexplained(late)
        )
        self._levels = list(sums)
        self._counts, late_counts, self._free, self.right_side = np.reshape(
            list(sums.values()), (-1, 4)
        ).T

        factors = np.array([factor for factor, _ in self._levels], dtype=str)
        self._is_constant = factors == "constant"
        total_orders = max(self._counts @ self._is_constant, 1)
        self.same_factor = factors[:, None] == factors
        self.shares = self._counts / total_orders
        self.late_share = late_counts @ self._is_constant / total_orders

    def times(self, effects: np.ndarray) -> np.ndarray:
        """Multiply the system matrix by `effects`."""
        sums = self._level_sums(self._unexplained(col("orders") * self.fitted(effects)))
        unpenalized_product = np.array([sums[level][0] for level in self._levels])
        return unpenalized_product + self._penalty * ~self._is_constant * effects

    def preconditioner(self) -> np.ndarray:
        """Approximate the system matrix by assuming mode, month and destination are independent."""
        diagonal = np.diag(self._counts + self._penalty * ~self._is_constant)
        within_factor = self.same_factor * np.outer(self._counts, self.shares)
        overall = (self._free @ self._is_constant) * np.outer(self.shares, self.shares)
        return diagonal - within_factor + overall

    def fitted(self, effects: np.ndarray) -> Column:
        """Return a cell's fitted late share, excluding its destination effect."""
        return sum(
            self.value_of(factor, effects) for factor in _LOW_CARDINALITY_FACTORS
        )

    def value_of(self, factor: str, values: np.ndarray) -> Column:
        """Look up the entry of `values` for a row's level of `factor`."""
        entries = []
        for (level_factor, level), value in zip(
            self._levels, values.tolist(), strict=True
        ):
            if level_factor == factor:
                entries += [lit(level), lit(value)]
        return create_map(*entries).cast("map<bigint,double>")[col(factor)]

    def _unexplained(self, amount: Column) -> Column:
        """Return the residual of a cell's amount after removing its destination effect."""
        # Window partitions are small: a destination has at most one cell per mode and month.
        window = Window.partitionBy("geography_id")
        effect = F.sum(amount).over(window) / (
            F.sum("orders").over(window) + self._penalty
        )
        return amount - col("orders") * effect

    def _level_sums(self, *amounts: Column) -> dict[tuple[str, int], list[float]]:
        amount_cols = [f"amount_{index}" for index in range(len(amounts))]
        cells = self._cells.select(*_LOW_CARDINALITY_FACTORS, *amounts).toDF(
            *_LOW_CARDINALITY_FACTORS, *amount_cols
        )
        levels = cells.unpivot(
            amount_cols, list(_LOW_CARDINALITY_FACTORS), "factor", "level"
        )
        sums = levels.groupBy("factor", "level").sum(*amount_cols).collect()
        return {(factor, level): values for factor, level, *values in sums}
