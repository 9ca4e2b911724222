"""Column generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

The input is a histogram: `demand[w]` items of width `w` must be packed into as few bins as
possible, each of capacity `len(demand) - 1`. A pattern is one way to fill a bin, given as item
counts per width. The running time depends only on the capacity, not on the number of items.
"""

from collections.abc import Iterator

import numpy as np

Plan = list[tuple[np.ndarray, int]]

_EPSILON = 1e-9
_RELATIVE_GAP = 1e-4
_MAX_PRICINGS = 100


def plan_bins(demand: np.ndarray) -> Plan:
    """Return (pattern, bin count) pairs that satisfy the demand exactly.

    Bin counts from the LP relaxation are rounded down, then up where enough items remain. The few
    leftover items are packed with first-fit decreasing.
    """
    remaining = demand.astype(np.int64)
    patterns, counts = solve_relaxation(remaining)
    plan = []
    for pattern, count in zip(patterns, counts, strict=True):
        _add_bins(plan, remaining, pattern, int(count + _EPSILON))

    rounded_down = plan + _first_fit_decreasing(remaining)
    fractions = (counts + _EPSILON) % 1
    for index in np.argsort(-fractions, kind="stable"):
        _add_bins(plan, remaining, patterns[index], round(fractions[index]))
    rounded_up = plan + _first_fit_decreasing(remaining)
    return min(
        rounded_up, rounded_down, key=lambda candidate: sum(n for _, n in candidate)
    )


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for the fewest bins, returning patterns and fractional bin counts.

    Uses the revised simplex method without enumerating all patterns: dual prices assign each width
    a value, and a knapsack subproblem finds patterns with negative reduced cost. Every iteration
    satisfies the demand exactly. Stops once the optimality gap is provably within 0.01 percent, or
    after `_MAX_PRICINGS` pricing rounds, beyond which improvements are negligible.
    """
    capacity = len(demand) - 1
    widths = np.flatnonzero(demand)
    quantities = demand[widths].astype(float)
    basis, counts = _build_greedy_basis(widths, quantities, capacity)
    inverse = np.linalg.inv(basis.T)
    duals = inverse.sum(axis=0)
    lower_bound = quantities @ widths / capacity

    for _ in range(min(_MAX_PRICINGS, 8 * len(widths))):
        columns = _solve_pricing_problem(widths, duals, capacity)
        lower_bound = max(lower_bound, counts.sum() / (columns @ duals).max())
        if counts.sum() <= lower_bound * (1 + _RELATIVE_GAP):
            break
        for column in _iter_improving_columns(columns, duals):
            nonzero = np.flatnonzero(column)
            direction = inverse[:, nonzero] @ column[nonzero]
            eligible = np.flatnonzero(direction > 1e-7)
            leaving = eligible[
                np.argmin((counts[eligible] + _EPSILON) / direction[eligible])
            ]
            row = inverse[leaving] / direction[leaving]
            step = counts[leaving] / direction[leaving]
            duals -= (column @ duals - 1) * row
            inverse -= np.outer(direction, row)
            counts = np.maximum(counts - step * direction, 0)
            basis[leaving], inverse[leaving], counts[leaving] = column, row, step

    patterns = np.zeros((len(widths), capacity + 1), np.int64)
    patterns[:, widths] = basis
    return patterns, counts


def _build_greedy_basis(
    widths: np.ndarray, quantities: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis, packing widest first and using each pattern until a width runs out."""
    basis = np.zeros((len(widths), len(widths)))
    counts = np.zeros(len(widths))
    remaining, available_widths = quantities.copy(), dict(enumerate(widths.tolist()))
    for row, pattern in enumerate(basis):
        free_space = capacity
        for index, width in reversed(available_widths.items()):
            pattern[index], free_space = divmod(free_space, width)
        counts[row], exhausted = min(
            (remaining[i] / pattern[i], i) for i in np.flatnonzero(pattern)
        )
        remaining = np.maximum(remaining - counts[row] * pattern, 0)
        del available_widths[exhausted]
    return basis, counts


def _solve_pricing_problem(
    widths: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each width."""
    best_value = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(widths)))
    for size in range(widths[0], capacity + 1):
        feasible = widths[: np.searchsorted(widths, size, "right")]
        values = best_value[size - feasible] + duals[: len(feasible)]
        best = values.argmax()
        if values[best] > 0:
            best_value[size], patterns[size] = (
                values[best],
                patterns[size - feasible[best]],
            )
            patterns[size, best] += 1
    return patterns[capacity - widths] + np.eye(len(widths))


def _iter_improving_columns(
    columns: np.ndarray, duals: np.ndarray
) -> Iterator[np.ndarray]:
    """Repeatedly yield the best improving column. The caller updates `duals` in place."""
    for _ in range(len(columns)):
        values = columns @ duals
        if values.max() <= 1 + _EPSILON:
            return
        yield columns[values.argmax()]


def _add_bins(
    plan: Plan, remaining: np.ndarray, pattern: np.ndarray, max_bins: int
) -> None:
    """Add up to `max_bins` bins of `pattern` to `plan`, limited by and deducted from `remaining`."""
    nonzero = np.flatnonzero(pattern)
    num_bins = int(min(max_bins, (remaining[nonzero] // pattern[nonzero]).min()))
    if num_bins:
        plan.append((pattern, num_bins))
        remaining -= num_bins * pattern


def _first_fit_decreasing(demand: np.ndarray) -> Plan:
    plan, remaining = [], demand.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = len(remaining) - 1
        for width in np.flatnonzero(remaining)[::-1].tolist():
            if width <= free_space:
                pattern[width] = min(remaining[width], free_space // width)
                free_space -= width * int(pattern[width])
        _add_bins(plan, remaining, pattern, remaining.max())
    return plan
