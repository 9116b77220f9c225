"""Cutting-stock solver for a histogram of lengths, using column generation (Gilmore and Gomory, 1961).

A *pattern* specifies how many pieces of each size are packed into one sequence. Runtime depends on the number of sizes
and on the capacity, not on the number of pieces.
"""

import numpy as np

from tripstrata.errors import ConvergenceError

EPSILON = 1e-7
MAX_PRICING_ROUNDS = 5000
POOLED_PRICING_ROUNDS = 3
MIN_BOLDNESS = 0.05


def choose_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> np.ndarray:
    """Greedily select at most ``max_classes`` of the ascending lengths to limit padding from rounding the rest up."""
    sizes = lengths.copy()
    counts = counts.astype(np.float64)
    while len(sizes) > max_classes:
        merge_index = np.argmin(counts[:-1] * np.diff(sizes))
        counts[merge_index + 1] += counts[merge_index]
        sizes = np.delete(sizes, merge_index)
        counts = np.delete(counts, merge_index)
    return sizes


def price_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Find the highest-value pattern containing each size by solving an unbounded knapsack with dynamic programming."""
    best_values = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for piece, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_values[size]:
            continue
        while size <= capacity:
            candidate_values = best_values[:-size] + price
            np.putmask(last_piece[size:], candidate_values > best_values[size:], piece)
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            size, price = 2 * size, 2 * price

    patterns = np.eye(len(sizes))
    active = np.arange(len(sizes))
    free_space = capacity - sizes
    while (fits := last_piece[free_space] >= 0).any():
        active = active[fits]
        free_space = free_space[fits]
        patterns[active, last_piece[free_space]] += 1
        free_space = free_space - sizes[last_piece[free_space]]
    return patterns


class _Basis:
    """A simplex basis of one pattern per size, with its inverse matrix. Initially each pattern holds a single piece."""

    def __init__(self, n_sizes: int) -> None:
        self.patterns = np.eye(n_sizes)
        self.inverse = np.eye(n_sizes)

    def dual_prices(self) -> np.ndarray:
        return self.inverse.sum(axis=0)

    def replace(self, leaving: int, pattern: np.ndarray) -> None:
        direction = self.inverse @ pattern
        pivot_row = self.inverse[leaving] / direction[leaving]
        self.inverse -= np.outer(direction, pivot_row)
        self.patterns[leaving], self.inverse[leaving] = pattern, pivot_row

    def take_in(self, pattern: np.ndarray, demand: np.ndarray) -> None:
        """Pivot the pattern into the basis, choosing the leaving pattern by the minimum ratio test."""
        solution = (self.inverse @ demand).clip(0)
        direction = self.inverse @ pattern
        ratios = np.divide(
            solution,
            direction,
            out=np.full(len(solution), np.inf),
            where=direction > EPSILON,
        )
        self.replace(ratios.argmin(), pattern)


def _build_greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> _Basis:
    """Build an initial basis, seeding each pattern with the largest size left and using it until a size runs out."""
    basis = _Basis(len(sizes))
    unmet_demand = demand.astype(np.float64)
    remaining = np.arange(len(sizes))
    while len(remaining):
        pattern = np.zeros(len(sizes))
        # Slightly favour large pieces so that small ones remain to fill gaps in later patterns.
        pattern[remaining] = price_patterns(
            sizes[remaining], sizes[remaining] ** 1.001, capacity
        )[-1]
        included = np.flatnonzero(pattern)
        bottleneck = included[np.argmin(unmet_demand[included] / pattern[included])]
        unmet_demand -= pattern * (unmet_demand[bottleneck] / pattern[bottleneck])
        remaining = remaining[remaining != bottleneck]
        basis.replace(bottleneck, pattern)
    return basis


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation: return patterns and fractional counts that meet the demand with the fewest sequences.

    The revised simplex method pivots in patterns whose value at the dual prices exceeds one sequence. It stops when
    the relative gap to the best dual bound is within ``tolerance``. Dual prices oscillate, so pricing smooths them
    towards the best duals so far, and uses the raw duals only when that finds no improving pattern (Wentges, 1997).
    """
    # Perturb the demand slightly to break ties that could make the simplex method cycle.
    perturbed_demand = demand * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    basis = _build_greedy_basis(sizes, perturbed_demand, capacity)
    pool = np.zeros((0, len(sizes)))
    best_duals = sizes / capacity
    step_size = MIN_BOLDNESS
    for _ in range(MAX_PRICING_ROUNDS):
        prices = best_duals + step_size * (basis.dual_prices().clip(0) - best_duals)
        candidates = price_patterns(sizes, prices, capacity)
        best_duals = max(
            best_duals, prices / (candidates @ prices).max(), key=perturbed_demand.dot
        )
        if basis.dual_prices() @ perturbed_demand <= (best_duals @ perturbed_demand) * (
            1 + tolerance
        ):
            return basis.patterns.astype(np.int64), np.maximum(
                basis.inverse @ demand, 0
            )
        pool = np.vstack([candidates, pool[: POOLED_PRICING_ROUNDS * len(sizes)]])
        step_size = min(2 * step_size, 1)
        while (values := pool @ basis.dual_prices()).max() > 1 + EPSILON:
            basis.take_in(pool[values.argmax()], perturbed_demand)
            step_size = MIN_BOLDNESS
    raise ConvergenceError(
        f"the packing patterns still improved after {MAX_PRICING_ROUNDS} pricings"
    )


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer counts that exactly meet the demand for each of the ascending sizes.

    The LP solution is rounded down. Residual demand goes to one extra copy of the patterns with the largest fractional
    parts, and any remaining pieces are packed largest first.
    """
    patterns, solution = solve_relaxation(sizes, demand, capacity)
    plan, unmet_demand = [], demand.astype(np.int64)

    def add_pattern(pattern: np.ndarray, max_count: float) -> None:
        if count := int(
            min(max_count, (unmet_demand[pattern > 0] // pattern[pattern > 0]).min())
        ):
            plan.append((pattern, count))
            unmet_demand[:] -= count * pattern

    floored_counts = np.floor(solution + 1e-6)
    for pattern, count in zip(patterns, floored_counts):
        add_pattern(pattern, count)
    for index in np.argsort(floored_counts - solution, kind="stable"):
        add_pattern(patterns[index], np.rint(solution[index] - floored_counts[index]))
    while unmet_demand.any():
        pattern, free_space = np.zeros_like(unmet_demand), capacity
        for piece in np.flatnonzero(unmet_demand)[::-1]:
            pattern[piece] = min(unmet_demand[piece], free_space // sizes[piece])
            free_space -= pattern[piece] * sizes[piece]
        add_pattern(pattern, np.inf)
    return plan
