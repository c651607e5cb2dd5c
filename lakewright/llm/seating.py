"""Gibbs sampling of table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables serving each dish. Each sample therefore
reseats all customers of a dish at once, marginalizing over their arrangements (Buntine and Hutter, "A Bayesian View of
the Poisson-Dirichlet Process"). Given T tables serving other dishes and this dish's parent probability p, its c
customers occupy t tables with probability proportional to

    S(c, t) * p^t * (strength + discount * T) * ... * (strength + discount * (T + t - 1)),

where S is a generalized Stirling number. The cost per sample is bounded regardless of the number of customers.
"""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

# Sampling is exact up to this many customers. Above it, the distribution is approximately normal.
MAX_EXACT_CUSTOMERS = 512
BISECTION_STEPS = 50
LONG_ROW_THRESHOLD = 256


@lru_cache(maxsize=4)
def log_stirling(customers: int, discount: float) -> np.ndarray:
    """Return a matrix whose [c, t] entry is log S(c, t), the log total weight of seating c customers at t tables."""
    log_weights = np.full((customers + 1, customers + 1), -np.inf)
    log_weights[0, 0] = 0
    for n_seated in range(customers):
        tables = np.arange(1, n_seated + 1)
        log_existing_table = log_weights[n_seated, tables] + np.log(
            n_seated - discount * tables
        )
        log_weights[n_seated + 1, tables] = np.logaddexp(
            log_existing_table, log_weights[n_seated, tables - 1]
        )
        log_weights[n_seated + 1, n_seated + 1] = 0
    return log_weights


def estimate_discount(n_singletons: int, n_doubletons: int) -> float:
    """Estimate the discount by leave-one-out (Ney, Essen and Kneser, 1994) from dishes with one and two customers."""
    return min(
        max((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2), 0.05), 0.95
    )


def _cumsum_rows(values: np.ndarray) -> np.ndarray:
    """Compute `cumsum` along axis 0 in place. Long rows are added as vectors, since NumPy would go column by column."""
    if values.shape[1] < LONG_ROW_THRESHOLD:
        return np.cumsum(values, axis=0, out=values)
    for prev_row, row in pairwise(values):
        row += prev_row
    return values


@dataclass(frozen=True)
class PitmanYorProcess:
    """Hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def predictive(
        self, dish_customers, dish_tables, customers, tables, parent_prob
    ) -> np.ndarray:
        """Return the predictive probability of a dish, given its probability under the parent distribution."""
        discounted_count = dish_customers - self.discount * dish_tables
        return (
            discounted_count + (self.strength + self.discount * tables) * parent_prob
        ) / (self.strength + customers)

    def _weigh_all(
        self, stirling, customers, new_table_weight, parent_prob, uniform
    ) -> np.ndarray:
        # Use one row per table count so that every step is vectorized over many contiguous dishes.
        prev_tables = np.arange(customers.max())[:, None]
        weights = new_table_weight + self.discount * prev_tables
        weights *= parent_prob
        _cumsum_rows(np.log(weights, out=weights))
        min_customers = customers.min()
        weights += stirling[
            min_customers : len(prev_tables) + 1, 1 : len(prev_tables) + 1
        ].T.take(customers - min_customers, axis=1)
        weights -= weights.max(axis=0)
        cumulative = _cumsum_rows(np.exp(weights, out=weights))
        return 1 + (cumulative < uniform * cumulative[-1]).sum(axis=0)

    def _near_mode(
        self, customers, new_table_weight, parent_prob, u1, u2
    ) -> np.ndarray:
        """Sample table counts from a normal approximation around the mode.

        S(c, t) is c!/t! times the c-th coefficient of f(x)^t, where f = (1 - (1 - x)^d) / d. At the saddle point x
        for t, adding a table multiplies S by about f(x) / t. This ratio gives the mode and the curvature.
        """

        def compute_tables_and_log_odds(
            logit_x: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray]:
            log_one_minus_x = -np.logaddexp(0, logit_x)
            f = -np.expm1(self.discount * log_one_minus_x) / self.discount
            tables = (
                customers
                * f
                * np.exp((1 - self.discount) * log_one_minus_x)
                / -np.expm1(log_one_minus_x)
            )
            return tables, np.log(
                parent_prob * f * (new_table_weight + self.discount * tables) / tables
            )

        low = np.full(len(customers), -30.0)
        high = np.full(len(customers), 40 / (1 - self.discount))
        for _ in range(BISECTION_STEPS):
            middle = (low + high) / 2
            above_mode = compute_tables_and_log_odds(middle)[1] < 0
            low = np.where(above_mode, middle, low)
            high = np.where(above_mode, high, middle)
        (mode, log_odds), (shifted_tables, shifted_log_odds) = (
            compute_tables_and_log_odds(low),
            compute_tables_and_log_odds(low + 1e-3),
        )
        variance = (mode - shifted_tables) / (shifted_log_odds - log_odds)
        noise = np.sqrt(-2 * np.log(u1) * np.maximum(variance, 0)) * np.cos(
            2 * np.pi * u2
        )
        # The distribution is skewed away from the nearer bound of its support.
        return np.clip(np.rint(mode + 1 - mode / customers + noise), 1, customers)

    def draw_tables(self, customers, other_tables, parent_prob, u1, u2) -> np.ndarray:
        """Sample a table count for each dish, given two independent uniform variates per dish, `u1` and `u2`."""
        tables = np.minimum(customers, 1)
        new_table_weight = self.strength + self.discount * other_tables
        stirling = log_stirling(MAX_EXACT_CUSTOMERS, self.discount)
        for power in range(MAX_EXACT_CUSTOMERS.bit_length() - 1):
            bucket = np.flatnonzero(
                (customers > 1 << power) & (customers <= 2 << power)
            )
            for start in range(0, len(bucket), batch_size := 1 << 17 - power):
                idx = bucket[start : start + batch_size]
                tables[idx] = self._weigh_all(
                    stirling,
                    customers[idx],
                    new_table_weight[idx],
                    parent_prob[idx],
                    u1[idx],
                )
        idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
        tables[idx] = self._near_mode(
            customers[idx], new_table_weight[idx], parent_prob[idx], u1[idx], u2[idx]
        )
        return tables
