"""Sampling of table counts for the Pitman-Yor Chinese restaurant process.

The customers of a dish are seated at one or more tables. A customer joins an existing table with
weight equal to its size minus the discount, or opens a new one with a weight determined by the rest
of the hierarchy. Predictions depend only on the table count, so a Gibbs step resamples the seating
of a whole dish at once and stores only that count. The total weight of all seating arrangements of
c customers at t tables is S(c, t) times the new-table weight to the power of t, where S is a
generalized Stirling number (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006).
"""

import numpy as np

MAX_EXACT_CUSTOMERS = 512

_CELLS_PER_BATCH = 1 << 20
_BISECTION_ITERATIONS = 60
_FINITE_DIFFERENCE_STEP = 1e-3
_MIN_NORMAL_VARIANCE = 4


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Return log S(c, t) at [c, t], the log total weight of seating c customers at t tables."""
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[0, 0] = 0
    for n in range(max_customers):
        tables = np.arange(1, n + 1)
        log_join_weights = log_stirling[n, tables] + np.log(n - discount * tables)
        log_stirling[n + 1, 1:] = log_stirling[n, :-1]
        log_stirling[n + 1, tables] = np.logaddexp(
            log_stirling[n + 1, tables], log_join_weights
        )
    return log_stirling


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the table count of each dish, given its customer count and new-table weight.

    Exact Stirling numbers are used up to ``MAX_EXACT_CUSTOMERS``. Above that, a saddle-point
    approximation gives the mean and variance of the sampling distribution.
    """
    weights = np.maximum(weights, np.finfo(np.float32).tiny)
    log_stirling = log_stirling_numbers(
        min(customers.max(initial=1), MAX_EXACT_CUSTOMERS), discount
    )
    tables = np.ones(len(customers), np.int64)
    for bucket_max in 2 ** np.arange(1, MAX_EXACT_CUSTOMERS.bit_length()):
        dish_indices = np.flatnonzero(
            (customers > bucket_max // 2) & (customers <= bucket_max)
        )
        for start in range(0, len(dish_indices), _CELLS_PER_BATCH // bucket_max):
            batch = dish_indices[start : start + _CELLS_PER_BATCH // bucket_max]
            logits = log_stirling[:, 1 : bucket_max + 1][customers[batch]]
            logits += np.log(weights[batch])[:, None] * np.arange(logits.shape[1])
            cum_weights = np.exp(logits - logits.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            tables[batch] += (
                cum_weights < cum_weights[:, -1:] * rng.random((len(batch), 1))
            ).sum(axis=1)
    use_approx = customers > MAX_EXACT_CUSTOMERS
    tables[use_approx] = _sample_approx_table_counts(
        customers[use_approx] - 1, weights[use_approx], discount, rng
    )
    return tables


def _sample_approx_table_counts(
    other_customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return one table for the first customer plus a moment-matched sample for the others."""
    scale_factors = np.exp([-_FINITE_DIFFERENCE_STEP, 0, _FINITE_DIFFERENCE_STEP])[
        :, None
    ]
    below, middle, above = _log_total_weight(
        other_customers, weights * scale_factors, discount
    )
    mean = ((above - below) / (2 * _FINITE_DIFFERENCE_STEP)).clip(0, other_customers)
    variance = ((above - 2 * middle + below) / _FINITE_DIFFERENCE_STEP**2).clip(0)
    normal_samples = (
        rng.normal(mean, np.sqrt(variance))
        .round()
        .clip(0, other_customers)
        .astype(np.int64)
    )
    binomial_samples = rng.binomial(other_customers, mean / other_customers)
    return 1 + np.where(
        variance > _MIN_NORMAL_VARIANCE, normal_samples, binomial_samples
    )


def _log_total_weight(
    other_customers: np.ndarray, weights: np.ndarray, discount: float
) -> np.ndarray:
    """Approximate the log total weight of all seatings, up to a term independent of ``weights``.

    The total is a coefficient of (1 - z) ** (d - 1) * exp(weight * (1 - (1 - z) ** d) / d), the
    generating function of the first table and all others. The saddle point is found by bisection
    on log(u), where u = z / (1 - z).
    """
    low = np.full(weights.shape, -100.0)
    high = np.full(weights.shape, 100.0)
    for _ in range(_BISECTION_ITERATIONS):
        u = np.exp(middle := (low + high) / 2)
        is_too_high = (
            u * (weights * (1 + u) ** -discount + 1 - discount) > other_customers
        )
        low = np.where(is_too_high, low, middle)
        high = np.where(is_too_high, middle, high)
    log_generating_fn = (1 - discount) * np.log1p(u) - weights * np.expm1(
        -discount * np.log1p(u)
    ) / discount
    other_tables_term = weights * (1 + u) ** -discount * (1 + (1 - discount) * u)
    curvature = u * (other_tables_term + (1 - discount) * (1 + u))
    return log_generating_fn + other_customers * np.log1p(1 / u) - np.log(curvature) / 2
