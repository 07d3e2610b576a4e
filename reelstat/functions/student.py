"""Quantiles of Student's t distribution, for confidence bands."""

from __future__ import annotations

from math import exp, lgamma, log, sqrt

DEPTH = 400  # levels of the continued fraction


def incomplete_beta(a: float, b: float, x: float) -> float:
    """The regularised incomplete beta function I_x(a, b), by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):  # converges quickly on the other side only
        return 1 - incomplete_beta(b, a, 1 - x)
    fraction = 1.0
    for m in range(DEPTH, -1, -1):
        fraction = 1 + (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)) / fraction
        fraction = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / fraction
    return exp(lgamma(a + b) - lgamma(a) - lgamma(b) + a * log(x) + b * log(1 - x)) / a / fraction


def t_quantile(p: float, freedom: float) -> float:
    """The value that a t-distributed number stays below with probability ``p`` (0.5 to 1)."""
    low, high = 0.0, 1.0  # of freedom / (freedom + t^2); both tails together have I_x(freedom / 2, 1 / 2)
    for _ in range(200):
        x = (low + high) / 2
        low, high = (x, high) if incomplete_beta(freedom / 2, 0.5, x) < 2 * (1 - p) else (low, x)
    return sqrt(freedom * (1 - low) / low)
