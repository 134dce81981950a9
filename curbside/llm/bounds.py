"""Beta distribution functions, used for exact bounds on binomial rates and random projections."""

import math
from itertools import count

_PRECISION = 1e-13
_TINY = 1e-300


def beta_cdf(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function using its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    # The continued fraction converges quickly only below the mean, so use symmetry above it.
    return (
        _lower_tail(x, a, b)
        if x < (a + 1) / (a + b + 2)
        else 1 - _lower_tail(1 - x, b, a)
    )


def beta_quantile(probability: float, a: float, b: float) -> float:
    """Compute the inverse CDF of the beta distribution by bisection, rounding up."""
    low, high = 0.0, 1.0
    while high - low > _PRECISION:
        mid = (low + high) / 2
        low, high = (mid, high) if beta_cdf(mid, a, b) < probability else (low, mid)
    return high


def rate_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the exact (Clopper-Pearson) upper bound on a binomial rate at confidence level ``1 - alpha``."""
    return (
        1.0
        if events >= trials
        else beta_quantile(1 - alpha, events + 1, trials - events)
    )


def _lower_tail(x: float, a: float, b: float) -> float:
    prefactor = (
        math.exp(
            math.lgamma(a + b)
            - math.lgamma(a)
            - math.lgamma(b)
            + a * math.log(x)
            + b * math.log1p(-x)
        )
        / a
    )
    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for step in count(1):
        m = step // 2
        term = (
            (-(a + m) * (a + b + m) if step % 2 else m * (b - m))
            * x
            / ((a + step - 1) * (a + step))
        )
        lentz_c = (1 + term / lentz_c) or _TINY
        lentz_d = 1 / ((1 + term * lentz_d) or _TINY)
        fraction *= lentz_c * lentz_d
        if abs(lentz_c * lentz_d - 1) < _PRECISION:
            break
    return prefactor / fraction
