"""Tail probabilities of the standard normal distribution, on a log scale.

Spark has no error function, and the probability itself underflows beyond |z| = 38. With
t = 2 / (2 + x), log erfc(x) is log(t) - x^2 plus a smooth function of t on [0, 1]. A single
interpolating polynomial approximates that function to about 1e-13 for every x >= 0.
"""

import math
from functools import cache, reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_DEGREE = 22
_ERFC_UNDERFLOW_THRESHOLD = 25.0


def _scaled_erfc(x: float) -> float:
    """Compute erfc(x) * exp(x^2), using an asymptotic series to avoid underflow and overflow."""
    if x < _ERFC_UNDERFLOW_THRESHOLD:
        return math.erfc(x) * math.exp(x * x)
    terms = np.cumprod([-(2 * k - 1) / (2 * x * x) for k in range(1, 9)])
    return (1 + terms.sum()) / (x * math.sqrt(math.pi))


@cache
def _coefficients() -> list[float]:
    """Return the coefficients of the polynomial in 2t - 1, highest power first."""

    def compute_remainder(nodes: np.ndarray) -> list[float]:
        return [math.log(_scaled_erfc(2 / t - 2) / t) for t in (nodes + 1) / 2]

    chebyshev = np.polynomial.chebyshev
    return chebyshev.cheb2poly(chebyshev.chebinterpolate(compute_remainder, _DEGREE))[
        ::-1
    ].tolist()


def two_sided_mlogp(z: Column) -> Column:
    """Return -log10 of the two-sided p-value of the z-score `z`."""
    x = F.abs(z) / math.sqrt(2)
    t = 2 / (2 + x)
    scaled_t = 2 * t - 1
    remainder = reduce(
        lambda acc, coefficient: acc * scaled_t + coefficient, _coefficients()
    )
    return (x * x + F.log1p(x / 2) - remainder) / math.log(10)
