"""Special functions as native column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)
_SHIFT = 16


def log_gamma(x: Column) -> Column:
    """ln Γ(x) for x >= 1.

    The argument is shifted up by 16 with the recurrence
    Γ(x) = Γ(x + 16) / (x (x + 1) ... (x + 15)), and ln Γ(z) for z >= 17 is taken
    from Stirling's series to the z^-7 term (absolute error below 1e-13).
    """
    z = x + _SHIFT
    prod = x
    for j in range(1, _SHIFT):
        prod = prod * (x + j)
    series = 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5) - 1 / (1680 * z ** 7)
    return (z - 0.5) * F.ln(z) - z + _HALF_LOG_2PI + series - F.ln(prod)


def log_choose(n: Column, k: Column) -> Column:
    """ln C(n, k) for integers 0 <= k <= n."""
    nd, kd = n.cast("double"), k.cast("double")
    return log_gamma(nd + 1) - log_gamma(kd + 1) - log_gamma(nd - kd + 1)
