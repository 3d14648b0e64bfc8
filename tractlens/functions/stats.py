"""Statistical Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the Chebyshev fit of the complementary error function
# (fractional error below 1.2e-7 everywhere), highest order last.
ERFC_COEFFS = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
               0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)


def erfc(x: Column) -> Column:
    """Complementary error function as a built-in expression."""
    ax = F.abs(x)
    t = 1.0 / (1.0 + 0.5 * ax)
    poly = F.lit(ERFC_COEFFS[-1])
    for c in reversed(ERFC_COEFFS[1:-1]):
        poly = c + t * poly
    poly = ERFC_COEFFS[0] + t * poly
    y = t * F.exp(-ax * ax + poly)
    return F.when(x >= 0, y).otherwise(2.0 - y)


def normal_upper_tail(z: Column) -> Column:
    """P(Z > z) for a standard normal variable: 0.5 * erfc(z / sqrt(2))."""
    return 0.5 * erfc(z / F.sqrt(F.lit(2.0)))


def katz_interval(ratio: Column, se_log: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Confidence bounds of a ratio from the standard error of its log."""
    return F.exp(F.ln(ratio) - z * se_log), F.exp(F.ln(ratio) + z * se_log)
