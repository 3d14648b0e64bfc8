"""Rates, shares and scaling over grouped data.

All aggregates are algebraic (sums and counts), so Spark combines them map
side before any shuffle; a group holding a third of the rows costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weighted_mean(value: Column | str, weight: Column | str, keep_null_values: bool = True) -> Column:
    """Aggregate ``sum(value*weight) / sum(weight)``.

    With ``keep_null_values`` (the published rule) a row whose value is
    null still adds its weight to the denominator; a null weight adds to
    neither sum. A zero or missing denominator gives null.
    """
    v, w = _c(value), _c(weight)
    num = F.sum(v * w)
    den = F.sum(w) if keep_null_values else F.sum(F.when(v.isNotNull(), w))
    return F.try_divide(num, F.when(den != 0, den))


def share(part: Column, whole: Column, scale: float = 100.0) -> Column:
    """``scale * part / whole``, null when ``whole`` is zero or null."""
    return F.try_divide(F.lit(scale) * part, F.when(whole != 0, whole))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def minmax_scale(df: DataFrame, columns: dict[str, Column | str], scale: float = 100.0) -> DataFrame:
    """Add one min-max scaled column per entry: ``scale*(x-min)/(max-min)``,
    null when max equals min or x is null.

    The extremes are one global aggregate row joined back by broadcast (one
    row is a fixed size), never a whole-table window.
    """
    df = df.persist()  # read by the extremes and by the scaling pass
    exprs = []
    for name, c in columns.items():
        x = _c(c)
        exprs += [F.min(x).alias(f"_min_{name}"), F.max(x).alias(f"_max_{name}")]
    joined = attach_totals(df, df.agg(*exprs))
    scaled = {}
    for name, c in columns.items():
        x, lo, hi = _c(c), F.col(f"_min_{name}"), F.col(f"_max_{name}")
        scaled[name] = F.when(hi != lo, F.lit(scale) * (x - lo) / (hi - lo))
    return joined.withColumns(scaled).drop(*[f"_min_{n}" for n in columns],
                                           *[f"_max_{n}" for n in columns])


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (``df.agg(...)``) to every
    row of ``df`` through a broadcast hash join on a constant key; a global
    aggregate has exactly one row, so the broadcast side has a fixed size."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))


def mean_null_as_zero(cols: Sequence[Column | str]) -> Column:
    """Mean of the columns with a null counting as 0."""
    total = None
    for c in cols:
        t = F.coalesce(_c(c), F.lit(0.0))
        total = t if total is None else total + t
    return total / len(cols)


def round_half_up(x: Column, digits: int) -> Column:
    """Round half away from zero (decimal rounding of the printed value)."""
    return F.round(x, digits)
