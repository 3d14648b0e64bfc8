"""Planar polygon area and centroid, one row per polygon.

Each ring is cut into edges with ``inline(arrays_zip(...))`` (a generator
that stays in generated code), the shoelace terms are plain arithmetic on
the edge rows, and one aggregation per polygon sums them. Edge rows of a
polygon are produced in the same task, so partial aggregation reduces them
to one row per polygon before the shuffle.

Coordinates are taken relative to each ring's first point, which keeps the
products small and the sums accurate; the shift is added back linearly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def polygon_stats(df: DataFrame, keys: Sequence[str], rings: str = "rings") -> DataFrame:
    """``keys`` plus ``area`` (signed, square degrees; holes subtract),
    ``cent_lon`` and ``cent_lat`` (null when the area is 0). Rings of fewer
    than four points add nothing; ``keys`` must identify a row."""
    per_ring = df.select(*keys, F.explode_outer(rings).alias("_ring"))
    n = F.size("_ring")
    edges = per_ring.select(
        *keys, F.col("_ring")[0]["lon"].alias("_x0"), F.col("_ring")[0]["lat"].alias("_y0"),
        F.when(n >= 4, F.arrays_zip(F.slice("_ring", 1, n - 1).alias("a"),
                                    F.slice("_ring", 2, n - 1).alias("b"))).alias("_e"))
    edges = edges.select(*keys, "_x0", "_y0", F.inline_outer("_e"))
    ax, ay = F.col("a.lon") - F.col("_x0"), F.col("a.lat") - F.col("_y0")
    bx, by = F.col("b.lon") - F.col("_x0"), F.col("b.lat") - F.col("_y0")
    cross = ax * by - bx * ay
    terms = edges.select(*keys, cross.alias("_c"),
                         ((ax + bx) * cross + 3 * cross * F.col("_x0")).alias("_mx"),
                         ((ay + by) * cross + 3 * cross * F.col("_y0")).alias("_my"))
    sums = terms.groupBy(*keys).agg(F.coalesce(F.sum("_c"), F.lit(0.0)).alias("_a2"),
                                    F.sum("_mx").alias("_mx"), F.sum("_my").alias("_my"))
    a2 = F.col("_a2")
    return sums.select(*keys, (a2 / 2).alias("area"),
                       F.when(a2 != 0, F.col("_mx") / (3 * a2)).alias("cent_lon"),
                       F.when(a2 != 0, F.col("_my") / (3 * a2)).alias("cent_lat"))
