"""Nearest-facility and within-radius joins on a grid of cells.

Neither side is assumed small: facilities and tracts both grow with the
data. Instead of pairing every unit with every target, both sides are
keyed by grid cells and joined on the cell id, so each unit meets only the
targets around it.

* ``nearest_planar``: nearest target by squared degree distance. Each round
  joins the unresolved units to the targets of their 3x3 cell block; a
  unit whose best candidate is closer than one cell width is final (any
  target outside the block is at least that far). The rest go to the next
  round with wider cells, until every unit has its target.
* ``pairs_within``: every (unit, target) pair within a distance in metres
  (fixed, or a per-unit column). The distance becomes a latitude/longitude
  box that provably contains the circle, the box is cut into cells about as
  wide as the distance, and the exact ellipsoidal distance filters the
  candidates.

Targets are first collapsed to distinct points (many facilities share a
location), which shrinks the joined side before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.session import shared_dir
from tractlens.functions.geo import (METERS_PER_DEG_LON_EQUATOR, MIN_METERS_PER_DEG_LAT,
                                     ellipsoid_distance, planar_sq_distance)

# Margin on the search box so that rounding in the distance formula can
# never push a qualifying target outside it.
BOX_MARGIN = 1.001


def _point_targets(targets: DataFrame, tid: str, lon: str, lat: str) -> DataFrame:
    """One row per distinct target point, keeping the smallest id there."""
    return (targets.filter(_placed(lon, lat))
            .groupBy(F.col(lon).alias("_tlon"), F.col(lat).alias("_tlat"))
            .agg(F.min(tid).alias("_tid")))


def _placed(lon: str, lat: str) -> Column:
    """Whether both coordinates are finite numbers."""
    finite = F.lit(float("inf"))
    return (F.abs(F.col(lon)) < finite) & (F.abs(F.col(lat)) < finite)


def _initial_cell(points: DataFrame) -> tuple[float, int]:
    """Cell width giving about one target point per cell, and the number of
    points (one small aggregate)."""
    row = points.agg(F.count(F.lit(1)).alias("n"),
                     F.min("_tlon"), F.max("_tlon"), F.min("_tlat"), F.max("_tlat")).first()
    n = row[0]
    if not n:
        return 1.0, 0
    extent = max(row[2] - row[1], row[4] - row[3], 1e-6)
    return max(extent / math.sqrt(n), 1e-3), n


def nearest_planar(units: DataFrame, targets: DataFrame, unit_id: str, unit_lon: str,
                   unit_lat: str, target_id: str, target_lon: str, target_lat: str,
                   cell: float | None = None) -> DataFrame:
    """Nearest target of every unit by planar degree distance, ties to the
    smallest target id.

    Returns ``unit_id, target_id, target_lon, target_lat, sq_deg`` (the
    target columns named ``_tid``, ``_tlon``, ``_tlat``). Units without
    coordinates, or with no target at all, get no row.
    """
    spark = units.sparkSession
    pts = _point_targets(targets, target_id, target_lon, target_lat).persist()
    s, n = _initial_cell(pts)
    if cell:
        s = cell
    if n == 0:
        pts.unpersist()
        return spark.createDataFrame([], f"{unit_id} string, _tid string, _tlon double, "
                                         f"_tlat double, sq_deg double")
    shared_dir(spark)  # make sure checkpoints have a home
    # the units are read by every round: materialize them once
    todo = (units.filter(_placed(unit_lon, unit_lat))
            .select(F.col(unit_id).alias("_uid"), F.col(unit_lon).alias("_ulon"),
                    F.col(unit_lat).alias("_ulat"))).checkpoint(eager=True)
    done: list[DataFrame] = []
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    while True:
        cells_t = pts.select("*", F.floor(F.col("_tlon") / s).alias("_cx"),
                             F.floor(F.col("_tlat") / s).alias("_cy"))
        probe = todo.select("*", F.explode(offsets).alias("_o")).select(
            "_uid", "_ulon", "_ulat",
            (F.floor(F.col("_ulon") / s) + F.col("_o.dx")).alias("_cx"),
            (F.floor(F.col("_ulat") / s) + F.col("_o.dy")).alias("_cy"))
        cand = F.when(F.col("_tid").isNotNull(), F.struct(
            planar_sq_distance("_ulon", "_ulat", "_tlon", "_tlat").alias("d2"),
            "_tid", "_tlon", "_tlat"))
        # one row per unresolved unit (null best when no target is near);
        # checkpointing cuts the lineage so round k's plan does not carry
        # every earlier round
        best = (probe.join(cells_t, ["_cx", "_cy"], "left")
                .groupBy("_uid", "_ulon", "_ulat").agg(F.min(cand).alias("b"))
                .checkpoint(eager=True))
        # strictly closer than one cell width: no target outside the block
        # can be as close, so neither the distance nor the tie-break changes
        ok = F.coalesce(F.col("b.d2") < s * s, F.lit(False))
        done.append(best.filter(ok))
        todo = best.filter(~ok).select("_uid", "_ulon", "_ulat")
        if todo.isEmpty():
            break
        s *= 4
    pts.unpersist()
    out = done[0]
    for d in done[1:]:
        out = out.unionByName(d)
    return out.select(F.col("_uid").alias(unit_id), F.col("b._tid").alias("_tid"),
                      F.col("b._tlon").alias("_tlon"), F.col("b._tlat").alias("_tlat"),
                      F.col("b.d2").alias("sq_deg"))


#: Cell widths as powers of two degrees: from a hundred metres to all around.
LEVELS = list(range(-10, 9))


def _cell_range(lo: Column, hi: Column, s: Column) -> Column:
    return F.sequence(F.floor(lo / s), F.floor(hi / s))


def pairs_within(units: DataFrame, targets: DataFrame, radius_m: Column | float,
                 unit_cols: tuple[str, str, str] = ("_uid", "_ulon", "_ulat"),
                 target_cols: tuple[str, str] = ("_tlon", "_tlat")) -> DataFrame:
    """All (unit, target) pairs whose ellipsoidal distance is at most
    ``radius_m`` (a number or a per-unit Column), inclusive.

    ``units`` carries ``unit_cols`` (id, lon, lat); ``targets`` carries the
    target lon/lat columns plus any payload. Output: unit id, the target
    columns and ``dist_m``.
    """
    uid, ulon, ulat = unit_cols
    tlon, tlat = target_cols
    r = F.lit(float(radius_m)) if isinstance(radius_m, (int, float)) else radius_m
    dlat = r * BOX_MARGIN / MIN_METERS_PER_DEG_LAT
    lat_edge = F.least(F.abs(F.col(ulat)) + dlat, F.lit(89.999))
    dlon = F.least(r * BOX_MARGIN / (METERS_PER_DEG_LON_EQUATOR * F.cos(F.radians(lat_edge))),
                   F.lit(180.0))
    # each unit's cells are as wide as its own distance, to a power of two, so
    # that it touches few of them; targets stand in the cells of every width
    if isinstance(radius_m, Column):
        levels = LEVELS
        level = F.greatest(F.ceil(F.log2(dlat)), F.lit(levels[0])).cast("int")
    else:
        degrees = max(radius_m * BOX_MARGIN / MIN_METERS_PER_DEG_LAT, 2.0 ** LEVELS[0])
        levels = [math.ceil(math.log2(degrees))]
        level = F.lit(levels[0])
    width = F.pow(F.lit(2.0), level)
    boxed = units.select(uid, ulon, ulat, r.alias("_r"), level.alias("_w"),
                         _cell_range(F.col(ulat) - dlat, F.col(ulat) + dlat, width).alias("_ys"),
                         _cell_range(F.col(ulon) - dlon, F.col(ulon) + dlon, width).alias("_xs"))
    probe = (boxed.select(uid, ulon, ulat, "_r", "_w", F.explode("_ys").alias("_cy"), "_xs")
             .select(uid, ulon, ulat, "_r", "_w", "_cy", F.explode("_xs").alias("_cx")))
    cells_t = targets.select("*", F.explode(F.array(*[F.lit(k) for k in levels])).alias("_w")).select(
        "*", F.floor(F.col(tlon) / F.pow(F.lit(2.0), "_w")).alias("_cx"),
        F.floor(F.col(tlat) / F.pow(F.lit(2.0), "_w")).alias("_cy"))
    dist = ellipsoid_distance(F.col(ulat), F.col(ulon), F.col(tlat), F.col(tlon))
    return (probe.join(cells_t, ["_w", "_cx", "_cy"])
            .withColumn("dist_m", dist)
            .filter(F.col("dist_m") <= F.col("_r"))
            .drop("_w", "_cx", "_cy", "_r"))


def nearest_ellipsoidal(units: DataFrame, planar: DataFrame, targets: DataFrame,
                        unit_id: str, unit_lon: str, unit_lat: str, target_id: str,
                        target_lon: str, target_lat: str) -> DataFrame:
    """Nearest target by ellipsoidal distance, ties to the smallest id.

    ``planar`` is the output of ``nearest_planar``: the distance to each
    unit's planar-nearest target bounds the true nearest distance, so only
    targets inside that radius are candidates.
    """
    pts = _point_targets(targets, target_id, target_lon, target_lat)
    u = (units.select(F.col(unit_id).alias("_uid"), F.col(unit_lon).alias("_ulon"),
                      F.col(unit_lat).alias("_ulat"))
         .join(planar.select(F.col(unit_id).alias("_uid"), F.col("_tlon").alias("_plon"),
                             F.col("_tlat").alias("_plat")), "_uid"))
    u = u.withColumn("_bound", ellipsoid_distance("_ulat", "_ulon", "_plat", "_plon"))
    pairs = pairs_within(u.drop("_plon", "_plat"), pts, F.col("_bound") * 1.000001 + 0.001)
    best = pairs.groupBy("_uid").agg(F.min(F.struct("dist_m", "_tid")).alias("b"))
    return best.select(F.col("_uid").alias(unit_id), F.col("b._tid").alias("_tid"),
                       F.col("b.dist_m").alias("dist_m"))
