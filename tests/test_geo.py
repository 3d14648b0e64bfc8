import pytest
import math
import random

from pyspark.sql import functions as F

from tractlens.functions.geo import ellipsoid_distance, haversine_distance, polygon_area_centroid
from tractlens.operators.spatial import nearest_ellipsoidal, nearest_planar, pairs_within

A, FL = 6378137.0, 1 / 298.257222101


def vincenty(lat1, lon1, lat2, lon2):
    """Inverse Vincenty on GRS80 (iterative), the brute reference."""
    b = A * (1 - FL)
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - FL) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - FL) * math.tan(math.radians(lat2)))
    sU1, cU1, sU2, cU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cU2 * sl, cU1 * sU2 - sU1 * cU2 * cl)
        if ss == 0:
            return 0.0
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = math.atan2(ss, cs)
        sa = cU1 * cU2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * sU1 * sU2 / c2a if c2a else 0.0
        C = FL / 16 * c2a * (4 + FL * (4 - 3 * c2a))
        prev = lam
        lam = L + (1 - C) * FL * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-12:
            break
    u2 = c2a * (A * A - b * b) / (b * b)
    Ak = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    Bk = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = Bk * ss * (c2sm + Bk / 4 * (cs * (-1 + 2 * c2sm * c2sm)
                                     - Bk / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    return b * Ak * (sig - ds)


def test_ellipsoid_distance_close_to_vincenty(spark):
    rnd = random.Random(3)
    pts = [(rnd.uniform(29, 37), rnd.uniform(-95, -84), rnd.uniform(29, 37), rnd.uniform(-95, -84))
           for _ in range(300)] + [(32.0, -90.0, 32.0, -90.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = df.select(ellipsoid_distance("a", "b", "c", "d").alias("e"),
                    haversine_distance("a", "b", "c", "d").alias("h")).collect()
    for (a, b, c, d), r in zip(pts, got):
        ref = vincenty(a, b, c, d)
        assert abs(r.e - ref) <= 2.0 + 2e-6 * ref
        assert abs(r.h - ref) <= 0.006 * ref + 1e-6


def test_polygon_centroid_with_hole_and_two_parts(spark):
    square = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]           # ccw
    hole = [(1.0, 1.0), (1.0, 2.0), (2.0, 2.0), (2.0, 1.0), (1.0, 1.0)]             # cw
    part = [(10.0, 0.0), (12.0, 0.0), (12.0, 2.0), (12.0, 2.0), (10.0, 2.0), (10.0, 0.0)]
    short = [(5.0, 5.0), (6.0, 5.0), (5.0, 5.0)]                                      # < 4 points

    def ring(pts):
        return [{"lon": x, "lat": y} for x, y in pts]

    schema = "rings array<array<struct<lon:double,lat:double>>>"
    df = spark.createDataFrame([([ring(square), ring(hole), ring(part), ring(short)],),
                                ([ring(short)],)], schema)
    r = df.select(polygon_area_centroid("rings").alias("c")).collect()
    area = 16 - 1 + 4
    cx = (16 * 2 - 1 * 1.5 + 4 * 11) / area
    cy = (16 * 2 - 1 * 1.5 + 4 * 1) / area
    assert abs(r[0].c.area - area) < 1e-9
    assert abs(r[0].c.cent_lon - cx) < 1e-9 and abs(r[0].c.cent_lat - cy) < 1e-9
    assert r[1].c.area == 0 and r[1].c.cent_lon is None


def _points(spark, n_units=400, n_targets=40, seed=11):
    rnd = random.Random(seed)
    units = [(f"u{i:04d}", rnd.uniform(-92, -86), rnd.uniform(30, 35)) for i in range(n_units)]
    targets = [(f"t{j:03d}", rnd.uniform(-92, -86), rnd.uniform(30, 35)) for j in range(n_targets)]
    targets += [("t900", targets[0][1], targets[0][2]), ("a000", targets[1][1], targets[1][2])]
    targets += [("t950", None, None)]
    u = spark.createDataFrame(units, "id string, lon double, lat double")
    t = spark.createDataFrame(targets, "ccn string, lon double, lat double")
    return units, targets, u, t


def test_nearest_planar_equals_brute_force(spark):
    units, targets, u, t = _points(spark)
    got = {r.id: r._tid for r in nearest_planar(u, t, "id", "lon", "lat", "ccn", "lon", "lat",
                                                  cell=0.05).collect()}
    real = [x for x in targets if x[1] is not None]
    for uid, x, y in units:
        best = min(real, key=lambda p: ((p[1] - x) ** 2 + (p[2] - y) ** 2, p[0]))
        assert got[uid] == best[0]
    assert len(got) == len(units)


def test_pairs_within_and_true_nearest_equal_brute_force(spark):
    units, targets, u, t = _points(spark, seed=5)
    real = [x for x in targets if x[1] is not None]
    r = 40000.0
    pts = t.filter(F.col("lon").isNotNull()).select(F.col("ccn"), F.col("lon").alias("_tlon"),
                                                    F.col("lat").alias("_tlat"))
    uu = u.select(F.col("id").alias("_uid"), F.col("lon").alias("_ulon"), F.col("lat").alias("_ulat"))
    got = {(p._uid, p.ccn) for p in pairs_within(uu, pts, r).collect()}
    want = set()
    for uid, x, y in units:
        for ccn, tx, ty in real:
            if vincenty(y, x, ty, tx) <= r - 2:
                want.add((uid, ccn))
    assert want <= got
    extra = {p for p in got - want}
    for uid, ccn in extra:  # only pairs within the formula's error of the radius
        x, y = next((a, b) for i, a, b in units if i == uid)
        tx, ty = next((a, b) for c, a, b in real if c == ccn)
        assert vincenty(y, x, ty, tx) <= r + 2
    planar = nearest_planar(u, t, "id", "lon", "lat", "ccn", "lon", "lat")
    true = {row.id: row._tid for row in nearest_ellipsoidal(u, planar, t, "id", "lon", "lat", "ccn",
                                                              "lon", "lat").collect()}
    for uid, x, y in units:
        d = {c: vincenty(y, x, ty, tx) for c, tx, ty in real}
        best = min(d.values())
        assert d[true[uid]] <= best + 2


@pytest.mark.parametrize("targets", [
    [("a", -90.0, 33.0)], [("a", -90.0, 33.0), ("b", -90.00001, 33.0)],
    [("a", -90.0, 33.0), ("b", -80.0, 40.0), ("c", 20.0, -10.0)]])
def test_far_units_find_their_nearest_target(spark, targets):
    units = [("x", -90.5, 33.0), ("y", -80.0, 33.0), ("z", -30.0, 50.0), ("none", None, 1.0),
             ("nan", float("nan"), 1.0)]
    u = spark.createDataFrame(units, "u string, lon double, lat double")
    t = spark.createDataFrame(targets, "t string, tlon double, tlat double")
    planar = nearest_planar(u, t, "u", "lon", "lat", "t", "tlon", "tlat")
    want = {i: min(((x - a) ** 2 + (y - b) ** 2, n) for n, a, b in targets)[1]
            for i, x, y in units[:3]}
    assert {r["u"]: r["_tid"] for r in planar.collect()} == want
    true = nearest_ellipsoidal(u, planar, t, "u", "lon", "lat", "t", "tlon", "tlat").collect()
    assert {r["u"] for r in true} == {"x", "y", "z"}
