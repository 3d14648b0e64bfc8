"""Greedy choice of sites against a plain search."""

import random

from pyspark.sql import functions as F

from tractlens.functions.geo import METERS_PER_MILE, ellipsoid_distance
from tractlens.operators.coverage import greedy_coverage
from tractlens.plans.analysis import birthing_site_upgrades
from tractlens.plans.model import StudyModel


def _plain(covers, weights, steps, covered=()):
    covered, out = set(covered), []
    while len(out) < steps:
        gain, site = min(((-sum(weights[u] for u in units - covered), s) for s, units in covers.items()),
                         default=(0, None))
        if gain >= 0:
            break
        out.append((len(out) + 1, site, len(covers[site] - covered), -gain))
        covered |= covers[site]
    return out


def test_equals_plain_search(spark):
    rng = random.Random(2)
    weights = {u: rng.choice([0, 0, 1, 2.5, 3, 10]) for u in range(80)}
    covers = {f"s{i:02}": set(rng.sample(range(80), rng.choice([0, 3, 8, 15]))) for i in range(40)}
    pairs = spark.createDataFrame([(s, u, None if weights[u] == 0 else float(weights[u]))
                                   for s, units in covers.items() for u in units], "site string, unit long, w double")
    for steps in (0, 5, 100):
        assert [tuple(r) for r in greedy_coverage(pairs, "site", "unit", "w", steps).orderBy("step").collect()] == \
            _plain(covers, weights, steps)
    assert greedy_coverage(pairs.limit(0), "site", "unit", "w", 5).count() == 0


def test_upgrades_equal_plain_search(spark, sf0001):
    m = StudyModel(spark, sf0001)
    tracts = m.geography.where("cent_lat is not null").select("tract_fips", "cent_lat", "cent_lon").join(
        m.acs_headline.select("tract_fips", "women_reproductive_age"), "tract_fips", "left").fillna(0.0)
    women = {r["tract_fips"]: r["women_reproductive_age"] for r in tracts.collect()}
    near = tracts.crossJoin(m.hospitals.where("lat is not null")).where(
        ellipsoid_distance("cent_lat", "cent_lon", "lat", "lon") <= F.lit(30 * METERS_PER_MILE)).collect()
    start = {r["tract_fips"] for r in near if r["birthing_friendly"]}
    covers = {r["ccn"]: set() for r in near if not r["birthing_friendly"]}
    for r in near:
        if not r["birthing_friendly"]:
            covers[r["ccn"]].add(r["tract_fips"])
    found = birthing_site_upgrades(spark, sf0001, max_steps=6).orderBy("step").collect()
    assert [(r["step"], r["ccn"], r["tracts_added"], r["women_added"]) for r in found] == \
        _plain(covers, women, 6, start)
    total = sum(women[t] for t in start)
    for r in found:
        total += r["women_added"]
        assert r["women_covered"] == total
