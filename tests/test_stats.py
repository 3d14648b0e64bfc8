import math
import random
from types import SimpleNamespace

from tractlens.plans import analysis as A

GEO = ("tract_fips string, county_fips string, state_fips string, region string, "
       "is_delta boolean, total_population bigint")
FACT = ("tract_fips string, measure_id string, year int, data_value double, low_ci double, "
        "high_ci double, total_population bigint, release int")


def test_rate_ratio_golden(spark):
    # published race-specific rows: 195 / 12,829 (15.2) against 100 / 17,241 (5.8)
    rows = [("Black race, non-Hispanic (M)", "28", 2024, 12829, 195, 15.2, None),
            ("White race, non-Hispanic (M)", "28", 2024, 17241, 100, 5.8, None),
            ("Hispanic origin, any race (M)", "28", 2024, 100, 1, 10.0, None),
            ("Black race, non-Hispanic (M)", "28", 2023, 1, 1, 99.0, None),
            ("Black race, non-Hispanic (B)", "22", 2024, 100, 0, 0.0, None),
            ("White race, non-Hispanic (B)", "22", 2024, 100, 1, 10.0, None)]
    race = spark.createDataFrame(rows, "county_name string, state string, year int, "
                                 "live_births long, infant_deaths long, imr_per_1000 double, notes string")
    out = {r.state: r for r in A.infant_mortality_rate_ratio.build(SimpleNamespace(infant_race=race)).collect()}
    ms = out["28"]
    assert ms.year == 2024 and ms.rate_ratio == 2.621
    assert abs(ms.ci_lower_95 - 2.062) <= 0.001 and abs(ms.ci_upper_95 - 3.332) <= 0.001
    assert out["22"].rate_ratio is None and out["22"].ci_lower_95 is None


def _mw_reference(x, y):
    pooled = sorted([(v, 1) for v in x] + [(v, 2) for v in y])
    ranks, i = {}, 0
    while i < len(pooled):
        j = i
        while j < len(pooled) and pooled[j][0] == pooled[i][0]:
            j += 1
        ranks[pooled[i][0]] = (i + 1 + j) / 2
        i = j
    n1, n2 = len(x), len(y)
    n = n1 + n2
    r1 = sum(ranks[v] for v in x)
    u1 = r1 - n1 * (n1 + 1) / 2
    counts = {}
    for v, _ in pooled:
        counts[v] = counts.get(v, 0) + 1
    tie = sum(t ** 3 - t for t in counts.values())
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - tie / (n * (n - 1))))
    z = (u1 - n1 * n2 / 2 - 0.5) / sigma
    return n1, n2, u1, z, 0.5 * math.erfc(z / math.sqrt(2))


def test_mann_whitney_against_formula(spark):
    rnd = random.Random(1)
    geo, fact = [], []
    for i in range(300):
        t = f"{i:011d}"
        delta = i % 3 == 0
        geo.append((t, "28011" if delta else "28001", "28", "x", delta, 100))
        v = None if i % 50 == 7 else float(rnd.randint(80, 160)) / 10 + (0.8 if delta else 0.0)
        fact.append((t, "DIABETES", 2022, v, None, None, 1, 2024))
    fact.append(("00000000001", "OBESITY", 2022, 1.0, None, None, 1, 2024))
    m = SimpleNamespace(measures=spark.createDataFrame(fact, FACT), geography=spark.createDataFrame(geo, GEO))
    got = A.mann_whitney_delta.build(m).collect()[0]
    x = [f[3] for f, g in zip(fact, geo) if g[4] and f[3] is not None]
    y = [f[3] for f, g in zip(fact, geo) if not g[4] and f[3] is not None]
    n1, n2, u1, z, p = _mw_reference(x, y)
    assert (got.n1, got.n2) == (n1, n2)
    assert abs(got.u1 - u1) < 1e-9 and abs(got.z - z) < 1e-9
    assert abs(got.p_value - p) <= 1e-6 * max(p, 1e-12) + 1e-9


def test_mann_whitney_empty_group(spark):
    geo = [("00000000001", "28001", "28", "x", False, 10)]
    fact = [("00000000001", "DIABETES", 2022, 12.0, None, None, 1, 2024)]
    m = SimpleNamespace(measures=spark.createDataFrame(fact, FACT), geography=spark.createDataFrame(geo, GEO))
    got = A.mann_whitney_delta.build(m).collect()[0]
    assert got.n1 == 0 and got.n2 == 1 and got.u1 is None and got.p_value is None
