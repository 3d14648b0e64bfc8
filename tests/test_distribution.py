"""Running totals, percentiles and rank correlations against plain versions."""

import random
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tractlens.operators.distribution import percentile_of, running_totals, value_distribution
from tractlens.plans import analysis as A
from tractlens.plans import constants as K


def test_running_totals_by_group(spark):
    rows = [(g, float(v), v % 4) for g in (None, "a", "b") for v in range(-40, 40)]
    df = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "g string, v double, w long")
    got = {(r.g, r.v): (r._beforew, r._allw) for r in running_totals(df, "v", ["w"], ["g"]).collect()}
    assert got == {(g, v): (sum(x[2] for x in rows if x[0] == g and x[1] < v), 120) for g, v, _ in rows}


def test_percentiles_equal_the_built_in_ones(spark):
    rng = random.Random(2)
    # one value holds a third of all rows; one group has one value, one has none
    rows = [(g, rng.choice([7.0, rng.gauss(0, 9), rng.gauss(0, 9)])) for g in "ab" for _ in range(501)]
    rows += [("a", None), ("one", 3.5), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    shares = [0.0, 0.1, 0.25, 0.5, 0.8, 1.0]
    got = value_distribution(df, "v", ["g"]).groupBy("g").agg(
        F.array(*[percentile_of("v", p) for p in shares]).alias("q")).collect()
    want = {r.g: r.q for r in df.groupBy("g").agg(F.percentile("v", shares).alias("q")).collect()}
    assert len(got) == 4
    for r in got:
        assert r.q == [None] * 6 if r.g == "none" else np.allclose(r.q, want[r.g], rtol=1e-12)


def test_rank_correlations_of_complete_pairs(spark):
    rng = random.Random(3)
    names = [*K.SPEARMAN_MEASURES, *K.SPEARMAN_VULNERABILITY]
    table = pd.DataFrame([[None if rng.random() < 0.2 else float(rng.randint(0, 9)) for _ in names]
                          for _ in range(120)], columns=names, dtype=float)
    table[names[1]] = 4.0  # constant
    fact, svi = [], []
    for i, row in table.iterrows():
        values = [None if np.isnan(v) else v for v in row]
        tract = f"{i:011d}"
        fact += [(tract, m, 2022, v) for m, v in zip(K.SPEARMAN_MEASURES, values)]
        svi.append((tract, *values[len(K.SPEARMAN_MEASURES):]))
    m = SimpleNamespace(
        measures=spark.createDataFrame(fact, "tract_fips string, measure_id string, year int, data_value double"),
        vulnerability=spark.createDataFrame(
            svi, "tract_fips string, " + ", ".join(f"{n} double" for n in K.SPEARMAN_VULNERABILITY)))
    rows = A.spearman_matrix.build(m).collect()
    assert len(rows) == len(names) ** 2
    for r in rows:
        both = table[list({r.left_var, r.right_var})].dropna()
        assert r.n == len(both)
        ranks = both.rank()
        if names[1] in (r.left_var, r.right_var):
            assert r.rho is None
        else:
            assert abs(r.rho - ranks[r.left_var].corr(ranks[r.right_var])) < 1e-9
