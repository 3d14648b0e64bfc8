"""Analyses of the study: rates, gradients, rankings, coverage and tests.

Every job takes a ``StudyModel`` (wrapped by ``study_query`` so it can be
called as ``job(spark, root)``) and returns a DataFrame without running
it, except where a spatial search must look at its own progress.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.functions.geo import METERS_PER_MILE
from tractlens.functions.stats import normal_upper_tail
from tractlens.operators import rank as R
from tractlens.operators.coverage import greedy_coverage
from tractlens.operators.distribution import (average_rank, percentile_of, running_totals,
                                              value_distribution)
from tractlens.operators.rates import attach_totals, count_if, share, weighted_mean
from tractlens.operators.spatial import nearest_ellipsoidal, pairs_within
from tractlens.plans import constants as K
from tractlens.plans import loads as L
from tractlens.plans.model import StudyModel
from tractlens.plans.products import (birthing_targets, latest_year_rows, tract_units)
from tractlens.plans.study import study_query
from tractlens.session import shared_dir

# National adult diabetes prevalence (percent) used as the comparison cut.
NATIONAL_DIABETES_PCT = 11.0


def _latest_measure(m: StudyModel, measure: str) -> DataFrame:
    """Latest-year rows (global latest year) of one measure."""
    return latest_year_rows(m.measures).filter(F.col("measure_id") == measure)


def _diabetes_with_geo(m: StudyModel) -> DataFrame:
    geo = m.geography.select("tract_fips", "county_fips", "state_fips", "region", "is_delta",
                             "total_population")
    return _latest_measure(m, "DIABETES").select("tract_fips", "data_value").join(geo, "tract_fips")


def _latest_wide(m: StudyModel, measures: tuple[str, ...], names: tuple[str, ...] | None = None,
                 fn=F.max) -> DataFrame:
    """One row per tract with any row in the latest year, and one column per
    measure."""
    names = names or tuple(x.lower() for x in measures)
    mid, v = F.col("measure_id"), F.col("data_value")
    return latest_year_rows(m.measures).groupBy("tract_fips").agg(
        *[fn(F.when(mid == x, v)).alias(n) for x, n in zip(measures, names)])


# ---------------------------------------------------------------- vulnerability

@study_query
def top_vulnerable_tracts(m: StudyModel, k: int = 20) -> DataFrame:
    """The k most vulnerable tracts with row number, dense rank, percentile
    and quintile computed over all tracts."""
    svi = F.col("rpl_themes")
    rows = m.geography.select("tract_fips", "total_population").join(
        m.vulnerability.select("tract_fips", "rpl_themes", "rpl_theme1", "rpl_theme4"), "tract_fips")
    q = R.ntile(rows, [svi.asc_nulls_last(), F.col("tract_fips").asc()], 5, "svi_quintile")
    pr = R.min_rank_and_size(q, "rpl_themes", svi.asc_nulls_last(), tie=[F.col("tract_fips").asc()])
    pr = pr.withColumn("svi_pctile", F.round(100 * R.percent_rank_column(F.col("_rank"), F.col("_n")), 1))
    d = R.dense_rank(pr, "rpl_themes", "svi_rank", descending=True)
    top = d.orderBy(svi.desc_nulls_last(), F.col("tract_fips").asc()).limit(k)
    w = Window.orderBy(svi.desc_nulls_last(), F.col("tract_fips").asc())
    return top.select(
        F.row_number().over(w).alias("rn"), "tract_fips", "total_population",
        F.round(svi, 3).alias("svi_overall"), F.round("rpl_theme1", 3).alias("svi_ses"),
        F.round("rpl_theme4", 3).alias("svi_housing_transport"), "svi_rank", "svi_pctile",
        "svi_quintile")


@study_query
def dose_response_svi(m: StudyModel) -> DataFrame:
    """Population-weighted measures per vulnerability quintile of tracts."""
    tracts = m.vulnerability.filter(F.col("rpl_themes").isNotNull()).select("tract_fips", "rpl_themes") \
        .join(m.geography.select("tract_fips", "total_population"), "tract_fips", "left")
    q = R.ntile(tracts, [F.col("rpl_themes").asc(), F.col("tract_fips").asc()], 5, "svi_quintile")
    values = _latest_wide(m, K.DOSE_MEASURES, fn=F.avg)
    rows = q.join(values, "tract_fips")
    pop = F.col("total_population")
    return rows.groupBy("svi_quintile").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum(pop).alias("population"),
        *[F.round(weighted_mean(x.lower(), pop), 2).alias(x.lower()) for x in K.DOSE_MEASURES])


# ---------------------------------------------------------------- diabetes

@study_query
def diabetes_belt(m: StudyModel) -> DataFrame:
    """Delta tracts against the rest: weighted rate, range, median and the
    share above the national average."""
    rows = _diabetes_with_geo(m)
    v, pop = F.col("data_value"), F.col("total_population")
    grp = F.when(F.col("is_delta"), "Delta (18 counties)").otherwise("Rest of MS")
    g = rows.groupBy(grp.alias("region_group")).agg(
        F.count(F.lit(1)).alias("tracts"), F.sum(pop).alias("population"),
        F.round(weighted_mean(v, pop), 2).alias("pop_weighted_diabetes_pct"),
        F.round(F.min(v), 1).alias("min_pct"), F.round(F.max(v), 1).alias("max_pct"),
        F.round(F.percentile(v, 0.5), 1).alias("median_pct"),
        count_if(v > NATIONAL_DIABETES_PCT).alias("tracts_above_national_avg"))
    return g.withColumn("pct_tracts_above_national_avg",
                        F.round(share(F.col("tracts_above_national_avg"), F.col("tracts")), 1))


@study_query
def diabetes_distribution(m: StudyModel, bins: int = 40) -> DataFrame:
    """Quartiles of tract diabetes values per group and an equal-width histogram."""
    rows = _diabetes_with_geo(m).filter(F.col("data_value").isNotNull())
    v = F.col("data_value")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    quant = (rows.groupBy(F.when(F.col("is_delta"), "Delta").otherwise("Other").alias("grp"))
             .agg(F.percentile(v, probs).alias("_q"))
             .select("grp", F.posexplode("_q").alias("_i", "value"))
             .select(F.lit("quantile").alias("kind"), "grp", (F.col("_i") + 1).cast("int").alias("bin"),
                     "value", F.lit(None).cast("bigint").alias("count")))
    stats = rows.agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((v - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = attach_totals(rows.select("data_value"), stats).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    spark = rows.sparkSession
    edges = attach_totals(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")),
                          stats).filter(F.col("_lo").isNotNull())
    hist = edges.join(counts, "bin", "left").select(
        F.lit("bin").alias("kind"), F.lit("all").alias("grp"), "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("value"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    return quant.unionByName(hist)


@study_query
def geo_level_rollup(m: StudyModel) -> DataFrame:
    """Weighted diabetes rate per tract, county, region and state in one
    aggregation (grouping sets; every level from tract rows)."""
    rows = _diabetes_with_geo(m)
    pop = F.col("total_population")
    keys = ["tract_fips", "county_fips", "region", "state_fips"]
    g = rows.groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("tracts"), F.sum(pop).alias("population"),
        F.round(weighted_mean("data_value", pop), 2).alias("weighted_rate"),
        *[F.grouping(k).alias(f"_g{i}") for i, k in enumerate(keys)])
    level = F.when(F.col("_g0") == 0, 1).when(F.col("_g1") == 0, 2).when(F.col("_g2") == 0, 3) \
        .otherwise(4)
    unit = F.when(F.col("_g0") == 0, F.col("tract_fips")).when(F.col("_g1") == 0, F.col("county_fips")) \
        .when(F.col("_g2") == 0, F.col("region")).otherwise(F.col("state_fips"))
    return g.select(level.cast("int").alias("level"), unit.alias("unit"), "tracts", "population",
                    "weighted_rate")


@study_query
def region_delta_subtotals(m: StudyModel) -> DataFrame:
    """Diabetes by region and Delta status with all subtotals in one result."""
    rows = _diabetes_with_geo(m)
    v, pop = F.col("data_value"), F.col("total_population")
    g = rows.groupingSets([["region", "is_delta"], ["region"], ["is_delta"], []],
                          "region", "is_delta").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum(pop).alias("population"),
        F.round(weighted_mean(v, pop), 2).alias("pop_weighted_diabetes_pct"),
        F.round(F.min(v), 1).alias("min_pct"), F.round(F.max(v), 1).alias("max_pct"),
        (F.grouping("region") == 0).alias("grouped_by_region"),
        (F.grouping("is_delta") == 0).alias("grouped_by_delta"))
    return g.select(
        F.when(F.col("grouped_by_region"), F.col("region")).otherwise("STATEWIDE").alias("region"),
        F.when(~F.col("grouped_by_delta"), "all")
        .when(F.col("is_delta"), "Delta").otherwise("non-Delta").alias("delta_status"),
        "grouped_by_region", "grouped_by_delta", "tracts", "population",
        "pop_weighted_diabetes_pct", "min_pct", "max_pct")


@study_query
def tracts_above_cut_per_county(m: StudyModel, cut: float = NATIONAL_DIABETES_PCT) -> DataFrame:
    """Latest-year tracts above a diabetes cut, counted per county and ranked."""
    g = _diabetes_with_geo(m).groupBy("county_fips").agg(
        count_if(F.col("data_value") > cut).alias("n_above")).filter(F.col("n_above") > 0)
    return R.dense_rank(g, "n_above", "rank", descending=True)


@study_query
def mann_whitney_delta(m: StudyModel) -> DataFrame:
    """One-sided rank-sum test that Delta tracts have higher diabetes values
    (normal approximation with tie and continuity correction)."""
    rows = _diabetes_with_geo(m).filter(F.col("data_value").isNotNull()) \
        .select("data_value", F.col("is_delta").alias("_g1"))
    per_value = R.average_ranks(rows, "data_value", _c1=count_if(F.col("_g1")))
    t = F.col("_t").cast("double")
    s = per_value.agg(F.sum("_c1").alias("n1"), F.sum("_t").alias("_nn"),
                      F.sum(F.col("_c1") * F.col("_avg_rank")).alias("_r1"),
                      F.sum(t * t * t - t).alias("_tie"))
    spark = rows.sparkSession
    # one row even when there are no values at all
    s = attach_totals(spark.range(1).select(F.lit(1).alias("_x")), s)
    n1 = F.coalesce(F.col("n1"), F.lit(0)).cast("bigint")
    nn = F.coalesce(F.col("_nn"), F.lit(0)).cast("bigint")
    out = s.select(n1.alias("n1"), (nn - n1).alias("n2"), F.col("_r1"), F.col("_tie"),
                   nn.cast("double").alias("_n"))
    n1d, n2d, n = F.col("n1").cast("double"), F.col("n2").cast("double"), F.col("_n")
    u1 = F.when((F.col("n1") > 0) & (F.col("n2") > 0), F.col("_r1") - n1d * (n1d + 1) / 2)
    var = n1d * n2d / 12 * ((n + 1) - F.try_divide(F.col("_tie"), n * (n - 1)))
    sigma = F.when(u1.isNotNull() & (var > 0), F.sqrt(var))
    z = F.try_divide(u1 - n1d * n2d / 2 - 0.5, sigma)
    return out.select("n1", "n2", u1.alias("u1"), z.alias("z"),
                      normal_upper_tail(z).alias("p_value"))


# ---------------------------------------------------------------- measures

@study_query
def county_trend_change(m: StudyModel, top: int = 20) -> DataFrame:
    """County-year weighted values per measure with change from the
    previous row and from the first year; top rising diabetes counties."""
    rows = m.measures.filter(F.col("measure_id").isin(*K.TREND_MEASURES)).join(
        m.geography.select("tract_fips", "county_fips"), "tract_fips")
    cy = rows.groupBy("county_fips", "measure_id", "year").agg(
        weighted_mean("data_value", "total_population").alias("value"))
    w = Window.partitionBy("county_fips", "measure_id").orderBy("year")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag("value").over(w)
    first = F.first("value").over(whole)
    ch = cy.select("*", prev.alias("_prev"), first.alias("_first"))
    direction = (F.when(F.col("_prev").isNull(), "baseline")
                 .when(F.col("value") > F.col("_prev"), "worsening")
                 .when(F.col("value") < F.col("_prev"), "improving").otherwise("flat"))
    ch = ch.select("county_fips", "measure_id", "year", "value",
                   (F.col("value") - F.col("_prev")).alias("yoy_delta"),
                   (F.col("value") - F.col("_first")).alias("delta_since_baseline"),
                   direction.alias("direction"))
    latest = m.measures.agg(F.max("year").alias("_latest"))
    picked = ch.filter(F.col("measure_id") == "DIABETES").join(
        F.broadcast(latest), F.col("year") == F.col("_latest"), "left_semi")
    best = picked.orderBy(F.col("delta_since_baseline").desc_nulls_last(), F.col("county_fips")).limit(top)
    return best.select("county_fips", "measure_id", "year", F.round("value", 2).alias("value"),
                       F.round("yoy_delta", 2).alias("yoy_delta"),
                       F.round("delta_since_baseline", 2).alias("delta_since_baseline"), "direction")


@study_query
def region_year_pivot(m: StudyModel) -> DataFrame:
    """Unweighted mean of eight measures per region and year, one column each."""
    mid, v = F.col("measure_id"), F.col("data_value")
    rows = m.measures.filter(mid.isin(*K.PIVOT_MEASURES)).join(
        m.geography.select("tract_fips", "region"), "tract_fips")
    return rows.groupBy("region", "year").agg(
        *[F.round(F.avg(F.when(mid == x, v)), 2).alias(x.lower()) for x in K.PIVOT_MEASURES])


@study_query
def chronic_high_high(m: StudyModel, top: int = 25) -> DataFrame:
    """Tracts above the 80th percentile of both diabetes and uninsured,
    ranked by a chronic burden score."""
    names = ("diabetes_pct", "bp_high_pct", "chd_pct", "uninsured_pct", "checkup_pct")
    wide = _latest_wide(m, ("DIABETES", "BPHIGH", "CHD", "ACCESS2", "CHECKUP"), names)
    cuts = wide.agg(F.percentile("diabetes_pct", 0.8).alias("_t_diab"),
                    F.percentile("uninsured_pct", 0.8).alias("_t_unins"))
    kept = attach_totals(wide, cuts).filter(
        (F.col("diabetes_pct") > F.col("_t_diab")) & (F.col("uninsured_pct") > F.col("_t_unins")))
    score = (F.col("diabetes_pct") + F.col("bp_high_pct") + F.col("chd_pct")) / 3 \
        + (100 - F.col("checkup_pct"))
    kept = kept.withColumn("burden_score", F.round(score, 2))
    best = kept.orderBy(F.col("burden_score").desc_nulls_first(), F.col("tract_fips")).limit(top)
    return best.select("tract_fips", *[F.round(n, 1).alias(n) for n in names], "burden_score")


@study_query
def latest_available_value(m: StudyModel) -> DataFrame:
    """Per tract and measure, the value of that pair's own latest year."""
    g = m.measures.groupBy("tract_fips", "measure_id").agg(
        F.max(F.struct("year", "data_value")).alias("_b"))
    return g.select("tract_fips", "measure_id", F.col("_b.year").alias("year"),
                    F.col("_b.data_value").alias("data_value"))


@study_query
def county_measure_rates(m: StudyModel) -> DataFrame:
    """Population-weighted rate of every measure per county and year."""
    geo = m.geography.select("tract_fips", "county_fips", F.col("total_population").alias("_pop"))
    rows = m.measures.select("tract_fips", "measure_id", "year", "data_value").join(geo, "tract_fips")
    return rows.groupBy("county_fips", "measure_id", "year").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum("_pop").alias("population"),
        weighted_mean("data_value", "_pop").alias("weighted_rate"),
        F.avg("data_value").alias("simple_mean"))


@study_query
def measure_quintiles(m: StudyModel) -> DataFrame:
    """Quintile and percent rank of every tract within each measure (latest
    year), computed per measure without a single-task window."""
    rows = latest_year_rows(m.measures).filter(F.col("data_value").isNotNull()) \
        .select("tract_fips", "measure_id", "data_value")
    p = R.with_positions(rows, [F.col("data_value").asc(), F.col("tract_fips").asc()], ["measure_id"])
    firsts = p.groupBy("measure_id", "data_value").agg(F.min(R.POS).alias("_first"))
    j = p.join(firsts, ["measure_id", "data_value"])
    return j.select("tract_fips", "measure_id", "data_value",
                    R.ntile_from_position(F.col(R.POS), F.col(R.SIZE), 5).alias("quintile"),
                    R.percent_rank_column(F.col("_first") + 1, F.col(R.SIZE)).alias("pct_rank"))


@study_query
def measure_summary_stats(m: StudyModel) -> DataFrame:
    """Count, mean, standard deviation, extremes and quartiles per measure and
    year, all from the counts of distinct values."""
    key, v, t = ["measure_id", "year"], F.col("data_value"), F.col("_t")
    values = value_distribution(m.measures, "data_value", key)
    g = values.groupBy(*key).agg(
        F.sum(t).alias("n"), F.try_divide(F.sum(v * t), F.sum(t)).alias("mean"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        *[percentile_of("data_value", q / 100).alias(f"p{q}") for q in (25, 50, 75)])
    means = g.select(*[F.col(k).alias(f"_{k}") for k in key], "mean")
    # squares of differences from the mean: sums of plain squares lose digits
    spread = values.join(means, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]).groupBy(
        *[f"_{k}" for k in key]).agg(F.sqrt(F.try_divide(
            F.sum(t * (v - F.col("mean")) ** 2), F.sum(t) - 1)).alias("stddev"))
    return g.join(spread, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]).select(
        *key, "n", "mean", "stddev", "min", "p25", "p50", "p75", "max")


@study_query
def approx_percentile_thresholds(m: StudyModel, accuracy: int = 10000) -> DataFrame:
    """Approximate 80th percentile per measure and year (bounded memory per
    group, for screens at full scale); n is exact."""
    v = F.col("data_value")
    return m.measures.groupBy("measure_id", "year").agg(
        F.count(v).alias("n"), F.percentile_approx(v, 0.8, accuracy).alias("p80"))


@study_query
def approx_distinct_tracts(m: StudyModel, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct reporting tracts per release and measure (HyperLogLog++)."""
    raw = m.raw("health_measures").filter(F.col("locationid").isNotNull()
                                          & F.col("measureid").isNotNull())
    return raw.groupBy("release", "measureid").agg(
        F.approx_count_distinct("locationid", rsd).alias("approx_tracts"))


@study_query
def spearman_matrix(m: StudyModel) -> DataFrame:
    """Rank correlations between vulnerability indicators and health
    measures; each pair uses its own complete cases.

    A value's rank depends on the other variable of the pair, as that decides
    which tracts count. So each distinct value carries its number of tracts
    per other variable, and one sort gives its ranks for all pairs."""
    wide = _latest_wide(m, K.SPEARMAN_MEASURES, K.SPEARMAN_MEASURES).join(
        m.vulnerability.select("tract_fips", *K.SPEARMAN_VULNERABILITY), "tract_fips", "full")
    # one narrow row per tract, read by the counts and by the correlations
    shared_dir(wide.sparkSession)
    wide = wide.checkpoint(eager=True)
    names = [*K.SPEARMAN_MEASURES, *K.SPEARMAN_VULNERABILITY]
    known = [f"_with_{n}" for n in names]
    long = wide.select("tract_fips", *[F.col(n).cast("double").alias(n) for n in names],
                       *[F.col(n).isNotNull().cast("long").alias(k) for n, k in zip(names, known)]) \
        .unpivot(["tract_fips", *known], names, "var", "value").filter(F.col("value").isNotNull())
    counts = long.groupBy("var", "value").agg(*[F.sum(k).alias(k) for k in known])
    ranks = running_totals(counts, "value", known, ["var"]).select(
        "var", "value", F.map_from_arrays(F.array(*map(F.lit, names)),
                                          F.array(*map(average_rank, known))).alias("ranks"))
    per_tract = long.select("tract_fips", "var", "value").join(ranks, ["var", "value"]) \
        .groupBy("tract_fips").agg(F.collect_list(F.struct("var", "ranks")).alias("vars"))
    # at most one entry per variable and tract
    pairs = per_tract.select("vars", F.explode("vars").alias("a")).select(
        "a", F.explode("vars").alias("b")).filter(F.col("a.var") <= F.col("b.var"))
    key = ["left_var", "right_var"]
    g = pairs.select(F.col("a.var").alias("left_var"), F.col("b.var").alias("right_var"),
                     F.col("a.ranks")[F.col("b.var")].alias("_rl"),
                     F.col("b.ranks")[F.col("a.var")].alias("_rr")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("_rl", "_rr").alias("_cov"),
        F.stddev_pop("_rl").alias("_sl"), F.stddev_pop("_rr").alias("_sr"))
    # corr() fails on a constant side, where the result is null
    rho = F.when((F.col("n") >= 2) & (F.col("_sl") > 0) & (F.col("_sr") > 0),
                 F.when(F.col("left_var") == F.col("right_var"), F.lit(1.0))
                 .otherwise(F.try_divide(F.col("_cov"), F.col("_sl") * F.col("_sr"))))
    half = g.select(*key, "n", rho.alias("rho"))
    mirror = half.filter(F.col("left_var") != F.col("right_var")).select(
        F.col("right_var").alias("left_var"), F.col("left_var").alias("right_var"), "n", "rho")
    return half.unionByName(mirror)


# ---------------------------------------------------------------- access to care

@study_query
def farthest_tracts(m: StudyModel, top: int = 25) -> DataFrame:
    """The tracts farthest from their nearest birthing-friendly hospital."""
    d = m.drive_time.orderBy(F.col("distance_miles").desc(), F.col("tract_fips")).limit(top)
    return d.select("tract_fips", "region", "nearest_ccn",
                    F.round("distance_miles", 1).alias("miles"),
                    F.round(F.col("distance_miles") / K.DRIVE_SPEED_MPH * 60, 0).alias("drive_minutes"))


@study_query
def drive_time_bands(m: StudyModel) -> DataFrame:
    """Tracts and population per drive-time band with shares of the total."""
    g = m.drive_time.groupBy("drive_time_band").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum("total_population").alias("total_pop"))
    totals = g.agg(F.sum("tracts").alias("_all_tracts"), F.sum("total_pop").alias("_all_pop"))
    j = attach_totals(g, totals)
    return j.select("drive_time_band", "tracts", "total_pop",
                    F.round(share(F.col("tracts"), F.col("_all_tracts")), 1).alias("pct_tracts"),
                    F.round(share(F.col("total_pop"), F.col("_all_pop")), 1).alias("pct_pop"))


@study_query
def care_desert_women(m: StudyModel) -> DataFrame:
    """Share of women of reproductive age in care-desert tracts, per region
    and statewide (one rollup aggregation)."""
    rows = (m.geography.select("tract_fips", "region", "total_population")
            .join(m.acs_headline.select("tract_fips", "women_reproductive_age"), "tract_fips", "left")
            .join(m.drive_time.select("tract_fips", "is_care_desert", "distance_miles"),
                  "tract_fips", "left"))
    women = F.col("women_reproductive_age")
    g = rows.rollup("region").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum("total_population").alias("total_pop"),
        F.sum(women).alias("women_15_44"),
        F.coalesce(F.sum(F.when(F.col("is_care_desert"), women)), F.lit(0.0)).alias("women_in_care_desert"),
        F.round(F.avg("distance_miles"), 1).alias("avg_distance_to_birthing_hospital"),
        F.grouping("region").alias("_g"))
    return g.select(
        F.when(F.col("_g") == 1, "STATEWIDE").otherwise(F.col("region")).alias("region"),
        "tracts", "total_pop", "women_15_44", "women_in_care_desert",
        F.round(share(F.col("women_in_care_desert"), F.col("women_15_44")), 1)
        .alias("pct_women_in_care_desert"), "avg_distance_to_birthing_hospital")


@study_query
def care_desert_population(m: StudyModel) -> DataFrame:
    """Per region, the share of total population in care-desert tracts."""
    rows = m.geography.select("tract_fips", "region", "total_population").join(
        m.drive_time.select("tract_fips", "is_care_desert"), "tract_fips", "left")
    pop = F.col("total_population")
    g = rows.groupBy("region").agg(
        F.sum(pop).alias("population"),
        F.coalesce(F.sum(F.when(F.col("is_care_desert"), pop)), F.lit(0)).alias("desert_population"))
    pct = F.coalesce(share(F.col("desert_population"), F.col("population")), F.lit(0.0))
    return g.select("region", "population", "desert_population", pct.alias("pct_in_desert")) \
        .orderBy(F.col("pct_in_desert").desc(), "region")


def _covered_points(m: StudyModel) -> DataFrame:
    """Hospital points (distinct locations) with facility counts."""
    h = m.hospitals.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return h.groupBy(F.col("lon").alias("_tlon"), F.col("lat").alias("_tlat")).agg(
        F.count(F.lit(1)).alias("_n_h"), count_if(F.col("birthing_friendly")).alias("_n_b"))


def _units(m: StudyModel) -> DataFrame:
    return tract_units(m.geography).select(F.col("tract_fips").alias("_uid"),
                                           F.col("cent_lon").alias("_ulon"),
                                           F.col("cent_lat").alias("_ulat"))


@study_query
def hospitals_within_radius(m: StudyModel, radius_miles: float = 30.0) -> DataFrame:
    """Hospitals and birthing-friendly hospitals within a radius of every tract."""
    r = radius_miles * METERS_PER_MILE
    units = _units(m)
    pairs = pairs_within(units, _covered_points(m), r)
    counts = pairs.groupBy("_uid").agg(F.sum("_n_h").alias("n_h"), F.sum("_n_b").alias("n_b"))
    return units.join(counts, "_uid", "left").select(
        F.col("_uid").alias("tract_fips"),
        F.coalesce("n_h", F.lit(0)).cast("bigint").alias("n_hospitals"),
        F.coalesce("n_b", F.lit(0)).cast("bigint").alias("n_birthing"))


@study_query
def within_30_miles_coverage(m: StudyModel, radius_miles: float = K.CARE_DESERT_MILES) -> DataFrame:
    """Per region, tracts and population within the radius of a
    birthing-friendly hospital (ellipsoidal distance, inclusive)."""
    r = radius_miles * METERS_PER_MILE
    pts = _covered_points(m).filter(F.col("_n_b") > 0)
    covered = pairs_within(_units(m), pts, r).select(
        F.col("_uid").alias("tract_fips")).distinct().withColumn("_cov", F.lit(True))
    rows = m.geography.select("tract_fips", "region", "total_population").join(
        covered, "tract_fips", "left")
    cov = F.coalesce(F.col("_cov"), F.lit(False))
    pop = F.col("total_population")
    g = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("total_tracts"), count_if(cov).alias("tracts_within_30mi"),
        F.sum(pop).alias("region_pop"), F.sum(F.when(cov, pop)).alias("pop_within_30mi"))
    return g.select("region", "total_tracts", "tracts_within_30mi",
                    F.round(share(F.col("tracts_within_30mi"), F.col("total_tracts")), 1).alias("pct_covered"),
                    "region_pop", "pop_within_30mi",
                    F.round(share(F.col("pop_within_30mi"), F.col("region_pop")), 1).alias("pct_pop_covered"))


@study_query
def birthing_site_upgrades(m: StudyModel, max_steps: int = 20,
                           radius_miles: float = K.CARE_DESERT_MILES) -> DataFrame:
    """Hospitals whose upgrade to birthing-friendly would bring the most
    further women of reproductive age within the radius of care, picked one
    after another (ellipsoidal distance, inclusive)."""
    r = radius_miles * METERS_PER_MILE
    units = _units(m)
    women = units.select(F.col("_uid").alias("unit")).join(
        m.acs_headline.select(F.col("tract_fips").alias("unit"), F.col("women_reproductive_age").alias("women")),
        "unit", "left").fillna(0.0, ["women"])
    covered = pairs_within(units, _covered_points(m).filter(F.col("_n_b") > 0), r).select(
        F.col("_uid").alias("unit")).distinct()
    # hospitals at one point cover the same tracts, and the first would be picked
    sites = m.hospitals.filter(~F.col("birthing_friendly") & F.col("lat").isNotNull() & F.col("lon").isNotNull()) \
        .groupBy(F.col("lon").alias("_tlon"), F.col("lat").alias("_tlat")).agg(
            F.min(F.struct("ccn", "county_fips")).alias("h")).select("_tlon", "_tlat", "h.*")
    pairs = pairs_within(units, sites.drop("county_fips"), r).select("ccn", F.col("_uid").alias("unit")).join(
        covered, "unit", "left_anti").join(women, "unit")
    steps = greedy_coverage(pairs, "ccn", "unit", "women", max_steps)
    before = women.join(covered, "unit", "left_semi").agg(F.coalesce(F.sum("women"), F.lit(0.0)).alias("before"))
    # there are no more than max_steps rows
    total = F.sum("weight_added").over(Window.orderBy("step"))
    return attach_totals(steps.join(sites, "ccn"), before).select(
        "step", "ccn", "county_fips", F.col("units_added").alias("tracts_added"),
        F.col("weight_added").alias("women_added"), (F.col("before") + total).alias("women_covered"))


@study_query
def nearest_by_true_distance(m: StudyModel) -> DataFrame:
    """Nearest birthing-friendly hospital by ellipsoidal distance, compared
    with the planar-degree choice of the drive-time product."""
    units = tract_units(m.geography)
    targets = birthing_targets(m.hospitals)
    planar = m.drive_time.select("tract_fips", "nearest_ccn").join(
        targets.select(F.col("ccn").alias("nearest_ccn"), F.col("lon").alias("_tlon"),
                       F.col("lat").alias("_tlat")), "nearest_ccn")
    true = nearest_ellipsoidal(units, planar, targets, "tract_fips", "cent_lon", "cent_lat",
                               "ccn", "lon", "lat")
    j = true.join(planar.select("tract_fips", F.col("nearest_ccn").alias("planar_ccn")), "tract_fips")
    return j.select("tract_fips", F.col("_tid").alias("nearest_ccn"),
                    (F.col("dist_m") / METERS_PER_MILE).alias("miles"), "planar_ccn",
                    (F.col("_tid") != F.col("planar_ccn")).alias("differs"))


def _coverage(m: StudyModel) -> DataFrame:
    h = m.hospitals_typed.filter(F.col("county_fips").isNotNull())
    hc = h.groupBy("county_fips").agg(
        F.count(F.lit(1)).alias("_h"), count_if(F.col("birthing_friendly")).alias("_b"),
        count_if(F.col("hospital_type").startswith("Critical Access")).alias("_c"),
        F.array_join(F.array_sort(F.collect_list("facility_name")), "; ").alias("facility_list"))
    women = m.geography.select("tract_fips", "county_fips").join(
        m.acs_headline.select("tract_fips", "women_reproductive_age"), "tract_fips") \
        .groupBy("county_fips").agg(F.sum("women_reproductive_age").alias("_w"))
    counties = m.geography.select("county_fips").distinct()
    j = counties.join(hc, "county_fips", "left").join(women, "county_fips", "left")
    b = F.coalesce("_b", F.lit(0)).cast("bigint")
    return j.select(
        "county_fips", F.coalesce("_h", F.lit(0)).cast("bigint").alias("hospitals"),
        b.alias("birthing_friendly_hospitals"),
        F.coalesce("_c", F.lit(0)).cast("bigint").alias("critical_access_hospitals"),
        F.coalesce("_w", F.lit(0.0)).alias("women_15_44"),
        F.when(b == 0, "NO L&D HOSPITAL").when(b == 1, "Single L&D").otherwise("Multiple L&D")
        .alias("coverage_status"), "facility_list")


@study_query
def birthing_coverage(m: StudyModel) -> DataFrame:
    """Hospitals, birthing-friendly and critical-access hospitals and women
    of reproductive age for every county, with a coverage label."""
    return _coverage(m)


@study_query
def zero_coverage_counties(m: StudyModel) -> DataFrame:
    """Counties without a birthing-friendly hospital, most women first."""
    z = _coverage(m).filter(F.col("birthing_friendly_hospitals") == 0)
    r = R.row_number(z, [F.col("women_15_44").desc(), F.col("county_fips").asc()], "rank")
    return r.select("county_fips", "rank", "hospitals", "women_15_44", "facility_list")


@study_query
def triple_burden_drilldown(m: StudyModel) -> DataFrame:
    """Top-quintile risk tracts far from care and highly vulnerable, with context."""
    v = m.vulnerability
    extra = [F.col(c).alias(a) if c in v.columns else F.lit(None).cast("double").alias(a)
             for c, a in (("ep_uninsur", "pct_uninsured"), ("ep_noveh", "pct_no_vehicle"),
                          ("ep_noint", "pct_no_internet"))]
    vul = v.select("tract_fips", "rpl_themes", *extra)
    rows = (m.risk_index.filter(F.col("mri_quintile") == 5)
            .join(m.drive_time.select("tract_fips", "distance_miles_rounded", "est_drive_minutes"),
                  "tract_fips")
            .join(vul, "tract_fips", "left")
            .filter((F.col("distance_miles_rounded") > K.CARE_DESERT_MILES)
                    & (F.col("rpl_themes") >= 0.8)))
    return rows.select("tract_fips", "mri", F.col("pre_existing_avg").alias("chronic_disease_pct"),
                       F.col("mental_health_avg").alias("mental_health_pct"),
                       F.col("distance_miles_rounded").alias("miles"),
                       F.col("est_drive_minutes").alias("drive_minutes"),
                       F.round("rpl_themes", 3).alias("svi_overall"),
                       "pct_uninsured", "pct_no_vehicle", "pct_no_internet")


# ---------------------------------------------------------------- counties

def _pct_text(x: Column) -> Column:
    return F.when(x.isNotNull(), F.concat(x.cast("string"), F.lit("%")))


@study_query
def action_list_top20(m: StudyModel, top: int = 20) -> DataFrame:
    """Top-priority counties with hospital and shortage context and a
    rule-based recommended action."""
    p = m.county_priority.filter(F.col("priority_rank") <= top)
    births = m.hospitals.filter(F.col("birthing_friendly") & F.col("county_fips").isNotNull()) \
        .groupBy("county_fips").agg(F.count(F.lit(1)).alias("_b"))
    hpsa = m.shortage.filter(F.col("discipline") == "Primary Care").groupBy("county_fips").agg(
        F.max("avg_hpsa_score").alias("primary_care_hpsa_score"))
    j = p.join(births, "county_fips", "left").join(hpsa, "county_fips", "left")
    desert, mri = F.col("pct_in_care_desert"), F.col("county_mri")
    unins = F.round("pct_uninsured", 1)
    svi = F.col("svi_overall_pct")
    rule = (F.when((desert > 50) & (mri > 70), "STAND UP MOBILE OB CARE")
            .when((mri > 70) & (unins > 20), "EXPAND COVERAGE OUTREACH")
            .when((svi > 0.85) & (mri > 60), "COMMUNITY HEALTH WORKER PROGRAM")
            .otherwise("TARGETED CHRONIC DISEASE INTERVENTION"))
    return j.select(
        "county_fips", F.col("priority_rank").alias("rank"), F.col("priority_score").alias("priority"),
        mri.alias("mri"), _pct_text(desert).alias("pct_in_care_desert"),
        F.coalesce(F.col("imr_per_1000").cast("string"), F.lit("suppressed")).alias("imr"),
        svi.alias("svi_pct"), _pct_text(unins).alias("uninsured"),
        F.coalesce("_b", F.lit(0)).cast("bigint").alias("birthing_hospitals"),
        "primary_care_hpsa_score", rule.alias("recommended_intervention"))


@study_query
def infant_mortality_rate_ratio(m: StudyModel, z: float = 1.96) -> DataFrame:
    """Black/white infant mortality rate ratio per state for its latest year,
    with a Katz log-scale confidence interval."""
    race = m.infant_race.filter(F.col("year").isNotNull())
    latest = race.groupBy("state").agg(F.max("year").alias("year"))
    rows = race.join(latest, ["state", "year"])
    name = F.lower(F.col("county_name"))
    black, white = name.contains("black race"), name.contains("white race")
    g = rows.groupBy("state", "year").agg(
        F.max(F.when(black, F.col("infant_deaths"))).alias("_db"),
        F.max(F.when(black, F.col("live_births"))).alias("_nb"),
        F.max(F.when(black, F.col("imr_per_1000"))).alias("imr_black"),
        F.max(F.when(white, F.col("infant_deaths"))).alias("_dw"),
        F.max(F.when(white, F.col("live_births"))).alias("_nw"),
        F.max(F.when(white, F.col("imr_per_1000"))).alias("imr_white"))
    parts = [F.col(c) for c in ("_db", "_nb", "_dw", "_nw", "imr_black", "imr_white")]
    ok = None
    for p in parts:
        cond = p.isNotNull() & (p > 0)
        ok = cond if ok is None else ok & cond
    ratio = F.col("imr_black") / F.col("imr_white")
    inner = 1.0 / F.col("_db") - 1.0 / F.col("_nb") + 1.0 / F.col("_dw") - 1.0 / F.col("_nw")
    se = F.when(ok & (inner >= 0), F.sqrt(inner))
    lo = F.exp(F.ln(ratio) - z * se)
    hi = F.exp(F.ln(ratio) + z * se)
    return g.select("state", "year", "imr_black", "imr_white",
                    F.when(ok, F.round(ratio, 3)).alias("rate_ratio"),
                    F.when(ok, F.round(lo, 3)).alias("ci_lower_95"),
                    F.when(ok, F.round(hi, 3)).alias("ci_upper_95"),
                    F.when(ok, F.round(se, 4)).alias("se_log_ratio"))


# ---------------------------------------------------------------- reporting

@study_query
def headline_counts(m: StudyModel) -> DataFrame:
    """Headline figures as integers and as comma-grouped text."""
    geo = m.geography.agg(
        F.count(F.lit(1)).alias("tracts"), F.countDistinct("county_fips").alias("counties"),
        F.sum("total_population").alias("population"))
    hosp = m.hospitals.agg(F.count(F.lit(1)).alias("hospitals"),
                           count_if(F.col("birthing_friendly")).alias("birthing_friendly"))
    wide = attach_totals(geo, hosp)
    names = ["tracts", "counties", "population", "hospitals", "birthing_friendly"]
    long = wide.select(*[F.col(n).cast("bigint").alias(n) for n in names]).unpivot(
        [], names, "metric", "value")
    return long.select("metric", "value", F.format_number(F.col("value"), 0).alias("display"))


@study_query
def map_feed(m: StudyModel, top: int = 20) -> DataFrame:
    """Tract and county geometry joined to the products, for maps."""
    tr = (m.raw("tract_shapes").select(F.col("geoid").alias("unit"), "rings")
          .join(m.risk_index.select(F.col("tract_fips").alias("unit"), "mri", "mri_quintile"), "unit", "left")
          .join(m.drive_time.select(F.col("tract_fips").alias("unit"), "distance_miles_rounded"),
                "unit", "left")
          .select(F.lit("tract").alias("level"), "unit", "mri", "mri_quintile",
                  "distance_miles_rounded", F.lit(None).cast("double").alias("priority_score"),
                  F.lit(None).cast("boolean").alias("is_top20"), "rings"))
    co = (m.raw("county_shapes").select(F.col("geoid").alias("unit"), "rings")
          .join(m.county_priority.select(F.col("county_fips").alias("unit"), "priority_score",
                                         "priority_rank"), "unit", "left")
          .select(F.lit("county").alias("level"), "unit", F.lit(None).cast("double").alias("mri"),
                  F.lit(None).cast("int").alias("mri_quintile"),
                  F.lit(None).cast("double").alias("distance_miles_rounded"), "priority_score",
                  F.coalesce(F.col("priority_rank") <= top, F.lit(False)).alias("is_top20"), "rings"))
    return tr.unionByName(co)


@study_query
def measures_per_source(m: StudyModel) -> DataFrame:
    """Measures, fact rows and tracts per source."""
    def one(df: DataFrame, source: str, measure: str) -> DataFrame:
        return df.agg(F.lit(source).alias("source"), F.countDistinct(measure).alias("n_measures"),
                      F.count(F.lit(1)).alias("n_rows"), F.countDistinct("tract_fips").alias("n_units"))
    return one(m.measures, "PLACES", "measure_id").unionByName(
        one(m.vulnerability_long, "SVI", "measure_id")).unionByName(
        one(m.survey, "ACS", "variable"))


@study_query
def recursive_unit_ancestry(m: StudyModel) -> DataFrame:
    """Every unit's ancestors up the tract, county, region, state hierarchy,
    found by joining parent links until no new pair appears."""
    geo = m.geography
    shapes = m.raw("tract_shapes").select(
        F.col("geoid").alias("unit"), F.concat("statefp", "countyfp").alias("parent"))
    links = (shapes.select(F.lit("tract").alias("unit_level"), "unit",
                           F.lit("county").alias("parent_level"), "parent")
             .unionByName(geo.select(F.lit("county").alias("unit_level"), F.col("county_fips").alias("unit"),
                                     F.lit("region").alias("parent_level"),
                                     F.col("region").alias("parent")).distinct())
             .unionByName(geo.select(F.lit("region").alias("unit_level"), F.col("region").alias("unit"),
                                     F.lit("state").alias("parent_level"),
                                     F.col("state_fips").alias("parent")).distinct())
             .filter(F.col("unit").isNotNull() & F.col("parent").isNotNull())).persist()
    found = links.select("unit_level", "unit", F.col("parent_level").alias("ancestor_level"),
                         F.col("parent").alias("ancestor"), F.lit(1).alias("depth"))
    frontier = found
    step = links.select(F.col("unit_level").alias("ancestor_level"), F.col("unit").alias("ancestor"),
                        F.col("parent_level").alias("_pl"), F.col("parent").alias("_p"))
    while True:
        nxt = (frontier.join(step, ["ancestor_level", "ancestor"])
               .select("unit_level", "unit", F.col("_pl").alias("ancestor_level"),
                       F.col("_p").alias("ancestor"), (F.col("depth") + 1).alias("depth"))
               .join(found, ["unit_level", "unit", "ancestor_level", "ancestor"], "left_anti")
               .persist())
        if nxt.isEmpty():
            break
        found = found.unionByName(nxt)
        frontier = nxt
    return found.groupBy("unit_level", "unit", "ancestor_level", "ancestor").agg(
        F.min("depth").cast("int").alias("depth"))


# ---------------------------------------------------------------- revisions and pooled rates

@study_query
def county_access_index(m: StudyModel, radius_miles: float = K.CARE_DESERT_MILES) -> DataFrame:
    """Per county, the population-weighted distance to the nearest birthing
    hospital and the share of women of reproductive age within the radius of
    any."""
    birthing = _covered_points(m).filter(F.col("_n_b") > 0)
    covered = pairs_within(_units(m), birthing, radius_miles * METERS_PER_MILE).select(
        F.col("_uid").alias("tract_fips")).distinct().withColumn("_near", F.lit(True))
    rows = (m.geography.select("tract_fips", "county_fips", "total_population")
            .join(m.drive_time.select("tract_fips", "distance_miles"), "tract_fips", "left")
            .join(m.acs_headline.select("tract_fips", F.col("women_reproductive_age").alias("_women")),
                  "tract_fips", "left")
            .join(covered, "tract_fips", "left"))
    known = F.when(F.col("distance_miles").isNotNull(), F.col("total_population"))
    women, near = (F.coalesce(F.sum(x), F.lit(0.0)).cast("double") for x in (
        F.col("_women"), F.when(F.col("_near"), F.col("_women"))))
    sums = rows.groupBy("county_fips").agg(
        F.count(F.lit(1)).alias("tracts"), F.sum(known * F.col("distance_miles")).alias("_miles"),
        F.sum(known).alias("_people"), women.alias("women_15_44"), near.alias("women_within_30_miles"))
    return sums.select(
        "county_fips", "tracts",
        F.when(F.col("_people") != 0, F.col("_miles") / F.col("_people")).alias("avg_distance_miles"),
        "women_15_44", "women_within_30_miles",
        F.when(F.col("women_15_44") != 0, 100 * F.col("women_within_30_miles") / F.col("women_15_44"))
        .alias("pct_women_within_30_miles"))


@study_query
def measure_release_drift(m: StudyModel) -> DataFrame:
    """Per measure and year, how much a tract's value changes from one
    release to the next one that has it."""
    keys = ["locationid", "measureid", "_year"]
    values = L.measure_rows_counted(m.measure_rows).groupBy(*keys, "_release").agg(
        F.min(F.struct("line_no", "_value"))["_value"].alias("after"))
    # a tract, measure and year has one row per release here
    before = F.lag("after").over(Window.partitionBy(*keys).orderBy("_release"))
    pairs = values.withColumn("before", before).filter(F.col("before").isNotNull())
    change = F.abs(F.col("after") - F.col("before"))
    return pairs.groupBy(F.col("measureid").alias("measure_id"), F.col("_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n_pairs"), count_if(F.col("before") != F.col("after")).alias("n_revised"),
        F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
        F.avg(change).alias("mean_abs_change"), F.max(change).alias("max_abs_change"))


@study_query
def county_infant_mortality_5yr(m: StudyModel, years: int = 5, least_deaths: int = 5) -> DataFrame:
    """Infant mortality per county and state over the last years together;
    the rate is left out where deaths are few."""
    latest = m.infant.agg(F.max("year").alias("_latest"))
    rows = m.infant.join(latest, F.col("year") > F.col("_latest") - years).filter(
        F.col("live_births").isNotNull() & F.col("infant_deaths").isNotNull())
    births, deaths = F.col("live_births"), F.col("infant_deaths")
    return rows.groupBy("county_fips").agg(
        F.count(F.lit(1)).cast("int").alias("years_counted"), F.sum(births).alias("live_births"),
        F.sum(deaths).alias("infant_deaths")).withColumn(
        "imr_per_1000", F.when((deaths >= least_deaths) & (births != 0), 1000 * deaths / births))


@study_query
def tract_change_beyond_limits(m: StudyModel) -> DataFrame:
    """Per region and measure, tracts whose value changed by more than the
    confidence limits of their first and last year explain."""
    rows = m.measures.filter(F.col("low_ci").isNotNull() & F.col("high_ci").isNotNull())
    limits = F.struct("year", "low_ci", "high_ci")
    ends = rows.groupBy("tract_fips", "measure_id").agg(
        F.min(limits).alias("first"), F.max(limits).alias("last")).filter("first.year < last.year")
    risen, fallen = F.expr("last.low_ci > first.high_ci"), F.expr("last.high_ci < first.low_ci")
    return ends.join(m.geography.select("tract_fips", "region"), "tract_fips").groupBy(
        "region", "measure_id").agg(
        F.count(F.lit(1)).alias("tracts"), count_if(risen).alias("risen"),
        count_if(~risen & fallen).alias("fallen"), count_if(~risen & ~fallen).alias("unclear"))
