"""Data products built on the typed star schema.

* maternal risk index per tract (four min-max scaled components, quintiles)
* drive time to the nearest birthing-friendly hospital per tract
* double burden flags per tract
* county priority ranking (five scaled scores)
* readmission ratios by county-vulnerability quintile of hospitals

Global extremes are one-row aggregates joined back by broadcast; quintiles
and ranks use the distributed positions of ``operators.rank``; nearest
hospitals use the grid search of ``operators.spatial``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions.geo import METERS_PER_MILE, ellipsoid_distance
from tractlens.operators import rank as R
from tractlens.operators.rates import (count_if, mean_null_as_zero, minmax_scale, share,
                                       weighted_mean)
from tractlens.operators.spatial import nearest_planar
from tractlens.plans import constants as K


def latest_year_rows(fact: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Rows of the latest year over the whole fact (all measures).

    ``latest`` is one row with that year, if there is a cheaper way to it than
    the fact. As a plain comparison the filter moves below the fact's joins and
    shuffles, down to the scan.
    """
    latest = fact.agg(F.max("year")) if latest is None else latest
    return fact.filter(F.col("year") == latest.scalar())


def build_risk_index(fact: DataFrame, geography: DataFrame, vulnerability: DataFrame,
                     latest: DataFrame | None = None) -> DataFrame:
    """Maternal risk index: pre-existing conditions, mental health, access
    and structural vulnerability, each min-max scaled to 0-100 over the
    scored tracts, averaged into ``mri`` and bucketed into quintiles."""
    m, v = F.col("measure_id"), F.col("data_value")
    # a tract with none of these measures has no score
    used = latest_year_rows(fact, latest).filter(m.isin(*K.RISK_PRE_EXISTING, *K.RISK_MENTAL, *K.RISK_ACCESS))
    per_tract = used.groupBy("tract_fips").agg(
        F.avg(F.when(m.isin(*K.RISK_PRE_EXISTING), v)).alias("pre_existing_avg"),
        F.avg(F.when(m.isin(*K.RISK_MENTAL), v)).alias("mental_health_avg"),
        F.max(F.when(m == "ACCESS2", v)).alias("access2"),
        F.max(F.when(m == "LACKTRPT", v)).alias("lacktrpt"))
    svi = vulnerability.select("tract_fips", "rpl_themes")
    geo = geography.select("tract_fips", "county_fips", "region", "total_population")
    rows = (per_tract.join(svi, "tract_fips", "left").join(geo, "tract_fips", "left")
            .withColumn("access_risk_raw",
                        (F.coalesce("access2", F.lit(0.0)) + F.coalesce("lacktrpt", F.lit(0.0))) / 2)
            .withColumn("structural_risk_raw", F.col("rpl_themes") * 100)
            .filter(F.col("pre_existing_avg").isNotNull() & F.col("mental_health_avg").isNotNull()
                    & F.col("structural_risk_raw").isNotNull()))
    scaled = minmax_scale(rows, {"_s1": "pre_existing_avg", "_s2": "mental_health_avg",
                                 "_s3": "access_risk_raw", "_s4": "structural_risk_raw"})
    scored = scaled.withColumn("_mri", mean_null_as_zero(["_s1", "_s2", "_s3", "_s4"]))
    bucketed = R.ntile(scored, [F.col("_mri").asc(), F.col("tract_fips").asc()], 5, "mri_quintile")
    return bucketed.select(
        "tract_fips", "county_fips", "region", "total_population",
        F.round("pre_existing_avg", 2).alias("pre_existing_avg"),
        F.round("mental_health_avg", 2).alias("mental_health_avg"),
        F.round("access_risk_raw", 2).alias("access_risk_raw"),
        F.round("structural_risk_raw", 2).alias("structural_risk_raw"),
        F.round("_mri", 1).alias("mri"), "mri_quintile")


def drive_band(miles: F.Column) -> F.Column:
    """Drive-time band label of a distance in miles (bands closed above)."""
    expr = None
    for upper, label in K.DRIVE_BANDS:
        expr = F.when(miles <= upper, label) if expr is None else expr.when(miles <= upper, label)
    return expr.otherwise(K.DRIVE_BAND_LAST)


def birthing_targets(hospitals: DataFrame) -> DataFrame:
    return hospitals.filter(F.col("birthing_friendly") & F.col("lat").isNotNull()
                            & F.col("lon").isNotNull())


def tract_units(geography: DataFrame) -> DataFrame:
    return geography.filter(F.col("cent_lat").isNotNull() & F.col("cent_lon").isNotNull())


def build_drive_time(geography: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Nearest birthing-friendly hospital per tract (planar degree order,
    ties to the smallest ccn), its ellipsoidal distance, drive-time band and
    care-desert flag."""
    units = tract_units(geography)
    near = nearest_planar(units, birthing_targets(hospitals), "tract_fips", "cent_lon", "cent_lat",
                          "ccn", "lon", "lat")
    j = units.join(near, "tract_fips")
    miles = ellipsoid_distance("cent_lat", "cent_lon", "_tlat", "_tlon") / METERS_PER_MILE
    j = j.withColumn("distance_miles", miles)
    return j.select(
        "tract_fips", "county_fips", "region", "total_population",
        F.col("_tid").alias("nearest_ccn"), "distance_miles",
        F.round("distance_miles", 1).alias("distance_miles_rounded"),
        F.round(F.col("distance_miles") / K.DRIVE_SPEED_MPH * 60, 1).alias("est_drive_minutes"),
        drive_band(F.col("distance_miles")).alias("drive_time_band"),
        (F.col("distance_miles") > K.CARE_DESERT_MILES).alias("is_care_desert"))


def build_double_burden(risk: DataFrame, drive: DataFrame, vulnerability: DataFrame) -> DataFrame:
    """Three burden flags per scored tract and their count (0-3)."""
    d = drive.select("tract_fips", "distance_miles_rounded", "is_care_desert")
    v = vulnerability.select("tract_fips", F.col("rpl_themes").alias("svi_overall"),
                             F.col("ep_uninsur").alias("pct_uninsured"))
    j = risk.select("tract_fips", "mri", "mri_quintile").join(d, "tract_fips", "left") \
        .join(v, "tract_fips", "left")
    top_mri = F.col("mri_quintile") == 5
    top_svi = F.col("svi_overall") >= 0.8
    flags = [top_mri, F.col("is_care_desert"), top_svi]
    count = sum(F.when(f, 1).otherwise(0) for f in flags)
    return j.select("tract_fips", "mri", "mri_quintile", "distance_miles_rounded", "svi_overall",
                    "pct_uninsured", top_mri.alias("top_mri"), "is_care_desert",
                    top_svi.alias("top_svi"), count.cast("int").alias("burden_count"))


def build_county_priority(risk: DataFrame, drive: DataFrame, infant: DataFrame,
                          county_vulnerability: DataFrame) -> DataFrame:
    """County ranking by the mean of five 0-100 scores: weighted risk
    index, share of population in care deserts, infant mortality,
    vulnerability and uninsured."""
    pop = F.col("total_population")
    desert = drive.select("tract_fips", "is_care_desert")
    counties = (risk.join(desert, "tract_fips", "left").groupBy("county_fips").agg(
        F.sum(pop).alias("county_pop"),
        weighted_mean("mri", pop).alias("_mri"),
        F.sum(F.when(F.col("is_care_desert"), pop)).alias("_desert_pop")))
    counties = counties.withColumn(
        "_pct_desert", F.when(F.col("county_pop") != 0,
                              100.0 * F.coalesce("_desert_pop", F.lit(0)) / F.col("county_pop")))
    imr = (infant.filter(F.substring("county_fips", 3, 3) != "000")
           .groupBy("county_fips").agg(F.max("imr_per_1000").alias("imr_per_1000")))
    cv = county_vulnerability.select("county_fips", F.col("rpl_themes").alias("_svi"),
                                     F.col("pct_uninsured"))
    j = counties.join(imr, "county_fips", "left").join(cv, "county_fips", "left") \
        .withColumn("_imr0", F.coalesce("imr_per_1000", F.lit(0.0)))
    scaled = minmax_scale(j, {"_c1": "_mri", "_c2": "_pct_desert", "_c3": "_imr0",
                              "_c4": "_svi", "_c5": "pct_uninsured"})
    scored = scaled.withColumn("_score", mean_null_as_zero(["_c1", "_c2", "_c3", "_c4", "_c5"]))
    ranked = R.dense_rank(scored, "_score", "priority_rank", descending=True)
    return ranked.select(
        "county_fips", "county_pop", F.round("_mri", 1).alias("county_mri"),
        F.round("_pct_desert", 1).alias("pct_in_care_desert"), "imr_per_1000",
        F.round("_svi", 3).alias("svi_overall_pct"), "pct_uninsured",
        F.round("_score", 1).alias("priority_score"), "priority_rank")


def hospital_svi_quintiles(hospitals: DataFrame, county_vulnerability: DataFrame) -> DataFrame:
    """Hospitals in 5 equal-count buckets by their county's vulnerability
    (ascending, nulls last)."""
    h = hospitals.select("ccn", "county_fips").join(
        county_vulnerability.select("county_fips", "rpl_themes"), "county_fips", "inner")
    return R.ntile(h, [F.col("rpl_themes").asc_nulls_last(), F.col("ccn").asc()], 5,
                   "county_svi_quintile")


def hrrp_rows_by_quintile(hospitals: DataFrame, county_vulnerability: DataFrame,
                          quality: DataFrame) -> DataFrame:
    q = hospital_svi_quintiles(hospitals, county_vulnerability)
    hrrp = quality.filter(F.col("measure_type") == "HRRP").select("ccn", "measure_id", "score")
    return q.join(hrrp, "ccn")


def build_readmission_by_quintile(hospitals: DataFrame, county_vulnerability: DataFrame,
                                  quality: DataFrame) -> DataFrame:
    """Excess readmission ratio statistics per quintile and measure."""
    rows = hrrp_rows_by_quintile(hospitals, county_vulnerability, quality)
    s = F.col("score")
    g = rows.groupBy("county_svi_quintile", F.col("measure_id").alias("hrrp_measure")).agg(
        F.count(F.lit(1)).alias("n_hospital_measures"),
        F.round(F.avg(s), 4).alias("avg_err"),
        F.round(F.percentile(s, 0.5), 4).alias("median_err"),
        F.round(F.min(s), 4).alias("min_err"), F.round(F.max(s), 4).alias("max_err"),
        count_if(s > 1).alias("n_worse_than_expected"))
    return g.withColumn("pct_worse_than_expected",
                        F.round(share(F.col("n_worse_than_expected"),
                                      F.col("n_hospital_measures")), 1))


def build_readmission_rollup(by_quintile: DataFrame) -> DataFrame:
    """Per quintile: count-weighted mean of the (rounded) measure means."""
    n = F.col("n_hospital_measures")
    g = by_quintile.groupBy("county_svi_quintile").agg(
        F.sum(n).alias("measures"),
        F.try_divide(F.sum(F.col("avg_err") * n), F.sum(n)).alias("_w"),
        F.sum("n_worse_than_expected").alias("_worse"))
    return g.select("county_svi_quintile", "measures", F.round("_w", 4).alias("weighted_avg_err"),
                    F.round(share(F.col("_worse"), F.col("measures")), 1)
                    .alias("pct_worse_than_expected"))


def build_readmission_pivot(hospitals: DataFrame, county_vulnerability: DataFrame,
                            quality: DataFrame) -> DataFrame:
    """One row per quintile with the mean ratio of each measure and overall."""
    rows = hrrp_rows_by_quintile(hospitals, county_vulnerability, quality)
    s, m = F.col("score"), F.col("measure_id")
    cols = [F.round(F.avg(F.when(m == mid, s)), 3).alias(name) for mid, name in K.HRRP_MEASURES]
    return rows.groupBy("county_svi_quintile").agg(
        F.countDistinct("ccn").alias("n_hospitals"), *cols,
        F.round(F.avg(s), 3).alias("overall"),
        F.round(share(count_if(s > 1), F.count(F.lit(1))), 1).alias("pct_worse_than_expected"))
