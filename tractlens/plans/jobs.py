"""Jobs that publish the loads and products, plus the feed and quality jobs.

Each job is ``job(spark, root)`` returning a DataFrame (see ``study_query``);
``refresh_all`` in ``plans.refresh`` writes them as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.functions.clean import normalize_names, shortest_decimal_text
from tractlens.operators import quality as Q
from tractlens.plans import loads as L
from tractlens.plans import products as P
from tractlens.plans.model import StudyModel
from tractlens.plans.study import study_query
from tractlens.sources.tables import INPUT_TABLES, read_table

# ---------------------------------------------------------------- loads


@study_query
def load_geography(m: StudyModel) -> DataFrame:
    """Tract dimension with region tags, interior point, centroid and population."""
    return m.geography


@study_query
def load_health_measures(m: StudyModel) -> DataFrame:
    """Typed measure fact: one row per tract, measure and year, earliest release winning."""
    return m.measures


@study_query
def quarantine_measure_rows(m: StudyModel) -> DataFrame:
    """Feed rows that fail validation, with the first failed rule."""
    return L.quarantine_measure_rows(m.measure_rows)


@study_query
def measure_drop_report(m: StudyModel) -> DataFrame:
    """Rows dropped by the measure load, per reason."""
    return L.measure_drop_report(m.measure_rows)


@study_query
def load_vulnerability(m: StudyModel) -> DataFrame:
    """Long tract vulnerability fact (nulls not stored)."""
    return m.vulnerability_long


@study_query
def vulnerability_wide(m: StudyModel) -> DataFrame:
    """Wide tract vulnerability table, one row per tract."""
    return m.vulnerability


@study_query
def load_county_vulnerability(m: StudyModel) -> DataFrame:
    """Typed county vulnerability."""
    return m.county_vulnerability


@study_query
def load_survey_estimates(m: StudyModel) -> DataFrame:
    """Long survey fact of estimate and margin per tract and variable."""
    return m.survey


@study_query
def acs_headline(m: StudyModel) -> DataFrame:
    """One headline survey row per tract."""
    return m.acs_headline


@study_query
def load_hospitals(m: StudyModel) -> DataFrame:
    """Facility dimension with a county and point found by county name."""
    return m.hospitals


@study_query
def hospitals_without_point(m: StudyModel) -> DataFrame:
    """Facilities whose county name did not match a county boundary."""
    return m.hospitals.filter(F.col("lat").isNull()).select("ccn", "facility_name", "state")


@study_query
def load_hospital_quality(m: StudyModel) -> DataFrame:
    """Readmission ratios and timely-care scores in one quality fact."""
    return m.quality


@study_query
def shortage_county_rollup(m: StudyModel) -> DataFrame:
    """Provider shortage designations per county and discipline."""
    return m.shortage


@study_query
def load_infant_mortality(m: StudyModel) -> DataFrame:
    """County-year infant mortality, most births winning per key."""
    return m.infant


@study_query
def infant_mortality_race(m: StudyModel) -> DataFrame:
    """Race-specific infant mortality rows."""
    return m.infant_race


@study_query
def geography_keys(m: StudyModel) -> DataFrame:
    """Surrogate keys of tracts and counties, numbered by code."""
    t = L.surrogate_keys(m.raw("tract_shapes"), "geoid").select(
        F.lit("tract").alias("level"), F.col("geoid").alias("natural_key"), "sk")
    c = L.surrogate_keys(m.raw("county_shapes"), "geoid").select(
        F.lit("county").alias("level"), F.col("geoid").alias("natural_key"), "sk")
    return t.unionByName(c)


@study_query
def polygon_centroids(m: StudyModel) -> DataFrame:
    """Signed area and planar centroid of every tract and county boundary."""
    return L.polygon_centroids(m.raw("tract_shapes"), "tract").unionByName(
        L.polygon_centroids(m.raw("county_shapes"), "county"))


@study_query
def flatten_measure_rows(m: StudyModel) -> DataFrame:
    """Feed rows with the year filled from the release and the point as text."""
    raw = m.raw("health_measures")
    coords = F.col("geolocation.coordinates")
    ok = (coords.isNotNull() & (F.size(coords) == 2) & coords[0].isNotNull()
          & coords[1].isNotNull() & ~F.isnan(coords[0]) & ~F.isnan(coords[1]))
    wkt = F.concat(F.lit("POINT("), shortest_decimal_text(coords[0]), F.lit(" "),
                   shortest_decimal_text(coords[1]), F.lit(")"))
    return raw.select("release", "line_no", F.coalesce("year", "release").alias("year_filled"),
                      F.when(ok, wkt).alias("point_wkt"))


# ---------------------------------------------------------------- products

@study_query
def maternal_risk_index(m: StudyModel) -> DataFrame:
    """0-100 maternal risk index per tract with quintiles."""
    return m.risk_index


@study_query
def drive_time(m: StudyModel) -> DataFrame:
    """Nearest birthing-friendly hospital, distance, band and care-desert flag per tract."""
    return m.drive_time


@study_query
def double_burden(m: StudyModel) -> DataFrame:
    """Burden flags and their count per scored tract."""
    return m.double_burden


@study_query
def county_priority(m: StudyModel) -> DataFrame:
    """Counties ranked by the mean of five scaled scores."""
    return m.county_priority


@study_query
def readmission_by_svi_quintile(m: StudyModel) -> DataFrame:
    """Excess readmission statistics per county-vulnerability quintile and measure."""
    return m.readmission_by_quintile


@study_query
def readmission_quintile_rollup(m: StudyModel) -> DataFrame:
    """Count-weighted readmission figures per quintile."""
    return P.build_readmission_rollup(m.readmission_by_quintile)


@study_query
def readmission_quintile_pivot(m: StudyModel) -> DataFrame:
    """Mean readmission ratio per quintile for each measure and overall."""
    return P.build_readmission_pivot(m.hospitals, m.county_vulnerability, m.quality)


# ---------------------------------------------------------------- inputs and quality

@study_query
def table_row_counts(m: StudyModel) -> DataFrame:
    """Row count of every input table, repeated rows included."""
    parts = [read_table(m.spark, m.root, t).agg(F.lit(t).alias("table_name"),
                                                 F.count(F.lit(1)).alias("row_count"))
             for t in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Natural keys of the raw inputs.
RAW_KEYS = {
    "health_measures": ("locationid", "measureid", "year"),
    "vulnerability_tracts": ("fips",),
    "hospitals": ("facility_id",),
    "readmissions": ("facility_id", "measure_name"),
    "timely_care": ("facility_id", "measure_id"),
    "shortage_areas": ("hpsa_id",),
    "infant_mortality": ("county_fips", "year"),
    "survey_estimates": ("geoid", "variable"),
}


@study_query
def raw_key_profile(m: StudyModel) -> DataFrame:
    """Rows, null keys, distinct and repeated keys and exact repeats per raw input."""
    out = None
    for table, key in RAW_KEYS.items():
        prof = Q.key_profile(read_table(m.spark, m.root, table), list(key), table)
        out = prof if out is None else out.unionByName(prof)
    return out


@study_query
def normalize_column_names(m: StudyModel) -> DataFrame:
    """Normalized lower snake-case header names of every input table."""
    rows = []
    for table in INPUT_TABLES:
        names = read_table(m.spark, m.root, table).columns
        for i, (raw, norm) in enumerate(zip(names, normalize_names(names)), start=1):
            rows.append((table, i, raw, norm))
    return m.spark.createDataFrame(rows, "table_name string, position int, raw_name string, "
                                         "normalized string")


@study_query
def data_quality_suite(m: StudyModel) -> DataFrame:
    """The load gate: key, orphan, range and count checks, one row per check."""
    return Q.study_checks(m)
