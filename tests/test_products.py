"""The data products on small tables, with results worked out by hand."""

import pytest

from tractlens.plans import products as P


def _by_key(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_risk_index(spark):
    values = {
        "t1": {"DIABETES": 10, "BPHIGH": 30, "DEPRESSION": 20, "MHLTH": 10, "ACCESS2": 10},
        "t2": {"DIABETES": 10, "DEPRESSION": 25, "ACCESS2": 20, "LACKTRPT": 10},
        "t3": {"OBESITY": 30, "MHLTH": 15, "CHECKUP": 99},
        "no mental health": {"DIABETES": 90}, "no vulnerability": {"CSMOKING": 99, "MHLTH": 99}}
    rows = [(t, m, 2022, float(v)) for t, of in values.items() for m, v in of.items()]
    fact = spark.createDataFrame(rows + [("t1", "CSMOKING", 2021, 80.0), ("old", "MHLTH", 2021, 1.0)],
                                 "tract_fips string, measure_id string, year int, data_value double")
    geography = spark.createDataFrame([(t, "28001", "Delta", 50) for t in ("t1", "t2")],
                                      "tract_fips string, county_fips string, region string, total_population long")
    svi = spark.createDataFrame([("t1", 0.5), ("t2", 1.0), ("t3", 0.25), ("no mental health", 0.0),
                                 ("no vulnerability", None)], "tract_fips string, rpl_themes double")
    # scaled parts: t1 50, 0, 33.3, 33.3; t2 0, 100, 100, 100; t3 100, 0, 0, 0
    assert _by_key(P.build_risk_index(fact, geography, svi)) == {
        "t1": ("28001", "Delta", 50, 20.0, 15.0, 5.0, 50.0, 29.2, 2),
        "t2": ("28001", "Delta", 50, 10.0, 25.0, 15.0, 100.0, 75.0, 3),
        "t3": (None, None, None, 30.0, 15.0, 0.0, 25.0, 25.0, 1)}


def test_latest_year_of_an_empty_or_yearless_fact(spark):
    fact = spark.createDataFrame([("t1", None), ("t2", 2021), ("t2", 2022), ("t3", 2022)], "tract_fips string, year int")
    assert sorted(r.tract_fips for r in P.latest_year_rows(fact).collect()) == ["t2", "t3"]
    assert P.latest_year_rows(fact.where("year is null")).count() == 0
    assert P.latest_year_rows(fact.where("false")).count() == 0


def test_drive_time(spark):
    # a degree of the equator is 111,319.49 m, or 69.171 miles
    tracts = spark.createDataFrame([("near", 0.0, 0.2), ("far", 0.0, 0.5), ("between two", 0.0, 1.0),
                                    ("nowhere", None, None)], "tract_fips string, cent_lat double, cent_lon double") \
        .selectExpr("*", "'28001' county_fips", "'Delta' region", "9L total_population")
    hospitals = spark.createDataFrame(
        [("200", True, 0.0, 0.0), ("100", True, 0.0, 2.0), ("050", False, 0.0, 0.2), ("010", True, None, None),
         ("020", None, 0.0, 0.5)], "ccn string, birthing_friendly boolean, lat double, lon double")
    got = {r.tract_fips: r for r in P.build_drive_time(tracts, hospitals).collect()}
    assert {t: (r.nearest_ccn, r.distance_miles_rounded, r.est_drive_minutes, r.drive_time_band, r.is_care_desert)
            for t, r in got.items()} == {
        "near": ("200", 13.8, 18.4, "0-15 min", False),
        "far": ("200", 34.6, 46.1, "30-45 min", True),
        "between two": ("100", 69.2, 92.2, "60+ min", True)}
    assert got["between two"].distance_miles == pytest.approx(69.1709, abs=1e-4)
    assert P.build_drive_time(tracts, hospitals.where("false")).count() == 0


def test_bands_are_closed_above(spark):
    miles = spark.createDataFrame([(m,) for m in (0.0, 15.0, 15.01, 30.0, 45.0, 60.0, 60.01)], "m double")
    assert [r[0] for r in miles.select(P.drive_band(miles["m"])).collect()] == [
        "0-15 min", "0-15 min", "15-30 min", "15-30 min", "30-45 min", "45-60 min", "60+ min"]


def test_double_burden(spark):
    risk = spark.createDataFrame([("all", 90.0, 5), ("none", 50.0, 4), ("unknown", 80.0, 5)],
                                 "tract_fips string, mri double, mri_quintile int")
    drive = spark.createDataFrame([("all", 31.0, True), ("none", 3.0, False), ("other", 99.0, True)],
                                  "tract_fips string, distance_miles_rounded double, is_care_desert boolean")
    svi = spark.createDataFrame([("all", 0.8, 12.0), ("none", 0.79, None)],
                                "tract_fips string, rpl_themes double, ep_uninsur double")
    assert _by_key(P.build_double_burden(risk, drive, svi)) == {
        "all": (90.0, 5, 31.0, 0.8, 12.0, True, True, True, 3),
        "none": (50.0, 4, 3.0, 0.79, None, False, False, False, 0),
        "unknown": (80.0, 5, None, None, None, True, None, None, 1)}


def test_county_priority(spark):
    risk = spark.createDataFrame([("a1", "28001", 100, 10.0), ("a2", "28001", 300, 30.0), ("b1", "28003", 100, 45.0),
                                  ("c1", "28005", 200, 5.0)],
                                 "tract_fips string, county_fips string, total_population long, mri double")
    drive = spark.createDataFrame([("a1", True), ("a2", False), ("b1", True)],
                                  "tract_fips string, is_care_desert boolean")
    infant = spark.createDataFrame([("28001", 5.0), ("28001", 9.0), ("28005", 18.0), ("28000", 99.0),
                                    ("28003", None)], "county_fips string, imr_per_1000 double")
    svi = spark.createDataFrame([("28001", 0.5, 10.0), ("28003", 1.0, 20.0), ("28099", 0.0, 90.0)],
                                "county_fips string, rpl_themes double, pct_uninsured double")
    # scaled parts: 50, 25, 50, 0, 0; 100, 100, 0, 100, 100; 0, 0, 100 and two unknown
    assert _by_key(P.build_county_priority(risk, drive, infant, svi)) == {
        "28003": (100, 45.0, 100.0, None, 1.0, 20.0, 80.0, 1),
        "28001": (400, 25.0, 25.0, 9.0, 0.5, 10.0, 25.0, 2),
        "28005": (200, 5.0, 0.0, 18.0, None, None, 20.0, 3)}


def test_readmissions_by_quintile(spark):
    # six hospitals in five buckets: the first has two
    hospitals = spark.createDataFrame([(f"h{i}", f"c{i}") for i in range(1, 8)], "ccn string, county_fips string")
    svi = spark.createDataFrame([(f"c{i}", i / 10 if i < 6 else None) for i in range(1, 7)],
                                "county_fips string, rpl_themes double")
    quality = spark.createDataFrame(
        [("h1", "HRRP", "X", 0.9), ("h2", "HRRP", "X", 1.2), ("h2", "OTHER", "X", 9.0), ("h1", "HRRP", "Y", 1.00004),
         ("h6", "HRRP", "X", 1.0), ("h7", "HRRP", "X", 5.0)],
        "ccn string, measure_type string, measure_id string, score double")
    got = P.build_readmission_by_quintile(hospitals, svi, quality)
    assert sorted(map(tuple, got.collect())) == [
        (1, "X", 2, 1.05, 1.05, 0.9, 1.2, 1, 50.0),
        (1, "Y", 1, 1.0, 1.0, 1.0, 1.0, 1, 100.0),
        (5, "X", 1, 1.0, 1.0, 1.0, 1.0, 0, 0.0)]
    assert sorted(map(tuple, P.build_readmission_rollup(got).collect())) == [
        (1, 3, 1.0333, 66.7), (5, 1, 1.0, 0.0)]
