"""Reports on rows that the tests build, with results worked out by hand."""

import pytest

from tractlens.operators.quality import fact_checks
from tractlens.plans import analysis as A
from tractlens.plans.model import StudyModel


@pytest.fixture
def model(spark):
    return StudyModel(spark, "")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pooled_infant_mortality(spark, model):
    model.infant = spark.createDataFrame(
        [("01001", 2018, 1000, 9), ("01001", 2020, 1000, 3), ("01001", 2024, 500, 3),
         ("01003", 2024, 100, 4), ("01005", 2023, 10, None)],
        "county_fips string, year int, live_births long, infant_deaths long")
    assert _rows(A.county_infant_mortality_5yr(spark, "", model=model)) == [
        ("01001", 2, 1500, 6, 4.0), ("01003", 1, 100, 4, None)]


def test_change_beyond_limits(spark, model):
    model.measures = spark.createDataFrame(
        [("t1", "A", 2018, 1.0, 2.0), ("t1", "A", 2019, 9.0, 9.5), ("t1", "A", 2020, 2.5, 3.0),
         ("t2", "A", 2018, 5.0, 6.0), ("t2", "A", 2020, 1.0, 4.0),
         ("t3", "A", 2018, 1.0, 2.0), ("t3", "A", 2020, 2.0, 3.0),
         ("t4", "A", 2018, 1.0, 2.0), ("t4", "A", 2020, None, 3.0)],
        "tract_fips string, measure_id string, year int, low_ci double, high_ci double")
    model.geography = spark.createDataFrame([(f"t{i}", "R") for i in range(1, 5)],
                                            "tract_fips string, region string")
    assert _rows(A.tract_change_beyond_limits(spark, "", model=model)) == [("R", "A", 3, 1, 1, 1)]


def test_release_drift(spark, model):
    model.measure_rows = spark.createDataFrame(
        [("t", "A", 2019, 2021, 5, 10.0, None), ("t", "A", 2019, 2021, 5, 10.0, None),
         ("t", "A", 2019, 2021, 9, 99.0, None), ("t", "A", 2019, 2023, 1, 12.0, None),
         ("t", "A", 2019, 2024, 1, 12.0, None), ("t", "A", 2019, 2025, 1, 50.0, "bad_value")],
        "locationid string, measureid string, _year int, _release int, line_no long, _value double, "
        "reason string")
    assert _rows(A.measure_release_drift(spark, "", model=model)) == [
        ("A", 2019, 2, 1, 11.0, 12.0, 1.0, 2.0)]


def test_dose_response_keeps_tracts_with_other_measures_only(spark, model):
    model.vulnerability = spark.createDataFrame([("t1", 0.5), ("t2", 0.6), ("t3", 0.7)],
                                                "tract_fips string, rpl_themes double")
    model.geography = spark.createDataFrame([("t1", 100), ("t2", 300), ("t3", 500)],
                                            "tract_fips string, total_population long")
    model.measures = spark.createDataFrame([("t1", "DIABETES", 2023, 8.0), ("t2", "OTHER", 2023, 1.0),
                                            ("t3", "DIABETES", 2022, 9.0)],
                                           "tract_fips string, measure_id string, year int, data_value double")
    rows = {r["svi_quintile"]: r for r in A.dose_response_svi(spark, "", model=model).collect()}
    assert {k: (r["tracts"], r["population"]) for k, r in rows.items()} == {1: (1, 100), 2: (1, 300)}
    assert rows[1]["diabetes"] == 8.0


def test_fact_checks_count_every_row(spark):
    """Also rows without a tract, measure or year; none of them is shuffled by itself."""
    fact = spark.createDataFrame(
        [("t1", "M", 2020, 5.0), ("t1", "M", 2021, 101.0), ("t1", "COUNT", 2021, 101.0), ("t1", "other", 2021, -1.0),
         ("gone", "M", 2021, -1.0), ("gone", None, 2021, 5.0), (None, "M", None, None)],
        "tract_fips string, measure_id string, year int, data_value double")
    geo = spark.createDataFrame([("t1",), ("t1",), ("t2",)], "tract_fips string")
    dim = spark.createDataFrame([("PLACES", "M", "percent"), ("PLACES", "COUNT", "count"), ("ACS", "other", "percent")],
                                "source string, measure_id string, unit string")

    def counts(rows):
        return {r.check_name: (r.bad_rows, r.expected, r.passed) for r in fact_checks(rows, geo, dim).collect()}
    assert counts(fact) == {
        "fact_orphan_tract": (3, 0, False), "fact_orphan_measure": (2, 0, False), "percent_out_of_range": (2, 0, False),
        "distinct_years": (2, None, None), "rows_fact": (7, None, None)}
    assert counts(fact.where("false")) == {
        "fact_orphan_tract": (0, 0, True), "fact_orphan_measure": (0, 0, True), "percent_out_of_range": (0, 0, True),
        "distinct_years": (0, None, None), "rows_fact": (0, None, None)}
    plan = fact_checks(fact, geo, dim)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftOuter, (tract_fips") < plan.index("Aggregate [tract_fips") < plan.index("LeftOuter, (measure_id")
