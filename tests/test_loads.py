from pyspark.sql import functions as F

from tractlens.operators.dedupe import first_per_key, with_file_order
from tractlens.plans import loads as L

HM = ("release string, line_no bigint, stateabbr string, locationid string, year string, "
      "measureid string, measure string, short_question_text string, category string, "
      "data_value string, low_confidence_limit string, high_confidence_limit string, "
      "totalpopulation string")


def _feed(spark):
    t = "28001000000"
    rows = [
        ("2022", 1, "MS", t, "2020", "DIABETES", "d", "Diabetes", "Health Outcomes", "15.1", "14", "16", "100"),
        ("2021", 9, "MS", t, "2020", "DIABETES", "d", "Diabetes", "Health Outcomes", "14.9", "x", None, "n/a"),
        ("2021", 9, "MS", t, "2020", "DIABETES", "d", "Diabetes", "Health Outcomes", "14.9", "x", None, "n/a"),
        ("2021", 3, "MS", t, "2020", "DIABETES", "d", "Diabetes", "Health Outcomes", "13.0", None, None, "90"),
        ("2023", 4, "MS", t, None, "CHECKUP", "c", "Checkup", "Prevention", " 70.5 ", None, None, "10"),
        ("2023", 5, "MS", t, "20x", "CHECKUP", "c", "Checkup", "Prevention", "1", None, None, None),
        ("2023", 6, "MS", t, "2020", None, "c", "Checkup", "Prevention", "**", None, None, None),
        ("2023", 7, "MS", t, "2020", "OBESITY", "o", "Obesity", "Health Outcomes", "**", None, None, None),
        ("2023", 8, "MS", "99999999999", "2020", "OBESITY", "o", "Obesity", "Health Outcomes", "30", None, None, None),
        ("2023", 10, "MS", t, "2020", "OBESITY", "o", "Obesity", "Health Outcomes", "", None, None, None),
    ]
    return spark.createDataFrame(rows, HM), spark.createDataFrame([(t,)], "tract_fips string")


def test_measure_load_rules(spark):
    feed, tracts = _feed(spark)
    classified = L.classify_measure_rows(feed, tracts)
    reasons = {(r.release, r.line_no): r.reason for r in classified.collect()}
    assert reasons[("2023", 5)] == "bad_year"
    assert reasons[("2023", 6)] == "null_measure"
    assert reasons[("2023", 7)] == "bad_value"
    assert reasons[("2023", 8)] == "unknown_tract"
    assert reasons[("2023", 10)] == "bad_value"
    fact = {(r.measure_id, r.year): r for r in L.dedupe_measure_rows(
        L.measure_rows_counted(classified)).collect()}
    assert len(fact) == 2
    d = fact[("DIABETES", 2020)]
    assert (d.release, d.data_value, d.low_ci, d.total_population) == (2021, 13.0, None, 90)
    c = fact[("CHECKUP", 2021)]
    assert c.data_value == 70.5 and c.release == 2023


def test_latest_year_counts_the_rows_of_the_fact_only(spark):
    feed, tracts = _feed(spark)
    t = "28001000000"
    more = [("2030", 1, "MS", "99999999999", "2028", "OBESITY", "o", "Obesity", "c", "30", None, None, None),
            ("2030", 2, "MS", None, "2028", "OBESITY", "o", "Obesity", "c", "30", None, None, None),
            ("2030", 3, "MS", t, "2028", "OBESITY", "o", "Obesity", "c", "**", None, None, None),
            ("2030", 4, "MS", t, "2028", None, "o", "Obesity", "c", "30", None, None, None)]
    feed = feed.union(spark.createDataFrame(more, HM))
    assert [tuple(r) for r in L.latest_measure_year(feed, tracts).collect()] == [(2021,)]
    assert [tuple(r) for r in L.latest_measure_year(feed.limit(0), tracts).collect()] == [(None,)]


def test_first_release_of_a_measure_is_one_that_counts(spark):
    """A missing release comes first; one without a usable row doesn't count."""
    t = "28001000000"
    rows = [(release, line, "MS", tract, "2020", measure, f"{measure} {release}", "s", "c", value, None, None, None)
            for release, line, tract, measure, value in [
                ("2021", 1, t, "BINGE", "**"), ("2021", 2, "99999999999", "BINGE", "1"), ("2022", 3, t, "BINGE", "2"),
                ("2023", 4, t, "BINGE", "3"), ("2021", 5, t, "SLEEP", "4"), (None, 6, t, "SLEEP", "5"),
                ("2021", 7, t, None, "6")]]
    typed, tracts = L.typed_measure_rows(spark.createDataFrame(rows, HM)), spark.createDataFrame([(t,)], "tract_fips string")
    classified = L.classify_typed_rows(typed, tracts)
    fact = L.dedupe_measure_rows(L.measure_rows_counted(classified))
    few = L.rows_of_first_release(typed, fact)
    assert sorted(r.line_no for r in few.collect()) == [3, 6]
    whole, part = (sorted(map(str, L.build_measure_dim(c).collect())) for c in (
        classified, L.classify_typed_rows(few, tracts)))
    assert whole == part


def test_merge_release_is_idempotent_and_earliest_wins(spark):
    feed, tracts = _feed(spark)
    classified = L.classify_measure_rows(feed, tracts)
    full = L.dedupe_measure_rows(L.measure_rows_counted(classified))
    others = L.dedupe_measure_rows(L.measure_rows_counted(classified.filter("release <> '2021'")))
    arriving = L.arriving_release_rows(classified, "2021")
    merged = L.merge_release(others, arriving)
    assert sorted(merged.collect()) == sorted(full.collect())
    again = L.merge_release(merged, arriving)
    assert sorted(again.collect()) == sorted(full.collect())


def test_first_per_key_descending_prefers_values_over_nulls(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 5, 2), ("a", 3, 3), ("b", None, 4)],
                               "k string, births long, v long")
    got = {r.k: (r.births, r.v) for r in first_per_key(df, ["k"], ["births"], descending=True).collect()}
    assert got == {"a": (5, 2), "b": (None, 4)}


def test_infant_mortality_split_and_best_row(spark):
    rows = [
        ("Saldale", "28001", "2020", "760", "3", "", "2", "1", "Rate suppressed"),
        ("Saldale", "28001", "2020", "700", "3", "4.3", "2", "1", "provisional"),
        ("Saldale", "8001", "2021", "10", "1", "x", None, None, None),
        ("Magnolia total", "28000", "2021", "100", "1", "10.0", None, None, None),
        ("Black race, non-Hispanic (M)", "28", "2024", "9921", "134", "13.5", None, None, None),
        ("Yardale", "28003", None, "1", "1", "1", None, None, None),
    ]
    df = spark.createDataFrame(rows, "county_name string, county_fips string, year string, "
                               "live_births string, infant_deaths string, imr_per_1000 string, "
                               "neonatal_deaths string, postneonatal_deaths string, notes string")
    fact = {(r.county_fips, r.year): r for r in L.build_infant_mortality(df).collect()}
    assert set(fact) == {("28001", 2020), ("08001", 2021), ("28000", 2021)}
    assert fact[("28001", 2020)].live_births == 760 and fact[("28001", 2020)].imr_per_1000 is None
    race = L.build_infant_mortality_race(df).collect()
    assert len(race) == 1 and race[0].state == "28"


def test_shortage_rollup(spark):
    rows = [("H1", "pc", "AL", None, "Designated", "1085", "11", "Primary Care", None),
            ("H2", "pc", "AL", None, "Proposed for Withdrawal", "01085", "", "Primary Care", None),
            ("H3", "pc", "AL", None, "Withdrawn", "01085", "20", "Primary Care", None),
            ("H4", "dn", None, "AL", "Designated", "", "5", None, "Dental Health"),
            ("H5", "dn", None, "AL", "designated", "01085", "5", None, "Dental Health"),
            ("H6", "mh", None, "AL", "Designated", "01085", "7", None, None)]
    df = spark.createDataFrame(rows, "hpsa_id string, source_file string, primary_state_abbreviation string, "
                               "state_abbreviation string, hpsa_status string, "
                               "common_state_county_fips_code string, hpsa_score string, "
                               "hpsa_discipline_class string, discipline_class string")
    got = {(r.county_fips, r.discipline): r for r in L.build_shortage_rollup(df).collect()}
    assert set(got) == {("01085", "Primary Care"), ("00000", "Dental Health")}
    pc = got[("01085", "Primary Care")]
    assert (pc.avg_hpsa_score, pc.max_hpsa_score, pc.n_hpsa_designations) == (11.0, 11.0, 1)


def test_hospital_county_match_by_name_and_state(spark):
    square = [[{"lon": -90.0, "lat": 34.0}, {"lon": -89.0, "lat": 34.0}, {"lon": -89.0, "lat": 35.0},
               {"lon": -90.0, "lat": 35.0}, {"lon": -90.0, "lat": 34.0}]]
    shapes = spark.createDataFrame(
        [("28033", "28", "033", "DeSoto", square), ("22033", "22", "033", "Marbrook", square)],
        "geoid string, statefp string, countyfp string, name string, "
        "rings array<array<struct<lon:double,lat:double>>>")
    hosp = spark.createDataFrame(
        [("280001", "A", "MS", "3860", "DE SOTO", "Acute", "Yes", "Y", "5", "p", 0),
         ("280002", "B", "MS", "38601-1234", "desoto", "Acute", "", None, "Not Available", "p", 1),
         ("280003", "C", "MS", "386011", "MARBROOK", "Acute", None, " y ", "2", "p", 2)],
        "facility_id string, facility_name string, state string, zip_code string, "
        "county_parish string, hospital_type string, emergency_services string, "
        "meets_criteria_for_birthing_friendly_designation string, hospital_overall_rating string, "
        "_file_path string, _row_index long")
    got = {r.ccn: r for r in L.hospitals_dimension(L.build_hospitals(hosp, shapes)).collect()}
    assert got["280001"].county_fips is None and got["280001"].zip == "03860"
    assert got["280002"].county_fips == "28033" and got["280002"].lat == 34.5
    assert got["280002"].overall_rating is None and got["280002"].birthing_friendly is False
    assert got["280003"].county_fips is None and got["280003"].birthing_friendly is True
    assert got["280003"].zip == "386011" and got["280001"].has_emergency is True


def _shapes_and_vulnerability(spark, folder):
    ring = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0), (0.0, 0.0)]
    shapes = spark.createDataFrame(
        [("28049000100", "28", "049", "32.3", "-90.2", [[{"lon": x, "lat": y} for x, y in ring]]),
         ("28001000200", "28", "001", "", "", [])],
        "geoid string, statefp string, countyfp string, intptlat string, intptlon string, "
        "rings array<array<struct<lon:double,lat:double>>>")
    vuln = spark.createDataFrame([("28049000100", "1200"), ("28049000100", "7"),
                                  ("28001000200", "-999")], "fips string, e_totpop string")
    shapes.write.parquet(f"{folder}/tract_shapes")
    vuln.coalesce(1).write.parquet(f"{folder}/vulnerability_tracts")
    return (with_file_order(spark.read.parquet(f"{folder}/tract_shapes")),
            with_file_order(spark.read.parquet(f"{folder}/vulnerability_tracts")))


def test_geography_centroid_population_and_ring_pruning(spark, tmp_path):
    shapes, vuln = _shapes_and_vulnerability(spark, str(tmp_path))
    geo = L.build_geography(shapes, vuln)
    rows = {r.tract_fips: r for r in geo.collect()}
    assert len(rows) == 2
    a = rows["28049000100"]
    assert (a.region, a.cent_lon, a.cent_lat, a.total_population) == ("Jackson Metro", 1.0, 1.0, 1200)
    assert (a.centroid_lat, a.centroid_lon) == (32.3, -90.2)
    b = rows["28001000200"]
    assert (b.cent_lon, b.cent_lat, b.total_population, b.centroid_lat) == (None, None, None, None)
    # keys and population alone never read the boundary rings
    light = geo.select("tract_fips", "region", "total_population")
    plan = light._jdf.queryExecution().executedPlan().toString()
    assert "rings" not in plan
    assert "rings" in geo.select("cent_lat")._jdf.queryExecution().executedPlan().toString()
    assert sorted(light.collect()) == sorted(geo.select("tract_fips", "region", "total_population").collect())


def test_measure_names_come_from_the_first_counted_line(spark):
    """The earliest release wins, then a missing line number, then the smallest."""
    rows = [("A", 2021, 5, "late line", None), ("A", 2021, 3, "first line", None), ("A", 2020, 1, "bad", "bad_value"),
            ("A", 2022, 1, "late release", None), ("B", 2021, 1, "one", None), ("B", 2021, None, "unnumbered", None),
            ("B", 2021, 2, "unnumbered", None)]
    classified = spark.createDataFrame(
        rows, "measureid string, _release int, line_no bigint, measure string, reason string").selectExpr(
        "*", "measure as short_question_text", "'Prevention' as category")
    dim = L.build_measure_dim(classified).where("source = 'PLACES'")
    assert {r["measure_id"]: r["measure_name"] for r in dim.collect()} == {"A": "first line", "B": "unnumbered"}
