"""Loads: raw text tables to the typed star schema.

Each ``build_*`` function takes raw DataFrames and returns the typed table;
none of them triggers a Spark action. Key rules:

* numbers are parsed from text (bad text is null, never an error);
* sentinels (-999 in any spelling, large negative "not available" codes)
  become null;
* "first row wins" rules use an explicit order (release and line number,
  or file path and row index), never the accidental order of a shuffle;
* lookups against dimensions are semi/left joins on keys, so Spark picks
  broadcast or sort-merge by size at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.functions.clean import (coerce_date, matches_word, optional_column, parse_integer,
                                       parse_measure_value, parse_number, sentinel_to_null,
                                       text_flag, zero_pad)
from tractlens.operators.polygons import polygon_stats
from tractlens.operators.dedupe import FILE_PATH, ROW_INDEX, first_per_key
from tractlens.operators.rank import with_positions, POS
from tractlens.operators.rates import attach_totals
from tractlens.plans import constants as K


# --------------------------------------------------------------------------
# geography

def region_of(county_fips: Column) -> Column:
    """Region label of a county code."""
    return (F.when(county_fips.isin(*K.DELTA_COUNTIES), "Delta")
            .when(county_fips.isin(*K.GULF_COAST_COUNTIES), "Gulf Coast")
            .when(county_fips.isin(*K.JACKSON_METRO_COUNTIES), "Jackson Metro")
            .when(county_fips.isin(*K.PINE_BELT_COUNTIES), "Pine Belt")
            .otherwise(K.DEFAULT_REGION))


def tract_keys(tract_shapes: DataFrame) -> DataFrame:
    """Distinct tract codes of the boundary file (the tract key set)."""
    return tract_shapes.select(F.col("geoid").alias("tract_fips")).distinct()


def polygon_centroids(shapes: DataFrame, level: str) -> DataFrame:
    """Signed area and planar area-weighted centroid of every boundary."""
    return polygon_stats(shapes.select(F.lit(level).alias("level"), "geoid", "rings"),
                         ["level", "geoid"])


def build_geography(tract_shapes: DataFrame, vulnerability_tracts: DataFrame) -> DataFrame:
    """Tract dimension: keys, region tags, interior point, planar centroid
    and population (from the vulnerability file).

    The centroid and the population are aggregates keyed by tract, attached
    with left joins: a reader that selects neither gets both joins removed
    by the optimizer, so it never reads the boundary rings.
    """
    county = F.concat(F.col("statefp"), F.col("countyfp"))
    base = tract_shapes.select(
        F.col("geoid").alias("tract_fips"), county.alias("county_fips"),
        F.col("statefp").alias("state_fips"),
        parse_number("intptlat").alias("centroid_lat"),
        parse_number("intptlon").alias("centroid_lon"))
    centroid = polygon_stats(tract_shapes.select(F.col("geoid").alias("tract_fips"), "rings"),
                             ["tract_fips"]).select("tract_fips", "cent_lat", "cent_lon")
    pop = first_per_key(
        vulnerability_tracts.select(F.col("fips").alias("tract_fips"), "e_totpop",
                                    FILE_PATH, ROW_INDEX),
        ["tract_fips"], [FILE_PATH, ROW_INDEX], keep=["e_totpop"])
    joined = base.join(centroid, "tract_fips", "left").join(pop, "tract_fips", "left")
    region = region_of(F.col("county_fips"))
    return joined.select(
        "tract_fips", "county_fips", "state_fips", region.alias("region"),
        F.col("county_fips").isin(*K.DELTA_COUNTIES).alias("is_delta"),
        F.col("county_fips").isin(*K.GULF_COAST_COUNTIES).alias("is_gulf_coast"),
        "centroid_lat", "centroid_lon",
        "cent_lat", "cent_lon",
        parse_measure_value("e_totpop").cast("bigint").alias("total_population"))


def surrogate_keys(df: DataFrame, natural_key: str, out: str = "sk") -> DataFrame:
    """Number the distinct keys 1..n in ascending byte order, reproducibly."""
    keys = df.select(natural_key).filter(F.col(natural_key).isNotNull()).distinct()
    p = with_positions(keys, [F.col(natural_key).asc()])
    return p.select(natural_key, (F.col(POS) + 1).cast("bigint").alias(out))


# --------------------------------------------------------------------------
# tract health measures

MEASURE_REASONS = ("null_measure", "bad_value", "bad_year", "unknown_tract")


def typed_measure_rows(health_measures: DataFrame) -> DataFrame:
    """Every feed row with its typed fields."""
    # a release holds the data of two years before it
    year = F.when(F.col("year").isNull(), parse_integer("release") - 2).otherwise(parse_integer("year"))
    return health_measures.select(
        "release", "line_no", "locationid", "measureid", "data_value",
        "measure", "short_question_text", "category",
        parse_number("data_value").alias("_value"),
        year.alias("_year"),
        parse_number("low_confidence_limit").alias("_low"),
        parse_number("high_confidence_limit").alias("_high"),
        parse_number("totalpopulation").cast("bigint").alias("_pop"),
        parse_integer("release").alias("_release"))


def measure_row_fault() -> Column:
    """First rule that a typed feed row fails by itself, null if none."""
    return (F.when(F.col("measureid").isNull(), "null_measure")
            .when(F.col("_value").isNull(), "bad_value")
            .when(F.col("_year").isNull(), "bad_year"))


def classify_measure_rows(health_measures: DataFrame, tracts: DataFrame) -> DataFrame:
    """Every feed row with its typed fields and ``reason`` (null when the
    row counts, else the first failed rule)."""
    return classify_typed_rows(typed_measure_rows(health_measures), tracts)


def classify_typed_rows(typed: DataFrame, tracts: DataFrame) -> DataFrame:
    """``classify_measure_rows`` for rows that are typed already."""
    known = tracts.select(F.col("tract_fips").alias("_known"))
    flagged = typed.join(known, typed["locationid"] == known["_known"], "left")
    reason = measure_row_fault().when(F.col("_known").isNull(), "unknown_tract")
    return flagged.withColumn("reason", reason).drop("_known")


def measure_rows_counted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def dedupe_measure_rows(counted: DataFrame) -> DataFrame:
    """One row per (tract, measure, year): earliest release, then smallest
    line number, wins."""
    rows = counted.select(
        F.col("locationid").alias("tract_fips"), F.col("measureid").alias("measure_id"),
        F.col("_year").alias("year"), F.col("_release").alias("release"), "line_no",
        F.col("_value").alias("data_value"), F.col("_low").alias("low_ci"),
        F.col("_high").alias("high_ci"), F.col("_pop").alias("total_population"))
    best = first_per_key(rows, ["tract_fips", "measure_id", "year"], ["release", "line_no"],
                         keep=["release", "line_no", "data_value", "low_ci", "high_ci",
                               "total_population"])
    return best.select("tract_fips", "measure_id", "year", "data_value", "low_ci", "high_ci",
                       "total_population", "release")


def build_health_measures(health_measures: DataFrame, tracts: DataFrame) -> DataFrame:
    """Typed measure fact, one row per tract, measure and year."""
    return dedupe_measure_rows(measure_rows_counted(classify_measure_rows(health_measures, tracts)))


def latest_measure_year(health_measures: DataFrame, tracts: DataFrame) -> DataFrame:
    """One row with the latest year of the measure fact, over all measures.

    The feed becomes one row per tract before the tracts are looked up, so it
    is not shuffled for a single number.
    """
    per_tract = typed_measure_rows(health_measures).filter(measure_row_fault().isNull()) \
        .groupBy(F.col("locationid").alias("tract_fips")).agg(F.max("_year").alias("year"))
    return per_tract.join(tracts, "tract_fips", "left_semi").agg(F.max("year").alias("year"))


def quarantine_measure_rows(classified: DataFrame) -> DataFrame:
    """Rows the measure load does not count, with the first failed rule."""
    return classified.filter(F.col("reason").isNotNull()).select(
        "release", "line_no", "locationid", "measureid", "data_value", "reason")


def measure_drop_report(classified: DataFrame) -> DataFrame:
    """Rows dropped per reason (the load's report)."""
    return classified.filter(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows"))


def merge_release(existing: DataFrame, arriving: DataFrame) -> DataFrame:
    """Upsert typed fact rows by key: for each (tract, measure, year) the
    earlier release (then line order) stays. Idempotent: merging rows
    already present changes nothing."""
    cols = ["tract_fips", "measure_id", "year", "data_value", "low_ci", "high_ci",
            "total_population", "release"]
    both = existing.select(*cols, F.lit(None).cast("bigint").alias("line_no")) \
        .unionByName(arriving.select(*cols, "line_no"))
    # rows of equal release keep the existing one (null line numbers sort first)
    best = first_per_key(both, ["tract_fips", "measure_id", "year"], ["release", "line_no"],
                         keep=cols[3:])
    return best.select(*cols)


def arriving_release_rows(classified: DataFrame, release: str) -> DataFrame:
    """Counted rows of one release, typed and deduplicated within it, with
    their line numbers kept for the merge."""
    counted = measure_rows_counted(classified).filter(F.col("release") == release)
    rows = counted.select(
        F.col("locationid").alias("tract_fips"), F.col("measureid").alias("measure_id"),
        F.col("_year").alias("year"), F.col("_release").alias("release"), "line_no",
        F.col("_value").alias("data_value"), F.col("_low").alias("low_ci"),
        F.col("_high").alias("high_ci"), F.col("_pop").alias("total_population"))
    return first_per_key(rows, ["tract_fips", "measure_id", "year"], ["release", "line_no"],
                         keep=["release", "line_no", "data_value", "low_ci", "high_ci",
                               "total_population"])


def rows_of_first_release(typed: DataFrame, fact: DataFrame) -> DataFrame:
    """Typed feed rows of the earliest release that has their measure.

    The measure fact keeps the earliest release of every key, so it knows the
    earliest of every measure: one row per measure, however long the feed is.
    """
    releases = fact.select("measure_id", F.col("release").alias("_first")).distinct()
    first = first_per_key(releases, ["measure_id"], ["_first"])
    return typed.join(F.broadcast(first), (F.col("measureid") == F.col("measure_id"))
                      & F.col("_release").eqNullSafe(F.col("_first")), "left_semi")


def build_measure_dim(classified: DataFrame) -> DataFrame:
    """Measure dimension: every counted feed measure plus the fixed survey
    measures, numbered 1..n by (source, measure_id)."""
    # few spellings per measure: the first line of each is found without sorting
    # the feed; a missing line number comes first, so it is a group of its own
    firsts = measure_rows_counted(classified).groupBy(
        "measureid", "_release", "measure", "short_question_text", "category",
        F.col("line_no").isNull().alias("_no_line")).agg(F.min("line_no").alias("line_no"))
    places = first_per_key(
        firsts, ["measureid"], ["_release", "line_no"],
        keep=["_release", "line_no", "measure", "short_question_text", "category"])
    places = places.select(
        F.lit("PLACES").alias("source"), F.col("measureid").alias("measure_id"),
        F.col("measure").alias("measure_name"), F.col("short_question_text").alias("short_name"),
        "category", F.lit("percent").alias("unit"),
        F.coalesce(F.col("category") != "Prevention", F.lit(True)).alias("higher_is_worse"))
    spark = classified.sparkSession
    acs = spark.createDataFrame(
        [("ACS", mid, None, None, None, unit, None) for mid, unit in K.ACS_MEASURES],
        "source string, measure_id string, measure_name string, short_name string, "
        "category string, unit string, higher_is_worse boolean")
    rows = places.unionByName(acs)
    return number_measures(rows)


def number_measures(rows: DataFrame) -> DataFrame:
    p = with_positions(rows, [F.col("source").asc(), F.col("measure_id").asc()])
    return p.select((F.col(POS) + 1).cast("bigint").alias("measure_sk"), "source", "measure_id",
                    "measure_name", "short_name", "category", "unit", "higher_is_worse")


def append_new_measures(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append only (source, measure_id) keys not yet present; new keys are
    numbered after the current largest key, existing keys never change."""
    new = incoming.join(existing.select("source", "measure_id"), ["source", "measure_id"],
                        "left_anti").drop("measure_sk")
    top = existing.agg(F.coalesce(F.max("measure_sk"), F.lit(0)).alias("_top"))
    p = with_positions(new, [F.col("source").asc(), F.col("measure_id").asc()])
    numbered = attach_totals(p, top).select(
        (F.col("_top") + F.col(POS) + 1).cast("bigint").alias("measure_sk"), "source",
        "measure_id", "measure_name", "short_name", "category", "unit", "higher_is_worse")
    return existing.unionByName(numbered)


# --------------------------------------------------------------------------
# vulnerability

VULNERABILITY_FIXED = ("rpl_themes", "rpl_theme1", "rpl_theme2", "rpl_theme3", "rpl_theme4",
                       "f_total", "e_totpop")


def vulnerability_value_columns(df: DataFrame) -> list[str]:
    """Value columns of a tract vulnerability table that are present."""
    return [c for c in VULNERABILITY_FIXED if c in df.columns] + \
        [c for c in df.columns if c.startswith("ep_")]


def build_vulnerability_wide(vulnerability_tracts: DataFrame, tracts: DataFrame) -> DataFrame:
    """One typed row per tract (first row in file order), sentinels null."""
    values = vulnerability_value_columns(vulnerability_tracts)
    known = tracts.select(F.col("tract_fips").alias("fips"))
    rows = vulnerability_tracts.join(known, "fips", "left_semi")
    first = first_per_key(rows, ["fips"], [FILE_PATH, ROW_INDEX],
                          keep=[FILE_PATH, ROW_INDEX, "st_abbr", "stcnty", "county", *values])
    return first.select(F.col("fips").alias("tract_fips"), "st_abbr",
                        F.col("stcnty").alias("county_fips"), "county",
                        *[parse_measure_value(c).alias(c.lower()) for c in values])


def build_vulnerability_long(wide: DataFrame) -> DataFrame:
    """Long fact: one row per tract and non-null vulnerability value."""
    values = [c for c in wide.columns if c in VULNERABILITY_FIXED or c.startswith("ep_")]
    stacked = wide.unpivot(["tract_fips"], values, "measure_id", "value")
    return stacked.filter(F.col("value").isNotNull()).select(
        "tract_fips", "measure_id", F.lit(K.VULNERABILITY_YEAR).alias("year"), "value")


def build_county_vulnerability(vulnerability_counties: DataFrame) -> DataFrame:
    """One typed row per county (first in file order), sentinels null."""
    first = first_per_key(vulnerability_counties, ["fips"], [FILE_PATH, ROW_INDEX],
                          keep=[FILE_PATH, ROW_INDEX, "st_abbr", "county", "rpl_themes",
                                "ep_uninsur"])
    return first.select(F.col("fips").alias("county_fips"), "st_abbr", "county",
                        parse_measure_value("rpl_themes").alias("rpl_themes"),
                        parse_measure_value("ep_uninsur").alias("pct_uninsured"))


# --------------------------------------------------------------------------
# survey estimates

SURVEY_PREFIX = "1400000US"


def survey_tract() -> Column:
    """Tract code of a survey row."""
    return F.substring(F.col("geoid"), len(SURVEY_PREFIX) + 1, 1 << 20)


def build_survey_long(survey_estimates: DataFrame, tracts: DataFrame) -> DataFrame:
    """Long survey fact: estimate and margin per tract and variable."""
    rows = survey_estimates.select(
        survey_tract().alias("tract_fips"), "variable", "label", FILE_PATH, ROW_INDEX,
        sentinel_to_null(parse_number("estimate"), values=()).alias("estimate"),
        sentinel_to_null(parse_number("moe"), values=()).alias("moe"))
    rows = rows.filter(F.col("estimate").isNotNull()).join(tracts, "tract_fips", "left_semi")
    first = first_per_key(rows, ["tract_fips", "variable"], [FILE_PATH, ROW_INDEX],
                          keep=[FILE_PATH, ROW_INDEX, "label", "estimate", "moe"])
    return first.select("tract_fips", F.substring("tract_fips", 1, 5).alias("county_fips"),
                        "variable", "label", F.lit(K.SURVEY_YEAR).alias("year"),
                        "estimate", "moe")


def build_acs_headline(survey_long: DataFrame,
                       women_cells: tuple[str, ...] = K.WOMEN_REPRODUCTIVE_CELLS) -> DataFrame:
    """One headline row per tract: a pivot by conditional aggregation over
    the known variables (no data-dependent column list)."""
    v, e = F.col("variable"), F.col("estimate")

    def pick(code: str) -> Column:
        return F.max(F.when(v == code, e))

    return survey_long.groupBy("tract_fips").agg(
        F.first("county_fips").alias("county_fips"),
        pick(K.ACS_TOTAL_POPULATION).alias("total_population"),
        pick(K.ACS_PCT_UNINSURED).alias("pct_uninsured"),
        pick(K.ACS_PCT_POVERTY).alias("pct_below_poverty"),
        pick(K.ACS_MEDIAN_INCOME).alias("median_household_income"),
        pick(K.ACS_WHITE_ALONE).alias("pop_white_alone"),
        pick(K.ACS_BLACK_ALONE).alias("pop_black_alone"),
        pick(K.ACS_HISPANIC).alias("pop_hispanic"),
        F.coalesce(F.sum(F.when(v.isin(*women_cells), e)), F.lit(0.0))
        .alias("women_reproductive_age"))


# --------------------------------------------------------------------------
# hospitals and quality

def state_code(abbr: Column) -> Column:
    """Two-digit state code of a postal abbreviation (null if unknown)."""
    m = F.create_map(*[F.lit(x) for kv in sorted(K.STATE_FIPS.items()) for x in kv])
    return m[F.upper(F.trim(abbr))]


def county_points(county_shapes: DataFrame) -> DataFrame:
    """County name lookup: (state code, upper-case name) to county code and
    planar centroid rounded to 6 decimals; the smallest code wins if a name
    repeats within a state."""
    stats = polygon_stats(county_shapes.select(
        "statefp", F.upper(F.col("name")).alias("_name"), "geoid", "rings"),
        ["statefp", "_name", "geoid"])
    pts = stats.select("statefp", "_name", "geoid", F.round("cent_lat", 6).alias("lat"),
                       F.round("cent_lon", 6).alias("lon"))
    return first_per_key(pts, ["statefp", "_name"], ["geoid"], keep=["geoid", "lat", "lon"])


def build_hospitals(hospitals: DataFrame, county_shapes: DataFrame) -> DataFrame:
    """Facility dimension with typed flags and a county point found by name."""
    h = first_per_key(hospitals, ["facility_id"], [FILE_PATH, ROW_INDEX],
                      keep=[FILE_PATH, ROW_INDEX, "facility_name", "state", "zip_code",
                            "county_parish", "hospital_type",
                            "emergency_services",
                            "meets_criteria_for_birthing_friendly_designation",
                            "hospital_overall_rating"])
    h = h.select("*", state_code(F.col("state")).alias("_statefp"),
                 F.upper(F.col("county_parish")).alias("_name"))
    pts = county_points(county_shapes)
    j = h.join(pts, (h["_statefp"] == pts["statefp"]) & (h["_name"] == pts["_name"]), "left")
    return j.select(
        F.col("facility_id").alias("ccn"), "facility_name", "state",
        zero_pad("zip_code", 5).alias("zip"), F.col("geoid").alias("county_fips"),
        text_flag("meets_criteria_for_birthing_friendly_designation", "y").alias("birthing_friendly"),
        text_flag("emergency_services", "yes").alias("has_emergency"),
        parse_integer("hospital_overall_rating").alias("overall_rating"),
        "lat", "lon", "hospital_type")


def hospitals_dimension(hospitals_typed: DataFrame) -> DataFrame:
    """The facility dimension's published columns."""
    return hospitals_typed.select("ccn", "facility_name", "state", "zip", "county_fips",
                                  "birthing_friendly", "has_emergency", "overall_rating",
                                  "lat", "lon")


def build_hospital_quality(readmissions: DataFrame, timely_care: DataFrame,
                           hospitals: DataFrame) -> DataFrame:
    """One quality fact for readmission ratios and timely-care scores."""
    r = readmissions.select(
        F.col("facility_id").alias("ccn"), F.col("measure_name").alias("measure_id"),
        F.lit("HRRP").alias("measure_type"),
        parse_number("excess_readmission_ratio").alias("score"),
        parse_number("number_of_discharges").alias("denominator"),
        coerce_date("start_date", "MM/dd/yyyy").alias("start_date"),
        coerce_date("end_date", "MM/dd/yyyy").alias("end_date"), FILE_PATH, ROW_INDEX)
    sample = optional_column(timely_care, ["sample"])
    t = timely_care.select(
        F.col("facility_id").alias("ccn"), "measure_id", F.lit("Timely Care").alias("measure_type"),
        parse_number("score").alias("score"), parse_number(sample).alias("denominator"),
        coerce_date("start_date", "yyyy-MM-dd").alias("start_date"),
        coerce_date("end_date", "yyyy-MM-dd").alias("end_date"), FILE_PATH, ROW_INDEX)
    rows = r.unionByName(t).filter(F.col("score").isNotNull())
    rows = rows.join(hospitals.select(F.col("facility_id").alias("ccn")).distinct(), "ccn",
                     "left_semi")
    first = first_per_key(rows, ["ccn", "measure_id", "measure_type"], [FILE_PATH, ROW_INDEX],
                          keep=[FILE_PATH, ROW_INDEX, "score", "denominator", "start_date",
                                "end_date"])
    return first.select("ccn", "measure_id", "measure_type", "score", "denominator",
                        "start_date", "end_date")


def build_shortage_rollup(shortage_areas: DataFrame,
                          statuses: tuple[str, ...] = K.ACTIVE_SHORTAGE_STATUSES) -> DataFrame:
    """Shortage designations rolled up per county and discipline."""
    county = zero_pad(F.coalesce(F.col("common_state_county_fips_code"), F.lit("")), 5)
    discipline = optional_column(shortage_areas, ["hpsa_discipline_class", "discipline_class"])
    rows = (shortage_areas.filter(F.col("hpsa_status").isin(*statuses))
            .select(county.alias("county_fips"), discipline.alias("discipline"),
                    parse_number("hpsa_score").alias("score"))
            .filter((F.length("county_fips") == 5) & F.col("discipline").isNotNull()))
    return rows.groupBy("county_fips", "discipline").agg(
        F.avg("score").alias("avg_hpsa_score"), F.max("score").alias("max_hpsa_score"),
        F.count("score").alias("n_hpsa_designations"),
        F.lit(None).cast("bigint").alias("underserved_population"))


# --------------------------------------------------------------------------
# infant mortality

def is_race_row(county_name: Column) -> Column:
    return matches_word(county_name, K.RACE_WORDS)


def build_infant_mortality(infant_mortality: DataFrame) -> DataFrame:
    """County-year fact: the row with the most live births wins per key."""
    rows = infant_mortality.filter(~is_race_row(F.col("county_name"))).select(
        zero_pad("county_fips", 5).alias("county_fips"),
        parse_integer("year").alias("year"),
        parse_integer("live_births", "bigint").alias("live_births"),
        parse_integer("infant_deaths", "bigint").alias("infant_deaths"),
        parse_number("imr_per_1000").alias("imr_per_1000"),
        parse_integer("neonatal_deaths", "bigint").alias("neonatal_deaths"),
        parse_integer("postneonatal_deaths", "bigint").alias("postneonatal_deaths"))
    rows = rows.filter(F.col("year").isNotNull())
    best = first_per_key(rows, ["county_fips", "year"], ["live_births", "infant_deaths"], descending=True,
                         keep=["live_births", "infant_deaths", "imr_per_1000", "neonatal_deaths",
                               "postneonatal_deaths"])
    return best.select("county_fips", "year", "live_births", "infant_deaths", "imr_per_1000",
                       "neonatal_deaths", "postneonatal_deaths")


def build_infant_mortality_race(infant_mortality: DataFrame) -> DataFrame:
    """The race-specific rows, typed, in their own table."""
    return infant_mortality.filter(is_race_row(F.col("county_name"))).select(
        "county_name", F.col("county_fips").alias("state"),
        parse_integer("year").alias("year"),
        parse_integer("live_births", "bigint").alias("live_births"),
        parse_integer("infant_deaths", "bigint").alias("infant_deaths"),
        parse_number("imr_per_1000").alias("imr_per_1000"), "notes")
