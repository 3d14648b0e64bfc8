"""Facts and dimensions that are kept between loads: new releases are merged
into the measure fact, new measures get new keys, and the star schema's facts
refer to dimensions by surrogate keys.

Each job takes the ``folder`` that holds its tables. Without one it starts
anew in an unused folder below the shared working folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.plans import loads as L
from tractlens.plans.model import StudyModel
from tractlens.plans.study import study_query
from tractlens.session import fresh_subdir
from tractlens.sources.keyed_table import KeyedTable

FACT_KEY = ("tract_fips", "measure_id", "year")
FACT_SCHEMA = ("tract_fips string, measure_id string, year int, data_value double, low_ci double, "
               "high_ci double, total_population bigint, release int")
MEASURE_SCHEMA = ("measure_sk bigint, source string, measure_id string, measure_name string, "
                  "short_name string, category string, unit string, higher_is_worse boolean")


# ---------------------------------------------------------------- measure fact

def measure_fact(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, FACT_KEY, FACT_SCHEMA)


@study_query
def merge_new_release(m: StudyModel, new_release: str | None = None, folder: str | None = None) -> DataFrame:
    """Merge one release (the newest by default) into the stored measure fact.

    A fact that is not there yet is first loaded from all other releases.
    The earliest release keeps winning per key, so merging a release twice
    changes nothing.
    """
    if new_release is None:
        new_release = m.raw("health_measures").agg(F.max("release")).first()[0]
    fact = measure_fact(m.spark, folder or fresh_subdir(m.spark, "measure-fact"))
    if fact.is_new():
        others = m.measure_rows.filter(F.col("release") != new_release)
        fact.update(L.dedupe_measure_rows(L.measure_rows_counted(others)), lambda old, new: new)
    fact.update(L.arriving_release_rows(m.measure_rows, new_release), L.merge_release)
    return fact.read()


# ---------------------------------------------------------------- dimensions

def require_unique(rows: DataFrame, key: Sequence[str], name: str) -> None:
    """Raise ``ValueError`` if a key repeats."""
    twice = rows.groupBy(*key).count().where("count > 1").first()
    if twice is not None:
        raise ValueError(f"{name}: key {tuple(twice[:-1])} is in {twice['count']} rows")


@study_query
def measure_dim(m: StudyModel, folder: str | None = None) -> DataFrame:
    """The stored measure dimension with the feed's measures added.

    Measures that it has keep their row and key; new ones are numbered after
    the largest key, in order of source and measure id.
    """
    table = KeyedTable(m.spark, folder or fresh_subdir(m.spark, "measure-dim"), ("source", "measure_id"),
                       MEASURE_SCHEMA, buckets=1)  # keys are numbered over the whole table
    table.update(m.measure_dim, L.append_new_measures)
    return table.read()


# ---------------------------------------------------------------- star schema

@study_query
def star_schema_fact(m: StudyModel, folder: str | None = None) -> DataFrame:
    """Health measures and survey estimates in one fact by surrogate keys.

    Writes the tract dimension, the measure dimension and the fact. Raises
    ``ValueError`` if a natural key or a fact key repeats, or if a fact row
    has no tract or measure in the dimensions. Survey variables that the
    measure dimension doesn't have are left out.
    """
    folder = folder or fresh_subdir(m.spark, "star")
    require_unique(m.raw("tract_shapes").where("geoid is not null"), ["geoid"], "tract dimension")
    L.surrogate_keys(m.raw("tract_shapes"), "geoid", "geo_sk").write.mode("overwrite").parquet(f"{folder}/tracts")
    tracts = m.spark.read.parquet(f"{folder}/tracts")
    measures = measure_dim.build(m, f"{folder}/measures")
    require_unique(measures, ["source", "measure_id"], "measure dimension")

    health = m.measures.select(F.lit("PLACES").alias("source"), "tract_fips", "measure_id", "year",
                               F.col("data_value").alias("value"))
    survey = m.survey.select(F.lit("ACS").alias("source"), "tract_fips", F.col("variable").alias("measure_id"),
                             "year", F.col("estimate").alias("value"))
    keys = measures.select("source", "measure_id", "measure_sk")
    survey = survey.join(keys, ["source", "measure_id"], "left_semi")
    health.unionByName(survey).join(tracts.withColumnRenamed("geoid", "tract_fips"), "tract_fips", "left") \
        .join(keys, ["source", "measure_id"], "left").select(
            "source", "geo_sk", "measure_sk", F.col("year").alias("year_sk"), "value", "tract_fips", "measure_id") \
        .write.mode("overwrite").parquet(f"{folder}/checked")
    checked = m.spark.read.parquet(f"{folder}/checked")
    lost = checked.where("geo_sk is null or measure_sk is null").first()
    if lost is not None:
        raise ValueError(f"fact: no dimension row for tract {lost['tract_fips']}, measure {lost['measure_id']}")
    fact = checked.drop("tract_fips", "measure_id")
    require_unique(fact, ["geo_sk", "measure_sk", "year_sk"], "fact")
    return fact
