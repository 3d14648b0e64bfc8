"""The study's tables as one lazily built model.

``StudyModel(spark, root)`` reads the raw tables below ``root`` and exposes
every load and product as a DataFrame property. Properties are built once
per model and shared, so a product that needs the geography twice uses the
same plan (and Spark reuses the exchange). Passing ``stored`` maps table
names to folders of already written tables; those are read instead of
rebuilt, which is how the refresh job cuts lineage between stages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.operators.dedupe import with_file_order
from tractlens.plans import loads as L
from tractlens.plans import products as P
from tractlens.sources.tables import read_table, task_count


class StudyModel:
    def __init__(self, spark: SparkSession, root: str, stored: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.stored = dict(stored or {})

    def forget(self) -> None:
        """Drop every built table so the next access rebuilds it (reading
        stored tables where they exist)."""
        for key in [k for k in self.__dict__ if k not in ("spark", "root", "stored")]:
            del self.__dict__[key]

    def raw(self, name: str) -> DataFrame:
        """A raw input table with its file order columns."""
        return with_file_order(read_table(self.spark, self.root, name))

    def _stored(self, name: str) -> DataFrame | None:
        path = self.stored.get(name)
        return self.spark.read.parquet(path) if path else None

    def _get(self, name: str, build) -> DataFrame:
        stored = self._stored(name)
        return stored if stored is not None else build()

    # ------------------------------------------------------------ loads
    @cached_property
    def tracts(self) -> DataFrame:
        return L.tract_keys(self.raw("tract_shapes"))

    def dealt(self, name: str, tract: str | Column,
              prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
        """The rows of a raw table dealt by tract, and the tract keys dealt alike.

        Each task then looks its rows up in a hash table of its own tracts, and
        the rows are neither shuffled again nor sorted for it. What ``prepare``
        drops or makes smaller is dropped or smaller before the shuffle.
        """
        rows = self.raw(name)
        tasks = task_count(rows)
        rows = prepare(rows)
        if tasks == 1:
            return rows, self.tracts
        keys = L.tract_keys(self.raw("tract_shapes").repartition(tasks, "geoid"))
        return rows.repartition(tasks, tract), keys.hint("shuffle_hash")

    @cached_property
    def geography(self) -> DataFrame:
        return self._get("load_geography", lambda: L.build_geography(
            self.raw("tract_shapes"), self.raw("vulnerability_tracts")))

    @cached_property
    def measure_rows(self) -> DataFrame:
        """Every feed row classified (typed fields plus rejection reason)."""
        return L.classify_measure_rows(self.raw("health_measures"), self.tracts)

    @cached_property
    def dealt_measure_rows(self) -> DataFrame:
        """The classified rows dealt by tract, for tables that group them."""
        return L.classify_typed_rows(*self.dealt("health_measures", "locationid", L.typed_measure_rows))

    @cached_property
    def measures(self) -> DataFrame:
        return self._get("load_health_measures", self._build_measures)

    def _build_measures(self) -> DataFrame:
        self._fact_of_feed = L.dedupe_measure_rows(L.measure_rows_counted(self.dealt_measure_rows))
        return self._fact_of_feed

    @cached_property
    def latest_measure_year(self) -> DataFrame:
        """One row with the latest year of the measure fact. A fact that is
        stored, or set from outside, is asked itself."""
        if self.measures is not self.__dict__.get("_fact_of_feed"):
            return self.measures.agg(F.max("year").alias("year"))
        return L.latest_measure_year(self.raw("health_measures"), self.tracts)

    @cached_property
    def measure_dim(self) -> DataFrame:
        return self._get("measure_dim", self._build_measure_dim)

    def _build_measure_dim(self) -> DataFrame:
        fact = self._stored("load_health_measures")
        if fact is None:
            return L.build_measure_dim(self.dealt_measure_rows)
        # a measure is named by its earliest release: later ones need no tract lookup
        return L.build_measure_dim(L.classify_typed_rows(*self.dealt(
            "health_measures", "locationid",
            lambda rows: L.rows_of_first_release(L.typed_measure_rows(rows), fact))))

    @cached_property
    def vulnerability(self) -> DataFrame:
        """Wide tract vulnerability, one typed row per tract."""
        return self._get("vulnerability_wide", lambda: L.build_vulnerability_wide(
            *self.dealt("vulnerability_tracts", "fips")))

    @cached_property
    def vulnerability_long(self) -> DataFrame:
        return self._get("load_vulnerability", lambda: L.build_vulnerability_long(self.vulnerability))

    @cached_property
    def county_vulnerability(self) -> DataFrame:
        return self._get("load_county_vulnerability", lambda: L.build_county_vulnerability(
            self.raw("vulnerability_counties")))

    @cached_property
    def survey(self) -> DataFrame:
        return self._get("load_survey_estimates", lambda: L.build_survey_long(
            *self.dealt("survey_estimates", L.survey_tract())))

    @cached_property
    def acs_headline(self) -> DataFrame:
        return self._get("acs_headline", lambda: L.build_acs_headline(self.survey))

    @cached_property
    def hospitals_typed(self) -> DataFrame:
        return L.build_hospitals(self.raw("hospitals"), self.raw("county_shapes"))

    @cached_property
    def hospitals(self) -> DataFrame:
        return self._get("load_hospitals", lambda: L.hospitals_dimension(self.hospitals_typed))

    @cached_property
    def quality(self) -> DataFrame:
        return self._get("load_hospital_quality", lambda: L.build_hospital_quality(
            self.raw("readmissions"), self.raw("timely_care"), self.raw("hospitals")))

    @cached_property
    def shortage(self) -> DataFrame:
        return self._get("shortage_county_rollup", lambda: L.build_shortage_rollup(
            self.raw("shortage_areas")))

    @cached_property
    def infant(self) -> DataFrame:
        return self._get("load_infant_mortality", lambda: L.build_infant_mortality(
            self.raw("infant_mortality")))

    @cached_property
    def infant_race(self) -> DataFrame:
        return self._get("infant_mortality_race", lambda: L.build_infant_mortality_race(
            self.raw("infant_mortality")))

    # --------------------------------------------------------- products
    @cached_property
    def risk_index(self) -> DataFrame:
        return self._get("maternal_risk_index", lambda: P.build_risk_index(
            self.measures, self.geography, self.vulnerability, self.latest_measure_year))

    @cached_property
    def drive_time(self) -> DataFrame:
        return self._get("drive_time", lambda: P.build_drive_time(self.geography, self.hospitals))

    @cached_property
    def double_burden(self) -> DataFrame:
        return self._get("double_burden", lambda: P.build_double_burden(
            self.risk_index, self.drive_time, self.vulnerability))

    @cached_property
    def county_priority(self) -> DataFrame:
        return self._get("county_priority", lambda: P.build_county_priority(
            self.risk_index, self.drive_time, self.infant, self.county_vulnerability))

    @cached_property
    def readmission_by_quintile(self) -> DataFrame:
        return self._get("readmission_by_svi_quintile", lambda: P.build_readmission_by_quintile(
            self.hospitals, self.county_vulnerability, self.quality))
