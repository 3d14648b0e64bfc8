"""Tables that are updated in place: keys, snapshots, merges and the star schema."""

import pytest
from pyspark.sql import functions as F

from tractlens.plans import jobs, loads, stored
from tractlens.plans.model import StudyModel
from tractlens.sources.keyed_table import KeyedTable


def _rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def _newer(old, new):
    return old.join(new, "k", "left_anti").union(new)


def test_keyed_table_rewrites_only_touched_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], "k long, v string", buckets=8)
    assert table.is_new() and table.read().count() == 0
    table.update(spark.createDataFrame([(i, "a") for i in range(50)], "k long, v string"), _newer)
    before = table._parts()
    reader = table.read()
    table.update(spark.createDataFrame([(7, "b"), (100, "c")], "k long, v string"), _newer)
    assert _rows(table.read()) == _rows(spark.createDataFrame(
        [(i, "b" if i == 7 else "a") for i in range(50)] + [(100, "c")]))
    assert 1 <= sum(before.get(b) != f for b, f in table._parts().items()) <= 2
    assert reader.count() == 50  # an earlier snapshot stays readable
    table.update(spark.createDataFrame([], "k long, v string"), _newer)
    assert len(table._snapshots()) == 2


def test_stopped_update_changes_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], "k long, v string", buckets=2)
    table.update(spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string"), _newer)

    def fails(old, new):
        return _newer(old, new).withColumn("v", F.when(F.col("k") == 3, F.raise_error(F.lit("stop"))).otherwise("x"))
    new = spark.createDataFrame([(1, "n"), (2, "n"), (3, "n")], "k long, v string")
    with pytest.raises(Exception, match="stop"):
        table.update(new, fails)
    (tmp_path / "snapshots" / "2").mkdir()  # a snapshot that was never finished
    assert _rows(table.read()) == [(1, "a"), (2, "b")]
    (tmp_path / "snapshots" / "2").rmdir()
    table.update(new, _newer)
    assert _rows(table.read()) == [(1, "n"), (2, "n"), (3, "n")]


@pytest.mark.parametrize("order", [["2025"], ["2021"], ["2023", "2021", "2023"]])
def test_merged_releases_equal_one_load(spark, sf0001, tmp_path, order):
    """Whatever release comes last, the earliest keeps winning."""
    for release in order:
        merged = stored.merge_new_release(spark, sf0001, new_release=release, folder=str(tmp_path / "fact"))
    assert _rows(merged) == _rows(jobs.load_health_measures(spark, sf0001))


def test_new_measures_change_no_key(spark, tmp_path):
    def dimension(*ids):
        return loads.number_measures(spark.createDataFrame(
            [("PLACES", i, i.title(), i, "Prevention", "percent", False) for i in ids],
            stored.MEASURE_SCHEMA.split(", ", 1)[1]))

    def keys():
        return {r["measure_id"]: r["measure_sk"] for r in table.read().collect()}
    table = KeyedTable(spark, str(tmp_path), ["source", "measure_id"], stored.MEASURE_SCHEMA, buckets=1)
    table.update(dimension("OBESITY", "DIABETES"), loads.append_new_measures)
    assert keys() == {"DIABETES": 1, "OBESITY": 2}
    for _ in range(2):
        table.update(dimension("ASTHMA", "OBESITY", "BINGE"), loads.append_new_measures)
        assert keys() == {"DIABETES": 1, "OBESITY": 2, "ASTHMA": 3, "BINGE": 4}


def test_star_schema_turns_back_into_the_facts(spark, sf0001, tmp_path):
    folder = str(tmp_path / "star")
    fact = _rows(stored.star_schema_fact(spark, sf0001, folder=folder))
    assert fact == _rows(stored.star_schema_fact(spark, sf0001, folder=folder))
    natural = spark.read.parquet(f"{folder}/checked").select("source", "tract_fips", "measure_id", "year_sk", "value")
    model = StudyModel(spark, sf0001)
    known = {r["measure_id"] for r in model.measure_dim.where("source = 'ACS'").collect()}
    survey = model.survey.where(F.col("variable").isin(known))
    assert _rows(natural) == _rows(model.measures.select(
        F.lit("PLACES"), "tract_fips", "measure_id", "year", "data_value").union(
        survey.select(F.lit("ACS"), "tract_fips", "variable", "year", "estimate")))


def test_star_schema_stops_at_broken_keys(spark, sf0001):
    twice = StudyModel(spark, sf0001)
    twice.raw = lambda name, raw=twice.raw: raw(name).union(raw(name)) if name == "tract_shapes" else raw(name)
    with pytest.raises(ValueError, match="tract dimension"):
        stored.star_schema_fact(spark, sf0001, model=twice)
    repeated = StudyModel(spark, sf0001)
    repeated.measures = repeated.measures.union(repeated.measures.limit(1))
    with pytest.raises(ValueError, match="fact: key"):
        stored.star_schema_fact(spark, sf0001, model=repeated)
    orphan = StudyModel(spark, sf0001)
    orphan.measures = orphan.measures.withColumn("tract_fips", F.lit("99999999999"))
    with pytest.raises(ValueError, match="no dimension row"):
        stored.star_schema_fact(spark, sf0001, model=orphan)
