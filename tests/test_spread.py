"""Grouping jobs deal large tables to tasks of bounded size."""

import pytest

from tractlens.operators.quality import key_profile
from tractlens.plans.loads import rows_of_first_release, typed_measure_rows
from tractlens.plans.model import StudyModel
from tractlens.plans.products import latest_year_rows
from tractlens.sources import tables


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)


def test_tasks_grow_with_the_table(spark, small_tasks):
    rows = spark.range(1000).selectExpr("id", "id % 500 as k").coalesce(1)
    dealt = tables.spread(rows, "k")
    assert dealt.rdd.getNumPartitions() == 10
    assert sorted(dealt.collect()) == sorted(rows.collect())
    assert tables.spread(rows.limit(100), "k").rdd.getNumPartitions() == 1


def test_key_profile_of_many_tasks(spark, small_tasks):
    rows = spark.range(1000).selectExpr("if(id < 10, null, id % 600) as k", "id % 900 as v", "array(1.5D) as a")
    row = key_profile(rows, ["k"], "t").first()
    whole = {(None if i < 10 else i % 600, i % 900) for i in range(1000)}
    assert tuple(row) == ("t", 1000, 10, 600, 390, 1000 - len(whole))


def test_loads_group_in_tasks_of_bounded_size(spark, sf0001, small_tasks):
    """One shuffle deals the rows, in as many tasks as the table needs."""
    for name, source in (("measures", "health_measures"), ("survey", "survey_estimates")):
        rows = tables.read_table(spark, sf0001, source).count()
        assert rows > 1000
        assert getattr(StudyModel(spark, sf0001), name).rdd.getNumPartitions() == -(-rows // 100)


def test_large_tables_are_shuffled_once(spark, tmp_path, monkeypatch):
    """The tract lookup keeps the dealt rows where they are, whatever Spark's own number of partitions."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 300)
    tract = "concat('28001', lpad(id % 100, 6, '0'))"
    spark.range(90).selectExpr(f"{tract} as geoid").write.parquet(f"{tmp_path}/tract_shapes.parquet")
    spark.range(1000).selectExpr(
        f"concat('1400000US', {tract}) as geoid", "string(id % 7) as variable", "'' as label",
        "string(id) as estimate", "'1' as moe").write.parquet(f"{tmp_path}/survey_estimates.parquet")
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")
    before = [spark.conf.get(name) for name in names]
    try:
        for name, value in zip(names, ("-1", "50")):
            spark.conf.set(name, value)
        survey = StudyModel(spark, str(tmp_path)).survey
        plan = survey._jdf.queryExecution().executedPlan().toString()
        rows = survey.select("tract_fips", "variable").collect()
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert plan.count("Exchange hashpartitioning") == 2  # the rows and the tract keys
    assert "SortMergeJoin" not in plan
    assert sorted(map(tuple, rows)) == sorted(
        {(f"28001{i % 100:06}", str(i % 7)) for i in range(1000) if i % 100 < 90})


def test_risk_index_deals_only_the_rows_it_scores(spark, sf0001, small_tasks):
    """The year and the measures are filtered before the feed is dealt by tract."""
    model = StudyModel(spark, sf0001)
    rows = latest_year_rows(model.measures, model.latest_measure_year).filter("measure_id = 'DIABETES'")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    dealt = plan.split("RepartitionByExpression [locationid")
    assert len(dealt) == 2  # once, and not for the latest year
    below = dealt[1].split("Relation [")[0]
    assert "= scalar-subquery" in below and "= DIABETES" in below


def test_measure_names_come_from_a_part_of_the_feed(spark, sf0001, tmp_path, small_tasks):
    """Once the fact is written, only the first release of each measure is dealt by tract."""
    StudyModel(spark, sf0001).measures.write.parquet(str(tmp_path / "fact"))
    model = StudyModel(spark, sf0001, stored={"load_health_measures": str(tmp_path / "fact")})
    from_feed = StudyModel(spark, sf0001).measure_dim
    assert sorted(map(str, model.measure_dim.collect())) == sorted(map(str, from_feed.collect()))
    feed = tables.read_table(spark, sf0001, "health_measures").count()
    rows, _ = model.dealt("health_measures", "locationid", lambda raw: rows_of_first_release(
        typed_measure_rows(raw), model.measures))
    assert 0 < rows.count() < feed / 2
