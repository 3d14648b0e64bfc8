import tempfile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tractlens.plans import loads as L
from tractlens.sources.keyed_table import KeyedTable
from tractlens.streaming.measure_ingest import read_measure_table, start_measure_ingest

SCHEMA = ("release string, line_no bigint, stateabbr string, locationid string, year string, "
          "measureid string, measure string, short_question_text string, category string, "
          "data_value string, low_confidence_limit string, high_confidence_limit string, "
          "totalpopulation string")


def _row(release, line, tract, year, measure, value):
    return (release, line, "MS", tract, year, measure, "m", "s", "c", value, None, None, "10")


def test_late_rows_of_an_earlier_release_still_win(spark):
    t1, t2 = "28001000000", "28001000001"
    arrivals = [
        [_row("2021", 1, t1, "2020", "DIABETES", "10.0"), _row("2021", 2, t2, "2020", "DIABETES", "**")],
        [_row("2022", 1, t1, "2020", "DIABETES", "11.0"), _row("2022", 2, t2, "2020", "DIABETES", "12.0"),
         _row("2022", 3, "99999999999", "2020", "DIABETES", "12.0")],
        [_row("2021", 7, t2, "2020", "DIABETES", "9.5"), _row("2021", 1, t1, "2020", "DIABETES", "10.0")],
    ]
    base = tempfile.mkdtemp(prefix="stream-", dir=None)
    landing = f"{base}/landing"
    for rows in arrivals:   # files land one batch after another
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    tracts = spark.createDataFrame([(t1,), (t2,)], "tract_fips string")
    schema = spark.read.parquet(landing).schema
    qs = start_measure_ingest(spark, landing, schema, tracts, f"{base}/fact", f"{base}/q",
                              f"{base}/ck", available_now=True, max_files_per_trigger=1)
    for q in qs:
        q.awaitTermination()
    got = sorted(read_measure_table(spark, f"{base}/fact").collect())
    feed = spark.read.parquet(landing)
    want = sorted(L.build_health_measures(feed, tracts).collect())
    assert got == want
    assert {(r.tract_fips, r.data_value, r.release) for r in got} == {(t1, 10.0, 2021), (t2, 9.5, 2021)}
    rejected = spark.read.parquet(f"{base}/q").select("reason").collect()
    assert sorted(r.reason for r in rejected) == ["bad_value", "unknown_tract"]
    # a restart with nothing new changes nothing
    qs = start_measure_ingest(spark, landing, schema, tracts, f"{base}/fact", f"{base}/q",
                              f"{base}/ck", available_now=True, max_files_per_trigger=1)
    for q in qs:
        q.awaitTermination()
    assert sorted(read_measure_table(spark, f"{base}/fact").collect()) == got
    assert spark.read.parquet(f"{base}/q").count() == 2


def test_a_stopped_stream_goes_on_where_it_was(spark, monkeypatch):
    """The stream fails after a merge is written and before it is recorded."""
    tracts = spark.createDataFrame([(f"2800100000{i}",) for i in range(5)], "tract_fips string")
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/landing"
    for release in ("2023", "2021", "2022"):
        rows = [_row(release, i, f"2800100000{i % 5}", "2020", f"M{i % 3}", f"{release[-1]}.{i}")
                for i in range(12)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def run():
        for q in start_measure_ingest(spark, landing, spark.read.parquet(landing).schema, tracts, f"{base}/fact",
                                      f"{base}/q", f"{base}/ck", max_files_per_trigger=1, buckets=4):
            q.awaitTermination()

    merges, update = [], KeyedTable.update

    def update_then_fail(self, arriving, merge):
        update(self, arriving, merge)
        merges.append(1)
        if len(merges) == 2:
            raise RuntimeError("stopped")
    monkeypatch.setattr(KeyedTable, "update", update_then_fail)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert len(merges) == 4  # the second is done again
    got = sorted(read_measure_table(spark, f"{base}/fact", buckets=4).collect())
    assert got == sorted(L.build_health_measures(spark.read.parquet(landing), tracts).collect())
    assert {r.release for r in got} == {2021}


@pytest.mark.parametrize("begun_with_two_queries", [False, True])
def test_rows_are_read_once_for_both_tables(spark, begun_with_two_queries):
    """Also with null and unknown tracts, null measures and rows that come twice."""
    tract = "28001000000"
    base = Path(tempfile.mkdtemp(prefix="stream-"))
    landing = str(base / "landing")
    if begun_with_two_queries:
        (base / "ck" / "fact").mkdir(parents=True)
    tracts = spark.createDataFrame([(tract,)], "tract_fips string")
    seen = []
    for release in ("2022", "2021"):
        rows = [_row(release, 1, tract, "2020", "DIABETES", f"1{release[-1]}"), _row(release, 2, None, "2020", "M", "1"),
                _row(release, 3, tract, "2020", None, "1"), _row(release, 4, "99999999999", "2020", "M", "1")]
        spark.createDataFrame(rows + rows[:2], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        queries = start_measure_ingest(spark, landing, spark.read.parquet(landing).schema, tracts, f"{base}/fact",
                                       f"{base}/q", f"{base}/ck", buckets=4)
        for q in queries:
            q.awaitTermination()
        seen.append(sum(p["numInputRows"] for q in queries for p in q.recentProgress))
    assert seen == ([12, 12] if begun_with_two_queries else [6, 6])
    assert [(r.data_value, r.release) for r in read_measure_table(spark, f"{base}/fact", buckets=4).collect()] == [(11.0, 2021)]
    rejected = sorted((r.release, r.line_no, r.reason) for r in spark.read.parquet(f"{base}/q").collect())
    assert rejected == [(release, line, reason) for release in (2021, 2022) for line, reason in
                        ((2, "unknown_tract"), (2, "unknown_tract"), (3, "null_measure"), (4, "unknown_tract"))]
