"""Streaming ingest of the tract health-measure feed.

Feed files land in a folder in arrival order; rows of an older release can
arrive long after newer releases. The ingest keeps, per (tract, measure,
year), the row of the earliest release (then the smallest line number),
whatever the arrival order, and never drops a row for being late.

One Structured Streaming query reads the landing folder and classifies each
micro-batch once, for two tables:

* **quarantine**: rejected rows with their reason, in
  ``<quarantine>/batch_id=<n>``.
* **fact**: counted rows, merged into a stored table by key. The stored row
  itself is what later rows are compared with, so the stream keeps no state and
  needs no watermark. A micro-batch rewrites the buckets of the keys in it: take
  few large ones rather than many small ones.

The checkpoint folder records progress. A micro-batch that is replayed after a
failure overwrites its own quarantine folder and merges the same rows again,
which changes nothing. So a restart with the same folders neither loses nor
repeats rows. An ingest begun when each table had a query and a checkpoint
folder of its own goes on with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tractlens.operators.dedupe import first_per_key
from tractlens.plans.loads import classify_measure_rows
from tractlens.sources.keyed_table import KeyedTable
from tractlens.sources.warehouse import path_exists

KEY = ["tract_fips", "measure_id", "year"]
VALUES = ["data_value", "low_ci", "high_ci", "total_population"]
SCHEMA = ("tract_fips string, measure_id string, year int, release int, line_no bigint, "
          "data_value double, low_ci double, high_ci double, total_population bigint")


def _typed(classified: DataFrame) -> DataFrame:
    return classified.select(
        F.col("locationid").alias("tract_fips"), F.col("measureid").alias("measure_id"),
        F.col("_year").alias("year"), F.col("_release").alias("release"), "line_no",
        F.col("_value").alias("data_value"), F.col("_low").alias("low_ci"),
        F.col("_high").alias("high_ci"), F.col("_pop").alias("total_population"), "reason")


def _earliest(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, KEY, ["release", "line_no"], keep=["release", "line_no", *VALUES])


def stream_fact(spark: SparkSession, table: str, buckets: int = 64) -> KeyedTable:
    """The stored fact. ``buckets`` is fixed once rows are written."""
    return KeyedTable(spark, table, KEY, SCHEMA, buckets)


def _merge_into(table: str, buckets: int):
    def merge(rows: DataFrame, batch_id: int) -> None:
        counted = rows.filter(F.col("reason").isNull()).drop("reason")
        stream_fact(rows.sparkSession, table, buckets).update(
            counted, lambda old, new: _earliest(old.unionByName(new)))
    return merge


def _quarantine_in(path: str):
    def write(rows: DataFrame, batch_id: int) -> None:
        rows.filter(F.col("reason").isNotNull()).select(
            "release", "line_no", F.col("tract_fips").alias("locationid"),
            F.col("measure_id").alias("measureid"), "reason") \
            .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _read_once(*writers):
    """Gives all ``writers`` the same rows, which are read and classified once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        for writer in writers:
            writer(rows, batch_id)
        rows.unpersist()
    return write


def start_measure_ingest(spark: SparkSession, landing: str, schema, tracts: DataFrame,
                         table: str, quarantine: str, checkpoints: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         buckets: int = 64) -> list[StreamingQuery]:
    """Start the ingest of the landing folder into the fact and the quarantine.

    ``tracts`` is the static tract key table (column ``tract_fips``).
    With ``available_now`` the stream processes what has landed and stops.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(landing)
    typed = _typed(classify_measure_rows(feed, tracts))

    def trigger(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")

    def start(name, write):
        return trigger(typed.writeStream.outputMode("append")
                       .option("checkpointLocation", f"{checkpoints}/{name}")
                       .foreachBatch(write)).start()

    merge, reject = _merge_into(table, buckets), _quarantine_in(quarantine)
    if path_exists(spark, f"{checkpoints}/fact"):  # begun with two queries
        return [start("fact", _read_once(merge)), start("quarantine", reject)]
    return [start("ingest", _read_once(reject, merge))]


def read_measure_table(spark: SparkSession, table: str, buckets: int = 64) -> DataFrame:
    """Current fact rows, one per key."""
    return stream_fact(spark, table, buckets).read().select(*KEY, *VALUES, "release")
