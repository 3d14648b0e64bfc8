"""Preparation of text corpora for language models, as Spark jobs."""

from pyspark.sql import DataFrame, SparkSession

#: Rows that go to a Python worker at a time. Texts can be long, and Spark's
#: own default of 10,000 rows would fill an executor's memory with them.
BATCH_ROWS = 1000


def read_texts(spark: SparkSession, root: str, table: str = "documents") -> DataFrame:
    """A table with long texts; makes the session's Arrow batches small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{root}/{table}.parquet")
