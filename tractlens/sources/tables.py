"""Reading the raw input tables.

Every input table lives in a folder as ``<root>/<name>.parquet`` (a file
or a directory of part files). Raw values are text, exactly as the public
files spell them; typing happens in the loads. Reads are lazy, so column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The raw inputs of the study, in load order.
INPUT_TABLES = (
    "health_measures",
    "vulnerability_tracts",
    "vulnerability_counties",
    "tract_shapes",
    "county_shapes",
    "survey_estimates",
    "hospitals",
    "readmissions",
    "timely_care",
    "shortage_areas",
    "infant_mortality",
)

#: Rows that one task groups at a time.
ROWS_PER_TASK = 500_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one input table."""
    return spark.read.parquet(table_path(root, name))


def task_count(df: DataFrame) -> int:
    """Tasks of about ``ROWS_PER_TASK`` rows that hold a table, 1 at least."""
    return max(1, -(-df.count() // ROWS_PER_TASK))


def spread(df: DataFrame, *key: str | Column) -> DataFrame:
    """The rows dealt by ``key`` to tasks of about ``ROWS_PER_TASK`` rows.

    Grouping by the key, or by more columns, then needs no further shuffle, and
    its memory does not grow with the table. Few bytes of Parquet can hold very
    many rows, so neither the parts of a scan nor a fixed number of shuffle
    partitions bound them. A table that fits one task stays as it is.
    """
    tasks = task_count(df)
    return df.repartition(tasks, *key) if tasks > 1 else df


def read_as_text(spark: SparkSession, root: str, name: str,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Scan a table with every flat column cast to text.

    Columns named in ``keep`` (and nested columns) keep their stored type.
    Feeds are typed from text so that one parsing rule applies whatever
    type a release happened to be written with.
    """
    df = read_table(spark, root, name)
    cols = []
    for field in df.schema.fields:
        simple = field.dataType.typeName() not in ("struct", "array", "map")
        if simple and field.name not in keep:
            cols.append(F.col(field.name).cast("string").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
