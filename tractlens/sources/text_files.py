"""Reading releases of a feed that arrive as comma-separated text.

Each release has its own header: columns may be missing, in another order or
in another case. Values stay the text that the file holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """One release: a file, or a folder of files with one common header.

    All columns are text and have lower-case names. Empty values are null.
    Quoted values may hold commas, doubled quotes and line breaks, so a file
    is read by one task; large releases should come in several files. A file
    whose header differs from the others of its folder stops the read.
    """
    rows = (spark.read.option("header", True).option("enforceSchema", False).option("multiLine", True)
            .option("lineSep", "\n").option("quote", '"').option("escape", '"').csv(path))
    names = [name.strip().lower() for name in rows.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"{path} has a column name twice: {', '.join(names)}")
    rows = rows.toDF(*names)
    return rows.select([F.nullif(F.col(name), F.lit("")).alias(name) for name in names])


def read_release_files(spark: SparkSession, releases: Sequence[str],
                       columns: Sequence[str] | None = None) -> DataFrame:
    """All rows of all ``releases`` (a path each), united by column name.

    A column that a release lacks is null in its rows. ``columns`` chooses
    and orders the output; by default it has every column that any release
    has. Repeated rows stay.
    """
    if not releases:
        raise ValueError("no release to read")
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                   [read_text_file(spark, path) for path in releases])
    if columns is None:
        return every
    return every.select([F.col(c) if c in every.columns else F.lit(None).cast("string").alias(c)
                         for c in columns])
