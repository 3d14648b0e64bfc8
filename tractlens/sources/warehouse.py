"""Writing tables to the shared folder and remembering what was written.

Tables are written whole (``mode("overwrite")``), never appended, so a
rerun can not leave rows of two runs in one table. After a table is
complete a small marker records the input fingerprint and row count; a
restarted run skips tables whose marker matches its own fingerprint and
rebuilds everything else. All file access goes through Spark and the
Hadoop file system API, so the folder can live on any shared store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is missing."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the paths, their sizes, file counts and modification times."""
    h = hashlib.sha256()
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        h.update(f"{path}:{summary.getLength()}:{summary.getFileCount()}:"
                 f"{status.getModificationTime()}".encode())
    return h.hexdigest()[:24]


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (Parquet)."""
    df.write.mode("overwrite").parquet(path)


def write_marker(spark: SparkSession, path: str, fingerprint: str, rows: int) -> None:
    spark.createDataFrame([(fingerprint, rows)], "fingerprint string, row_count bigint") \
        .coalesce(1).write.mode("overwrite").json(path)


def read_marker(spark: SparkSession, path: str) -> tuple[str, int] | None:
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    row = spark.read.schema("fingerprint string, row_count bigint").json(path).first()
    return (row["fingerprint"], row["row_count"]) if row else None
