"""A stored table with one row per key that can be updated in part.

The rows lie in buckets by the hash of their key. An update writes the buckets
that it touches anew, in a new folder, and then a snapshot, a small list of the
folder of every bucket. Readers take the newest finished snapshot, so a stopped
update leaves the table as it was, and its work can simply be done again.
Folders of earlier snapshots stay until they are cleared away outside.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.sources.warehouse import child_names, path_exists

_BUCKET = "_bucket"


class KeyedTable:
    """The table in ``folder``. ``schema`` and ``buckets`` must stay the same;
    a bucket is written by one task, so there should be enough of them."""

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str], schema: str, buckets: int = 64):
        self.spark, self.folder, self.key = spark, folder.rstrip("/"), list(key)
        self.schema, self.buckets = schema, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def _snapshots(self) -> list[int]:
        path = f"{self.folder}/snapshots"
        return sorted(int(n) for n in child_names(self.spark, path)
                      if path_exists(self.spark, f"{path}/{n}/_SUCCESS"))

    def _parts(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        known = self._snapshots()
        if not known:
            return {}
        rows = self.spark.read.schema("bucket int, folder string").json(f"{self.folder}/snapshots/{known[-1]}")
        return {r["bucket"]: r["folder"] for r in rows.collect()}

    def _rows(self, parts: dict[int, str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.folder}/{folder}/{_BUCKET}={bucket}" for bucket, folder in parts.items()])

    def is_new(self) -> bool:
        """Whether nothing has been written yet."""
        return not self._snapshots()

    def read(self) -> DataFrame:
        """All rows of the newest finished snapshot."""
        return self._rows(self._parts())

    def update(self, arriving: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the rows of each touched bucket by ``merge(existing,
        arriving)``, which sees all existing rows of these buckets and must
        return one row per key. No arriving rows, no new snapshot."""
        touched = {r[0] for r in arriving.select(self._bucket()).distinct().collect()}
        if not touched:
            return
        parts, folder = self._parts(), f"data/{uuid.uuid4().hex}"
        merged = merge(self._rows({b: f for b, f in parts.items() if b in touched}), arriving)
        columns = self.spark.createDataFrame([], self.schema).columns
        merged.select(*columns, self._bucket().alias(_BUCKET)).repartition(self.buckets, _BUCKET) \
            .write.partitionBy(_BUCKET).parquet(f"{self.folder}/{folder}")
        written = {int(n.split("=")[1]) for n in child_names(self.spark, f"{self.folder}/{folder}")
                   if n.startswith(_BUCKET)}
        parts = {b: f for b, f in parts.items() if b not in touched} | {b: folder for b in written}
        self.spark.createDataFrame(list(parts.items()), "bucket int, folder string").coalesce(1) \
            .write.json(f"{self.folder}/snapshots/{(self._snapshots() or [0])[-1] + 1}")
