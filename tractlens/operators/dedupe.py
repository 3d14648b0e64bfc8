"""Keeping one row per key.

``first_per_key`` keeps, per key, the row with the smallest ordering tuple.
It is an aggregate (``min`` of a struct whose leading fields are the
ordering columns), not a window: partial aggregation collapses repeated
keys before the shuffle, and no group is ever sorted as a whole, so a key
that repeats millions of times still costs one small buffer per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_PATH = "_file_path"
ROW_INDEX = "_row_index"


def with_file_order(df: DataFrame) -> DataFrame:
    """Add the source file path and the row's index inside it.

    Must be applied directly to a Parquet scan. Together the two columns
    give the order in which rows were written ("file order").
    """
    return df.select("*", F.col("_metadata.file_path").alias(FILE_PATH),
                     F.col("_metadata.row_index").alias(ROW_INDEX))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  keep: Sequence[str] | None = None, descending: bool = False) -> DataFrame:
    """One row per ``key``: the row with the smallest (or, with
    ``descending``, largest) ``order`` tuple; remaining ties are broken by
    the kept values themselves, so the result is deterministic.

    Nulls in ``order`` sort first for the smallest and last for the
    largest pick (a null never wins a ``descending`` pick over a value).
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c not in key]
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)] + \
        [F.col(c).alias(c) for c in keep if c not in order]
    packed = F.struct(*fields)
    agg = F.max(packed) if descending else F.min(packed)
    best = df.groupBy(*key).agg(agg.alias("_best"))
    out = [F.col(k) for k in key]
    for c in keep:
        if c in order:
            out.append(F.col(f"_best.o{list(order).index(c)}").alias(c))
        else:
            out.append(F.col(f"_best.{c}").alias(c))
    return best.select(*out)
