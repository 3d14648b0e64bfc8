"""Distributions of values: counts, running totals and exact percentiles.

Equal values are counted before anything is sorted, so a value held by a
third of all rows is one row here. Running totals over the sorted values
are taken in slices: the values are partitioned by range, each slice is summed
on its own, and the totals of the slices before it are added. No group has
to fit in one task or one aggregation buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.session import shared_dir


def running_totals(df: DataFrame, value: str, weights: Sequence[str],
                   group: Sequence[str] = ()) -> DataFrame:
    """Add, for each weight column ``w``, ``_before<w>``: its sum over the
    rows of the group with a smaller ``value``, and ``_all<w>``: its sum over
    the group. Each value occurs once per group; a null value comes first.
    The result is written to the checkpoint folder."""
    slices = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    keys = [F.col(c).asc_nulls_first() for c in (*group, value)]
    earlier = Window.partitionBy("_slice", *group).orderBy(F.col(value).asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    # written once: a second range sampling would cut the slices elsewhere
    shared_dir(df.sparkSession)
    cut = df.repartitionByRange(slices, *keys).withColumn("_slice", F.spark_partition_id()).select(
        "*", *[F.coalesce(F.sum(w).over(earlier), F.lit(0)).alias(f"_in_{w}") for w in weights]
    ).checkpoint(eager=True)
    # at most one row per slice and group
    totals = cut.groupBy("_slice", *group).agg(*[F.sum(w).alias(f"_sum_{w}") for w in weights])
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_slice").alias("_o_slice"), *[F.col(g).alias(f"_o_{g}") for g in group],
        *[F.coalesce(F.sum(f"_sum_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_sum_{w}").over(whole).alias(f"_all{w}") for w in weights])
    same = [F.col("_slice") == F.col("_o_slice")] + \
        [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group]
    return cut.join(offsets, same).select(
        *df.columns, *[(F.col(f"_in_{w}") + F.col(f"_off_{w}")).alias(f"_before{w}") for w in weights],
        *[f"_all{w}" for w in weights])


def average_rank(weight: str) -> Column:
    """Mean position, from 1, of the rows that a value stands for, after
    ``running_totals`` of their number ``weight``."""
    return F.col(f"_before{weight}") + (F.col(weight) + 1) / 2


def value_distribution(df: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct value: ``_t`` rows have it, ``_before_t``
    rows have a smaller one and ``_all_t`` rows have any. Nulls keep a row of
    their own, with ``_t`` 0, so that groups without values stay."""
    counts = df.groupBy(*group, value).agg(F.count(value).alias("_t"))
    return running_totals(counts, value, ["_t"], group)


def percentile_of(value: str, share: float) -> Column:
    """Aggregate over the rows of ``value_distribution``: the exact percentile,
    interpolated between the two nearest values; null without values."""
    at = share * (F.col("_all_t") - 1)
    below, above = F.floor(at), F.ceil(at)

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("_before_t") <= position)
                            & (position < F.col("_before_t") + F.col("_t")), F.col(value)))
    low, high, part = value_at(below), value_at(above), F.max(at - below)
    return F.when(low == high, low).otherwise((1 - part) * low + part * high)
