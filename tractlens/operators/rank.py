"""Distributed row numbers, buckets and ranks.

A window function without ``PARTITION BY`` (``NTILE(5) OVER (ORDER BY x)``)
moves every row into a single task. The helpers here compute the same
positions with a range-partitioned sort instead:

1. ``repartitionByRange`` on the order keys, then sort inside partitions,
   so partition ``p`` holds a contiguous slice of the global order;
2. number rows inside each partition (``monotonically_increasing_id``
   minus the partition's id base);
3. count rows per partition (and per group), prefix-sum those counts over
   the small count table, and add the offset back with a broadcast join.

Only the count table (at most one row per partition and group) is ever
small enough to gather; the data stays spread over all tasks. Dense ranks
and tie-aware ranks reuse the positions with an aggregate per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.operators.distribution import average_rank, running_totals
from tractlens.session import shared_dir

POS = "_pos"
SIZE = "_n"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def with_positions(df: DataFrame, order: Sequence[Column], group: Sequence[str] = (),
                   partitions: int | None = None) -> DataFrame:
    """Add ``_pos`` (0-based position in ``order`` within ``group``) and
    ``_n`` (group size) to every row, without a single-task window.

    ``order`` holds sort expressions (``F.col(x).desc_nulls_last()`` ...);
    add a unique tie-breaker to make positions reproducible.
    """
    # the range sampler and the shuffle both read the input: keep it
    # (memory and disk) so the work upstream runs once
    cached_before = df.is_cached
    df = df.persist()
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    ranged = df.repartitionByRange(_partitions(df, partitions), *keys).sortWithinPartitions(*keys)
    pid = F.spark_partition_id()
    # the partition id becomes data, and the numbered rows are written once
    # to the shared checkpoint folder: the counts and the rows below then
    # see the same partitions even though a second range sampling would draw
    # different bounds, a lost executor costs no recomputation, and the plan
    # below this point starts from the written rows
    shared_dir(df.sparkSession)
    numbered = (ranged.withColumn("_pid", pid)
                .withColumn("_local", F.monotonically_increasing_id()
                            - F.shiftleft(pid.cast("long"), 33))).checkpoint(eager=True)
    if not cached_before:
        df.unpersist()
    counts = numbered.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = counts.select(
        F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group], "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(whole).alias(SIZE))
    # the offsets table has one row per (partition, group) slice; without
    # groups that is at most the partition count, a fixed bound
    if not group:
        offsets = F.broadcast(offsets)
    cond = [F.col("_pid") == F.col("_o_pid")] + \
        [F.col(g).eqNullSafe(F.col(f"_o_{g}")) for g in group]
    out = numbered.join(offsets, cond, "inner")
    pos = (F.col("_offset") + F.col("_local") - F.col("_first")).alias(POS)
    return out.select(*df.columns, pos, F.col(SIZE))


def ntile_from_position(pos: Column, n: Column, k: int) -> Column:
    """Bucket 1..k of a 0-based position among n rows, earlier buckets one
    larger when n is not a multiple of k (the NTILE rule)."""
    q = F.floor(n / k).cast("long")
    r = (n % k).cast("long")
    big = r * (q + 1)
    first = F.floor(pos / (q + 1)) + 1
    rest = F.floor((pos - big) / F.greatest(q, F.lit(1))) + r + 1
    return F.when(pos < big, first).otherwise(rest).cast("int")


def ntile(df: DataFrame, order: Sequence[Column], k: int, out: str,
          group: Sequence[str] = ()) -> DataFrame:
    """Equal-count buckets 1..k over ``order`` (within ``group``)."""
    p = with_positions(df, order, group)
    return p.withColumn(out, ntile_from_position(F.col(POS), F.col(SIZE), k)).drop(POS, SIZE)


def row_number(df: DataFrame, order: Sequence[Column], out: str,
               group: Sequence[str] = ()) -> DataFrame:
    """1-based row number over ``order`` (within ``group``)."""
    p = with_positions(df, order, group)
    return p.withColumn(out, (F.col(POS) + 1).cast("int")).drop(POS, SIZE)


def dense_rank(df: DataFrame, value: str, out: str, descending: bool = False,
               nulls_last: bool = True, group: Sequence[str] = ()) -> DataFrame:
    """Dense rank of ``value`` (within ``group``); nulls form one rank.

    Positions are taken over the distinct values only, then joined back on
    the value (null-safe), so rows are never gathered into one task.
    """
    v = F.col(value)
    if descending:
        o = v.desc_nulls_last() if nulls_last else v.desc_nulls_first()
    else:
        o = v.asc_nulls_last() if nulls_last else v.asc_nulls_first()
    distinct = df.select(*group, value).distinct()
    ranks = with_positions(distinct, [o], group).select(
        *[F.col(g).alias(f"_g_{g}") for g in group], F.col(value).alias("_v"),
        (F.col(POS) + 1).cast("int").alias(out))
    cond = [df[value].eqNullSafe(ranks["_v"])] + [df[g].eqNullSafe(ranks[f"_g_{g}"]) for g in group]
    return df.join(ranks, cond, "left").drop("_v", *[f"_g_{g}" for g in group])


def min_rank_and_size(df: DataFrame, value: str, order: Column, group: Sequence[str] = (),
                      tie: Sequence[Column] = ()) -> DataFrame:
    """Add ``_rank`` (1 + number of rows before the first row of an equal
    value, the RANK rule) and ``_n`` (group size)."""
    p = with_positions(df, [order, *tie], group)
    firsts = p.groupBy(*group, value).agg(F.min(POS).alias("_first_pos")).select(
        *[F.col(g).alias(f"_f_{g}") for g in group], F.col(value).alias("_f_v"), "_first_pos")
    cond = [F.col(value).eqNullSafe(F.col("_f_v"))] + \
        [F.col(g).eqNullSafe(F.col(f"_f_{g}")) for g in group]
    joined = p.join(firsts, cond, "inner")
    return joined.select(*df.columns, (F.col("_first_pos") + 1).alias("_rank"), F.col(SIZE))


def percent_rank_column(rank: Column, n: Column) -> Column:
    """(rank - 1) / (n - 1), and 0 for a single row."""
    return F.when(n > 1, (rank - 1) / (n - 1)).otherwise(F.lit(0.0))


def average_ranks(df: DataFrame, value: str, group: Sequence[str] = (), **also: Column) -> DataFrame:
    """One row per (group, value) with the average rank of that value among
    the non-null values of its group (ties share the mean of their
    positions), the tie size ``_t``, the group size ``_n`` and the aggregates
    of ``also`` over the value's rows. Rows are counted per value first, so a
    very common value is one row of the sort."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(*group, value).agg(
        F.count(F.lit(1)).alias("_t"), *[c.alias(name) for name, c in also.items()])
    return running_totals(counts, value, ["_t"], group).select(
        *group, value, average_rank("_t").alias("_avg_rank"), "_t", F.col("_all_t").alias(SIZE), *also)
