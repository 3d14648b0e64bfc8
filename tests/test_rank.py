import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tractlens.operators import rank as R


def _frame(spark, n=3001, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = None if i % 37 == 0 else float(rnd.randint(0, 60))  # many ties, some nulls
        rows.append((i, i % 4, v))
    return spark.createDataFrame(rows, "id long, g long, v double")


def test_ntile_and_row_number_match_windows(spark):
    df = _frame(spark)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    w = Window.orderBy(*order)
    ref = df.select("id", F.ntile(5).over(w).alias("q"), F.row_number().over(w).alias("rn"))
    got = R.ntile(df, order, 5, "q2").join(R.row_number(df, order, "rn2").select("id", "rn2"), "id")
    j = got.join(ref, "id")
    assert j.count() == df.count()
    assert j.filter("q <> q2 or rn <> rn2").count() == 0


def test_grouped_ntile_matches_partitioned_window(spark):
    df = _frame(spark)
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    ref = df.select("id", F.ntile(5).over(Window.partitionBy("g").orderBy(*order)).alias("q"))
    got = R.ntile(df, order, 5, "q2", group=["g"])
    assert got.join(ref, "id").filter("q <> q2").count() == 0


def test_dense_rank_and_percent_rank(spark):
    df = _frame(spark)
    ref = df.select("id",
                    F.dense_rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("d"),
                    F.percent_rank().over(Window.orderBy(F.col("v").asc_nulls_last())).alias("p"))
    d = R.dense_rank(df, "v", "d2", descending=True)
    p = R.min_rank_and_size(df, "v", F.col("v").asc_nulls_last(), tie=[F.col("id").asc()]) \
        .select("id", R.percent_rank_column(F.col("_rank"), F.col("_n")).alias("p2"))
    j = ref.join(d, "id").join(p, "id")
    assert j.filter("d <> d2 or abs(p - p2) > 1e-12").count() == 0


def test_ntile_small_groups(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(3)], "id long, v double")
    got = sorted(r.q for r in R.ntile(df, [F.col("v").asc()], 5, "q").collect())
    assert got == [1, 2, 3]


def test_average_ranks_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (None,)], "v double")
    got = {r.v: (r._avg_rank, r._t) for r in R.average_ranks(df, "v").collect()}
    assert got == {1.0: (1.0, 1), 2.0: (2.5, 2), 3.0: (4.0, 1)}
