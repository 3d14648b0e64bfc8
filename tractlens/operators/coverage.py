"""Choosing sites one after another so that they cover most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.session import shared_dir

#: Weights are summed as decimals: sums don't depend on the order of rows, so
#: that ties between sites are true ties.
_EXACT = "decimal(38,6)"


def greedy_coverage(pairs: DataFrame, site: str, unit: str, weight: str, max_steps: int) -> DataFrame:
    """``step, site, units_added, weight_added``: in each step the site whose
    not yet covered units weigh most, ties to the smallest site.

    ``pairs`` has one row per site and unit that it would cover, with the
    unit's weight (six decimals count, null is 0). It ends after
    ``max_steps`` steps or when no site adds weight. The pairs are written
    once. A step subtracts the units it has covered from the gains of the
    sites that cover them too, so each unit is counted off once, and only the
    best site comes to the driver.
    """
    spark = pairs.sparkSession
    shared_dir(spark)
    pairs = pairs.select(F.col(site).alias("site"), F.col(unit).alias("unit"),
                         F.coalesce(weight, F.lit(0)).cast(_EXACT).alias("w")).repartition("unit").checkpoint()

    def totals(rows: DataFrame) -> DataFrame:
        return rows.groupBy("site").agg(F.sum("w").cast(_EXACT).alias("w"), F.count("*").alias("n"))
    gains, covered, steps = totals(pairs).checkpoint(), None, []
    while len(steps) < max_steps:
        best = gains.where("w > 0").orderBy(F.desc("w"), "site").first()
        if best is None:
            break
        steps.append((len(steps) + 1, best["site"], best["n"], float(best["w"])))
        new = pairs.where(F.col("site") == best["site"]).select("unit")
        new = (new if covered is None else new.join(covered, "unit", "left_anti")).checkpoint()
        covered = new if covered is None else covered.union(new)
        lost = totals(pairs.join(new, "unit")).toDF("site", "lw", "ln")
        gains = gains.join(lost, "site", "left").select(
            "site", (F.col("w") - F.coalesce("lw", F.lit(0))).cast(_EXACT).alias("w"),
            (F.col("n") - F.coalesce("ln", F.lit(0))).alias("n")).checkpoint()
    kind = pairs.schema["site"].dataType.simpleString()
    return spark.createDataFrame(steps, f"step int, {site} {kind}, units_added long, weight_added double")
