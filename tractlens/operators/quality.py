"""Data-quality checks as DataFrames.

A check is a one-row aggregate ``(check_name, bad_rows, expected,
passed)``; a suite is their union, evaluated in one Spark job. Checks are
counts, orphan (anti) joins and range filters: all distributed, nothing is
collected except the final rows of the suite.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.sources.tables import spread


class QualityGateError(RuntimeError):
    """A check with an expected value failed."""


def check(name: str, df: DataFrame, expected: int | None = None,
          bad: Column | None = None) -> DataFrame:
    """One check row: ``bad_rows`` counts the rows of ``df`` (or the rows
    where ``bad`` is true)."""
    n = F.count(F.lit(1)) if bad is None else F.count(F.when(bad, F.lit(1)))
    exp = F.lit(expected).cast("bigint")
    return df.agg(n.alias("bad_rows")).select(
        F.lit(name).alias("check_name"), F.col("bad_rows").cast("bigint").alias("bad_rows"),
        exp.alias("expected"),
        F.when(exp.isNotNull(), F.col("bad_rows") == exp).alias("passed"))


def value_check(name: str, value: Column, df: DataFrame) -> DataFrame:
    """A count-type check without an expected value (``value`` is an aggregate)."""
    return df.agg(value.cast("bigint").alias("bad_rows")).select(
        F.lit(name).alias("check_name"), "bad_rows", F.lit(None).cast("bigint").alias("expected"),
        F.lit(None).cast("boolean").alias("passed"))


def orphans(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose key has no dimension row."""
    d = dim.select(F.col(dim_key or key).alias(key)).distinct()
    return fact.join(d, key, "left_anti")


def suite(checks: Sequence[DataFrame]) -> DataFrame:
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def assert_passed(results: DataFrame) -> list:
    """Raise ``QualityGateError`` if any check with an expected value failed;
    return the collected rows (one per check)."""
    rows = results.collect()
    failed = [r for r in rows if r["passed"] is False]
    if failed:
        raise QualityGateError("quality gate failed: " + ", ".join(
            f"{r['check_name']}={r['bad_rows']} (expected {r['expected']})" for r in failed))
    return rows


def key_profile(df: DataFrame, key: list[str], table: str) -> DataFrame:
    """Rows, null keys, distinct and repeated keys and exact repeats of a table."""
    any_null = None
    for k in key:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    per_key = spread(df.select(*key), *key).filter(~any_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_c")).agg(
        F.count(F.lit(1)).alias("n_keys"), F.count(F.when(F.col("_c") > 1, 1)).alias("n_repeated_keys"))
    # whole rows are dealt by the columns whose equality is plain
    flat = [f.name for f in df.schema if f.dataType.typeName() not in ("struct", "array", "double", "float")]
    totals = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count(F.when(any_null, 1)).alias("n_null_key"))
    distinct_rows = spread(df, *flat).distinct().agg(F.count(F.lit(1)).alias("_d"))
    one = F.lit(1)
    j = (totals.withColumn("_one", one).join(per_key.withColumn("_one", one), "_one")
         .join(distinct_rows.withColumn("_one", one), "_one"))
    return j.select(F.lit(table).alias("table_name"), "n_rows", "n_null_key", "n_keys",
                    "n_repeated_keys", (F.col("n_rows") - F.col("_d")).alias("n_exact_repeats"))


def fact_checks(fact: DataFrame, geo: DataFrame, dim: DataFrame) -> DataFrame:
    """All checks of the measure fact, from one pass over it.

    Rows are counted per tract and year before the tracts are looked up, so the
    fact itself is not shuffled.
    """
    tracts = geo.select("tract_fips", F.lit(True).alias("_tract")).distinct()
    measures = dim.filter(F.col("source") == "PLACES").groupBy("measure_id").agg(
        F.count(F.lit(1)).alias("_measure"), F.max(F.col("unit") == "percent").alias("_percent"))
    v = F.col("data_value")
    # one row per measure, however long the feed is
    per_tract = fact.join(F.broadcast(measures), "measure_id", "left").groupBy("tract_fips", "year").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("_measure").isNull(), 1)).alias("_no_measure"),
        F.count(F.when(F.col("_percent") & ((v < 0) | (v > 100)), 1)).alias("_out_of_range"))

    def total(rows: Column | str) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    counts = {
        "fact_orphan_tract": (total(F.when(F.col("_tract").isNull(), F.col("_rows"))), 0),
        "fact_orphan_measure": (total("_no_measure"), 0),
        "percent_out_of_range": (total("_out_of_range"), 0),
        "distinct_years": (F.countDistinct("year"), None),
        "rows_fact": (total("_rows"), None),
    }
    one = per_tract.join(tracts, "tract_fips", "left").agg(
        *[count.alias(name) for name, (count, _) in counts.items()])
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).alias("bad_rows"),
                 F.lit(expected).cast("bigint").alias("expected"))
        for name, (_, expected) in counts.items()])).alias("r")).select("r.*")
    return rows.withColumn("passed", F.col("bad_rows") == F.col("expected"))


def study_checks(m) -> DataFrame:
    """The study's load gate over the modelled tables."""
    geo = m.geography
    rpl = m.vulnerability_long.filter(F.col("measure_id").startswith("rpl_"))
    return suite([
        check("geo_key_bad", geo, 0, F.col("tract_fips").isNull() | (F.length("tract_fips") != 11)),
        fact_checks(m.measures, geo, m.measure_dim),
        check("svi_out_of_range", rpl, 0, (F.col("value") < 0) | (F.col("value") > 1)),
        value_check("distinct_counties", F.countDistinct("county_fips"), geo),
        value_check("suppressed_imr", F.count(F.when(F.col("imr_per_1000").isNull(), 1)), m.infant),
        value_check("facility_no_point", F.count(F.when(F.col("lat").isNull(), 1)), m.hospitals),
        value_check("rows_geography", F.count(F.lit(1)), geo),
    ])
