"""Refresh: every load in dependency order, the quality gate, then the
products, each written as a whole table below a warehouse folder.

The warehouse folder defaults to ``<spark.checkpoint.dir>/tractlens/<id>``
where ``<id>`` is derived from the input folder, so reruns on the same
input find their earlier tables. Each step reads the tables written before
it (not the lineage that built them), which keeps plans short and lets a
restarted run resume after the last completed table. A table is built anew when
an input or the code of the rules has changed.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions import clean, geo
from tractlens.operators import dedupe, polygons, rank, rates, spatial
from tractlens.operators.quality import assert_passed, study_checks
from tractlens.plans import constants, loads, products
from tractlens.plans.model import StudyModel
from tractlens.session import shared_dir
from tractlens.sources import warehouse as W
from tractlens.sources.tables import INPUT_TABLES, table_path

# (table name, model attribute, reported in the refresh summary)
LOAD_STEPS = (
    ("load_geography", "geography", True),
    ("vulnerability_wide", "vulnerability", False),
    ("load_vulnerability", "vulnerability_long", True),
    ("load_county_vulnerability", "county_vulnerability", False),
    ("load_health_measures", "measures", True),
    ("measure_dim", "measure_dim", True),
    ("load_survey_estimates", "survey", True),
    ("acs_headline", "acs_headline", True),
    ("load_hospitals", "hospitals", True),
    ("load_hospital_quality", "quality", True),
    ("shortage_county_rollup", "shortage", True),
    ("load_infant_mortality", "infant", True),
    ("infant_mortality_race", "infant_race", False),
)
PRODUCT_STEPS = (
    ("maternal_risk_index", "risk_index", True),
    ("drive_time", "drive_time", True),
    ("double_burden", "double_burden", True),
    ("county_priority", "county_priority", True),
    ("readmission_by_svi_quintile", "readmission_by_quintile", True),
)
#: The modules that decide what the tables hold.
RULES = (loads, products, constants, clean, geo, dedupe, polygons, rank, rates, spatial)
QUALITY_TABLE = "data_quality_suite"


def default_warehouse(spark: SparkSession, root: str) -> str:
    tag = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tractlens/{tag}"


def rules_version(modules: Sequence[ModuleType] = RULES) -> str:
    """Hash of the rules' code: tables written by other rules are rebuilt."""
    return hashlib.sha256("\0".join(map(inspect.getsource, modules)).encode()).hexdigest()[:16]


def _step(spark: SparkSession, model: StudyModel, wh: str, fp: str, name: str,
          attr: str) -> int:
    path, marker = f"{wh}/tables/{name}", f"{wh}/_done/{name}"
    done = W.read_marker(spark, marker)
    if done and done[0] == fp and W.path_exists(spark, f"{path}/_SUCCESS"):
        model.stored[name] = path
        model.forget()
        return done[1]
    df: DataFrame = getattr(model, attr)
    W.write_table(df, path)
    model.stored[name] = path
    # later steps read the written table instead of its lineage
    model.forget()
    rows = spark.read.parquet(path).count()
    W.write_marker(spark, marker, fp, rows)
    return rows


def run_refresh(spark: SparkSession, root: str, warehouse: str | None = None) -> tuple[DataFrame, str]:
    """Run (or resume) the refresh; returns the summary and the warehouse folder."""
    wh = warehouse or default_warehouse(spark, root)
    fp = f"{W.input_fingerprint(spark, [table_path(root, t) for t in INPUT_TABLES])}-{rules_version()}"
    model = StudyModel(spark, root)
    counts: list[tuple[str, int]] = []
    for name, attr, report in LOAD_STEPS:
        n = _step(spark, model, wh, fp, name, attr)
        if report:
            counts.append((name, n))
    checks = study_checks(model)
    W.write_table(checks, f"{wh}/tables/{QUALITY_TABLE}")
    assert_passed(spark.read.parquet(f"{wh}/tables/{QUALITY_TABLE}"))
    for name, attr, report in PRODUCT_STEPS:
        n = _step(spark, model, wh, fp, name, attr)
        if report:
            counts.append((name, n))
    summary = spark.createDataFrame(counts, "table_name string, row_count bigint")
    return summary, wh


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """Load every input, gate on data quality, rebuild every product; one
    row per written table with its row count. Safe to rerun or resume."""
    return run_refresh(spark, root)[0]


def written_tables(wh: str) -> list[str]:
    return [n for n, _, _ in LOAD_STEPS + PRODUCT_STEPS]


def export_csv(spark: SparkSession, root: str, geometry_types: tuple[str, ...] = ("array", "struct", "map")
               ) -> DataFrame:
    """Export every refreshed table to a header CSV folder without geometry
    columns; one row per exported column with its header position."""
    _, wh = run_refresh(spark, root)
    rows = []
    for name in written_tables(wh):
        df = spark.read.parquet(f"{wh}/tables/{name}")
        keep = [f.name for f in df.schema.fields if f.dataType.typeName() not in geometry_types
                and f.name not in ("rings", "geom", "point", "centroid")]
        df.select(*keep).write.mode("overwrite").option("header", True).csv(f"{wh}/export/{name}")
        rows += [(name, c, i) for i, c in enumerate(keep, start=1)]
    return spark.createDataFrame(rows, "table_name string, column_name string, position int")


def ingest_manifest(spark: SparkSession, root: str, sources: tuple[str, ...] = (
        "health_measures", "hospitals", "readmissions", "timely_care", "shortage_areas",
        "infant_mortality", "survey_estimates"), manifest: str | None = None) -> DataFrame:
    """Append one audit row per source read by this ingest (rows, files and
    the run's start time) to the manifest table; returns this run's rows."""
    target = manifest or f"{shared_dir(spark)}/tractlens/ingest_manifest"
    run_ts = spark.range(1).select(F.current_timestamp().alias("t")).first()["t"]
    parts = []
    for s in sources:
        df = spark.read.parquet(table_path(root, s))
        parts.append(df.agg(F.lit(s).alias("source"),
                            F.greatest(F.countDistinct(F.col("_metadata.file_path")), F.lit(1))
                            .cast("bigint").alias("n_files"),
                            F.count(F.lit(1)).alias("n_rows"))
                     .withColumn("run_ts", F.lit(run_ts).cast("timestamp")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out.write.mode("append").parquet(target)
    return spark.read.parquet(target).filter(F.col("run_ts") == F.lit(run_ts).cast("timestamp"))
