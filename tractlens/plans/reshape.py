"""Reshaping survey tables between wide and long forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def estimate_columns(columns: Sequence[str], id_cols: Sequence[str]) -> list[str]:
    """Estimate columns of a wide survey table: names ending in 'E', except
    the area name and annotation columns (ending in 'EA' or 'MA')."""
    return [c for c in columns if c not in id_cols and c != "NAME" and c.endswith("E")
            and not c.endswith("EA") and not c.endswith("MA")]


def melt_estimate_margin(wide: DataFrame, id_cols: Sequence[str], labels: DataFrame | None = None
                         ) -> DataFrame:
    """One row per area and variable from a wide table holding, per variable
    V, an estimate column V and a margin column V with 'E' replaced by 'M'.

    The melt is a per-row ``inline`` of an array of structs (no shuffle).
    Cells absent from the wide row (estimate and margin both null) produce
    no row; a null estimate with a margin is kept. ``labels`` (variable,
    label) is joined.
    """
    cols = set(wide.columns)
    pairs = []
    for v in estimate_columns(wide.columns, id_cols):
        m = v[:-1] + "M"
        moe = F.col(m) if m in cols else F.lit(None).cast("string")
        pairs.append(F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("estimate"),
                              moe.cast("string").alias("moe")))
    long = wide.select(*id_cols, F.inline(F.array(*pairs))) \
        .filter(F.col("estimate").isNotNull() | F.col("moe").isNotNull())
    if labels is not None:
        long = long.join(labels.select("variable", "label"), "variable", "left")
    else:
        long = long.withColumn("label", F.lit(None).cast("string"))
    return long.select(*id_cols, "variable", "label", "estimate", "moe")
