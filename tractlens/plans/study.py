"""Turning model-level builders into jobs of (spark, root)."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tractlens.plans.model import StudyModel


def study_query(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``fn(model, **params)`` as ``job(spark, root, model=None, **params)``.

    ``root`` is the folder holding the raw tables; pass ``model`` to share
    one set of loads between several jobs.
    """
    @functools.wraps(fn)
    def job(spark: SparkSession, root: str, model: StudyModel | None = None, **params) -> DataFrame:
        return fn(model if model is not None else StudyModel(spark, root), **params)

    job.build = fn
    return job
