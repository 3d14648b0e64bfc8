"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tractlens",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or get) a session with the settings the library is tuned for.

    ANSI mode stays on (bad casts raise, so all parsing goes through
    ``try_cast``); adaptive execution coalesces small shuffles and splits
    skewed join partitions; time zone is UTC so dates do not shift.
    Checkpoint files (written by whole-table ranks and the nearest-facility
    rounds) are removed once the DataFrames reading them are gone.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.ansi.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide working folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or product tables put them below this
    folder (the configured base, not Spark's per-application subfolder, so
    a restarted application finds what an earlier one wrote). On a cluster
    the setting is required: a machine-local folder would not survive the
    loss of an executor. A local-mode session without the setting gets a
    new folder on its own disk.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        current = sc.getCheckpointDir()
        if current:
            folder = current.rstrip("/").rsplit("/", 1)[0]
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(for example with build_session(checkpoint_dir=...))")
        folder = tempfile.mkdtemp(prefix="tractlens-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_subdir(spark: SparkSession, prefix: str) -> str:
    """A new, unused folder below the shared working folder."""
    return f"{shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
