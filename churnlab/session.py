"""Session settings and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job of the library expects: adaptive execution (coalescing
#: and skew-join splitting), UTC dates and Arrow transfer for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "churnlab",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Models, run outputs and stream checkpoints go below it so every executor
    sees them.  When the setting is absent, the context's checkpoint folder
    is used; only when neither exists (a local run) is a fresh folder made
    and set as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="churnlab-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run."""
    path = os.path.join(checkpoint_root(spark), "churnlab", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df):
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Used where a job runs several actions over the same intermediate (fitted
    statistics first, then the main pass): the intermediate is computed once
    instead of once per action, and its lineage is cut so a lost executor
    re-reads it rather than recomputing it from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
