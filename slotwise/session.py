"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import warnings

from pyspark.sql import SparkSession

# Settings every job expects: one business time zone, adaptive execution
# (runtime broadcast conversion, partition coalescing, skew-join splitting),
# and JSON bodies whose repeated keys keep the last value.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "slotwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage (ordered id assignment, snapshots) write
    there, so a lost executor never forces a recomputation with different
    results.  The setting must name storage every executor can reach.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        # Only a local session without the setting (a laptop run or a test)
        # gets a folder of our own; a cluster must name shared storage.
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to shared storage (HDFS, object store) "
                               "before running jobs that checkpoint or write")
        root = tempfile.mkdtemp(prefix="slotwise-ckpt-")
        warnings.warn(f"spark.checkpoint.dir is unset; using local folder {root}")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root
