"""Session helpers: building a session and locating the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings that suit the jobs of this library at any scale. Shuffle partitions
#: are left to the caller; adaptive execution coalesces them at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rfmkit", conf: dict | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the session names it.

    Reads the context's checkpoint folder, else ``spark.checkpoint.dir``. In
    local mode with neither set, a fresh temporary folder is used; on a cluster
    an unset folder is an error, since a machine-local path would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rfmkit-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running rfmkit jobs")


def stream_checkpoint_root(spark: SparkSession) -> str:
    """Root folder for streaming query checkpoints.

    Uses ``spark.sql.streaming.checkpointLocation`` when set, otherwise a
    ``streams`` folder beside the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    return base.rsplit("/", 1)[0] + "/streams"
