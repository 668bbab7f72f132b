"""Session settings and the shared work folder for jobs that write files."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every daybook job relies on: the game's calendar is UTC, and adaptive execution
# re-plans joins and shuffle partition counts from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "daybook",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with daybook's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false",
                                  "spark.ui.showConsoleProgress": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Snapshot days are UTC days; date casts of instants must use the UTC calendar."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster this must be set (``spark.checkpoint.dir`` or ``setCheckpointDir``) to storage
    every executor can reach. In local mode, where the one machine is the whole cluster, a
    fresh folder is made and registered when none is set.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running daybook jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daybook-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/daybook/{purpose}-{uuid.uuid4().hex}"
