"""Spark session settings and the shared storage folder.

Jobs that store tables (the typed shipments table, weather history, the
weather log, stream progress, trained models) write below one shared folder.
On a cluster that folder is the one named by ``spark.checkpoint.dir``, which
every executor can reach. Only a local session may fall back to a private
temporary folder, and it then registers that folder as its checkpoint
directory so checkpoints and tables live side by side.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Wall-clock arithmetic is zone-free, but UTC keeps any printed instant stable.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones,
    # and turn joins into broadcast joins when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "latewise", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (ANSI, AQE, UTC)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables, taken from the session.

    Uses ``spark.checkpoint.dir`` when the cluster names one, else the
    checkpoint directory already set on the context. A local session with
    neither gets a fresh temporary folder; any other session must name one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="latewise-")
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the storage root for one run of ``job``."""
    return f"{storage_root(spark)}/latewise/{job}/{uuid.uuid4().hex}"
