"""Spark session settings and the shared work folder.

Jobs keep intermediate tables, streaming checkpoints and result tables under
one shared folder: the cluster's ``spark.checkpoint.dir``.  On a local master
with no such setting, a private folder is made and registered so tests and
laptop runs work without extra setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC event time, adaptive execution (coalescing
# small shuffles, splitting skewed join partitions at run time) and Arrow for
# the few pandas stages.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "reelpulse",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # JSON objects may repeat a field


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    when neither is set and the master is local does it create one, because a
    machine-local folder is useless to executors on a cluster.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured and not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    base = configured or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write tables and "
            "checkpoints there")
    base = tempfile.mkdtemp(prefix="reelpulse-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, and the path as it takes it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the work folder for one run."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"
