"""Spark session settings and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic is left on (divisions go
# through try_divide), AQE re-plans joins and coalesces shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "audiora") -> SparkSession:
    """A session with the library's defaults, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` when the session names one. On a local
    master with no such setting, a new folder is made and registered as the
    checkpoint folder; on a cluster the setting is required, since a
    machine-local folder is not visible to other executors.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not configured and not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="audiora-"))
    return (configured or context.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable folder under the shared folder, reused by reruns of a job on the same source."""
    base = f"{shared_dir(spark)}/{job}"
    if source is None:
        return base
    return f"{base}/{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:16]}"
