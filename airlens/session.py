"""Spark session settings and the shared work folder.

Jobs that write tables (archives, exports, stream state) put them under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``, never
under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins and
# coalesces or splits skewed shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app: str = "airlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the running session: the checkpoint folder set on the context,
    else the ``spark.checkpoint.dir`` setting.  Only a local-mode session
    (one machine, so a local folder is shared by all its executor threads)
    that names neither gets a fresh folder of its own; on a cluster the
    setting is required.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # A Spark Connect session has no local context; the server's
        # setting is the only source.
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("No shared folder: set spark.checkpoint.dir on the server") from None
        return folder.rstrip("/")
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airlens-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir to a folder every executor can reach"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under :func:`shared_dir` for one run of ``job``."""
    return f"{shared_dir(spark)}/airlens/{job}/{uuid.uuid4().hex}"
