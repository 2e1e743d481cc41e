"""Session helpers: building a session for command-line runs and locating the
shared working folder that jobs use to cut lineage or keep streaming state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "depotline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    UTC session time, adaptive execution with skew-join splitting, and no web UI.
    On a cluster, leave ``master`` unset so the launcher decides.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Jobs that must survive executor loss write intermediate tables, streaming
    checkpoints and export files below this folder, and ``DataFrame.checkpoint``
    writes there too.  On a cluster it must be storage that every executor and
    the Spark driver can reach, so an unset folder is an error.  In local mode
    all executors share one machine, and a new temporary folder is used.
    """
    context = spark.sparkContext
    value = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an object-store prefix) before running this job")
        value = tempfile.mkdtemp(prefix="depotline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(value)
    return value.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/depotline-{purpose}-{uuid.uuid4().hex[:12]}"
