"""SparkSession settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on; a cluster's own values for anything else stay.
JOB_SETTINGS: dict[str, str] = {
    # Runtime re-planning: join strategy from real sizes, coalesced shuffle
    # partitions, and skewed join partitions (a wholesale customer) split.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Load dates are UTC calendar dates.
    "spark.sql.session.timeZone": "UTC",
    # No web UI: batch jobs need no server.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "paylens",
                extra: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for this run under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, which a cluster points at
    storage every executor can reach; a run never falls back to a machine-local
    temporary folder. Raises if the setting is missing.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a single-machine session (master ``local``) without one gets a new
    temporary folder, since there every task sees the same disk; anywhere
    else a missing setting is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base
    if spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="paylens-checkpoints-")
        spark.sparkContext.setCheckpointDir(base)
        return spark.sparkContext.getCheckpointDir() or base
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging data no longer needed)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
