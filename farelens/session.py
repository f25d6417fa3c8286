"""Spark session settings and the shared working folder of a job.

Jobs that write intermediate tables put them under the folder the cluster
names in ``spark.checkpoint.dir``. Only a local session without that setting
gets a fresh folder of its own, so a cluster never writes to a machine-local
path.
"""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: adaptive execution re-plans joins and coalesces
# small shuffles, and skewed partitions are split at runtime.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str | None = None,
    shuffle_partitions: int | None = None,
    app_name: str = "farelens",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    The master and the number of shuffle partitions stay as the cluster sets
    them, unless they are given here.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.showConsoleProgress", "false")
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", "8g").config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh folder under the system temporary
    directory; a cluster session without one is an error, because a
    machine-local folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder"
        )
    root = tempfile.mkdtemp(prefix="farelens-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path for one run of a job, under the shared folder."""
    return f"{checkpoint_root(spark)}/farelens/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def checkpointed(df):
    """Materialise a small derived table with a reliable checkpoint in the shared folder.

    Used where a plan needs a scalar or a list taken from a derived table
    (station aggregate, OD matrix): Spark plans a scalar subquery separately,
    so without this the subquery would scan the journeys a second time. The
    checkpoint also cuts the lineage, so a lost executor recomputes nothing
    upstream of it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_shuffle_files(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps that are done, for jobs whose steps each shuffle about as much as they read.

    Spark deletes them once the driver's JVM has collected the plans they
    belong to, which may take long on a driver with little to do. Python drops
    its hold on these plans with a short delay, so a call after each step
    frees at least the files of the step before.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
