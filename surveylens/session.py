"""Where jobs keep their outputs, checkpoints and stream progress.

Everything a job writes goes below the shared folder that the cluster names
in ``spark.checkpoint.dir``, so that lost executors or a restarted driver find
it again.  Only a local session without that setting gets a fresh private
folder, which is what tests do.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="surveylens-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor "
        "and the driver can reach (for example on HDFS or an object store)"
    )


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder, where lost executors cannot take it.

    Nothing reads its shuffle files after that, so Spark is told to remove them at once; jobs of many
    steps would otherwise fill the disks of the executors.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        # The setting holds for plans made while it is on, so the plan is made anew.
        return df.select("*").checkpoint(eager=True)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)


def _named(spark: SparkSession, path: str) -> str:
    """The path and, for a single file, its size and time, so that a replaced file is a new input."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    name = os.path.abspath(path) if "://" not in path else path
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return name
    status = fs.getFileStatus(p)
    return f"{name}:{status.getLen()}:{status.getModificationTime()}"


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job over given inputs, stable across runs and restarts."""
    digest = hashlib.sha1("\x1f".join(_named(spark, i) for i in inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/surveylens/{job}/{digest}"
