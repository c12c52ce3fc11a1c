"""Safe replacement of written outputs.

Jobs that rewrite their output (a rerun replaces it) only ever replace a
folder this library wrote itself: every such folder carries a marker, and a
folder without one is refused rather than deleted.  A folder is also claimed
by a marker beside it before the first write, so that a write which failed
half-way can be repeated.  Spark's readers skip names starting with '_', so
the markers never show up as data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

MARKER = "_written_by_surveylens"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def make_dir(spark: SparkSession, path: str) -> None:
    p, fs = _fs_path(spark, path)
    fs.mkdirs(p)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in the folder ``path``."""
    p, fs = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def claim(spark: SparkSession, path: str) -> None:
    """Claim ``path`` for writing; fails unless it is new or was written by this library."""
    parent, _, name = path.rstrip("/").rpartition("/")
    beside = f"{parent}/{MARKER}-{name}"
    if (exists(spark, path) and not exists(spark, f"{path.rstrip('/')}/{MARKER}")
            and not exists(spark, beside)):
        raise ValueError(f"{path} exists and was not written by this library; "
                         "refusing to replace it")
    make_dir(spark, beside)


def is_whole(spark: SparkSession, path: str) -> bool:
    """Whether the last write of this library to ``path`` came to its end."""
    return exists(spark, f"{path.rstrip('/')}/{MARKER}")


def mark(spark: SparkSession, path: str) -> None:
    make_dir(spark, f"{path.rstrip('/')}/{MARKER}")


def replace(df: DataFrame, writer: DataFrameWriter, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path`` with overwrite, after checking the folder is ours."""
    spark = df.sparkSession
    claim(spark, path)
    writer.mode("overwrite").format(fmt).save(path)
    mark(spark, path)
