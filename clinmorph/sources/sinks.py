"""Writing tables: materialised intermediates, research outputs and appends."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinmorph.operators.relational import conform_columns


#: Work folders made in this run.
_MADE: set[str] = set()
#: Tables are written a quarter smaller than with Spark's default codec.
CODEC = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    When the session names none, checkpoints go under its warehouse folder,
    which executors share as well, and that becomes the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Makes a new, unique folder for one run's intermediate tables under the
    checkpoint root. It is removed when the application ends, because such
    tables can hold source keys."""
    path = os.path.join(checkpoint_root(spark), "clinmorph", f"{purpose}-{uuid.uuid4().hex}")
    hpath, fs = _hadoop_path(spark, path)
    fs.mkdirs(hpath)
    fs.deleteOnExit(hpath)
    _MADE.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Removes a folder made by ``new_work_dir`` in this run, before the application ends."""
    if path not in _MADE:
        raise ValueError(f"not a work folder of this run: {path}")
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
    _MADE.remove(path)


def write_table(df: DataFrame, location: str, schema: T.StructType | None = None, mode: str = "overwrite") -> None:
    """Writes a table as Parquet, bound by column name to ``schema`` if given."""
    if schema is not None:
        df = conform_columns(df, schema)
    df.write.mode(mode).option("compression", CODEC).parquet(location)


def materialize_table(df: DataFrame, location: str) -> DataFrame:
    """Writes ``df`` and returns the stored copy, so later steps see the same rows
    and the lineage before the write is not recomputed."""
    write_table(df, location)
    return df.sparkSession.read.parquet(location)


def append_table(df: DataFrame, location: str, schema: T.StructType) -> None:
    """Appends rows to a target table, binding columns by name."""
    write_table(df, location, schema, mode="append")


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system the session can reach."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def file_stamp(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """(length, modification time) of a file or folder, or None when it does not exist."""
    hpath, fs = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return None
    status = fs.getFileStatus(hpath)
    return int(status.getLen()), int(status.getModificationTime())
